"""Jobs that apply each text operator, with the parameters of production, to its whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import (bpe, decontaminate, html, language_id, language_model, passages, quality, simhash, token_files, toxicity,
                         urls, vector_codes)
from tabloom.session import work_dir

#: Decided sites: all of .net is blocked but for English pages of example.net, German pages of example.com are blocked,
#: French pages of .org are allowed.
SITES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails by itself, and whether it and its source are good enough to keep."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's address."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rules = [urls.site_rule(*site) for site in SITES]
    judged = urls.filter_urls(pages, [*rules, *urls.WORD_RULES])
    site = F.when(F.col("rule").isin(*[r.name for r in rules]), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur again in the corpus."""
    cut = passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontaminate.find_benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _held_out(parts: int) -> Column:
    """Whether a document is kept out of training: the CRC of its id decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(5))
    model = language_id.train_languages(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels of four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(5))
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity(toxicity.labelled_texts(docs.where(~F.col("held_out")), labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and back again, with digests of both."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, bpe.default_vocabulary(), decoded="text").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a recurrent model and under word counts, learnt from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(10))
    return language_model.score_texts(docs, docs.where(~F.col("held_out")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length."""
    pages = html.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its error and that of all embeddings of its label."""
    coded, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of token ids, read them back, and tell where each document begins and what it holds."""
    files = f"{work_dir(spark)}/token_files/{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, folder, "documents"), token_files.default_tokenizer(), files)
    return token_files.read_tokens(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
