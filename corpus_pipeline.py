"""Turn raw documents into token ids for training: clean, thin out, decontaminate, encode.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage as Parquet in the shared work folder and reads it back, so a job
that loses executors, or is stopped, repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import bpe, decontaminate, passages, simhash, toxicity
from tabloom.llm.tables import row_key, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, by a model learnt from the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train_toxicity(toxicity.labelled_texts(docs, labels))
    return toxicity.score_toxicity(docs, model, name="_score").where("_score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies. Id and text tell documents apart, so a missing or repeated id loses none."""
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select("_key", "text"), id_col="_key", shingle=3, radius=2)
    first = stored(groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct())
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in several documents; other text stays as it was, and documents with nothing left go."""
    cut, some = passages.remove_repeated_passages(docs), F.col("n_removed") > 0
    text = F.when(some, F.col("kept_text")).otherwise(F.col("text"))
    return (cut.where(~some | (F.col("n_removed") < F.col("n_words")))
            .withColumn("n_chars", F.when(some, F.length("kept_text").cast("long")).otherwise(F.col("n_chars")))
            .withColumn("text", text).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item, word for word or with other numbers and names."""
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    leaks = decontaminate.find_benchmark_leaks(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="_key")
    return keyed.join(stored(leaks.select("_key").distinct()), "_key", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ids = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.default_vocabulary(), decoded="text")
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
