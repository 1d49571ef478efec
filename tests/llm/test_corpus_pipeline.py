"""Every stage of the corpus pipeline on small made-up documents, with missing and repeated ids and odd texts."""

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = made_up(900, 30)
    labelled = [(1000 + i, made_up(2000 + i, 25) + (" you are an idiot" if i % 4 == 0 else " you are kind")) for i in range(200)]
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(d, None, int(i % 4 == 0)) for i, (d, _) in enumerate(labelled)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    passage = made_up(901, 60)
    texts = [*labelled, (1, made_up(1, 40)), (1, made_up(2, 40)), (None, made_up(3, 40)), (None, made_up(4, 40)), (2, made_up(5, 40)), (3, made_up(5, 40)),
             (3, made_up(5, 40)), (4, f"{made_up(6, 20)} {passage} {made_up(7, 20)}"), (5, f"{made_up(8, 20)} {passage}"), (6, f"{made_up(9, 9)} {item}"),
             (None, f"{made_up(10, 9)} {item.upper()}"), (7, None), (8, ""), (9, made_up(11, 20_000)), (10, "a stupid idiot, you idiot " + made_up(12, 5))]
    spark.createDataFrame([(d, t, None, "s", len(t or "")) for d, t in texts], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder


def kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.schema == docs.schema
    return {(r.doc_id, r.text) for r in found.collect()}, {(r.doc_id, r.text) for r in docs.collect()}, found.count()


def test_toxic_documents_go(spark, folder):
    found, all_docs, _ = kept(spark, folder, corpus_pipeline.drop_toxic)
    gone = all_docs - found
    assert all("idiot" in t for _, t in gone) and len(gone) > 40 and (10, "a stupid idiot, you idiot " + made_up(12, 5)) in gone


def test_one_of_each_group_of_copies_stays_with_or_without_ids(spark, folder):
    found, all_docs, n = kept(spark, folder, corpus_pipeline.drop_near_copies)
    assert len(found) == n == len(all_docs) - 2  # documents 2 and 3 are copies, and so are the two without words
    assert {(1, made_up(1, 40)), (1, made_up(2, 40)), (None, made_up(3, 40)), (None, made_up(4, 40))} <= found


def test_repeated_passages_are_cut(spark, folder):
    found, all_docs, _ = kept(spark, folder, corpus_pipeline.cut_repeated_passages)
    assert {(4, f"{made_up(6, 20)} {made_up(7, 20)}"), (5, made_up(8, 20)), (7, None), (8, ""), (9, made_up(11, 20_000))} <= found


def test_benchmark_leaks_go_and_others_of_the_same_id_stay(spark, folder):
    found, all_docs, _ = kept(spark, folder, corpus_pipeline.drop_benchmark_leaks)
    assert all_docs - found == {(6, f"{made_up(9, 9)} {made_up(900, 30)}"), (None, f"{made_up(10, 9)} {made_up(900, 30).upper()}")}


def test_the_whole_pipeline_encodes_what_is_left(spark, folder):
    found = {(r.doc_id, r.text): r for r in corpus_pipeline.run(spark, folder).collect()}
    assert (1, made_up(1, 40)) in found and (4, f"{made_up(6, 20)} {made_up(7, 20)}") in found and not any("idiot" in (t or "") for _, t in found)
    assert all(r.n_tokens == len(r.token_ids) and (r.n_tokens > 0) == bool(r.text) for r in found.values())
