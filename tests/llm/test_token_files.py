"""Files of token ids: exact round trips against the tokenizers library."""

import numpy as np
import pytest

from tabloom.llm import token_files


@pytest.mark.parametrize("ids", [[], [5], [3] * 1000, [1, 2] * 500, list(range(300)), "random"])
def test_compressed_ids_come_back_whole_and_in_part(ids):
    rng = np.random.default_rng(1)
    ids = np.array(rng.zipf(1.4, 20_000) % 500 if ids == "random" else ids, np.uint32)
    grammar = token_files.compress_ids(ids)
    assert np.array_equal(grammar.ids_between(0, len(ids)), ids)
    for start in rng.integers(0, len(ids) + 1, 30).tolist():
        stop = int(rng.integers(start, len(ids) + 1))
        assert np.array_equal(grammar.ids_between(start, stop), ids[start:stop])
    if len(ids) > 900:
        assert len(grammar.symbols) < 0.8 * len(ids) and int(grammar.lengths.max()) > 2


TEXTS = ["The cat sat, on THE mat.", None, "", " \n\t ", "é É H̱ẖ é.", "<|startoftext|> a<|endoftext|>b", "don't WE'LL. 12ab, x.. ,. 'S", "a\x1cb\x85c D　e",
         "İ ΣΑΣ ß ﬁ 日本語。 👍🏽", "word " * 5000, "x" * 3000, "a.b. c,d, ...e."]


def test_written_ids_equal_those_of_the_library(spark, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(token_files.default_tokenizer())
    rng = np.random.default_rng(2)
    letters = list("aBhHtT.,'! \n<|sS12é̱́̈ ß日")
    texts = TEXTS + ["".join(rng.choice(letters, rng.integers(1, 80))) for _ in range(400)]
    rows = [(i * 3, t, "x", -1) for i, t in enumerate(texts)] + [(None, "no id", "x", 0), (6, "the same id", None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(7)
    token_files.write_tokens(df, token_files.default_tokenizer(), f"{tmp_path}/ids")
    start = 0
    found = sorted(token_files.read_tokens(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    assert [r.doc_id for r in found] == [r[0] for r in expected]
    for r, (_, text, *_) in zip(found, expected):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1] and r.start == start
        start += len(ids)
    some = token_files.read_tokens(spark, f"{tmp_path}/ids", 30, 60).collect()
    assert sorted(some, key=lambda r: r.start) == [r for r in found if r.doc_id is not None and 30 <= r.doc_id <= 60]


def test_no_documents_give_no_rows(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), token_files.default_tokenizer(), f"{tmp_path}/ids")
    assert token_files.read_tokens(spark, f"{tmp_path}/ids").count() == 0
