"""Vector codes against a plain search of all entries."""

import hashlib

import numpy as np

from tabloom.llm import vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same codebooks and codes from distances to every entry."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = np.array([[int(np.floor(4096.0 * x)) for x in r[1]] for r in kept], dtype=np.int64)
    cut = vectors.reshape(len(kept), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()

    def nearest(p):
        distance = ((cut[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        for p in range(parts):
            at = nearest(p)[0]
            for e in set(at.tolist()):
                mine = cut[at == e, p]
                books[p, e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    found = [nearest(p) for p in range(parts)]
    errors = sum(f[1] for f in found)
    sums = {}
    for r, e in zip(kept, errors.tolist()):
        sums[r[2]] = sums.get(r[2], 0) + e
    return books, {r[0]: (bytes(int(f[0][i]) for f in found), int(errors[i]), sums[r[2]]) for i, r in enumerate(kept)}


def test_codes_match_a_search_of_all_entries(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [float(np.float32(x)) for x in rng.normal(0, 0.2, 32)], int(rng.integers(4)) or None) for i in rng.permutation(900)]
    rows += [(1000 + i, rows[i % 7][1], 3) for i in range(300)]  # one label and few vectors have many rows
    rows += [(2000, None, 1), (2001, [], 1), (2002, [None] * 32, 1), (2003, [float("nan")] * 32, None), (2004, [float("-inf")] + [0.0] * 31, 2),
             (2005, [0.0] * 32, None), (2006, [0.5] * 16, 1)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    coded, books = vector_codes.compress_vectors(df)
    expected_books, expected = plain_codes([r for r in rows if r[1] is None or len(r[1]) == 32])
    assert np.array_equal(books.entries, expected_books)
    assert books.sha256() == hashlib.sha256(",".join(map(str, expected_books.ravel().tolist())).encode()).hexdigest()
    assert {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in coded.collect()} == expected
    restored = {r.vec_id: r.embedding for r in vector_codes.restore_vectors(coded, books).collect()}
    whole = np.floor(4096 * np.array(rows[5][1]))
    assert ((np.array(restored[rows[5][0]]) * 4096 - whole) ** 2).sum() == expected[rows[5][0]][1]


def test_equal_distances_take_the_first_entry():
    entries = np.array([[5, 0], [0, 5], [0, -5], [5, 0], [100, 100]])
    found, distance = vector_codes.nearest_entries(np.array([[0, 0], [5, 5], [90, 90], [5, 0]]), entries)
    assert found.tolist() == [0, 0, 4, 0] and distance.tolist() == [25, 25, 200, 0]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.entries.size == 0
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 10, None), (2, [-0.25] * 10, None)], schema))
    assert sorted((r.vec_id, r.code.hex(), r.error) for r in coded.collect()) == [(1, "00" * 8, 0), (2, "0101010101000000", 0)]
