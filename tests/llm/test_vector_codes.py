"""Codes, codebooks and errors against a plain quantiser that compares every part with every entry."""

import random

import numpy as np

from tillwise.llm import vector_codes


def plain(rows):
    """Codes and errors by trying all entries, from (id, vector, label)."""
    kept = sorted((i, v, label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    parts = np.floor(np.array([v for _, v, _ in kept]) * 256).astype(int).reshape(len(kept), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()

    def distances():
        return ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(2):
        chosen = distances().argmin(axis=2)
        for p in range(16):
            for e in set(chosen[:, p]):
                books[p, e] = parts[chosen[:, p] == e, p].sum(axis=0) // (chosen[:, p] == e).sum()
    chosen, errors = distances().argmin(axis=2), distances().min(axis=2).sum(axis=1)
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    return books, [(i, "".join(f"{x:02x}" for x in c), e, by_label[label])
                   for (i, _, label), c, e in zip(kept, chosen, errors)]


def test_codes_equal_a_full_comparison(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.01, 0.0, 0.004, 0.01]) if i % 3 else rng.gauss(0, 0.2) for _ in range(32)],
             rng.choice([1, 2, None])) for i in range(400)]
    rows += [(400, None, 1), (401, [None] + [0.0] * 31, 1), (402, [float("nan")] * 32, 2), (403, [float("inf")] * 32, 2)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    want_books, want = plain([(i, v and [None if x is None else float(np.float32(x)) for x in v], x_) for i, v, x_ in rows])
    codes, books = vector_codes.compress(table)
    assert sorted(map(tuple, codes.collect())) == want
    assert (books == want_books).all()


def test_search_trees_find_the_lowest_nearest_entry():
    rng = np.random.default_rng(1)
    for spread, size in ((2, 64), (40, 64), (1, 64), (1000, 5), (30, 1)):
        entries = rng.integers(-spread, spread + 1, (size, 4))
        queries = rng.integers(-2 * spread, 2 * spread + 1, (2000, 4))
        best = np.full(len(queries), np.iinfo(np.int64).max)
        vector_codes.Gnat(entries).search(queries, best)
        distances = ((queries[:, None] - entries) ** 2).sum(axis=2)
        assert (best % 64 == distances.argmin(axis=1)).all() and (best // 64 == distances.min(axis=1)).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, _ = vector_codes.compress(spark.createDataFrame([], schema))
    assert codes.count() == 0
    rows = [(1, [0.5] * 20, None), (1, [0.5] * 20, None), (2, [0.5], 3), (3, [], 3), (4, [3e38] * 20, 3), (5, None, 3)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, schema))
    got = {r["vec_id"]: r["error"] for r in codes.collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0} and books.shape == (16, 5, 2) and books.max() == vector_codes.LIMIT
