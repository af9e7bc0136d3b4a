"""Distances and over-used terms against SQL, skybands against their definition."""

import random

import duckdb
import numpy as np

from tillwise.llm import source_divergence


def as_sql(docs):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    if docs:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", docs)
    return sorted(con.execute(source_divergence.DIVERGENCE_SQL).fetchall())


def test_report_equals_the_sql(spark):
    rng = random.Random(11)
    words = [a + b for a in ("Ab", "cd", "é", "Zß", "x") for b in "qrstuvwxyzABCDEFGHIJ"]
    docs = [(i, " ".join(rng.choices(words, [1 + (i % 5) * (j % 7) for j in range(len(words))], k=rng.randint(0, 60))) + "1!",
             rng.choice(["en", "fr", None]), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(400)]
    docs += [(1000, None, "en", "quiet"), (1001, "Abq " * 5000, "en", "loud"), (1002, "one", "rare", "a"),
             (1003, "two", "rare", "b"), (1003, "two", "rare", "b")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, source string, item int")
    got = sorted(map(tuple, source_divergence.divergence(table.repartition(7)).collect()))
    assert got == as_sql(docs)
    assert {r[2] for r in got if r[1] == "quiet"} == {"pair"}
    assert [r[3:] for r in got if r[0] == "rare"] == [("b", 0, 1), ("a", 0, 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence.divergence(docs).count() == 0


def test_skybands_hold_the_terms_with_few_dominators():
    rng = np.random.default_rng(2)
    for spread, k in ((5, 3), (1000, 10), (40, 1)):
        group, language = rng.integers(0, spread, (2, 900))
        term = np.array([b"%06d" % x for x in rng.permutation(900)], object)
        dominators = ((group[:, None] >= group) & (language[:, None] <= language) & (term[:, None] < term)).sum(axis=0)
        kept = source_divergence.skyband(group, language, term, k)
        assert sorted(kept) == list(np.flatnonzero(dominators < k))


def test_shares_are_exact_beyond_64_bit_products():
    rng = random.Random(4)
    pairs = [(rng.randint(1, 10 ** 14), rng.randint(10 ** 14, 9 * 10 ** 15)) for _ in range(200)] + [(7, 7)]
    got = source_divergence.shares(*np.array(pairs).T)
    assert got.tolist() == [1 + 10 ** 9 * a // b for a, b in pairs]
