"""Fingerprints, links and groups against brute force."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tillwise.llm import simhash
from tillwise.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_bitwise_majorities():
    rng = random.Random(1)
    texts = [None, "", " \n ", "One", "a b c d", "É\xa0x Y\tz  W v", "word " * 3000,
             " ".join(rng.choice("the of and To Is") for _ in range(900))]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def smallest_reachable(values, near):
    groups = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(values[a], values[b]) and groups[b] < groups[a]:
                    groups[a], changed = groups[b], True
    return groups


@pytest.mark.parametrize("n_blocks", range(6, 12))
def test_groups_hold_everything_reachable_within_four_bits(spark, monkeypatch, n_blocks):
    monkeypatch.setattr(simhash, "block_count", lambda n_prints, max_bits: n_blocks)
    rng = random.Random(7)
    prints = {}
    for centre in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints[len(prints)] = value
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                value ^= 1 << bit
    want = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    table = spark.createDataFrame([(k, simhash._signed(v)) for k, v in prints.items()],
                                  "doc_id long, fingerprint long")
    linked = simhash.link_fingerprints(table)
    got = table.join(linked, F.col("fp") == F.col("fingerprint"))
    assert {r.doc_id: r.component for r in got.collect()} == want


def test_larger_tables_get_longer_keys():
    counts = [simhash.block_count(10 ** e, 4) for e in range(11)]
    assert counts == sorted(counts) and counts[0] == 6 and counts[10] > counts[6]


def test_odd_rows_and_extra_columns(spark):
    docs = spark.createDataFrame([(5, None, 1), (3, "", 2), (9, "a b c d e f", 3), (8, "a b c d e f", 3)],
                                 "doc_id long, text string, component long")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got[5] == got[3] == ("0" * 16, 3) and got[9] == got[8] and got[9][1] == 8
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == {3, 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark):
    copies = "one two three four five six seven eight nine ten"
    rows = [(None, "a unique text without an id and some more words", "x"), (7, copies, "x"), (7, copies, "x"),
            (7, copies, "y"), (None, copies, "x"), (7, "another text of its own under the same id as before", "x"),
            (None, None, None), (None, None, None)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, component string"))
    got = sorted((r.text or "", r.doc_id) for r in kept.collect())
    assert [t for t, _ in got] == sorted({r[1] or "" for r in rows}) and dict(got)[copies] == 7


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(104, 200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {
        **{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(9)}, 200: 100}
