"""How far each source's word choice departs from its language and from the other sources.

Every language keeps the terms found in at least ``MIN_DOCUMENTS`` of its
documents. A term's share in a (language, source) group, and in the whole
language, is its smoothed frequency in billionths, rounded down. Sources of a
language are compared by the sum of the differences of their shares, and each
source's most over-used terms are ranked by the excess over the language.

A term ranks before another for certain if it has no fewer occurrences in the
group, no more in the language and comes first in text order: it dominates the
other. So only terms with fewer than k dominators, the k-skyband, can be among
the first k. Each task keeps the skyband of the terms it holds, the merged
skybands are cut again, and only what is left is ranked by exact values.

The tasks hold one number per source, and the result has one row for each pair
of sources of a language, so that table is the square root of the result.

Defined results: null text, language or source counts as empty text; a group
without terms, or a language that keeps none, is at distance 0 from the others
or at that of its smoothed shares, and has no over-used terms; repeated rows
count each time; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import stored, text_or_empty

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5

# Bytes that separate terms become spaces and A-Z lower case; bytes of other characters stay.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The kept terms: ``lang``, ``term``, ``n`` and the occurrences in each source that has it.

    Tasks add up their own documents first, so a frequent term or a large
    source moves as one row per task.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def taken() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_docs) in found.items():
                size = len(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64()),
                     pa.array([n_docs[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "n_docs"])
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                words = terms(text.as_py())
                n, n_docs = found[lang.as_py(), source.as_py()]
                held -= len(n)
                n.update(words)
                n_docs.update(set(words))
                held += len(n)
                if held > 500_000:
                    yield from taken()
                    held = 0
        yield from taken()

    partial = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"),
                          text_or_empty().cast("binary").alias("text")).mapInArrow(
        per_task, "lang string, source string, term binary, n long, n_docs long")
    return (partial.repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"),
                                         F.collect_list(F.struct("source", "n")).alias("by_source"))
            .filter(F.col("n_docs") >= min_documents).select("lang", "term", "n", "by_source"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) for count <= total, by long division, so that no product overflows."""
    digits = np.zeros(np.broadcast(count, total).shape, np.int64)
    for _ in range(3):
        count = count * 1000
        digits, count = digits * 1000 + count // total, count % total
    return digits + 1


def skyband(in_group: np.ndarray, in_language: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the terms that fewer than ``k`` others dominate.

    Terms are taken in an order in which dominators come first. Comparing with
    the terms kept so far is enough: of a term's dominators, the first k in
    that order have too few dominators themselves to have been left out.
    """
    place = np.empty(len(term), np.int64)
    place[np.argsort(term)] = np.arange(len(term))
    order = np.lexsort((place, in_language, -in_group))
    kept = order[:0]
    for start in range(0, len(order), 256):
        block = order[start:start + 256]
        rivals = np.concatenate([kept, block])[:, None]
        dominators = ((in_group[rivals] >= in_group[block]) & (in_language[rivals] <= in_language[block])
                      & (place[rivals] < place[block])).sum(axis=0)
        kept = np.concatenate([kept, block[dominators < k]])
    return kept


class _Skybands:
    """The skyband of each group's terms, as far as they were added."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.rows: dict[tuple, list[np.ndarray]] = defaultdict(list)  # count in group, in language, value; term
        self.cut_at: dict[tuple, int] = defaultdict(lambda: 8192)

    def add(self, group: tuple, numbers: np.ndarray, term: np.ndarray) -> None:
        self.rows[group].append((numbers, term))
        if sum(len(t) for _, t in self.rows[group]) > self.cut_at[group]:
            self.cut_at[group] = 8192 + 2 * len(self.cut(group)[1])

    def cut(self, group: tuple) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.concatenate([n for n, _ in self.rows[group]], axis=1)
        term = np.concatenate([t for _, t in self.rows[group]])
        kept = skyband(numbers[0], numbers[1], term, self.k)
        self.rows[group] = [(numbers[:, kept], term[kept])]
        return self.rows[group][0]

    def batches(self) -> Iterator[pa.RecordBatch]:
        for lang, source in list(self.rows):
            numbers, term = self.cut((lang, source))
            yield _rows(lang, source, term, *numbers)


RESULT = "lang string, source string, item binary, in_group long, in_language long, value long"


def _rows(lang: str, source: str, items, in_group, in_language, value) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(items), pa.string()), pa.array([source] * len(items), pa.string()),
         pa.array(items, pa.binary()), *(pa.array(c, pa.int64()) for c in (in_group, in_language, value))],
        ["lang", "source", "item", "in_group", "in_language", "value"])


def _compare(kept: DataFrame, totals: dict[str, tuple[int, dict[str, int]]], k: int) -> DataFrame:
    """Each task's share of the distances between sources (``in_group`` null), and its skybands."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = {lang: {s: i for i, s in enumerate(sources)} for lang, (_, sources) in totals.items()}
        per_source = {lang: np.array([*sources.values()], np.int64) + SMOOTHING * n_terms
                      for lang, (n_terms, sources) in totals.items()}
        distance = {lang: np.zeros((len(c), len(c)), np.int64) for lang, c in column.items()}
        bands = _Skybands(k)
        for batch in batches:
            by_lang = defaultdict(list)
            for row, lang in enumerate(batch.column(0).to_pylist()):
                by_lang[lang].append(row)
            for lang, rows in by_lang.items():
                of = column[lang]
                step = max(1, 1_000_000 // len(of))
                for part in (rows[i:i + step] for i in range(0, len(rows), step)):
                    taken = batch.take(pa.array(part))
                    counts = np.zeros((len(part), len(of)), np.int64)
                    for row, found in enumerate(taken.column(3).to_pylist()):
                        for x in found:
                            counts[row, of[x["source"]]] = x["n"]
                    term = np.array(taken.column(1).to_pylist(), object)
                    in_language = taken.column(2).to_numpy()
                    share = shares(counts + SMOOTHING, per_source[lang])
                    usual = shares(in_language + SMOOTHING, np.int64(
                        per_source[lang].sum() - SMOOTHING * totals[lang][0] * (len(of) - 1)))
                    for source, i in of.items():
                        distance[lang][i] += np.abs(share - share[:, i:i + 1]).sum(axis=0)
                        over = np.flatnonzero((counts[:, i] > 0) & (share[:, i] > usual))
                        if len(over):
                            bands.add((lang, source), np.stack(
                                [counts[over, i], in_language[over], share[over, i] - usual[over]]), term[over])
        yield from bands.batches()
        for lang, sums in distance.items():
            names = [s.encode() for s in column[lang]]
            for source, i in column[lang].items():
                none = [None] * len(names)
                yield _rows(lang, source, names, none, none, sums[i])

    return kept.mapInArrow(per_task, RESULT)


def _merge_skybands(terms_found: DataFrame, k: int) -> DataFrame:
    """One skyband per group out of those of all tasks."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _Skybands(k)
        for batch in batches:
            groups = defaultdict(list)
            for row, group in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                groups[group].append(row)
            for group, rows in groups.items():
                taken = batch.take(pa.array(rows))
                bands.add(group, np.stack([taken.column(i).to_numpy() for i in (3, 4, 5)]),
                          np.array(taken.column(2).to_pylist(), object))
        yield from bands.batches()

    return terms_found.repartition("lang", "source").mapInArrow(per_task, RESULT)


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has the distance to every other source of the language, part
    ``term`` the ``top_terms`` terms whose share most exceeds the language's.
    """
    kept = stored(count_terms(docs, min_documents), "kept_terms")
    groups = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source")).distinct()
    of_source = (kept.select("lang", F.explode("by_source").alias("x")).groupBy("lang", F.col("x.source").alias("source"))
                 .agg(F.sum("x.n").alias("n")))
    of_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = stored(groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
                    .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"),
                            F.coalesce("n_terms", F.lit(0)).alias("n_terms")), "source_totals")
    totals: dict[str, tuple[int, dict[str, int]]] = {}
    for r in groups.filter("n_terms > 0").collect():
        totals.setdefault(r["lang"], (r["n_terms"], {}))[1][r["source"]] = r["n"]

    compared = stored(_compare(kept, totals, top_terms), "source_comparison")
    sums = (compared.filter("in_group is null").groupBy("lang", "source", F.col("item").cast("string").alias("item"))
            .agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source != item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    over_used = _merge_skybands(compared.filter("in_group is not null"), top_terms).select(
        "lang", "source", F.lit("term").alias("part"), F.col("item").cast("string").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.union(over_used).withColumn("rank", F.row_number().over(order))
            .filter((F.col("part") == "pair") | (F.col("rank") <= top_terms)))


# DuckDB SQL that states the result over the documents table.
DIVERGENCE_SQL = r"""
WITH found AS (
    SELECT rowid AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT row_number() OVER () AS rowid, * FROM documents)
),
language AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM found GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
),
of_language AS (SELECT lang, sum(n)::HUGEINT AS total, count(*)::HUGEINT AS v FROM language GROUP BY lang),
counted AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM found SEMI JOIN language USING (lang, term)
            GROUP BY lang, source, term),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
of_group AS (SELECT g.lang, g.source, coalesce(sum(c.n), 0)::HUGEINT AS total
             FROM groups g LEFT JOIN counted c USING (lang, source) GROUP BY g.lang, g.source),
shares AS (
    SELECT g.lang, g.source, l.term, coalesce(c.n, 0) AS n,
           1 + 1000000000 * (coalesce(c.n, 0) + 5) // (g.total + 5 * o.v) AS p,
           1 + 1000000000 * (l.n + 5) // (o.total + 5 * o.v) AS q
    FROM of_group g JOIN language l USING (lang) JOIN of_language o USING (lang)
    LEFT JOIN counted c ON c.lang = g.lang AND c.source = g.source AND c.term = l.term
),
distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY a.lang, a.source, b.source
),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
