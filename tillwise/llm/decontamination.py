"""Benchmark decontamination with a distributed positional inverted index.

``index_documents`` makes one pass over the corpus and keeps, per document,
its word count and the runs of words that could take part in a match: a
window of consecutive benchmark words can only occur inside a run of words
that all appear in windows of that length. ``postings`` turns those runs into
term, document and position.

``phrase_matches`` starts every window from its rarest term, shifts that
term's postings by the term's offset in the passage, and intersects the
shifted lists with those of the other terms, which gives the exact
occurrences. ``proximity_matches`` finds passages whose rarest terms occur
close together in any order, also between foreign words. For it the index
lists every position of the terms that ``choose_terms`` picked from all words
of the corpus.

Defined results: null text has no words and is clean; a passage without words
matches nothing; repeated passages match once per ``item_id``; a passage
shorter than a window is one window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import stored

WINDOW_WORDS = 13
MAX_VOCABULARY = 500_000
NEAR_TERMS = 4

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def match_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _term(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def passage_terms(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct benchmark passage: ``item_id`` as text, ``passage``, window ``length``,
    ``words`` and their ``terms``."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [match_words(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([min(len(w), window) for w in words], pa.int32()),
                pa.array([[x.decode("utf-8", "replace") for x in w] for w in words], pa.list_(pa.string())),
                pa.array([[_term(x) for x in w] for w in words], pa.list_(pa.int64()))],
                ["item_id", "length", "words", "terms"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return (items.mapInArrow(per_batch, "item_id string, length int, words array<string>, terms array<long>")
            .filter("length > 0").withColumn("passage", F.xxhash64("item_id", "terms"))
            .dropDuplicates(["passage"]))


def _vocabularies(passages: DataFrame) -> dict[int, frozenset[bytes] | None]:
    """Per window length, the words of such windows; None (every word) beyond the size bound."""
    words = passages.select("length", F.explode("words").alias("word")).distinct()
    found = words.limit(MAX_VOCABULARY + 1).collect()
    if len(found) > MAX_VOCABULARY:
        return {r["length"]: None for r in passages.select("length").distinct().collect()}
    result: dict[int, set[bytes]] = {}
    for length, word in found:
        result.setdefault(length, set()).add(word.encode())
    return {length: frozenset(words) for length, words in result.items()}


def _matchable_runs(words: list[bytes], vocabularies: dict) -> list[tuple[int, int]]:
    keep = bytearray(len(words))
    for length, vocabulary in vocabularies.items():
        known = bytes(len(words)).replace(b"\0", b"\1") if vocabulary is None else \
            bytes(map(vocabulary.__contains__, words))
        for run in re.finditer(b"\1{%d,}" % length, known):
            keep[run.start():run.end()] = run.group()
    return [run.span() for run in re.finditer(b"\1+", keep)]


def count_terms(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``term`` and ``frequency`` in the documents of every passage word that occurs there."""
    vocabularies = _vocabularies(passages).values()
    vocabulary = None if None in vocabularies else frozenset().union(*vocabularies)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([_term(w) for w in counts], pa.int64()),
                                                pa.array(counts.values(), pa.int64())], ["term", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                words = match_words(text.as_py())
                counts.update(words if vocabulary is None else filter(vocabulary.__contains__, words))
                if len(counts) > MAX_VOCABULARY:
                    yield taken()
        yield taken()

    return docs.select("text").mapInArrow(per_task, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("frequency"))


def choose_terms(docs: DataFrame, passages: DataFrame, n_terms: int = NEAR_TERMS) -> DataFrame:
    """``passage``, ``term`` and ``word``: of every passage, the ``n_terms`` rarest terms that occur in the documents.

    A passage of which fewer terms occur, though it has more, is left out.
    """
    by_rarity = Window.partitionBy("passage").orderBy("frequency", "term")
    own = passages.select("passage", F.least(F.size(F.array_distinct("terms")), F.lit(n_terms)).alias("wanted"),
                          F.explode(F.arrays_zip("terms", "words")).alias("x"))
    terms = own.select("passage", "wanted", F.col("x.terms").alias("term"), F.col("x.words").alias("word"))
    chosen = (terms.dropDuplicates(["passage", "term"]).join(count_terms(docs, passages), "term")
              .withColumn("rank", F.row_number().over(by_rarity)).filter("rank <= wanted")
              .withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("passage"))).filter("found = wanted"))
    return stored(chosen.select("passage", "term", "word", "wanted"), "chosen_terms")


def index_documents(docs: DataFrame, passages: DataFrame, chosen: DataFrame) -> DataFrame:
    """``row`` (one per document row), ``doc_id``, ``n_words``, ``runs`` of matchable words and ``marks``,
    the positions of the ``chosen`` terms."""
    vocabularies = _vocabularies(passages)
    found = chosen.select("word").distinct().limit(MAX_VOCABULARY + 1).collect()
    marked = frozenset(r["word"].encode() for r in found) if len(found) <= MAX_VOCABULARY else None
    mark_type = pa.list_(pa.struct([("position", pa.int32()), ("term", pa.int64())]))
    run_type = pa.list_(pa.struct([("start", pa.int32()), ("terms", pa.list_(pa.int64()))]))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, marks = [], [], []
            for text in batch.column(2):
                words = match_words(text.as_py())
                counts.append(len(words))
                runs.append([{"start": a, "terms": [_term(w) for w in words[a:b]]}
                             for a, b in _matchable_runs(words, vocabularies)])
                marks.append([{"position": i, "term": _term(w)} for i, w in enumerate(words)
                              if marked is None or w in marked])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(runs, run_type),
                 pa.array(marks, mark_type)], ["row", "doc_id", "n_words", "runs", "marks"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return stored(rows.mapInArrow(
        per_batch, "row long, doc_id long, n_words long, runs array<struct<start:int, terms:array<long>>>, "
        "marks array<struct<position:int, term:long>>"),
        "document_index")


def _runs(index: DataFrame) -> DataFrame:
    return index.select("row", F.explode("runs").alias("run")).select("row", "run.start", "run.terms")


def postings(index: DataFrame) -> DataFrame:
    """``term``, ``row``, ``start`` of the run and ``position`` of every matchable word."""
    return _runs(index).select("row", "start", F.posexplode("terms").alias("at", "term")).select(
        "term", "row", "start", (F.col("start") + F.col("at")).alias("position"))


def _passage_positions(passages: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Every term of every passage with its offset and its number of postings (0 if none)."""
    positions = passages.select("passage", "length", F.size("terms").alias("n_terms"),
                                F.posexplode("terms").alias("offset", "term"))
    return positions.join(frequencies, "term", "left").fillna(0, ["frequency"])


def _rarest_terms(positions: DataFrame) -> DataFrame:
    """The rarest term of every window; windows with a term that never occurs are left out."""
    starts = Window.partitionBy("passage").orderBy("offset")
    result = None
    for length in [r[0] for r in positions.select("length").distinct().collect()]:
        span = starts.rowsBetween(0, length - 1)
        own = (positions.filter(F.col("length") == length)
               .withColumn("rarest", F.min(F.struct("frequency", "offset", "term")).over(span))
               .filter((F.col("offset") <= F.col("n_terms") - length) & (F.col("rarest.frequency") > 0))
               .select("passage", "rarest.offset", "rarest.term").distinct())
        result = own if result is None else result.union(own)
    return result


def _exact_spans(candidates: DataFrame) -> DataFrame:
    """Spans where the passage, laid on the document at ``shift``, agrees for a whole window."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                first = max(r["start"], r["shift"])
                last = min(r["start"] + len(r["terms"]), r["shift"] + len(r["passage_terms"]))
                equal = np.array(r["terms"][first - r["start"]:last - r["start"]]) == \
                    np.array(r["passage_terms"][first - r["shift"]:last - r["shift"]])
                out += [(r["row"], r["item_id"], first + m.start(), first + m.end())
                        for m in re.finditer(b"\1{%d,}" % r["length"], equal.tobytes())]
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32())],
                ["row", "item_id", "begin", "end"])

    return candidates.mapInArrow(per_batch, "row long, item_id string, begin int, end int")


def phrase_matches(index: DataFrame, passages: DataFrame) -> DataFrame:
    """``row``, ``item_id`` and the word span ``begin`` to ``end`` of every exact occurrence."""
    listed = postings(index)
    terms = passages.select(F.explode("terms").alias("term")).distinct()
    frequencies = listed.join(terms, "term", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("frequency"))
    rarest = stored(_rarest_terms(stored(_passage_positions(passages, frequencies), "passage_positions")),
                    "rarest_terms") if passages.take(1) else None
    if rarest is None:
        return index.sparkSession.createDataFrame([], "row long, item_id string, begin int, end int")
    shifted = listed.join(rarest, "term").select(
        "row", "start", "passage", (F.col("position") - F.col("offset")).alias("shift")).distinct()
    own = passages.select("passage", "item_id", "length", F.col("terms").alias("passage_terms"))
    return _exact_spans(shifted.join(own, "passage").join(_runs(index), ["row", "start"])).distinct()


def _meets(marks: list[dict], wanted: int, within: int) -> bool:
    """Whether ``wanted`` different terms lie within a span of so many words."""
    inside: Counter = Counter()
    first = 0
    marks = sorted((m["position"], m["term"]) for m in marks)
    for position, term in marks:
        inside[term] += 1
        while marks[first][0] <= position - within:
            inside[marks[first][1]] -= 1
            if not inside[marks[first][1]]:
                del inside[marks[first][1]]
            first += 1
        if len(inside) == wanted:
            return True
    return False


def proximity_matches(index: DataFrame, passages: DataFrame, chosen: DataFrame) -> DataFrame:
    """``row`` and ``item_id`` where the passage's chosen terms lie within a span of twice its words."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [_meets(marks.as_py(), wanted.as_py(), within.as_py()) for marks, wanted, within in
                    zip(batch["marks"], batch["wanted"], batch["within"])]
            yield batch.select(["row", "item_id"]).filter(pa.array(near, pa.bool_()))

    listed = index.select("row", F.explode("marks").alias("mark")).select("row", "mark", F.col("mark.term").alias("term"))
    met = (listed.join(chosen.select("passage", "term", "wanted"), "term").groupBy("row", "passage")
           .agg(F.collect_list("mark").alias("marks"), F.first("wanted").alias("wanted"),
                F.count_distinct("term").alias("n_terms")).filter("n_terms = wanted"))
    own = passages.select("passage", "item_id", (2 * F.size("terms")).alias("within"))
    return met.join(own, "passage").select("row", "item_id", "marks", "wanted", "within").mapInArrow(
        per_batch, "row long, item_id string").distinct()


def _union_length(spans):
    """Words covered by begin-sorted spans."""
    def step(seen, span):
        start = F.greatest(seen["end"], span["begin"])
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"),
                        (seen["total"] + F.greatest(span["end"] - start, F.lit(0))).alias("total"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")), step)["total"]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, the sorted ``items`` that occur, ``contaminated``, and
    the sorted ``near_items`` whose rarest terms occur close together.

    A document is contaminated when words inside occurrences are at least 5% of its words.
    """
    passages = stored(passage_terms(benchmark, window), "passages")
    chosen = choose_terms(docs, passages)
    index = index_documents(docs, passages, chosen)
    near = proximity_matches(index, passages, chosen).groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("near_items"))
    hits = phrase_matches(index, passages).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    found = hits.select("row", _union_length(F.col("spans")).cast("long").alias("n_hit"), "items")
    return (index.select("row", "doc_id", "n_words").join(found, "row", "left").join(near, "row", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("near_items", F.coalesce("near_items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .drop("row"))
