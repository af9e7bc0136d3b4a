"""Quality rules: per-document text statistics and a learned decision list.

``text_statistics`` describes each document with built-in column functions.
``learn_decision_list`` fits ordered rejection rules to labelled statistics by
sequential covering: a rule grows by the threshold condition with the highest
information gain, is pruned on rows held back from growing, and the rows it
covers are set aside before the next rule grows. The list is applied as one
ordered conditional expression.

Defined results: a null text counts as empty; an empty text has zero
statistics and fails the base rule (fewer than 50 words). Without labelled
rows of both classes the list is empty and only the base rule rejects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import let, space_words, stored, text_or_empty

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5


@dataclass(frozen=True)
class Condition:
    """``feature`` at least (or below) ``threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction that rejects, with its precision on the rows it was grown on."""

    conditions: tuple[Condition, ...]
    precision: float

    def column(self) -> Column:
        result = self.conditions[0].column()
        for c in self.conditions[1:]:
            result = result & c.column()
        return result


def _repeated_window_words(words: Column) -> Column:
    """Words lying in any three-word window that occurs at least twice in the text.

    Each window becomes one long: its hash rounded down to a multiple of the
    word count, plus its position. In sorted order equal windows are
    neighbours, and the positions of such neighbours, sorted, give the size
    of the union of their three-word spans.
    """
    def union_of_spans(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def of_words(w: Column) -> Column:
        n = F.size(w)

        def in_equal_windows(keys: Column) -> Column:
            repeated = F.filter(keys, lambda k, i: (F.get(keys, i + 1) < k - k % n + n)
                                | (F.get(keys, i - 1) >= k - k % n))
            return let(F.sort_array(F.transform(repeated, lambda k: k % n)), union_of_spans)

        def key(first: Column, i: Column) -> Column:
            h = F.shiftrightunsigned(F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)), 2)
            return h - h % n + i

        starts = F.slice(w, 1, F.greatest(n - 2, F.lit(0)))
        return F.when(n < 4, F.lit(0)).otherwise(let(F.sort_array(F.transform(starts, key)), in_equal_windows))

    return let(words, of_words)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the whole-text counts named in ``STATISTICS`` (all long).

    Columns of the same names already in ``docs`` are replaced.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        _repeated_window_words(w).cast("long").alias("n_repeat_words"))

    def kept_chars(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")

    base = docs.drop(*STATISTICS)
    return base.withColumns({
        "_counts": let(space_words(text), counts),
        "n_symbols": kept_chars(f"[^{SYMBOLS}]+"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_capitals": kept_chars("[^A-Z]+"),
    }).select(*base.columns, "_counts.*", "n_symbols", "n_dup_lines", "n_capitals")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | \
        (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))


def _shares() -> dict[str, Column]:
    """Length-independent features of the rules, from the statistics."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
        "capital_share": F.col("n_capitals") / chars,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
    }


def with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns(_shares())


def _gain(rejected: int, kept: int, rejected0: int, kept0: int) -> float:
    """First-order inductive gain of narrowing (rejected0, kept0) to (rejected, kept)."""
    if not rejected:
        return 0.0
    return rejected * (math.log2(rejected / (rejected + kept))
                       - math.log2(rejected0 / (rejected0 + kept0)))


def _bin(name: str, cuts: list[float]) -> Column:
    """How many of the ascending ``cuts`` the feature reaches."""
    return F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col(name)))


def _candidate_counts(rows: DataFrame, names: list[str]) -> dict:
    """Label counts per feature and threshold bin, in one aggregate of bounded size."""
    bins = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"bin_{n}").alias("bin")) for n in names])
    counted = (rows.select("_reject", F.explode(bins).alias("b"))
               .groupBy("b.feature", "b.bin").agg(
                   F.sum("_reject").alias("r"), F.sum(1 - F.col("_reject")).alias("k")))
    return {(r["feature"], r["bin"]): (r["r"], r["k"]) for r in counted.collect()}


def _best_condition(counts: dict, cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    best: tuple[float, Condition | None] = (0.0, None)
    for name, values in cuts.items():
        per_bin = [counts.get((name, b), (0, 0)) for b in range(len(values) + 1)]
        total = tuple(map(sum, zip(*per_bin)))
        for i, cut in enumerate(values, start=1):
            above = tuple(map(sum, zip(*per_bin[i:])))
            below = (total[0] - above[0], total[1] - above[1])
            for at_least, (r, k) in ((True, above), (False, below)):
                gain = _gain(r, k, *total)
                if gain > best[0] + 1e-9:
                    best = (gain, Condition(name, at_least, cut))
    return best


def _covered(rows: DataFrame, conditions: tuple[Condition, ...]) -> DataFrame:
    return rows.filter(Rule(conditions, 0.0).column()) if conditions else rows


def _pruned(rows: DataFrame, conditions: tuple[Condition, ...]) -> Rule | None:
    """The shortest prefix of ``conditions`` with the best worth (r - k) / (r + k) on ``rows``."""
    prefixes = [conditions[:n] for n in range(1, len(conditions) + 1)]
    sums = []
    for i, p in enumerate(prefixes):
        hit = Rule(p, 0.0).column()
        sums += [F.sum(F.when(hit, F.col("_reject")).otherwise(0)).alias(f"r{i}"),
                 F.sum(F.when(hit, 1).otherwise(0)).alias(f"n{i}")]
    row = rows.agg(*sums).first()
    best, worth = None, 0.0
    for i, p in enumerate(prefixes):
        r, n = row[f"r{i}"] or 0, row[f"n{i}"] or 0
        precision = r / n if n else 0.0
        if precision > worth + 1e-3:
            best, worth = Rule(p, precision), precision
    return best


def learn_decision_list(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                        min_precision: float = 0.9, min_covered: int = 5,
                        n_cuts: int = 64) -> list[Rule]:
    """Ordered rejection rules from rows with ``doc_id``, features and a 0/1 ``quality`` label.

    Every labelled row is used; only per-threshold label counts (features x
    cuts) reach the driver. A third of the rows, chosen by a hash of
    ``doc_id``, prunes the rules that the others grow. A rule must reject with
    ``min_precision`` on the pruning rows.
    """
    names = list(_shares())
    rows = labelled.filter(F.col("quality").isin(0, 1)).select(
        *names, (1 - F.col("quality")).cast("long").alias("_reject"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("_prune"))
    # Thresholds follow the distribution of each class, so a rare class is cut finely too.
    probabilities = [i / n_cuts for i in range(1, n_cuts)]
    quantiles = rows.groupBy("_reject").agg(*[
        F.percentile_approx(n, probabilities, 1000).alias(n) for n in names]).collect()
    if len(quantiles) < 2:
        return []
    cuts = {n: sorted({v for q in quantiles for v in q[n]}) for n in names}
    rows = stored(rows.withColumns({
        f"bin_{n}": _bin(n, values)
        for n, values in cuts.items()}), "quality_labels")
    rules: list[Rule] = []
    grow, prune = rows.filter(~F.col("_prune")), rows.filter("_prune")
    while len(rules) < max_rules:
        conditions: tuple[Condition, ...] = ()
        while len(conditions) < max_conditions:
            counts = _candidate_counts(_covered(grow, conditions), names)
            _, condition = _best_condition(counts, cuts)
            if condition is None:
                break
            conditions += (condition,)
        rule = _pruned(prune, conditions) if conditions else None
        if rule is None or rule.precision < min_precision:
            break
        covered = grow.filter(rule.column()).agg(F.sum("_reject")).first()[0] or 0
        if covered < min_covered:
            break
        rules.append(rule)
        grow, prune = grow.filter(~rule.column()), prune.filter(~rule.column())
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True where the decision list keeps the row: the first rule that holds rejects it."""
    if not rules:
        return F.lit(True)
    result = F.when(rules[0].column(), False)
    for rule in rules[1:]:
        result = result.when(rule.column(), False)
    return result.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, **learning) -> DataFrame:
    """``docs`` with statistics, ``base_failed`` and ``kept``, by rules learned from ``labels``.

    The statistics are computed once and stored; learning and the verdict read them.
    """
    own = [c for c in docs.columns if c not in STATISTICS and c not in ("text", "base_failed", "kept")]
    clashing = {c: f"_own_{c}" for c in own if c in _shares()}  # kept aside under other names
    docs, own = docs.withColumnsRenamed(clashing), [clashing.get(c, c) for c in own]
    stats = stored(text_statistics(docs.select(*own, "text")).drop("text"), "quality_statistics")
    known = labels.select("doc_id", "quality").dropDuplicates(["doc_id"])
    features = with_features(stats.select("doc_id", *STATISTICS))
    rules = learn_decision_list(features.join(known, "doc_id"), **learning)
    judged = with_features(stats).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules)).drop(*_shares()).withColumnsRenamed(
        {new: old for old, new in clashing.items()})
