"""Quality rules: an ordered list of threshold conjunctions, learned from labelled documents.

Each document is described by whole numbers that a person can check, such as symbols
per 100 words.  Rules for poor text are learned by sequential covering:

1. *Grow.*  Starting from no condition, add the ``statistic >= value`` or
   ``statistic < value`` that gains most information about poor documents, until none
   of the good ones is left or nothing is gained.
2. *Prune.*  On labelled rows that growing did not see, drop the last conditions as long
   as that makes the rule no worse.
3. Rows that the rule covers go, and the next rule is grown on what is left.  Learning
   ends with the first rule that is not right often enough.

Every step is one aggregate over the labelled rows, which returns counts per statistic
and value.  The result is a ``CASE WHEN`` over columns, so no Python runs on the rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import tables

#: Labelled documents that learning reads at most, about; chosen by a hash of their id.
FIT_ROWS = 200_000
#: Of the unseen documents that a rule covers, this share must be poor.
LEAST_PRECISION = 0.9
#: A rule covers at least this many of the poor documents it grew on.
LEAST_COVER = 5
MOST_RULES, MOST_CONDITIONS = 12, 4
#: Statistics are whole numbers from 0 to this, which bounds the counts of a step.
CEILING = 1000
WINDOW = 5

#: What rules may speak of.  Each is a ratio of two counts of :func:`text_counts`.
STATISTICS = {
    "symbols_per_100_words": ("n_symbols", "n_words", 100),
    "capitals_per_100_chars": ("n_capitals", "word_chars", 100),
    "repeated_words_per_100": ("n_repeat_words", "n_words", 100),
    "repeated_lines_per_100": ("n_dup_lines", "n_lines", 100),
    "word_length_in_tenths": ("word_chars", "n_words", 10),
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""

    def hashes(w: Column) -> Column:
        return _let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.transform(
            F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)])))

    def covered(h: Column) -> Column:
        # Equal windows lie side by side once sorted; those with such a neighbour count.
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        places = _let(placed, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, k: (
            x["h"].eqNullSafe(F.get(s, k - 1)["h"])) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])), lambda x: x["i"])))
        # A window adds five words, or fewer if the next one starts among them.
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.coalesce(F.least(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, x: total + x))

    return _let(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(
        _let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))).cast("long")


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each whole text, one row per document: ``id`` and what rules are made of.

    Words are parted by ASCII white space.  A null text counts like an empty one: all zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    split = docs.select(F.col(id_col).alias("id"), text.alias("text"), words.alias("words"), lines.alias("lines"))

    def holding(characters: str) -> Column:
        return F.regexp_count("text", F.lit(characters)).cast("long")

    return split.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        holding(r"[#*$%&|<>]").alias("n_symbols"), holding("[A-Z]").alias("n_capitals"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"))


def statistics() -> dict[str, Column]:
    """The statistics by name, as expressions over :func:`text_counts`; 0 where there is nothing to divide by."""
    return {name: F.least(F.coalesce(F.expr(f"try_divide({unit} * {above}, {below})"), F.lit(0)), F.lit(CEILING)).cast("int")
            for name, (above, below, unit) in STATISTICS.items()}


@dataclass(frozen=True)
class Condition:
    """``statistic >= value``, or ``statistic < value`` if ``below``."""

    statistic: str
    value: int
    below: bool = False

    def __str__(self) -> str:
        return f"{self.statistic} {'<' if self.below else '>='} {self.value}"

    def holds(self, columns: dict[str, Column]) -> Column:
        column = columns[self.statistic]
        return column < self.value if self.below else column >= self.value


Rule = tuple[Condition, ...]


def _covers(rule: Rule, columns: dict[str, Column]) -> Column:
    covered = F.lit(True)
    for condition in rule:
        covered = covered & condition.holds(columns)
    return covered


def is_good(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression over :func:`text_counts`."""
    columns, verdict = statistics(), None
    for rule in rules:
        covered = _covers(rule, columns)
        verdict = F.when(covered, False) if verdict is None else verdict.when(covered, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def _best(counts: list, poor: int, good: int) -> tuple[float, Condition | None, int, int]:
    """The condition with the largest gain, and the poor and good rows it keeps."""
    by_statistic = defaultdict(dict)
    for row in counts:
        by_statistic[row["statistic"]][row["value"]] = (row["poor"], row["good"])
    best = (0.0, None, poor, good)
    before = math.log2(poor / (poor + good))
    for name, values in sorted(by_statistic.items()):
        p = g = 0
        for value in sorted(values):
            # What lies below this value, and the rest.
            for kept_poor, kept_good, below in ((p, g, True), (poor - p, good - g, False)):
                if LEAST_COVER <= kept_poor and kept_poor + kept_good < poor + good:
                    gain = kept_poor * (math.log2(kept_poor / (kept_poor + kept_good)) - before)
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(name, value, below), kept_poor, kept_good)
            p, g = p + values[value][0], g + values[value][1]
    return best


def _grow(rows: DataFrame) -> Rule:
    """One rule for the poor among ``rows``; empty if nothing tells them apart."""
    columns = {name: F.col(name) for name in STATISTICS}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("statistic"), F.col(name).alias("value")) for name in STATISTICS]))
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        counts = rows.where(_covers(rule, columns)).select("poor", each.alias("x")).groupBy("x.statistic", "x.value").agg(
            F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect()
        one = [r for r in counts if r["statistic"] == next(iter(STATISTICS))]
        poor, good = sum(r["poor"] for r in one), sum(r["good"] for r in one)
        if not poor or not good:
            break
        condition = _best(counts, poor, good)[1]
        if condition is None:
            break
        rule = (*rule, condition)
    return rule


def _prune(rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
    """The shortest beginning of ``rule`` that is right most often on ``rows``, and how often that is."""
    columns = {name: F.col(name) for name in STATISTICS}
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    found = rows.agg(*[F.count_if(_covers(s, columns) & wanted).alias(f"{kind}{i}") for i, s in enumerate(starts)
                       for kind, wanted in (("poor", F.col("poor")), ("good", ~F.col("poor")))]).first()
    # One row of each kind is added, so that a rule seen on few rows is not taken for a sure one.
    scores = [(found[f"poor{i}"] + 1) / (found[f"poor{i}"] + found[f"good{i}"] + 2) for i in range(len(starts))]
    at = scores.index(max(scores))
    return starts[at], scores[at]


def learn_rules(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                fit_rows: int = FIT_ROWS, least_precision: float = LEAST_PRECISION) -> list[Rule]:
    """Rules for documents labelled 0, best first, from :func:`text_counts` and ``labels``.

    Labels that are null or have no document teach nothing; of several labels of an id
    the lowest counts.  Without documents of both kinds there is no rule.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("of")).agg((F.min(label_col) == 0).alias("poor"))
    share = min(1.0, fit_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("of", F.lit(1)), F.lit(1 << 30))
    sample = known.where(place < int(share * (1 << 30)))
    rows = tables.written(counts.join(F.broadcast(sample), F.col("id") == F.col("of")).select(
        "poor", (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(3)) > 0).alias("grows"),
        *[c.alias(name) for name, c in statistics().items()]))
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _grow(rows.where("grows"))
        if not rule:
            break
        rule, precision = _prune(rule, rows.where("not grows"))
        if precision < least_precision:
            break
        rules.append(rule)
        rows = rows.where(~_covers(rule, {name: F.col(name) for name in STATISTICS}))
    return rules


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **learning) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` tells that a text has under ten words or more than a fifth of its words
    in repeated windows.  Other documents are kept unless a learned rule covers them.
    Repeated rows and rows without an id are judged like any other.
    """
    counts = tables.written(text_counts(docs, id_col, text_col))
    rules = learn_rules(counts, labels, id_col, **learning)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.withColumns({"base_failed": failed, "kept": ~failed & is_good(rules)}).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by rules learned from ``labels``."""
    return judge(tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels"))
