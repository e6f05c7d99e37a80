"""Quality rules: document statistics and a learned decision list, all in Spark expressions.

The statistics of a text are computed inside its own row. A decision list is
then learned by sequential covering: conditions ``statistic > threshold`` or
``<= threshold`` are added to a rule while they make it purer on one part of
the labelled documents, the rule is cut back to its best prefix on the other
part, and the documents it covers leave before the next rule is grown. Every
step is one aggregation over the labelled statistics that returns a few
counts. The finished list is an ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.texts import WORD, labelled_sample
from carepath.session import checkpoint_dir
from carepath.sources.tables import load

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Labelled documents from which the list is learned.
LABELLED_ROWS = 12_000
THRESHOLDS = 16
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Share of truly bad documents a rule must reach on documents it was not grown on.
MIN_PRECISION = 0.97
FEATURES = ("symbol_share", "mark_share", "upper_share", "dup_line_share", "repeat_share", "word_length", "n_words")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        x = F.col(self.feature)
        return x > self.threshold if self.above else x <= self.threshold


Rule = tuple[Condition, ...]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(F.col(text), characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the text."""
    n = F.size(words)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))

    def covered(ordered: Column) -> Column:
        same = lambda x, i: F.get(ordered, i)["h"].eqNullSafe(x["h"])
        found = F.filter(ordered, lambda x, i: same(x, i + 1) | (F.when(i > 0, same(x, i - 1)).otherwise(False)))
        starts = F.array_sort(F.transform(found, lambda x: x["i"]))
        begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, begin, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")), lambda a: a["n"])

    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        _let(F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))
    return F.when(n >= WINDOW, counted).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, line and repetition statistics of each text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long)
    and the shares in ``FEATURES``. A null text counts as empty. Columns of
    ``docs`` with these names are replaced.
    """
    keep = [c for c in docs.columns if c not in STATISTICS]
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_t"))
    rows = rows.withColumns({
        "_w": F.regexp_extract_all("_t", F.lit(WORD), F.lit(0)),
        "_l": F.filter(F.split("_t", "\n", -1), lambda x: F.length(F.translate(x, " \t\n\x0b\f\r", "")) > 0),
    })
    rows = rows.select(
        *keep,
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.translate("_t", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        F.regexp_count("_t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_w")).cast("long").alias("n_repeat_words"),
        F.size("_l").alias("_lines"),
        F.regexp_count("_t", F.lit("[!?]")).alias("_marks"),
        F.regexp_count("_t", F.lit("\\p{Lu}")).alias("_upper"),
    )
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return rows.withColumns({
        "symbol_share": share("n_symbols", "n_words"), "mark_share": share("_marks", "n_words"),
        "upper_share": share("_upper", "word_chars"), "dup_line_share": share("n_dup_lines", "_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words"),
    }).drop("_lines", "_marks", "_upper")


STATISTICS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES)


def covers(rule: Sequence[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def rejected_by(rules: Sequence[Rule]) -> Column:
    """Position (from 1) of the first rule that covers a row; null when none does."""
    out = F.lit(None).cast("int")
    for i in reversed(range(len(rules))):
        out = F.when(covers(rules[i]), F.lit(i + 1)).otherwise(out)
    return out


def _grown(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Conditions added while they gain information about the bad documents."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        bins = [F.struct(F.lit(f).alias("f"), sum((F.col(f) > t).cast("int") for t in ts).alias("bin"))
                for f, ts in thresholds.items() if ts]
        if not bins:
            return rule
        counts = rows.where(covers(rule)).select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.f", "b.bin").agg(
            F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()  # features x thresholds rows
        first = [r for r in counts if r["f"] == counts[0]["f"]] if counts else []
        bad, n = sum(r["bad"] for r in first), sum(r["n"] for r in first)
        if not bad or bad == n:
            return rule
        best, gain = None, 1e-9
        for f, ts in thresholds.items():
            for i, t in enumerate(ts):
                for above in (True, False):
                    side = [r for r in counts if r["f"] == f and (r["bin"] > i) == above]
                    p, m = sum(r["bad"] for r in side), sum(r["n"] for r in side)
                    g = p * (math.log2(p / m) - math.log2(bad / n)) if p else 0
                    if g > gain:
                        best, gain = Condition(f, above, t), g
        if best is None:
            return rule
        rule = (*rule, best)
    return rule


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rejecting rules from statistics with a 0/1 column ``bad``.

    Two thirds of the rows grow the rules, the rest prunes them. Rows with a
    null label are left out; without bad rows the list is empty.
    """
    checkpoint_dir(labelled.sparkSession)
    part = F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0
    rows = labelled.where("bad is not null").select("bad", part.alias("held"), *FEATURES).checkpoint()
    points = [(i + 0.5) / THRESHOLDS for i in range(THRESHOLDS)]
    # Quantiles within each class, so that thresholds lie where either class is dense.
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(f, points, 10_000).alias(f) for f in FEATURES]).collect()
    thresholds = {f: sorted({float(t) for r in cuts for t in r[f]}) for f in FEATURES}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = rows.where(rejected_by(rules).isNull())
        rule = _grown(left.where("not held"), thresholds)
        if not rule:
            break
        prefixes = [rule[:i] for i in range(1, len(rule) + 1)]
        held = left.where("held").agg(*[
            F.sum(F.when(covers(p), x).otherwise(0)).alias(f"{name}{i}")
            for i, p in enumerate(prefixes) for name, x in (("bad", F.col("bad")), ("n", F.lit(1)))]).first()
        score = lambda i: (2 * (held[f"bad{i}"] or 0) - (held[f"n{i}"] or 0)) / max(held[f"n{i}"] or 0, 1)
        best = max(range(len(prefixes)), key=lambda i: (score(i), -i))
        if not held[f"n{best}"] or held[f"bad{best}"] < MIN_PRECISION * held[f"n{best}"]:
            break
        rules.append(prefixes[best])
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with statistics, ``base_failed``, ``rule`` and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 is bad); at most
    ``LABELLED_ROWS`` of them are used to learn. ``base_failed`` marks texts
    with fewer than ``MIN_WORDS`` words or over ``MAX_REPEAT_PERCENT`` percent
    repeated ones; ``rule`` is the position of the learned rule that rejects
    the document, else null. Null texts have no words and fail.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "quality").where("quality is not null"), LABELLED_ROWS)
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    learned = text_statistics(sample).where(~base).withColumn("bad", (F.col("quality") == 0).cast("int"))
    rules = learn_rules(learned)
    return text_statistics(docs).withColumns({"base_failed": base, "rule": rejected_by(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, load(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
