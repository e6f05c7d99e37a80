"""URL filter: host and path rules first, a learned classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained with Spark ML on a small labelled URL table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = r"://([^/?#]*)([^?#]*)"
BUCKETS = 1 << 18
SIZES = (3, 4, 5)

#: Rules as (verdict, host and path).
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty when the URL is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), PARTS, i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, UPPER.lower()), "path": part(2)})


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule whose host and path prefix fit, else null.

    ``rules`` is a short hand-kept list. A rule fits its host and all subdomains.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, rest = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _grams(column: str, mark: str) -> list[Column]:
    """Character n-grams of a column with its ends marked, each prefixed with ``mark``."""
    chars = F.split(F.concat(F.lit("^"), F.col(column), F.lit("$")), "")
    run = lambda n: F.element_at(F.transform(F.array(chars), lambda c: F.array_compact(F.transform(
        c, lambda x, i: F.concat(F.lit(mark), *[F.get(c, i + k) for k in range(n)])))), 1)
    return [run(n) for n in SIZES]


def with_grams(pages: DataFrame) -> DataFrame:
    return pages.withColumn("grams", F.concat(*_grams("host", "h"), *_grams("path", "p")))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on ``labelled`` (``url``, 0/1 ``blocked``); null labels are left out."""
    rows = with_grams(with_host_and_path(labelled.where("blocked is not null"))).select(
        "grams", F.col("blocked").cast("double").alias("label"))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=0.01, maxIter=50)]).fit(rows)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Each page's ``page_id``, ``host``, ``path``, fitting ``rule`` and ``verdict`` (allow or block).

    A fitting rule decides; otherwise the classifier trained on ``labelled``
    does. Rows with a null URL are judged by their empty host and path, and
    repeated rows get equal verdicts.
    """
    model = train(labelled)
    parts = with_grams(with_host_and_path(pages.select("page_id", "url"))).withColumn("by_rule", matching_rule(rules))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(parts).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", learned).alias("verdict"))
