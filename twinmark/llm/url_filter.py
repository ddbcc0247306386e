"""Judge web addresses by rules, and by a trained model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path. It is fitted on a small table of labelled addresses; everything runs as
DataFrame operations.

The host runs from behind the first ``://`` to the next ``/``, ``?`` or ``#``,
with A-Z lower-cased; the path from there to the next ``?`` or ``#``. Both are
empty for a null address or one without ``://``, which the model lets pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark.llm import labelled_urls

# Bins for n-grams, and their lengths.
BINS = 1 << 13
LENGTHS = (3, 4)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``place`` is a host followed by the beginning of a path, like ``example.com/en/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, begin = self.place.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + begin)


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column, mark: str) -> Column:
    """Distinct n-grams of ``text`` between two boundary marks."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))
    runs = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - n + 1, F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), whole.substr(i, F.lit(n))))
        for n in LENGTHS
    ]
    return F.array_distinct(F.concat(*runs))


def _with_grams(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_grams", F.concat(_grams(F.col("_host"), "h"), _grams(F.col("_path"), "p")))


def train(spark: SparkSession, labelled: Sequence[tuple[str, float]] | None = None) -> PipelineModel:
    """Fit the model on ``(url, label)`` rows, label 1 for addresses to block."""
    rows = spark.createDataFrame(labelled or labelled_urls.rows(), "url string, label double").coalesce(1)
    hashed = HashingTF(inputCol="_grams", outputCol="_bins", numFeatures=BINS, binary=True)
    data = hashed.transform(_with_grams(rows.select("label", host(F.col("url")).alias("_host"), path(F.col("url")).alias("_path"))))
    return PipelineModel([hashed, LogisticRegression(featuresCol="_bins", regParam=0.02).fit(data)])


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)``, one row per row of ``pages``.

    Of the rules that fit, the longest decides; ``rule`` is null where none
    fits and the model decides.
    """
    parts = pages.select(F.col(id_col).alias("_id"), host(F.col(url_col)).alias("_host"), path(F.col(url_col)).alias("_path"))
    ruled = sorted(rules, key=lambda rule: -len(rule.place))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(ruled):
        fits = rule.fits(F.col("_host"), F.col("_path"))
        name, verdict = F.when(fits, rule.place).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    guess = F.when((F.col("prediction") == 1) & (F.col("_host") != ""), "block").otherwise("allow")
    return model.transform(_with_grams(parts)).select(
        F.col("_id").alias(id_col),
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        name.alias("rule"),
        F.coalesce(verdict, guess).alias("verdict"),
    )
