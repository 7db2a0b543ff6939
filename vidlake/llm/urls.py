"""URL filters: listed host and path rules, and gradient-boosted trees for all other URLs.

The trees see lexical features only: lengths, depths, digit ratio, entropy,
parameter count, and how often labels under the same host suffix were to block.
All URLs that one rule labels are one piece of evidence: they count once for a
suffix and weigh as much as those of any other rule. A suffix leans to a verdict
only if several rules agree on it, so that the trees cannot just repeat a rule.

Everything that judges a URL is a column expression or a Spark ML model, so a
URL costs the same at any table size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from vidlake.llm.common import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["chars", "host_chars", "host_depth", "path_chars", "path_depth", "digit_ratio", "entropy", "parameters",
            "suffix_1_lean", "suffix_2_lean"]
PRIOR = 8  # rules that draw a suffix towards the overall share; with steps of a quarter, one rule alone moves nothing


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with host (lower case) and path of ``url``; both empty for null or without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER),
                              "path": F.regexp_extract(url, PARTS, 2)})


def ruled(rules: list[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        out = F.when(r.fits(), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character of the text's character distribution."""
    n = F.length(text)

    def part(c: Column) -> Column:
        share = (n - F.length(F.replace(text, c, F.lit("")))) / n
        return -share * F.log2(share)

    return F.when(n > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                                     lambda sum_, c: sum_ + F.when(c == "", 0.0).otherwise(part(c)))).otherwise(0.0)


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def with_features(pages: DataFrame, suffixes: DataFrame, overall: float) -> DataFrame:
    """Add the lexical features; ``suffixes`` has the rules and the blocking ones per host suffix."""
    url = F.coalesce("url", F.lit(""))
    out = pages.withColumns({
        "chars": F.length(url), "host_chars": F.length("host"), "path_chars": F.length("path"),
        "host_depth": F.size(F.split("host", "\\.")), "path_depth": F.size(F.split("path", "/")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url), "parameters": F.regexp_count(url, F.lit("[?&][^?&#]"))})
    lean = F.coalesce((F.col("_bad") - overall * F.col("_rules")) / (F.col("_rules") + PRIOR), F.lit(0.0))
    for k in (1, 2):
        known = suffixes.where(F.col("labels") == k).select(F.col("suffix").alias("_suffix"), F.col("rules").alias("_rules"),
                                                            F.col("bad").alias("_bad"))
        out = (out.join(known, _suffix(k) == F.col("_suffix"), "left")
               .withColumn(f"suffix_{k}_lean", F.round(lean * 4) / 4).drop("_suffix", "_rules", "_bad"))
    return out


@dataclass
class UrlModel:
    trees: PipelineModel | None
    suffixes: DataFrame
    overall: float

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add ``blocked``, the probability that a URL is to be blocked."""
        if self.trees is None:
            return pages.withColumn("blocked", F.lit(self.overall))
        judged = self.trees.transform(with_features(pages, self.suffixes, self.overall))
        return (judged.withColumn("blocked", vector_to_array("probability")[1])
                .drop(*FEATURES, "features", "rawPrediction", "probability", "prediction"))


def learn(labelled: DataFrame, max_urls: int = 20_000, trees: int = 12, depth: int = 3) -> UrlModel:
    """Train on about ``max_urls`` of the rows (url, host, path, rule, blocked boolean), as many of each rule if it has them.

    Suffix shares count all rows. If all rules have one verdict, so has every
    other URL; without any, nothing is blocked.
    """
    sizes = saved(labelled.groupBy("rule").agg(F.count(F.lit(1)).alias("_urls"), F.max(F.col("blocked").cast("int")).alias("_bad")),
                  "urls-by-rule")
    counts = sizes.agg(F.count(F.lit(1)).alias("n"), F.avg("_bad").alias("rate")).first()
    overall = counts["rate"] or 0.0
    suffixes = saved(labelled.select("rule", "blocked", F.explode(F.array(*[
        F.struct(F.lit(k).alias("labels"), _suffix(k).alias("suffix")) for k in (1, 2)])).alias("s"))
        .groupBy("s.labels", "s.suffix", "rule").agg(F.max(F.col("blocked").cast("int")).alias("bad"))
        .groupBy("labels", "suffix").agg(F.count(F.lit(1)).alias("rules"), F.sum("bad").alias("bad")), "suffix-shares")
    if overall in (0.0, 1.0):
        return UrlModel(None, suffixes, overall)
    share = max_urls / counts["n"] / F.col("_urls")
    picked = (labelled.join(sizes.drop("_bad"), "rule")
              .where(F.pmod(F.xxhash64(F.lit("sample"), "url"), F.lit(1_000_000_000)) < share * 1_000_000_000)
              .withColumn("weight", 1 / F.least(F.col("_urls"), F.lit(max_urls / counts["n"]))))
    rows = with_features(picked, suffixes, overall).withColumn("label", F.col("blocked").cast("double"))
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=11, weightCol="weight")
    return UrlModel(Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), booster]).fit(rows),
                    suffixes, overall)


def judge(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """``pages`` (with ``url``) plus host, path, rule, verdict and blocked (probability, null under a rule).

    A URL under a rule gets the longest one's verdict. These URLs are the
    labelled ones that the trees learn from; the trees judge the rest. Repeated
    rows are judged alike; an empty table gives no rows. Columns named like a
    feature or a result are replaced.
    """
    marked = with_parts(pages).withColumn("_ruled", ruled(rules))
    model = learn(marked.where("_ruled is not null")
                  .select("url", "host", "path", "_ruled.rule", (F.col("_ruled.verdict") == "block").alias("blocked")))
    judged = model.judge(marked)
    return (judged.withColumn("rule", F.col("_ruled.rule"))
            .withColumn("verdict", F.coalesce(F.col("_ruled.verdict"),
                                              F.when(F.col("blocked") >= threshold, "block").otherwise("allow")))
            .withColumn("blocked", F.when(F.col("rule").isNull(), F.col("blocked"))).drop("_ruled"))
