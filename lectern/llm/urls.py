"""Allow or block web addresses by rules, and by what their wording has in common with addresses that rules decide.

Rules decide the addresses they fit. Those addresses are the labelled examples
from which gradient-boosted trees learn, from lexical features alone: lengths,
depth, share of digits, entropy, number of parameters, and how often addresses
with the same host ending are blocked. The trees judge all the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import read_table

#: Verdicts by the ending of a host, a slash and the start of a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: About so many addresses of each verdict are learnt from at most, chosen by a hash of the address.
EXAMPLES = 20_000

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path without parameters; both are empty for null and for text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, HOST_AND_PATH, group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null. A rule fits its host and all subdomains."""
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest is asked first
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        fit = F.when(same & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)).otherwise(fit)
    return fit


def _count(pattern: str) -> Column:
    return F.regexp_count(F.col("url"), F.lit(pattern)).cast("double")


def lexical_features() -> dict[str, Column]:
    """Features of the columns url, host and path."""
    length = F.length("url").cast("double")
    some = F.greatest(length, F.lit(1.0))
    share = lambda c: (length - F.length(F.replace(F.col("url"), c, F.lit("")))) / some
    entropy = F.aggregate(F.array_distinct(F.split("url", "")), F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return {
        "length": length, "host_length": F.length("host").cast("double"), "path_length": F.length("path").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"), "labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
        "digits": _count("[0-9]") / some, "hyphens": _count("-"), "parameters": _count("[?&][^&#]"), "entropy": entropy,
    }


def _described(urls: DataFrame) -> DataFrame:
    """Each address with its host ending and lexical features; a null address is empty."""
    rows = urls.withColumn("url", F.coalesce("url", F.lit("")))
    return rows.withColumns(lexical_features()).withColumn("ending", F.substring_index("host", ".", -1))


class UrlJudge:
    """Trees learnt from labelled addresses, and the share of blocked ones among those of each host ending."""

    def __init__(self, labelled: DataFrame, examples: int = EXAMPLES) -> None:
        """``labelled`` has url, host, path and verdict (allow or block)."""
        counts = {r.verdict: r.n for r in labelled.groupBy("verdict").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.only = next(iter(counts), "allow") if len(counts) < 2 else None  # nothing to tell apart
        if self.only:
            return
        draw = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) / 1e6
        kept = F.lit(False)
        for verdict, n in counts.items():
            kept = kept | ((F.col("verdict") == verdict) & (draw < min(1.0, examples / n)))
        block = (F.col("verdict") == "block").cast("double")
        rows = _described(labelled.where(kept)).withColumn("label", block)
        self.usual = rows.agg(F.avg("label")).first()[0]
        # One row for each ending among the bounded examples. Rare endings stay near the usual share.
        self.endings = rows.groupBy("ending").agg(((F.sum("label") + 20 * self.usual) / (F.count(F.lit(1)) + 20)).alias("blocked"))
        features = VectorAssembler(inputCols=[*lexical_features(), "blocked"], outputCol="features")
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7, checkpointInterval=-1)
        self.model = PipelineModel([features, trees.fit(features.transform(self._with_endings(rows)))])

    def _with_endings(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.endings), "ending", "left").fillna({"blocked": self.usual})

    def judge(self, urls: DataFrame) -> DataFrame:
        """The rows, which have url, host and path, with ``judged``: allow or block."""
        if self.only:
            return urls.withColumn("judged", F.lit(self.only))
        judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
        return self.model.transform(self._with_endings(_described(urls))).select(*urls.columns, judged.alias("judged"))


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, examples: int = EXAMPLES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``verdict`` is that of the rule, where one fits, else what the trees say.
    If the rules' addresses all have one verdict, so have the others; without
    any, all are allowed. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    rows = rows.withColumn("verdict", verdicts[F.col("rule")])
    judge = UrlJudge(rows.where("rule is not null").select("url", "host", "path", "verdict"), examples)
    return judge.judge(rows).select("page_id", "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return filter_urls(read_table(spark, source_dir, "pages"))
