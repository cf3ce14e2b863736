"""Allow and block rules for URLs, matched by a sort-merge range join.

Hosts are written with their labels reversed (``net.example.www.``), so a rule for a host
and its subdomains is one interval of keys, and the intervals nest. URLs and rules are
sorted together and dealt out by range. A sweep over each range carries the stack of rules
that enclose the latest rule seen; the rules that fit a URL are always on that stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerprep.llm.words import stored
from ledgerprep.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL with its leading slash; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.net`` as ``net.example.www.``: a host's key begins its subdomains' keys."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def _enclosing(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules on each distinct key or above it as one array ``stack``, most specific first."""
    labels = F.split("key", r"\.", -1)
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    steps = keys.select("key").distinct().select("key", F.explode(above).alias("at"))
    found = steps.join(rules.withColumnRenamed("key", "at"), "at")
    order = F.struct((-F.length("at")).alias("h"), (-F.length("prefix")).alias("p"), F.col("rule"),
                     F.col("at"), F.col("prefix"), F.col("verdict"))
    return found.groupBy("key").agg(F.sort_array(F.collect_list(order)).alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, key: str, url: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """``key``, host, path, the most specific fitting rule and its verdict for every row of ``urls``.

    ``rules`` has the columns rule (``host/path``) and verdict. A rule fits its host and all
    subdomains when the path begins with the rule's. The longest host wins, then the longest
    path. Repeated rows stay; a URL that no rule fits gets a null rule and ``default``.
    """
    parts = rules.select("rule", "verdict", F.concat(F.lit("://"), "rule").alias("u"))
    keyed = parts.select(host_key(url_host(F.col("u"))).alias("key"), url_path(F.col("u")).alias("prefix"),
                         "rule", "verdict").distinct()
    starts = _enclosing(keyed, keyed)
    points = urls.select(F.col(key).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    points = points.withColumns({"key": host_key(F.col("host")), "turn": F.lit(1)})
    line = points.unionByName(starts.withColumn("turn", F.lit(0)), allowMissingColumns=True)
    ranged = stored(line.repartitionByRange("key", "turn", "id", "path").withColumn("part", F.spark_partition_id()),
                    "url-ranges")

    first = ranged.groupBy("part").agg(F.min("key").alias("key"))
    carried = first.join(_enclosing(first, keyed), "key").withColumn("turn", F.lit(-1))
    sweep = Window.partitionBy("part").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    swept = (ranged.unionByName(carried, allowMissingColumns=True)
             .withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("turn = 1"))
    fitting = F.filter("active", lambda r: F.startswith(F.col("key"), r["at"]) & F.startswith(F.col("path"), r["prefix"]))
    return (swept.withColumn("best", F.get(fitting, F.lit(0)))
            .select(F.col("id").alias(key), "host", "path", F.col("best")["rule"].alias("rule"),
                    F.coalesce(F.col("best")["verdict"], F.lit(default)).alias("verdict")))


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the standard rules for the URL of every page."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules, "page_id")
