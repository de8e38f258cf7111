"""Allow and block rules on hosts and paths, applied by a sort-merge range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from measureqc.functions.staging import stage
from measureqc.llm.exact_dedup import UPPER


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """Reversed host and path as bytes. A host holds no slash, so the first one ends it."""
    return F.encode(F.concat(F.concat_ws(".", labels), F.lit("/"), path), "UTF-8")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all subdomains
    when the URL's path starts with the rule's path; among fitting rules the longest
    (host and path together, then the longer host) wins. Without one the verdict is ``default``.
    Of rules with the same host and path the greatest verdict counts (``block`` before ``allow``).

    Hosts are written backwards (``net.example``), so a rule is a prefix and covers one interval
    of the sorted keys. A URL gets one key per parent domain, no deeper than the deepest rule. Keys
    and interval ends are sorted together; each end carries the innermost rule that is active
    from there on (the top of the stack of nested rules), and each key takes the last one before
    it. The order is split into ranges, each starting with the rule still active at the end of
    the ranges before, and equal keys can lie in several ranges, so hot hosts are split.

    Returns one row per input row (repeated and null ids included): id, host, path, rule, verdict.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    urls = stage(pages.select(F.col(id_col), host.alias("host"), path.alias("path"),
                              F.monotonically_increasing_id().alias("_row")), "urls")
    starts = _nested(rules)
    deepest = rules.select(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parents = (
        urls.select("_row", "path", F.reverse(F.split("host", r"\.")).alias("labels"))
        .select("_row", "path", "labels",
                F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(deepest, 1))))).alias("depth"))
        .select(_key(F.slice("labels", F.lit(1), F.col("depth")), F.col("path")).alias("key"), "_row")
    )
    after_all = F.unhex(F.lit("FF"))  # sorts after every UTF-8 text
    ends = starts.select("key", "top").unionByName(
        starts.select(F.concat("key", after_all).alias("key"), F.col("parent").alias("top")))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    swept = stage(
        ends.withColumn("_row", F.lit(None).cast("long"))
        .unionByName(parents, allowMissingColumns=True)
        .repartitionByRange(width, F.col("key"), F.col("_row").asc_nulls_first())
        .withColumn("range", F.spark_partition_id()),
        "url-sweep",
    )
    # One row per range: the rule active at its end, carried over ranges without rule ends.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        swept.groupBy("range")
        .agg(F.max(F.when(F.col("top").isNotNull(), F.struct("key", "top"))).alias("end"))
        .select("range", F.last("end.top", ignorenulls=True).over(before).alias("carried"))
    )
    so_far = (Window.partitionBy("range").orderBy(F.col("key"), F.col("_row").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = (
        swept.withColumn("active", F.last("top", ignorenulls=True).over(so_far))
        .where(F.col("_row").isNotNull())
        .join(F.broadcast(carried), "range")
        .select("_row", F.coalesce("active", "carried").alias("fit"))
        .where(F.col("fit.rule").isNotNull())
        .groupBy("_row").agg(F.max("fit").alias("fit"))
    )
    return urls.join(best, "_row", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
    )


def _nested(rules: DataFrame) -> DataFrame:
    """Each rule's interval start, what is active inside it (``top``) and after it (``parent``:
    the longest rule of the same host whose path is a proper prefix, or a rule without name)."""
    named = (
        rules.groupBy(F.translate("host", UPPER, UPPER.lower()).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("top", F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                                    F.concat("host", "path").alias("rule"), "verdict"))
    )
    outer = named.select("host", F.col("path").alias("prefix"), F.col("top").alias("outer"))
    none = F.struct(F.lit(0).alias("length"), F.lit(0).alias("host_length"),
                    F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return (
        named.where(F.length("path") > 0)
        .select("host", "path", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("cut"))
        .select("host", "path", F.expr("left(path, cut)").alias("prefix"))
        .join(outer, ["host", "prefix"])
        .groupBy("host", "path").agg(F.max("outer").alias("outer"))
        .join(named, ["host", "path"], "right")
        .select(_key(F.reverse(F.split("host", r"\.")), F.col("path")).alias("key"), "top",
                F.coalesce("outer", none).alias("parent"))
    )
