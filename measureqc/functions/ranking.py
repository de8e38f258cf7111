"""Row numbers and medians that do not pull all rows, or all rows of a key, into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from measureqc.functions.staging import stage


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``order``, as ``row_number()`` over an
    unpartitioned window would, but without moving every row into a single partition.

    The rows are range-partitioned on ``order`` and sorted inside each partition; each row gets
    its position inside its partition, and the offset of its partition comes from a table with
    one row per partition. ``order`` must be a total order (ties make the numbering depend on
    the partitioning, as they do for ``row_number``). The tagged rows are written once to the
    shared folder so both uses read the same tags even if a task is re-run.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_pos", F.monotonically_increasing_id())
    )
    tagged = stage(tagged, "row-number")
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_rank_part")
        .agg(F.count(F.lit(1)).alias("_rank_rows"), F.min("_rank_pos").alias("_rank_first"))
        .withColumn("_rank_before", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)))
        .drop("_rank_rows")
    )
    # One row per partition: a size bound known before the join.
    numbered = tagged.join(F.broadcast(offsets), "_rank_part").withColumn(
        name,
        F.col("_rank_before") + F.col("_rank_pos") - F.col("_rank_first") + F.lit(1),
    )
    return numbered.drop("_rank_part", "_rank_pos", "_rank_first", "_rank_before")


def exact_medians(rows: DataFrame, key: str, value: str, partitions: int | None = None) -> DataFrame:
    """(``key``, ``median``): the exact median of the non-null values of each key, the mean of the middle
    two for an even number.

    Equal values are counted before they are moved. The counts are sorted by key and value into slices by range
    partitioning, which splits a hot key over many tasks. The sizes of the slices tell where each key's
    middle lies, and only that slice, or the two that meet there, is looked into. NULL keys have no median.
    """
    parts = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    dealt = stage(counts.repartitionByRange(parts, key, value).withColumn("_slice", F.spark_partition_id()), "median-slices")
    of_key = Window.partitionBy(key)
    slices = (
        dealt.groupBy(key, "_slice").agg(F.sum("_n").alias("_size"))
        .withColumn("_before", F.sum("_size").over(of_key.orderBy("_slice")) - F.col("_size"))
        .withColumn("_total", F.sum("_size").over(of_key))
        .withColumn("_low", F.expr("(_total + 1) div 2")).withColumn("_high", F.expr("_total div 2 + 1"))
    )
    middle = slices.where("_before < _high and _before + _size >= _low").drop("_size", "_total")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_slice").orderBy(value))
    return (
        dealt.join(middle, [key, "_slice"]).withColumn("_upto", upto).where("_upto - _n < _high and _upto >= _low")
        .groupBy(key).agg((F.min(value) / 2 + F.max(value) / 2).alias("median"))
    )
