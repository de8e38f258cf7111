"""A feed of curation-status changes over a stream of exported record versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from measureqc.operators.history import CHANGE_COLUMNS
from measureqc.streaming.jobs import _update_log_writer, read_batches, run_available


def _changes(ordered: Column) -> Column:
    """The status changes between neighbours of an ordered array of versions."""
    steps = F.greatest(F.size(ordered) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(ordered, F.lit(1), steps), F.slice(ordered, F.lit(2), steps), lambda old, new: F.struct(
        old["export_batch"].alias("from_batch"), new["export_batch"].alias("to_batch"), new["exported_at"].alias("changed_at"),
        old["curation_status"].alias("old_status"), new["curation_status"].alias("new_status")))
    return F.filter(pairs, lambda c: ~c["old_status"].eqNullSafe(c["new_status"]))


def status_change_feed(exports: DataFrame) -> DataFrame:
    """Signed status changes as a stream: ``weight`` 1 announces a change and -1 withdraws one.

    ``exports`` streams record versions in any order. The state keeps each record's versions, with the time of the
    micro-batch that brought them. That time is fixed in the checkpoint, so a replayed batch gives the same rows. When versions
    arrive, the record's changes with and without them are compared: a late version that falls between two others
    withdraws their direct change and announces those to and from it. Repeated versions change nothing, and without a
    watermark none is dropped for lateness. Announcing a withdrawn change again is impossible, since versions never leave.
    """
    now = F.current_timestamp()
    version = F.struct("export_batch", "exported_at", "curation_status", "arrived")
    known = (
        exports.select("experiment_record_id", "export_batch", "exported_at", "curation_status")
        .dropDuplicates(["experiment_record_id", "export_batch"]).withColumn("arrived", now)
        .groupBy("experiment_record_id").agg(F.collect_list(version).alias("versions"))
        .select("experiment_record_id", F.array_sort("versions").alias("versions"), now.alias("now"))
    )
    after = _changes(F.col("versions"))
    before = _changes(F.filter("versions", lambda v: v["arrived"] != F.col("now")))
    changes = known.select("experiment_record_id", after.alias("after"), before.alias("before"))
    signed = F.array(F.struct(F.lit(1).alias("weight"), F.array_except("after", "before").alias("changes")),
                     F.struct(F.lit(-1).alias("weight"), F.array_except("before", "after").alias("changes")))
    return (
        changes.select("experiment_record_id", F.inline(signed))
        .select("experiment_record_id", "weight", F.inline("changes"))
        .select(*CHANGE_COLUMNS, "weight")
    )


def current_changes(feed: DataFrame) -> DataFrame:
    """The changes that hold after all rows of a feed: announced and not withdrawn."""
    return feed.groupBy(*CHANGE_COLUMNS).agg(F.sum("weight").alias("_weight")).where("_weight > 0").drop("_weight")


def stream_record_status_changes(spark: SparkSession, exports: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append the feed to the table at ``sink``, each micro-batch once, and return the changes that hold now.
    A restart goes on from the checkpoint; neither it nor the order of arrival changes the final result."""
    run_available(status_change_feed(exports).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(_update_log_writer(spark, sink)))
    return current_changes(read_batches(spark, sink))
