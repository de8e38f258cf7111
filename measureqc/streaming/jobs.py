"""Streaming jobs over exported records.

Records arrive as files in any order, late or twice. The audit streams deduplicate on the
record key with streaming state (no watermark, so nothing is ever dropped for lateness) and join the static tables per micro-batch; the
current-records streams merge each micro-batch into a table by key, newest modification wins.
Progress and state live in the query's checkpoint folder, and every sink is exactly-once: the
file sink commits through its metadata log, ``foreachBatch`` outputs are written once per batch
id and marked committed after their files, and the keyed merge is idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from measureqc.functions.columns import blank_to_null
from measureqc.functions.relational import is_active, record_terms
from measureqc.functions.staging import stage
from measureqc.model import RECORD_COLUMNS, QcConfig, Tables, schema_of
from measureqc.operators import audits
from measureqc.operators.duplicates import SIGNATURE, signature_rows
from measureqc.sinks.paths import exists

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  table: str = "experiment_record") -> DataFrame:
    """Exported records, or rows of another ``table``, read as a stream of the Parquet files in the
    folder ``path`` (or in all folders that match it as a pattern)."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_records(stream: DataFrame) -> DataFrame:
    """'' as NULL and each record once however often it arrives (copies are identical)."""
    return blank_to_null(stream).dropDuplicates(["experiment_record_id", "curation_status"])


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop; resumes from the checkpoint next time. The
    state of every record key is kept in RocksDB, not in the executors' memory."""
    SparkSession.active().conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


# --- short-duration audit -------------------------------------------------------------------

def short_duration_audit_stream(t: Tables, stream: DataFrame, cfg: QcConfig = QcConfig()) -> DataFrame:
    """The grouped short-duration audit as an append-only stream of findings."""
    return audits.short_durations_by_group(t, cfg, records=distinct_records(stream))


def stream_short_duration_audit(spark: SparkSession, t: Tables, stream: DataFrame, sink: str,
                                checkpoint: str, cfg: QcConfig = QcConfig()) -> DataFrame:
    """Run the audit stream into a Parquet file sink and return the sink's rows."""
    findings = short_duration_audit_stream(t, stream, cfg)
    run_available(findings.writeStream.format("parquet").option("path", sink)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(sink)


# --- tables kept as a base and a short tail of batches ----------------------------------------

# Batches of a generation. The first batch of the next one folds all earlier rows into its base.
GENERATION = 20

Fold = Callable[[DataFrame], DataFrame]


def _publish(spark: SparkSession, df: DataFrame, rows: str, marks: str) -> None:
    """Write ``df`` to a new attempt folder under ``rows`` and then its mark, unless one is there already.
    Marks are appended, so that what a stopped write left there does not stand in the way."""
    if exists(spark, marks) and spark.read.parquet(marks).take(1):
        return
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("error").parquet(f"{rows}/attempt={attempt}")
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(attempt, stamp)], "attempt string, at timestamp").write.mode("append").parquet(marks)


def _write_batch_once(spark: SparkSession, df: DataFrame, path: str, batch_id: int, fold: Fold | None = None) -> None:
    """Write a batch's rows to the table at ``path`` unless that batch was committed already. A replayed
    batch after a failure finds the commit mark of its first run and writes nothing; an attempt that failed
    before its mark is ignored by readers, which use the mark to find the one committed attempt.

    ``fold`` reduces rows, with their ``batch_id``, to those that still count. With it each generation of
    batches starts from a base holding what the earlier ones left, so neither a batch nor a reader looks at
    more than one generation, however long the stream has run."""
    home = f"{path}/generation={batch_id // GENERATION}"
    if fold is not None and batch_id >= GENERATION and not exists(spark, f"{home}/_base"):
        _publish(spark, fold(read_batches(spark, path)), f"{home}/base", f"{home}/_base")
    _publish(spark, df.drop("batch_id"), f"{home}/rows/batch_id={batch_id}", f"{home}/_committed/batch_id={batch_id}")


def _committed(spark: SparkSession, marks: str, level: str) -> DataFrame:
    """(``level``, attempt): the published attempt of each mark; of several marks the earliest counts."""
    found = spark.read.parquet(marks).withColumn(level, F.regexp_extract(F.input_file_name(), level + r"=(\d+)", 1).cast("long"))
    return found.groupBy(level).agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest base under ``path``, if there is one, and of every batch committed since,
    with their ``batch_id``."""
    home, base = f"{path}/generation=*", None
    if exists(spark, f"{home}/_base"):
        newest = _committed(spark, f"{home}/_base", "generation").orderBy(F.desc("generation")).first()
        home = f"{path}/generation={newest['generation']}"
        base = spark.read.parquet(f"{home}/base/attempt={newest['attempt']}")
        if not exists(spark, f"{home}/_committed/batch_id=*"):
            return base
    committed = _committed(spark, f"{home}/_committed/batch_id=*", "batch_id")
    rows = spark.read.option("basePath", path).parquet(f"{home}/rows/batch_id=*/attempt=*")
    rows = rows.withColumn("batch_id", F.col("batch_id").cast("long")).join(committed, ["batch_id", "attempt"], "left_semi")
    rows = rows.drop("attempt", "generation")
    return rows if base is None else base.unionByName(rows)


def _update_log_writer(spark: SparkSession, path: str, fold: Fold | None = None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_once(spark, batch, path, batch_id, fold)

    return write


# --- running counts -------------------------------------------------------------------------

def _newest_counts(keys: list[str], count: str) -> Fold:
    """The newest count per key (counts only grow)."""
    return lambda rows: rows.groupBy(*keys).agg(F.max(count).alias(count), F.max("batch_id").alias("batch_id"))


def _stream_counts(spark: SparkSession, counts: DataFrame, sink: str, checkpoint: str, keys: list[str], count: str) -> DataFrame:
    """Keep running counts in the table at ``sink`` and return the newest of each key."""
    newest = _newest_counts(keys, count)
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(_update_log_writer(spark, sink, newest)))
    return newest(read_batches(spark, sink)).drop("batch_id")


def _blocking_rules(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The term conversions that could serve as unit -> standard conversions, split into
    three static lookups so a stream can test them with equi-joins only: terms with any such
    row (which hides a NULL unit), terms with a row whose unit_from is NULL (which hides every
    unit), and (term, unit_from) pairs."""
    rows = t.term_unit_scales.select("ont_id", "unit_from", "unit_to").join(
        t.standard_units.select("ont_id", "standard_unit"), "ont_id"
    ).where(F.coalesce(F.col("unit_to") == F.col("standard_unit"), F.lit(True)))
    any_row = rows.select("ont_id").distinct().withColumn("_any", F.lit(True))
    wildcard = rows.where(F.col("unit_from").isNull()).select("ont_id").distinct().withColumn("_wild", F.lit(True))
    pairs = rows.where(F.col("unit_from").isNotNull()).select(
        "ont_id", F.col("unit_from").alias("measurement_units")
    ).distinct().withColumn("_pair", F.lit(True))
    return any_row, wildcard, pairs


def undefined_conversion_stream(t: Tables, stream: DataFrame, cfg: QcConfig = QcConfig()) -> DataFrame:
    """Running active-record counts per (term, unit) that cannot be converted."""
    any_row, wildcard, pairs = _blocking_rules(t)
    rows = (
        record_terms(t, distinct_records(stream).where(is_active(cfg))
                     .select("experiment_record_id", "clinical_measurement_id", "measurement_units"))
        .join(t.standard_units.select("ont_id", "standard_unit"), "ont_id")
        .join(any_row, "ont_id", "left").join(wildcard, "ont_id", "left")
        .join(pairs, ["ont_id", "measurement_units"], "left")
    )
    blocked = (F.coalesce(F.col("_wild"), F.lit(False)) | F.coalesce(F.col("_pair"), F.lit(False))
               | (F.col("measurement_units").isNull() & F.coalesce(F.col("_any"), F.lit(False))))
    return rows.where(~blocked).groupBy("ont_id", "measurement_units", "standard_unit").agg(
        F.count(F.lit(1)).alias("number_of_records_affected")
    )


def stream_undefined_conversion_counts(spark: SparkSession, t: Tables, stream: DataFrame, sink: str,
                                       checkpoint: str, cfg: QcConfig = QcConfig()) -> DataFrame:
    counts = undefined_conversion_stream(t, stream, cfg)
    return _stream_counts(spark, counts, sink, checkpoint, ["ont_id", "measurement_units", "standard_unit"],
                          "number_of_records_affected")


def duplicate_signature_stream(t: Tables, stream: DataFrame, cfg: QcConfig = QcConfig()) -> DataFrame:
    """Running row counts per duplicate signature. Other records than active ones are left out before copies are
    looked for, so that they are neither moved nor remembered. Signatures of a single row are counted in the state
    only and come out with their second row."""
    rows = signature_rows(t, distinct_records(stream.where(is_active(cfg))))
    return rows.groupBy(*SIGNATURE).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def stream_duplicate_signature_counts(spark: SparkSession, t: Tables, stream: DataFrame, sink: str,
                                      checkpoint: str, cfg: QcConfig = QcConfig()) -> DataFrame:
    """Keep the counts of duplicate signatures in the table at ``sink`` and return them. A table begun by an earlier
    version also holds signatures of a single row, which are not returned."""
    counts = duplicate_signature_stream(t, stream, cfg)
    return _stream_counts(spark, counts, sink, checkpoint, SIGNATURE, "row_count").where(F.col("row_count") > 1)


# --- current-records table merged by key ----------------------------------------------------

def _latest_per_key(rows: DataFrame, *order: str) -> DataFrame:
    """One row per record: the greatest in ``order``. This is a ``max_by`` aggregation, so many copies
    of one record are combined map-side instead of being pulled into one task."""
    payload = [c for c in rows.columns if c != "experiment_record_id"]
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return rows.groupBy("experiment_record_id").agg(best.alias("_best")).select(
        "experiment_record_id", *[F.col(f"_best.{c}").alias(c) for c in payload]
    )


def merge_into_current(spark: SparkSession, batch: DataFrame, batch_id: int, target: str,
                       transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge a batch of records into the current-records table at ``target`` by key.

    Each batch appends the arriving rows that are newer than what earlier batches stored, and becomes
    visible by its mark. Nothing is overwritten or deleted, so a stop at any point loses nothing, and a
    replayed batch finds the same rows. ``transform`` may
    adjust arriving rows (e.g. demote them) before they compete with the stored ones; on a tie
    the stored row wins. Returns the rows that this batch brought.
    """
    arriving = _latest_per_key(blank_to_null(batch.select(*RECORD_COLUMNS)), "last_modified_date")
    if transform is not None:
        arriving = transform(arriving)
    if exists(spark, f"{target}/generation=*/_committed/batch_id=*"):
        stored = read_batches(spark, target).where(F.col("batch_id") < batch_id)
        stored = stored.groupBy("experiment_record_id").agg(F.max("last_modified_date").alias("_stored"))
        arriving = arriving.join(stored, "experiment_record_id", "left").where(
            F.col("_stored").isNull() | (F.col("last_modified_date") > F.col("_stored"))).drop("_stored")
    arriving = stage(arriving, "merge-arriving")
    _write_batch_once(spark, arriving.select(*RECORD_COLUMNS), target, batch_id, _newest_rows)
    return arriving


def _newest_rows(rows: DataFrame) -> DataFrame:
    """The newest row of each record: a later batch only stored it if it was newer."""
    return _latest_per_key(rows, "batch_id")


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current-records table."""
    return _newest_rows(read_batches(spark, target)).select(*RECORD_COLUMNS)


def stream_latest_record_upsert(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Upsert every micro-batch into the current-records table; returns the table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(spark, batch, batch_id, target)

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return read_current(spark, target)


def demotion_step(spark: SparkSession, t: Tables, target: str, changes: str,
                  cfg: QcConfig = QcConfig()) -> Callable[[DataFrame, int], None]:
    """The per-batch work of ``stream_short_duration_demotion``: arriving rows are checked
    with the grouped short-duration audit against the static tables, flagged active rows
    enter the current-records table already demoted, and the demotions this batch made are
    written once under its batch id (a replay of a committed batch writes nothing)."""

    def demote(rows: DataFrame) -> DataFrame:
        flagged = audits.short_durations_by_group(t, cfg, records=rows).select("experiment_record_id").distinct()
        marked = rows.join(flagged.withColumn("_flagged", F.lit(True)), "experiment_record_id", "left")
        hit = F.coalesce(F.col("_flagged"), F.lit(False))
        return (marked.withColumn("_old_status", F.col("curation_status"))
                .withColumn("curation_status", F.when(hit, F.lit(cfg.in_progress_status))
                            .otherwise(F.col("curation_status")).cast("int"))
                .withColumn("_demoted", hit))

    def step(batch: DataFrame, batch_id: int) -> None:
        arriving = merge_into_current(spark, batch, batch_id, target, demote)
        demoted = arriving.where("_demoted").select(
            "experiment_record_id", F.col("_old_status").alias("old_status"),
            F.lit(cfg.in_progress_status).cast("int").alias("new_status"))
        _write_batch_once(spark, demoted, changes, batch_id)

    return step


def stream_short_duration_demotion(spark: SparkSession, t: Tables, stream: DataFrame, target: str,
                                   changes: str, checkpoint: str, cfg: QcConfig = QcConfig()) -> DataFrame:
    """Keep the current-records table with short-duration records demoted as they arrive,
    appending each demotion to the change set once. Returns the current-records table."""
    step = demotion_step(spark, t, target, changes, cfg)
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))
    return read_current(spark, target)
