"""Incremental jobs as Structured Streaming queries.

Each job reads its table as a stream of arriving files, keeps its state in
a checkpoint folder (so a stopped query resumes where it left off, without
loss or double counting), and writes through an idempotent sink. The
``(spark, tables_dir)`` entry points run the query over everything
available and return the resulting table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time
from blotter.operators.prepare import REQUIRED_FOR_MODEL, prepare_incidents
from blotter.operators.versions import REVISED_FIELDS, latest_version, revision_effects
from blotter.plans.modelling import LEAST_FIT_PARTITIONS, dealt, default_models, encode_train, fit_model, prepared_incidents
from blotter.sources.export import parse_export_lines, quarantined, valid_rows
from blotter.storage import path_exists, run_dir, stored
from blotter.streaming.sink import BATCH_COL, compact, keyed_log, publish, read_latest, read_log, read_version, run_available, stream_table
from blotter.tables import read_incidents


def running_type_counts(incidents: DataFrame, key: str = "primary_type") -> DataFrame:
    """Running row count per category of a stream (values as stored, null a group)."""
    return incidents.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def running_type_rates(incidents: DataFrame, key: str = "primary_type") -> DataFrame:
    """Running total, arrests and arrest rate among known outcomes per category."""
    agg = incidents.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.count(F.col("arrest")).alias("_known"),
    )
    return agg.select(
        key, "total", "arrests", F.try_divide(F.col("arrests").cast("double"), F.col("_known")).alias("arrest_rate")
    )


def daily_counts(incidents: DataFrame, delay: str = "30 days") -> DataFrame:
    """Incidents per day of occurrence, with an event-time watermark of ``delay``.

    The wall-clock occurrence time is used as an instant in UTC, so days are
    the incident's local calendar days whatever the session zone. Rows with
    an unparsable date carry no event time and are left out; rows arriving
    later than ``delay`` behind the latest seen time may be dropped.
    """
    ts = parse_incident_time("date_text")
    event_time = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC")
    )
    timed = incidents.select(event_time.alias("event_time")).filter(F.col("event_time").isNotNull())
    counted = timed.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 day")).count()
    day = F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return counted.select(day.alias("day"), "count")


def _run_keyed(spark: SparkSession, stream: DataFrame, keys, job: str, out_dir: str | None) -> DataFrame:
    """Run over all that has arrived; a later run with the same ``out_dir`` goes on from there."""
    root = out_dir or run_dir(spark, job)
    out = os.path.join(root, "table")
    writer = stream.writeStream.outputMode("update").foreachBatch(keyed_log(out))
    run_available(writer, os.path.join(root, "checkpoint"))
    return compact(spark, read_latest(spark, out, keys), os.path.join(root, "current"))


def streaming_type_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stream = running_type_counts(stream_table(spark, tables_dir, "incident_reports"))
    return _run_keyed(spark, stream, ["primary_type"], "stream_type_counts", out_dir)


def streaming_rate_by_type(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stream = running_type_rates(stream_table(spark, tables_dir, "incident_reports"))
    return _run_keyed(spark, stream, ["primary_type"], "stream_rate_by_type", out_dir)


def streaming_daily_counts(spark: SparkSession, tables_dir: str, delay: str = "30 days", out_dir: str | None = None) -> DataFrame:
    stream = daily_counts(stream_table(spark, tables_dir, "incident_reports"), delay)
    return _run_keyed(spark, stream, ["day"], "stream_daily_counts", out_dir)


CURRENT_SCHEMA = (
    "record_id long, arrest boolean, domestic boolean, primary_type string, location_description string, district int, last_revision_id long"
)


def upsert_revisions(spark: SparkSession, base: DataFrame, revisions: DataFrame, root: str) -> DataFrame:
    """Apply a revision stream to ``base`` rows continuously; return the current rows.

    The stream keeps each record's net revision effect as state (an
    order-insensitive aggregate, so out-of-order arrival and redelivered
    revisions change nothing). After every micro-batch the changed records
    are merged with their base rows, the others are taken from the version before, and
    both are written as the new version of the current table; ``current_incidents``
    reads it at any time. Revisions of unknown records are dropped by the inner join
    with the base. A batch writes the whole table, so triggers should be minutes apart.
    """
    base_path = os.path.join(root, "base")
    if not path_exists(spark, os.path.join(base_path, "_SUCCESS")):
        base.write.mode("overwrite").parquet(base_path)
    stored_base = spark.read.schema(base.schema).parquet(base_path)
    unrevised = stored_base.select("record_id", *REVISED_FIELDS, F.lit(None).cast("bigint").alias("last_revision_id"))
    versions = os.path.join(root, "current")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = stored(batch, "revised_records")  # the stream's state is read once
        fields = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in REVISED_FIELDS]
        revised = stored_base.join(changed.filter(~F.col("_deleted")), "record_id").select("record_id", *fields, "last_revision_id")
        before = read_version(spark, versions, CURRENT_SCHEMA, before=batch_id)
        untouched = (unrevised if before is None else before).join(changed.select("record_id"), "record_id", "left_anti")
        publish(untouched.unionByName(revised), versions, batch_id)

    writer = revision_effects(revisions).writeStream.outputMode("update").foreachBatch(merge)
    run_available(writer, os.path.join(root, "checkpoint"))
    current = current_incidents(spark, root)
    return unrevised if current is None else current


def current_incidents(spark: SparkSession, root: str) -> DataFrame | None:
    """The current table of ``upsert_revisions``, also while it runs or after it was stopped; None before the first batch."""
    return read_version(spark, os.path.join(root, "current"), CURRENT_SCHEMA)


def streaming_revision_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    base = latest_version(read_incidents(spark, tables_dir))
    revisions = stream_table(spark, tables_dir, "report_revisions")
    return upsert_revisions(spark, base, revisions, out_dir or run_dir(spark, "stream_revision_upsert"))


def ingest_export_stream(spark: SparkSession, lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Ingest a stream of export lines: valid rows and quarantined lines per batch.

    The file source's checkpoint records which files were read, so after a
    stop and restart no file is ingested twice; each batch writes both
    outputs under its batch id, so a replayed batch overwrites itself.
    """
    incidents = os.path.join(root, "incidents")
    quarantine = os.path.join(root, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_export_lines(batch).persist()
        try:
            keyed_log(incidents)(valid_rows(parsed), batch_id)
            keyed_log(quarantine)(quarantined(parsed), batch_id)
        finally:
            parsed.unpersist()

    run_available(lines.writeStream.foreachBatch(write), os.path.join(root, "checkpoint"))
    return read_log(spark, incidents).drop("_batch"), read_log(spark, quarantine).drop("_batch")


def streaming_export_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = stream_table(spark, tables_dir, "export_lines")
    good, _ = ingest_export_stream(spark, lines, out_dir or run_dir(spark, "stream_export_ingest"))
    return good


def score_stream(spark: SparkSession, incidents: DataFrame, model_path: str, root: str) -> DataFrame:
    """Score a stream of raw incidents with a saved pipeline and append the scores.

    Rows that agree in all inputs of the model have the same score, so each batch scores
    its different inputs once and joins them to its rows. A batch writes under its
    batch id, so a replayed batch overwrites itself.
    """
    model = PipelineModel.load(model_path)
    inputs = [c for c in REQUIRED_FOR_MODEL if c != "label"]
    out = os.path.join(root, "batch_scores")

    def score(batch: DataFrame, batch_id: int) -> None:
        rows = prepare_incidents(batch, keep=("record_id", *inputs)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored = model.transform(dealt(rows.select(*inputs).distinct(), LEAST_FIT_PARTITIONS)).select(
                *inputs, vector_to_array(F.col("probability"), "float64")[1].alias("probability"), "prediction"
            )
            keyed_log(out)(rows.join(scored, inputs).select("record_id", "probability", "prediction"), batch_id)
        finally:
            rows.unpersist()

    run_available(incidents.writeStream.foreachBatch(score), os.path.join(root, "checkpoint"))
    parts = [spark.read.parquet(out).drop(BATCH_COL)] if path_exists(spark, out) else []
    earlier = os.path.join(root, "scores")  # where a file sink kept the scores of older runs
    if path_exists(spark, earlier):
        parts.append(spark.read.parquet(earlier))
    return reduce(DataFrame.unionByName, parts)


def save_forest(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Fit the forest on the training split and save it with its dictionaries."""
    split = encode_train(prepared_incidents(spark, tables_dir))
    try:
        spec = next(own for own in default_models() if own.name == "forest")
        forest = fit_model(spec, split).model
        PipelineModel(stages=[*split.feature_model.stages, forest]).save(path)
    finally:
        split.release()


def streaming_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score arriving incidents by the forest saved under ``out_dir``, which the first run fits."""
    root = out_dir or run_dir(spark, "stream_scoring")
    model_path = os.path.join(root, "model")
    if not path_exists(spark, model_path):
        save_forest(spark, tables_dir, model_path)
    return score_stream(spark, stream_table(spark, tables_dir, "incident_reports"), model_path, root)
