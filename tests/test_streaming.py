import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.operators.aggregates import arrest_rates
from blotter.streaming.jobs import current_incidents, running_type_counts, running_type_rates, upsert_revisions
from blotter.streaming.sink import keyed_log, read_latest, run_available
from blotter.operators.versions import apply_revisions, latest_version
from blotter.tables import INCIDENT_SCHEMA, REVISION_SCHEMA, read_incidents, read_table

from rowsutil import rows_of


def _chunks(df, n):
    with_id = df.withColumn("_chunk", (F.rand(1) * n).cast("int"))
    return [with_id.filter(F.col("_chunk") == i).drop("_chunk") for i in range(n)]


def test_counts_survive_restart(spark, sf001, tmp_path):
    incidents = read_incidents(spark, sf001)
    src = str(tmp_path / "src")
    parts = _chunks(incidents, 3)
    for i in range(2):
        parts[i].coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = spark.readStream.schema(INCIDENT_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        writer = running_type_counts(stream).writeStream.outputMode("update").foreachBatch(keyed_log(out))
        run_available(writer, ckpt)

    run()
    parts[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    run()  # restart on the same checkpoint: only the new file is read
    got = read_latest(spark, out, ["primary_type"])
    expected = incidents.groupBy("primary_type").agg(F.count(F.lit(1)).alias("count"))
    assert rows_of(got) == rows_of(expected)


def test_rates_match_batch(spark, sf001, tmp_path):
    incidents = read_incidents(spark, sf001)
    src = str(tmp_path / "src")
    for i, p in enumerate(_chunks(incidents, 4)):
        p.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = spark.readStream.schema(INCIDENT_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    out = str(tmp_path / "out")
    writer = running_type_rates(stream).writeStream.outputMode("update").foreachBatch(keyed_log(out))
    run_available(writer, str(tmp_path / "ckpt"))
    assert rows_of(read_latest(spark, out, ["primary_type"])) == rows_of(arrest_rates(incidents, ["primary_type"]))


def test_streaming_upsert_matches_batch_under_reordering(spark, sf001, tmp_path):
    base = latest_version(read_incidents(spark, sf001))
    revisions = read_table(spark, sf001, "report_revisions")
    src = str(tmp_path / "revs")
    # Deliver in shuffled chunks with every revision twice.
    for i, p in enumerate(_chunks(revisions.unionByName(revisions), 3)):
        p.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = spark.readStream.schema(REVISION_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    got = upsert_revisions(spark, base, stream, str(tmp_path / "run"))
    fields = ["record_id", "arrest", "domestic", "primary_type", "location_description", "district", "last_revision_id"]
    expected = apply_revisions(base, revisions).select(*fields)
    assert rows_of(got.select(*fields)) == rows_of(expected)


def test_current_table_changes_after_each_batch(spark, tmp_path):
    """Also a version whose write was cut off does no harm."""
    schema, root = "record_id long, arrest boolean, domestic boolean, primary_type string, location_description string, district int", str(tmp_path / "run")
    base = spark.createDataFrame([(i, False, False, "THEFT", "STREET", i) for i in range(4)], schema)
    at = [datetime(2024, 1, day) for day in range(1, 5)]
    feed = [
        [(1, 0, at[1], at[1], "update", True, None, None, None, None), (2, 1, at[0], at[1], "delete", None, None, None, None, None)],
        [(3, 0, at[0], at[2], "update", False, None, "FRAUD", None, None), (4, 9, at[0], at[2], "update", True, None, None, None, None)],
        [(1, 0, at[1], at[3], "update", True, None, None, None, None), (5, 1, at[3], at[3], "update", True, None, None, None, None)],
    ]
    (tmp_path / "feed").mkdir()
    stream = spark.readStream.schema(REVISION_SCHEMA).option("recursiveFileLookup", "true").parquet(str(tmp_path / "feed"))
    wanted = [(True, "THEFT", 1), (True, "FRAUD", 1), (True, "FRAUD", 1)]
    for i, rows in enumerate(feed):
        spark.createDataFrame(rows, REVISION_SCHEMA).write.parquet(str(tmp_path / "feed" / str(i)))
        upsert_revisions(spark, base, stream, root)
        (tmp_path / "run" / "current" / f"{i + 1:012d}-cut-off").mkdir()
        current = {row.record_id: row for row in current_incidents(spark, root).collect()}
        assert current.keys() == {0, 2, 3}
        assert (current[0].arrest, current[0].primary_type, current[0].last_revision_id) == wanted[i]
        assert current[2].last_revision_id is None and current[2].district == 2


def test_export_stream_ingests_each_file_once(spark, sf001, tmp_path):
    from blotter.sources.export import ingest_lines
    from blotter.streaming.jobs import ingest_export_stream
    from blotter.tables import EXPORT_LINE_SCHEMA

    lines = read_table(spark, sf001, "export_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    src = str(tmp_path / "src")
    root = str(tmp_path / "run")
    half = len(names) // 2 or 1
    for i, name in enumerate(names[:half]):
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
    stream = spark.readStream.schema(EXPORT_LINE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    ingest_export_stream(spark, stream, root)
    for i, name in enumerate(names[half:], start=half):
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
    good, bad = ingest_export_stream(spark, stream, root)  # restart: only new files are read
    batch_good, batch_bad = ingest_lines(lines)
    assert rows_of(good) == rows_of(batch_good)
    assert rows_of(bad) == rows_of(batch_bad)


def test_jobs_go_on_where_they_stopped(spark, sf001, tmp_path):
    from blotter.streaming.jobs import streaming_export_ingest

    first = rows_of(streaming_export_ingest(spark, sf001, str(tmp_path / "run")))
    assert first and rows_of(streaming_export_ingest(spark, sf001, str(tmp_path / "run"))) == first


def test_daily_counts_keep_rows_within_the_watermark(spark, tmp_path):
    from blotter.streaming.jobs import daily_counts

    schema = "date_text string"
    src = str(tmp_path / "src")
    # Made-up incident dates: two days in order, then a row 40 days late.
    first = [("01/05/2024 01:00:00 AM",), ("01/05/2024 11:00:00 PM",), ("02/20/2024 12:30:00 PM",), ("bad",)]
    late = [("01/06/2024 03:00:00 AM",), ("02/20/2024 01:00:00 PM",)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(src, "b"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    out = str(tmp_path / "out")
    writer = daily_counts(stream, "30 days").writeStream.outputMode("update").foreachBatch(keyed_log(out))
    run_available(writer, str(tmp_path / "ckpt"))
    got = {str(r.day): r["count"] for r in read_latest(spark, out, ["day"]).collect()}
    # Rows within the delay always count; a row later than the delay may be dropped.
    assert got["2024-01-05"] == 2 and got["2024-02-20"] == 2
    assert set(got) <= {"2024-01-05", "2024-01-06", "2024-02-20"} and got.get("2024-01-06", 1) == 1


def test_stream_scoring_matches_batch_scoring(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    from blotter.operators import features as fx
    from blotter.operators.prepare import prepare_incidents
    from blotter.streaming.jobs import score_stream

    incidents = read_incidents(spark, sf001)
    prepared = prepare_incidents(incidents)
    stages = fx.fit_features(prepared)
    linear = LogisticRegression(featuresCol="features", labelCol="label", maxIter=10).fit(stages.transform(prepared))
    path = str(tmp_path / "model")
    PipelineModel(stages=[*stages.stages, linear]).save(path)
    src = str(tmp_path / "src")
    for i, part in enumerate(_chunks(incidents, 2)):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = spark.readStream.schema(INCIDENT_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    got = score_stream(spark, stream, path, str(tmp_path / "run"))
    batch = PipelineModel.load(path).transform(prepared)
    p_arrest = vector_to_array("probability")[1].alias("probability")
    found, wanted = (sorted(map(tuple, df.collect())) for df in (got, batch.select("record_id", p_arrest, "prediction")))
    assert len(found) == prepared.count()
    assert [(key, prediction) for key, _, prediction in found] == [(key, prediction) for key, _, prediction in wanted]
    assert [score for _, score, _ in found] == pytest.approx([score for _, score, _ in wanted])


def test_stream_scores_equal_inputs_once_and_keeps_earlier_scores(spark, sf001, tmp_path, monkeypatch):
    from blotter.streaming import jobs

    scored, dealt = [], jobs.dealt
    monkeypatch.setattr(jobs, "dealt", lambda df, n: scored.append(df.count()) or dealt(df, n))
    incidents = read_incidents(spark, sf001).limit(300).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(4)))).drop("_copy")
    incidents.write.parquet(str(tmp_path / "src"))
    jobs.save_forest(spark, sf001, str(tmp_path / "model"))
    earlier = spark.createDataFrame([(-1, 0.5, 0.0)], "record_id long, probability double, prediction double")
    earlier.write.parquet(str(tmp_path / "run" / "scores"))
    stream = spark.readStream.schema(INCIDENT_SCHEMA).parquet(str(tmp_path / "src"))
    got = jobs.score_stream(spark, stream, str(tmp_path / "model"), str(tmp_path / "run"))
    assert 0 < sum(scored) <= 300 < got.count() and got.where("record_id = -1").count() == 1
