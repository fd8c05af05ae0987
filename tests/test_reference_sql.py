"""Each job against its reference SQL, run on DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from blotter.plans import descriptive as D
from blotter.plans import encoding as E
from blotter.plans import ingest as I
from blotter.plans import patterns as P
from blotter.plans import records as R
from blotter.plans import scores as S

CASES = {
    "row_count": (D.row_count, D.ROW_COUNT_SQL),
    "top_categories": (D.top_categories, D.TOP_CATEGORIES_SQL),
    "location_hotspots": (D.location_hotspots, D.LOCATION_HOTSPOTS_SQL),
    "yearly_trend": (D.yearly_trend, D.YEARLY_TREND_SQL),
    "outcome_counts": (D.outcome_counts, D.OUTCOME_COUNTS_SQL),
    "overall_rate": (D.overall_rate, D.OVERALL_RATE_SQL),
    "rate_by_volume": (D.rate_by_volume, D.RATE_BY_VOLUME_SQL),
    "rate_ranking": (D.rate_ranking, D.RATE_RANKING_SQL),
    "arrest_rate_by_district": (D.arrest_rate_by_district, D.ARREST_RATE_BY_DISTRICT_SQL),
    "arrest_rate_by_hour": (D.arrest_rate_by_hour, D.ARREST_RATE_BY_HOUR_SQL),
    "arrest_rate_by_year": (D.arrest_rate_by_year, D.ARREST_RATE_BY_YEAR_SQL),
    "arrest_rate_by_location": (D.arrest_rate_by_location, D.ARREST_RATE_BY_LOCATION_SQL),
    "domestic_arrest_rates": (D.domestic_arrest_rates, D.DOMESTIC_ARREST_RATES_SQL),
    "yearly_trend_by_type": (D.yearly_trend_by_type, D.YEARLY_TREND_BY_TYPE_SQL),
    "top_locations_per_district": (D.top_locations_per_district, D.TOP_LOCATIONS_PER_DISTRICT_SQL),
    "monthly_trend": (D.monthly_trend, D.MONTHLY_TREND_SQL),
    "hourly_type_counts": (D.hourly_type_counts, D.HOURLY_TYPE_COUNTS_SQL),
    "incident_analytics_report": (D.incident_analytics_report, D.INCIDENT_ANALYTICS_REPORT_SQL),
    "parse_timestamp": (D.parse_timestamp, D.PARSE_TIMESTAMP_SQL),
    "hour_of_day": (D.hour_of_day, D.HOUR_OF_DAY_SQL),
    "binary_label": (D.binary_label, D.BINARY_LABEL_SQL),
    "flag_to_string": (D.flag_to_string, D.FLAG_TO_STRING_SQL),
    "drop_incomplete": (D.drop_incomplete, D.DROP_INCOMPLETE_SQL),
    "filter_positive": (D.filter_positive, D.FILTER_POSITIVE_SQL),
    "preview": (D.preview, D.PREVIEW_SQL),
    "prepare_incidents": (D.prepare_incidents, D.PREPARE_INCIDENTS_SQL),
    "load_incidents": (I.load_incidents, D.PREPARE_INCIDENTS_SQL),
    "confusion_matrix": (S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    "accuracy": (S.accuracy, S.ACCURACY_SQL),
    "weighted_precision": (S.weighted_precision, S.WEIGHTED_PRECISION_SQL),
    "weighted_recall": (S.weighted_recall, S.WEIGHTED_RECALL_SQL),
    "weighted_f1": (S.weighted_f1, S.WEIGHTED_F1_SQL),
    "auc_roc": (S.auc_roc, S.AUC_ROC_SQL),
    "evaluate_scores": (S.evaluate_scores, S.EVALUATE_SCORES_SQL),
    "compare_models": (S.compare_models, S.COMPARE_MODELS_SQL),
    "best_model": (S.best_model, S.BEST_MODEL_SQL),
    "threshold_curve": (S.threshold_curve, S.THRESHOLD_CURVE_SQL),
    "near_repeat_curve": (P.near_repeat_curve, P.NEAR_REPEAT_CURVE_SQL),
    "hotspot_map": (P.hotspot_map, P.HOTSPOT_MAP_SQL),
    "feature_drift": (P.feature_drift, P.FEATURE_DRIFT_SQL),
    "clean_incident_table": (R.clean_incident_table, R.CLEAN_INCIDENT_TABLE_SQL),
    "recent_beat_activity": (P.recent_beat_activity, P.RECENT_BEAT_ACTIVITY_SQL),
    "metrics_by_district": (S.metrics_by_district, R.METRICS_BY_DISTRICT_SQL),
    "latest_incident_version": (R.latest_incident_version, R.LATEST_INCIDENT_VERSION_SQL),
    "revision_upsert": (R.revision_upsert, R.REVISION_UPSERT_SQL),
    "incident_validation": (R.incident_validation, R.INCIDENT_VALIDATION_SQL),
    "offense_code_check": (R.offense_code_check, R.OFFENSE_CODE_CHECK_SQL),
    "revision_feed_quality": (R.revision_feed_quality, R.REVISION_FEED_QUALITY_SQL),
    "arrest_rate_by_beat": (D.arrest_rate_by_beat, D.ARREST_RATE_BY_BEAT_SQL),
    "string_index": (E.string_index, E.STRING_INDEX_SQL),
    "skip_unseen": (E.skip_unseen, E.SKIP_UNSEEN_SQL),
    "assemble_features": (E.assemble_features, E.ASSEMBLE_FEATURES_SQL),
    "feature_encoding": (E.feature_encoding, E.FEATURE_ENCODING_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(path, f)}')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    job, sql = CASES[name]
    got = job(spark, path)
    expected = con.execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert _rows(tuple(r) for r in got.collect()) == _rows(expected.fetchall())
