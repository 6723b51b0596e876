"""Flight-history queries against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tarmac.plans import features as fs
from tarmac.plans import jobs
from tarmac.plans import modelling_table as mt
from tests.conftest import data_dir, duck, rows_equal

CASES = [
    (jobs.prepare_modelling_table, mt.PREPARE_MODELLING_TABLE_SQL),
    (jobs.delay_by_weekday_daypart, mt.DELAY_BY_WEEKDAY_DAYPART_SQL),
    (jobs.cleaning_funnel, mt.CLEANING_FUNNEL_SQL),
    (jobs.duplicate_flight_records, mt.DUPLICATE_FLIGHT_RECORDS_SQL),
    (jobs.flight_time_features, mt.FLIGHT_TIME_FEATURES_SQL),
    (jobs.clock_validity_report, mt.CLOCK_VALIDITY_REPORT_SQL),
    (jobs.describe_numeric_columns, mt.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (jobs.corr_with_arrdelay, mt.CORR_WITH_ARRDELAY_SQL),
    (jobs.corr_predictor_pairs, mt.CORR_PREDICTOR_PAIRS_SQL),
    (jobs.missing_value_counts, mt.MISSING_VALUE_COUNTS_SQL),
    (jobs.category_value_counts, mt.CATEGORY_VALUE_COUNTS_SQL),
    (jobs.imputation_fill_values, mt.IMPUTATION_FILL_VALUES_SQL),
    (jobs.categorical_fill_values_max, mt.CATEGORICAL_FILL_VALUES_MAX_SQL),
    (jobs.preview_modelling_rows, mt.PREVIEW_MODELLING_ROWS_SQL),
    (jobs.imputed_quartiles, mt.IMPUTED_QUARTILES_SQL),
    (jobs.outlier_fences, mt.OUTLIER_FENCES_SQL),
    (jobs.outlier_values, mt.OUTLIER_VALUES_SQL),
    (jobs.outlier_counts, mt.OUTLIER_COUNTS_SQL),
    (jobs.carryover_baseline_metrics, mt.CARRYOVER_BASELINE_METRICS_SQL),
    (jobs.modelling_table_quality_checks, mt.MODELLING_TABLE_QUALITY_CHECKS_SQL),
    (jobs.approx_category_cardinality, mt.APPROX_CATEGORY_CARDINALITY_SQL),
    (jobs.heavy_hitter_categories, mt.HEAVY_HITTER_CATEGORIES_SQL),
    (jobs.delay_by_carrier_route, mt.DELAY_BY_CARRIER_ROUTE_SQL),
    (jobs.category_index, fs.CATEGORY_INDEX_SQL),
    (jobs.feature_layout, fs.FEATURE_LAYOUT_SQL),
    (jobs.normalized_numeric_features, fs.NORMALIZED_NUMERIC_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql):
    got = job(spark, data_dir("sf0.01"))
    ours = [tuple(r) for r in got.collect()]
    rel = duck("sf0.01").sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in rel.columns]
    ok, why = rows_equal(ours, rel.fetchall())
    assert ok, why
