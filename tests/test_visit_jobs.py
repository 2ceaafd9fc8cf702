import pytest

from quarry.plans import visits
from tests.oracle import assert_same

CASES = [
    (visits.visit_schema_profile, visits.VISIT_SCHEMA_PROFILE_SQL),
    (visits.visit_describe_stats, visits.VISIT_DESCRIBE_STATS_SQL),
    (visits.visit_correlation, visits.VISIT_CORRELATION_SQL),
    (visits.visit_group_stats, visits.VISIT_GROUP_STATS_SQL),
    (visits.engine_distinct_values, visits.ENGINE_DISTINCT_VALUES_SQL),
    (visits.search_engine_index, visits.SEARCH_ENGINE_INDEX_SQL),
    (visits.visit_one_hot, visits.VISIT_ONE_HOT_SQL),
    (visits.visit_feature_assemble, visits.VISIT_FEATURE_ASSEMBLE_SQL),
    (visits.visit_derived_columns, visits.VISIT_DERIVED_COLUMNS_SQL),
    (visits.visit_engine_filter, visits.VISIT_ENGINE_FILTER_SQL),
    (visits.visitor_age_udfs, visits.VISITOR_AGE_UDFS_SQL),
    (visits.visit_csv_roundtrip, visits.VISIT_CSV_ROUNDTRIP_SQL),
    (visits.status_confusion_matrix, visits.STATUS_CONFUSION_MATRIX_SQL),
    (visits.status_binary_metrics, visits.STATUS_BINARY_METRICS_SQL),
    (visits.status_multiclass_metrics, visits.STATUS_MULTICLASS_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
