"""Each report step over the whole log against its reference SQL."""

import pytest

from canvasflow.plans import steps as s
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (s.run_parse_timestamp, s.PARSE_TIMESTAMP_SQL),
    (s.run_truncate_to_second, s.TRUNCATE_TO_SECOND_SQL),
    (s.run_derive_time_columns, s.DERIVE_TIME_COLUMNS_SQL),
    (s.run_extract_hour, s.EXTRACT_HOUR_SQL),
    (s.run_extract_day, s.EXTRACT_DAY_SQL),
    (s.run_normalize_to_utc, s.NORMALIZE_TO_UTC_SQL),
    (s.run_date_label, s.DATE_LABEL_SQL),
    (s.run_distinct_days, s.DISTINCT_DAYS_SQL),
    (s.run_hour_index, s.HOUR_INDEX_SQL),
    (s.run_format_report_line, s.FORMAT_REPORT_LINE_SQL),
    (s.run_series_style, s.SERIES_STYLE_SQL),
    (s.run_hour_sequence, s.HOUR_SEQUENCE_SQL),
    (s.run_alias_key, s.ALIAS_KEY_SQL),
    (s.run_select_drop_columns, s.SELECT_DROP_COLUMNS_SQL),
    (s.run_drop_null_buckets, s.DROP_NULL_BUCKETS_SQL),
    (s.run_day_slice, s.DAY_SLICE_SQL),
    (s.run_count_by_key, s.COUNT_BY_KEY_SQL),
    (s.run_count_by_keys, s.COUNT_BY_KEYS_SQL),
    (s.run_bucket_first_timestamp, s.BUCKET_FIRST_TIMESTAMP_SQL),
    (s.run_dense_rank_in_hour, s.DENSE_RANK_IN_HOUR_SQL),
    (s.run_global_top_k, s.GLOBAL_TOP_K_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, run, sql):
    assert_same_rows(run(spark, small), duck_rows(small, sql))


def test_sorted_steps_are_in_order(spark, small):
    rows = s.run_sort_mixed_direction(spark, small).collect()
    keys = [(x.date, x.hour, -x["count"], x.pixel_color) for x in rows]
    assert keys == sorted(keys)
    hours = [(x.date is not None, x.date, x.hour) for x in s.run_sort_chronological(spark, small).collect()]
    assert hours == sorted(hours, key=lambda k: (k[0], k[1] or 0, k[2] or 0))


def test_collected_series_positions(spark, small):
    rows = s.run_collect_series(spark, small).collect()
    by_color = {}
    for x in rows:
        by_color.setdefault(x.pixel_color, []).append((x.position, x.hour_index))
    for points in by_color.values():
        points.sort()
        assert [p for p, _ in points] == list(range(1, len(points) + 1))
        assert [h for _, h in points] == sorted(h for _, h in points)
