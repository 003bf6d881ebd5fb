"""Region queries against a plain rectangle join in SQL."""

import pytest

from canvasflow.plans import regions as rg
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (rg.run_region_participation, rg.REGION_PARTICIPATION_SQL),
    (rg.run_region_color_composition, rg.REGION_COLOR_COMPOSITION_SQL),
    (rg.run_region_hourly_activity, rg.REGION_HOURLY_ACTIVITY_SQL),
    (rg.run_region_top_users, rg.REGION_TOP_USERS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, small, run, sql):
    assert_same_rows(run(spark, small), duck_rows(small, sql))


def test_odd_tables(spark):
    from tests.conftest import scale_folder
    odd = scale_folder("odd")
    assert_same_rows(rg.run_region_participation(spark, odd), duck_rows(odd, rg.REGION_PARTICIPATION_SQL))
