"""Cooldown breaks and sessions against their reference SQL, split and unsplit."""

import pytest

from canvasflow.plans import behaviour as b
from canvasflow.sources.tables import read_placements
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (b.run_cooldown_violations, b.COOLDOWN_VIOLATIONS_SQL),
    (b.run_cooldown_violation_summary, b.COOLDOWN_VIOLATION_SUMMARY_SQL),
    (b.run_user_sessions, b.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, small, run, sql):
    assert_same_rows(run(spark, small), duck_rows(small, sql))


@pytest.mark.parametrize("fn,sql", [(b.user_sessions, b.USER_SESSIONS_SQL),
                                    (b.cooldown_violations, b.COOLDOWN_VIOLATIONS_SQL)])
def test_split_users_give_same_result(spark, small, fn, sql):
    """Every user heavy, cut into ten-minute buckets (sessions span many buckets)."""
    raw = read_placements(spark, small)
    assert_same_rows(fn(raw, heavy_rows=1, max_heavy_keys=100_000, split_seconds=600), duck_rows(small, sql))
