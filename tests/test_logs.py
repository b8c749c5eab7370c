import pytest

from aqueduct.plans import logs
from tests.conftest import data_path
from tests.oracle import assert_same_rows

CASES = [
    (logs.run_actions_per_user, logs.ACTIONS_PER_USER_SQL),
    (logs.run_unique_items_per_user, logs.UNIQUE_ITEMS_PER_USER_SQL),
    (logs.run_most_recent_action_per_user, logs.MOST_RECENT_ACTION_PER_USER_SQL),
    (logs.run_user_log_reports, logs.USER_LOG_REPORTS_SQL),
    (logs.run_action_counts_per_user, logs.ACTION_COUNTS_PER_USER_SQL),
    (logs.run_last_action_per_user, logs.LAST_ACTION_PER_USER_SQL),
    (logs.run_daily_active_users, logs.DAILY_ACTIVE_USERS_SQL),
    (logs.run_top_items_by_users, logs.TOP_ITEMS_BY_USERS_SQL),
    (logs.run_item_conversion, logs.ITEM_CONVERSION_SQL),
    (logs.run_sessions, logs.SESSIONS_SQL),
    (logs.run_weekly_retention, logs.WEEKLY_RETENTION_SQL),
    (logs.run_quarantine_bad_rows, logs.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root, ["user_logs"])
