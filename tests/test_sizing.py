"""Test that a larger state history increases the task count rather than the rows per task."""

import pytest

from starmart.quality.source import history_anomalies
from starmart.reports.delays import state_transitions
from starmart.specs import load_sql_spec
from tests.comparing import assert_same_rows, run_sql
from tests.event_log import max_shuffle_rows_per_task
from tests.samples import time_at, make_state_change

ROWS_PER_TASK = 100


@pytest.fixture
def long_history(spark, make_source, as_if_large):
    """Yield a skewed source with enough state changes for about 30 tasks, half for one service."""
    spark.conf.set("spark.starmart.rowsPerTask", ROWS_PER_TASK)
    uniform_rows = [
        make_state_change(2 + n // 5, 1 + n % 7, time_at(n)) for n in range(1500)
    ]
    hot_key_rows = [make_state_change(1, 1 + n % 3, time_at(n)) for n in range(1400)]
    # This unparseable time is synthetic.
    invalid_rows = [make_state_change(1, 2, hora="late")] * 20
    yield make_source(
        estado_servicio=uniform_rows + hot_key_rows + hot_key_rows[::20] + invalid_rows
    )
    spark.conf.unset("spark.starmart.rowsPerTask")


def test_history_anomalies_limits_shuffle_rows_per_task(spark, long_history, tmp_path):
    expected = run_sql(
        long_history, load_sql_spec("starmart.quality", "history_anomalies")
    )

    def run_job() -> None:
        assert_same_rows(history_anomalies(spark, long_history), expected)

    assert max_shuffle_rows_per_task(spark, tmp_path, run_job) <= 2 * ROWS_PER_TASK


def test_state_transitions_limits_shuffle_rows_per_task(spark, long_history, tmp_path):
    expected = run_sql(
        long_history, load_sql_spec("starmart.reports", "state_transitions")
    )

    def run_job() -> None:
        assert_same_rows(state_transitions(spark, long_history), expected)

    assert max_shuffle_rows_per_task(spark, tmp_path, run_job) <= 2 * ROWS_PER_TASK
