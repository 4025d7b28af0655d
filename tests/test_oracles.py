"""Each job equals its DuckDB statement over the same tables, on regular and odd data."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duck, rows
from tidewater.plans import  logins, names, sensors


LARGE_KEYS = {"sensor_row_frame", "sensor_sum_changelog", "sensor_high_water", "watermark_delay", "csv_row_frame_sum", "login_fail_pairs", "login_break_ins", "login_new_addresses"}


@pytest.mark.parametrize(
    "job,sql",
    [(sensors.sensor_row_frame, sensors.SENSOR_ROW_FRAME_SQL), (logins.login_fail_pairs, logins.LOGIN_FAIL_PAIRS_SQL), (logins.login_fail_alerts, logins.LOGIN_FAIL_ALERTS_SQL)],
    ids=["row_frame", "pairs", "alerts"],
)
def test_small_time_blocks_change_nothing(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(rows(job(spark, data_dir, block_seconds=60)), duck(data_dir, sql))
