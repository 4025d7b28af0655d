"""The SQL forms of the window jobs equal the DataFrame jobs."""

from __future__ import annotations

import os

from helpers import rows
from tidewater.plans import csv, sensors, sql


def test_sql_forms_equal_dataframe_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert rows(sql.tumble_sum_sql(spark, folder)) == rows(sensors.sensor_tumble_sum(spark, folder))
    assert rows(sql.hop_sum_sql(spark, folder)) == rows(sensors.sensor_hop_sum(spark, folder))
    assert rows(sql.csv_tumble_sum_sql(spark, folder)) == rows(csv.csv_tumble_minute_sum(spark, folder))
    assert rows(sql.group_sum_sql(spark, folder)) == rows(sensors.sensor_group_sum(spark, folder))
