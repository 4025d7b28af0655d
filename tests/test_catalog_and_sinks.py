"""Catalog tables, static and streaming partition inserts, constant selects."""

from __future__ import annotations
from tidewater.sources.values import select_constant


def test_select_constant(spark):
    assert select_constant(spark).first()[0] == 1
