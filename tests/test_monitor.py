"""The whole monitor against its parts run as plain batches, with stops and repeated runs."""

from __future__ import annotations

import collections

import pytest
from tickstream.operators.bars import ohlcv_bars
from tickstream.plans import bars
from tickstream.session import new_work_dir

FIELDS = ("ticker", "price", "headline", "event_time", "alert_type")


def test_a_second_check_alerts_no_bar_again(spark, sf0001):
    path = f"{new_work_dir(spark, 'periodic-test')}/alerts"
    first = bars.periodic_anomaly_alerts(spark, sf0001, path).collect()
    assert first and sorted(bars.periodic_anomaly_alerts(spark, sf0001, path).collect()) == sorted(first)
