"""Jobs that follow the topic over many runs: landing order, restarts, merges."""

import datetime as dt
import json
import os
import random

import pytest

import brute
from voltaic.operators import paging
from voltaic.schemas import  READINGS

NOW = dt.datetime(2026, 5, 1, 12)
START = dt.datetime(2007, 3, 1)


def record(partition, offset, meter, minute, power=1.0, topic="t"):
    value = {"meter_id": meter, "timestamp": (START + dt.timedelta(minutes=minute)).isoformat(), "global_active_power": power, "voltage": 230.0}
    return (topic, partition, offset, str(meter), json.dumps(value | {f"sub_metering_{k}": 0.0 for k in (1, 2, 3)}), NOW)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pages_are_found_by_their_bounds(spark):
    rng = random.Random(9)
    readings = [(k, k % 3, START + dt.timedelta(minutes=rng.randrange(9)), 1.0, 1.0, 0.0, 0.0, 0.0) for k in range(95)]
    table = spark.createDataFrame(readings, READINGS)
    index = paging.page_index(spark, table, 10)
    ordered = sorted(readings, key=lambda r: (r[2], r[0]))
    pages = [ordered[k : k + 10] for k in range(0, 95, 10)]
    assert rows(index) == sorted([(k + 1, p[0][2], p[0][0], p[-1][2], p[-1][0], len(p)) for k, p in enumerate(pages)], key=repr)
    for k in (1, 7, 10):
        assert [tuple(r) for r in paging.fetch_page(table, index, k).collect()] == pages[k - 1]
    assert paging.fetch_page(table, index, 11).count() == 0
    with pytest.raises(ValueError):
        paging.page_index(spark, table, 0)
