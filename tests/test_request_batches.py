"""Batches of requests against applying them one at a time, with requests that name what the batch has added."""

import datetime as dt
import random

import pytest

import brute
from voltaic.operators import changes, registry
from voltaic.schemas import CONSUMPTION, CONSUMPTION_CHANGES, METERS, READINGS

NOW = dt.datetime(2026, 5, 1, 12)


@pytest.mark.parametrize("seed", [1, 2])
def test_registry_requests_that_depend_on_each_other(spark, seed):
    rng = random.Random(seed)
    meters = [(k, f"n{k}", NOW - dt.timedelta(days=9)) for k in range(1, 7)]
    asked = []
    for seq in rng.sample(range(1, 500), 40):
        action = rng.choice(["create", "create", "rename", "rename", "rename", "retire", None])
        name = rng.choice([f"n{rng.randrange(12)}", f" n{rng.randrange(12)}\t", "", None, "x" * 101] if rng.random() < 0.3 else [f"n{rng.randrange(12)}"])
        asked.append((seq, action, None if action == "create" else rng.choice([None, *range(1, 25)]), None if action == "retire" else name))
    outcomes, final = brute.apply_registry(
        [dict(zip(METERS.fieldNames(), m)) for m in meters], [dict(zip(("seq", "action", "meter_id", "name"), r)) for r in asked], 6, NOW
    )
    readings = spark.createDataFrame([(k, k, NOW, 1.0, 1.0, 0.0, 0.0, 0.0) for k in range(1, 9)], READINGS)
    requests = spark.createDataFrame(asked, "seq long, action string, meter_id long, name string")
    change, left = registry.apply_meter_requests(spark, spark.createDataFrame(meters, METERS), requests, readings, NOW)
    assert {r.seq: r.status for r in change.report.collect()} == outcomes
    assert {r.meter_id: (r.name, r.created_at) for r in change.table.collect()} == final
    assert {r.meter_id for r in left.collect()} >= {k for k in final if k < 9}


def test_a_long_chain_of_renames_takes_few_rounds(spark, monkeypatch):
    """Each meter takes the name that the one before it has just left."""
    rounds, judge = [], registry.judge
    monkeypatch.setattr(registry, "judge", lambda *args: rounds.append(1) or judge(*args))
    meters = spark.range(1, 20_001).selectExpr("id AS meter_id", "concat('n', id) AS name", "TIMESTAMP_NTZ'2026-01-01 00:00:00' AS created_at")
    requests = spark.range(1, 20_001).selectExpr("id AS seq", "'rename' AS action", "id AS meter_id", "concat('n', id - 1) AS name")
    change, _ = registry.apply_meter_requests(spark, meters, requests, spark.createDataFrame([], READINGS), NOW)
    assert change.table.where("name = concat('n', meter_id - 1)").count() == 20_000
    assert len(rounds) < 4


@pytest.mark.parametrize("seed", [1, 2])
def test_consumption_requests_that_name_added_rows(spark, seed):
    rng = random.Random(seed)
    day = dt.date(2007, 5, 1)
    table = [(k, day, "00:00:00", *[float(k)] * 7) for k in (2, 5)]
    asked = []
    for seq in rng.sample(range(1, 300), 60):
        op = rng.choice(["insert", "update", "update", "delete"])
        fields = rng.choice([["voltage"], ["date", "time"], ["id"], []]) if op == "update" else None
        row_id = None if op == "insert" else rng.randrange(25)
        asked.append((seq, op, row_id, fields, rng.choice(["2/5/07", "2007-05-03", None]), rng.choice(["00:01:00", "00:02:00", None]), *[float(seq)] * 7))
    as_dicts = [dict(zip(schema.fieldNames(), row)) for schema, rows in ((CONSUMPTION, table), (CONSUMPTION_CHANGES, asked)) for row in rows]
    final, status = brute.apply_changes(as_dicts[:2], as_dicts[2:])
    change = changes.apply_consumption_changes(spark.createDataFrame(table, CONSUMPTION), spark.createDataFrame(asked, CONSUMPTION_CHANGES))
    assert {r.id: r.asDict() for r in change.table.collect()} == final
    assert {r.seq: r.status for r in change.report.collect()} == status
