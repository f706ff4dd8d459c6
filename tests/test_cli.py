"""The command line."""

import datetime as dt

import pytest

from voltaic import cli
from voltaic.schemas import READINGS


def test_one_call_answers_for_one_meter_and_range(spark, tmp_path):
    rows = [(k, meter, dt.datetime(2007, 3, day, 9), power, 230.0, 0.0, 0.0, 0.0)
            for k, (meter, day, power) in enumerate([(1, 1, 1.0), (1, 2, 2.0), (1, 3, 4.0), (2, 2, 8.0)])]
    spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/readings.parquet")
    given = ["daily_average_power", str(tmp_path), "--out", f"{tmp_path}/out", "--meters", "1", "--start", "2007-03-02", "--end", "2007-03-02"]
    assert cli.main(given) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [(1, dt.date(2007, 3, 2), 2.0)]
    with pytest.raises(SystemExit):
        cli.main(["rollup_audit", str(tmp_path), "--meters", "1"])


def test_readings_are_sent_to_the_named_brokers(spark, tmp_path, monkeypatch):
    from voltaic.sources import topic

    start = dt.datetime(2007, 3, 1, 23)
    rows = [(k, k % 2, start + dt.timedelta(hours=k), float(k), 230.0, 0.0, 0.0, 0.0) for k in range(6)]
    spark.createDataFrame([*rows, (9, 1, None, 1.0, 230.0, 0.0, 0.0, 0.0)], READINGS).write.parquet(f"{tmp_path}/readings.parquet")
    sent = []

    def send(events, servers, name, **options):
        # Stands in for Kafka.
        sent.append((servers, name, sorted(r.key for r in events.collect())))
        return len(sent[-1][2])

    monkeypatch.setattr(topic, "publish_to_kafka", send)
    given = ["publish_reading_events", str(tmp_path), "--servers", "broker:9092", "--topic", "minutes", "--out", f"{tmp_path}/out"]
    assert cli.main(given) == 0
    assert sent == [("broker:9092", "minutes", keys) for keys in (["1"], ["0"], ["0", "0", "1", "1", "1"])]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7
