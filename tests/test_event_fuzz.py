"""Event validation against the plain-Python rules on generated payloads.

The payloads are made up for the test: tricky numbers, timestamps, extra keys
and broken wrappers, combined at random with a fixed seed.
"""

import random

import brute

NUMBERS = ["1", "-1", "1.0", "1e2", "1E2", "-0", "0.5", ".5", "5.", "012", "1e400", "-1e400", "NaN", "Infinity",
           "-Infinity", "true", "false", "null", '"1"', '" 1 "', '"1.0"', '"1e2"', '"abc"', '""', "[1]", '{"a": 1}',
           '"NaN"', '"12.50"', "1.5", '"1.5"', "25.0", "2.0e0"]
TIMES = ['"2007-01-01T00:00:00"', '"2007-01-01 00:00:00"', '"2007-01-01T00:00:00.1234567"',
         '"2007-01-01T00:00:00.123456"', '"2007-1-01T00:00:00"', '"2007-01-01t00:00:00"', '"2007-01-01T24:00:00"',
         '"2007-01-01T23:59:60"', '"2007-02-29T00:00:00"', '"2008-02-29T00:00:00"', '"2007-01-01T00:00:00Z"',
         '"2007-01-01T00:00:00+05:30"', '"2007-01-01T00:00:00-05:00"', '"2007-01-01T00:00:00+0530"', '"2007-01-01"',
         "1167609600", "null", '"2007-01-01T00:00"', '" 2007-01-01T00:00:00"']
EXTRAS = ["", ', "note": "a } b { \\" c"', ', "x": {"y": [1, 2, {"z": null}]}', ', "meter_id": 9', ', "u": "\\u00e9"']
WRAPS = [lambda s: "  " + s + "\n", lambda s: s + " x", lambda s: s + "}", lambda s: s[:-1] + ",}",
         lambda s: "[" + s + "]", lambda s: s.replace('"', "'")]


def _payloads(n, seed=3):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        body = (
            '{"meter_id": %s, "timestamp": %s, "global_active_power": %s, "voltage": 240.0, '
            '"sub_metering_1": 0.0, "sub_metering_2": %s, "sub_metering_3": 17.0%s}'
        ) % (
            rnd.choice(NUMBERS),
            rnd.choice(TIMES),
            rnd.choice(NUMBERS if rnd.random() < 0.3 else ["1.5", "0.25", '"0.4"']),
            rnd.choice(["1.0", "2", '"3"']),
            rnd.choice(EXTRAS),
        )
        if rnd.random() < 0.1:
            body = body.replace('"voltage": 240.0, ', "")
        out.append(rnd.choice(WRAPS)(body) if rnd.random() < 0.2 else body)
    return list(dict.fromkeys(out))


DATE_TEXTS = ["1/1/07", "01/01/2007", "2007-1-1", " 2007-01-01 ", "2007/01/01", "1-1-2007", "29/2/00", "29/2/1900",
              "29/2/68", "29/2/69", "29/2/72", "0/1/07", "1/0/07", "32/1/07", "1/13/07", "001/1/07", "1/1/007",
              "1/1/20071", "\t5/6/2007", "31/4/2007", "30/4/2007", "2007-02-29", "2008-02-29", "n/a", "", None, "?"]
NUMBER_TEXTS = ["1.5", " 1.5 ", "1,5", "1.5.5", "+1.5", "-1.5", "1e5", "1E+5", "1e", "e5", ".5", "5.", "nan", "NaN",
                "inf", "-inf", "Infinity", "1_000", "0x10", "1.5d", "1.5f", "", " ", "?", "1e400", "0", "-0.0", None]
TIME_TEXTS = ["0:1:0", "00:01", "24:00:00", "23:59:60", " 1:2:3 ", "1:2:3:4", "a:b:c", "001:00:00", "-1:00:00",
              "12:30:00.5", "23:59:59", "9:05:07", "", None]


def test_history_rules_on_generated_texts(spark):
    from pyspark.sql import functions as F

    from voltaic.functions.dates import legacy_date_text, migrate_legacy_date, parse_any_date, time_of_day_ok
    from voltaic.functions.numbers import parse_plain_number

    rows = [(d, n, t) for d in DATE_TEXTS for n in NUMBER_TEXTS[:6] for t in TIME_TEXTS[:3]]
    rows += [(DATE_TEXTS[0], n, t) for n in NUMBER_TEXTS for t in TIME_TEXTS]
    df = spark.createDataFrame(rows, "d string, n string, t string")
    out = df.select(
        "d", "n", "t",
        parse_any_date(F.col("d")).alias("date"),
        migrate_legacy_date(F.col("d")).alias("legacy"),
        parse_plain_number(F.col("n")).alias("num"),
        time_of_day_ok(F.col("t")).alias("time_ok"),
        legacy_date_text(parse_any_date(F.col("d"))).alias("text"),
    ).collect()
    for r in out:
        assert r.date == brute.any_date(r.d), r.d
        assert r.legacy == brute.legacy_date(r.d), r.d
        assert r.num == brute.plain_number(r.n), r.n
        assert r.time_ok == (brute.hms(r.t) is not None), r.t
        if r.date is not None:
            assert brute.legacy_date(r.text) == r.date
