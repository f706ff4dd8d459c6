"""Explicit schemas of the stored tables and of the event payload.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

MEASURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]

# Header names of a raw minute file, in header order.
HISTORY_HEADER = [
    "Date",
    "Time",
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
]
HISTORY_MEASURES = HISTORY_HEADER[2:]

# The five measures a reading carries.
READING_MEASURES = [
    "global_active_power",
    "voltage",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]

# The nine data columns of a consumption row (everything but the id).
CONSUMPTION_FIELDS = ["date", "time"] + MEASURES

ROLLUP_VALUES = [
    "avg_power",
    "peak_power",
    "kitchen_wh",
    "laundry_wh",
    "water_heater_ac_wh",
    "samples",
]

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()


def _fields(names, dtype, nullable=True):
    return [T.StructField(n, dtype, nullable) for n in names]


POWER_HISTORY = T.StructType(
    [T.StructField("file_name", _S), T.StructField("line_no", _L)]
    + _fields(HISTORY_HEADER, _S)
)

CONSUMPTION = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("date", T.DateType()),
        T.StructField("time", _S),
    ]
    + _fields(MEASURES, _D)
)

CONSUMPTION_CHANGES = T.StructType(
    [
        T.StructField("seq", _L),
        T.StructField("op", _S),
        T.StructField("id", _L),
        T.StructField("set_fields", T.ArrayType(_S)),
        T.StructField("date", _S),
        T.StructField("time", _S),
    ]
    + _fields(MEASURES, _D)
)

METERS = T.StructType(
    [
        T.StructField("meter_id", _L),
        T.StructField("name", _S),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

METER_REQUESTS = T.StructType(
    [
        T.StructField("seq", _L),
        T.StructField("action", _S),
        T.StructField("meter_id", _L),
        T.StructField("name", _S),
    ]
)

BACKFILL_REQUESTS = T.StructType(
    [
        T.StructField("seq", _L),
        T.StructField("meter_id", _L),
        T.StructField("start_date", _S),
        T.StructField("end_date", _S),
    ]
)

READING_EVENTS = T.StructType(
    [
        T.StructField("topic", _S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", _L),
        T.StructField("key", _S),
        T.StructField("value", _S),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("reading_id", _L),
        T.StructField("meter_id", _L),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
    + _fields(READING_MEASURES, _D)
)

DAILY_ROLLUP = T.StructType(
    [
        T.StructField("meter_id", _L),
        T.StructField("day", T.DateType()),
        T.StructField("avg_power", _D),
        T.StructField("peak_power", _D),
        T.StructField("kitchen_wh", _D),
        T.StructField("laundry_wh", _D),
        T.StructField("water_heater_ac_wh", _D),
        T.StructField("samples", _L),
        T.StructField("computed_at", T.TimestampNTZType()),
    ]
)

READING_REMOVALS = T.StructType(
    [
        T.StructField("seq", _L),
        T.StructField("reading_id", _L),
        T.StructField("meter_id", _L),
    ]
)

STORED_POSITIONS = T.StructType(
    [
        T.StructField("reading_id", _L),
        T.StructField("topic", _S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", _L),
    ]
)

TABLES = {
    "power_history": POWER_HISTORY,
    "consumption": CONSUMPTION,
    "consumption_changes": CONSUMPTION_CHANGES,
    "meters": METERS,
    "meter_requests": METER_REQUESTS,
    "backfill_requests": BACKFILL_REQUESTS,
    "reading_events": READING_EVENTS,
    "readings": READINGS,
    "daily_rollup": DAILY_ROLLUP,
    "reading_removals": READING_REMOVALS,
    "stored_positions": STORED_POSITIONS,
}

READING_COLUMNS = [f.name for f in READINGS.fields]
CONSUMPTION_COLUMNS = [f.name for f in CONSUMPTION.fields]
ROLLUP_COLUMNS = [f.name for f in DAILY_ROLLUP.fields]
METER_COLUMNS = [f.name for f in METERS.fields]
