"""Declared schemas of the stored tables, the landed payload tables and the derived tables."""

from pyspark.sql import types as T

CANDLE_KEY = ["base", "quote", "period", "timestamp"]
SERIES_KEY = ["base", "quote", "period"]

CANDLES = T.StructType(
    [
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("high", T.FloatType()),
        T.StructField("low", T.FloatType()),
        T.StructField("open", T.FloatType()),
        T.StructField("close", T.FloatType()),
        T.StructField("average", T.FloatType()),
        T.StructField("volume", T.FloatType()),
    ]
)

TRADE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("open_at", T.TimestampType()),
    T.StructField("close_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("open_average", T.FloatType()),
    T.StructField("target", T.FloatType()),
    T.StructField("open", T.FloatType()),
    T.StructField("close", T.FloatType()),
    T.StructField("highest_bid", T.FloatType()),
]
TRADES = T.StructType(TRADE_FIELDS)
TRADE_COLUMNS = [f.name for f in TRADE_FIELDS]

SHORTLIST = T.StructType(
    [
        T.StructField("quote", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("average", T.FloatType()),
        T.StructField("target", T.FloatType()),
        T.StructField("confidence", T.FloatType()),
    ]
)

CHART_PAYLOADS = T.StructType(
    [
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LISTING_PAYLOADS = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("conn_id", T.LongType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TRADE_CHANGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + TRADE_FIELDS[1:]
)

RATCHETS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("average", T.FloatType()),
    ]
)

TABLES = {
    "candles": CANDLES,
    "trades": TRADES,
    "shortlist": SHORTLIST,
    "chart_payloads": CHART_PAYLOADS,
    "listing_payloads": LISTING_PAYLOADS,
    "frames": FRAMES,
    "trade_changes": TRADE_CHANGES,
    "ratchets": RATCHETS,
}
