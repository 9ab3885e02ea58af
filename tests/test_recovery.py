"""Late frames, second runs and odd payloads, on small made-up feeds and bodies."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import book

START = datetime(2026, 3, 11, 13, 0)
PAIR = "USDT_ABC"
FRAMES = "conn_id long, trade_id long, pair string, received_at timestamp, body string"


def at(seconds):
    return START + timedelta(seconds=seconds)


def feed(*frames):
    """Rows of one connection from (sequence, seconds, messages)."""
    return [(1, 7, PAIR, at(seconds), json.dumps([5, sequence, messages])) for sequence, seconds, messages in frames]


def snapshot(bid, ask):
    return ["i", {"currencyPair": PAIR, "orderBook": [{ask: "1"}, {bid: "1"}]}, "0"]


def bid(price, size="1"):
    return ["o", 1, price, size, "0"]


def open_trade(spark, target=100.0):
    row = (7, "USDT", "ABC", START, None, START, 100.0, target, 100.0, None, None)
    return spark.createDataFrame([row], schemas.TRADES)


def ratchets(spark, *rows):
    return spark.createDataFrame([(f"r{s}", "USDT", "ABC", at(s), a) for s, a in rows], "run_id string, base string, quote string, event_time timestamp, average float")


def body(**changed):
    element = {"date": "1773230400000", **{f: "1.5" for f in ("high", "low", "open", "close", "volume", "quoteVolume", "weightedAverage")}}
    return json.dumps([{**element, **changed}])


def test_a_connection_without_messages_is_routed(spark):
    frames = spark.createDataFrame(feed((1, 0, [])) + [(2, 8, PAIR, START, "[1010]")], FRAMES)
    assert [tuple(r) for r in book.route_messages(frames).select("conn_id", "trade_id", "channel", "pair", "messages").collect()] == [(1, 7, 5, None, 0)]


def test_final_books_and_spreads_of_a_made_up_feed(spark):
    frames = spark.createDataFrame(feed((1, 0, [snapshot("100", "102")]), (2, 1, [bid("101", "3")])), FRAMES)
    quotes = book.quote_stream(frames)
    spreads = book.quote_spreads(quotes).orderBy("sequence").collect()
    assert [(round(r["entry_spread"], 6), round(r["exit_spread"], 6)) for r in spreads] == [(0.02, 0.019608), (0.009901, 0.009804)]
    from candlewick.sources import frames as fr

    messages = fr.message_rows(fr.data_frames(frames)).checkpoint()
    levels = {(r["side"], r["price"], r["size"]) for r in fr.snapshot_levels(messages).collect()}
    assert levels == {("ask", 102.0, 1.0), ("bid", 100.0, 1.0)}
    assert [(r["side"], r["price_key"], r["size"], r["removal"]) for r in fr.book_deltas(messages).collect()] == [("bid", "101", 3.0, False)]
    assert frames.filter(F.col("conn_id") == 1).count() == 2
