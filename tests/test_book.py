"""Book jobs against a plain-Python replay of the same frames."""

import os

import pandas as pd
import pytest
from candlewick.operators import book
from tests.plain_book import Replay
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = os.path.join(data_root(), request.param)
    frames = pd.read_parquet(os.path.join(data_dir, "frames.parquet"))
    frames["received_at"] = frames["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return data_dir, Replay(frames)


def _ts(v):
    return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_ts(v) if hasattr(v, "year") else v for v in r))
    return sorted(out, key=lambda x: tuple("" if v is None else v for v in x[:4]))


def test_long_connections_are_replayed_in_pieces(spark, case):
    data_dir, ref = case
    frames = spark.read.parquet(os.path.join(data_dir, "frames.parquet"))
    cut = book.quote_stream(frames, piece_frames=20)
    cols = cut.columns
    want = sorted((c, tr, s, p, _ts(t), snap, *top) for c, tr, s, p, t, snap, *top in ref.quote_stream())
    assert sorted(_rows(cut, cols)) == want


def test_frame_rules_on_hand_made_frames(spark):
    import datetime as dt

    from candlewick import schemas
    from candlewick.sources import frames as fr

    t = dt.datetime(2026, 3, 11, 12, 0)
    # Every frame below is made up for the test.
    bodies = [
        ("[1010]", "heartbeat"),
        ('[7,1,[["o",1,"10.5","2","1"]]]', "data"),
        ('[ 7 , 2 , [ ["o", 0, "10.6", "1", "2"] ] ]', "data"),
        ('[7,3,[],"extra"]', "data"),
        ('[7,4,[["o",1,"10.5"', "reject"),
        ('[7,5,[["o",1,"10.5","2","1"]]]xyz', "reject"),
        ('["7",6,[]]', "reject"),
        ('[7,"6",[]]', "reject"),
        ('[7,7,"not a list"]', "reject"),
        ('{"a":1}', "reject"),
        ("", "reject"),
    ]
    df = spark.createDataFrame([(1, 1, "USDT_X", t, b) for b, _ in bodies], schemas.FRAMES)
    got = {r["body"]: ("heartbeat" if r["heartbeat"] else "data" if r["valid"] else "reject")
           for r in fr.parse_frames(df).collect()}
    assert [got[b] for b, _ in bodies] == [want for _, want in bodies]
    messages = {(r["sequence"], r["position"], r["tag"]) for r in fr.book_messages(df).collect()}
    assert messages == {(1, 0, "o"), (2, 0, "o")}


def test_one_long_connection_is_spread_over_many_tasks(spark):
    """A made-up feed with a single connection: deltas, a few snapshots, copies and late frames."""
    import json
    import random
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from candlewick.sources import frames as fr

    rng, start, rows = random.Random(9), datetime(2026, 3, 11, 12), []
    for n in range(6000):
        price = f"{100 + rng.randint(-30, 30) / 10:.2f}"
        message = ["o", rng.randint(0, 1), price, rng.choice(["0.00000000", "1.5", "2"]), "0"]
        if n in (700, 3100, 3101):
            message = ["i", {"currencyPair": "USDT_BTC", "orderBook": [{"101.00": "1"}, {"99.00": "2"} if n == 700 else {}]}, "0"]
        rows.append((1, 7, "USDT_BTC", start + timedelta(seconds=n + 50 * (n % 97 == 0)), json.dumps([5, n, [message]])))
    frames = spark.createDataFrame(rows + rows[::50], "conn_id long, trade_id long, pair string, received_at timestamp, body string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        sizes = [r["count"] for r in fr.data_frames(frames).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(sizes) == 6000 and max(sizes) < 6000 / 4
    whole = sorted(tuple(r) for r in book.quote_stream(frames, piece_frames=10**9).collect())
    assert len(whole) == 5300
    assert sorted(tuple(r) for r in book.quote_stream(frames, piece_frames=400).collect()) == whole


def test_an_emptied_book_has_no_top(spark):
    """Made-up frames: a snapshot whose only level is removed again."""
    bodies = ['[5,1,[["i",{"currencyPair":"A_B","orderBook":[{"2.0":"1"},{}]},"0"]]]', '[5,2,[["o",0,"2.0","0.00000000","0"]]]']
    frames = spark.createDataFrame([(1, 1, "A_B", None, b) for b in bodies], "conn_id long, trade_id long, pair string, received_at timestamp, body string")
    assert book.top_of_book(frames).count() == 0
    assert [r["ask"] for r in book.quote_stream(frames).orderBy("sequence").collect()] == [2.0, None]


@pytest.mark.parametrize("query", [book.book_at, book.top_of_book, book.quote_stream, book.bid_changes, book.quotes_with_flags, book.book_depth])
def test_frames_are_parsed_and_shuffled_once(spark, odd_dir, capsys, query):
    query(spark.read.parquet(os.path.join(odd_dir, "frames.parquet"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and plan.count("FileScan") == 1


def test_a_larger_feed_has_more_tasks(spark, odd_dir, monkeypatch):
    frames = spark.read.parquet(os.path.join(odd_dir, "frames.parquet"))
    whole = sorted(tuple(r) for r in book.book_at(frames).collect())
    monkeypatch.setattr(book, "TASK_FRAMES", frames.count() // 40)
    spread = book.book_at(frames)
    assert spread.rdd.getNumPartitions() >= 40
    assert sorted(tuple(r) for r in spread.collect()) == whole


@pytest.mark.parametrize("query", [book.book_at, book.bid_changes, book.quotes_with_flags])
def test_long_and_short_connections_give_the_same(spark, odd_dir, query):
    frames = spark.read.parquet(os.path.join(odd_dir, "frames.parquet"))
    whole, cut = query(frames), query(frames, piece_frames=20)
    assert cut.columns == whole.columns
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))


def test_frames_after_the_last_moment_are_not_unpacked(spark, capsys):
    """Frames made up for the test: a snapshot and two changes of its ask."""
    bodies = ['[5,1,[["i",{"currencyPair":"A_B","orderBook":[{"2.0":"1.0"},{"1.0":"1.0"}]}]]]',
              '[5,2,[["o",0,"2.0","3.0","1"]]]', '[5,3,[["o",0,"2.0","4.0","2"]]]']
    frames = spark.createDataFrame([(1, 1, "A_B", None, b) for b in bodies], "conn_id long, trade_id long, pair string, received_at timestamp, body string")
    held = book.book_after(frames, spark.createDataFrame([(1, 2, 0)], "conn_id long, sequence long, position int"))
    assert sorted((r["side"], r["price"], r["size"]) for r in held.collect()) == [("ask", 2.0, 3.0), ("bid", 1.0, 1.0)]
    capsys.readouterr()
    held.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate posexplode(_messages") < plan.index("<= _last")


@pytest.mark.parametrize("query", [book.quote_stream, book.book_depth, book.quotes_with_flags])
def test_a_message_is_no_row_before_its_replay(spark, odd_dir, capsys, query):
    query(spark.read.parquet(os.path.join(odd_dir, "frames.parquet"))).explain()
    assert "Generate posexplode" not in capsys.readouterr().out


def test_replay_reads_messages_as_the_final_book_does(spark):
    """Frames made up for the test: numbers and texts in unusual forms, and messages that are none."""
    bodies = [
        '[5,1,[["i",{"currencyPair":"A_B","orderBook":[{"20":"1","2e1":2.50,"x":"1","21":null},{"10":"3","1_0":"9","11d":" 4 "}]}]]]',
        '[5,2,[["o","1","12.0","1.5d"],["o",1,"11.5",2],["o",0],"o",7,null,{"o":1},[]]]',
        '[5,3,[["o",0,"19","Infinity"],["o",0,"19","1e-11"],["o",1,"1٢","1"],["o",0,"11.5","6"]]]']
    frames = spark.createDataFrame([(1, 1, "A_B", None, b) for b in bodies], "conn_id long, trade_id long, pair string, received_at timestamp, body string")
    tops = ["bid", "bid_size", "ask", "ask_size"]
    final = book.best_levels(book.book_at(frames).filter("price IS NOT NULL")).select(*tops).collect()
    assert [tuple(r) for r in final] == [(12.0, 1.5, 11.5, 6.0)]
    for piece_frames in (10**9, 1):
        quotes = book.quote_stream(frames, piece_frames=piece_frames).orderBy("sequence", "position").select(*tops).collect()
        assert len(quotes) == 13 and quotes[-1] == final[0]
