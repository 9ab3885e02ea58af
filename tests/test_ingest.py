"""Ingest jobs against DuckDB SQL, and the payload rules on hand-made payloads."""

import datetime as dt
import json

import pytest

from candlewick import schemas
from candlewick.plans import corrections as pc
from candlewick.plans import ingest as pi
from candlewick.session import new_store
from tests.oracle import assert_same


T0 = dt.datetime(2026, 3, 12, 0, 4, tzinfo=dt.timezone.utc)


def _element(date="1773273600000", **over):
    e = {"date": date, "high": "2", "low": "1", "open": "1.5", "close": "1.5", "volume": "10",
         "quoteVolume": "20", "weightedAverage": "1.25"}
    e.update(over)
    return e


def _payloads(spark, rows):
    data = []
    for i, (status, body) in enumerate(rows):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        data.append(("USDT", f"M{i}", 900, status, T0, text))
    return spark.createDataFrame(data, schemas.CHART_PAYLOADS)


def test_ingest_is_idempotent(spark, tmp_path):
    import os
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), "sf0.1")
    payloads = spark.read.parquet(os.path.join(data_dir, "chart_payloads.parquet"))
    base = os.path.join(data_dir, "candles.parquet")
    store = str(tmp_path / "store")
    first = pi.ingest_candles(spark, payloads, [base], store).count()
    assert first > 0
    assert pi.ingest_candles(spark, payloads, [base], store).count() == 0
    total = pi.read_candles(spark, [base, pi.appended_dir(store)])
    assert total.count() == spark.read.parquet(base).count() + first


def test_load_tables_fails_on_a_type_mismatch(spark, tmp_path):
    from candlewick.sources.tables import SchemaMismatch, load_table

    good = spark.createDataFrame([("USDT", "X", 1.5)], "quote string, timestamp string, average double")
    path = str(tmp_path / "shortlist.parquet")
    good.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, "shortlist", path)


def test_appended_candles_are_laid_out_for_pruning(spark, sf_dir, tmp_path):
    """A screen and an append open only the folders of their base, period and dates."""
    from pyspark.sql import functions as F

    from candlewick.plans import ingest as pi
    from candlewick.sources.tables import load

    payloads = load(spark, sf_dir, "chart_payloads")
    rows = pi.ingest_candles(spark, payloads, [], str(tmp_path))
    path = pi.appended_dir(str(tmp_path))
    assert sorted(map(str, pi.read_candles(spark, [path]).collect())) == sorted(map(str, rows.select(*pi.CANDLE_COLUMNS).collect()))
    times = [F.lit("2026-03-11 00:00:00").cast("timestamp"), F.lit("2026-03-11 23:00:00").cast("timestamp")]
    near = pi.read_candles(spark, [path], *times).filter("base = 'USDT' AND period = 900")
    assert near.count() == rows.filter(F.col("timestamp").between(*times) & F.expr("base = 'USDT' AND period = 900")).count() > 0
    assert all("/base=" in f and "/date=" in f for f in pi.read_candles(spark, [path]).inputFiles())
    plan = near._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "base" in filters and "period" in filters and "date" in filters
    assert pi.ingest_candles(spark, payloads, [], str(tmp_path)).count() == 0


def test_corrections_last_and_late_responses_do_not_undo_them(spark):
    # Made-up bars: A was stored twice while unfinished, B is right but for rounding, C is not stored.
    first = T0 - dt.timedelta(minutes=4)
    bar = lambda quote, high: ("USDT", quote, 900, first, high, 1.0, 1.5, 1.5, 1.25, 10.0)
    stored = f"{new_store(spark, 'corrected')}/candles"
    spark.createDataFrame([bar("A", 1.9), bar("A", None), bar("B", 2.000001)], schemas.CANDLES).write.parquet(stored)
    store_dir = new_store(spark, "corrections")

    def run(name, minutes, **values):
        body = json.dumps([_element(str(int(first.timestamp() * 1000)), **values)])
        rows = [("USDT", q, 900, 200, T0 + dt.timedelta(minutes=minutes), body) for q in ("A", "A", "B", "C")]
        changed = pc.correct_candles(spark, spark.createDataFrame(rows, schemas.CHART_PAYLOADS), [stored], store_dir, name)
        highs = sorted((r.quote, round(r.high, 3)) for r in pc.current_candles(spark, [stored], store_dir).collect())
        return sorted(r.quote for r in changed.collect()), highs

    corrected = [("A", 2.0), ("A", 2.0), ("B", 2.0)]
    assert run("one", 5) == (["A"], corrected)
    assert run("one", 5) == ([], corrected)
    assert run("late", 1, high="1.8")[1][:2] == corrected[:2]
    assert run("two", 9, high="3") == (["A", "B"], [("A", 3.0), ("A", 3.0), ("B", 3.0)])
