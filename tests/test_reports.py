"""Backtest, feed and trading reports against plain loops over the same rows."""

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from candlewick.jobs import defaults as d
from candlewick.jobs import screen as js
from candlewick.jobs import trades as jt
from candlewick.operators import trades as ot
from candlewick.sources import store
from candlewick.sources.tables import load
from tests.conftest import data_root
from tests.plain_book import  close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def frames(data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "frames.parquet"))
    return rows.assign(received_at=rows["received_at"].dt.tz_convert("UTC").dt.tz_localize(None))


def shortlists(spark, data_dir):
    by_run = defaultdict(dict)
    for r in js.shortlist_history(spark, data_dir).collect():
        by_run[r.as_of][r.quote] = r.average
    first = pd.Timestamp(d.HISTORY_FIRST_RUN).tz_localize(None)
    return [((at := (first + pd.Timedelta(seconds=900 * k)).to_pydatetime()), by_run.get(at, {})) for k in range(d.HISTORY_RUNS)]


def test_screen_turnover(spark, data_dir):
    got = {r.as_of: (r.size, r.entered, r.dropped) for r in js.screen_turnover(spark, data_dir).collect()}
    before = None
    for at, listed in shortlists(spark, data_dir):
        now = set(listed)
        changes = (None, None) if before is None else (sorted(now - before), sorted(before - now))
        assert got.pop(at) == (len(now), *changes)
        before = now
    assert not got


def test_backtest_trades_by_the_rules(spark, data_dir):
    candles = pd.read_parquet(os.path.join(data_dir, "candles.parquet"))
    candles = candles[(candles["base"] == "USDT") & (candles["period"] == 900)]
    values = ["high", "low", "open", "close", "average", "volume"]
    candles = candles.sort_values(["quote", "timestamp", *values], na_position="first").drop_duplicates(["quote", "timestamp"])
    candles["timestamp"] = candles["timestamp"].dt.tz_convert("UTC").dt.tz_localize(None)
    series = {q: (g["timestamp"].to_numpy(), g["average"].to_numpy(float)) for q, g in candles.groupby("quote")}
    held, want = {}, []
    for at, listed in shortlists(spark, data_dir):
        for quote in set(held) | set(listed):
            times, averages = series[quote]
            price = averages[np.searchsorted(times, np.datetime64(at), side="right") - 1]
            if quote in held:
                opened, bought, target = held[quote]
                if price < target:
                    want.append((quote, opened, at, bought, price, price / bought))
                    del held[quote]
                else:
                    held[quote] = opened, bought, max(target * 1.0025, 0 if math.isnan(price) else price * 0.995)
            if quote in listed and quote not in held:
                held[quote] = at, price, price * 0.995
    want += [(quote, opened, None, bought, None, None) for quote, (opened, bought, _) in held.items()]
    got = sorted(map(tuple, js.screen_backtest(spark, data_dir).collect()), key=str)
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want, key=str)):
        assert all(close(x, y) for x, y in zip(b, a)), (a, b)

    sweep = js.threshold_sweep(spark, data_dir).collect()
    assert len(sweep) == 27
    own = next(r for r in sweep if tuple(r[:3]) == (6000.0, 0.02, 0.005))
    ratios = [r[5] for r in want if r[2] is not None]
    assert tuple(own[3:6]) == (len(want), len(ratios), sum(r > 1 for r in ratios))
    assert own.mean_ratio == (pytest.approx(np.mean(ratios)) if ratios else None)


def test_compacted_changes_do_what_the_log_did(spark, data_dir):
    trades, log = load(spark, data_dir, "trades"), load(spark, data_dir, "trade_changes")
    net = jt.compact_store(spark, data_dir)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(ot.trade_upsert(trades, net)) == rows(ot.trade_upsert(trades, log))
    assert rows(ot.net_changes(trades, net)) == rows(net)
    assert net.count() == net.select("id").distinct().count()


def test_readers_open_few_folders_however_many_runs_there_were(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_AT", 4)
    monkeypatch.setattr(store, "CHAPTER", 5)
    for run in range(22):
        assert store.write_batch(spark.range(run, run + 1).coalesce(1), f"{tmp_path}/log", str(run))
    assert not store.write_batch(spark.range(1), f"{tmp_path}/log", "3")
    assert [r.id for r in store.read_log(spark, f"{tmp_path}/log", "id long").orderBy("id").collect()] == list(range(22))
    assert len(store.folders(spark, f"{tmp_path}/log")) <= 6
