"""Trade, shortlist and refresh jobs: DuckDB SQL where it states the result, brute force elsewhere."""

import os

import numpy as np
import pandas as pd
import pytest
from candlewick.jobs import trades as jt
from tests.conftest import data_root
from tests.oracle import assert_same

KEYS = {
    "active_trades": ["id"],
    "trade_lookup": ["id"],
    "trade_upsert": ["id"],
    "ratchet_targets": ["id"],
    "refresh_cycle": ["id"],
    "admit_candidates": ["quote"],
    "trade_returns": ["id"],
    "rank_shortlist": ["quote"],
    "shortlist_drain": ["quote"],
    "shortlist_add": ["quote"],
    "shortlist_replace": ["quote"],
    "fetch_cycle": ["quote"],
}


def _replay_by_hand(data_dir):
    trades = pd.read_parquet(os.path.join(data_dir, "trades.parquet"))
    rat = pd.read_parquet(os.path.join(data_dir, "ratchets.parquet")).drop_duplicates(["run_id", "base", "quote"])
    first = rat.groupby("run_id")["event_time"].min().reset_index().sort_values(["event_time", "run_id"])
    order = {r: i for i, r in enumerate(first["run_id"])}
    out = {}
    for t in trades.itertuples():
        target, runs = np.float32(t.target), 0
        if t.base == "USDT" and pd.isna(t.close_at):
            mine = rat[(rat.base == t.base) & (rat.quote == t.quote)].copy()
            mine["o"] = mine["run_id"].map(order)
            for a in mine.sort_values("o")["average"]:
                rise = float(target) * 1.0025
                target = np.float32(rise if pd.isna(a) else max(float(a) * 0.995, rise))
                runs += 1
        out[t.id] = (float(target), runs)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratchet_replay_matches_a_plain_loop(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {r["id"]: (r["target"], r["runs"]) for r in jt.ratchet_replay(spark, data_dir).collect()}
    assert got == _replay_by_hand(data_dir)


def test_new_trades_ids_are_stable_and_distinct(spark, sf_dir):
    a = {r["quote"]: r["id"] for r in jt.new_trades(spark, sf_dir).collect()}
    b = {r["quote"]: r["id"] for r in jt.new_trades(spark, sf_dir).collect()}
    assert a == b and len(set(a.values())) == len(a)
    existing = {r["id"] for r in spark.read.parquet(os.path.join(sf_dir, "trades.parquet")).collect()}
    assert not existing & set(a.values())
