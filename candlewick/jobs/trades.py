"""Trade, shortlist and refresh jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import params, schemas
from candlewick.jobs import defaults as d
from candlewick.operators import shortlist as osl
from candlewick.operators import trades as ot
from candlewick.plans import compaction as pc
from candlewick.plans import refresh as pr
from candlewick.plans import selection as ps
from candlewick.plans import trades_log as tl
from candlewick.session import new_store
from candlewick.sources import store
from candlewick.sources.tables import load, table_path

# Hand-picked shortlist entries (quote, average, target, confidence) added by the shortlist_add job.
HAND_PICKED = [("BTC", 20629.39, 20629.39, 1.0), ("HANDPICK", 0.5, 0.5, 1.0)]


def active_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot.active_trades(load(spark, data_dir, "trades"), params.BASE)


def trade_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rows of all trades that the change log names."""
    changes = load(spark, data_dir, "trade_changes")
    return ot.trade_lookup(ot.trade_upsert(load(spark, data_dir, "trades"), changes), changes)


def new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot.new_trades(load(spark, data_dir, "shortlist"), d.RUN_TIME, params.BASE)


def trade_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed change log to a fresh store and publish the latest-row view."""
    store_dir = new_store(spark, "trade_upsert")
    tl.append_changes(load(spark, data_dir, "trade_changes"), store_dir, "landed")
    return tl.current_trades(spark, load(spark, data_dir, "trades"), store_dir)


def ratchet_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot.ratchet_targets(load(spark, data_dir, "trades"), load(spark, data_dir, "candles"), d.RUN_TIME)


def ratchet_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot.ratchet_replay(load(spark, data_dir, "trades"), load(spark, data_dir, "ratchets"))


def admit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot.admit_candidates(load(spark, data_dir, "shortlist"), load(spark, data_dir, "trades"), params.BASE)


def trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ot.trade_returns(load(spark, data_dir, "trades"))


def rank_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return osl.rank_shortlist(load(spark, data_dir, "shortlist"))


def _seeded_shortlist(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    store_dir = new_store(spark, name)
    path = pr.shortlist_path(store_dir)
    store.replace(load(spark, data_dir, "shortlist"), path)
    return store_dir, path


def shortlist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hand-picked entries to a copy of the shortlist and read the table back."""
    _, path = _seeded_shortlist(spark, data_dir, "shortlist_add")
    current = store.read_latest(spark, path, schemas.SHORTLIST)
    added = osl.shortlist_add(current, osl.hand_picked(spark, HAND_PICKED, d.RUN_TIME))
    store.replace(added, path)
    return store.read_latest(spark, path, schemas.SHORTLIST)


def shortlist_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain a copy of the shortlist: the entries read, in ranking order."""
    _, path = _seeded_shortlist(spark, data_dir, "shortlist_drain")
    return ps.drain_shortlist(spark, path).select("quote", "confidence", "position")


def shortlist_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a copy of the shortlist with the screen at the run time; read it back."""
    store_dir, _ = _seeded_shortlist(spark, data_dir, "shortlist_replace")
    return pr.replace_shortlist(spark, load(spark, data_dir, "candles"), d.RUN_TIME, store_dir)


def refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh run into a fresh store: the trades after the ratchet (the shortlist is replaced too)."""
    store_dir = new_store(spark, "refresh_cycle")
    trades, _ = pr.refresh(spark, load(spark, data_dir, "candles"), load(spark, data_dir, "trades"), d.RUN_TIME,
                           d.CYCLE_RUN_ID, store_dir)
    return trades


def fetch_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute run into a fresh store: the new shortlist."""
    store_dir = new_store(spark, "fetch_cycle")
    _, shortlist = pr.fetch_cycle(spark, load(spark, data_dir, "chart_payloads", check=True),
                                  [table_path(data_dir, "candles")], load(spark, data_dir, "trades"), d.RUN_TIME,
                                  d.CYCLE_RUN_ID, store_dir)
    return shortlist


def select_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select trades from a copy of the shortlist: the new pending trades."""
    store_dir, path = _seeded_shortlist(spark, data_dir, "select_trades")
    return ps.select_trades(spark, path, load(spark, data_dir, "trades"), d.RUN_TIME, store_dir)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store as runs leave it: the compacted change log.

    The landed changes and the candles of each day came in batches of their own, and the shortlist was replaced twice.
    """
    store_dir, path = _seeded_shortlist(spark, data_dir, "compact_store")
    store.replace(osl.rank_shortlist(store.read_latest(spark, path, schemas.SHORTLIST)).limit(10), path)
    changes, candles = load(spark, data_dir, "trade_changes"), load(spark, data_dir, "candles")
    for part in range(3):
        tl.append_changes(changes.filter(F.pmod(F.xxhash64("id", "version"), F.lit(3)) == part), store_dir, f"landed-{part}")
        store.write_batch(candles.filter(F.pmod(F.dayofyear("timestamp"), F.lit(3)) == part), f"{store_dir}/candles", f"days-{part}")
    pc.compact(spark, load(spark, data_dir, "trades"), store_dir)
    return store.read_log(spark, tl.log_root(store_dir), schemas.TRADE_CHANGES)


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the landed changes in several runs, merge their files, and read every past state of the trades."""
    store_dir = new_store(spark, "trade_history")
    changes, log = load(spark, data_dir, "trade_changes"), tl.log_root(store_dir)
    for part in range(3):
        tl.append_changes(changes.filter(F.pmod(F.xxhash64("id", "version"), F.lit(3)) == part), store_dir, f"run-{part}")
    store.merge(spark, log, list(store.folders(spark, log)), 1)
    return ot.trade_history(load(spark, data_dir, "trades"), store.read_log(spark, log, schemas.TRADE_CHANGES))
