"""Trade selection: every shortlist entry whose market has no active trade becomes a pending trade,
and the whole shortlist is drained, whether or not an entry became a trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import params
from candlewick.functions.timeutil import epoch_seconds
from candlewick.operators.shortlist import ranked
from candlewick.operators.trades import admit_candidates, new_trades
from candlewick.plans import trades_log as tl
from candlewick.sources import store


def read_shortlist(spark: SparkSession, path: str) -> DataFrame:
    """The whole shortlist in ranking order, as it is now."""
    return ranked(store.read_latest(spark, path, None), "position").checkpoint(eager=True)


def remove_entries(spark: SparkSession, path: str, read: DataFrame) -> None:
    """Remove the entries in ``read``; those written to the table since then stay."""
    remaining = store.read_latest(spark, path, None).join(read.select("quote"), "quote", "left_anti")
    store.replace(remaining, path)


def drain_shortlist(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole shortlist in ranking order and remove exactly the entries read."""
    read = read_shortlist(spark, path)
    remove_entries(spark, path, read)
    return read


def select_trades(spark: SparkSession, shortlist_path: str, snapshot: DataFrame, as_of, store_dir: str,
                  base: str = params.BASE) -> DataFrame:
    """Append one pending trade per admitted entry, then drain the shortlist; returns the new trades.

    The entries go only after the trades are written: a run that dies in between is run again over the
    same entries, and its batch of trades is written once.
    """
    read = read_shortlist(spark, shortlist_path)
    trades = tl.current_trades(spark, snapshot, store_dir)
    pending = new_trades(admit_candidates(read, trades, base), as_of, base).checkpoint(eager=True)
    tl.append_changes(tl.as_changes(pending, "insert", as_of, F.lit(1)), store_dir, _label(as_of))
    remove_entries(spark, shortlist_path, read)
    return pending


def _label(as_of) -> str:
    """Batch name of a selection run: one per run time, so a retried run appends nothing twice."""
    return f"select-{epoch_seconds(as_of)}"
