"""Trade-table operators: active trades, lookups, the change log, stop ratchets and outcomes.

A trade is pending while ``open`` and ``close_at`` are null, open once ``open`` is set and closed
once ``close_at`` is set; pending and open trades are active. The trades table is never updated in
place: changes are appended to a log and the current table is the last applied change per id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import params, schemas
from candlewick.functions.numbers import ratio
from candlewick.functions.timeutil import ts_lit
from candlewick.operators.candles import select_series

TRADE_COLUMNS = schemas.TRADE_COLUMNS
VALUE_COLUMNS = TRADE_COLUMNS[1:]


def active_trades(trades: DataFrame, base: str = params.BASE) -> DataFrame:
    """Trades of ``base`` that are pending or open (``close_at`` null)."""
    return trades.filter((F.col("base") == base) & F.col("close_at").isNull())


def trade_lookup(trades: DataFrame, ids: DataFrame) -> DataFrame:
    """The current row of each trade id named in ``ids`` (a left-semi join; repeats give one row)."""
    return trades.join(ids.select("id").distinct(), "id", "left_semi")


def trade_id(base, quote, as_of) -> F.Column:
    """A 64-bit id fixed by (base, quote, run time): reruns give the same id, other markets another."""
    return F.xxhash64(F.lit("trade"), base, quote, F.unix_micros(ts_lit(as_of)))


def new_trades(entries: DataFrame, as_of, base: str = params.BASE) -> DataFrame:
    """Shortlist entries to pending trades, stamped with the run time."""
    return entries.select(
        trade_id(F.lit(base), F.col("quote"), as_of).alias("id"),
        F.lit(base).alias("base"),
        "quote",
        ts_lit(as_of).alias("open_at"),
        ts_lit(as_of).alias("updated_at"),
        F.col("average").cast("float").alias("open_average"),
        F.col("target").cast("float").alias("target"),
    )


def normalise_changes(changes: DataFrame) -> DataFrame:
    """Change rows with ``op`` trimmed and lower-cased and exact repeats removed."""
    return (
        changes.withColumn("op", F.lower(F.trim(F.col("op"))))
        .filter(F.col("op").isin("insert", "update", "delete"))
        .dropDuplicates(["id", "version"])
    )


def trade_upsert(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """The trades table after applying the change log in version order per id.

    An insert sets (or creates) the row, an update sets it only if it exists at that point, a delete
    removes it. After the last delete the row is absent until an insert, so the final row is the
    last insert or update after that delete, provided the row exists again. Two aggregates per id
    (both combined map-side) and joins on id give that, with no per-id sort.
    """
    ch = normalise_changes(changes)
    cutoff = ch.groupBy("id").agg(F.max(F.when(F.col("op") == "delete", F.col("version"))).alias("_cut"))
    after = ch.join(cutoff, "id").filter(F.col("_cut").isNull() | (F.col("version") > F.col("_cut")))
    last = after.groupBy("id").agg(
        F.max(F.col("op") == "insert").alias("_inserted"),
        F.max_by(F.when(F.col("op") != "delete", F.struct(*VALUE_COLUMNS)), F.when(F.col("op") != "delete", F.col("version"))).alias("_row"),
    )
    summary = cutoff.join(last, "id", "left")
    snap = trades.select("id", F.struct(*VALUE_COLUMNS).alias("_snap"))
    joined = snap.join(summary, "id", "full")
    exists = (F.col("_cut").isNull() & F.col("_snap").isNotNull()) | F.coalesce(F.col("_inserted"), F.lit(False))
    row = F.coalesce(F.col("_row"), F.col("_snap"))
    return joined.filter(exists).select("id", row.alias("_r")).select("id", *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS])


def _walked(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes with ``_stored`` (the snapshot holds the trade) and ``_counts``: it creates, sets or removes a row. An update
    of an absent row and a delete of one do nothing."""
    stored = trades.select("id", F.lit(True).alias("_stored"))
    before = Window.partitionBy("id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    was_set = F.last(F.when(F.col("op") != "update", F.col("op") == "insert"), True).over(before)
    return normalise_changes(changes).join(stored, "id", "left").withColumn("_stored", F.coalesce("_stored", F.lit(False))).withColumn(
        "_counts", (F.col("op") == "insert") | F.coalesce(was_set, "_stored"))


def trade_history(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state that each trade was in: the snapshot is state 0, and every change that does something leads to the next.

    A state is valid from its change to the next one, as logged. The state after a delete gives no row.
    """
    order = Window.partitionBy("id").orderBy("version")
    led_to = _walked(trades, changes).filter("_counts").select(
        "id", F.row_number().over(order).alias("state"), F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(order).alias("valid_to"), "op", *VALUE_COLUMNS)
    first = led_to.filter("state = 1").select("id", F.col("valid_from").alias("valid_to"))
    start = trades.join(first, "id", "left").select(
        "id", F.lit(0).alias("state"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *VALUE_COLUMNS)
    return start.unionByName(led_to.filter("op != 'delete'").drop("op"))


def trades_as_of(history: DataFrame, at) -> DataFrame:
    """The trades table as it stood at a time, from its history."""
    time = ts_lit(at)
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.filter(held).select(*TRADE_COLUMNS)


def net_changes(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """One change per trade that does to the snapshot what all of its changes do, in the log's columns.

    Trades that are absent before and after have none. Reducing the result again changes nothing.
    """
    walked = _walked(trades, changes)
    last = F.max_by(F.struct("op", "changed_at", *VALUE_COLUMNS), F.when(F.col("_counts"), F.col("version")))
    net = walked.groupBy("id", "_stored").agg(F.max("version").alias("version"), F.max("_counts").alias("_any"), last.alias("_last"))
    gone = F.col("_last.op") == "delete"
    op = F.when(gone, "delete").when(F.col("_stored"), "update").otherwise("insert")
    return net.filter(F.col("_any") & (F.col("_stored") | ~gone)).select(
        "id", "version", op.alias("op"), "_last.changed_at", *[F.when(~gone, F.col(f"_last.{c}")).alias(c) for c in VALUE_COLUMNS])


def latest_averages(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """Average of the newest candle at or before ``as_of`` per quote.

    A group limit of one timestamp per series runs before the shuffle, so only the newest bars move.
    """
    from candlewick.operators.indicators import newest_rows

    newest = newest_rows(select_series(candles, base, period, as_of), 1)
    return newest.select("quote", F.col("average").alias("_latest"))


def ratcheted(target: F.Column, average: F.Column) -> F.Column:
    """``max(average * 0.995, target * 1.0025)`` stored as float; a null average keeps the rise."""
    return F.greatest(average.cast("double") * params.STOP_FACTOR, target.cast("double") * params.RISE_FACTOR).cast("float")


def ratchet_targets(trades: DataFrame, candles: DataFrame, as_of, base: str = params.BASE,
                    period: int = params.PERIOD) -> DataFrame:
    """Every trades row, with the stop of active trades of ``base`` that have a candle ratcheted once."""
    latest = latest_averages(candles, as_of, base, period).withColumn("_has", F.lit(True))
    joined = trades.join(latest, "quote", "left")
    hit = (F.col("base") == base) & F.col("close_at").isNull() & F.coalesce(F.col("_has"), F.lit(False))
    return joined.withColumn("target", F.when(hit, ratcheted(F.col("target"), F.col("_latest"))).otherwise(F.col("target"))).select(*TRADE_COLUMNS)


def admit_candidates(shortlist: DataFrame, trades: DataFrame, base: str = params.BASE) -> DataFrame:
    """Shortlist entries whose market has no active trade of ``base``; no cap on positions."""
    blocked = active_trades(trades, base).select("quote")
    return shortlist.join(blocked, "quote", "left_anti")


def trade_returns(trades: DataFrame) -> DataFrame:
    """Closed trades: ``close / open`` and the holding time in whole seconds."""
    closed = trades.filter(F.col("close_at").isNotNull() & F.col("open").isNotNull() & F.col("close").isNotNull())
    held = F.floor((F.unix_micros("close_at") - F.unix_micros("open_at")) / F.lit(1_000_000)).cast("long")
    return closed.select("id", "base", "quote", ratio(F.col("close"), F.col("open")).alias("ratio"), held.alias("held_seconds"))


def run_order(ratchets: DataFrame) -> DataFrame:
    """Run ids with their order number: by earliest event time, ties by run id."""
    from pyspark.sql import Window

    runs = ratchets.groupBy("run_id").agg(F.min("event_time").alias("_first"))
    return runs.select("run_id", F.row_number().over(Window.orderBy("_first", "run_id")).alias("run_seq"))


def _replay_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("run_seq", kind="stable")
    target = np.float32(pdf["target"].iloc[0])
    runs = 0
    for avg, has in zip(pdf["average"].to_numpy(), pdf["_has"].to_numpy()):
        if not has:
            continue
        rise = float(target) * params.RISE_FACTOR
        cand = rise if avg is None or np.isnan(avg) else max(float(avg) * params.STOP_FACTOR, rise)
        target = np.float32(cand)
        runs += 1
    return pd.DataFrame({"id": [pdf["id"].iloc[0]], "target": [target], "runs": [runs]})


def ratchet_replay(trades: DataFrame, ratchets: DataFrame, base: str = params.BASE) -> DataFrame:
    """Every refresh run's ratchet applied in run order to active trades; ``runs`` counts applications.

    Each step rounds to float, so the stop is a fold rather than a closed form: runs are joined to
    their trades and each trade's runs (a few hundred a day) are folded in one pandas group.
    """
    runs = run_order(ratchets)
    per_run = ratchets.dropDuplicates(["run_id", "base", "quote"]).join(runs, "run_id")
    act = active_trades(trades, base).select("id", "base", "quote", "target")
    events = act.join(per_run.select("base", "quote", "run_seq", "average"), ["base", "quote"], "left").withColumn(
        "_has", F.col("run_seq").isNotNull()
    )
    folded = events.select("id", "target", "run_seq", "average", "_has").groupBy("id").applyInPandas(
        _replay_group, "id long, target float, runs int"
    )
    others = trades.join(act.select("id"), "id", "left_anti").select("id", "target", F.lit(0).alias("runs"))
    return folded.unionByName(others)
