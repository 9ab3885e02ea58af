"""Reports on the landed feed itself: candles from its trade prints, and frames it lost or delivered late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import params
from candlewick.functions.numbers import DECIMAL_TEXT
from candlewick.sources import frames as fr


def _number(text: Column, type_name: str) -> Column:
    """The number that a text states, null if it states none."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(type_name))


def trade_prints(frames: DataFrame) -> DataFrame:
    """One row per print, by pair and id: ``pair``, ``id``, ``ms``, ``seconds``, ``price``, ``size``.

    Several connections carry the same print; of copies that differ, the earliest counts.
    """
    messages = fr.latched_frames(frames).select("pair", F.explode("_messages").alias("_msg")).filter(F.col("_msg").startswith('["t"'))
    e = F.from_json("_msg", "array<string>")
    typed = messages.select(
        "pair", _number(F.get(e, 1), "decimal(38,6)").alias("id"), _number(F.get(e, 6), "double").alias("ms"),
        _number(F.get(e, 5), "double").alias("seconds"), _number(F.get(e, 3), "double").alias("price"),
        _number(F.get(e, 4), "double").alias("size")).dropna()
    return typed.groupBy("pair", "id").agg(F.min(F.struct("ms", "seconds", "price", "size")).alias("_p")).select("pair", "id", "_p.*")


def print_candles(frames: DataFrame, period: int = params.PERIOD) -> DataFrame:
    """Candles of the traded markets, built from the prints of their feeds; bars without prints give no row."""
    prints = trade_prints(frames).filter(F.contains("pair", F.lit("_"))).withColumn("_tokens", F.split("pair", "_"))
    bar = F.timestamp_seconds((F.floor(F.col("seconds") / period) * period).cast("long"))
    order = F.struct("ms", "id")
    volume, value = F.sum("size"), F.sum(F.col("price") * F.col("size"))
    bars = prints.groupBy(F.get("_tokens", 0).alias("base"), F.get("_tokens", 1).alias("quote"), bar.alias("timestamp")).agg(
        F.max("price").alias("high"), F.min("price").alias("low"), F.min_by("price", order).alias("open"),
        F.max_by("price", order).alias("close"), F.try_divide(value, volume).alias("average"), volume.alias("volume"))
    values = [F.col(c).cast("float").alias(c) for c in ("high", "low", "open", "close", "average", "volume")]
    return bars.select("base", "quote", F.lit(period).alias("period"), "timestamp", *values)


def feed_audit(frames: DataFrame) -> DataFrame:
    """Per connection: its frames, the sequence numbers missing among them, frames that came late, its quotes,
    and the quotes whose book may be wrong, as a frame between their snapshot and them is missing.

    Messages are counted within their frames, so nothing is replayed.
    """
    first_snapshot = F.array_position(F.transform("_messages", lambda m: m.startswith('["i"')), True)
    per_frame = fr.latched_frames(frames).select(
        "conn_id", "sequence", "received_at", F.size("_messages").alias("_n"),
        F.when(first_snapshot > 0, first_snapshot - 1).alias("_before"))
    ordered = Window.partitionBy("conn_id").orderBy("sequence")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    higher = ordered.rowsBetween(1, Window.unboundedFollowing)
    # Numbers missing before a frame, up to a constant of the connection.
    lost = per_frame.withColumn("_lost", F.col("sequence") - F.row_number().over(ordered))
    marked = lost.withColumn("_lost_at_snapshot", F.last(F.when(F.col("_before").isNotNull(), F.col("_lost")), True).over(earlier)).withColumn(
        "_late", F.col("received_at") > F.min("received_at").over(higher))
    # Messages of the frame that still follow a snapshot of an earlier frame.
    following = F.when(F.col("_lost_at_snapshot").isNotNull(), F.coalesce("_before", "_n")).otherwise(0)
    own = F.coalesce(F.col("_n") - F.col("_before"), F.lit(0))
    return marked.groupBy("conn_id").agg(
        F.count("*").alias("frames"),
        (F.max("sequence") - F.min("sequence") + 1 - F.count("*")).alias("missing"),
        F.count_if("_late").alias("late"),
        F.sum(following + own).cast("long").alias("quotes"),
        F.sum(F.when(F.col("_lost") > F.col("_lost_at_snapshot"), following).otherwise(0)).cast("long").alias("suspect_quotes"))
