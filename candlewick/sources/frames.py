"""Decoders for landed order-book feed frames.

A frame is ``[channel, sequence, [message, ...]]`` or the heartbeat ``[1010]``. Messages are JSON
arrays tagged by their first element: ``i`` a snapshot, ``o`` a delta, anything else changes nothing.
Everything here is column expressions and one aggregate; frames that are not valid feed frames are
quarantined rather than failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import params

FRAME_KEY = ["conn_id", "channel", "sequence"]
MESSAGE_ORDER = ["sequence", "position"]

_INT = r"-?[0-9]+"
_FIRST_INT = rf"^\s*\[\s*{_INT}\s*[,\]]"
_HEAD = rf"^\s*\[\s*{_INT}\s*,\s*{_INT}\s*,\s*\["


def parse_frames(frames: DataFrame) -> DataFrame:
    """Adds ``valid``, ``heartbeat``, ``channel``, ``sequence`` and ``_messages`` (raw message texts).

    The common shape ``[int,int,[...]]`` is cut at its first two commas and only the message
    list is parsed as JSON; anything else (heartbeats, odd spacing or extra elements) takes the
    general path that parses the whole body. Each step is a column of its own, so that it runs once a frame.
    """
    body = F.col("body")
    cut = frames.select("*", F.split(body, ",", 3).alias("_cut"))
    head, number, rest = (F.get("_cut", i) for i in range(3))
    common = head.rlike(rf"^\[{_INT}$") & number.rlike(rf"^{_INT}$") & rest.startswith("[") & rest.endswith("]]")
    listed = cut.select("*", F.when(common, F.from_json(F.left(rest, F.length(rest) - 1), "array<string>")).alias("_listed"))
    fast = F.col("_listed").isNotNull()
    whole = listed.select("*", F.when(~fast, F.from_json(body, "array<string>")).alias("_whole"))
    arr = F.col("_whole")
    parsed = whole.select("*", F.coalesce("_listed", F.from_json(F.get(arr, 2), "array<string>")).alias("_parsed"),
                          F.when(fast, F.substring(head, 2, 2**31 - 1)).otherwise(F.get(arr, 0)).try_cast("long").alias("_channel"))
    is_array = arr.isNotNull() & body.rlike(r"\]\s*$") & body.rlike(_FIRST_INT)
    is_heartbeat = F.col("_channel") == params.HEARTBEAT_CHANNEL
    kinds = parsed.select(
        "*", F.when(fast, is_heartbeat).otherwise(F.coalesce(is_array & is_heartbeat, F.lit(False))).alias("heartbeat"),
        F.when(fast, ~is_heartbeat).otherwise(
            F.coalesce(is_array & body.rlike(_HEAD) & F.col("_parsed").isNotNull() & ~is_heartbeat, F.lit(False))).alias("_data"))
    data = F.col("_data")
    return kinds.select(
        *frames.columns, (F.col("heartbeat") | data).alias("valid"), "heartbeat",
        F.when(data, F.col("_channel")).alias("channel"),
        F.when(data, F.when(fast, number).otherwise(F.get(arr, 1)).try_cast("long")).alias("sequence"),
        F.when(data, F.col("_parsed")).alias("_messages"),
    )


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames whose text is not a valid feed frame (repeats kept)."""
    return parse_frames(frames).filter(~F.col("valid")).select("conn_id", "received_at", "body")


def _parsed_messages(frames: DataFrame) -> DataFrame:
    """Valid non-heartbeat frames, copies included.

    Frames are parsed where they are read. A frame that holds no messages leaves through the generator: a filter on
    parsed columns would be pushed below the parsing and parse every body a second time.
    """
    content = F.when(F.col("valid") & ~F.col("heartbeat"), F.array(F.struct("channel", "sequence", "_messages")))
    rows = parse_frames(frames).select("conn_id", "trade_id", "pair", "received_at", F.inline_outer(content))
    return rows.filter("conn_id IS NOT NULL AND channel IS NOT NULL AND sequence IS NOT NULL")


def _landed_messages(frames: DataFrame) -> DataFrame:
    """Parsed frames dealt out by their whole key, so that a busy connection fills many tasks."""
    return _parsed_messages(frames).repartition(*FRAME_KEY)


def _first_copies(landed: DataFrame) -> DataFrame:
    w = Window.partitionBy(*FRAME_KEY).orderBy("received_at")
    return landed.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).select(
        *FRAME_KEY, "received_at", "trade_id", "pair", "_messages")


def data_frames(frames: DataFrame) -> DataFrame:
    """Valid non-heartbeat frames, one per (conn_id, channel, sequence): the earliest received."""
    return _first_copies(_landed_messages(frames))


def latched_frames(frames: DataFrame) -> DataFrame:
    """De-duplicated frames of each connection's latched channel: the channel of its earliest-received
    valid non-heartbeat frame (ties by sequence).

    The channels are a small aggregate, combined before it is shuffled, and joined to the frames.
    """
    landed = _landed_messages(frames)
    # The struct holds every column that the frames need too: so both sides share one shuffle and nothing is parsed twice.
    first = F.min_by(F.struct("channel", "trade_id", F.size("_messages").alias("messages")), F.struct("received_at", "sequence"))
    latches = landed.groupBy("conn_id").agg(first.alias("_first")).select(F.col("conn_id").alias("_conn"), F.col("_first.channel").alias("_latch"))
    dedup = _first_copies(landed)
    return dedup.join(latches, (F.col("conn_id") == F.col("_conn")) & (F.col("channel") == F.col("_latch"))).drop("_conn", "_latch")


def latched_connections(frames: DataFrame, tasks: int | None = None) -> DataFrame:
    """The rows of ``latched_frames``, with each connection whole in one of ``tasks`` tasks.

    Frames are parsed, shuffled and sorted once, and whatever follows by connection needs no further shuffle. Meant for
    connections that fit into a task.
    """
    parsed = _parsed_messages(frames)
    landed = parsed.repartition(tasks, "conn_id") if tasks else parsed.repartition("conn_id")
    first = F.min(F.struct("received_at", "sequence", "channel")).over(Window.partitionBy("conn_id"))
    return _first_copies(landed).withColumn("_first", first).filter(F.col("channel") == F.col("_first.channel")).drop("_first")


def last_snapshot() -> Column:
    """Key (sequence, position) of the last snapshot message in a frame, null without one."""
    place = F.array_max(F.transform("_messages", lambda m, i: F.when(m.startswith('["i"'), i)))
    return F.when(place.isNotNull(), F.struct("sequence", place.cast("int").alias("position")))


def message_rows(dedup: DataFrame, *more: str) -> DataFrame:
    """One row per message: position in its frame, tag, the message's elements as raw texts, and ``more`` columns of the frame."""
    exploded = dedup.select(
        "conn_id", "trade_id", "channel", "sequence", "received_at", *more,
        F.posexplode("_messages").alias("position", "_msg"),
    )
    elems = F.from_json(F.col("_msg"), "array<string>")
    return exploded.select(
        "conn_id", "trade_id", "channel", "sequence", F.col("position").cast("int").alias("position"),
        F.get(elems, 0).alias("tag"), "received_at", elems.alias("_elems"), *more,
    )


def book_messages(frames: DataFrame) -> DataFrame:
    """Ordered messages of every channel: conn_id, trade_id, channel, sequence, position, tag, received_at."""
    return message_rows(data_frames(frames)).drop("_elems")


def with_book_maps(messages: DataFrame) -> DataFrame:
    """Adds ``_pair``, ``_asks`` and ``_bids`` (price text to size text) for snapshot messages.

    The maps are parsed once into columns, so the level expressions below refer to columns rather
    than re-parsing JSON inside their lambdas.
    """
    snap = F.from_json(F.get(F.col("_elems"), 1), "struct<currencyPair:string,orderBook:array<string>>")
    is_snap = F.col("tag") == "i"
    with_snap = messages.withColumn("_snap", F.when(is_snap, snap))
    book = F.col("_snap").getField("orderBook")
    empty = F.create_map().cast("map<string,string>")
    return (
        with_snap.withColumn("_pair", F.col("_snap").getField("currencyPair"))
        .withColumn("_asks", F.coalesce(F.from_json(F.get(book, 0), "map<string,string>"), empty))
        .withColumn("_bids", F.coalesce(F.from_json(F.get(book, 1), "map<string,string>"), empty))
        .drop("_snap")
    )


def snapshot_level_structs() -> Column:
    """Array of ``struct<price_key, side, price, size>`` of a snapshot (after ``with_book_maps``):
    all asks, then all bids. Applied in order, a price text present in both maps ends as the bid."""

    def levels(m, side):
        return F.transform(
            F.map_entries(m),
            lambda e: F.struct(
                e.getField("key").alias("price_key"),
                F.lit(side).alias("side"),
                e.getField("key").try_cast("double").alias("price"),
                e.getField("value").try_cast("double").alias("size"),
            ),
        )

    return F.concat(levels(F.col("_asks"), "ask"), levels(F.col("_bids"), "bid"))


def snapshot_levels(messages: DataFrame) -> DataFrame:
    """One row per price level of every snapshot message."""
    snaps = with_book_maps(messages.filter(F.col("tag") == "i"))
    levels = snaps.select(
        "conn_id", "sequence", "position", F.col("_pair").alias("pair"),
        F.posexplode(snapshot_level_structs()).alias("_sub", "_l"),
    )
    one = levels.groupBy("conn_id", "sequence", "position", "pair", F.col("_l.price_key").alias("price_key")).agg(
        F.max_by(F.col("_l"), F.col("_sub")).alias("_l"))
    return one.select("conn_id", "sequence", "position", "pair", "price_key", "_l.side", "_l.price", "_l.size")


def delta_struct(elems: Column) -> Column:
    """``["o", side, price, size, ms]`` typed: side 1 is a bid, anything else an ask; tiny sizes remove."""
    size = F.get(elems, 3).try_cast("double")
    return F.struct(
        F.when(F.get(elems, 1) == "1", F.lit("bid")).otherwise(F.lit("ask")).alias("side"),
        F.get(elems, 2).alias("price_key"),
        F.get(elems, 2).try_cast("double").alias("price"),
        size.alias("size"),
        (size < params.EPSILON).alias("removal"),
        F.get(elems, 4).try_cast("long").alias("event_ms"),
    )


def book_deltas(messages: DataFrame) -> DataFrame:
    deltas = messages.filter(F.col("tag") == "o")
    return deltas.select("conn_id", "channel", "sequence", "position", delta_struct(F.col("_elems")).alias("_d")).select(
        "conn_id", "channel", "sequence", "position", "_d.side", "_d.price_key", "_d.price", "_d.size", "_d.removal",
        "_d.event_ms",
    )
