"""Order books rebuilt from snapshot and delta messages.

Levels are keyed by their price *text*: ``10.5`` and ``10.50`` are different levels, and a delta
may move a level to the other side. A snapshot replaces the book; a delta upserts or removes its key.

* ``book_at`` and ``top_of_book`` need only the final book, which is an aggregate: the last snapshot,
  then the last write per price key after it, less removals. No replay.
* ``quote_stream`` needs the top of book after every message, which is inherently sequential. A connection of
  up to ``PIECE_FRAMES`` frames is replayed in one group, message by message, straight from the only shuffle of its frames.
* Longer connections are cut every ``PIECE_FRAMES`` sequence numbers. What a piece has to know of those before
  it, whether there was a snapshot and the levels that the book holds, follows from one summary per piece and
  the last writes in each, which are aggregates again. So the pieces are independent, each is replayed in one
  group, and no task ever holds a whole long connection.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import params
from candlewick.functions.numbers import spread_over_ask, spread_over_bid
from candlewick.sources import frames as fr
from candlewick.sources import messages as fm

PIECE_FRAMES = 50_000
#: Frames that a task gets on average in a large feed.
TASK_FRAMES = 200_000


def msg_key():
    """Order of messages within a connection: (sequence, position in frame)."""
    return F.struct("sequence", "position")


def latched_messages(frames: DataFrame) -> DataFrame:
    """Messages of each connection's latched channel (other channels belong to no trade)."""
    return fr.message_rows(fr.latched_frames(frames))


def route_messages(frames: DataFrame) -> DataFrame:
    """Per connection: trade, latched channel, pair of its first snapshot there and its message count.

    One pass over the latched frames, combined before it is shuffled by connection. A frame with an empty message list counts for its connection too.
    """
    snapshot = F.from_json(F.get(F.filter("_messages", lambda m: m.startswith('["i"')), 0), "array<string>")
    pair = F.from_json(F.get(snapshot, 1), "struct<currencyPair:string>").getField("currencyPair")
    mine = fr.latched_frames(frames).withColumn("_snapshot", snapshot.isNotNull()).withColumn("_pair", pair)
    return mine.groupBy("conn_id").agg(
        F.min_by("trade_id", F.struct("received_at", "sequence")).alias("trade_id"),
        F.first("channel").alias("channel"),
        F.min_by("_pair", F.when(F.col("_snapshot"), F.col("sequence"))).alias("pair"),
        F.sum(F.size("_messages")).cast("long").alias("messages"),
    )


class Feed(NamedTuple):
    """Frames split by the length of their connections: each ``short`` one fits into a task; ``long`` is None if all do."""

    short: DataFrame
    long: DataFrame | None
    tasks: int | None

    def each(self, short: Callable[[DataFrame], DataFrame], long: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``short`` of the latched frames of short connections and ``long`` of the frames of long ones, in one table."""
        first = short(fr.latched_connections(self.short, self.tasks))
        return first if self.long is None else first.unionByName(long(self.long))


def split_feed(frames: DataFrame, piece_frames: int) -> Feed:
    """Reads only the connection numbers. A larger feed gets more tasks, not larger ones."""
    lengths = frames.groupBy("conn_id").count()
    total, longest = lengths.agg(F.sum("count"), F.max("count")).first()
    tasks = (total or 0) // TASK_FRAMES
    tasks = tasks if tasks > frames.sparkSession.sparkContext.defaultParallelism else None
    if (longest or 0) <= piece_frames:
        return Feed(frames, None, tasks)
    long = F.broadcast(lengths.filter(F.col("count") > piece_frames).select("conn_id"))  # at most one row for piece_frames frames
    return Feed(frames.join(long, "conn_id", "left_anti"), frames.join(long, "conn_id", "left_semi"), tasks)


def _last_writes(writes: DataFrame) -> DataFrame:
    final = writes.groupBy("conn_id", "price_key").agg(
        F.max_by(F.struct("side", "price", "size", "removal"), F.struct("sequence", "position", "_sub")).alias("_w")
    )
    return final.filter(~F.col("_w.removal")).select("conn_id", "price_key", "_w.side", "_w.price", "_w.size")


def _short_books(latched: DataFrame) -> DataFrame:
    """Frames before the last snapshot are not unpacked."""
    snapshot = F.max(fr.last_snapshot()).over(Window.partitionBy("conn_id"))
    since = latched.withColumn("_since", snapshot).filter(F.col("sequence") >= F.col("_since.sequence"))
    rows = message_write_rows(fr.message_rows(since, "_since"))
    return _last_writes(rows.filter((F.col("_kind") == WRITE) & (msg_key() >= F.col("_since"))))


def _long_books(frames: DataFrame) -> DataFrame:
    latched = fr.latched_frames(frames)
    snapshots = latched.groupBy("conn_id").agg(F.max(fr.last_snapshot()).alias("_snap")).filter(F.col("_snap").isNotNull())
    rows = message_write_rows(fr.message_rows(latched))
    return _last_writes(rows.join(snapshots, "conn_id").filter((F.col("_kind") == WRITE) & (msg_key() >= F.col("_snap"))))


def book_at(frames: DataFrame, piece_frames: int = PIECE_FRAMES) -> DataFrame:
    """The book each connection holds after its last message: one row per live level.

    The last snapshot is a maximum over the frames of the connection, and the final state of each price key is
    the last write at or after it (``max_by`` on the message key and the write's place in its message). No replay.
    """
    return split_feed(frames, piece_frames).each(_short_books, _long_books)


def book_after(frames: DataFrame, moments: DataFrame, piece_frames: int = PIECE_FRAMES) -> DataFrame:
    """The whole book of a connection right after each message that ``moments`` names (``conn_id``, ``sequence``, ``position``).

    As in ``book_at``, a level is the last write of its price key since the last snapshot, so nothing is replayed.
    Frames after the last of the messages are not unpacked. Meant for a few messages a connection, as its writes are read
    once for each.
    """
    wanted = moments.select("conn_id", msg_key().alias("_moment")).distinct()
    named = frames.join(wanted.select("conn_id").distinct(), "conn_id", "left_semi")
    last = wanted.groupBy("conn_id").agg(F.max("_moment.sequence").alias("_last"))

    def writes(latched: DataFrame) -> DataFrame:
        return _write_rows(latched.join(last, "conn_id").filter(F.col("sequence") <= F.col("_last")))

    rows = split_feed(named, piece_frames).each(writes, lambda long: writes(fr.latched_frames(long)))
    rows = rows.join(wanted, "conn_id").filter(msg_key() <= F.col("_moment"))
    place = F.struct("sequence", "position", "_sub")
    written = rows.groupBy("conn_id", "_moment", "_kind", "price_key").agg(
        F.max_by(F.struct("side", "price", "size", "removal"), place).alias("_w"), F.max(place).alias("_written"))
    snapshot = F.max(F.when(F.col("_kind") == RESET, F.col("_written"))).over(Window.partitionBy("conn_id", "_moment"))
    held = written.withColumn("_snapshot", snapshot).filter(
        (F.col("_kind") == WRITE) & (F.col("_written") > F.col("_snapshot")) & ~F.coalesce("_w.removal", F.lit(False)))
    return held.select("conn_id", "_moment.*", "price_key", "_w.side", "_w.price", "_w.size")


def best_levels(levels: DataFrame) -> DataFrame:
    """Highest bid and lowest ask per connection with sizes; equal prices resolved by the smallest price text."""
    order = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("conn_id", "side").orderBy(order.asc(), F.col("price_key").asc())
    best = levels.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.groupBy("conn_id").agg(
        F.max(F.when(F.col("side") == "bid", F.col("price"))).alias("bid"),
        F.max(F.when(F.col("side") == "bid", F.col("size"))).alias("bid_size"),
        F.max(F.when(F.col("side") == "ask", F.col("price"))).alias("ask"),
        F.max(F.when(F.col("side") == "ask", F.col("size"))).alias("ask_size"),
    )


def top_of_book(frames: DataFrame) -> DataFrame:
    """Best levels of every connection whose final book holds any; a book emptied by removals gives no row."""
    return best_levels(book_at(frames))


# Times are microseconds while books are replayed.
QUOTE_SCHEMA = (
    "conn_id long, trade_id long, sequence long, position int, event_time long, is_snapshot boolean, "
    "bid double, bid_size double, ask double, ask_size double"
)
DEPTH_SCHEMA = f"{QUOTE_SCHEMA}, bid_depth double, ask_depth double"
FLAGGED_SCHEMA = (
    "conn_id long, trade_id long, sequence long, position int, event_time long, bid double, ask double, "
    "attempt boolean, moved boolean, last boolean, clock long"
)
CHANGE_SCHEMA = "conn_id long, sequence long, position int, bid double, ask double"


class Book:
    """One connection's book: price text to level, and the sizes of each side's levels in order, the best one first."""

    def __init__(self):
        self.levels: dict[str, tuple[str, float, float]] = {}
        self.places: dict[str, list[tuple[float, str]]] = {"bid": [], "ask": []}
        self.sizes: dict[str, list[float]] = {"bid": [], "ask": []}

    def write(self, key: str, side: str, price: float, size: float, removal: bool) -> None:
        held = self.levels.pop(key, None)
        if not removal:
            self.levels[key] = (side, price, size)
        elif held is None:
            return
        if price != price:  # a text that is no price has no place
            return
        if held is not None:
            before = held[0]
            places = self.places[before]
            at = bisect_left(places, (-price if before == "bid" else price, key))
            if before == side and not removal:
                self.sizes[side][at] = size
                return
            del places[at], self.sizes[before][at]
        if not removal:
            place, places = (-price if side == "bid" else price, key), self.places[side]
            at = bisect_left(places, place)
            places.insert(at, place)
            self.sizes[side].insert(at, size)

    def top(self) -> tuple[float, float, float, float]:
        """Best bid, its size, best ask and its size, NaN for an empty side."""
        bids, asks = self.places["bid"], self.places["ask"]
        bid = (-bids[0][0], self.sizes["bid"][0]) if bids else NOTHING
        return bid + ((asks[0][0], self.sizes["ask"][0]) if asks else NOTHING)

    def depth(self, side: str, low: float, high: float) -> float:
        """Summed size of a side's levels priced from ``low`` to ``high``."""
        first, last = (-high, -low) if side == "bid" else (low, high)
        places = self.places[side]
        return sum(self.sizes[side][bisect_left(places, (first,)):bisect_left(places, (math.nextafter(last, math.inf),))])


NOTHING = (np.nan, np.nan)


def _replay(table: pa.Table, finish: Callable[[dict], dict], fraction: float | None = None) -> pa.Table:
    """Replay the frames of one connection, or of one piece of it: a quote per message from the first snapshot on, as ``finish`` passes them on.

    With ``fraction`` each quote also has the depth of both sides within that fraction of the mid price."""
    sequence = table["sequence"].to_numpy()
    if (sequence[1:] < sequence[:-1]).any():
        table = table.take(np.argsort(sequence, kind="stable"))
        sequence = table["sequence"].to_numpy()
    lengths = pc.fill_null(pc.list_value_length(table["_messages"]), 0).to_numpy()
    texts = pc.list_flatten(table["_messages"]).to_numpy().tolist()
    opening = int(lengths[0]) if sequence[0] == OPENING else 0
    decoded, book, top, near = fm.decoder(), None, (), ()
    first, snapshots, tops, depths = len(texts), [], array("d"), array("d")
    for n, text in enumerate(texts):
        message = decoded(text)
        tag = message[0] if isinstance(message, list) and message else None
        if tag == "i":
            if book is None:
                first = n
            book = Book()
            snapshots.append(n)
            for level in fm.snapshot(message):
                book.write(*level)
        elif book is None:
            continue
        elif tag == "o":
            book.write(*fm.delta(message))
        if tag == "i" or tag == "o":
            top = book.top()
            if fraction is not None:
                mid = (top[0] + top[2]) / 2
                low, high = mid * (1 - fraction), mid * (1 + fraction)
                near = (book.depth("bid", low, high), book.depth("ask", low, high)) if mid == mid else NOTHING
        tops.extend(top)
        depths.extend(near)
    quoted = slice(max(first, opening), None)
    at = np.repeat(np.arange(len(lengths)), lengths)
    position = (np.arange(len(texts)) - (np.cumsum(lengths) - lengths)[at])[quoted].astype("int32")
    is_snapshot = np.zeros(len(texts), dtype=bool)
    is_snapshot[snapshots] = True
    quotes = {c: table[c].to_numpy()[at[quoted]] for c in ("conn_id", "trade_id", "sequence")}
    quotes |= {"position": position, "event_time": table["event_time"].to_numpy()[at[quoted]], "is_snapshot": is_snapshot[quoted]}
    quotes |= dict(zip(("bid", "bid_size", "ask", "ask_size"), np.array(tops).reshape(-1, 4)[quoted.start - first:].T))
    if fraction is not None:
        quotes |= dict(zip(("bid_depth", "ask_depth"), np.array(depths).reshape(-1, 2)[quoted.start - first:].T))
    whole = {"trade_id": pa.int64(), "event_time": pa.int64(), "clock": pa.int64()}  # numpy holds them as floats if a time is missing
    return pa.table({c: pa.array(v, type=whole.get(c), from_pandas=True) for c, v in finish(quotes).items()})


def _as_they_are(quotes: dict) -> dict:
    return quotes


def _flagged(quotes: dict) -> dict:
    """The flags of ``quotes_with_flags`` for all quotes of one connection."""
    two_sided = np.flatnonzero(~np.isnan(quotes["bid"]) & ~np.isnan(quotes["ask"]))
    epoch = np.cumsum(quotes["is_snapshot"])[two_sided]
    out = {c: quotes[c][two_sided] for c in ("conn_id", "trade_id", "sequence", "position", "event_time", "bid", "ask")}
    first = np.ones(len(two_sided), dtype=bool)
    first[1:] = epoch[1:] != epoch[:-1]
    moved = first.copy()
    moved[1:] |= out["bid"][1:] != out["bid"][:-1]
    clock = out["event_time"].copy()
    for since in np.split(clock, np.flatnonzero(first)[1:]):
        np.fmax.accumulate(since, out=since)
    return out | {"attempt": first, "moved": moved, "last": np.append(first[1:], True)[:len(first)], "clock": clock}


def _telling(quotes: dict) -> dict:
    flagged = _flagged(quotes)
    keep = flagged["attempt"] | flagged["moved"] | flagged["last"]
    return {c: v[keep] for c, v in flagged.items()}


def _passed(bids: np.ndarray) -> np.ndarray:
    """Which bids differ from the last one that passed."""
    keep, last = [], None
    for b in bids.tolist():
        ok = last is None or abs(b - last) > params.EPSILON
        keep.append(ok)
        if ok:
            last = b
    return np.array(keep, dtype=bool)


def _changed(quotes: dict) -> dict:
    keep = np.flatnonzero(~np.isnan(quotes["bid"]) & ~np.isnan(quotes["ask"]))
    keep = keep[_passed(quotes["bid"][keep])]
    return {c: quotes[c][keep] for c in ("conn_id", "sequence", "position", "bid", "ask")}


WRITE_ARRAY = "array<struct<price_key:string,side:string,price:double,size:double,removal:boolean,_kind:int>>"
RESET, WRITE = -1, 0


def _write(price_key, side, price, size, removal, kind: int):
    return F.struct(price_key.alias("price_key"), side.alias("side"), price.alias("price"), size.alias("size"),
                    removal.alias("removal"), F.lit(kind).alias("_kind"))


def message_write_rows(messages: DataFrame) -> DataFrame:
    """What each message writes, as ordered rows: a snapshot gives a reset and its levels, a delta its write, and any
    other message nothing (``_kind`` -1 and 0)."""
    blank = [F.lit(None).cast(t) for t in ("string", "string", "double", "double", "boolean")]
    reset = F.array(_write(*blank, RESET))
    snap_writes = F.transform(fr.snapshot_level_structs(), lambda l: _write(
        l.getField("price_key"), l.getField("side"), l.getField("price"), l.getField("size"), F.lit(False), WRITE))
    d = fr.delta_struct(F.col("_elems"))
    delta_write = F.array(_write(d.getField("price_key"), d.getField("side"), d.getField("price"), d.getField("size"),
                                 d.getField("removal"), WRITE))
    writes = F.when(F.col("tag") == "i", F.concat(reset, snap_writes)).when(F.col("tag") == "o", delta_write)
    keep = [c for c in messages.columns if c not in ("_elems", "tag")]
    return fr.with_book_maps(messages).select(*keep, F.posexplode(writes.cast(WRITE_ARRAY)).alias("_sub", "_w")).select(*keep, "_sub", "_w.*")


def _write_rows(latched: DataFrame) -> DataFrame:
    return message_write_rows(fr.message_rows(latched).select("conn_id", "sequence", "position", "tag", "_elems"))


#: Sequence number of the frame that opens a piece with the book as it is there; its message gives no quote.
OPENING = -(2**63)


def _replay_frames(latched: DataFrame, *more: Column) -> DataFrame:
    """The columns that ``_replay`` reads. Messages are decoded there, as they are needed one after the other anyway."""
    return latched.select("conn_id", "trade_id", "sequence", F.unix_micros("received_at").alias("event_time"), "_messages", *more)


def _piece_summaries(latched: DataFrame, piece: Column) -> DataFrame:
    """One row per piece of the connections with more than one: ``_number`` within the connection, ``_reset`` (key of its last
    snapshot), ``_opened`` (some piece before it has a snapshot) and ``_end`` (the last piece that can begin with its levels)."""
    pieces = latched.groupBy("conn_id", piece.alias("_piece")).agg(
        F.max(fr.last_snapshot()).alias("_reset"), F.min("trade_id").alias("trade_id"))
    w = Window.partitionBy("conn_id").orderBy("_piece")
    later = w.rowsBetween(1, Window.unboundedFollowing)
    numbered = pieces.withColumn("_number", F.row_number().over(w))
    return numbered.withColumns({
        "_opened": F.max("_reset").over(w.rowsBetween(Window.unboundedPreceding, -1)).isNotNull(),
        "_end": F.coalesce(F.min(F.when(F.col("_reset").isNotNull(), F.col("_number"))).over(later), F.max("_number").over(later)),
    }).filter((F.col("_number") > 1) | F.col("_end").isNotNull())


def _opening_frames(latched: DataFrame, piece: Column) -> DataFrame:
    """What a piece has to know of those before it, as a snapshot ahead of all its frames: that there was one, and the
    levels that the book holds where the piece begins.

    A price text keeps its last write of one piece up to the piece that writes it next or has the next snapshot.
    """
    pieces = _piece_summaries(latched, piece)
    writes = _write_rows(latched.join(pieces.select("conn_id").distinct(), "conn_id", "left_semi")).filter((F.col("_kind") == WRITE) & F.col("price").isNotNull())
    last = writes.groupBy("conn_id", piece.alias("_piece"), "price_key").agg(
        F.max_by(F.struct("sequence", "position", "side", "price", "size", "removal"), F.struct("sequence", "position", "_sub")).alias("_w"))
    following = F.lead("_number").over(Window.partitionBy("conn_id", "price_key").orderBy("_number"))
    held = last.join(pieces, ["conn_id", "_piece"]).withColumn("_until", F.least(following, "_end")).filter(
        (F.col("_reset").isNull() | (F.struct("_w.sequence", "_w.position") >= F.col("_reset")))
        & ~F.coalesce("_w.removal", F.lit(False)) & (F.col("_until") > F.col("_number")))
    levels = held.select("conn_id", F.explode(F.sequence(F.col("_number") + 1, "_until")).alias("_number"), "price_key", "_w")

    def side(name: str) -> Column:
        level = F.when(F.col("_w.side") == name, F.struct("price_key", F.col("_w.size").cast("string")))
        return F.to_json(F.map_from_entries(F.collect_list(level)))

    snapshot = F.concat(F.lit('["i",{"orderBook":['), side("ask"), F.lit(","), side("bid"), F.lit("]}]"))
    books = levels.groupBy("conn_id", "_number").agg(snapshot.alias("_snapshot"))
    return pieces.filter("_opened").join(books, ["conn_id", "_number"], "left").select(
        "conn_id", "trade_id", F.lit(OPENING).alias("sequence"), F.lit(0).cast("long").alias("event_time"),
        F.array(F.coalesce("_snapshot", F.lit('["i"]'))).alias("_messages"), "_piece")


def _replayed_pieces(frames: DataFrame, piece_frames: int, schema: str = QUOTE_SCHEMA, fraction: float | None = None) -> DataFrame:
    """All quotes of long connections, replayed piece by piece."""
    latched = fr.latched_frames(frames)
    piece = F.floor(F.col("sequence") / piece_frames)
    pieces = _replay_frames(latched, piece.alias("_piece")).unionByName(_opening_frames(latched, piece))
    return pieces.groupBy("conn_id", "_piece").applyInArrow(lambda table: _replay(table, _as_they_are, fraction), schema)


def _replayed(frames: DataFrame, piece_frames: int, schema: str, finish: Callable[[dict], dict],
              finish_pieces: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``finish`` makes of the quotes of each connection; ``finish_pieces`` does the same to those replayed in pieces."""
    return split_feed(frames, piece_frames).each(
        lambda latched: _replay_frames(latched).groupBy("conn_id").applyInArrow(lambda table: _replay(table, finish), schema),
        lambda long: finish_pieces(_replayed_pieces(long, piece_frames)))


def quote_stream(frames: DataFrame, piece_frames: int = PIECE_FRAMES) -> DataFrame:
    """Top of book after every latched-channel message once the connection has had a snapshot."""
    quotes = _replayed(frames, piece_frames, QUOTE_SCHEMA, _as_they_are, lambda pieces: pieces)
    return quotes.withColumn("event_time", F.timestamp_micros("event_time"))


def _flagged_pieces(quotes: DataFrame) -> DataFrame:
    since = Window.partitionBy("conn_id").orderBy("sequence", "position").rowsBetween(Window.unboundedPreceding, 0)
    quotes = quotes.withColumn("_epoch", F.count_if("is_snapshot").over(since))
    w = Window.partitionBy("conn_id", "_epoch").orderBy("sequence", "position")
    before = F.lag("bid").over(w)
    return quotes.filter(F.col("bid").isNotNull() & F.col("ask").isNotNull()).withColumns({
        "attempt": before.isNull(),
        "moved": before.isNull() | (F.col("bid") != before),
        "last": F.lead("bid").over(w).isNull(),
        "clock": F.max("event_time").over(w.rowsBetween(Window.unboundedPreceding, 0)),
    }).drop("_epoch", "is_snapshot", "bid_size", "ask_size")


def quotes_with_flags(frames: DataFrame, piece_frames: int = PIECE_FRAMES, telling: bool = False) -> DataFrame:
    """Two-sided quotes with ``attempt`` (the first since the snapshot), ``moved`` (its bid differs from the one
    before, or it is the first), ``last`` (the last before the next snapshot) and ``clock`` (latest time since the snapshot).

    With ``telling`` only quotes that have one of the three flags."""
    flagged = _replayed(
        frames, piece_frames, FLAGGED_SCHEMA, _telling if telling else _flagged,
        lambda pieces: _flagged_pieces(pieces).filter("attempt OR moved OR last") if telling else _flagged_pieces(pieces))
    return flagged.withColumns({c: F.timestamp_micros(c) for c in ("event_time", "clock")})


def book_depth(frames: DataFrame, fraction: float = params.STOP_LOSS, piece_frames: int = PIECE_FRAMES) -> DataFrame:
    """Size on both sides within ``fraction`` of the mid price after every message: can a position be sold at its bid?"""
    replayed = split_feed(frames, piece_frames).each(
        lambda latched: _replay_frames(latched).groupBy("conn_id").applyInArrow(lambda table: _replay(table, _as_they_are, fraction), DEPTH_SCHEMA),
        lambda long: _replayed_pieces(long, piece_frames, DEPTH_SCHEMA, fraction))
    return replayed.select("conn_id", "sequence", "position", ((F.col("bid") + F.col("ask")) / 2).alias("mid"), "bid_depth", "ask_depth")


def quote_spreads(quotes: DataFrame) -> DataFrame:
    """Entry spread ``(ask - bid) / bid`` and exit spread ``(ask - bid) / ask`` of every quote."""
    return quotes.select("conn_id", "sequence", "position",
                         spread_over_bid(F.col("bid"), F.col("ask")).alias("entry_spread"),
                         spread_over_ask(F.col("bid"), F.col("ask")).alias("exit_spread"))


def _walk_changes(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["sequence", "position"], kind="stable")
    return pdf[_passed(pdf["bid"].to_numpy())][["conn_id", "sequence", "position", "bid", "ask"]]


def _changed_pieces(quotes: DataFrame) -> DataFrame:
    """Quotes whose bid equals the previous two-sided bid can never pass, so only ``moved`` quotes are
    walked. When no two consecutive candidates are within 1e-10 of each other without being equal,
    the walk reduces to a comparison with the previous candidate (a window); connections with such
    near-equal bids are walked exactly in one pandas group each.
    """
    cand = _flagged_pieces(quotes).filter(F.col("moved")).select("conn_id", "sequence", "position", "bid", "ask")
    w = Window.partitionBy("conn_id").orderBy("sequence", "position")
    diff = F.abs(F.col("bid") - F.lag("bid").over(w))
    marked = cand.withColumn("_d", diff).withColumn(
        "_near", F.max(F.coalesce((F.col("_d") > 0) & (F.col("_d") <= params.EPSILON), F.lit(False)).cast("int")).over(Window.partitionBy("conn_id"))
    )
    plain = marked.filter(F.col("_near") == 0).filter(F.col("_d").isNull() | (F.col("_d") > params.EPSILON))
    hard = marked.filter(F.col("_near") == 1).select("conn_id", "sequence", "position", "bid", "ask").groupBy("conn_id").applyInPandas(
        _walk_changes, CHANGE_SCHEMA)
    return plain.select("conn_id", "sequence", "position", "bid", "ask").unionByName(hard)


def bid_changes(frames: DataFrame, piece_frames: int = PIECE_FRAMES) -> DataFrame:
    """Two-sided quotes whose bid moved by more than 1e-10 since the last passed one, per connection."""
    return _replayed(frames, piece_frames, CHANGE_SCHEMA, _changed, _changed_pieces)
