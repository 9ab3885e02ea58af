"""A plain-Python order-book replay used as the expected result for the book jobs."""

from __future__ import annotations

import json
import math

import pandas as pd

EPS = 1e-10


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def classify(body):
    """None for a reject, 'hb' for a heartbeat, else (channel, sequence, messages)."""
    if body is None:
        return None
    try:
        arr = json.loads(body)
    except ValueError:
        return None
    if not isinstance(arr, list) or not arr or not _is_int(arr[0]):
        return None
    if arr[0] == 1010:
        return "hb"
    if len(arr) < 3 or not _is_int(arr[1]) or not isinstance(arr[2], list):
        return None
    return arr[0], arr[1], arr[2]


def _text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


class Replay:
    def __init__(self, frames: pd.DataFrame):
        self.rejects = []
        kept = {}
        latch = {}
        for r in frames.itertuples(index=False):
            c = classify(r.body)
            if c is None:
                self.rejects.append((r.conn_id, r.received_at, r.body))
                continue
            if c == "hb":
                continue
            ch, seq, msgs = c
            k = (r.conn_id, ch, seq)
            if k not in kept or r.received_at < kept[k][0]:
                kept[k] = (r.received_at, r.trade_id, msgs)
            lk = (r.received_at, seq)
            if r.conn_id not in latch or lk < latch[r.conn_id][0]:
                latch[r.conn_id] = (lk, ch, r.trade_id)
        self.latch = {c: (ch, t) for c, (_, ch, t) in latch.items()}
        self.messages = []
        for (conn, ch, seq), (t, trade, msgs) in kept.items():
            for pos, m in enumerate(msgs):
                tag = _text(m[0]) if isinstance(m, list) and m else None
                self.messages.append((conn, trade, ch, seq, pos, tag, t, m))
        self.messages.sort(key=lambda x: (x[0], x[3], x[4]))

    def book_messages(self):
        return [m[:7] for m in self.messages]

    def replay(self):
        """Yields (conn, trade, seq, pos, time, is_snapshot, book) after every latched message."""
        book, seen, cur = {}, False, None
        for conn, trade, ch, seq, pos, tag, t, m in self.messages:
            if ch != self.latch[conn][0]:
                continue
            if conn != cur:
                book, seen, cur = {}, False, conn
            if tag == "i":
                ob = m[1]["orderBook"]
                book = {}
                for k, v in ob[0].items():
                    book[k] = ("ask", float(k), float(v))
                for k, v in ob[1].items():
                    book[k] = ("bid", float(k), float(v))
                seen = True
            elif tag == "o" and seen:
                side = "bid" if _text(m[1]) == "1" else "ask"
                size = float(m[3])
                if size < EPS:
                    book.pop(m[2], None)
                else:
                    book[m[2]] = (side, float(m[2]), size)
            if seen:
                yield conn, trade, seq, pos, t, tag == "i", book

    @staticmethod
    def top(book):
        bids = [(-p, k, s) for k, (side, p, s) in book.items() if side == "bid"]
        asks = [(p, k, s) for k, (side, p, s) in book.items() if side == "ask"]
        b = min(bids) if bids else None
        a = min(asks) if asks else None
        return (-b[0] if b else None, b[2] if b else None, a[0] if a else None, a[2] if a else None)

    def quote_stream(self):
        return [(c, tr, s, p, t, snap, *self.top(b)) for c, tr, s, p, t, snap, b in self.replay()]

    def final_books(self):
        last = {}
        for c, _, _, _, _, _, b in self.replay():
            last[c] = dict(b)
        return last

    def bid_changes(self):
        out, last = [], {}
        for c, _, s, p, _, _, bid, _, ask, _ in self.quote_stream():
            if bid is None or ask is None:
                continue
            if c not in last or abs(bid - last[c]) > EPS:
                out.append((c, s, p, bid, ask))
                last[c] = bid
        return out


def close(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=0)
    return a == b


def live_quotes(frames: pd.DataFrame):
    """Quotes of the live rule: frames in received order, a frame not above the last applied sequence dropped."""
    out = []
    rows = sorted(frames.itertuples(index=False), key=lambda r: (r.conn_id, r.received_at))
    by_conn = {}
    for r in rows:
        by_conn.setdefault(r.conn_id, []).append(r)
    for conn, rs in by_conn.items():
        parsed = []
        for r in rs:
            c = classify(r.body)
            if c is None or c == "hb":
                continue
            parsed.append((r.received_at, c[1], c[0], c[2], r.trade_id))
        parsed.sort(key=lambda x: (x[0], x[1]))
        channel, last, book, seen = None, None, {}, False
        for t, seq, ch, msgs, trade in parsed:
            if channel is None:
                channel = ch
            if ch != channel:
                continue
            if last is not None and seq <= last:
                continue
            last = seq
            for pos, m in enumerate(msgs):
                tag = _text(m[0]) if isinstance(m, list) and m else None
                if tag == "i":
                    ob = m[1]["orderBook"]
                    book = {k: ("ask", float(k), float(v)) for k, v in ob[0].items()}
                    book.update({k: ("bid", float(k), float(v)) for k, v in ob[1].items()})
                    seen = True
                elif tag == "o" and seen:
                    size = float(m[3])
                    if size < EPS:
                        book.pop(m[2], None)
                    else:
                        book[m[2]] = ("bid" if _text(m[1]) == "1" else "ask", float(m[2]), size)
                if seen:
                    out.append((conn, trade, seq, pos, t, tag == "i", *Replay.top(book)))
    return out
