"""A plain-Python trade lifecycle over every two-sided quote, used as the expected result."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.plain_book import Replay

EPS = 1e-10
F995 = np.float32(0.995)


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)


def lifecycle(frames: pd.DataFrame, trades: pd.DataFrame, ratchets: pd.DataFrame | None, only=None, stream=None):
    """Returns (final rows by id, decisions list) for active trades; ``stream`` replaces the batch quotes."""
    rep = Replay(frames)
    conn_first = frames.groupby("conn_id")["received_at"].min().to_dict()
    quotes = {}
    epoch_seen = {}
    for c, tr, s, p, t, snap, bid, bs, ask, asz in (rep.quote_stream() if stream is None else stream):
        if snap:
            epoch_seen[c] = False
        if bid is None or ask is None:
            continue
        attempt = not epoch_seen.get(c, False)
        epoch_seen[c] = True
        quotes.setdefault(tr, []).append((conn_first[c], c, s, p, t, bid, ask, attempt))
    rat = {}
    if ratchets is not None:
        r = ratchets.drop_duplicates(["run_id", "base", "quote"])
        for x in r.itertuples(index=False):
            rat.setdefault((x.base, x.quote), []).append((_ts(x.event_time), x.run_id, x.average))
    finals, decisions = {}, []
    for t in trades.itertuples(index=False):
        if t.close_at is not None and not pd.isna(t.close_at):
            continue
        if only is not None and t.id not in only:
            continue
        row = {k: getattr(t, k) for k in trades.columns}
        for k in ("target", "open", "close", "highest_bid"):
            row[k] = None if pd.isna(row[k]) else np.float32(row[k])
        for k in ("open_at", "close_at", "updated_at"):
            row[k] = _ts(row[k])
        deleted = False
        events = [(q[4], 1, i, q) for i, q in enumerate(sorted(quotes.get(t.id, []), key=lambda q: q[:4]))]
        rs = sorted(rat.get((t.base, t.quote), []), key=lambda x: (x[0], x[1]))
        merged, ri = [], 0
        for ev in events:
            while ri < len(rs) and rs[ri][0] <= ev[0]:
                merged.append(("r", rs[ri]))
                ri += 1
            merged.append(("q", ev[3]))
        merged += [("r", x) for x in rs[ri:]]
        last_bid, conn = None, None
        for kind, e in merged:
            if deleted or row["close_at"] is not None:
                break
            if kind == "r":
                rise = float(row["target"]) * 1.0025
                row["target"] = np.float32(rise if e[2] is None or pd.isna(e[2]) else max(float(e[2]) * 0.995, rise))
                continue
            _, c, s, p, ts, bid, ask, attempt = e
            if c != conn:
                conn = c
                last_bid = None if row["highest_bid"] is None else float(row["highest_bid"])
            target = float(row["target"])
            if row["open"] is None:
                if not attempt:
                    continue
                if bid < target:
                    decisions.append((t.id, c, s, p, "too_low", bid / target))
                    deleted = True
                elif bid / target > 1.015:
                    decisions.append((t.id, c, s, p, "too_high", bid / target))
                    deleted = True
                elif (ask - bid) / bid > 0.0025:
                    decisions.append((t.id, c, s, p, "entry_wait", (ask - bid) / bid))
                else:
                    decisions.append((t.id, c, s, p, "start", bid / target))
                    row["open"] = np.float32(ask)
                    row["open_at"] = ts
                    row["target"] = np.float32(row["open"] * F995)
                    last_bid = bid
                continue
            if last_bid is not None and abs(bid - last_bid) <= EPS:
                continue
            last_bid = bid
            b = np.float32(bid)
            if b < row["target"]:
                if (ask - bid) / ask > 0.0025:
                    decisions.append((t.id, c, s, p, "exit_hold", (ask - bid) / ask))
                else:
                    row["close"] = b
                    row["close_at"] = ts
                    decisions.append((t.id, c, s, p, "close", float(b) / float(row["open"])))
            else:
                row["target"] = max(row["target"], np.float32(b * F995))
                row["highest_bid"] = b
                row["updated_at"] = ts
                decisions.append((t.id, c, s, p, "trail", float(b)))
        if not deleted:
            finals[t.id] = row
    return finals, decisions
