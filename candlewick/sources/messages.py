"""Feed messages decoded in Python, for steps that read the messages of a connection one after the other.

A text means the same here as to the column expressions of ``frames``: numbers keep their text until they are needed,
and a number is whatever Spark casts to a double.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

from candlewick import params

_NUMBER = re.compile(r"[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*")
NAN = float("nan")


def decoder() -> Callable[[str | None], object]:
    """A function that gives the JSON value with which a text begins, None if there is none."""
    scan = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=str).scan_once

    def decoded(text):
        try:
            return scan(text, 0)[0]
        except (StopIteration, TypeError, ValueError):
            return None

    return decoded


def number(text) -> float:
    """The double that a text states, NaN if it states none."""
    try:
        if text.isascii() and "_" not in text:  # Python also reads 1_000 and the digits of other scripts
            return float(text)
    except (AttributeError, ValueError):
        pass
    stated = _NUMBER.fullmatch(text) if isinstance(text, str) else None
    return float(stated[1]) if stated else NAN


def delta(message: list) -> tuple[str | None, str, float, float, bool]:
    """Price text, side, price, size and whether the level goes, of ``["o", side, price, size, ms]``."""
    _, side, key, size, *_ = message if len(message) > 3 else message + [None] * 3
    amount = number(size)
    return key, "bid" if side == "1" else "ask", number(key), amount, amount < params.EPSILON


def _object(value) -> dict:
    value = decoder()(value) if isinstance(value, str) else value
    return value if isinstance(value, dict) else {}


def snapshot(message: list) -> Iterator[tuple[str, str, float, float, bool]]:
    """The levels of a snapshot as ``delta`` gives them: all asks, then all bids."""
    sides = _object(message[1] if len(message) > 1 else None).get("orderBook")
    for side, levels in zip(("ask", "bid"), sides if isinstance(sides, list) else ()):
        for key, size in _object(levels).items():
            yield key, side, number(key), number(size), False
