"""Conversations as training text: turns between control marks, with the spans the model is trained to write.

A conversation is one training example, so its turns are gathered into one row, by ``turn``; turns
with equal or null numbers follow role and text, null numbers first. A null role or text is empty.
Repeated rows are turns like any other. Control marks inside roles and texts are escaped with a
backslash, so the formatted text always splits back into exactly the turns it was made of.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.template import compile_template

TEMPLATE = (
    "{% for m in messages %}<turn>{{ m.role | escape_line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
TURN = re.compile(r"<turn>([^\\<\n]*(?:\\.[^\\<\n]*)*)\n([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Marks begin with ``<``; a backslash before it, and before backslashes, makes it plain text."""
    return text.replace("\\", "\\\\").replace("<", "\\<")


def escape_line(text: str) -> str:
    """As ``escape``, for texts that must stay on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "escape_line": escape_line}


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: the formatted text and its loss spans in code points."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))

    def render_all(batches):
        render = compile_template(template, FILTERS)
        for batch in batches:
            for conv_id, messages in zip(batch["conv_id"], batch["messages"]):
                text, spans = render(messages=messages.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id.as_py()], pa.int64()), pa.array([text]),
                     pa.array([[{"start": a, "end": b} for a, b in spans]],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["conv_id", "formatted", "loss_spans"])

    return gathered.mapInArrow(render_all, FORMATTED)


def read_back(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, taken from the formatted text alone.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_sha256`` the text
    under the loss spans, one after the other. Both are of unescaped text.
    """

    def digest_all(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                turns = read_back(r["formatted"])
                loss = "".join(unescape(r["formatted"][s["start"] : s["end"]]) for s in r["loss_spans"])
                rows.append((r["conv_id"], len(turns), _sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                             len(loss), _sha256(loss), len(r["formatted"])))
            names = [c.split()[0] for c in DIGESTS.split(", ")]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names=names)

    return formatted.mapInArrow(digest_all, DIGESTS)
