"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A character tagger, trained on spans that the
patterns find and on the same data written otherwise ("ann @ mail.example", "(988) 555-2485"), adds what
they miss. It reads overlapping windows around every digit and ``@`` of the whole text, as no kind of
personal data here is without them, up to the ends of the words nearby, and the windows' spans are reconciled
over the text: spans cut by a window's edge give way to those of the next window, and of overlapping spans
the surest stays. Spans of
the patterns always stay.

Null and empty texts have no spans. Offsets count code points, ends are exclusive. Repeated rows have the
same spans; extra columns are passed over.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.tables import with_text
from candlewick.llm.tagger import Tagger, character_inputs

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW = 80
STEP = 40
AROUND = 20
SURE = 0.9
TRAINING_TEXTS = 1500
TRAINING_WINDOWS = 3000
SIGN = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
FOUND = "kind array<string>, start array<int>, end array<int>, added array<boolean>"

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """From every ``@`` outwards, so that long words without one cost nothing."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(end, at + 1))
    return spans


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything the fixed patterns find, by start and kind."""
    spans = _emails(text)
    spans += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 12, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            if least <= m.end() - m.start():
                digits = re.sub(r"[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                    spans.append((*m.span(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def rewritten(value: str, kind: str, rng: random.Random) -> str:
    """The same data in a way that the fixed patterns do not know."""
    if kind == "email":
        return value.replace("@", rng.choice([" @ ", "@ ", " @"]))
    if kind == "ip":
        return value.replace(".", rng.choice([" . ", ". "]))
    if kind == "card":
        digits = re.sub(r"[^0-9]", "", value)
        return rng.choice([".", "/", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return re.sub(r"^\+[0-9]+[ -]*", "", value) or value


def labelled_windows(texts: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows with a tag for each character: 0 outside, then a first and a following tag for each kind.

    Of every pattern span there is a window with the data as it is or rewritten; windows around other
    digits show what is not personal data.
    """
    rng, x, y = random.Random(seed), [], []
    for text in texts:
        spans = pattern_spans(text)
        for start, end, kind in spans:
            value = text[start:end] if rng.random() < 0.5 else rewritten(text[start:end], kind, rng)
            before, after = text[max(0, start - rng.randint(1, AROUND)) : start], text[end : end + AROUND]
            if any(s != start and s < end + AROUND and e > start - AROUND for s, e, _ in spans) or len(before + value) > WINDOW:
                before, after = " " * (start > 0), " " * (end < len(text))
            tags = np.zeros(WINDOW, int)
            first = 1 + 2 * KINDS.index(kind)
            tags[len(before) : len(before) + len(value)] = first + 1
            tags[len(before)] = first
            x.append(character_inputs((before + value + after)[:WINDOW], WINDOW))
            y.append(tags)
        others = [m.start() for m in SIGN.finditer(text) if not any(s - WINDOW < m.start() < e + WINDOW for s, e, _ in spans)]
        for at in rng.sample(others, min(2, len(others))):
            x.append(character_inputs(text[max(0, at - AROUND) : at - AROUND + WINDOW if at > AROUND else WINDOW], WINDOW))
            y.append(np.zeros(WINDOW, int))
    order = rng.sample(range(len(x)), min(TRAINING_WINDOWS, len(x)))
    return np.array([x[i] for i in order], int).reshape(-1, WINDOW), np.array([y[i] for i in order], int).reshape(-1, WINDOW)


def train_tagger(texts: list[str], **options) -> Tagger | None:
    """A tagger for rewritten personal data, or None if the texts show no personal data to learn from."""
    x, y = labelled_windows(texts)
    if not y.any():
        return None
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(x, y, **options)
    return tagger


def windows(text: str) -> list[tuple[int, int, bool, bool]]:
    """(start, end, cut at the start, cut at the end) of overlapping windows over all digits and ``@`` with their surroundings."""
    regions: list[list[int]] = []
    for m in SIGN.finditer(text):
        if regions and m.end() + AROUND <= regions[-1][1]:
            continue
        after = SPACE.search(text, min(len(text), m.end() + AROUND))
        end = after.start() if after else len(text)
        start = max(0, m.start() - AROUND)
        if regions and start <= regions[-1][1]:
            regions[-1][1] = end
            continue
        while start and start > (regions[-1][1] if regions else 0) and not text[start - 1].isspace():
            start -= 1
        regions.append([start, end])
    out = []
    for start, end in regions:
        at = start
        while at + WINDOW < end:
            out.append((at, at + WINDOW, at > start, True))
            at += STEP
        out.append((at, end, at > start, False))
    return out


def believable(value: str, kind: str) -> bool:
    """What every span of a kind has, however it is written."""
    digits = re.sub(r"[^0-9]", "", value)
    if "\n" in value:
        return False
    if kind == "email":
        return "@" in value and "." in value
    if kind == "ip":
        parts = re.findall(r"[0-9]+", value)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[float, Span]]]:
    """Spans that the tagger finds in each text, with how sure it is of them."""
    places = [(i, *w) for i, text in enumerate(texts) for w in windows(text)]
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for at in range(0, len(places), 512):
        part = places[at : at + 512]
        tags, sure = tagger.tag(np.array([character_inputs(texts[i][a:b], WINDOW) for i, a, b, _, _ in part]))
        for (i, a, b, cut_start, cut_end), row, chance in zip(part, tags, sure):
            firsts = np.flatnonzero(row[: b - a] % 2 == 1)
            for s in firsts:
                e = s + 1
                while e < b - a and row[e] == row[s] + 1:
                    e += 1
                span = (a + int(s), a + int(e), KINDS[(row[s] - 1) // 2])
                whole = not (cut_start and s == 0) and not (cut_end and e == b - a)
                if whole and chance[s:e].mean() >= SURE and believable(texts[i][span[0] : span[1]], span[2]):
                    found[i].append((float(chance[s:e].mean()), span))
    return found


def reconciled(fixed: list[Span], tagged: list[tuple[float, Span]]) -> list[Span]:
    """Tagged spans that overlap neither a fixed span nor a surer tagged one."""
    taken, added = [s[:2] for s in fixed], []
    for _, span in sorted(tagged, key=lambda x: (-x[0], x[1])):
        if all(span[1] <= a or span[0] >= b for a, b in taken):
            taken.append(span[:2])
            added.append(span)
    return added


def all_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[int, int, str, bool]]]:
    """(start, end, kind, added by the tagger) of all spans of each text, by start and kind."""
    tagged = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    rows = []
    for text, more in zip(texts, tagged):
        fixed = pattern_spans(text)
        spans = [(*s, False) for s in fixed] + [(*s, True) for s in reconciled(fixed, more)]
        rows.append(sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))
    return rows


def without_spans(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced together."""
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def finder(spark: SparkSession, tagger: Tagger | None):
    """A column function ``text -> struct<kind, start, end, added>``: all spans of a text, by start and kind."""
    shared = spark.sparkContext.broadcast(tagger and tagger.p)  # plain arrays, which workers without this package can read

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = all_spans([t or "" for t in texts], shared.value and Tagger.of(shared.value))
        return pd.DataFrame([tuple([s[k] for s in spans] for k in (2, 0, 1, 3)) for spans in rows], columns=["kind", "start", "end", "added"])

    return find


def masker(spark: SparkSession, tagger: Tagger | None):
    """A column function ``text -> text`` without its personal data. It finds and masks in one step, so a task needs one Python worker."""
    shared = spark.sparkContext.broadcast(tagger and tagger.p)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        rows = all_spans([t or "" for t in texts], shared.value and Tagger.of(shared.value))
        return pd.Series([t if t is None else without_spans(t, spans) for t, spans in zip(texts, rows)], dtype=object)

    return mask


def fitted_tagger(docs: DataFrame, most: int = TRAINING_TEXTS) -> Tagger | None:
    """The tagger, trained on about ``most`` texts (never twice as many) of up to 5,000 characters that hold an ``@`` or ``+`` and a digit."""
    shown = docs.select("text").filter((F.char_length("text") <= 5000) & F.col("text").rlike(r"[0-9]@|@[a-z0-9]+\.|\+[0-9]|[0-9]{12}|[0-9]\.[0-9]+\.[0-9]"))
    # Texts are chosen by their hash, below a limit that follows from their number, so that tasks send chosen ones only.
    key = F.pmod(F.xxhash64(F.lit("training"), "text"), F.lit(1_000_000))
    number = shown.agg(F.approx_count_distinct("text")).first()[0]
    rows = shown.filter(key < 1 + 1_000_000 * most // max(1, number)).distinct().limit(2 * most).collect()
    return train_tagger(sorted(r["text"] for r in rows))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``found`` (see ``finder``) of every row."""
    return docs.select("doc_id", "text", finder(docs.sparkSession, fitted_tagger(docs))("text").alias("found"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` brought up to date."""
    text = masker(docs.sparkSession, fitted_tagger(docs))("text")
    return with_text(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), text.alias("text")), docs.columns)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of spans of each kind that the patterns find, their digest, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    spans = found.select("doc_id", F.arrays_zip("found.kind", "found.start", "found.end", "found.added").alias("spans"))
    fixed = F.filter("spans", lambda s: ~s["added"])
    text = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, KINDS), F.sha2(text(fixed), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
