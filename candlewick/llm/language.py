"""Language of a text, by averaged subword embeddings and a linear softmax.

Subwords are runs of one to three letters of a word, its ends marked. Each is hashed to a row of a table of
embeddings; a text is the average of its subwords' rows, and a linear softmax turns it into one probability
per language. Both are trained together by stochastic gradient descent on labelled texts.

A part of the labelled texts is kept back. On it the probabilities are calibrated by a temperature, and the
score is found below which a prediction is ``rejected``: no more than ``REJECTED`` of the texts that it
recognises correctly score lower. Subwords never seen in training count as nothing, so a text in an unknown
language gets low scores.

Null texts and texts without a letter are ``und`` with score 0 and rejected; so is every text if nothing is
labelled. Texts are read whole; long ones in pieces. Repeated rows get the same result each. Columns other
than the ones named are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
SIZES = (1, 2, 3)
BUCKET_BITS = 15
WIDTH = 16
EPOCHS = 8
BATCH = 32
RATE = 40.0
KEPT_BACK = 5  # every fifth labelled text calibrates instead of training
REJECTED = 0.01
#: Labelled texts that training takes at most, over all languages, and the characters it takes of each, from a place in the text that its hash picks.
TRAINING_TEXTS = 2000
TRAINING_CHARS = 600
PIECE_CHARS = 500_000
PREDICTED = "lang_pred string, score double, rejected boolean"


def letter_table() -> np.ndarray:
    """One bit for every code point: is it a letter?"""
    return np.packbits(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))


def subwords(text: str, letters: np.ndarray) -> np.ndarray:
    """Table rows of all subwords of a text; ``letters`` says of each code point whether it is a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.concatenate([[0], np.where(letters[points], points, 0), [0]]).astype(np.uint32)
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]  # one mark between words
    rows = []
    for n in SIZES:
        count = len(points) - n + 1
        if count <= 0:
            continue
        value, whole = np.full(count, n, np.uint32), np.ones(count, bool)
        for i in range(n):
            part = points[i : i + count]
            value = value * np.uint32(0x01000193) + part
            if n == 1 or 0 < i < n - 1:
                whole &= part != 0
        value = value[whole]
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        rows.append(value >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(rows).astype(np.int64) if rows else np.empty(0, np.int64)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], langs: list[str], seed: int = 7) -> dict | None:
    """A model as plain arrays, so that it can be sent to workers that lack this package; None without labelled texts."""
    bits = letter_table()
    letters = np.unpackbits(bits).view(bool)
    names = sorted(set(langs))
    random = np.random.default_rng(seed)
    samples = []
    for i, (text, lang) in enumerate(zip(texts, langs)):
        words = text.split(" ")
        start = int(random.integers(0, max(1, len(words) - 4)))
        for part in (text, " ".join(words[start : start + int(random.integers(1, 12))])):  # short texts have to work too
            rows = subwords(part, letters)
            if len(rows):
                rows, times = np.unique(rows, return_counts=True)
                samples.append((rows, (times / times.sum()).astype(np.float32), names.index(lang), i % KEPT_BACK == 0))
    if not samples:
        return None
    learn = [s for s in samples if not s[3]] or samples
    embeddings = np.zeros((1 << BUCKET_BITS, WIDTH), np.float32)
    weights = random.normal(0, 1, (WIDTH, len(names))).astype(np.float32)
    offset = np.zeros(len(names), np.float32)
    steps, done = EPOCHS * -(-len(learn) // BATCH), 0
    for _ in range(EPOCHS):
        order = random.permutation(len(learn))
        for at in range(0, len(order), BATCH):
            batch = [learn[i] for i in order[at : at + BATCH]]
            rows, shares = (np.concatenate([s[k] for s in batch]) for k in (0, 1))
            sizes = np.array([len(s[0]) for s in batch])
            mean = np.add.reduceat(embeddings[rows] * shares[:, None], np.cumsum(sizes) - sizes)
            slope = _softmax(mean @ weights + offset)
            slope[np.arange(len(batch)), [s[2] for s in batch]] -= 1
            rate = RATE * (1 - done / steps) / len(batch)
            by_row = np.argsort(rows, kind="stable")
            used, heads = np.unique(rows[by_row], return_index=True)
            change = (np.repeat(rate * slope @ weights.T, sizes, axis=0) * shares[:, None])[by_row]
            embeddings[used] -= np.add.reduceat(change, heads)
            weights -= 0.01 * rate * mean.T @ slope
            offset -= 0.01 * rate * slope.sum(axis=0)
            done += 1
    table = (embeddings @ weights).astype(np.float32)
    check = [s for s in samples if s[3]] or samples
    logits = np.stack([s[1] @ table[s[0]] for s in check]) + offset
    truth = np.array([s[2] for s in check])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    chances = _softmax(logits / temperature)
    right = chances.argmax(axis=1) == truth
    least = float(np.quantile(chances.max(axis=1)[right], REJECTED)) if right.any() else 1.0
    return {"names": names, "table": np.ascontiguousarray(table.T), "offset": offset, "temperature": float(temperature), "least": least, "letters": bits}


def predict(texts, model: dict | None) -> tuple[list[str], list[float], list[bool]]:
    """Language, score and rejection of each text."""
    langs, scores, rejected = [], [], []
    letters = np.unpackbits(model["letters"]).view(bool) if model else None
    for text in texts:
        total, count = 0, 0
        for at in range(0, len(text or "") if model else 0, PIECE_CHARS):
            rows = subwords(text[at : at + PIECE_CHARS], letters)
            total = total + model["table"] @ np.bincount(rows, minlength=1 << BUCKET_BITS).astype(np.float32)
            count += len(rows)
        if not count:
            langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
            continue
        chances = _softmax(((total / count + model["offset"]) / model["temperature"])[None, :])[0]
        best = int(chances.argmax())
        langs.append(model["names"][best]), scores.append(float(chances[best])), rejected.append(bool(chances[best] < model["least"]))
    return langs, scores, rejected


def predictor(spark: SparkSession, model: dict | None):
    """A column function ``text -> struct<lang_pred, score, rejected>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTED)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(dict(zip(("lang_pred", "score", "rejected"), predict(texts, shared.value))))

    return predicted


def training_rows(docs: DataFrame, most: int = TRAINING_TEXTS) -> pd.DataFrame:
    """About ``most`` different labelled texts, as many of each language as there are.

    Texts are chosen by their hash, below a limit that follows from the number of different texts of a language,
    so that tasks send chosen rows only.
    """
    key = F.xxhash64(F.lit("training"), "text")
    labelled = docs.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(key).alias("n")).collect()}
    share = max(1, most // max(1, len(sizes)))
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen |= (F.col("lang") == lang) & (F.pmod(key, F.lit(1_000_000)) < min(1_000_000, 1 + 1_000_000 * share // max(1, n)))
    place = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - TRAINING_CHARS, F.lit(1)))
    rows = labelled.filter(chosen).select(F.substring("text", place, F.lit(TRAINING_CHARS)).alias("text"), "lang", key.alias("key"))
    return rows.dropDuplicates(["key", "lang"]).toPandas().sort_values(["key", "lang"], ignore_index=True)


def label_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of all ``docs``, learnt from ``text`` and ``lang`` of ``labelled``."""
    rows = training_rows(labelled)
    predicted = predictor(docs.sparkSession, train(list(rows["text"]), list(rows["lang"])))
    return docs.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.lang_pred", "p.score", "p.rejected")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return label_languages(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
