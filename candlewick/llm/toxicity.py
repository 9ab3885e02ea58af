"""Toxicity scores from a subsequence string kernel, a support vector machine and Nyström landmarks.

The kernel compares two words by the character triples they share in order. A triple may have other
characters in between and weighs less the wider it is spread, so an insult is still recognised with
characters inserted, left out or replaced, and with endings never seen in training. Single characters
in a row ("i d i o t") and parts joined by other signs ("idi-ot") count as one word too.

Only whole texts carry labels. Training therefore looks for the word that makes a toxic text toxic: it
starts with words that are much more frequent in toxic texts, so that a clean text that quotes an insult or a
wrong label changes little, trains the machine on them against words of clean
texts, picks the highest-scoring word of each toxic text, and repeats. Kernel values are expressed through
landmark words; as the kernel is a product of triple weights, the trained machine folds into one table of
triple weights, and scoring a word is a short sum over that table.

A text scores as its highest-scoring word, on a scale from 0 to 1. Texts without words, and null texts,
have the score of a text in which nothing was found. Without labels of both kinds every text has score 0.
Repeated rows score alike; extra columns are passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LETTERS = 101
DECAY = 0.7
SPREAD = 6
LONGEST = 24
LANDMARKS = 160
ROUNDS = 4
#: Labelled texts of each kind that training takes at most, and the longest text it takes.
TRAINING_TEXTS = 2500
TRAINING_CHARS = 20_000
THRESHOLD = 0.3
#: A word can be what makes texts toxic if it is so many times as frequent in toxic texts as in clean ones.
TELLING = 5
#: Scores of words that a task remembers at most.
KNOWN_WORDS = 200_000
WORD = re.compile(r"\w+")
#: Single characters in a row, and words with other signs inside.
BROKEN = re.compile(r"(?<!\w)\w(?:[^\w\n]{1,2}\w(?!\w)){3,}|\w+(?:[^\w\s]\w+)+")


def text_words(text: str | None) -> set[str]:
    """Distinct words of a text in lower case; longer ones as overlapping parts of ``LONGEST`` characters."""
    text = (text or "").lower()
    words = set(WORD.findall(text))
    words.update("".join(WORD.findall(m)) for m in BROKEN.findall(text))
    for w in [w for w in words if len(w) > LONGEST]:
        words.remove(w)
        words.update(w[i : i + LONGEST] for i in range(0, len(w) - LONGEST // 2, LONGEST // 2))
    return words


def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights of the triples in a word of this length; weights are scaled to length 1."""
    i, j, k = (a.ravel() for a in np.indices((length, SPREAD, SPREAD)))
    places = np.stack([i, i + j, i + k])[:, (0 < j) & (j < k) & (i + k < length)]
    weights = (DECAY ** (places[2] - places[0] + 1)).astype(np.float32)
    return places, weights / max(np.linalg.norm(weights), 1e-9)


def _features(words: list[str]):
    """(indices into ``words``, triples, weights) for each word length."""
    lengths = np.fromiter(map(len, words), int, len(words))
    for n in np.unique(lengths[lengths >= 3]):
        which = np.flatnonzero(lengths == n)
        points = np.frombuffer("".join(words[i] for i in which).encode("utf-32-le"), "<u4").reshape(-1, n) % LETTERS
        (i, j, k), weights = _triples(int(n))
        yield which, (points[:, i] * LETTERS + points[:, j]) * LETTERS + points[:, k], weights


def triple_table(words: list[str], factors: np.ndarray) -> np.ndarray:
    """The sum of the words' triple weights, each word times its factor."""
    table = np.zeros(LETTERS**3, np.float32)
    for which, triples, weights in _features(words):
        np.add.at(table, triples, factors[which, None] * weights)
    return table


def against_table(words: list[str], table: np.ndarray) -> np.ndarray:
    """Kernel value of each word with the words that the table was made of."""
    out = np.zeros(len(words), np.float32)
    for which, triples, weights in _features(words):
        for at in range(0, len(which), 20_000):
            part = slice(at, at + 20_000)
            out[which[part]] = table[triples[part]] @ weights
    return out


@dataclass
class Model:
    table: np.ndarray
    offset: float
    slope: float
    middle: float

    def words(self, words: list[str]) -> np.ndarray:
        return against_table(words, self.table) + self.offset

    def probability(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (best - self.middle)))


def _support_vector_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear weights with the least squared hinge loss, by Newton steps; the last one is the offset."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], weight[inside]
        new = np.linalg.solve((a * c[:, None]).T @ a + penalty * np.eye(len(w)), a.T @ (c * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _train_words(toxic: list[str], counts: np.ndarray, clean: list[str]) -> tuple[np.ndarray, float]:
    """Triple table and offset of a machine that tells toxic words from clean ones."""
    landmarks = toxic[: LANDMARKS // 2] + clean[: LANDMARKS - min(len(toxic), LANDMARKS // 2)]
    words = toxic + clean
    kernel = np.stack([against_table(words, triple_table([m], np.ones(1, np.float32))) for m in landmarks], axis=1)
    at = {w: i for i, w in enumerate(words)}
    own = kernel[[at[m] for m in landmarks]]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    good = values > 1e-3
    root = vectors[:, good] / np.sqrt(values[good])
    y = np.concatenate([np.ones(len(toxic)), -np.ones(len(clean))])
    weight = np.concatenate([counts / counts.sum(), np.full(len(clean), 1 / len(clean))])
    w = _support_vector_machine(kernel @ root, y, weight)
    return triple_table(landmarks, (root @ w[:-1]).astype(np.float32)), float(w[-1])


def train(texts: list[str], labels: np.ndarray) -> Model | None:
    """A model from labelled texts, or None if they are all of one kind."""
    sets = [text_words(t) for t in texts]
    toxic = [s for s, y in zip(sets, labels) if y == 1 and s]
    clean = [s for s, y in zip(sets, labels) if y == 0 and s]
    if not toxic or not clean:
        return None
    in_clean = Counter(w for s in clean for w in s)
    in_toxic = Counter(w for s in toxic for w in s)
    clean_words = sorted(in_clean, key=lambda w: (hash_order(w), w))
    suspicion = {w: n / (1 + TELLING * in_clean[w] * len(toxic) / len(clean)) for w, n in in_toxic.items()}
    table, offset = np.zeros(LETTERS**3, np.float32), 0.0
    hard: list[str] = []
    for turn in range(ROUNDS):
        found = Counter(max(sorted(s), key=suspicion.__getitem__) for s in toxic)
        words = [w for w, _ in found.most_common() if in_toxic[w] * len(clean) > TELLING * in_clean[w] * len(toxic)]
        if not words:
            return None
        told = set(words)
        against = [w for w in dict.fromkeys([*hard, *clean_words[:4000]]) if w not in told]
        table, offset = _train_words(words, np.array([found[w] for w in words], float), against)
        scores = against_table(clean_words, table) + offset
        hard = [clean_words[i] for i in np.argsort(-scores)[:2000]]
        known = list(in_toxic)
        suspicion = dict(zip(known, against_table(known, table) + offset))
    model = Model(table, offset, 1.0, 0.0)
    best = np.array([model.words(list(s)).max() for s in toxic]), np.array([model.words(list(s)).max() for s in clean])
    low, high = np.quantile(best[1], 0.99), np.quantile(best[0], 0.05)
    model.middle = float((low + high) / 2)
    model.slope = float(4 / max(abs(high - low), 0.1))
    return model


def hash_order(word: str) -> int:
    """A fixed order that has nothing to do with spelling."""
    return int.from_bytes(word.encode("utf-8")[-8:], "little") * 0x9E3779B97F4A7C15 % 2**64


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> pd.DataFrame:
    """At most ``most`` labelled texts of each kind. Ids are chosen from the labels alone, so no text is shuffled."""
    chosen = None
    for kind in (0, 1):
        part = labels.filter(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.char_length("text") <= TRAINING_CHARS)
    return rows.select("text", "toxic").dropDuplicates().toPandas().sort_values(["text", "toxic"])


def scorer(spark: SparkSession, model: Model | None):
    """A column function ``text -> score``."""
    # Plain values, which workers without this package can read.
    shared = spark.sparkContext.broadcast(model and (model.table, model.offset, model.slope, model.middle))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value and Model(*shared.value)
        known: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(best_words(texts, m, known) if m else np.zeros(len(texts)))

    return score


def best_words(texts: pd.Series, model: Model, known: dict[str, float]) -> np.ndarray:
    """Probability of each text by its highest-scoring word; ``known`` remembers words from one call to the next."""
    best = np.empty(len(texts))
    for at in range(0, len(texts), 1000):
        sets = [text_words(t) for t in texts[at : at + 1000]]
        new = list(set().union(*sets).difference(known))
        known.update(zip(new, model.words(new).tolist()))
        best[at : at + 1000] = [max(map(known.__getitem__, s), default=model.offset) for s in sets]
        if len(known) > KNOWN_WORDS:
            known.clear()
    return model.probability(best)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of each text, learnt from ``labels`` (``doc_id``, ``toxic``)."""
    rows = training_rows(docs, labels)
    score = scorer(docs.sparkSession, train(list(rows["text"]), rows["toxic"].to_numpy()))
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id) -> F.Column:
    """Rows that training never sees: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out("doc_id"))
    return score_documents(docs, labels).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
