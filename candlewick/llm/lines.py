"""Quality rules: word statistics of each document, and lines that too many documents of a host share.

Boilerplate (navigation, notices, licence texts) is found by counting, for every normalised line, the
distinct documents of a host that hold it. Lines in more than ``line_limit`` documents are removed, and
a document that loses more than ``most_removed`` of its words with them is rejected as depleted.

Exact copies count as one document here, and one document keeps each common line (the one whose text
has the smallest hash), so a group of copies never disappears as a whole; removing copies is the
de-duplication's work.

Null and empty texts have no words, fail the base rules and are rejected. A null host is a host of its
own. Repeated rows get the same verdict each. Columns other than the ones named are passed over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.tables import saved, with_text
from candlewick.llm.words import WordHashes, split_words, window_hashes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
LINE_LIMIT = 20
MOST_REMOVED = 0.7
LEAST_WORDS = 50
MOST_REPEATED = 0.5
REPORT = (
    "doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, lines array<long>, line_words array<long>"
)


def _key(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - 2**63


def line_key(line: str) -> int:
    """Hash of a line with ASCII letters in lower case and runs of white space as one space."""
    return _key(b" ".join(split_words(line, lower=True)))


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words covered by windows of ``size`` words that occur at least twice, the first one included."""
    windows = window_hashes(hashes, size)
    if not len(windows):
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows) + size - 1, bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(size):
        twice[starts + i] = True
    return int(twice.sum())


def describe(text: str | None, hashes: WordHashes) -> tuple:
    """The columns of ``REPORT`` after ``text_key`` for one text."""
    text = text or ""
    words = split_words(text)
    seen: set[str] = set()
    repeats, lines = 0, {}
    for line in text.split("\n"):
        n = len(split_words(line))
        if not n:
            continue
        repeats += line in seen
        seen.add(line)
        key = line_key(line)
        lines[key] = lines.get(key, 0) + n
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(hashes.of(words)), list(lines), list(lines.values()))


def _report(batches):
    hashes = WordHashes()
    names = [c.split()[0] for c in REPORT.split(", ")]
    for pdf in batches:
        rows = [(i, h, k, *describe(t, hashes))
                for i, h, k, t in zip(pdf["doc_id"].astype("Int64"), pdf["host"], pdf["text_key"], pdf["text"])]
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def document_verdicts(docs: DataFrame, line_limit: int = LINE_LIMIT, most_removed: float = MOST_REMOVED) -> DataFrame:
    """Per document its statistics, ``removed`` (keys of the lines to remove; null: none), ``removed_words``,
    ``base_failed`` and ``kept``. Reads ``doc_id``, ``text`` and the host in ``source``."""
    texts = docs.select("doc_id", F.col("source").alias("host"), text_key("text").alias("text_key"), "text")
    reports = saved(texts.mapInPandas(_report, REPORT), "line-reports")
    lines = reports.select("doc_id", "host", "text_key", F.explode("lines").alias("line"))
    common = (
        lines.select("host", "line", "text_key").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("texts"), F.min("text_key").alias("keeper"))
        .filter(F.col("texts") > line_limit)
    )
    a, b = lines.alias("a"), common.alias("b")
    removed = (
        a.join(b, F.col("a.host").eqNullSafe(F.col("b.host")) & (F.col("a.line") == F.col("b.line"))
               & (F.col("a.text_key") != F.col("b.keeper")))
        .groupBy("a.host", "a.text_key").agg(F.collect_set("a.line").alias("removed"))
    )
    r, x = reports.alias("r"), removed.alias("x")
    judged = r.join(x, F.col("r.host").eqNullSafe(F.col("x.host")) & (F.col("r.text_key") == F.col("x.text_key")), "left")
    lost = F.aggregate(
        F.filter(F.arrays_zip("lines", "line_words"), lambda p: F.array_contains("removed", p["lines"])),
        F.lit(0).cast("long"), lambda total, p: total + p["line_words"])
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.select(
        "r.doc_id", "r.host", "r.text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed",
        F.when(F.col("removed").isNull(), F.lit(0).cast("long")).otherwise(lost).alias("removed_words"),
        failed.alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= most_removed * F.col("n_words")))


@F.pandas_udf(T.StringType())
def without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    """The text without the lines whose keys are listed (null: none); everything else stays as it is."""
    out = []
    for t, keys in zip(text, removed):
        if t is not None and keys is not None:
            gone = frozenset(keys)
            t = "\n".join(x for x in t.split("\n") if not split_words(x) or line_key(x) not in gone)
        out.append(t)
    return pd.Series(out, dtype=object)


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without rejected documents and without their common lines; same columns, ``n_chars`` brought up to date."""
    verdicts = document_verdicts(docs, **limits)
    kept = verdicts.filter("kept").select("host", "text_key", "removed").dropDuplicates(["host", "text_key"])
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col("source").alias("of_host"), text_key("text").alias("of_text"))
    joined = rows.join(kept, F.col("of_host").eqNullSafe(F.col("host")) & (F.col("of_text") == F.col("text_key")))
    return with_text(joined.select("row", without_lines("row.text", "removed").alias("text")), docs.columns)


def text_key(text: str) -> F.Column:
    """Hash of a whole text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics and the verdict on every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return document_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")
