"""Benchmark decontamination by spaced seeds: find benchmark passages in documents even if words were changed.

A seed hashes some words of a short window and ignores the others, by a fixed mask. The two masks for items
of nine words or more are chosen so that any 12 words with at most two replaced still share a seed with the
original. Seeds of documents and benchmark items are joined; around every hit the words are laid side by
side, and a document is contaminated if 10 of 12 neighbouring words agree.

Items of six to eight words may have one word replaced: three words at one of their ends are then still
the same. Shorter items match word for word only. Seeds for short items are made only if there are any.

Words are runs of letters and digits, in lower case. Null and empty texts have none. Repeated rows, of
documents or items, give the same result each. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Positions of the words that a seed hashes, counted from its first word.
MASKS = ((0, 1, 3, 7, 8), (0, 1, 2, 4, 5))
#: From this many words on an item has seeds of ``MASKS``; from ``SHORT`` on one word may be replaced.
LONG, SHORT = 9, 6
WINDOW = 12
LEAST_EQUAL = 10
#: Most benchmark seeds that are sent to every task; with more, both sides are shuffled by seed.
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks_for(items: DataFrame) -> list[tuple[tuple[int, ...], int, int]]:
    """(mask, fewest words, most words) of the masks that these items need; reads their word hashes in ``words``."""
    lengths = {r["n"] for r in items.select(F.least(F.size("words"), F.lit(LONG)).alias("n")).distinct().collect()}
    masks = [(mask, LONG, 2**31 - 1) for mask in MASKS]
    masks += [((0, 1, 2), SHORT, LONG - 1)] if lengths & set(range(SHORT, LONG)) else []
    return masks + [(tuple(range(n)), n, n) for n in sorted(lengths & set(range(1, SHORT)))]


def seeds(df: DataFrame, key: str, masks, of_items: bool = False) -> DataFrame:
    """``key``, ``seed`` and ``at`` (first word) of every seed; reads ``key`` and the word hashes in ``words``.

    An item has seeds only of the masks for its length, a document of all.
    """

    def of_mask(number: int):
        mask, fewest, most = masks[number]
        seed = lambda i: F.struct(F.xxhash64(F.lit(number), *[F.get("words", i + at) for at in mask]).alias("seed"), i.alias("at"))
        holds = F.size("words").between(max(fewest, mask[-1] + 1) if of_items else mask[-1] + 1, most if of_items else 2**31 - 1)
        return F.when(holds, F.transform(F.sequence(F.lit(0), F.size("words") - mask[-1] - 1), seed)).otherwise(
            F.array().cast("array<struct<seed:bigint,at:int>>"))

    return df.select(key, F.explode(F.concat(*map(of_mask, range(len(masks))))).alias("s")).select(key, "s.seed", "s.at")


def _most_equal(words: Column, item: Column, shift: Column) -> Column:
    """Most words that agree in any window of the item when it is laid over the document at ``shift``."""
    n = F.size(item)
    window = F.least(n, F.lit(WINDOW))
    equal = F.transform(item, lambda w, i: F.get(words, shift + i).eqNullSafe(w).cast("int"))
    total = lambda s: F.aggregate(F.slice(equal, s + 1, window), F.lit(0), lambda a, b: a + b)
    return F.array_max(F.transform(F.sequence(F.lit(0), n - window), total))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key`` and ``item_ids`` of the document texts that hold a benchmark passage.

    Reads ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``. ``text_key`` is ``text_key(docs.text)``.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    masks = masks_for(items)
    item_seeds = seeds(items, "item_id", masks, of_items=True).withColumnRenamed("at", "item_at").distinct()
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    texts = docs.select(text_key("text"), word_hashes(F.col("text")).alias("words"))
    hits = (
        seeds(texts, "text_key", masks).join(item_seeds, "seed")
        .select("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
        .join(items.dropDuplicates(["item_id", "words"]).withColumnRenamed("words", "item"), "item_id")
    )
    # Every hit is checked on its own, so a text with very many of them needs no more memory than one with a few.
    equal = _most_equal(F.col("words"), F.col("item"), F.col("shift"))
    least = F.ceil(F.least(F.size("item"), F.lit(WINDOW)) * LEAST_EQUAL / WINDOW)
    return texts.join(hits, "text_key").filter(equal >= least).groupBy("text_key").agg(F.collect_set("item_id").alias("item_ids"))


def text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all other rows and columns stay as they are."""
    leaks = contaminated(docs, benchmark).select("text_key")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), text_key("text"))
    return rows.join(leaks, "text_key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the items it holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select("doc_id", text_key("text")).join(leaks, "text_key").select("doc_id", F.sort_array("item_ids").alias("item_ids"))
