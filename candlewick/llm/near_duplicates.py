"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document is the set of its distinct five-word shingles, lower-case; a shorter one is its whole word
sequence. Two documents are linked if their sets have a Jaccard similarity of ``SIMILARITY`` or more.

* Documents with the same set are one class, and only its smallest id goes on.
* Each of ``TREES`` independent trees sends a document down the branches of a few chosen minwise tokens.
  Linked documents choose alike: they miss each other in one branch with a chance of at most a quarter,
  and in all trees with less than one in ten million.
* Nodes with more than ``NODE_ROWS`` documents branch again by further tokens, up to ``DEPTH`` levels. If most
  of a large node goes down one branch, it holds near copies of one text, which further tokens would hardly
  part; they are dealt out to random blocks, each tree anew, and all compared with the smallest id of the node.
* Small nodes are compared exhaustively by their tokens. Pairs that may be similar enough are confirmed
  on the full sets; in larger nodes, as many as bind every document to its group (``likely_pairs``).
* The trees may pass over a link, above all between pages that share a long template. So all pairs of different
  groups that share one of their rarest shingles are then confirmed too (``open_pairs``), which leaves out no link.

Null and empty texts have no shingles and are linked with nothing. A row without ``doc_id`` is never
linked and has no component. Repeated rows are in one class. Extra columns are passed over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.tables import saved
from candlewick.llm.words import WordHashes, mix, split_words, window_hashes

SHINGLE = 5
SIMILARITY = 75
TOKENS = 128
TREES = 12
NODE_ROWS = 1500
SMALL_NODE = 64
DEPTH = 6
PARTNERS = 12
#: Least share of equal tokens worth confirming: four standard deviations under the similarity asked for.
LIKELY = 0.60
#: Share of equal tokens from which a pair is all but certainly similar enough: three standard deviations above.
SURE = 0.87
#: Shingles are counted in one document of so many, in so many counters; the counts only set the order of comparison.
SAMPLED = 16
COUNTERS = 2**22
SEED = 11
DESCRIBED = "doc_id long, n_shingles long, set_sum long, set_mix long, sketch binary, nodes array<long>"

_rng = np.random.default_rng(SEED)
_FACTORS = _rng.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: (tree, token) of every branch at the roots: one each, and a second one in every third tree.
ROOTS = [(tree, int(token)) for tree in range(TREES) for token in _rng.choice(TOKENS, 1 + (tree % 3 == 0), replace=False)]


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    words = hashes.of(split_words(text, lower=True))
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else np.empty(0, np.uint64)


def minwise_tokens(shingle_hashes: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders of all shingles, the first one that is in the set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingle_hashes), 512):
        least = np.minimum(least, (shingle_hashes[i : i + 512, None] * _FACTORS).min(axis=0))
    return mix(least)


def _describe(batches):
    hashes = WordHashes()
    names = [c.split()[0] for c in DESCRIBED.split(", ")]
    trees = np.array([tree for tree, _ in ROOTS], np.uint64)
    chosen = np.array([token for _, token in ROOTS])
    for pdf in batches:
        rows = []
        for doc_id, text in zip(pdf["doc_id"].astype("Int64"), pdf["text"]):
            s = shingles(text, hashes)
            if not len(s):
                rows.append((doc_id, 0, None, None, None, None))
                continue
            tokens = minwise_tokens(s)
            nodes = mix(tokens[chosen] + trees * np.uint64(TOKENS) + chosen.astype(np.uint64))
            rows.append((doc_id, len(s), s.sum().astype(np.int64), mix(s).sum().astype(np.int64),
                         tokens.astype(np.uint8).tobytes(), nodes.astype(np.int64)))
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "set_sum": "Int64", "set_mix": "Int64"})


def _sized(members: DataFrame) -> DataFrame:
    """Members of nodes with two documents or more, with the node's size and smallest id."""
    sizes = members.groupBy("node").agg(F.count("*").alias("rows"), F.min("doc_id").alias("pivot")).filter("rows > 1")
    return members.join(sizes, "node")


def _branch(members: DataFrame, level: int) -> DataFrame:
    """Send members of a node down its next chosen tokens: one for each node, and for a third of them a second one."""
    token = lambda n: F.pmod(F.xxhash64("node", F.lit(level), F.lit(n)), F.lit(TOKENS)).cast("int")
    child = lambda n: F.xxhash64("node", token(n), F.substring("sketch", token(n) + 1, F.lit(1)))
    second = F.pmod(F.xxhash64("node", F.lit(-level)), F.lit(3)) == 0
    children = F.when(second, F.array(child(1), child(2))).otherwise(F.array(child(1)))
    return members.select("doc_id", "sketch", F.col("rows").alias("above"), F.explode(children).alias("node"))


def likely_pairs(ids: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one node worth confirming, by the share of equal tokens; ``ids`` ascend.

    All pairs are compared. A small node gives all its likely pairs. In a larger one the documents join
    a tree one by one, always the one most like a document in it: a sure partner in the tree is enough to
    bind a document to its group, while one without is confirmed against its ``PARTNERS`` likeliest there.
    """
    small = len(ids) <= SMALL_NODE
    waiting, nearest, at = np.ones(len(ids), bool), np.zeros(len(ids)), 0
    left, right = [ids[:0]], [ids[:0]]
    for _ in range(len(ids)):
        alike = (tokens == tokens[at]).mean(axis=1)
        likely = np.flatnonzero((alike >= LIKELY) & (ids != ids[at]))
        waiting[at] = False
        chosen = likely
        if not small and len(likely):
            joined = likely[~waiting[likely]]
            joined = joined[np.argsort(-alike[joined], kind="stable")]
            sure = len(joined) and alike[joined[0]] >= SURE
            chosen = np.union1d(joined[: 1 if sure else PARTNERS], likely[:1])
        left.append(np.full(len(chosen), ids[at]))
        right.append(ids[chosen])
        nearest = np.maximum(nearest, alike)
        at = int(np.argmax(np.where(waiting, nearest, -1)))
    a, b = np.concatenate(left), np.concatenate(right)
    return np.minimum(a, b), np.maximum(a, b)


def _compare_nodes(batches):
    """Compare node by node; the rows of a node follow one another, and only one node is held at a time."""
    rest = None
    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf])
        nodes = pdf["node"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        yield _compare_all(pdf.iloc[: starts[-1]], starts)
        rest = pdf.iloc[starts[-1] :]
    if rest is not None:
        yield _compare_all(rest, np.array([0, len(rest)]))


def _compare_all(pdf: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    ids = pdf["doc_id"].to_numpy()
    tokens = np.frombuffer(b"".join(pdf["sketch"]), np.uint8).reshape(-1, TOKENS)
    pairs = [likely_pairs(ids[i:j], tokens[i:j]) for i, j in zip(starts[:-1], starts[1:])]
    a, b = (np.concatenate([ids[:0], *side]) for side in (zip(*pairs) if pairs else ((), ())))
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def candidate_pairs(described: DataFrame, node_rows: int = NODE_ROWS, depth: int = DEPTH) -> DataFrame:
    """Pairs ``a < b`` of class representatives that meet in a node and may be similar enough."""
    roots = _sized(described.select("doc_id", F.explode("nodes").alias("node")))
    members = saved(roots.join(described.select("doc_id", "sketch"), "doc_id"), "tree-nodes")
    large, small, copies = F.col("rows") > node_rows, [members.filter(F.col("rows") <= node_rows)], []
    for level in range(1, depth + 1):
        if members.filter(large).isEmpty():
            break
        members = saved(_sized(_branch(members.filter(large), level)), "tree-nodes")
        small.append(members.filter(~large))
        together = F.lit(True) if level == depth else F.col("rows") > F.col("above") / 2
        copies.append(members.filter(large & together))
        members = members.filter(~together)
    hubs = [c.filter("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")) for c in copies]
    block = F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("rows") / node_rows))
    small += [c.withColumn("node", F.xxhash64("node", block)) for c in copies]
    compared = small[0].select("node", "doc_id", "sketch")
    for part in small[1:]:
        compared = compared.union(part.select("node", "doc_id", "sketch"))
    pairs = compared.repartition("node").sortWithinPartitions("node", "doc_id").mapInPandas(_compare_nodes, "a long, b long")
    for hub in hubs:
        pairs = pairs.union(hub)
    return pairs.distinct()


def _common_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur in one document of ``SAMPLED``, summed over all with the same low bits."""

    def count(batches):
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        for pdf in batches:
            for text in pdf["text"]:
                counts[(shingles(text, hashes) % np.uint64(COUNTERS)).astype(np.int64)] += 1
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"at": at, "n": counts[at]})

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    found = sample.mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    counts = np.zeros(COUNTERS, np.uint32)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` of its set and its ``rare`` shingles, rarest first: as many as a linked set cannot all lack."""
    counts = docs.sparkSession.sparkContext.broadcast(_common_counts(docs))

    def rarest(batches):
        hashes = WordHashes()
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                s = shingles(text, hashes)
                s = s[np.argsort(counts.value[(s % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")]
                rows.append((doc_id, len(s), s[: len(s) - -(-SIMILARITY * len(s) // 100) + 1].astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "rare"])

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(rarest, "doc_id long, size long, rare array<long>")


def open_pairs(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs ``a < b`` of different groups that can be linked; ``groups`` has ``doc_id`` and ``component``.

    In one order of all shingles, the first one that two linked sets share is early in both, and enough
    shingles follow it in both. In the smaller set it is earlier still (``early``). Groups that are one already
    need no more pairs, so of each shingle only the documents outside its largest group are compared with all.
    """
    rare = saved(_rare_shingles(docs).join(groups, "doc_id"), "rare-shingles")
    rows = rare.select("doc_id", "component", "size", F.posexplode("rare").alias("at", "shingle")).select(
        "shingle", "doc_id", "component", "size", (F.col("size") - F.col("at")).alias("left"))
    early = (100 + SIMILARITY) * F.col("left") >= 2 * SIMILARITY * F.col("size")
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(early).alias("early"))
    rows = saved(rows.join(mixed.filter("early and low < high").select("shingle"), "shingle", "left_semi"), "shared-shingles")
    largest = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"))
    rows = saved(rows.join(largest, "shingle").select("*", early.alias("early"), (F.col("component") != F.col("largest")).alias("outside")), "shared-shingles")
    x, y = rows.filter("early").alias("x"), rows.alias("y")
    linkable = ((F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.size") <= F.col("y.size"))
                & ((100 + SIMILARITY) * F.least("x.left", "y.left") >= SIMILARITY * (F.col("x.size") + F.col("y.size"))))
    pairs = x.filter("outside").join(y, linkable).select("x.doc_id", F.col("y.doc_id").alias("other")).union(
        x.filter("not outside").join(y.filter("outside"), linkable).select("x.doc_id", "y.doc_id"))
    pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    return _enough_in_common(saved(pairs, "open-pairs"), rare)


def _enough_in_common(pairs: DataFrame, rare: DataFrame) -> DataFrame:
    """``pairs`` without those that share too few rare shingles to be linked, even if they shared all others.

    Only 16 bits of a shingle are compared, which can make the number shared too high but never too low.
    """
    bits = F.transform("rare", lambda s: (F.pmod(s, F.lit(2**16)) - 2**15).cast("short"))
    short = saved(rare.select("doc_id", "size", bits.alias("bits")).dropDuplicates(["doc_id"]), "short-shingles")
    side = lambda n: short.select(F.col("doc_id").alias(n), F.col("size").alias(f"size_{n}"), F.col("bits").alias(f"bits_{n}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    repeated = F.size("bits_a") - F.size(F.array_distinct("bits_a"))
    shared = F.size(F.array_intersect("bits_a", "bits_b")) + repeated
    others = F.greatest(F.col("size_a") - F.size("bits_a"), F.col("size_b") - F.size("bits_b"))
    return both.filter((100 + SIMILARITY) * (shared + others) >= SIMILARITY * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def confirmed_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Texts and sets are large however few they are, so they are always shuffled and never broadcast.
    """

    def full_sets(batches):
        hashes = WordHashes()
        for pdf in batches:
            sets = [shingles(t, hashes).astype(np.int64) for t in pdf["text"]]
            yield pd.DataFrame({"id": pdf["doc_id"], "shingles": pd.Series(sets, index=pdf.index, dtype=object)})

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = saved(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi").mapInPandas(
        full_sets, "id long, shingles array<long>"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")).hint("merge"), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")).hint("merge"), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.select("a", "b", common.alias("common"), (F.size("sa") + F.size("sb") - common).alias("all")).filter(
        100 * F.col("common") >= SIMILARITY * F.col("all")).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is that id) of each row."""
    described = saved(docs.select("doc_id", "text").mapInPandas(_describe, DESCRIBED), "sketches")
    same_set = ["n_shingles", "set_sum", "set_mix"]
    classes = saved(described.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id")), "classes")
    first = described.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    pairs = saved(candidate_pairs(first), "candidate-pairs")
    found = components(confirmed_links(docs, pairs))
    groups = classes.select(F.col("class_id").alias("id")).join(found, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("component"))
    rest = confirmed_links(docs, saved(open_pairs(docs, groups), "linkable-pairs"))
    found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(rest))
    grouped = classes.join(found.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return described.join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each group of near duplicates; repeated rows once."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
