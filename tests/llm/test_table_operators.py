"""Near duplicates, components, token totals, fixity audits, sharding and the pipeline on small made-up tables."""

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm import components, fixity, near_duplicates, sharding, token_totals
from candlewick.session import new_store

from .test_text_operators import PARTS, documents, prose


def plain_groups(texts):
    """Set sizes and smallest linked id by comparing all pairs."""
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    top = list(range(len(texts)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
            a, b = sorted((find(i), find(j)))
            top[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited(text, rng, share):
    return " ".join("new" + str(rng.random())[2:6] if rng.random() < share else w for w in text.split())


def copied_texts(seed=1):
    rng = random.Random(seed)
    texts = [None, "", " ", "a b", "A  B", "a b c", "É a", "é a"]
    for base in range(12):
        text = prose(base, rng.choice([6, 30, 200]))
        texts += [text, text.upper(), *(edited(text, rng, rng.choice([0.01, 0.03, 0.05])) for _ in range(rng.randint(0, 12)))]
    rng.shuffle(texts)
    return texts


def test_groups_match_comparing_all_pairs(spark):
    texts = copied_texts()
    docs = documents(spark, texts).selectExpr("*", "1 AS node", "2 AS component")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_groups(texts)


@pytest.mark.parametrize("depth", [6, 1])
def test_large_nodes_branch_and_are_dealt_into_blocks(spark, depth):
    rng = random.Random(3)
    base = prose("base", 120)
    texts = [base, *(edited(base, rng, 0.01) for _ in range(90)), *(f"{prose(i, 60)} {prose('shared', 25)}" for i in range(60))]
    docs = documents(spark, texts)
    described = docs.select("doc_id", "text").mapInPandas(near_duplicates._describe, near_duplicates.DESCRIBED)
    pairs = near_duplicates.candidate_pairs(described, node_rows=12, depth=depth)
    links = near_duplicates.confirmed_links(docs, pairs)
    found = {r["id"]: r["component"] for r in components.components(links).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == [c for _, c in plain_groups(texts)]


def template_pages(n_pages, n_copied, seed=5):
    """Made-up pages that share a template, 72 % alike; each of the first ``n_copied`` has a copy that is 76 to 79 % like it."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.getrandbits(40)}" for _ in range(n)]
    template, own = words(158), [words(30) for _ in range(n_pages)]
    copies = [[*o[: rng.randint(9, 12)], *words(19)] for o in own[:n_copied]]
    return [" ".join(o + template) for o in own + copies]


def test_copies_among_many_template_pages_are_linked(spark):
    texts = template_pages(3000, 150)
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i if i < 3000 else i - 3000 for i in range(3150)}


def test_links_that_no_node_proposes_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "candidate_pairs", lambda described: spark.createDataFrame([], "a long, b long"))
    texts = copied_texts(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [c for _, c in plain_groups(texts)]


def test_one_document_of_each_group_stays(spark):
    texts = copied_texts(2)
    docs = documents(spark, texts)
    kept = near_duplicates.one_of_each_group(docs.union(docs.filter("doc_id < 5")).union(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long"))))
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(i for i in ids if i is not None) == sorted({c for _, c in plain_groups(texts)}) and ids.count(None) == 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (101, 101)]
    got = {r["id"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}


def test_token_totals_follow_changes_once(spark):
    schema = "kind string, source string, lang string, tokenizer_version string, n_tokens long, old_tokens long"
    batches = {
        "1": [("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, None, "v1", None, None), ("other", "a", "en", "v1", 9, None)],
        "2": [("revise", "a", "en", "v1", 7, 10), ("delete", "a", "en", "v1", 5, None), ("insert", "b", "en", "v2", 1, None)],
        "3": [("delete", "b", "en", "v2", 1, None)],
    }
    root = new_store(spark, "totals")
    assert token_totals.token_totals(spark, root).count() == 0
    for name in ("1", "2", "2", "1", "3"):
        token_totals.commit_changes(spark.createDataFrame(batches[name], schema), root, name)
    got = {tuple(r) for r in token_totals.token_totals(spark, root).collect()}
    assert got == {("a", "en", "v1", 1, 7), (None, None, "v1", 1, 0)}


def test_a_batch_that_died_is_written_again(spark):
    schema = "kind string, source string, lang string, tokenizer_version string, n_tokens long, old_tokens long"
    changes = spark.createDataFrame([("insert", "a", "en", "v1", 10, None)], schema)
    root = new_store(spark, "totals")
    # What a run leaves that wrote its files but died before the commit.
    token_totals.signed_deltas(changes).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/batch=1/try=dead")
    assert token_totals.token_totals(spark, root).count() == 0
    assert token_totals.commit_changes(changes, root, "1")
    assert [r["tokens"] for r in token_totals.token_totals(spark, root).collect()] == [10]


def test_audit_finds_exactly_the_damaged_records(spark):
    rng = random.Random(2)
    records = {(a, o): prose(f"{a}{o}", 3) for a in ("x", "y", None) for o in rng.sample(range(0, 400 * fixity.LEAF_BYTES, 1000), 150)}
    other = dict(records)
    keys = sorted(records, key=str)
    changed, lost, new = keys[5], keys[200], ("z", 3)
    other[changed], other[new] = "damaged", "extra"
    del other[lost]
    frame = lambda r: spark.createDataFrame([(a, o, p, "x") for (a, o), p in r.items()] + [("x", None, None, "x")], "archive string, offset long, payload string, node string")
    got = {(r["archive"], r["offset"], r["problem"]) for r in fixity.audit({"main": frame(records), "copy": frame(other)}, "main").collect()}
    assert got == {(changed[0] or "null", changed[1], "corrupt"), (lost[0] or "null", lost[1], "missing"), ("z", 3, "unexpected")}
    assert fixity.audit({"main": frame(records), "copy": frame(records)}, "main").count() == 0
    assert fixity.audit({"main": frame(records).limit(0), "copy": frame(records).limit(0)}, "main").count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    texts = [None, "", "é"] + [prose(i, i % 7) for i in range(1000)]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id < 40")).union(docs.filter("doc_id < 3").withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.assign_shards(docs, 8).collect()
    sizes = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)]
    assert sum(map(len, sizes)) == docs.count()
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1 and all(s == list(range(len(s))) for s in sizes)
    grown = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(documents(spark, texts), 9).collect()}
    before = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(documents(spark, texts), 8).collect()}
    assert sum(grown[i] != before[i] for i in before) < 0.45 * len(before)  # dealing out anew would move 8 of 9
    assert sharding.assign_shards(docs.limit(0), 8).count() == 0


def test_every_row_goes_on_clockwise_to_the_first_shard_with_room(spark):
    docs = documents(spark, [prose(i, 3) for i in range(400)])
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - 6).alias("cell")
    room, want = {s: 400 // 7 + (s < 400 % 7) for s in range(7)}, {}
    points = sharding.ring_points(7, cells=64)
    for place, i in sorted((r["cell"], r["doc_id"]) for r in docs.select(cell, "doc_id").collect()):
        clockwise = [shard for at, shard in points if at >= place] + [shard for at, shard in points if at < place]
        want[i] = next(shard for shard in clockwise if room[shard])
        room[want[i]] -= 1
    assert {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 7, cells=64).collect()} == want


def test_pipeline_stages(spark, tmp_path):
    passage = prose("benchmark", 40)
    good = [prose(i, 90) for i in range(20)]
    texts = [*good, good[3] + " end", f"{prose('leak', 80)} {passage}", "too short", None, f"{prose('pii', 80)} {PARTS[0]}"]
    documents(spark, texts).selectExpr("*", "doc_id AS token_ids").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {*range(20), 24}
    assert rows[24]["text"].endswith("[EMAIL]") and rows[0]["n_tokens"] > 0
    assert all(rows[i]["text"] == good[i] for i in range(20))


def test_pipeline_on_an_empty_table(spark, tmp_path):
    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, "x")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
