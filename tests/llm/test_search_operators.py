"""Lexical search, vector codes and language labels against plain versions, on small made-up rows."""

import collections
import hashlib
import math
import pickle
import random
import re
import subprocess
import sys

import numpy as np
import pytest

from candlewick.llm import language, lexical_search, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, best):
    """Every document scored for every item."""
    words = {i: collections.Counter(TERM.findall(t.translate(ASCII_LOWER))) for i, t in docs if t}
    words = {i: c for i, c in words.items() if c}
    n_docs, n_terms = len(words), sum(sum(c.values()) for c in words.values())
    held = collections.Counter(t for c in words.values() for t in c)
    out = {}
    for item, text in items:
        scores = []
        for doc, c in words.items():
            m = 25 + (75 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in TERM.findall(text.translate(ASCII_LOWER)) if t in c)
            if score > 0:
                scores.append((-score, doc))
        out.update({(item, r + 1): (doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:best])})
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(120)] + ["Ñu", "ñu", "x-y", "É", "A", "a"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i * 7 % 3001, text(rng.choice([1, 5, 40, 300]))) for i in range(3000)]
    docs += [(4000 + i, docs[5][1]) for i in range(30)] + [(5000, None), (5001, ""), (5002, "?! --"), (5003, "w1 " * 70_000)]
    items = [(i, text(12)) for i in range(25)] + [(90, "nowhere"), (91, ""), (92, "w3 w3 w3 W3")]
    d = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    q = spark.createDataFrame([*items, items[0], (None, "w1"), (93, None)], "item_id long, text string")
    want = plain_search(docs, items, 10)
    for shard, block in ((4096, 128), (200, 8)):
        # Small shards and blocks, so that lists become optional and blocks are skipped.
        monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard)
        monkeypatch.setattr(lexical_search, "BLOCK", block)
        got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in lexical_search.rank_documents(d, q).collect()}
        assert got == want
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 300)  # several passes over the documents
    assert lexical_search.rank_documents(d, q).count() == len(want)
    assert lexical_search.rank_documents(d.limit(0), q).count() == 0
    assert lexical_search.rank_documents(d, q.limit(0)).count() == 0


def test_blocks_are_skipped_before_they_are_unpacked(spark, monkeypatch):
    """Of a frequent word's list, only blocks that can still matter are read once good documents are known."""
    rows = [(i, "the " * (1 + i % 3) + f"other{i % 50} " * 5) for i in range(4000)] + [(9000, "the rare " + "other1 " * 5)]
    vocabulary = {b"the": 0, b"rare": 1}
    row = lexical_search.index_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary).first().asDict()
    shard = lexical_search.Shard(row, row["n_terms"], row["n_docs"], 2)
    read = []
    monkeypatch.setattr(lexical_search.Shard, "unpack", lambda s, b, unpack=lexical_search.Shard.unpack: (read.append(len(b)), unpack(s, b))[1])
    least = 5000 * int(shard.list_most[1]) // 2
    found, _ = lexical_search.search_shard(shard, np.array([0, 1]), np.array([1, 5000]), least)
    assert shard.docs[found].tolist() == [9000]
    assert sum(read) == 2 and len(shard.begin) > 30


def plain_codes(rows, n_parts, entries, rounds):
    """Every part against every entry, in plain integers."""
    rows = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    width = len(next(iter(rows.values()))) // n_parts
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(rows[i], p) for i in sorted(rows)[:entries]] for p in range(n_parts)]
    near = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = collections.defaultdict(list)
            for v in rows.values():
                groups[near(part(v, p), book)[1]].append(part(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    best = {i: [near(part(v, p), books[p]) for p in range(n_parts)] for i, v in rows.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for _, e in b), sum(d for d, _ in b)) for i, b in best.items()}, digest


def test_vector_codes_equal_comparing_every_entry(spark, tmp_path):
    rng = random.Random(5)
    # Few different values, so that parts share prefixes and distances tie.
    rows = [(i, [rng.choice([-0.5, -0.01, 0.0, 0.25, 0.3, rng.random()]) for _ in range(8)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]
    odd = [(2000, None), (2001, [0.1] * 7 + [None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, []), (2005, [0.1] * 6)]
    df = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, label int, code string")
    vectors = vector_codes.usable_vectors(df.repartition(3), parts=4)
    books = vector_codes.fit_codebooks(vectors, parts=4, entries=20, rounds=2)
    want, digest = plain_codes(rows, 4, 20, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.encode_vectors(vectors, books).collect()} == want
    assert vector_codes.codebook_digest(books) == digest
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0  # no length that 16 equal parts allow
    few = vector_codes.usable_vectors(df.limit(0), parts=4)
    assert vector_codes.encode_vectors(few, vector_codes.fit_codebooks(few, parts=4)).count() == 0


def test_trie_walk_goes_depth_first_without_changing_codes():
    rng = np.random.default_rng(2)
    parts, _, _ = vector_codes.distinct_parts(rng.integers(0, 9, (3000, 4)))
    book = rng.integers(0, 9, (30, 4))
    whole = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    for subtree in (1, 7, 100, 10_000):
        codes, errors = vector_codes.nearest_entries(parts, book, subtree)
        assert (codes == whole.argmin(axis=1)).all() and (errors == whole.min(axis=1)).all()


@pytest.fixture(scope="module")
def sentences():
    """Made-up sentences of two languages, which differ in their syllables."""
    rng = random.Random(1)
    make = lambda syllables, n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))).capitalize() for _ in range(n))
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "er", "ü"]}
    return [(make(s, rng.randint(3, 60)), lang) for lang, s in kinds.items() for _ in range(300)]


def test_language_on_held_out_texts(spark, sentences):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate(sentences)]
    odd = [(900, None, "aa", ""), (901, "", None, ""), (902, "12 .. 3", "bb", ""), (903, "Kato. " * 100_000, None, ""), (904, "γλώσσα άλλη εντελώς", None, "")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = {r["doc_id"]: r for r in language.label_languages(df, df.filter("doc_id % 4 != 2")).collect()}
    held = [i for i, *_ in rows if i % 4 == 2]
    assert np.mean([got[i]["lang_pred"] == rows[i][2] for i in held]) > 0.98
    assert np.mean([got[i]["rejected"] for i in held]) < 0.1
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert got[904]["rejected"]
    assert {r["lang_pred"] for r in language.label_languages(df, df.limit(0)).collect()} == {"und"}
    assert language.label_languages(df.limit(0), df).count() == 0


def test_language_reads_long_texts_whole(sentences):
    model = language.train(*map(list, zip(*sentences)))
    text = "katomi " * 30_000 + "scheinung " * 90_000
    assert len(text) > language.PIECE_CHARS and language.predict([text], model)[0] == ["bb"]


def test_language_model_runs_where_the_package_is_missing(spark, sentences, tmp_path):
    from pyspark import cloudpickle

    model = language.train(*map(list, zip(*sentences[::10])))
    work = cloudpickle.dumps(language.predict)
    (tmp_path / "work").write_bytes(pickle.dumps((work, pickle.dumps(model))))
    code = "import pickle, sys; f, m = pickle.load(open('work', 'rb')); print(pickle.loads(f)(['kato miru'], pickle.loads(m))[0], 'candlewick' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": ""}, capture_output=True, text=True).stdout.split() == ["['aa']", "False"]
