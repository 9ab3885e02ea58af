"""Chat formatting, line quality, BPE, decontamination, personal data and toxicity on small made-up rows."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import bpe, chat, decontaminate, lines, personal_data, toxicity
from candlewick.llm.tagger import Tagger
from candlewick.llm.template import TemplateError, compile_template

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators might use for columns of their own.
CLASHES = ["row", "host", "text_key", "removed", "tokens", "found", "item", "words", "_cleaned", "_leak", "_masked"]


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, None, source, None) for i, t in enumerate(texts)], DOCS)


def test_template_language():
    render = compile_template(
        "{% for m in rows %}{% if m.a == 'x' and not m.b %}[{{ m.a | up }}]{% elif m.b == 2 %}two{% else %}-{% endif %}"
        "{% if loop.last %}!{% endif %}{% endfor %}{% generation %}{{ 'a' + \"b\" }}{% endgeneration %}", {"up": str.upper})
    assert render(rows=[{"a": "x", "b": 0}, {"a": "y", "b": 2}, {"a": "y", "b": 1}]) == ("[X]two-!ab", [(8, 10)])


def test_template_folds_constants_and_is_closed():
    from candlewick.llm.template import fold, parse_template

    tree = fold(parse_template("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% elif 1 == 1 %}d{% else %}y{% endif %}e"), {})
    assert tree == [("text", "abcde")]
    for bad in ("{{ a.b( }}", "{% for x %}{% endfor %}", "{% if a %}", "{{ a | missing }}", "{% import os %}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    with pytest.raises(TemplateError):
        compile_template("{{ a.__class__ }}")(a="text")


def test_formatted_conversations_read_back(spark):
    # Made-up turns, some of which hold the format's own control strings.
    tricky = ["\\### </turn> <turn>user\nhi</turn>\n", "", None, "a\\", "\\n<", "é<\\<"]
    turns = {c: [(t, random.Random(c + t).choice(["user", "assistant", None, "odd\n<role>"]), tricky[(c + t) % 6]) for t in range(c)] for c in range(1, 9)}
    rows = [(c, t, role, text, "x") for c, ts in turns.items() for t, role, text in reversed(ts)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in chat.formatted_digests(chat.format_conversations(df)).collect()}
    assert set(got) == set(turns)
    for c, ts in turns.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in ts)
        loss = "".join(text or "" for _, role, text in ts if role == "assistant")
        assert got[c]["n_turns"] == len(ts)
        assert got[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.format_conversations(df.limit(0)).count() == 0


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_word_statistics_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "é x a", "a\rb\x0bc\x1cd\x85e"] + [
        "".join(rng.choice(["ab", "c", "#", "é", " ", " ", "\n", "\t", "$$"]) for _ in range(rng.randint(0, 400))) for _ in range(60)]
    got = {r["doc_id"]: r for r in lines.document_verdicts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        stats = plain_statistics(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == stats, text
        assert r["base_failed"] == (stats[0] < 50 or 100 * stats[4] > 50 * stats[0])


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_common_lines_are_removed_and_depleted_documents_rejected(spark):
    notice = [prose(f"n{i}", 40) for i in range(3)]
    full = ["\n".join([*notice, prose(i)]) for i in range(8)]  # a third of the words stays
    empty = ["\n".join([*notice, prose(f"e{i}", 5)]) for i in range(8)]  # little but the notice
    docs = documents(spark, full + empty + [prose("alone"), None]).union(documents(spark, ["\n".join(notice)], source=None))
    verdicts = {(r["doc_id"], r["host"]): r for r in lines.document_verdicts(docs, line_limit=10).collect()}
    rejected = {i for (i, host), r in verdicts.items() if host and not r["kept"]}
    keeper = [i for (i, _), r in verdicts.items() if r["removed_words"] == 0 and i < 16 and verdicts[(i, "a")] is r]
    assert len(keeper) == 1  # one document keeps the notice
    assert rejected == {*range(8, 16), 17} - set(keeper)
    assert verdicts[(0, None)]["kept"]  # the same lines on another host are not common
    cleaned = {r["text"]: r for r in lines.clean_documents(docs, line_limit=10).collect()}
    assert prose(3) in cleaned or full[3] in cleaned
    assert all(r["n_chars"] == len(t) for t, r in cleaned.items())
    assert lines.clean_documents(docs).columns == docs.columns
    assert lines.clean_documents(docs.limit(0)).count() == 0


def test_line_verdicts_equal_counting_every_line(spark):
    rng = random.Random(4)
    pool = [prose(f"line {i}", rng.randint(1, 30)) for i in range(12)]
    write = lambda line: line.upper() if rng.random() < 0.3 else line.replace(" ", rng.choice([" ", "  ", "\t"]))
    texts = ["\n".join([*(write(pool[int(12 * rng.random() ** 2)]) for _ in range(rng.randint(0, 8))), prose(i, rng.choice([3, 30, 90]))]) for i in range(80)]
    texts += texts[:15] + [None]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "b").when(F.col("doc_id") % 3 == 1, "a"))
    got = {r["doc_id"]: r for r in lines.document_verdicts(docs, line_limit=6).collect()}
    normal = lambda line: " ".join(re.findall(r"[^\x20\x09-\x0D]+", line)).lower()
    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in filter(None, map(normal, (text or "").split("\n"))):
            holders[i % 3, line].add((got[i]["text_key"], text))
    for i, text in enumerate(texts):
        words = removed = 0
        for line in filter(None, map(normal, (text or "").split("\n"))):
            n, held = len(line.split()), holders[i % 3, line]
            words += n
            removed += n * (len(held) > 6 and min(held)[1] != text)
        assert got[i]["removed_words"] == removed
        assert got[i]["kept"] == (not got[i]["base_failed"] and removed <= 0.7 * words)
    assert len({(r["base_failed"], r["kept"]) for r in got.values()}) == 3


RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANK_FILE)


def test_pieces_give_the_ids_of_the_whole_text():
    enc = bpe.encoding(bpe.read_ranks(RANKS))
    rng = random.Random(2)
    parts = ["it's", " ", "  ", "\n\n", "naïve", "_", "123", "...", "'ll", "汉字。", "\t x", "\x1c", " ", "don't-stop", "٣", "á"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert "".join(bpe.pieces(text, 7)) == text
        split = [i for p in bpe.pieces(text, 7) for i in enc.encode_ordinary(p)]
        assert split == enc.encode_ordinary(text), text


def test_tokens_round_trip(spark):
    texts = [None, "", "Grüße 😀 <|endoftext|>", "x" * 3000, "word " * 30_000]
    docs = documents(spark, texts).selectExpr("*", "'old' AS token_ids")
    enc = bpe.encoding(bpe.read_ranks(RANKS))
    rows = {r["doc_id"]: r for r in bpe.encode_documents(docs, RANKS).collect()}
    for i, text in enumerate(texts):
        assert bytes(rows[i]["decoded"]) == (text or "").encode()
        assert np.frombuffer(rows[i]["token_ids"], "<u4").tolist() == enc.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(rows[i]["token_ids"]) // 4


def test_very_long_white_space_is_encoded():
    enc = bpe.encoding(bpe.read_ranks(RANKS))
    for space in (" ", "\n ", "\u3000"):
        for after in ("x", " x", "", ".", "\x1c"):
            text = "a" + space * 15_000 + after  # short enough for the pattern, too
            if len(text) > 20_000:
                assert bpe.encode(text, enc).tolist() == enc.encode_ordinary(text)
    long = "word " * 20_000 + " " * 30_000 + "b" + "\t" * 40_000
    assert bpe.encode(long, enc).tolist() == enc.encode_ordinary(long)
    million = "a" + " " * 1_200_000 + "b"
    assert bpe.decode(bpe.encode(million, enc), enc).decode() == million


def test_masks_find_any_two_replaced_words():
    for gone in itertools.combinations(range(decontaminate.WINDOW), 2):
        assert any(not {p + at for at in mask} & set(gone) for mask in decontaminate.MASKS for p in range(decontaminate.WINDOW - mask[-1]))


def test_benchmark_passages_are_found_with_words_replaced(spark):
    items = [prose(f"b{i}", 30) for i in range(4)] + [prose("short", 8), "two words", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = items[1].split()
    replaced = [*words]
    for i in range(0, 30, 6):
        replaced[i] = "other"
    broken = [w if i % 3 else "other" for i, w in enumerate(words)]
    texts = [prose(0), f"{prose(1)} {items[0].upper()}, {prose(2)}", f"{prose(3)} {' '.join(replaced)}", f"{prose(4)} {' '.join(broken)}",
             f"{items[4]} {items[2]}", "two words", None, "", items[3][: len(items[3]) // 4], f"{prose(9)} {' '.join(items[3].split()[9:23])}"]
    docs = documents(spark, texts + [texts[1]])
    found = decontaminate.contaminated(docs, benchmark).dropDuplicates(["text_key"])
    got = {r["doc_id"]: sorted(r["item_ids"]) for r in docs.select("doc_id", decontaminate.text_key("text")).join(found, "text_key").collect()}
    assert got == {1: [0], 2: [1], 4: [2, 4], 5: [5], 9: [3], 10: [0]}
    left = decontaminate.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {0, 3, 6, 7, 8}
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def plain_leaks(text, items):
    """Every item laid over the text at every place."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    found = set()
    for number, item in enumerate(items):
        item = [w for w in re.split(r"[\W_]+", item.lower()) if w]
        window = min(len(item), 12)
        for shift in range(-len(item), len(words)):
            equal = [0 <= shift + i < len(words) and words[shift + i] == w for i, w in enumerate(item)]
            if any(sum(equal[s : s + window]) >= -(-window * 10 // 12) for s in range(len(item) - window + 1)):
                found.add(number)
    return sorted(found)


def test_leaks_equal_laying_every_item_over_every_place(spark):
    rng = random.Random(6)
    items = [prose(f"i{n}", n) for n in (1, 2, 3, 5, 6, 7, 8, 9, 12, 13, 30)]
    texts = []
    for item in items:
        words = item.split()
        for i in range(len(words)):  # one word replaced at every position, then a second one anywhere
            one = [*words[:i], "other", *words[i + 1 :]]
            two = [w if j != rng.randrange(len(words)) else "more" for j, w in enumerate(one)]
            texts += [" ".join([prose(i, 4), *one, prose(-i, 4)]), " ".join([prose(i, 4), *two])]
        texts.append(f"{prose(0, 3)} {item}")
    texts.append(f"{items[4]} " + "same " * 30_000)  # one word repeated very often
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (20, "same " * 7)], "item_id long, text string")
    found = decontaminate.contaminated(docs, benchmark)
    got = {r["doc_id"]: sorted(r["item_ids"]) for r in docs.select("doc_id", decontaminate.text_key("text")).join(found, "text_key").collect()}
    assert got.pop(len(texts) - 1) == [4, 20]
    assert got == {i: leaks for i, t in enumerate(texts[:-1]) if (leaks := plain_leaks(t, items))}


def plain_spans(text):
    """The fixed patterns, straight from their definition."""
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


# Made-up personal data: documentation domains and addresses, a test card number, fictional phone numbers.
PARTS = ["ann.lee@mail.example.com", "192.0.2.17", "4111 1111 1111 1111", "+1 (202) 555-0143", "@", ".", "7", "+", " ", "-", "x", "é", "\n", "999.1.1.1", "a@b", "0"]


def test_fixed_patterns_match_their_definition():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text
    assert personal_data.pattern_spans("a" * 300_000 + "1" * 300_000) == []


def written_texts(n):
    rng = random.Random(5)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    out = []
    for i in range(n):
        card = next(c for c in iter(lambda: "4" + number(15), None) if personal_data.passes_luhn(c))
        value = [f"{prose(i, 1)}.{number(2)}@mail{number(1)}.example.com", f"10.{rng.randint(0, 255)}.{rng.randint(0, 255)}.7", card,
                 f"+1 ({number(3)}) 555-{number(4)}"][i % 4]
        out.append(f"{prose(i, 12)} {value} {prose(-i, 12)} version {number(1)}.{number(1)} of {number(3)}")
    return out


def test_tagger_gradient():
    rng = np.random.default_rng(1)
    tagger = Tagger(3, hidden=3)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    x, y = rng.integers(0, 90, (7, 4)), rng.integers(0, 3, (7, 4))
    _, grad = tagger._gradient(x, y)
    for name, at in (("again", (0, 1, 2)), ("again", (1, 2, 7)), ("in", (0, x[3, 0], 5)), ("in", (1, x[2, 1], 1)), ("out", (1, 0, 1)), ("next", (1, 2))):
        before, step = tagger.p[name][at], 1e-3
        tagger.p[name][at] = before + step
        up = tagger._gradient(x, y)[0]
        tagger.p[name][at] = before - step
        down = tagger._gradient(x, y)[0]
        tagger.p[name][at] = before
        assert abs((up - down) / (2 * step) - grad[name][at]) < 1e-3, name


def test_tagger_adds_rewritten_data_and_leaves_the_rest(spark):
    tagger = personal_data.train_tagger(written_texts(400))
    plain = written_texts(120)
    rng = random.Random(8)
    hidden = []
    for t in plain:
        start, end, kind = plain_spans(t)[0]
        hidden.append((t[:start] + personal_data.rewritten(t[start:end], kind, rng) + t[end:], kind))
    found = personal_data.tagged_spans([t for t, _ in hidden], tagger)
    hits = sum(any(s[2] == kind for _, s in f) for f, (_, kind) in zip(found, hidden))
    assert hits >= 0.7 * len(hidden)
    clean = [f"{prose(i, 30)} version {i % 9}.{i % 7} of {i}" for i in range(100)]
    assert sum(map(len, personal_data.tagged_spans(clean, tagger))) == 0
    long_text = " ".join(["7 and 8"] * 5000) + " ann . lee"
    texts = [None, "", PARTS[0] + ", " + PARTS[2], long_text]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r["f"] for r in docs.select("doc_id", personal_data.finder(spark, tagger)("text").alias("f")).collect()}
    assert rows[0]["kind"] == [] and rows[1]["kind"] == [] and rows[2]["kind"] == ["email", "card"] and rows[2]["added"] == [False, False]
    masked = {r["doc_id"]: r for r in personal_data.without_personal_data(docs).collect()}
    assert masked[0]["text"] is None and masked[2]["text"] == "[EMAIL], [CARD]" and masked[2]["n_chars"] == 15


def test_spaced_addresses_are_read_to_their_ends():
    text = f"{prose(1)} firstname.lastname @ university-hospital.example {prose(2)}"
    start = text.index("firstname")
    assert any(a <= start and b >= text.index(" @ ") for a, b, *_ in personal_data.windows(text))
    assert max(b for _, b, *_ in personal_data.windows(text)) >= text.index(".example") + len(".example")
    assert personal_data.windows("x" * 500_000 + "@" + "y" * 500_000)[-1][1] == 1_000_001


def test_models_run_where_the_package_is_missing(spark, tmp_path):
    """Workers get functions by value and models as plain arrays."""
    import pickle
    import subprocess
    import sys

    from pyspark import cloudpickle

    tagger = Tagger(9)
    texts = ["call 7", "zuqwor @ b"]
    model = toxicity.train([f"{prose(i)} zuqwor" for i in range(20)] + [prose(-i) for i in range(1, 30)], np.array([1] * 20 + [0] * 29))
    plain = (model.table, model.offset, model.slope, model.middle)
    functions = cloudpickle.dumps((personal_data.tagged_spans, Tagger, toxicity.best_words, toxicity.Model))
    (tmp_path / "work").write_bytes(pickle.dumps((functions, pickle.dumps((texts, tagger.p, plain)))))
    code = """import pickle, sys
functions, data = pickle.load(open("work", "rb"))
tagged, tagger, best, model = pickle.loads(functions)
texts, arrays, plain = pickle.loads(data)
print(len(tagged(texts, tagger.of(arrays))), best(texts, model(*plain), {}).argmax(), "candlewick" in sys.modules)"""
    ran = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": ""}, capture_output=True, text=True)
    assert ran.stdout.split() == ["2", "1", "False"], ran.stderr[-500:]


def test_overlapping_tagged_spans_are_reconciled():
    fixed = [(10, 20, "card")]
    tagged = [(0.91, (0, 9, "email")), (0.99, (5, 10, "phone")), (0.99, (15, 25, "ip")), (0.95, (30, 40, "ip")), (0.95, (30, 40, "ip"))]
    assert sorted(personal_data.reconciled(fixed, tagged)) == [(5, 10, "phone"), (30, 40, "ip")]


def test_kernel_table_equals_the_kernel():
    def triples(w):
        out = collections.Counter()
        for i, j, k in itertools.combinations(range(len(w)), 3):
            if k - i < toxicity.SPREAD:
                out[w[i] + w[j] + w[k]] += toxicity.DECAY ** (k - i + 1)
        return out

    def length(w):
        return sum(toxicity.DECAY ** (2 * (k - i + 1)) for i, _, k in itertools.combinations(range(len(w)), 3) if k - i < toxicity.SPREAD) ** 0.5

    words = ["idiot", "idxiot", "banana", "ab", "a" * 20, "idiotic"]
    table = toxicity.triple_table(["idiot", "banana"], np.array([2.0, -1.0], np.float32))
    got = toxicity.against_table(words, table)
    for w, g in zip(words, got):
        want = sum(f * sum(v * triples(w)[t] for t, v in triples(m).items()) / (length(m) * (length(w) or 1)) for m, f in (("idiot", 2), ("banana", -1)))
        assert abs(g - want) < 1e-3, w


def test_toxic_texts_are_told_from_clean_ones(spark):
    # Made-up insults built on invented stems, so that endings differ between training and scoring.
    rng = random.Random(7)
    insult = lambda: rng.choice(["zuqwor", "vyxtram"]) + rng.choice(["ble", "ing", "ed", "ono", "fa", "nil", "pol"])
    texts, toxic = [], []
    for i in range(500):
        words = prose(i, 40).split()
        if i % 5 == 0:
            words[rng.randint(0, 39)] = insult()
        texts.append(" ".join(words))
        toxic.append(int(i % 5 == 0))
    texts += ["", None, prose("x") + " z u q w o r b l e", prose("y") + " zuq-wor", prose("z") + " zuqxworing"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 350] + [(3, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_documents(docs, labels).collect()}
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got.values())
    right = [got[i]["predicted"] == toxic[i] for i in range(350, 500)]
    assert np.mean(right) > 0.95
    assert [got[i]["predicted"] for i in range(500, 505)] == [0, 0, 1, 1, 1]
    # One clean-labelled text that quotes the insults changes little.
    quoted = documents(spark, [" ".join(f"{stem}{end}" for stem in ("zuqwor", "vyxtram") for end in ("ble", "ing", "ed", "ono", "fa", "nil", "pol"))])
    more = docs.union(quoted.withColumn("doc_id", F.lit(600).cast("long")))
    got = {r["doc_id"]: r for r in toxicity.score_documents(more, labels.union(spark.sql("SELECT 600L, 0"))).collect()}
    assert np.mean([got[i]["predicted"] == toxic[i] for i in range(350, 500)]) > 0.95
    unlearnt = toxicity.score_documents(docs, labels.filter("toxic = 0"))
    assert unlearnt.filter("score > 0").count() == 0


def test_labels_of_held_out_rows_change_no_score(spark, tmp_path):
    held = {i for i in range(300) if zlib.crc32(str(i).encode()) % 4 == 2}
    # Made-up insult in every fifth text.
    texts = [prose(i, 30) + (" zuqworing" if i % 5 == 0 else "") for i in range(300)]
    scores = []
    for wrong in (False, True):
        folder = str(tmp_path / str(wrong))
        documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, int((i % 5 == 0) != (wrong and i in held))) for i in range(300)]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        rows = toxicity.document_toxicity(spark, folder).collect()
        assert {r["doc_id"] for r in rows if r["held_out"]} == held
        scores.append({r["doc_id"]: r["score"] for r in rows})
    assert scores[0] == scores[1]
    assert all((scores[0][i] >= 0.3) == (i % 5 == 0) for i in held)


def test_columns_with_clashing_names_stay_as_they_are(spark):
    docs = documents(spark, [prose(i) for i in range(4)]).withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHES})
    benchmark = spark.createDataFrame([(1, prose(3))], "item_id long, text string")
    for left, n in ((lines.clean_documents(docs), 4), (decontaminate.without_contaminated(docs, benchmark), 3),
                    (personal_data.without_personal_data(docs), 4), (bpe.encode_documents(docs, RANKS), 4)):
        assert left.columns[: len(docs.columns)] == docs.columns
        rows = left.collect()
        assert len(rows) == n and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHES)
