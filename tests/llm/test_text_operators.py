"""Exact text operators against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logmetrics.llm import decontamination, lines, packing, passages, shingles

SCHEMA = "doc_id long, text string, items string, removed int"  # two columns clash with names the operators use


def words(text, fold=False):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "") if fold else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def corpus() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = [a + b for a in "abcdefgh" for b in ("la", "Mo", "é", "x,", "9")]
    new = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, docs = new(70), []
    for size in (3, 6, 12, 40, 90, 150, 600):
        base = new(size)
        docs.append(base)
        for edits in (0, 1, 2, max(1, size // 30), size // 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary) + "z"
            docs.append(copy)
        docs.append(new(size // 2) + passage + new(size // 3))
    base = new(120)
    for _ in range(60):  # more near copies than are compared pair by pair
        docs.append([w + "q" if rng.random() < 0.02 else w for w in base])
    rng.shuffle(docs)
    text = {i * 3 - 5: "".join(w + ("\n" if rng.random() < 0.1 else "  " if rng.random() < 0.1 else " ") for w in d) for i, d in enumerate(docs)}
    odd = [None, "", " \n\t", "A", "a", "a" * 70_000, "  　x", "one\x00two", " ".join(passage[:50]), " ".join(passage[:49]), "x " * 3000]
    return text | {1000 + i: t for i, t in enumerate(odd)}


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(5)


def test_passages_of_earlier_documents_go(docs, texts):
    got = {r[0]: tuple(r)[1:] for r in passages.remove_known_passages(docs).collect()}
    seen = set()
    for i in sorted(texts):
        own = words(texts[i])
        gone, new = [False] * len(own), set()
        for a in range(len(own) - 49):
            new.add(key := tuple(own[a : a + 50]))
            if key in seen:
                gone[a : a + 50] = [True] * 50
        seen |= new
        assert got[i] == (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    assert len(got) == len(texts)


def test_similar_documents(docs, texts):
    got = {r[0]: (r[1], r[2]) for r in shingles.similar_documents(docs).collect()}
    sets = {}
    for i, t in texts.items():
        own = words(t, fold=True)
        sets[i] = {tuple(own[a : a + 5]) for a in range(max(1, len(own) - 4))} if own else set()
    first = {i: i for i in texts}
    while True:  # spread the smallest id over links until nothing changes
        new = {i: min(first[j] for j in texts if i == j or (sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))) for i in texts}
        if new == first:
            break
        first = new
    assert got == {i: (len(sets[i]), first[i]) for i in texts}
    assert max(Counter(first.values()).values()) > 12


def test_sketches_leave_only_similar_sets_to_compare(spark):
    rng = np.random.default_rng(4)
    pairs, sets = [], []

    def add(*both):
        pairs.append((len(sets), len(sets) + 1))
        for x in both:
            sets.append((len(sets), len(x), shingles.sketch(x)))

    for size in (200, 1000, 2000, 6000, 50_000):
        one, other = rng.integers(0, 1 << 64, (2, size), np.uint64)
        add(one, other)
        add(one, np.r_[one, other[: size // 4]])  # four fifths of the union
        add(one, np.r_[one[size // 9 :], other[: size // 9]])
    found = shingles._close(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(sets, "set_id long, n long, sketch binary"))
    assert sorted((r["a"], r["b"]) for r in found.collect()) == [p for i, p in enumerate(pairs) if i % 3]


def test_sketches_of_different_length_agree_on_full_bins():
    one = np.arange(1025, dtype=np.uint64) * np.uint64(128)  # alternate between two bins of the longer sketch
    few, more = shingles.sketch(one[:1020]), shingles.sketch(one)
    assert len(few) < len(more) and shingles.sketches_apart(few, more) <= 5


def test_repeated_lines(docs, texts):
    got = {r[0]: (r[1], r[2]) for r in lines.repeated_lines(docs).collect()}
    first, removed = {}, defaultdict(set)
    for i in sorted(texts):
        for n, line in enumerate((texts[i] or "").split("\n")):
            if own := tuple(words(line, fold=True)):
                if own in first:
                    removed[i].add(n)
                first.setdefault(own, (i, n))

    def one_edit(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))

    long = [w for w in first if len(w) >= lines.NEAR_WORDS]
    near = 0
    for a in long:
        if any(first[b] < first[a] and one_edit(a, b) for b in long if abs(len(a) - len(b)) < 2):
            removed[first[a][0]].add(first[a][1])
            near += 1
    assert near
    assert got == {i: ((texts[i] or "").count("\n") + 1 if texts[i] else 0, sorted(removed[i])) for i in texts}


def test_dropping_lines_keeps_other_rows_and_columns(spark):
    rows = [(1, "a b\nc d", "x", 1), (2, "C  D\ne", "y", 2), (3, "a b", "z", 3), (4, None, "n", 4), (5, "", "e", 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = lines.drop_lines(docs.drop("removed"), lines.repeated_lines(docs))
    assert sorted((r[0], r[1], r[2]) for r in out.collect()) == [(1, "a b\nc d", "x"), (2, "e", "y"), (4, None, "n"), (5, "", "e")]


def test_dropping_lines_of_a_long_text(spark):
    """Work grows with the lines, not with their square; a column is called as one that is joined."""
    long = "\n".join(f"line {i // 2}" for i in range(200_000))  # each line stands twice
    docs = spark.createDataFrame([(1, long, 5), (2, "line 7\n\nnew", 6), (3, "line 8", 7), (4, None, 8), (5, "", 9)], "doc_id long, text string, removed int")
    found = {r["doc_id"]: (r["text"], r["removed"]) for r in lines.drop_lines(docs, lines.repeated_lines(docs)).collect()}
    assert found == {1: ("\n".join(f"line {i}" for i in range(100_000)), 5), 2: ("\nnew", 6), 4: (None, 8), 5: ("", 9)}


def test_benchmark_words(spark, texts):
    source = words(texts[max(i for i in texts if i < 1000 and len(words(texts[i])) > 300)])
    items = [("a", " ".join(source[20:50])), ("b", " ".join(source[45:60]).upper()), ("c", "Mo"), ("d", None), ("e", " .,"), (None, " ".join(source[90:101])), ("a", " ".join(source[20:50]))]
    texts = texts | {2000: "-".join(source[30:41]), 2001: "xxmo mo-MO", 2002: " ".join(source[20:29])}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in decontamination.find_benchmark_words(docs, benchmark).collect()}
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    phrases = defaultdict(set)
    for item, t in items:
        own = plain(t)
        for a in range(max(1, len(own) - 9) if own else 0):
            phrases[tuple(own[a : a + 10])].add(item)
    for i, t in texts.items():
        own, hit, found = plain(t), set(), set()
        for size in {len(p) for p in phrases}:
            for a in range(len(own) - size + 1):
                if (p := tuple(own[a : a + size])) in phrases:
                    hit |= set(range(a, a + size))
                    found |= phrases[p]
        spans = [(a, next(b for b in range(a, len(own) + 1) if b not in hit)) for a in sorted(hit) if a - 1 not in hit]
        assert got[i] == (len(own), spans, sorted(x for x in found if x is not None))
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark_words(docs, benchmark).collect()}
    assert cleaned[2001] == "xxmo  " and cleaned[2002] == texts[2002] and cleaned[1000] is None


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = np.r_[rng.integers(1, 5, 400), 0]
    index = decontamination.FMIndex(text, 5)
    phrases = rng.integers(2, 5, (50, 4))
    low, high = index.search(phrases, np.full(50, 4))
    for p, a, b in zip(phrases, low, high):
        assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == [i for i in range(397) if (text[i : i + 4] == p).all()]


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert rows.groupby("doc_id")["length"].sum().to_dict() == sizes
    assert (rows["start"] == rows["piece"] * 512).all()
    for _, f in rows.sort_values("offset").groupby("sequence_id"):
        assert f["offset"].tolist() == (f["length"].cumsum() - f["length"]).tolist() and f["length"].sum() <= 512
    room = []  # first fit, largest first
    for size in sorted(rows["length"], reverse=True):
        k = next((k for k, r in enumerate(room) if r >= size), len(room))
        room[k : k + 1] = [(room[k] if k < len(room) else 512) - size]
    assert rows["sequence_id"].nunique() <= len(room)


def test_tokens_are_those_of_whole_texts(spark):
    """Words are encoded apart from their texts; the ids must not show it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [
        "Don't SHOUT: it's 12,5% (or 3\u00b2)!", "e\u0301te\u0301 \u0301alone \u0130stanbul \u039f\u0394\u039f\u03a3 \ufb01n", "a\u00a0b\u2003c\x85d \x1f \x00",
        "<|startoftext|> x<|endoftext|>y <|", "\U0001f600\U0001f469\u200d\U0001f4bb \u65e5\u672c\u8a9e\u3002", "", None, " \n\t ", "'s 't ' s",
        " ".join(f"word{i}'ll" for i in range(3000)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["piece"]): (r["length"], r["ids_crc32"]) for r in packing.document_pieces(docs, path).collect()}
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        for k in range(0, len(ids), packing.CAPACITY):
            part = ids[k : k + packing.CAPACITY]
            expected[i, k // packing.CAPACITY] = (len(part), zlib.crc32(part.tobytes()))
    assert found == expected


def test_few_lengths_that_fill_no_sequence():
    """2050 + 1028 + 1017 and twice 1030 + 1017 leave a little room, and no better plan exists."""
    lengths, counts = np.array([1017, 1028, 1030, 2050]), np.array([12_000, 6_000, 6_000, 6_000])
    plan = packing.packing_plan(lengths, counts)
    placed = np.zeros(4, int)
    for combination, n in plan:
        assert lengths[list(combination)].sum() <= packing.CAPACITY
        np.add.at(placed, list(combination), n)
    assert placed.tolist() == counts.tolist()
    assert sum(n for _, n in plan) <= 9_050


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert passages.remove_known_passages(none).count() == shingles.similar_documents(none).count() == lines.repeated_lines(none).count() == 0
    assert packing.pack_documents(none, path).count() == decontamination.find_benchmark_words(none, benchmark).count() == 0
    assert {len(r["spans"]) for r in decontamination.find_benchmark_words(docs, benchmark).collect()} == {0}
