"""Phrases against a count of every n-gram.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from logmetrics.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, words string, hash int"  # the last three clash


def plain(rows, least, most):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        found = []
        common = [p for p, a in count.items() if len(p) > 1 and a >= least]
        inner = defaultdict(int)
        for p in common:
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inner[part] = max(inner[part], count[p])
        for p in common:
            a = count[p]
            cuts = [(2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * inner[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "é", "Éa", "x y", "zz", "a", "b", "new", "york", "\U0001f600", "￮", "q-1"]
    weights = [9, 3, 8, 4, 2, 1, 5, 6, 6, 2, 2, 2, 2, 1]

    def text():
        words = rng.choices(vocabulary, weights, k=rng.randrange(60))
        return "".join(("New york City" if rng.random() < 0.1 else w) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for w in words)

    rows = [(text(), rng.choice(["en", "en", "fr", "", None])) for _ in range(400)]
    rows += [(None, "en"), ("", "de"), (" ,;\n", "de"), ("same words here now " * 3000, "long"), ("y" * 70_000, "en")] + [rows[0]] * 50
    docs = spark.createDataFrame([(1, t, lang, 1, "x", 1) for t, lang in rows], SCHEMA).repartition(6)
    for least, most in ((30, 2000), (3, 25)):
        got = sorted(tuple(r) for r in phrases.mine_phrases(docs, least, most).collect())
        assert got == plain(rows, least, most)
        assert got


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.mine_phrases(none).count() == 0
