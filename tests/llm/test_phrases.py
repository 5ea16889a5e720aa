"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from caixa.llm import phrases
from caixa.llm.phrases import Trie, collocations


def brute(rows, least, top):
    f, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        same = {q for p, a in found.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                if j - i < len(p) and found.get(q := p[i:j]) == a}
        ranked = []
        for p, a in found.items():
            if p not in same:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts():
    """Invented word salad with set phrases, odd blanks and other scripts."""
    rng = random.Random(7)
    vocabulary = ["alfa", "Beta", "gama", "délta", "Épsilon", "zeta", "eta x", "1", "中文", "of", "the"]
    rows = []
    for i in range(400):
        words = []
        for _ in range(rng.randrange(40)):
            words.append(rng.choice(["of the bank", "alfa Beta gama délta zeta", *vocabulary]))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ", "]) for w in words)
        rows.append((text, rng.choice(["pt", "pt", "en", None])))
    return rows + [(None, "pt"), ("", "xx"), ("of the " * 3000, "en"), rows[0], rows[0]]


@pytest.mark.parametrize("most", [1_000_000, 30])
def test_equals_counting(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "MOST_PHRASES", most)
    rows = texts()
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, word string, n int")
    got = [tuple(r) for r in collocations(docs.repartition(5), least=20, top=40).collect()]
    assert sorted(got) == brute(rows, 20, 40) and len(got) > 50


def test_no_candidates(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("a b", "en")], "text string, lang string")).count() == 0


def test_each_phrase_is_spelled_once(spark):
    """Every task has all phrases, but one text's task hands each of them on."""
    docs = spark.range(0, 400, 1, 8).selectExpr("'en' as lang", "concat('of the central bank x', id) as text")
    table, keys = None, None
    for k in range(1, 5):
        found = phrases._frequent(docs, k, table, 100)
        keys = found if keys is None else keys.union(found)
        table = phrases._bit_table(found) | (0 if table is None else table)
    rows = phrases._spelled(docs, 4, table, keys).where("key is not null").join(keys, "key", "left_semi")
    assert keys.count() == rows.select("key").distinct().count() == 10
    assert rows.count() < 20


def test_trie_counts():
    rng = np.random.default_rng(3)
    text = rng.integers(1, 60, 20000).astype(np.uint64)
    piece = np.cumsum(rng.random(20000) < 0.1)
    table = {tuple(text[i:i + k].tolist()) for i, k in zip(rng.integers(0, 19990, 3000), rng.integers(1, 6, 3000))}
    table = sorted(table)
    trie = Trie(np.concatenate([np.array(p, np.uint64) for p in table]), np.array([len(p) for p in table]), np.arange(len(table)))
    total = trie.count(text, piece, 5)
    got = {table[trie.ids[s]]: int(total[s]) for s in np.flatnonzero(trie.ends)}
    want = Counter(tuple(text[i:i + k].tolist()) for k in range(1, 6) for i in range(len(text) - k + 1)
                   if piece[i] == piece[i + k - 1])
    assert got == {p: want[p] for p in table}


def test_large_numbers(spark):
    """Scores stay exact where products pass 64 bits."""
    a, left, right, n = 10 ** 12 + 7, 10 ** 13 + 9, 10 ** 12 + 11, 10 ** 15 + 3
    counts = spark.createDataFrame([([1, 2], a), ([1], left), ([2], right)], "words array<long>, a long")
    names = spark.createDataFrame([(1, "en", "of"), (2, "en", "the")], "key long, lang string, word string")
    row = phrases._scored(counts, names, spark.createDataFrame([("en", n)], "lang string, n_words long")).first()
    assert tuple(row) == ("en", "of the", a, left, right, n, 1000 * a * n // (left * right))
