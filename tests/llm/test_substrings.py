"""Repeated windows against a plain count of all windows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from caixa.llm import substrings
from caixa.llm.fm_index import FmIndex
from caixa.llm.substrings import removal_digests, repeated_passages


def brute(rows, window):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[s:s + window]) for _, w in texts for s in range(len(w) - window + 1))
    found = []
    for i, words in texts:
        gone = {s + k for s in range(len(words) - window + 1) if seen[tuple(words[s:s + window])] > 1
                for k in range(window)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        found.append((-1 if i is None else i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(found)


def check(spark, rows, window=35):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, passages string")
    got = removal_digests(repeated_passages(docs, window)).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == brute(rows, window)


def test_matching_statistics():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 400)
    text[-1] = 0
    index = FmIndex(text, 16)
    phrases = ["".join(map(str, text))]
    query = np.append(rng.integers(0, 5, 200).clip(0, 3), 0)
    length = index.matching_statistics(query, np.arange(12, 200), 12, 2)
    for end, found in zip(range(12, 200), length):
        want = 0
        for n in range(1, 13):
            phrase = "".join(map(str, query[end - n:end]))
            times = sum(phrases[0].startswith(phrase, i) for i in range(400))
            if "0" in phrase or times < 2:
                break
            want = n
        assert found == want


@pytest.mark.parametrize("shard", [5, 12_000])
def test_made_up_documents(spark, shard, monkeypatch):
    """Passages of many lengths in changing surroundings, copies, cycles and odd rows."""
    monkeypatch.setattr(substrings, "SHARD", shard)
    rng = random.Random(4)
    passages = [[f"p{k}_{i}" for i in range(n)] for k, n in enumerate([34, 35, 36, 50, 90, 300])]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(0, 60))]
            p = rng.choice(passages)
            cut = rng.randrange(0, 8)
            words += p[cut:] if rng.random() < 0.5 else p
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, None), (201, ""), (202, "a b " * 60), (203, "one " * 34), (204, "one " * 35), (205, "two " * 36),
             (206, rows[0][1]), (206, rows[0][1]), (None, rows[1][1]), (207, " ".join(f"u{i}" for i in range(500)))]
    check(spark, rows)


def test_given_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    check(spark, [(r["doc_id"], r["text"]) for r in docs.collect()])


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
