"""The Jaccard join against all pairs."""

import os
import random

import pytest

from caixa.llm.jaccard import near_documents, one_of_each
from caixa.llm.substrings import without_passages


def shingles(text):
    words = [bytes(b + 32 if 65 <= b <= 90 else b for b in w) for w in (text or "").encode().split()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    label = {i: i for i, _ in sets}
    lists = {}
    for n, (_, s) in enumerate(sets):
        for x in s:
            lists.setdefault(x, []).append(n)
    links = set()
    for n, (i, s) in enumerate(sets):
        for m in {m for x in s for m in lists[x] if m < n}:
            both = len(s & sets[m][1])
            if 100 * both >= 80 * (len(s) + len(sets[m][1]) - both):
                links.add((i, sets[m][0]))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return label


def check(spark, rows, **more):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got, want = near_documents(docs, **more).collect(), brute(rows)
    assert len(got) == len(rows)
    assert sorted((r["doc_id"] or -1, r["n_shingles"]) for r in got) == \
        sorted((i or -1, len(shingles(t))) for i, t in rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want


@pytest.mark.parametrize("block", [7, 4000])
def test_made_up_documents(spark, block):
    """Copies with a varying number of changed words, a passage in half of all texts, and odd rows."""
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = []
    for group in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(6, 160))]
        for _ in range(rng.choice([1, 2, 5, 30])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 30)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
            rows.append((rng.randrange(10 ** 9), " ".join(words) + (" " + passage if group % 2 else "")))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "Two Words"), (5, "two  words"), (6, "two words more"),
             (7, rows[0][1]), (8, rows[0][1].upper()), (8, rows[0][1].upper()), (None, rows[0][1])]
    check(spark, rows, block=block)


def test_given_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    check(spark, [(r["doc_id"], r["text"]) for r in docs.collect()])


def test_no_rows(spark):
    assert near_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_group_keeps_its_text(spark):
    """Repeated rows and copies without an id leave one whole text, also once shared passages are cut."""
    # Made-up texts of 60 words that share none.
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcde")
    rows = [(1, a, "x"), (1, a, "x"), (None, b, "x"), (None, b, "y"), (None, b + " more", "x"),
            (7, c, "x"), (None, c, "x"), (5, c + " more", "x"), (5, c + " more", "y"), (9, d, "x"), (9, e, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    single = one_of_each(docs).checkpoint()
    got = [(r["doc_id"], r["text"]) for r in single.collect()]
    assert len(got) == 5 and {(1, a), (5, c + " more"), (9, d), (9, e)} < set(got)
    assert {t for i, t in got if i is None} < {b, b + " more"}
    assert single.columns == docs.columns
    assert sorted(r["text"] for r in without_passages(single).collect()) == sorted(t for _, t in got)
