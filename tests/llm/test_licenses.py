"""License notices against a plain search of every block."""

import math
import os
import random
import re

from caixa.llm.licenses import NOTICES, PHRASES, SHORT, document_licenses_job, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, share):
    words, found = words_of(text), set()
    for label, phrase in PHRASES:
        p = phrase.split()
        found |= {(label, True, i, i + len(p) - 1, 1.0) for i in range(len(words)) if words[i:i + len(p)] == p}
    for label, notice in NOTICES:
        n = words_of(notice)
        reach = 1
        while reach < len(n):
            reach *= 2
        need = len(set(n)) if len(n) < SHORT else math.ceil(share * len(set(n)))
        for start in range(0, len(words), reach):
            block = words[start:start + 2 * reach]
            common = len(set(n) & set(block))
            if common >= need:
                found.add((label, False, start, start + len(block) - 1, common / len(set(n))))
    return len(words), sorted(found)


def test_equals_all_blocks(spark):
    """Texts made up of parts of notices, with gaps, changed words and other text."""
    rng = random.Random(11)
    parts = [x for _, x in PHRASES + NOTICES]
    texts = [None, "", " ", "CC-BY", "cc", "All rights. Reserved", "ALL RIGHTS RESERVED é reserved", "cc by cc by " * 4000]
    for _ in range(600):
        text = []
        for _ in range(rng.randrange(6)):
            words = rng.choice(parts).split()
            text += [w for w in words if rng.random() < rng.choice([1, 0.9, 0.8])]
            text += rng.choices(["of", "the", "software", "água", "x1"], k=rng.randrange(12))
        texts.append(" ".join(text))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[9], "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(4)
    got = license_notices(docs).collect()
    assert len(got) == len(rows)
    some = 0
    for r in got:
        want = brute(texts[9 if r["doc_id"] is None else r["doc_id"]], 0.8)
        assert (r["n_words"], sorted(tuple(x) for x in r["found"])) == want
        some += any(not x["exact"] for x in r["found"])
    assert some > 100


def test_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = document_licenses_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, found = brute(texts[r["doc_id"]], 0.8)
        base = [x for x in found if x[1]]
        assert (r["n_words"], r["n_base"]) == (n, len(base))
        assert r["first_word"] == min((x[2] for x in base), default=None)
        assert r["last_word"] == max((x[2] for x in base), default=None)
        assert r["base_labels"] == ",".join(sorted({x[0] for x in base}))
        assert r["labels"] == ",".join(sorted({x[0] for x in found}))
        assert r["score"] == max((x[4] for x in found), default=0)
    assert {"apache", "mit", "gpl", "cc-by-nc", "reserved"} <= {x for r in rows for x in r["labels"].split(",")}


def test_no_rows(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
