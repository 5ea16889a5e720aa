"""Quality rules against a plain Python version, and on labelled documents."""

import os
import random
from collections import Counter

import pytest

from caixa.llm.quality import document_quality_job, quality_report

SCHEMA = "doc_id long, text string, lang string, kept string"


def plain(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_the_plain_version(spark):
    # Made-up texts, with odd rows among them.
    texts = [None, "", " \n\t ", "a b c d e f a b c d e g", "é ß 漢字 😀\x85x y", "a " * 40,
             "one two\n one two\none two\n\n\nthree", "<b> | # $ % & *", "x" * 50_000,
             "word " * 3 + "w1 w2 w3 w4 w5 " * 2, "a b c d e", "f a b c d e"]
    rows = [(i, t, [None, "en", "xx"][i % 3], "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "a b", None, None)]
    got = quality_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    for r in got:
        want = plain(text_of[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["base_failed"] and r["kept"])


@pytest.mark.parametrize("rare", [1, 2100])
def test_rare_languages_stay(spark, rare):
    """Clean texts in languages of one document stay, and hide no noise in a common language."""
    # Made-up texts: words of a common language, words in Cyrillic letters, and symbol noise.
    rng = random.Random(3)
    common = [f"{a}{b}" for a in ("the", "of", "and", "house", "river") for b in ("", "s", "ing", "ed", "er", "ly", "al")]
    rows = [(i, " ".join(rng.choices(common, k=60)) + ".", "en", "good") for i in range(1500)]
    rows += [(2000 + i, " ".join("".join(rng.choices("абвгдежзиклмнопрст", k=6)) for _ in range(60)), f"l{i}", "good")
             for i in range(rare)]
    rows.append((9999, " ".join(f"|{rng.randrange(10 ** 6)}#%" for _ in range(60)), "en", "noise"))
    got = quality_report(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()
    assert [r["doc_id"] for r in got] == [9999]


def test_no_rows(spark):
    assert quality_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_verdicts_on_labelled_documents(spark):
    """Documents known to be good stay and known noise goes, on rows no limit was chosen by."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = (document_quality_job(spark, folder).join(labels, "doc_id")
            .where("not base_failed and n_words >= 30").groupBy("quality", "kept").count().collect())
    n = {(r["quality"], r["kept"]): r["count"] for r in rows}
    assert n.get((1, False), 0) <= 0.01 * n[1, True]
    assert n.get((0, True), 0) <= 0.1 * n.get((0, False), 0)
