"""Huffman codes are optimal and files give back what was written."""

import heapq

import numpy as np
import pytest
from tokenizers import Tokenizer

from caixa.llm import huffman
from caixa.llm.encoding import tokenizer_file
from caixa.llm.huffman import Coder, code_lengths, read_tokens, write_tokens


def plain_cost(counts):
    """The cost of an unlimited Huffman code."""
    heap, cost = [int(x) for x in counts if x], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@pytest.mark.parametrize("size", [2, 3, 100, 5000])
def test_lengths(size):
    counts = np.random.default_rng(size).integers(100, 1000, size) * (np.arange(size) % 7 != 3)
    lengths = code_lengths(counts).astype(int)
    assert (lengths[counts > 0] > 0).all() and (lengths[counts == 0] == 0).all() and lengths.max() <= 16
    assert (0.5 ** lengths[lengths > 0]).sum() == 1
    assert (lengths * counts).sum() == plain_cost(counts)


def test_limit_and_round_trip():
    counts = np.array([int(1.7 ** i) + 1 for i in range(60)])   # an unlimited code would take 40 bits or more
    lengths = code_lengths(counts)
    assert lengths.max() == 16 and (0.5 ** lengths.astype(int)).sum() <= 1
    coder, rng = Coder(lengths.tobytes()), np.random.default_rng(0)
    ids, first = rng.integers(0, 60, 10_000), np.array([0, 0, 1, 300, 9_999, 10_000])
    data, _, place = coder.encode(ids, first)
    starts = np.concatenate([np.arange(a, b, 100) for a, b in zip(first, first[1:])])
    ends = np.append(starts[1:], len(ids))
    assert (coder.decode(data, place[starts], ends - starts) == ids).all()


def test_files(spark, scratch):
    source = tokenizer_file("word_bpe_49k.json")
    texts = [None, "", "one", "many words " * 2000, "é 漢字", "same", "same"]  # made up for the test
    rows = [(97 * i % 50, texts[i % len(texts)], "x") for i in range(50)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = read_tokens(write_tokens(docs, source, scratch, end_id=1), scratch).orderBy("start").collect()
    library, start = Tokenizer.from_str(source), 0
    for r, (doc, text, _) in zip(got, sorted(rows, key=lambda x: -1 if x[0] is None else x[0]), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc, start, len(want))
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        start += len(want)


def test_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_tokens(write_tokens(docs, tokenizer_file("word_bpe_49k.json"), scratch), scratch).count() == 0


def test_many_ids():
    """More ids than 16 bits can tell apart take longer codes."""
    counts = np.random.default_rng(2).integers(1, 1000, 70_000)
    lengths = code_lengths(counts)
    assert lengths.min() > 0 and lengths.max() <= 17 and (0.5 ** lengths.astype(int)).sum() <= 1
    coder, first = Coder(lengths.tobytes()), np.array([0, 5, 70_000])
    data, _, place = coder.encode(np.arange(70_000), first)
    assert (coder.decode(data, place[first[:-1]], np.diff(first)) == np.arange(70_000)).all()


def test_files_roll(spark, scratch, monkeypatch):
    """Small files hold the same documents in the same order."""
    monkeypatch.setattr(huffman, "FILE_BYTES", 60)
    rows = [(i, f"text {i} " * 20) for i in range(100)] + [(7, "again")]  # made up for the test
    manifest = write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), scratch)
    assert manifest.count() > 20
    got = [r["doc_id"] for r in read_tokens(manifest, scratch).orderBy("start", "n_tokens").collect()]
    assert got == sorted(i for i, _ in rows)
