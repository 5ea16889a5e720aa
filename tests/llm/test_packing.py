"""Packings are complete and tight, and pieces rebuild the library's ids."""

import zlib
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from caixa.llm.encoding import tokenizer_file
from caixa.llm.packing import Packing, pack_documents


def sequences(counts, room):
    p, found, items = Packing(np.array(counts), room), {}, set()
    for length, first, k, sequence, offset in p.slots:
        for i in range(k):
            items.add((length, first + i))
            found.setdefault(sequence + i, []).append((offset, length))
    assert items == {(n, i) for n, c in enumerate(counts) for i in range(c)}
    assert sorted(found) == list(range(p.sequences))
    for parts in found.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= room and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    return p.sequences


def fewest(items, room):
    best = len(items)
    for order in set(permutations(items)):  # some order makes next fit optimal
        used, free = 0, 0
        for n in order:
            if n > free:
                used, free = used + 1, room
            free -= n
        best = min(best, used)
    return best


@pytest.mark.parametrize("seed", range(40))
def test_small_packings_are_near_the_best(seed):
    rng = np.random.default_rng(seed)
    room = int(rng.integers(5, 14))
    items = rng.integers(1, room + 1, 7)
    counts = np.bincount(items, minlength=room + 1)
    assert sequences(counts, room) <= fewest(items.tolist(), room) + 1


def test_large_packing_is_tight():
    counts = np.bincount((np.random.default_rng(1).pareto(1.2, 50_000) * 150).astype(int).clip(1, 2048), minlength=2049)
    assert sequences(counts, 2048) <= -(-(counts * np.arange(2049)).sum() // 2048) + 1
    assert sequences([0] * 2049, 2048) == 0


def test_documents(spark):
    source = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    # Made-up texts; some are longer than a sequence.
    texts = [None, "", "short text", "word and " * 40, "some words " * 400, "same", "same"]
    rows = [(i, texts[i % len(texts)], "x") for i in range(70)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = pack_documents(docs, source, room=64).toPandas()
    for doc, text, _ in rows:
        own = (got[got.doc_id.isna()] if doc is None else got[got.doc_id == doc]).sort_values("piece")
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert own["length"].sum() == len(ids) and (own["length"][1:] == 64).all() and own["length"].max() <= 64
        assert own["piece"].tolist() == list(range(len(own)))
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert (s["offset"].to_numpy() == np.append(0, s["length"].cumsum()[:-1])).all() and s["length"].sum() <= 64
    assert pack_documents(docs.limit(0), source).count() == 0
