"""License notices in texts, by an exact set-similarity join.

Texts are taken in blocks of words, each half over the one before, and twice as
long as the notice sought.  A notice is found in a block that contains at least
the wanted share of its distinct words.  Words are ordered by their number in all
texts, rarest first, which keeps the join small and exact:

* prefix: a notice of which ``need`` words must be there has one of its first
  ``size - need + 1`` in the block, so only blocks with such a rare word are built;
* length: the block has ``need`` or more of the words that notices use;
* position: at the first common word, both still have ``need`` words to go.

Phrases are notices that must be there whole; their words are then compared in
order, which gives their exact places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.llm.words import Words, slices, split_words
from caixa.session import path_join

#: Label and words of phrases that count wherever they stand.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Label and opening words of common notices.
NOTICES = (
    ("agpl", "GNU Affero General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License"),
    ("lgpl", "GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Notices with fewer words than this must be there whole.
SHORT = 10

_BETWEEN = np.zeros(256, bool)
_BETWEEN[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


@dataclass
class Notice:
    label: str
    exact: bool
    sequence: np.ndarray  # ranks of its words, in order
    need: int
    prefix: np.ndarray  # by rank: place among the words that a match must share, else -1
    member: np.ndarray  # by rank: whether it is one of the words
    size: int


def _words(texts: pa.Array) -> Words:
    return split_words(texts, _BETWEEN)


def _vocabulary(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted hashes of all words, and each text's words as places in them."""
    words = _words(pa.array(texts, pa.string()))
    hashes = words.hashes(lower=True)
    known, place = np.unique(hashes, return_inverse=True)
    return known, np.split(place, words.first[1:-1])


def _places(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each hash in ``known``, or -1."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _counts(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each known word occurs in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount(_places(_words(part["text"]).hashes(lower=True), known) + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(known))), pa.array(total[1:])], ["word", "n"])

    total = np.zeros(len(known), np.int64)
    for r in texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[r["word"]] = r["n"]  # one row for each word of the notices
    return total


def _expand(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range of each."""
    n = end - start
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n), owner


def _search(first: np.ndarray, rank: np.ndarray, notices: list[Notice], reach: int) -> Iterator[tuple]:
    """``(text, notice, first word, last word, share)`` arrays for notices of at most ``reach`` words.

    ``rank`` holds all texts' words, or -1 for words of no notice.
    """
    rare = np.any([n.prefix >= 0 for n in notices], axis=0)
    hits = np.flatnonzero(np.append(rare, False)[rank])
    text = np.searchsorted(first, hits, "right") - 1
    block = (hits - first[text]) // reach
    both = np.stack([np.concatenate([text, text]), np.concatenate([block, block - 1])])
    text, block = np.unique(both[:, both[1] >= 0], axis=1)
    start = first[text] + block * reach
    end = np.minimum(start + 2 * reach, first[text + 1])
    at, owner = _expand(start, end)
    at, owner = at[rank[at] >= 0], owner[rank[at] >= 0]
    # Each block's distinct words, rarest first.
    width = len(rare)
    owner, word = np.divmod(np.unique(owner * width + rank[at]), width)
    size = np.bincount(owner, minlength=len(text))
    place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    for number, notice in enumerate(notices):
        i = notice.prefix[word]
        near = (i >= 0) & (size[owner] >= notice.need) & (np.minimum(notice.size - i, size[owner] - place) >= notice.need)
        wanted = np.zeros(len(text), bool)
        wanted[owner[near]] = True
        common = np.bincount(owner[wanted[owner] & notice.member[word]], minlength=len(text))
        found = np.flatnonzero(wanted & (common >= notice.need))
        if not notice.exact:
            yield text[found], number, start[found], end[found] - 1, common[found] / notice.size
            continue
        length = len(notice.sequence)
        # A place belongs to the block that it starts in the first half of.
        p, _ = _expand(start[found], np.minimum(start[found] + reach, first[text[found] + 1]))
        of = np.searchsorted(first, p, "right") - 1
        p = p[p + length <= first[of + 1]]
        for i, w in enumerate(notice.sequence):
            p = p[rank[p + i] == w]
        yield np.searchsorted(first, p, "right") - 1, number, p, p + length - 1, np.ones(len(p))


def license_notices(docs: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = 0.8, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, n_words, found)`` for each row of ``docs``.

    ``found`` is an array of ``(label, exact, first_word, last_word, share)``:
    each place of a phrase, and each block of words with ``share`` or more of a
    notice's distinct words (all, if it has fewer than ``SHORT``).  Words are runs
    of letters and digits (A-Z as a-z) and of all characters beyond ASCII.  Null
    and empty texts have no words; null ids and repeated rows stay as they are.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    listed = [(label, True, x) for label, x in phrases] + [(label, False, x) for label, x in notices]
    known, sequences = _vocabulary([x for *_, x in listed])
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(_counts(texts, known), kind="stable")] = np.arange(len(known))
    groups: dict[int, list[Notice]] = {}
    for (label, exact, _), sequence in zip(listed, sequences):
        sequence = rank[sequence]
        members = np.unique(sequence)
        size = len(members)
        need = size if exact or len(sequence) < SHORT else int(np.ceil(share * size))
        prefix = np.full(len(known), -1)
        prefix[members[:size - need + 1]] = np.arange(size - need + 1)
        reach = 1 << (len(sequence) - 1).bit_length()
        groups.setdefault(reach, []).append(
            Notice(label, exact, sequence, need, prefix, np.isin(np.arange(len(known)), members), size))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = _words(part["text"])
            place = _places(words.hashes(lower=True), known)
            ranks = np.where(place >= 0, rank[place], -1)
            columns = [[] for _ in range(6)]
            for reach, own in groups.items():
                for of, number, start, end, contained in _search(words.first, ranks, own, reach):
                    for column, x in zip(columns, (of, np.full(len(of), own[number].label, object),
                                                   np.full(len(of), own[number].exact), start - words.first[of],
                                                   end - words.first[of], contained)):
                        column.append(x)
            of, *columns = map(np.concatenate, columns)
            order = np.lexsort((columns[2], of))
            types = (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64())
            found = pa.StructArray.from_arrays([pa.array(x[order], t) for x, t in zip(columns, types)],
                                               ["label", "exact", "first_word", "last_word", "share"])
            ends = np.searchsorted(of[order], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(ends), found)],
                ["doc_id", "n_words", "found"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scanned, f"doc_id {kind}, n_words long, found array<struct<label: string, exact: boolean, "
                                     "first_word: long, last_word: long, share: double>>")


def document_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's license labels, with the number and the ends of its phrases."""
    found = license_notices(spark.read.parquet(path_join(data_dir, "documents.parquet")))
    base = F.filter("found", lambda x: x.exact)

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices.label)), ",")

    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(base.first_word).alias("first_word"), F.array_max(base.first_word).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.col("found.share")), F.lit(0.0)).alias("score"))
