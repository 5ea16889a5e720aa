"""Removal of passages that occur more than once, by an FM-index per shard.

A window of ``window`` words is repeated if its words also start anywhere else.
To search shards independently, equal windows must meet.  Each window therefore
has an *anchor*: among its runs of ``ANCHOR`` words the one with the smallest
hash, which depends on the window's words alone.  The stretch of text whose
windows share an anchor is a *segment*.

1. Only segments whose anchor occurs twice or more can hold a repeated window.
   Most of a corpus ends here, after one count of anchors.
2. Equal segments, as copies have them, become one with a count.
3. Segments with one anchor share a shard.  It indexes them, and backward search
   gives the longest repeated phrase before each word of those that occur once;
   where it reaches the window's length, the window is repeated.

An anchor with very many segments is indexed in parts of bounded size, and each
of its segments is streamed through all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.sources.files import remove_own
from caixa.llm.fm_index import FmIndex
from caixa.llm.words import Words, run_hashes, runs_inside, slices, split_words
from caixa.session import checkpoint_dir, fresh_work_dir, path_join

ANCHOR = 16
#: Segments in the index of a shard.
SHARD = 12_000
#: Keys of documents that are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000


def segments(w: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each segment of a slice of texts."""
    runs = run_hashes(w.hashes(), ANCHOR)
    n, wide = len(w.starts) - window + 1, window - ANCHOR + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = (runs >> np.uint64(32) << np.uint64(32)) | np.arange(len(runs), dtype=np.uint64)
    span = 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[:-(wide - span)], least[wide - span:])
    inside = runs_inside(w.first, window, n)
    anchor = np.where(inside, (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64), -1)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    many = np.diff(np.append(starts, n))
    ok = anchor[starts] >= 0
    return runs[anchor[starts[ok]]], starts[ok], many[ok]


def _repeated_anchors(rows: DataFrame, window: int) -> DataFrame:
    """``(row, anchors)``: each document's anchors that occur twice or more in the corpus."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            w = split_words(part["text"])
            anchor, start, _ = segments(w, window)
            owner = np.searchsorted(w.first, start, "right") - 1
            order = np.lexsort((owner, anchor))
            anchor, owner = anchor[order], owner[order]
            first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
            first = first[:len(anchor)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[first].view(np.int64)), part["row"].take(pa.array(owner[first])),
                 pa.array(np.diff(np.append(first, len(anchor))).astype(np.int32))], ["anchor", "row", "n"])

    found = rows.select("row", "text").mapInArrow(listed, "anchor long, row long, n int")
    common = found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    return found.select("anchor", "row").join(common, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))


def _search_shards(rows: DataFrame, window: int) -> DataFrame:
    """``(key, first, last)``: runs of repeated windows in segments ``(anchor, part, guest, key, n, words)``."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (x for b in batches for x in zip(*(b[c].to_pylist() for c in
                                                   ("anchor", "part", "guest", "key", "n", "words"))))
        shard: list[tuple] = []
        for _, group in groupby(lines, key=lambda x: x[:2]):
            home = []
            for line in group:
                if not line[2]:
                    home.append(line)
                elif home:
                    if isinstance(home, list):
                        home = _Shard(home, window)
                    home.stream(line)
            if isinstance(home, _Shard):
                yield from home.rest()
            elif len(home) > 1:
                shard += home
                if len(shard) >= SHARD:
                    yield from _Shard(shard, window).rest()
                    shard = []
        if shard:
            yield from _Shard(shard, window).rest()

    return (rows.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "guest")
            .mapInArrow(searched, "key binary, first int, last int"))


class _Shard:
    """The index of a shard's segments, and what has been found in those streamed so far."""

    def __init__(self, lines: list[tuple], window: int):
        self.window, self.number = window, {}
        self.guests: list[tuple] = []
        self.found: list[pa.RecordBatch] = []
        text = self._numbers(lines)
        self.index = FmIndex(text, 2 * window)
        # Segments that occur more than once are repeated as a whole and need no search.
        self._search([x for x in lines if x[4] == 1], 2)

    def _numbers(self, lines: list[tuple], learn: bool = True) -> np.ndarray:
        table, text = self.number, []
        for line in lines:
            words = line[5].split()
            text += [table.setdefault(x, len(table) + 1) for x in words] if learn else [table.get(x, 0) for x in words]
            text.append(0)
        return np.array(text, np.int64)

    def _search(self, lines: list[tuple], times: int) -> None:
        for at in range(0, len(lines), 2000):
            some = lines[at:at + 2000]
            size = np.array([x[5].count(b" ") + 1 for x in some])
            text = self._numbers(some, learn=False)
            many = size - self.window + 1
            owner = np.repeat(np.arange(len(some)), many)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
            start = np.cumsum(size + 1) - size - 1
            length = self.index.matching_statistics(text, start[owner] + step + self.window, self.window, times)
            hit = length == self.window
            edge = np.diff(np.concatenate([[0], hit, [0]]))
            owners = np.append(owner, -1)
            cut = hit[1:] & hit[:-1] & (owner[1:] != owner[:-1])  # a run ends with its segment
            first = np.union1d(np.flatnonzero(edge == 1), np.flatnonzero(cut) + 1)
            last = np.union1d(np.flatnonzero(edge == -1) - 1, np.flatnonzero(cut))
            if len(first):
                self.found.append(pa.RecordBatch.from_arrays(
                    [pa.array([some[i][3] for i in owners[first]], pa.binary()),
                     pa.array(step[first], pa.int32()), pa.array(step[last], pa.int32())], ["key", "first", "last"]))

    def stream(self, line: tuple) -> None:
        self.guests.append(line)
        if len(self.guests) == 2000:
            self._search(self.guests, 1)
            self.guests = []

    def rest(self) -> list[pa.RecordBatch]:
        self._search(self.guests, 1)
        return self.found


def repeated_passages(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, others, passages)`` for each row of ``docs``; ``others`` holds its other columns.

    ``passages`` lists the word ranges ``first:last`` covered by windows that also
    start elsewhere, in the same document or another; null if there are none.
    Ranges are in order and may overlap.  Repeated rows repeat each other's
    windows; rows without an id are searched like all others.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    others = [F.col(c) for c in docs.columns if c not in (doc_id, text)]
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.struct(*(others or [F.lit(0).alias("none")])).alias("others"))
            .withColumn("row", F.xxhash64("doc_id", "text")))
    result = ["doc_id", "text", "others", "passages"]
    anchors = _repeated_anchors(rows, window).checkpoint()
    touched = anchors.select("row")
    small = anchors.count() <= MOST_BROADCAST
    touched = F.broadcast(touched) if small else touched

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()  # copies need not carry the words again
        for part in slices(batches, "text"):
            w = split_words(part["text"])
            anchor, start, many = segments(w, window)
            owner = np.searchsorted(w.first, start, "right") - 1
            lists = part["anchors"]
            repeated = np.asarray(lists.flatten(), np.int64).view(np.uint64)
            listed = np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths()))
            known = np.unique(repeated ^ (listed.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            ok = np.isin(anchor ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), known)
            anchor, start, many, owner = anchor[ok], start[ok], many[ok], owner[ok]
            data, found, keys = w.data.tobytes(), [], []
            words = [data[a:b] for a, b in zip(w.starts.tolist(), w.ends.tolist())]
            for a, n in zip(start.tolist(), many.tolist()):
                body = b" ".join(words[a:a + n + window - 1])
                keys.append(key := hashlib.blake2b(body, digest_size=16).digest())
                found.append(None if key in sent else body)
                if len(sent) < 1_000_000:
                    sent.add(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(anchor.view(np.int64)), part["row"].take(pa.array(owner)),
                 pa.array((start - w.first[owner]).astype(np.int32)), pa.array(many.astype(np.int32)),
                 pa.array(found, pa.binary())], ["key", "anchor", "row", "start", "n", "words"])

    folder = fresh_work_dir(spark, "segments")
    (rows.join(touched, "row", "left_semi").join(anchors, "row").select("row", "text", "anchors")
     .mapInArrow(cut, "key binary, anchor long, row long, start int, n int, words binary")
     .write.option("compression", "zstd").parquet(folder))
    places = spark.read.parquet(folder)
    distinct = (places.groupBy("key", "anchor").agg(F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"),
                                                    F.first("words", ignorenulls=True).alias("words")).checkpoint())
    crowds = (distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("all"), F.min("copies").alias("least"))
              .where("all > 1 and least = 1").select("anchor", F.ceil(F.col("all") / SHARD).cast("int").alias("parts")))
    crowded = (distinct.join(crowds, "anchor").withColumn("times", F.least("copies", F.lit(2)).cast("int"))
               .withColumn("own", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")))
    shards = (crowded.withColumn("part", F.explode(F.expr("if(times > 1, array(own), sequence(0, parts - 1))")))
              .select("anchor", "part", (F.col("part") != F.col("own")).alias("guest"), "key",
                      F.col("times").alias("n"), "words"))
    runs = (_search_shards(shards, window)
            .unionByName(distinct.where("copies > 1").select("key", F.lit(0).alias("first"), (F.col("n") - 1).alias("last"))))
    passages = (places.select("key", "row", "start").join(runs, "key")
                .groupBy("row").agg(F.sort_array(F.collect_set(F.struct(
                    (F.col("start") + F.col("first")).alias("first"),
                    (F.col("start") + F.col("last") + window).alias("last")))).alias("passages")).checkpoint())
    remove_own(folder)
    if passages.count() > MOST_BROADCAST:
        return rows.join(passages, "row", "left").select(*result)
    # Texts without a passage stay where they are.
    hit = F.broadcast(passages.select("row"))
    none = F.lit(None).cast(passages.schema["passages"].dataType)
    return (rows.join(hit, "row", "left_anti").withColumn("passages", none).select(*result)
            .unionByName(rows.join(hit, "row", "left_semi").join(passages, "row").select(*result)))


def kept_words(n: int, passages: list[dict] | None) -> np.ndarray:
    """Which of ``n`` words lie outside all passages."""
    keep = np.ones(n, bool)
    for p in passages or ():
        keep[p["first"]:p["last"]] = False
    return keep


def removal_digests(found: DataFrame) -> DataFrame:
    """Words and removed words of each row of ``repeated_passages``, and the SHA-256 of the kept ones."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            total, removed, digests = [], [], []
            for text, passages in zip(part["text"].to_pylist(), part["passages"].to_pylist()):
                words = (text or "").encode().split()
                if passages:
                    keep = kept_words(len(words), passages)
                    removed.append(int((~keep).sum()))
                    kept = [w for w, k in zip(words, keep.tolist()) if k]
                else:
                    removed.append(0)
                    kept = words
                total.append(len(words))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "passages").mapInArrow(digested, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")


def without_passages(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, each with the white space after it.

    Texts without such passages stay as they are, and texts made of nothing else become empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            w = split_words(part["text"])
            data, texts = w.data.tobytes(), part["text"].to_pylist()
            for i, passages in enumerate(part["passages"].to_pylist()):
                if passages:
                    a, b = int(w.first[i]), int(w.first[i + 1])
                    keep = kept_words(b - a, passages)
                    edge = np.append(w.starts[a:b], w.offsets[i + 1])
                    lead = data[w.offsets[i]:edge[0]] if keep[0] else b""
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]))).reshape(-1, 2)
                    texts[i] = (lead + b"".join([data[edge[x]:edge[y]] for x, y in turns])).decode()
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string()), part["others"]],
                                             ["doc_id", "text", "others"])

    found = repeated_passages(docs, window, doc_id, text).select("doc_id", "text", "others", "passages")
    found = found.mapInArrow(cut, found.drop("passages").schema)
    return found.select(*[F.col("doc_id").alias(c) if c == doc_id else F.col("text").alias(c) if c == text
                          else F.col("others")[c].alias(c) for c in docs.columns])


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 35-word windows."""
    docs = spark.read.parquet(path_join(data_dir, "documents.parquet")).select("doc_id", "text")
    return removal_digests(repeated_passages(docs))
