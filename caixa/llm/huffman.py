"""Token ids in files, as canonical length-limited Huffman codes.

Frequent ids get short codes.  Lengths come from the counts of the whole corpus
by package-merge and never exceed ``MOST_BITS``, or the least that so many ids
need, so one table of that many bits decodes any code.  Codes are canonical: a
file holds only their lengths.

A file holds consecutive documents.  Each starts at a whole byte, and every
``BLOCK`` ids the index notes the bit where they start, so blocks decode
independently -- here, thousands side by side.  Layout, little-endian:

    code lengths (one byte for each id) | codes of all documents |
    for each document: id, ids, first byte, first block (4 x int64) |
    bit offset of each block (int64) | sizes of the parts (4 x int64)
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixa.llm.encoding import TextEncoder, for_worker, tokenizer_file
from caixa.sources.files import new_file, open_file, remove_own
from caixa.llm.words import slices
from caixa.session import fresh_work_dir, path_join

MOST_BITS = 16
BLOCK = 256
#: Ids that a reader decodes, and that a writer codes, at a time.
DECODED = 1 << 20
#: Ids of a task that writes, and bytes of a file, about.
TASK_IDS = 1 << 26
FILE_BYTES = 1 << 27
NO_ID = -1 << 63


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Code length of each id, by package-merge; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    most = max(most, (len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    coins = counts[used].astype(np.int64)
    level, leaves = coins, []
    for _ in range(most):
        # Which of this level's items are ids rather than packages of the level before.
        leaf = np.ones(len(coins), bool) if level is coins else from_ids
        leaves.append(leaf)
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([coins, pairs])
        order = np.argsort(both, kind="stable")
        level, from_ids = both[order], order < len(coins)
    take = 2 * len(used) - 2
    for leaf in reversed(leaves):
        ids = int(leaf[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray, most: int) -> np.ndarray:
    """Codes of at most ``most`` bits, in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(1, most - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = (np.cumsum(steps) - steps) >> (most - lengths[order].astype(np.int64))
    return codes


class Coder:
    def __init__(self, lengths: bytes):
        self.lengths = np.frombuffer(lengths, np.uint8).astype(np.int64)
        self.bits = int(self.lengths.max(initial=1))
        self.codes = canonical_codes(self.lengths, self.bits)
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        self.table = np.zeros(1 << self.bits, np.uint32)
        known = np.repeat(order, 1 << (self.bits - self.lengths[order])).astype(np.uint32)
        self.table[: len(known)] = known
        self.taken = self.lengths.astype(np.uint8)[self.table]

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the documents ``ids[first[i]:first[i + 1]]``: bytes, documents' first bytes, bit of each id."""
        bits = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        size = (bits[first[1:]] - bits[first[:-1]] + 7) // 8
        at = np.concatenate([[0], np.cumsum(size)])
        place = bits[:-1] + np.repeat(8 * at[:-1] - bits[first[:-1]], np.diff(first))
        window = self.codes[ids].astype(np.int64) << (32 - self.lengths[ids] - (place & 7))
        out = np.zeros(at[-1] + 4)
        for k in range(4):  # codes never overlap, so bytes add up
            out += np.bincount((place >> 3) + k, (window >> (24 - 8 * k)) & 255, len(out))
        return out[: at[-1]].astype(np.uint8), at, place

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of blocks that start at bits ``starts`` and hold ``counts`` ids, one block after another."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
        window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
        order = np.argsort(-counts, kind="stable")
        at, alive = starts[order].astype(np.int64), len(order)
        place = (np.cumsum(counts) - counts)[order]
        out = np.zeros(int(counts.sum()), np.uint32)
        left, mask = counts[order], (1 << self.bits) - 1
        for step in range(int(counts.max(initial=0))):
            alive = int(np.searchsorted(-left, -step, "left"))
            now = at[:alive]
            key = (window[now >> 3] >> (32 - self.bits - (now & 7)).astype(np.uint32)) & mask
            out[place[:alive] + step] = self.table[key]
            now += self.taken[key]
        return out


def _cut(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of ``values[first[i]:first[i + 1]]``."""
    offsets = (first * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two-byte values of all rows, and the first of each row."""
    column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data.slice(offsets[0], offsets[-1] - offsets[0]) if data else b"", "<u2"), (offsets - offsets[0]) // 2


def write_tokens(docs: DataFrame, source: str, folder: str, end_id: int | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Write each text's ids to files in ``folder``, in ascending order of ``doc_id``; returns the manifest.

    ``end_id`` is appended to each document.  Null texts count as empty;
    null ids come first; rows with one id keep together.  The manifest has a
    row for each file: ``file, documents, tokens, bytes`` and ``start``, the
    number of ids in all files before it.
    """
    spark = docs.sparkSession
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = for_worker(TextEncoder, source)
        counts = np.zeros(0, np.int64)
        for part in slices(batches, "text"):
            each = encoder.encode(part["text"].to_pylist())
            ids = np.frombuffer(end.join(each) + end, "<u4")
            first = np.cumsum([0, *map(len, each)]) // 4 + np.arange(len(each) + 1) * (len(end) // 4)
            seen = np.bincount(ids)
            counts = np.pad(counts, (0, max(0, len(seen) - len(counts))))
            counts[: len(seen)] += seen
            # Two planes of two bytes pack better than whole ids.
            planes = ids.view("<u2").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], _cut(planes[:, 0], first),
                 _cut(planes[:, 1], first) if len(seen) > 1 << 16 else pa.nulls(part.num_rows, pa.binary()),
                 pa.nulls(part.num_rows, pa.binary())], ["doc_id", "low", "high", "counts"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([None], pa.binary()), pa.array([None], pa.binary()),
             pa.array([counts.tobytes()], pa.binary())], ["doc_id", "low", "high", "counts"])

    staged = path_join(folder, "ids")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .mapInArrow(encoded, "doc_id long, low binary, high binary, counts binary")
     .write.option("compression", "zstd").parquet(staged))
    tokens = spark.read.parquet(staged)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for x in batch["counts"].to_pylist():
                one = np.frombuffer(x, np.int64)
                total = np.pad(total, (0, max(0, len(one) - len(total))))
                total[: len(one)] += one
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    found = (tokens.where("counts is not null").select("counts").mapInArrow(summed, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # a row for each id of the vocabulary at most
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(int)] = found["n"].to_numpy(int)
    lengths = code_lengths(counts).tobytes()
    # Ranges come from the ids alone, so each document is coded once.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) // TASK_IDS)
    cuts = [i / parts for i in range(1, parts)]
    bounds = np.unique(np.array(tokens.where("doc_id is not null").agg(
        F.percentile_approx("doc_id", cuts or [1.0], 100 * parts)).first()[0] or [], np.int64))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = for_worker(Coder, lengths)
        for part in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            ids, first = _joined(part["low"])
            if part["high"].null_count < part.num_rows:
                high, _ = _joined(part["high"])
                ids = ids + (high.astype(np.uint32) << 16)
            data, start, place = coder.encode(ids, first)
            doc = part["doc_id"].fill_null(NO_ID).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.searchsorted(bounds, doc, "right"), pa.int32()),
                 pa.array(np.diff(first), pa.int64()), _cut(data, start),
                 pa.array([(place[a:b:BLOCK] - 8 * s).astype("<i8").tobytes()
                           for a, b, s in zip(first, first[1:], start)], pa.binary())],
                ["doc_id", "part", "n", "data", "blocks"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("part", "doc_id", "n", "data", "blocks"))))
        row, number = next(rows, None), 0
        while row is not None:
            name, number = f"tokens-{row[0]:06d}-{number:06d}.bin", number + 1
            index, blocks, at, n_blocks = [], [], 0, 0
            with new_file(folder, name) as out:
                out.write(lengths)
                while row is not None and at < FILE_BYTES:
                    _, doc, n, data, own = row
                    out.write(data)
                    own = np.frombuffer(own, "<i8") + 8 * at
                    index.append((NO_ID if doc is None else doc, n, at, n_blocks))
                    blocks.append(own)
                    at += len(data)
                    n_blocks += len(own)
                    row = next(rows, None)
                index = np.array(index, "<i8")
                out.write(index.tobytes())
                out.write(np.concatenate(blocks).tobytes())
                out.write(np.array([len(lengths), at, len(index), n_blocks], "<i8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([len(index)]), pa.array([int(index[:, 1].sum())]), pa.array([at])],
                ["file", "documents", "tokens", "bytes"])

    files = (tokens.where("counts is null").select("doc_id", "low", "high")
             .mapInArrow(coded, "doc_id long, part int, n long, data binary, blocks binary")
             .repartitionById(len(bounds) + 1, "part").sortWithinPartitions(F.col("doc_id").asc_nulls_first())
             .mapInArrow(written, "file string, documents long, tokens long, bytes long"))
    files.write.parquet(path_join(folder, "manifest"))
    remove_own(staged)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return (spark.read.parquet(path_join(folder, "manifest"))
            .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def read_tokens(manifest: DataFrame, folder: str, digest: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the manifest's files.

    With ``digest``, ``ids_crc32`` of the ids' little-endian 32-bit form takes the place of ``ids``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with open_file(folder, name) as f:
                    yield from _documents(f, start, digest)

    last = ("ids_crc32", "long") if digest else ("ids", "binary")
    files = max(1, manifest.count())
    return (manifest.select("file", "start").repartition(files, "file")
            .mapInArrow(read, f"doc_id long, start long, n_tokens long, {last[0]} {last[1]}"))


def _documents(f, start: int, digest: bool) -> Iterator[pa.RecordBatch]:
    def part(at: int, size: int) -> bytes:
        f.seek(at)
        return f.read(size)

    n_codes, n_bytes, n_docs, n_blocks = np.frombuffer(part(f.size() - 32, 32), "<i8").tolist()
    coder = for_worker(Coder, part(0, n_codes))
    index = np.frombuffer(part(n_codes + n_bytes, 32 * n_docs), "<i8").reshape(-1, 4)
    blocks = np.frombuffer(part(n_codes + n_bytes + 32 * n_docs, 8 * n_blocks), "<i8")
    total = np.concatenate([[0], np.cumsum(index[:, 1])])
    ends = np.append(index[1:, 2], n_bytes)
    last_block = np.append(index[1:, 3], n_blocks)
    a = 0
    while a < n_docs:
        b = max(a + 1, int(np.searchsorted(total, total[a] + DECODED, "right")) - 1)
        n = index[a:b, 1]
        data = np.frombuffer(part(n_codes + int(index[a, 2]), int(ends[b - 1] - index[a, 2])), np.uint8)
        own = last_block[a:b] - index[a:b, 3]
        counts = np.full(int(own.sum()), BLOCK)
        full = own > 0
        counts[np.cumsum(own)[full] - 1] = n[full] - BLOCK * (own[full] - 1)
        ids = coder.decode(data, blocks[index[a, 3]:last_block[b - 1]] - 8 * index[a, 2], counts).astype("<u4")
        cuts = total[a:b + 1] - total[a]
        each = [ids[x:y].tobytes() for x, y in zip(cuts, cuts[1:])]
        doc = index[a:b, 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc, mask=doc == NO_ID), pa.array(start + total[a:b]), pa.array(n),
             pa.array([zlib.crc32(x) for x in each], pa.int64()) if digest else pa.array(each, pa.binary())],
            ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"])
        a = b


def token_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document's ids and an end mark to token files, and read them back."""
    folder = out_dir or fresh_work_dir(spark, "token_files")
    manifest = write_tokens(spark.read.parquet(path_join(data_dir, "documents.parquet")),
                            tokenizer_file("word_bpe_49k.json"), folder, end_id=1)
    return read_tokens(manifest, folder, digest=True)
