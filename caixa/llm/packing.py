"""Documents packed into sequences of fixed length.

How items pack depends on their lengths alone, and there are no more lengths
than tokens in a sequence.  So the driver packs a table of lengths and counts,
and the corpus only has to look up its places:

1. *Dominance* fixes sets that some best packing contains: two lengths that
   fill a sequence exactly; and, for the longest items, the longest partner
   when no two others would fit beside them.  Each leaves a smaller instance.
2. *Best fit* places the rest, longest first, each item in the fullest
   sequence that has room.

Alike sequences are handled together, so the work depends on the number of
lengths and not of documents.  The outcome is a list of slots: "the next ``k``
items of this length go to these ``k`` sequences, at this offset".
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.llm.encoding import TextEncoder, for_worker, tokenizer_file
from caixa.llm.words import slices
from caixa.operators.ranking import row_number_within
from caixa.session import checkpoint_dir, path_join


class Packing:
    """Slots for ``counts[n]`` items of each length ``n`` in sequences of ``room`` tokens."""

    def __init__(self, counts: np.ndarray, room: int):
        self.left = [int(x) for x in counts]
        self.used = [0] * (room + 1)
        self.room, self.sequences = room, 0
        #: (length, first item, items, first sequence, offset)
        self.slots: list[tuple[int, int, int, int, int]] = []
        self._fix_dominant()
        self._best_fit()

    def _put(self, length: int, k: int, sequence: int, offset: int) -> None:
        self.slots.append((length, self.used[length], k, sequence, offset))
        self.used[length] += k
        self.left[length] -= k

    def _fix(self, a: int, b: int, k: int) -> None:
        """``k`` new sequences of one item of length ``a`` and, unless 0, one of length ``b``."""
        self._put(a, k, self.sequences, 0)
        if b:
            self._put(b, k, self.sequences, a)
        self.sequences += k

    def _fix_dominant(self) -> None:
        left, room = self.left, self.room
        if left[room]:
            self._fix(room, 0, left[room])
        for a in range(room - 1, (room - 1) // 2, -1):
            b = room - a
            k = left[a] // 2 if a == b else min(left[a], left[b])
            if k:
                self._fix(a, b, k)
        longest = room - 1
        while longest > 0:
            if not left[longest]:
                longest -= 1
                continue
            left[longest] -= 1  # partners of one such item
            small = next((n for n in range(1, room) if left[n]), 0)
            two = small * 2 if left[small] > 1 else small + next((n for n in range(small + 1, room) if left[n]), room)
            partner = next((n for n in range(room - longest, 0, -1) if left[n]), 0)
            left[longest] += 1
            if partner and two <= room - longest:
                break
            if not partner:
                # Nothing fits beside the longest items: each has a sequence of its own.
                self._fix(longest, 0, left[longest])
            elif partner == longest:
                self._fix(longest, longest, left[longest] // 2)
            else:
                self._fix(longest, partner, min(left[longest], left[partner]))

    def _best_fit(self) -> None:
        room = self.room
        free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of sequences
        for n in range(room, 0, -1):
            while self.left[n]:
                spare = next((r for r in range(n, room) if free[r]), room)
                first, k = free[spare].pop() if spare < room else (self.sequences, self.left[n])
                each = min(spare // n, self.left[n])
                take = min(k, self.left[n] // each)
                if spare == room:
                    self.sequences += take
                elif take < k:
                    free[spare].append((first + take, k - take))
                for i in range(each):
                    self._put(n, take, first, room - spare + i * n)
                if spare > each * n:
                    free[spare - each * n].append((first, take))


def pack_documents(docs: DataFrame, source: str, room: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece.

    A document is its text's ids (null: none) and ``end_id``.  Only documents
    longer than ``room`` are cut, from the end, into pieces of ``room`` ids; the
    first piece takes what is left.  Repeated rows and null ids are packed like
    any other.
    """
    checkpoint_dir(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = for_worker(TextEncoder, source)
        for part in slices(batches, "text"):
            row, found = [], []
            for i, ids in enumerate(encoder.encode(part["text"].to_pylist())):
                ids += end
                n, piece, start = len(ids) // 4, 0, 0
                while start < n:
                    stop = start + ((n - start) % room or room)
                    row.append(i)
                    found.append((piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    piece, start = piece + 1, stop
            pieces, starts, lengths, crcs = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(row)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    pieces = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
              .mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long").checkpoint())
    counts = np.zeros(room + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    slots = np.array(sorted(Packing(counts, room).slots), np.int64).reshape(-1, 5)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for b in batches:
            rank = b["rank"].to_numpy() - 1
            at = np.searchsorted(keys, (b["length"].to_numpy() << 48) + rank, "right") - 1
            columns = [b[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(slots[at, 3] + rank - slots[at, 1]), pa.array(slots[at, 4])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = row_number_within(pieces, ["length"], [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], "rank")
    return ranked.mapInArrow(placed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(path_join(data_dir, "documents.parquet")),
                          tokenizer_file("byte_bpe_50k.json"))
