"""Byte-pair encoding by forced boundaries, and decoding.

A merge can only join bytes that stand side by side inside some token of the
vocabulary.  Where two neighbouring bytes of a word never do, no token can span
them: the word is cut there for certain, each fragment is encoded on its own and
the ids are concatenated.  Fragments are short and repeat far more than words,
so most come from memory.

The file may describe any tokenizer that lower-cases or composes characters,
splits words by a pattern and marks the end of a word; special tokens in a text
are recognised before all that.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caixa.llm.encoding import ModelMemory, PieceMemory, for_worker, in_letters, tokenizer_file
from caixa.llm.words import slices
from caixa.session import path_join


class ForcedBoundaryBpe:
    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special = {k: v.to_bytes(4, "little") for k, v in special.items()}
        self.special_at = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        steps = spec["normalizer"]["normalizers"]
        self.compose = {"type": "NFC"} in steps
        self.lower = {"type": "Lowercase"} in steps
        self.words_at = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.names = [""] * (1 + max([*self.ids.values(), *special.values()]))
        for name, i in chain(self.ids.items(), special.items()):
            self.names[i] = name
        self.inside = {pair for name in self.ids for pair in self._pairs(name)}
        # The library's model takes the end of what it is given for the end of a word, unless there is no mark for it.
        self.last = ModelMemory(Tokenizer.from_str(source).model, str)
        model["end_of_word_suffix"] = None
        self.inner = ModelMemory(Tokenizer.from_str(json.dumps(spec)).model, str)
        self.words = PieceMemory(lambda new: [self._word(x.decode()) for x in new])

    def _pairs(self, name: str) -> set[str]:
        body = name.removesuffix(self.end) if self.end else name
        return {body[i:i + 2] for i in range(len(body) - 1)}

    def _fragments(self, word: str) -> list[str]:
        letters = in_letters(word)
        cuts = [i + 1 for i in range(len(letters) - 1) if letters[i:i + 2] not in self.inside]
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, None])]

    def _word(self, text: str) -> bytes:
        """Ids of a text without white space of its own."""
        found, at = [], 0
        for special in chain(self.special_at.finditer(text), [None]):
            part = text[at:special.start() if special else None]
            if self.compose:
                part = unicodedata.normalize("NFC", part)
            if self.lower:  # letter by letter: a word's last sigma is like any other
                part = part.lower() if part.isascii() else "".join([c.lower() for c in part])
            for word in self.words_at.findall(part):
                *head, last = self._fragments(word)
                found += [self.inner[x] for x in head]
                found.append(self.last[last])
            if special:
                found.append(self.special[special[0]])
                at = special.end()
        return b"".join(found)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers (null: none)."""
        split = [(x or "").encode().split() for x in texts]
        forget = self.words.learn(chain.from_iterable(split))
        ids = [b"".join([self.words[w] for w in words]) for words in split]
        for x in forget:
            self.words.pop(x, None)
        return ids

    def decode(self, ids: bytes) -> str:
        """Token names joined by spaces, as for any tokenizer file without a decoder."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode_documents(docs: DataFrame, source: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for each row; a null or empty text has no ids."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = for_worker(ForcedBoundaryBpe, source)
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(bpe.encode(part["text"].to_pylist()), pa.binary())], ["doc_id", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(encoded, f"doc_id {kind}, ids binary"))


def decode_documents(encoded: DataFrame, source: str) -> DataFrame:
    """``(doc_id, text)`` from the ids of ``encode_documents``."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = for_worker(ForcedBoundaryBpe, source)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([bpe.decode(x or b"") for x in part["ids"].to_pylist()], pa.string())],
                    ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, source: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number and SHA-256 of each row's ids and SHA-256 of the text decoded from them.

    Encoding and decoding share a task, so that neither ids nor decoded texts
    travel.  Null texts count as empty; repeated rows each get a result.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = for_worker(ForcedBoundaryBpe, source)
        for part in slices(batches, "text"):
            ids = bpe.encode(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(digested, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return counts and digests."""
    return round_trip_digests(spark.read.parquet(path_join(data_dir, "documents.parquet")),
                              tokenizer_file("word_bpe_49k.json"))
