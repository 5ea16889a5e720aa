"""Quality rules: counts of symptoms, and divergence from the language's norm.

Ordinary prose of one language uses letters, digits, marks and its common
words in steady proportions.  Tables, symbol noise and text in the wrong
language do not.  Two histograms of each document -- characters by class, and
the language's most common words -- are compared with those of all documents in
that language by the Jensen-Shannon distance (0: equal, 1: disjoint).

Both references come from one pass over the corpus, in which every task sends
one count per language and word.  What is broadcast is small: ``COMMON`` words
for each language of at least ``LEAST_DOCUMENTS`` documents.  Other languages
say nothing about what is usual in a rarer one, so its documents are judged by
the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.llm.words import IS_SPACE, Words, mix, run_hashes, runs_inside, slices, split_words
from caixa.session import checkpoint_dir, path_join

#: Words of a language's reference; all others count as one more.
COMMON = 40
#: Only words that make up this part of a language's words can be common.
COMMON_SHARE = 1000
#: Documents with fewer words are judged by the counts alone.
LEAST_WORDS = 30
#: Largest accepted mean of the two distances.
MOST_DISTANCE = 0.28
#: A language needs this many documents to have a reference, however large the corpus.
#: From 20 documents, references at times rejected a tenth of the good ones; from 100, none.
LEAST_DOCUMENTS = 100

SYMBOLS = b"#*$%&|<>"
CLASSES = ("small letter or digit", "capital", "space", "mark", "symbol", "other", "beyond ascii")


#: Bytes that continue a character and so count none.
LATER_BYTE = len(CLASSES)


def _class_of_byte() -> np.ndarray:
    kind = np.full(256, CLASSES.index("other"), np.int64)
    kind[ord("a"):ord("z") + 1] = kind[ord("0"):ord("9") + 1] = CLASSES.index("small letter or digit")
    kind[ord("A"):ord("Z") + 1] = CLASSES.index("capital")
    kind[IS_SPACE] = CLASSES.index("space")
    kind[list(b".,;:!?'\"()-")] = CLASSES.index("mark")
    kind[list(SYMBOLS)] = CLASSES.index("symbol")
    kind[192:] = CLASSES.index("beyond ascii")
    kind[128:192] = LATER_BYTE
    return kind


CLASS = _class_of_byte()


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def class_histograms(w: Words) -> np.ndarray:
    kind = CLASS[w.data]
    return np.stack([_sums(kind == k, w.offsets) for k in range(len(CLASSES))], axis=1)


def repeated_words(w: Words, hashes: np.ndarray, k: int = 5) -> np.ndarray:
    """Per text, the words that lie in a ``k``-word window found twice or more in it."""
    runs = run_hashes(hashes, k)
    at = np.flatnonzero(runs_inside(w.first, k, len(runs)))
    keys = runs[at] ^ mix(w.owner()[at].astype(np.uint64) + np.uint64(1))
    _, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[counts[back] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + k, -1)
    return _sums(np.cumsum(cover[:-1]) > 0, w.first)


def repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``p`` from ``q``, both as counts."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    q = q / max(q.sum(), 1)
    m = (p + q) / 2

    def part(x):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / m), 0.0).sum(axis=1)

    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """``{language: (class counts, common word hashes, their counts and the rest's)}``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word hash of the whole signed range; classes and documents use the kind.
        for part in slices(batches, "text"):
            w = split_words(part["text"])
            hashes, owner = w.hashes(lower=True), w.owner()
            classes = class_histograms(w)
            langs = part["lang"].dictionary_encode()
            codes = langs.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            for code in np.unique(codes[codes >= 0]):
                own = codes == code
                name = langs.dictionary[int(code)].as_py()
                words, counts = np.unique(hashes[own[owner]], return_counts=True)
                keys = np.concatenate([words.view(np.int64), np.arange(len(CLASSES)), [0]])
                kinds = np.repeat(np.array([0, 1, 2], np.int8), [len(words), len(CLASSES), 1])
                n = np.concatenate([counts, classes[own].sum(axis=0), [own.sum()]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys)), pa.array(kinds), pa.array(keys), pa.array(n.astype(np.int64))],
                    ["lang", "kind", "key", "n"])

    checkpoint_dir(docs.sparkSession)
    counts = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
              .mapInArrow(counted, "lang string, kind tinyint, key long, n long")
              .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).checkpoint())
    count = F.col("n")
    totals = (counts.groupBy("lang").agg(F.sum(F.when(F.col("kind") == 0, count)).alias("words"),
                                         F.sum(F.when(F.col("kind") == 2, count)).alias("documents"))
              .where((F.col("documents") >= LEAST_DOCUMENTS) & (F.col("words") > 0)))
    # At most COMMON_SHARE words can each make up one COMMON_SHARE-th of a language.
    common = (F.col("kind") == 0) & (count * COMMON_SHARE >= F.col("words"))
    rows = (counts.join(F.broadcast(totals), "lang").where((F.col("kind") == 1) | common)
            .groupBy("lang").agg(F.first("words").alias("total"),
                                 F.collect_list(F.when(F.col("kind") == 1, F.struct("key", "n"))).alias("classes"),
                                 F.sort_array(F.collect_list(F.when(common, F.struct("n", "key"))), False).alias("words"))
            .withColumn("words", F.slice("words", 1, COMMON)))
    found = {}
    for r in rows.collect():
        classes = np.zeros(len(CLASSES), np.int64)
        for x in r["classes"]:
            classes[x["key"]] = x["n"]
        words = sorted(((x["n"], x["key"]) for x in r["words"]), key=lambda x: x[1] % (1 << 64)) or [(0, 0)]
        n = np.array([x[0] for x in words], np.int64)
        keys = np.array([x[1] for x in words], np.int64).view(np.uint64)
        found[r["lang"]] = (classes, keys, np.append(n, r["total"] - n.sum()))
    return found


def _judge(part: pa.RecordBatch, references: dict) -> pa.RecordBatch:
    """Counts, distances and verdict of each row of ``text`` and ``lang``."""
    w = split_words(part["text"])
    hashes = w.hashes(lower=True)
    classes, n_words = class_histograms(w), np.diff(w.first)
    repeats = repeated_words(w, w.hashes())
    in_class, in_words = np.full(len(n_words), np.inf), np.full(len(n_words), np.inf)
    rows_of = {}
    for i, name in enumerate(part["lang"].to_pylist()):
        rows_of.setdefault(name, []).append(i)
    unknown = rows_of.pop(None, [])
    for name in references if unknown else [x for x in rows_of if x in references]:
        ref_classes, common, ref_words = references[name]
        own = np.array(rows_of.get(name, []) + unknown)
        words = np.concatenate([hashes[w.first[i]:w.first[i + 1]] for i in own])
        place = np.minimum(np.searchsorted(common, words), len(common) - 1)
        place = np.where(common[place] == words, place, len(common))
        size = len(common) + 1
        bins = np.bincount(np.repeat(np.arange(len(own)), n_words[own]) * size + place,
                           minlength=size * len(own)).reshape(-1, size)
        a, b = distance(classes[own], ref_classes), distance(bins, ref_words)
        nearer = a + b < in_class[own] + in_words[own]
        in_class[own[nearer]], in_words[own[nearer]] = a[nearer], b[nearer]
    judged = (n_words >= LEAST_WORDS) & np.isfinite(in_class)
    failed = (n_words < 10) | (100 * repeats > 20 * n_words)
    odd = judged & (in_class + in_words > 2 * MOST_DISTANCE)
    chars = _sums(~IS_SPACE[w.data] & (CLASS[w.data] != LATER_BYTE), w.offsets)
    lines = [repeated_lines(t) for t in part["text"].to_pylist()]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(np.asarray(x, np.int64)) for x in
           (n_words, chars, classes[:, CLASSES.index("symbol")], lines, repeats)),
         pa.array(failed), pa.array(~failed & ~odd), pa.array(in_class, mask=~judged), pa.array(in_words, mask=~judged)],
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
         "class_distance", "word_distance"])


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row for each row of ``docs``: symptom counts, distances and the verdict.

    ``base_failed`` marks fewer than 10 words, or more than a fifth of the words
    in repeated five-word windows.  Other documents are kept unless the
    mean distance from their language's reference exceeds ``MOST_DISTANCE``.
    With a null language the nearest reference counts.  In a language of fewer
    than ``LEAST_DOCUMENTS`` documents, and below ``LEAST_WORDS`` words, the
    distances are null and only the counts decide.  A null text has no words.  Repeated rows each get their own result; ids are
    passed through, null or not.
    """
    references = language_references(docs, text, lang)

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _judge(part, references)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *found.columns], ["doc_id", *found.schema.names])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
            .mapInArrow(reported, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                  "n_repeat_words long, base_failed boolean, kept boolean, "
                                  "class_distance double, word_distance double"))


def good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, with all their columns."""
    references = language_references(docs, text, lang)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            both = pa.RecordBatch.from_arrays([part[text], part[lang]], ["text", "lang"])
            yield part.filter(_judge(both, references)["kept"])

    return docs.mapInArrow(kept, docs.schema)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symptom counts and verdict for every document."""
    return quality_report(spark.read.parquet(path_join(data_dir, "documents.parquet")))
