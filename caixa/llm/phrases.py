"""Phrases whose words stand together more often than chance would have them.

A phrase can only be frequent if every phrase inside it is, so candidates grow
word by word: a pass over the texts takes phrases of ``k`` words whose first and
last ``k - 1`` words may be frequent, and adds up their numbers by a 64-bit key.
What tasks hold for this test is a bit table of fixed size.  Coinciding keys and
bits only ever add candidates.  With its number comes a place, the hash of a text
that has the phrase, so that only this text's task spells it.

The candidates of all lengths then make double-array tries.  Every text position
starts in the root, and numpy moves all positions on by one word at a time; the
states that end a candidate are counted with ``bincount`` and summed over tasks.
A trie holds at most ``MOST_PHRASES``; more candidates make more tries, one pass
each, so neither the driver nor a task ever holds more than one of that size.

Words are compared by 64-bit hashes of language and letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixa.llm.words import Words, mix, run_hashes, slices, split_words
from caixa.session import checkpoint_dir, path_join

#: Candidates of one trie.
MOST_PHRASES = 1_000_000
#: The bit table has so many words of 64 bits, as a power of two.
TABLE_POWER = 20
TEXT_BYTES = 1 << 21
#: States whose numbers go from task to task as one value.
STATES = 1 << 10
#: Keys that a task gathers before it hands them on.
HELD = 1 << 22

BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True
_BETWEEN = _IS_BREAK.copy()
_BETWEEN[list(b" \t")] = True


def _language_hashes(langs: list[str]) -> np.ndarray:
    known = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
    return np.array([known[x] for x in langs], np.uint64)


def _read(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts, a key for each (its language's own), and the number of its piece."""
    words = split_words(part["text"], _BETWEEN)
    owner = words.owner()
    keys = mix(words.hashes(lower=True) + _language_hashes(part["lang"].to_pylist())[owner])
    breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[words.data])])
    return words, keys, breaks[words.starts] + owner


def _places(words: Words, keys: np.ndarray) -> np.ndarray:
    """For each word a number of 16 bits that its whole text gives."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(keys, dtype=np.uint64)])
    texts = mix(total[words.first[1:]] - total[words.first[:-1]]) >> np.uint64(48)
    return texts.astype(np.uint16)[words.owner()]


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """A table with a bit set for each ``key``."""
    rows = (phrases.select(F.shiftrightunsigned("key", 64 - TABLE_POWER).alias("at"),
                           F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())  # at most 2 ** TABLE_POWER rows
    table = np.zeros(1 << TABLE_POWER, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _in_table(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[keys >> np.uint64(64 - TABLE_POWER)] >> (keys & np.uint64(63)) & np.uint64(1) != 0


def _known(words: np.ndarray, piece: np.ndarray, k: int, table: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``k`` words start whose first and last ``k - 1`` words are in ``table``."""
    if k == 1 or len(words) < k:
        return np.arange(len(words) if k == 1 else 0)
    inside = _in_table(run_hashes(words, k - 1), table)
    return np.flatnonzero(inside[:-1] & inside[1:] & (piece[:len(piece) - k + 1] == piece[k - 1:]))


def _frequent(texts: DataFrame, k: int, shorter: np.ndarray | None, least: int) -> DataFrame:
    """``(key, place)`` of each phrase of ``k`` words that occurs ``least`` times or more, at one of its places."""
    table = texts.sparkSession.sparkContext.broadcast(shorter)

    def summed(held: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        held.clear()
        keys, first, n = np.unique(keys, return_index=True, return_counts=True)
        place = np.concatenate(places)[first].astype(np.int32)
        places.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(place), pa.array(n)], ["key", "place", "n"])

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, places, size = [], [], 0
        for part in slices(batches, "text", TEXT_BYTES):
            own, words, piece = _read(part)
            at = _known(words, piece, k, table.value)
            held.append(run_hashes(words, k)[at])
            places.append(_places(own, words)[at])
            size += len(at)
            if size > HELD:
                yield summed(held, places)
                size = 0
        if held:
            yield summed(held, places)

    return (texts.mapInArrow(seen, "key long, place int, n long").groupBy("key")
            .agg(F.min("place").alias("place"), F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("key", "place").checkpoint())


def _spelled(texts: DataFrame, longest: int, frequent: np.ndarray, phrases: DataFrame) -> DataFrame:
    """``(key, size, w0, ..., lang, word, n)`` of all ``phrases``, whose keys are in the table ``frequent``.

    A phrase is spelled at its own place only, so its rows don't grow with the number of
    tasks; texts with equal places may repeat it.  Only phrases of one word have ``lang``
    and ``word``.  Rows without a key hold a number of words of ``lang``.
    """
    at_place = F.col("key").bitwiseXOR(F.shiftleft(F.col("place").cast("long"), 48))
    table = texts.sparkSession.sparkContext.broadcast((frequent, _bit_table(phrases.select(at_place.alias("key")))))
    numbers = ["key", "size", *(f"w{i}" for i in range(longest))]
    columns = [*numbers, "lang", "word", "n"]

    def rows(count: int, **given) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [given.get(c, pa.nulls(count, pa.string() if c in ("lang", "word") else pa.int64())) for c in columns], columns)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.zeros(0, np.uint64)
        for part in slices(batches, "text", TEXT_BYTES):
            texts, words, piece = _read(part)
            sums = pa.table({"lang": part["lang"], "n": np.diff(texts.first)}).group_by("lang").aggregate([("n", "sum")])
            yield rows(len(sums), lang=sums["lang"].combine_chunks(), n=sums["n_sum"].combine_chunks())
            data, fresh = texts.data.tobytes(), []
            known, placed = table.value
            place = _places(texts, words).astype(np.uint64) << np.uint64(48)
            for k in range(1, longest + 1):
                at, keys = _known(words, piece, k, known), run_hashes(words, k)
                at = at[_in_table(keys[at], known)]
                at = at[_in_table(keys[at] ^ place[at], placed)]
                keys, first = np.unique(keys[at], return_index=True)
                new = ~np.isin(keys, told, assume_unique=True)
                keys, at = keys[new], at[first[new]]
                fresh.append(keys)
                given = {f"w{i}": pa.array(words[at + i].view(np.int64)) for i in range(k)}
                if k == 1:
                    letters = [data[a:b].lower() for a, b in zip(texts.starts[at].tolist(), texts.ends[at].tolist())]
                    given |= {"lang": part["lang"].take(pa.array(texts.owner()[at])),
                              "word": pa.array(letters, pa.binary()).cast(pa.string())}
                yield rows(len(at), key=pa.array(keys.view(np.int64)), size=pa.array(np.full(len(at), k)), **given)
            told = np.concatenate([told if len(told) < HELD else told[:0], *fresh])

    types = ", ".join(f"{c} {'string' if c in ('lang', 'word') else 'long'}" for c in columns)
    return texts.mapInArrow(seen, types)


class Trie:
    """Phrases of word keys; child ``c`` of state ``s`` is ``base[s] + c`` if ``check`` there says ``s``."""

    ROOT = 1

    def __init__(self, words: np.ndarray, lengths: np.ndarray, ids: np.ndarray):
        """``words`` holds one phrase after another."""
        self.letters = np.unique(words)
        size = int(lengths.max())
        table = np.zeros((len(lengths), size), np.int64)  # 0: the phrase has ended
        table[np.arange(size) < lengths[:, None]] = np.searchsorted(self.letters, words) + 1
        order = np.lexsort(table.T[::-1])
        table, lengths = table[order], lengths[order]
        self.free = 2 + len(self.letters)  # slots before this one are never given to single children
        self.base = np.zeros(2 * self.free, np.int64)
        self.check = np.full(2 * self.free, -1, np.int64)
        self.check[:2] = -2
        state = np.full(len(table), self.ROOT)
        for level in range(size):
            inside = np.flatnonzero(lengths > level)
            edges, back = np.unique(np.stack([state[inside], table[inside, level]]), axis=1, return_inverse=True)
            state[inside] = self._place(*edges)[back.ravel()]
        self.base, self.check = self.base.astype(np.int32), self.check.astype(np.int32)
        self.ids = np.zeros(len(self.base), np.int64)
        self.ends = np.zeros(len(self.base), bool)
        self.ids[state], self.ends[state] = ids[order], True

    def _grow(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def _place(self, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """New states for sorted edges."""
        states = np.zeros(len(parents), np.int64)
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        n = np.diff(np.append(first, len(parents)))
        start = 1
        for i in np.argsort(-n, kind="stable")[:int((n > 1).sum())]:  # the largest families first
            mine = slice(first[i], first[i] + n[i])
            base, step = start, 0
            self._grow(base + len(self.letters) + 2)
            while (self.check[base + letters[mine]] != -1).any():
                step += 1
                base += 1 + step // 16  # strides widen where slots are dense
                self._grow(base + len(self.letters) + 2)
            if step > 64:
                start = base
            states[mine] = base + letters[mine]
            self.check[states[mine]] = parents[mine]
            self.base[parents[first[i]]] = base
        single = first[n == 1]
        self._grow(self.free + len(single) + int((self.check != -1).sum()) + len(self.letters) + 2)
        slots = self.free + np.flatnonzero(self.check[self.free:] == -1)[:len(single)]
        states[single] = slots
        self.check[slots] = parents[single]
        self.base[parents[single]] = slots - letters[single]
        self._grow(int(self.base.max()) + len(self.letters) + 2)
        return states

    def count(self, words: np.ndarray, piece: np.ndarray, longest: int) -> np.ndarray:
        """How often each state is reached from any position, pieces apart."""
        at = np.minimum(np.searchsorted(self.letters, words), len(self.letters) - 1)
        letters = np.where(self.letters[at] == words, at + 1, 0)
        where, state = np.arange(len(words)), np.full(len(words), self.ROOT)
        total = np.zeros(len(self.base), np.int64)
        for level in range(longest):
            keep = where + level < len(words)
            keep[keep] = piece[where[keep] + level] == piece[where[keep]]
            where, state = where[keep], state[keep]
            to = self.base[state] + letters[where + level]
            keep = self.check[to] == state
            where, state = where[keep], to[keep]
            total += np.bincount(state, minlength=len(total))
        return total


def _count(texts: DataFrame, candidates: DataFrame, longest: int) -> DataFrame:
    """``(key, a)``: how often each candidate occurs."""
    spark = texts.sparkSession
    parts = -(-candidates.count() // MOST_PHRASES)
    counts = []
    for i in range(parts):
        rows = candidates.where(F.pmod("key", F.lit(parts)) == i).toArrow()
        phrases = rows["words"].combine_chunks()
        trie = spark.sparkContext.broadcast(Trie(
            phrases.flatten().to_numpy().view(np.uint64), pc.list_value_length(phrases).to_numpy(), rows["key"].to_numpy()))

        def counted(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(trie.value.base), np.int64)
            for part in slices(batches, "text", TEXT_BYTES):
                _, words, piece = _read(part)
                if len(words):
                    total += trie.value.count(words, piece, longest)
            starts = range(0, len(total), STATES)
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(
                [total[s:s + STATES].tobytes() for s in starts], pa.binary())], ["start", "total"])

        def summed(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            rows = (r for b in batches for r in zip(b["start"].to_pylist(), b["total"].to_pylist()))
            for start, own in groupby(rows, key=lambda r: r[0]):
                total = sum(np.frombuffer(x, np.int64) for _, x in own)
                found = np.flatnonzero(trie.value.ends[start:start + STATES])
                yield pa.RecordBatch.from_arrays([pa.array(trie.value.ids[start + found]), pa.array(total[found])], ["key", "a"])

        counts.append(texts.mapInArrow(counted, "start long, total binary").repartition("start").sortWithinPartitions("start")
                      .mapInArrow(summed, "key long, a long").checkpoint())
        trie.unpersist()
    found = counts[0]
    for more in counts[1:]:
        found = found.union(more)
    return found


def _scored(counts: DataFrame, names: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of phrases that also occur outside longer ones.

    ``counts`` has ``(words, a)`` of all frequent words and phrases.
    """
    ends = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    inner = (counts.where(F.size("words") > 2).select(F.explode(ends).alias("words"), F.col("a").alias("longer"))
             .groupBy("words").agg(F.max("longer").alias("longer")))
    kept = (counts.where(F.size("words") > 1).join(inner, "words", "left").where("longer is null or longer < a")
            .select("words", "a"))
    cuts = (kept.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words))"))
            .join(counts.select(F.col("words").alias("left"), F.col("a").alias("l")), "left")
            .join(counts.select(F.col("words").alias("right"), F.col("a").alias("r")), "right"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x.word)
    spelled = (kept.select("words", F.posexplode("words").alias("i", "key")).join(names, "key")
               .groupBy("words").agg(F.min("lang").alias("lang"), F.array_join(in_order, " ").alias("phrase")))
    # Products may pass 64 bits, but not 38 digits.
    share = F.expr("cast(1000 * cast(a as decimal(38,0)) * n_words as decimal(38,0)) div (cast(l as decimal(38,0)) * r)")
    return (cuts.join(spelled, "words").join(sizes, "lang").withColumn("score", share)
            .groupBy("lang", "phrase", "a", F.col("n_words").alias("n"))
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, and split at
    blanks and tabs; phrases never span a cut.  Null texts are empty and a null
    language is ``und``.  Candidates have 2 to ``longest`` words and occur
    ``a >= least`` times.  Cut in two, a phrase scores ``1000 * a * n / (l * r)``,
    rounded down, with the numbers of its parts and of all words; its weakest cut
    counts.  A phrase that never occurs outside a longer candidate is left out.
    Repeated rows count again; an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    table, keys = None, None
    for k in range(1, longest + 1):
        found = _frequent(texts, k, table, least)
        keys = found if keys is None else keys.union(found)
        bits = _bit_table(found)
        table = bits if table is None else table | bits
        if not bits.any():
            break
    spelled = _spelled(texts, longest, table, keys)
    spelled = spelled.groupBy(*spelled.columns[:-1]).agg(F.sum("n").alias("n")).checkpoint()
    sizes = spelled.where("key is null").select("lang", F.col("n").alias("n_words"))
    candidates = (spelled.join(keys, "key", "left_semi")
                  .withColumn("words", F.slice(F.array(*(f"w{i}" for i in range(longest))), 1, F.col("size").cast("int")))
                  .select("key", "words", "lang", "word").checkpoint())
    names = candidates.where("word is not null").select(F.col("words")[0].alias("key"), "lang", "word")
    if candidates.isEmpty():
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    counts = (candidates.join(_count(texts, candidates.select("key", "words"), longest), "key").select("words", "a")
              .where(F.col("a") >= least).checkpoint())
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(counts, names, sizes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(spark.read.parquet(path_join(data_dir, "documents.parquet")))
