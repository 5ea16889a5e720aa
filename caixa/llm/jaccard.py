"""N-gram Jaccard join by T-occurrence search.

Documents link when their sets of word shingles overlap enough.  A partner of a
document with ``n`` shingles holds at least ``T`` of them, ``T`` being the
required share of ``n``; an inverted index answers "who occurs in ``T`` of these
lists?".  As in DivideSkip, the short lists are merged and counted, and the
longest are only probed, by binary search, for the few that may still reach
``T``.  Common passages make long lists, so they cost next to nothing.

To search in many tasks, documents that can link must meet:

1. *Filter.*  Of two linked documents' smallest shingle hashes, several agree.
   Documents whose smallest hashes occur nowhere else are done.
2. *Clusters.*  Sort each remaining document's shingles from rare to common:
   linked documents share one of the first ``n - T + 1``.  Documents connected
   by such shingles form a cluster; equal sets count as one document.
3. *Search.*  A cluster is searched by blocks of bounded size.  First every
   document meets its own block and the cluster's first; in a group of near
   copies that connects nearly all.  Then documents outside the cluster's main
   component, usually few, meet all others.

Two documents in one component need not be compared, so what is returned is a
link or two for each document, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.llm.words import Words, mix, run_hashes, slices, split_words
from caixa.operators.graph import connected_components, link_components
from caixa.session import checkpoint_dir, path_join

#: Documents that a task indexes at a time.
BLOCK = 4000
#: Ids of candidates that are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000


def shingle_sets(w: Words, k: int) -> list[np.ndarray]:
    """Each text's distinct ``k``-word shingles as sorted hashes; A-Z count as a-z."""
    words = w.hashes(lower=True)
    runs = run_hashes(words, k)
    found = []
    for a, b in zip(w.first.tolist(), w.first[1:].tolist()):
        if b - a >= k:
            found.append(np.unique(runs[a:b - k + 1]))
        elif b > a:  # a short text is one shingle, which no longer text has
            found.append(run_hashes(words[a:b], b - a) ^ mix(np.array([b - a], np.uint64)))
        else:
            found.append(words[:0])
    return found


class Overlap:
    """How much two sets of given sizes must share for a similarity of ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent

    def least(self, n: int) -> int:
        """Shared shingles of a set of ``n`` with any partner."""
        return -(-n * self.percent // 100)

    def agreeing(self, n: int) -> int:
        """Shingles on which the starts of two linked sets agree, by the smaller set."""
        return 1 + n // 10

    def start(self, n: int) -> int:
        return n - self.least(n) + self.agreeing(n)


def _candidates(rows: DataFrame, k: int, need: Overlap) -> DataFrame:
    """``id`` of each document whose smallest hashes agree often enough with those of others."""
    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(split_words(part["text"]), k)
            key = part["id"].to_numpy()
            starts = [s[:need.start(len(s))] for s in sets]
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in starts])
            token, at, count = np.unique(np.concatenate(starts), return_inverse=True, return_counts=True)
            # What repeats within these texts is settled here; one row tells others of it.
            shared = np.bincount(owner[count[at] > 1], minlength=len(sets))
            full = np.array([len(s) > 0 for s in sets])
            goal = np.array([need.agreeing(need.least(len(s))) for s in sets])
            doc = np.zeros(len(token), np.int64)
            doc[at] = key[owner]
            lone = count == 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([token.view(np.int64), key[full]])),
                 pa.array(np.concatenate([doc, key[full]]), mask=np.concatenate([~lone, np.zeros(full.sum(), bool)])),
                 pa.array(np.concatenate([np.zeros(len(token), np.int32), shared[full].astype(np.int32)])),
                 pa.array(np.concatenate([np.zeros(len(token), np.int32), goal[full].astype(np.int32)]))],
                ["token", "id", "shared", "goal"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = None, None  # the last token, and its document while that is the only one
        for b in batches:
            goal, shared = b["goal"].to_numpy(), b["shared"].to_numpy()
            doc = b["id"].fill_null(0).to_numpy()
            listed, known = goal == 0, b["id"].is_valid().to_numpy(zero_copy_only=False)
            docs, hits = [doc[~listed]], [shared[~listed]]
            goals = pa.array(goal[~listed])
            token, doc, known = b["token"].to_numpy()[listed], doc[listed], known[listed]
            if len(token):
                same = np.zeros(len(token) + 1, bool)
                same[1:-1] = token[1:] == token[:-1]
                same[0] = last is not None and token[0] == last
                again = doc[(same[:-1] | same[1:]) & known]
                if same[0] and waiting is not None:
                    again = np.append(again, waiting)
                again, n = np.unique(again, return_counts=True)
                docs.append(again)
                hits.append(n)
                last, waiting = token[-1], int(doc[-1]) if known[-1] and not same[-2] else None
            docs = np.concatenate(docs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(np.concatenate(hits).astype(np.int64)),
                 pa.concat_arrays([goals, pa.nulls(len(docs) - len(goals), pa.int32())])], ["id", "shared", "goal"])

    return (rows.select("id", "text").mapInArrow(started, "token long, id long, shared int, goal int")
            .repartition("token").sortWithinPartitions("token").mapInArrow(matched, "id long, shared long, goal int")
            .groupBy("id").agg(F.sum("shared").alias("shared"), F.min("goal").alias("goal"))
            .where("shared >= goal").select("id"))


class Index:
    """Inverted lists over sets of shingles, and which of the sets are known to be connected."""

    def __init__(self, sets: list[np.ndarray], need: Overlap):
        self.need = need
        self.size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.size)
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")  # so each list is sorted by document
        self.lists = owner[order]
        self.tokens, first = np.unique(tokens[order], return_index=True)
        self.first = np.append(first, len(order))
        self.root = np.arange(len(sets))

    def partners(self, tokens: np.ndarray, known: int | None = None) -> int | None:
        """Connect all sets that link with ``tokens``; returns one of them.

        ``known`` is the number of a set of the index itself: only sets before it count.
        """
        n, least = len(tokens), self.need.least(len(tokens))
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        at = at[self.tokens[at] == tokens]
        if len(at) < least:
            return None
        at = at[np.argsort(self.first[at + 1] - self.first[at], kind="stable")]
        # All but T - 1 lists could be merged; merging a few more leaves fewer to probe.
        short = at[:len(at) - least + 1 + least // 8]
        long = at[len(short):]
        merged = np.concatenate([self.lists[a:b] for a, b in zip(self.first[short], self.first[short + 1])])
        count = np.bincount(merged, minlength=len(self.size))
        maybe = count >= max(1, least - len(long))
        maybe &= (self.size >= least) & (self.need.percent * self.size <= 100 * n)
        if known is not None:
            maybe[known:] = False
        left = np.flatnonzero(maybe)
        left = left[np.argsort(-count[left], kind="stable")]
        found, step = None, 4
        while len(left):
            some, left = left[:step], left[step:]
            shared = count[some].copy()
            for a, b in zip(self.first[long], self.first[long + 1]):
                one = self.lists[a:b]
                shared += one[np.minimum(np.searchsorted(one, some), len(one) - 1)] == some
            some = some[100 * shared >= self.need.percent * (n + self.size[some] - shared)]
            if len(some):
                found = int(some[0]) if found is None else found
                joined = np.isin(self.root, self.root[np.append(some, found)])
                self.root[joined] = self.root[joined].min()
                left = left[self.root[left] != self.root[found]]
            step *= 4
        return found

    def connect(self, a: int, b: int) -> None:
        both = (self.root == self.root[a]) | (self.root == self.root[b])
        self.root[both] = self.root[both].min()


def _search(rows: DataFrame, need: Overlap) -> DataFrame:
    """Links among ``rows`` of ``(cluster, part, guest, id, set)`` that share cluster and part.

    Every row meets those that are not guests.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (x for b in batches for x in zip(*(b[c].to_pylist() for c in ("cluster", "part", "guest", "id", "set"))))
        for _, group in groupby(lines, key=lambda x: x[:2]):
            index, ids, sets, links = None, [], [], []
            for _, _, guest, doc, data in group:
                if not guest:
                    ids.append(doc)
                    sets.append(np.frombuffer(data, np.uint64))
                    continue
                if not ids:
                    break
                index = index or _connected(sets, need)
                to = index.partners(np.frombuffer(data, np.uint64))
                if to is not None:
                    links.append((doc, ids[to]))
            if len(ids) > 1:
                index = index or _connected(sets, need)
            if index:
                links += [(ids[i], ids[r]) for i, r in enumerate(index.root.tolist()) if i != r]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    return (rows.repartition("cluster", "part").sortWithinPartitions("cluster", "part", "guest")
            .mapInArrow(found, "a long, b long"))


def _connected(sets: list[np.ndarray], need: Overlap) -> Index:
    index = Index(sets, need)
    for i, s in enumerate(sets):
        to = index.partners(s, known=i)
        if to is not None:
            index.connect(i, to)
    return index


def _clusters(sets: DataFrame, need: Overlap) -> DataFrame:
    """``(id, cluster)`` of ``(id, set)`` that share one of their rarest shingles with another."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, data in zip(b["id"].to_pylist(), b["set"].to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(data) // 8, doc)), pa.array(np.frombuffer(data, np.int64))], ["id", "token"])

    lists = sets.select("id", "set").mapInArrow(listed, "id long, token long")
    common = lists.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # Shingles of one document only come first in its order and connect nothing.
    shared = (lists.join(common, "token").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
              .join(sets.select("id", (F.octet_length("set") / 8).alias("n")), "id"))
    rare = (F.col("n") - F.ceil(F.col("n") * need.percent / 100) + 1) - (F.col("n") - F.size("shared"))
    edges = (shared.withColumn("rare", rare.cast("int")).where("rare > 0")
             .select("id", F.explode(F.expr("slice(shared, 1, rare)")).alias("x"))
             .select("id", F.col("x.token").alias("token")).checkpoint())
    return connected_components(edges.select("id"), edges, "id", "token").withColumnRenamed("component", "cluster")


def near_documents(docs: DataFrame, percent: int = 80, k: int = 5, doc_id: str = "doc_id", text: str = "text",
                   block: int = BLOCK) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Rows link when the Jaccard similarity of their ``k``-word shingles is at
    least ``percent``.  A text of fewer words is one shingle; a text without
    words, or null, links with nothing.  Rows with one id share a component.
    Rows without an id link with nothing and have no component.
    """
    need = Overlap(percent)
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    known = rows.where("id is not null")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()  # copies need not carry the set again
        for part in slices(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(split_words(part["text"]), k)]
            keys = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
            sets = [None if key in sent or sent.add(key) else s for key, s in zip(keys, sets)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(keys, pa.binary()), pa.array(sets, pa.binary())],
                                             ["id", "key", "set"])

    candidates = _candidates(known, k, need).checkpoint()
    if candidates.count() <= MOST_BROADCAST:
        candidates = F.broadcast(candidates)  # spares a shuffle of all texts
    found = (known.join(candidates, "id", "left_semi")
             .mapInArrow(kept, "id long, key binary, set binary").checkpoint())
    sets = found.groupBy("key").agg(F.min("id").alias("id"), F.first("set", ignorenulls=True).alias("set")).checkpoint()
    copies = (found.select("id", "key").join(sets.select("key", F.col("id").alias("b")), "key")
              .select(F.col("id").alias("a"), "b").where("a != b"))

    clusters = _clusters(sets, need).checkpoint()
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"),
                                            F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    placed = (clusters.join(sizes, "cluster")
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
              .join(sets.select("id", "set"), "id").checkpoint())
    home = placed.select("cluster", F.col("own").alias("part"), F.lit(False).alias("guest"), "id", "set")
    guests = placed.where("own > 0").select("cluster", F.lit(0).alias("part"), F.lit(True).alias("guest"), "id", "set")
    links = _search(home.unionByName(guests), need).unionByName(copies).checkpoint()

    large = placed.where("parts > 1")
    if large.limit(1).count():
        links = links.unionByName(_search(_strays(large, links, block), need)).checkpoint()
    component = link_components(links).withColumnRenamed("node", "id")

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n = [len(s) for s in shingle_sets(split_words(part["text"]), k)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(n, pa.int64())], ["id", "n_shingles"])

    return (rows.mapInArrow(sized, "id long, n_shingles long").join(component, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def _strays(large: DataFrame, links: DataFrame, block: int) -> DataFrame:
    """What is left to compare in clusters of several blocks: documents outside the main component, with all."""
    component = link_components(links).withColumnRenamed("node", "id")
    known = large.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = (known.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"))
            .select("cluster", F.col("main.component").alias("main"),
                    F.ceil((F.col("all") - F.col("main.n")) / block).cast("int").alias("blocks")).where("blocks > 0"))
    known = known.drop("parts").join(main, "cluster")
    stray = F.col("component") != F.col("main")
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    home = known.where(stray).select("cluster", own.alias("part"), F.lit(False).alias("guest"), "id", "set")
    # Strays are guests of blocks before their own, all others of every block.
    guests = (known.withColumn("until", F.when(stray, own).otherwise(F.col("blocks"))).where("until > 0")
              .select("cluster", F.explode(F.expr("sequence(0, until - 1)")).alias("part"), F.lit(True).alias("guest"),
                      "id", "set"))
    return home.unionByName(guests)


def one_of_each(docs: DataFrame, percent: int = 80, k: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near copies: of each group exactly one row stays, that with the smallest id.

    Texts alone decide which rows are copies, so rows without an id and
    repeated rows count as well, and different texts under one id both stay.
    Texts without words have no copies but rows that repeat their id too.
    """
    checkpoint_dir(docs.sparkSession)
    known, body = docs[doc_id], docs[text]
    # 64 bits that owe nothing to the row's number, to tell if two rows got the same one.
    proof = F.hash(known, body).cast("long") * F.lit(1 << 32) + F.crc32(body.cast("binary"))
    seed = 0
    while True:
        number = F.xxhash64(F.lit(seed), F.coalesce(known.cast("string"), F.lit("")), body)
        rows = (docs.select(number.alias("row"), known.alias("known"), F.coalesce(proof, F.lit(0)).alias("proof"))
                .groupBy("row").agg(F.min("known").alias("known"), F.count(F.lit(1)).alias("n"),
                                    F.min("proof").alias("low"), F.max("proof").alias("high")).checkpoint())
        if not rows.where("low != high").limit(1).count():
            break
        seed += 1

    found = near_documents(docs.select(number.alias("row"), body.alias("text")), percent, k, "row", "text")
    grouped = found.select(F.col("doc_id").alias("row"), "component_id").distinct().join(rows, "row").checkpoint()
    first = (grouped.groupBy("component_id").agg(F.min(F.struct(F.col("known").isNull(), "known", "row")).alias("first"))
             .select(F.col("first.row").alias("row")))

    def listed(numbers: DataFrame) -> DataFrame:
        numbers = numbers.select("row").checkpoint()
        return F.broadcast(numbers) if numbers.count() <= MOST_BROADCAST else numbers

    gone = listed(grouped.join(first, "row", "left_anti"))
    single = docs.join(gone, number == gone["row"], "left_anti")
    again = rows.where("n > 1")
    if not again.limit(1).count():
        return single
    again = listed(again)
    return (single.join(again, number == again["row"], "left_anti")
            .unionByName(single.join(again, number == again["row"], "left_semi").dropDuplicates([doc_id, text])))


def near_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their five-word shingles."""
    return near_documents(spark.read.parquet(path_join(data_dir, "documents.parquet")))
