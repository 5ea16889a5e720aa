"""Web archives: a deterministic sharded writer, and its reader.

Pages are sorted by id into ranges of about equal payload, cut by sums over the
table, so the same pages always give the same files.  Each task writes its
range in order and starts a new file once the compressed size reaches the
limit.  All headers and digests are made anew.  A payload that occurred with a
smaller id is written as a revisit of that record, without the payload.

Files appear under their names only when complete (see ``files``), and the
manifest lists the files that count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.sources.files import new_file, open_file
from caixa.session import fresh_work_dir, path_join

#: Compressed bytes after which a new file starts, and payload of a task.
FILE_BYTES = 256 << 20
TASK_BYTES = 16 << 20
#: The driver sees sums over about so many id steps at a time, as a power of two.
STEPS_POWER = 12
#: Larger tables have larger ranges instead of more.
MOST_RANGES = 50_000
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'page:{page}')}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response, or a revisit of page ``refers_to`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", record_id(page)), ("WARC-Date", DATE),
            ("WARC-Target-URI", quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~")),
            ("Content-Type", "application/http;msgtype=response"),
            ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
            ("Content-Length", str(len(block)))]
    if page is not None:
        head.append(("WARC-Page-ID", str(page)))
    if refers_to is not None:
        head += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to)),
                 ("WARC-Refers-To-Page-ID", str(refers_to))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return text.encode() + block + b"\r\n\r\n"


def _step(power: int) -> Column:
    """The number of an id's step, of ``2 ** power`` ids."""
    return F.shiftright("page_id", power)


def _ranges(sizes: DataFrame, task_bytes: int) -> tuple[list[tuple[int, DataFrame]], int, int]:
    """Ranges of ids with payloads of about ``task_bytes``: ``(power, (step, part))`` for steps of each size.

    Also their number, and that of further parts for rows without an id.

    Payloads are summed in equal steps of ids.  A step that holds too much is
    divided into smaller ones, down to single ids, so ranges don't depend on how ids
    are spread.
    """
    low, high = sizes.agg(F.min("page_id"), F.max("page_id")).first()
    power = 0 if low is None else max(0, (high - low).bit_length() - STEPS_POWER)
    rows, pieces, most, spread = sizes, [], None, 0
    while True:
        sums = {r["step"]: r["n"] for r in rows.groupBy(_step(power).alias("step")).agg(F.sum("n").alias("n")).collect()}
        if most is None:  # the first sums are those of the whole table
            most = max(task_bytes, sum(sums.values()) // MOST_RANGES)
            spread = 1 + sums.pop(None) // most if None in sums else 0
        heavy = [step for step, n in sums.items() if n > most and power]
        pieces += [(step << power, power, n) for step, n in sums.items() if n <= most or not power]
        if not heavy:
            break
        inside = F.broadcast(sizes.sparkSession.createDataFrame([(x,) for x in heavy], "step long"))  # at most MOST_RANGES
        rows = sizes.join(inside, _step(power) == F.col("step"), "left_semi")
        power = max(0, power - max(4, STEPS_POWER - len(heavy).bit_length()))
    part, held, parts = 0, 0, {}
    for start, size, n in sorted(pieces):
        if held and held + n > most:
            part, held = part + 1, 0
        held += n
        parts.setdefault(size, []).append((start >> size, part))
    return [(size, sizes.sparkSession.createDataFrame(x, "step long, part int")) for size, x in parts.items()], part + 1, spread


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                   html: str = "html", file_bytes: int = FILE_BYTES, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` to gzipped WARC files in ``folder``; returns the manifest.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    smallest id is the response and the others revisit it.  A null ``html`` is
    an empty payload and a null ``url`` becomes ``about:blank``.  Rows without
    an id, and repeated rows of the smallest id, are responses.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    short = rows.select("page_id", F.octet_length("payload").alias("n"), F.sha1("payload").alias("digest"))
    first = (short.where("page_id is not null").where(F.col("n") >= least_bytes)
             .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    # Where a page revisits another, a row that says so sorts just before the page's own.
    revisits = (short.join(first, "digest").where(F.col("page_id") > F.col("first"))
                .select("page_id", F.lit(None).cast("string").alias("url"), F.unhex("digest").alias("payload"),
                        F.col("first").alias("refers_to")).distinct())
    steps, ranges, spread = _ranges(short, task_bytes)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, int] = {}
        now, n, done = None, 0, []
        lines = (x for b in batches for x in zip(*(b[c].to_pylist() for c in
                                                   ("part", "page_id", "url", "payload", "refers_to"))))
        line = next(lines, None)
        while line is not None:
            part, records, size, name = line[0], 0, 0, f"pages-{line[0]:06d}-{n:04d}.warc.gz"
            with new_file(folder, name) as out:
                while line is not None and line[0] == part and size < file_bytes:
                    _, page, at, payload, refers_to = line
                    if page != now:
                        known, now = {}, page
                    if refers_to is not None:
                        known[payload] = refers_to
                    else:
                        to = known.get(hashlib.sha1(payload).digest()) if known else None
                        data = gzip.compress(record(page, at, payload, to), 6, mtime=0)
                        out.write(data)
                        records, size = records + 1, size + len(data)
                    line = next(lines, None)
            done.append((name, records, size))
            n = n + 1 if line is not None and line[0] == part else 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["file", "records", "bytes"])

    placed = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits)
    part = F.when(F.col("page_id").isNull(), ranges + F.pmod(F.xxhash64("url", "payload"), F.lit(max(1, spread))))
    for power, known in steps:
        known = known.select(F.col("step").alias(f"step_{power}"), F.col("part").alias(f"part_{power}"))
        placed = placed.join(F.broadcast(known), _step(power) == F.col(f"step_{power}"), "left")
        part = F.coalesce(part, f"part_{power}")
    (placed.select(part.cast("int").alias("part"), "page_id", "url", "payload", "refers_to")
     .repartitionById(ranges + spread, "part")
     .sortWithinPartitions("part", F.col("page_id").asc_nulls_first(), F.col("refers_to").asc_nulls_last(),
                           "url", "payload")
     .mapInArrow(written, "file string, records long, bytes long")
     .write.parquet(path_join(folder, "manifest")))
    return spark.read.parquet(path_join(folder, "manifest"))


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped WARC file, one record in memory at a time."""
    data = stream.read(1 << 20)
    while data:
        member, out = zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            out.append(member.decompress(data))
            data = member.unused_data or (b"" if member.eof else stream.read(1 << 20))
        data = data or stream.read(1 << 20)
        head, _, rest = b"".join(out).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to)`` of every record.

    A response whose payload does not match its digest fails the read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)], names)

        for b in batches:
            for name in b["file"].to_pylist():
                found = []
                with open_file(folder, name) as f:
                    for head, block in records_in(f):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        told, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        if kind == "response" and (len(payload) != size or digest(payload) != told):
                            raise ValueError(f"{name}: {head['WARC-Record-ID']} is damaged")
                        page, to = head.get("WARC-Page-ID"), head.get("WARC-Refers-To-Page-ID")
                        found.append((page and int(page), head["WARC-Target-URI"], size, told, kind, to and int(to)))
                        if len(found) == 5000:
                            yield batch(found)
                            found = []
                if found:
                    yield batch(found)

    files = max(1, manifest.count())
    return manifest.select("file").repartition(files, "file").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def web_archives_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every page to web archives and read them back."""
    folder = out_dir or fresh_work_dir(spark, "archives")
    manifest = write_archives(spark.read.parquet(path_join(data_dir, "pages.parquet")), folder)
    return read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
