"""Archives give back every page, are deterministic and point revisits at the first copy."""

import base64
import hashlib

from caixa.sources.files import open_file
from caixa.llm.warc import read_archives, write_archives


def test_round_trip(spark, scratch):
    # Made-up pages with copies, nulls and odd addresses.
    htmls = ["<p>same</p>", None, "", "é 漢字\r\n\r\nWARC/1.1", "<p>same</p>", "x" * 100_000]
    rows = [(3 * i, f"http://example.com/{i} é\r\nX: y" if i % 5 else None, htmls[i % 6] if i % 7 else f"own {i}", "c")
            for i in range(100)] + [(None, None, "<p>same</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, part string")
    write = dict(file_bytes=2000, task_bytes=200_000)
    manifest = write_archives(pages, scratch + "/a", **write)
    got = {r["page_id"]: r for r in read_archives(manifest, scratch + "/a").collect()}
    assert len(got) == len(rows)
    first = {}
    for page, _, html, _ in sorted(rows[:-1]):
        first.setdefault((html or "").encode(), page)
    for page, _, html, _ in rows:
        data, r = (html or "").encode(), got[page]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = page is not None and first[data] != page
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[data]) if again else ("response", None))

    files = sorted(r["file"] for r in manifest.collect())
    assert len(files) > 3
    second = write_archives(pages.repartition(7), scratch + "/b", **write)
    assert files == sorted(r["file"] for r in second.collect())
    for name in files:
        with open_file(scratch + "/a", name) as a, open_file(scratch + "/b", name) as b:
            assert a.read() == b.read()


def test_small_payloads_stay_responses_and_no_rows(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    read = read_archives(write_archives(pages, scratch + "/a", least_bytes=3), scratch + "/a")
    assert [r["record_type"] for r in read.collect()] == ["response"] * 3
    assert read_archives(write_archives(pages.limit(0), scratch + "/b"), scratch + "/b").count() == 0


def test_ranges_stay_small_beside_outlying_ids_and_rows_without_one(spark, scratch):
    # Made-up pages of 1000 bytes each.
    ids = [*range(300), -(1 << 62), 1 << 60, (1 << 63) - 1, *[None] * 100]
    pages = spark.createDataFrame([(x, f"u{i}", f"{i:04}" * 250) for i, x in enumerate(ids)],
                                  "page_id long, url string, html string")
    manifest = write_archives(pages, scratch + "/a", task_bytes=20_000)
    records = [r["records"] for r in manifest.collect()]
    assert sum(records) == len(ids) and max(records) <= 45 and len(records) >= 19
    found = [r["page_id"] for r in read_archives(manifest, scratch + "/a").collect()]
    assert sorted(found, key=str) == sorted(ids, key=str)
