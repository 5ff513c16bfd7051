import glob
import gzip
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from genrelab.llm import archives

#: Made-up pages: line breaks at the edges of chunks, equal payloads, NULL and empty ones, and a payload that looks like an archive.
PAGES = [
    (1, "http://a/1", "x" * 30), (2, "http://a/2", "x" * 30), (3, "http://a/3", "x" * 30), (4, "http://a/4", "y" * 5), (5, "http://a/5", "y" * 5),
    (6, None, None), (7, "http://a/7\r\nWARC-Type: metadata", ""), (8, "http://ü/8", "\r\n\r\n"), (9, "http://a/9", "1234567890123\r\n"),
    (10, "http://a/10", "123456789012345\r\r\n\r\n\n\r"), (11, "http://a/11", "é漢字" * 9), (12, "http://a/12", "WARC/1.1\r\nWARC-Type: response\r\n\r\n0\r\n\r\n"),
    (13, "http://a/13", "abc" * 70_000), (None, "http://a/0", "z" * 40), (None, "http://a/0", "z" * 40)]


def by_page(rows):
    return sorted(rows, key=lambda r: (r[0] or 0, r[1]))


@pytest.mark.parametrize("chunk_bytes", [16, archives.CHUNK_BYTES])
def test_payloads_come_back(spark, tmp_path, chunk_bytes):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, key int").repartition(3)
    archives.write_archives(pages, f"{tmp_path}/w", least_bytes=20, chunk_bytes=chunk_bytes)
    found = archives.read_archives(spark, f"{tmp_path}/w").withColumn("page_id", archives.page_id_of(F.col("record_id"), "long")).withColumn(
        "original", archives.page_id_of(F.col("refers_to"), "long")).collect()
    payloads, wanted = [], []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        wanted.append((page_id, "revisit" if page_id in (1, 2) else "response", 3 if page_id in (1, 2) else None, len(data), sha1(data).hexdigest(),
                       b"" if page_id in (1, 2) else data))
    for r in sorted(found, key=lambda r: (r.record_id, r.chunk)):
        if r.page_id is not None:
            payloads.append(r.data if r.chunk == 0 else payloads.pop() + r.data)
        assert len(r.data) <= chunk_bytes and (r.intact if r.last else r.intact is None)
    ends = sorted((r for r in found if r.last), key=lambda r: r.record_id)
    payloads = {r.page_id: data for r, data in zip([r for r in ends if r.page_id is not None], payloads)}
    assert by_page((r.page_id, r.record_type, r.original, r.payload_bytes, r.payload_digest, payloads.get(r.page_id, b"z" * 40)) for r in ends) == by_page(wanted)


def test_archives_follow_the_format(spark, tmp_path):
    """Reads the archives by Content-Length, as any other tool does."""
    spark.createDataFrame(PAGES, "page_id long, url string, html string").createOrReplaceTempView("pages")
    archives.write_archives(spark.table("pages"), f"{tmp_path}/w", "2020-01-02T03:04:05Z", 20, 16)
    urls = []
    for name in glob.glob(f"{tmp_path}/w/*.gz"):
        left = gzip.open(name).read()
        while left:
            head, _, left = left.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and fields["WARC-Date"] == "2020-01-02T03:04:05Z" and left[size:size + 4] == b"\r\n\r\n"
            assert left[:size].startswith(b"HTTP/1.1 200 OK\r\n")
            urls.append(fields.get("WARC-Target-URI"))
            left = left[size + 4:]
    assert sorted(map(str, urls)) == sorted(str(u and u.replace("\r\n", "%0D%0A")) for _, u, _ in PAGES)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id string, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archives.archived_pages(spark, str(tmp_path)).count() == 0
