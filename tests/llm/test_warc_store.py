import base64
import hashlib
from datetime import datetime, timezone

import pytest

from reviewlens.llm.warc_store import archive_index, read_payloads, read_records, whole_records, write_archive

SCHEMA = "page_id long, url string, html string, extra string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(rows, least=0):
    first = {}
    for page_id, _, html, _ in rows:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    found = []
    for page_id, _, html, _ in rows:
        size = len((html or "").encode())
        again = size >= least and page_id != first[html or ""]
        found.append((page_id, size, digest(html), "revisit" if again else "response", first[html or ""] if again else None))
    return sorted(found, key=str)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    rows = [(3, "http://a/", "<p>x</p>", "e"), (1, "http://b/", "<p>x</p>", "e"), (2, None, None, None), (4, "u\r\nX: y", "", "e"),
            (5, "http://c/", "É\r\n\r\n" * 50, "e"), (-6, "http://d/", "É\r\n\r\n" * 50, "e"), (7, "http://a/", "<P>x</P>", "e"),
            (7, "http://a/", "<P>x</P>", "e")] + [(i, "hot", "same page", "e") for i in range(100, 300)]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, SCHEMA), path, least)
    assert sorted(map(tuple, archive_index(spark, path).collect()), key=str) == expected(rows, least)
    records = read_records(spark, path).collect()
    assert sorted((r.page_id, bytes(r.payload)) for r in records) == sorted((i, (h or "").encode()) for i, _, h, _ in rows)
    assert all(r.header.startswith("WARC/1.1\r\n") and r.header.endswith("\r\n\r\n") for r in records)
    assert spark.read.parquet(f"{path}/payloads").count() == len({h or "" for _, _, h, _ in rows})


def parsed(stream):
    """(headers, block) of every record in the bytes of a WARC file."""
    while stream:
        head, rest = stream.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.1" and rest[size:size + 4] == b"\r\n\r\n"
        yield headers, rest[:size]
        stream = rest[size + 4:]


def test_records_make_a_warc_file(spark, tmp_path):
    rows = [(1, "http://a/É", "É\r\n\r\nWARC/1.1\r\n", "e"), (2, "http://b/", "É\r\n\r\nWARC/1.1\r\n", "e"), (3, None, None, "e")]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, SCHEMA), path, captured=datetime(2020, 2, 3, 4, 5, 6, tzinfo=timezone.utc))
    records = list(parsed(b"".join(bytes(r.record) for r in whole_records(spark, path).orderBy("page_id").collect())))
    assert [block for _, block in records] == [rows[0][2].encode(), b"", b""]
    assert [h["WARC-Type"] for h, _ in records] == ["response", "revisit", "response"]
    assert [h["WARC-Target-URI"] for h, _ in records] == ["http://a/É", "http://b/", ""]
    assert records[1][0]["WARC-Refers-To"] == records[0][0]["WARC-Record-ID"]
    assert {h["WARC-Date"] for h, _ in records} == {"2020-02-03T04:05:06Z"}
    assert [h["WARC-Payload-Digest"] for h, _ in records] == [f"sha1:{digest(html)}" for *_, html, _ in rows]


def test_damaged_payload_is_reported(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([(1, "u", "text", "e")], SCHEMA), path)
    # Made-up damage: the stored payload no longer has the digest it is filed under.
    spark.createDataFrame([("0" * 64, bytearray(b"other"))], "digest string, payload binary").write.mode("append").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="does not match"):
        read_payloads(spark, path).collect()


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([], SCHEMA), path)
    assert archive_index(spark, path).collect() == []
