"""A content-addressed store for web archive records.

Payload bytes are stored once, under their SHA-256 digest. The exact header
block of every record is stored apart from them and names that digest. A record
is rebuilt by joining the two, and every payload is checked against its digest
when it is read. Both parts are Parquet tables, so Spark writes and reads them
wherever it can reach storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32_VALUES = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 digest, as archive headers state it: 20 bits become four letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), BASE32_VALUES, BASE32_LETTERS)


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, captured: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    ``captured`` is the time that all records state, by default now.

    Among records with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the smallest page_id is a ``response`` and the others are
    ``revisit`` records that refer to it. Smaller payloads are always
    responses. NULL html is an empty payload; line breaks in a url are
    percent-encoded in its header. Rows that repeat a page_id and its payload
    are written as equal records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("bytes"),
        base32_sha1(F.col("payload")).alias("sha1"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    records = rows.join(firsts, "digest")
    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_uri(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri,
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            _record_uri(F.col("first_id")))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.lit("\r\nContent-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string"),
        F.lit("\r\n\r\n"))
    records.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")

    # The first page of each digest brings the payload. Rows that repeat an id and its payload would
    # bring it twice; the join has already put them into one partition.
    keys = [F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id"), "digest"]
    bodies = pages.select("page_id", payload.alias("payload"), F.sha2(payload, 256).alias("digest")).select(*keys, "payload")
    owners = firsts.select(F.coalesce(F.col("first_id").cast("string"), F.lit("")).alias("id"), "digest")
    bodies.join(owners, ["id", "digest"]).dropDuplicates(["id", "digest"]).select("digest", "payload").write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads (digest, payload); a payload that does not match its digest fails the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    wrong = F.raise_error(F.concat(F.lit("payload does not match digest "), F.col("digest")))
    return stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                             .otherwise(wrong.cast("binary")))


def header_field(name: str) -> Column:
    """A field of the exact header block; NULL where it is absent."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, header, digest and the full payload, for revisits too."""
    return spark.read.parquet(f"{path}/headers").join(read_payloads(spark, path), "digest")


def whole_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record): the bytes of each record, which one after the other make a WARC file.

    A revisit has no block of its own, as its header says; its payload is that of the record it refers to.
    """
    block = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return read_records(spark, path).select(
        "page_id", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Size and digest come from the stored payload. They are computed once for
    each payload, before the join, so payload bytes stay where they are read.
    """
    payloads = read_payloads(spark, path).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    target = F.regexp_extract(header_field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return (spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", header_field("WARC-Type").alias("record_type"),
        F.when(target != "", target).cast("long").alias("refers_to")))
