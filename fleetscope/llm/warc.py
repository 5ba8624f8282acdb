"""A content-addressed web archive of WARC records.

The archive is a folder with two Parquet tables. ``payloads`` holds every distinct payload
once, under its SHA-256. ``records`` holds the exact header bytes of every record, WARC and
HTTP, and the SHA-256 of its payload. A join of the two gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: What a revisit record states about its payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of binary ``payload`` in upper-case base 32."""
    digits = F.sha1(payload)
    groups = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]  # 15 hexadecimal digits are 12 of base 32
    base32 = F.concat(*[F.lpad(F.conv(F.substring(digits, at, n), 16, 32), width, "0") for at, n, width in groups])
    return F.translate(base32, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _page_of(header: Column, field: str) -> Column:
    """The page id in a header field that names a record, or null."""
    return F.nullif(F.regexp_extract(header, f"\r\n{field}: <urn:page:(-?[0-9]*)>", 1), F.lit("")).cast("long")


def write_archive(pages: DataFrame, path: str, captured: str, min_payload: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    The payload is the html in UTF-8; null is empty. Of records with equal payloads of at least
    ``min_payload`` bytes, that with the smallest page_id is a response and the others revisit it;
    records with smaller payloads are all responses. ``captured`` is their WARC date. Rows
    repeated with one page_id are records of the same type each; a null page_id is the smallest only
    where a payload has no other. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha256"))
    narrow = page.select("page_id", "url", "sha256", F.octet_length("payload").cast("long").alias("n"),
                         sha1_base32(F.col("payload")).alias("sha1"))
    firsts = narrow.groupBy("sha256").agg(F.min("page_id").alias("first"))

    shared = narrow.join(firsts, "sha256")
    revisit = (F.col("n") >= min_payload) & ~F.col("page_id").eqNullSafe(F.col("first"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("n").cast("string"), F.lit(CRLF * 2))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _uri(F.col("page_id")),
        "WARC-Date": F.lit(captured),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Refers-To": F.when(revisit, _uri(F.col("first"))),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": length.cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # a null value has no line
    header = F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), http)
    shared.select(header.cast("binary").alias("header"), "sha256").write.parquet(f"{path}/records")

    # Copies are dropped before the shuffle already, so a payload that many pages share doesn't fill one task.
    (page.select("sha256", "payload").dropDuplicates(["sha256"])
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, rebuilt, each with its full payload.

    Returns page_id, record_type, refers_to, payload, payload_bytes, payload_digest (SHA-1, base 32)
    and ``record``, the bytes of the WARC record, from which the payload of a response is taken. It is an error if a stored
    payload doesn't match its SHA-256, a record the length in its header, or a payload the digest there. A payload
    of any length is held as one value, up to Spark's 2 GB; an archive of no pages has no records.
    """
    stored = spark.read.schema("sha256 string, payload binary").parquet(f"{path}/payloads")
    verified = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("sha256")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "sha256")))
    records = spark.read.schema("header binary, sha256 string").parquet(f"{path}/records")
    text = F.col("header").cast("string")
    revisit = F.col("record_type") == "revisit"
    rebuilt = records.join(stored.select(verified.alias("sha256"), "payload"), "sha256").withColumn(
        "record_type", F.regexp_extract(text, "\r\nWARC-Type: ([a-z]+)", 1)).withColumn(
        "record", F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit((CRLF * 2).encode())))

    # A record is its WARC header, a blank line, as many bytes as the header says, and two line ends.
    named = F.octet_length(F.substring_index(text, CRLF * 2, 1)) + 4
    said = F.regexp_extract(text, "\r\nContent-Length: ([0-9]+)", 1).cast("long")
    whole = F.when(F.octet_length("record") == named + said + 4, F.col("record")).otherwise(
        F.raise_error(F.concat(F.lit("unexpected length of "), text)))
    body = F.substring(F.col("record"), F.octet_length("header") + 1, F.octet_length("record") - F.octet_length("header") - 4)
    told = F.regexp_extract(text, "\r\nWARC-Payload-Digest: sha1:([A-Z2-7]+)", 1)
    return rebuilt.withColumn("record", whole).withColumn("payload", F.when(revisit, F.col("payload")).otherwise(body)).select(
        _page_of(text, "WARC-Record-ID").alias("page_id"), "record_type", _page_of(text, "WARC-Refers-To").alias("refers_to"), "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(told == sha1_base32(F.col("payload")), told).otherwise(
            F.raise_error(F.concat(F.lit("digest mismatch in "), text))).alias("payload_digest"), "record")
