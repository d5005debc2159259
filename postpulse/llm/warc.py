"""A web archive that stores every payload once.

Records are written as two Parquet tables: ``records`` has the exact header of each WARC
record and the SHA-256 of its payload, ``payloads`` the compressed bytes of each payload.
Reading joins them again and verifies each payload against its digest.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts
from postpulse.plans.workspace import shared_dir

BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_NEWLINE = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of binary data in upper-case base 32, as WARC headers have it."""

    def letters(digest: Column, at: int) -> list[Column]:
        # Five hex digits, 20 bits, make four letters.
        bits = F.conv(F.substring(digest, at + 1, 5), 16, 10).cast("int")
        return [F.substring(F.lit(BASE_32), F.shiftright(bits, 15 - 5 * i).bitwiseAND(31) + 1, F.lit(1)) for i in range(4)]

    # The array binds the digest, which is then computed once.
    whole = lambda digest: F.concat(*[letter for at in range(0, 40, 5) for letter in letters(digest, at)])
    return F.transform(F.array(F.sha1(data)), whole)[0]


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _header(lines: dict[str, Column]) -> Column:
    """A WARC header; lines whose value is null are left out."""
    named = [F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()]
    return F.concat(F.concat_ws(_NEWLINE, F.lit("WARC/1.1"), *named), F.lit(_NEWLINE * 2))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    packer = zstandard.ZstdCompressor(level=6)
    for batch in batches:
        packed = [packer.compress(p.as_py()) for p in batch["payload"]]
        yield pa.RecordBatch.from_arrays([batch["sha256"], pa.array(packed, pa.binary())], ["sha256", "packed"])


def _unpack(packed: pa.Array, digests: pa.Array) -> pa.Array:
    import zstandard

    unpacker, payloads = zstandard.ZstdDecompressor(), []
    for data, digest in zip(packed.to_pylist(), digests.to_pylist(), strict=True):
        payloads.append(unpacker.decompress(data))
        if hashlib.sha256(payloads[-1]).hexdigest() != digest:
            raise ValueError(f"the payload stored as {digest} has changed")
    return pa.array(payloads, pa.binary())


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_bytes: int = 0
) -> None:
    """Write a record for each page below ``path``, which must not exist.

    Of the pages with equal payloads of at least ``revisit_bytes``, the one with the
    smallest id is a response and the others are revisits that refer to it, rows that repeat
    the id among them. Null pages have an empty payload. Pages without an id refer to the
    response, or are responses if all pages of their payload lack one. Line ends in URLs are
    percent-encoded; a null URL has no header line. Records are dated with the time of writing.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    described = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("sha256")
    )
    packed = described.select("sha256", "payload").mapInArrow(_pack, "sha256 string, packed binary")
    packed.groupBy("sha256").agg(F.any_value("packed").alias("packed")).write.parquet(posixpath.join(path, "payloads"))

    records = described.select("id", "url", "sha256", F.length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    # Equal rows are numbered, so that one of them is the first.
    repeated = records.groupBy(*records.columns).agg(F.count("*").cast("int").alias("_times"))
    records = repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "url", "_copy")
    firsts = records.groupBy("sha256").agg(F.min(order).alias("first"))
    revisit = (F.col("size") >= revisit_bytes) & ~order.eqNullSafe(F.col("first"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = _header(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_name(F.col("id")),
            "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            "WARC-Refers-To": F.when(revisit, _record_name(F.col("first.id"))),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.when(revisit, 0).otherwise(F.col("size")).cast("string"),
        }
    )
    named = records.join(firsts, "sha256").select("id", header.alias("header"), "sha256")
    named.write.parquet(posixpath.join(path, "records"))


def header_value(name: str) -> Column:
    """A field of ``header``, null where it is missing."""
    value = F.regexp_extract("header", rf"\n{name}: ([^\r\n]*)", 1)
    return F.when(F.col("header").contains(f"\n{name}: "), value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``header``, ``sha256`` and ``payload`` of each record below ``path``.

    A revisit has the payload of the record that it refers to. A payload that doesn't match
    its digest ends the job with an error.
    """
    records, payloads = (spark.read.parquet(posixpath.join(path, part)) for part in ("records", "payloads"))
    unpack = F.arrow_udf(_unpack, "binary")
    joined = records.join(payloads, "sha256", "left")
    return joined.select("id", "header", "sha256", unpack("packed", "sha256").alias("payload"))


def record_bytes() -> Column:
    """The exact WARC record: its header, its own block and the closing line ends."""
    block = F.when(header_value("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in the session's shared folder and list the records as read back."""
    path = posixpath.join(shared_dir(spark), f"archive-{uuid.uuid4().hex}")
    pages = texts.read_table(spark, tables_dir, "pages")
    write_archive(pages, path)
    refers_to = F.regexp_extract(header_value("WARC-Refers-To"), "<urn:record:(.*)>", 1)
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        refers_to.cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )
