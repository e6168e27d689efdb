"""WARC archives: writing records, reading them back, and resolving revisits.

An archive is written and read by Spark's text source with the blank line that ends a WARC
record as line separator.  So archives can lie in any store that Spark reaches, a lost task
leaves no partial file, and no task holds more than a record at a time.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.rows import table
from foldwise.workspace import run_dir

#: Ends every record, and every block of headers.
BLANK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Written where a page has no capture date.
DATE = "1970-01-01T00:00:00Z"
MIN_REVISIT_BYTES = 0


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as WARC digests have it."""

    def encode(digests: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in digests:
            yield pa.array([x and b32encode(bytes.fromhex(x)).decode() for x in column.to_pylist()], pa.string())

    encode.__annotations__ = {"digests": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "string")(F.sha1(payload))


def resolve_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Name the original of each record whose payload an archive holds already.

    Adds ``original_id`` to ``records`` (page_id, digest, payload_bytes, ...): the largest page_id
    with an equal payload of at least ``min_bytes`` bytes, or NULL where that is the record
    itself.  Only headers meet by digest; the largest id is found before the shuffle.
    """
    originals = (
        records.filter(F.col("payload_bytes") >= min_bytes).groupBy(F.col("digest").alias("of"))
        .agg(F.max("page_id").alias("original_id"))
    )
    original = F.when(~F.col("original_id").eqNullSafe(F.col("page_id")), F.col("original_id"))
    return records.join(originals, F.col("digest") == F.col("of"), "left").drop("of").withColumn("original_id", original)


def record_id(page_id: Column) -> Column:
    """The same URN for a page on every run."""
    h = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html, digest, payload_bytes, original_id) as WARC files.

    A page with an ``original_id`` becomes a revisit record: headers only, pointing to the original.
    Every other becomes a response record with its whole payload.  Line breaks in a url are
    percent-encoded, since they would end the header.
    """
    crlf, size = F.lit("\r\n"), F.col("payload_bytes").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(BLANK))
    revisit = F.col("original_id").isNotNull()
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    points_to = F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), record_id(F.col("original_id")), crlf)
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), crlf,
        F.lit("WARC-Record-ID: "), record_id(F.col("page_id")), crlf,
        F.lit(f"WARC-Date: {DATE}\r\nWARC-Target-URI: "), url, crlf,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), crlf,
        F.when(revisit, points_to).otherwise(""),
        F.lit("X-Page-ID: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), crlf,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"), F.lit(BLANK),
        http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))),
    )
    pages.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read gzipped WARC files: one row per record with ``headers`` (map, names in lower case) and ``block``.

    The text source cuts at every blank line, also inside a payload.  A task sees a file's pieces
    in order, so it joins them again and takes as many bytes as the record's header says.  A
    file that ends within a record raises an error.
    """
    pieces = spark.read.option("lineSep", BLANK).text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))

    def names(piece: bytes) -> list[tuple[str, str]]:
        lines = [x.partition(":") for x in piece.decode().split("\r\n")[1:] if x]
        return [(name.strip().lower(), value.strip()) for name, _, value in lines]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank, now = BLANK.encode(), None
        headers, parts, missing = None, [], 0
        for batch in batches:
            found, blocks = [], []
            for piece, file in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if file != now and headers is not None:
                    raise ValueError(f"{now} ends within a record")
                now, rest = file, piece.as_py() + blank
                if headers is not None:
                    parts.append(rest[:missing])
                    rest = rest[missing:]
                    missing -= len(parts[-1])
                    if missing:
                        continue
                    found.append(headers)
                    blocks.append(b"".join(parts)[: -len(blank)])
                    headers = None
                if rest.strip():  # else the blank line that a block ending in a line break leaves
                    headers, parts = names(rest), []
                    missing = int(dict(headers)["content-length"]) + len(blank)
            kinds = pa.map_(pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found, kinds), pa.array(blocks, pa.binary())], ["headers", "block"])
        if headers is not None:
            raise ValueError(f"{now} ends within a record")

    return pieces.mapInArrow(parse, "headers map<string, string>, block binary")


def archive_pages(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to deduplicated WARC files below ``path``, which must not exist.

    A NULL html is an empty payload, a NULL page_id an empty header.  Rows that repeat an id and its payload are all responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headers = pages.select("page_id", "url", "html", base32_sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    write_archives(resolve_revisits(headers, min_bytes), path)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record with what it refers to."""
    path = run_dir(spark, "page_archives")
    archive_pages(table(spark, sf_dir, "pages"), path)
    h = F.col("headers")
    http_length = F.regexp_extract(F.col("block").cast("string"), r"(?s)^HTTP/.*?\r\nContent-Length: (\d+)\r\n\r\n", 1)
    records = read_archives(spark, path).select(
        h["x-page-id"].try_cast("long").alias("page_id"), http_length.cast("long").alias("payload_bytes"),
        F.substring_index(h["warc-payload-digest"], ":", -1).alias("payload_digest"), h["warc-type"].alias("record_type"),
        h["warc-record-id"].alias("id"), h["warc-refers-to"].alias("original"),
    )
    responses = records.filter("record_type = 'response'").groupBy("id").agg(F.max("page_id").alias("refers_to"))
    return records.join(responses.withColumnRenamed("id", "original"), "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
