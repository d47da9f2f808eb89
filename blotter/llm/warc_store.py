"""Content-addressed web archive: record headers and payload bytes kept apart.

Each distinct payload is stored once under its SHA-256 digest. The WARC header of every
record is stored as written, and joins on the digest give the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import shared_dir

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header_value(value: Column) -> Column:
    """A header value on one line: carriage returns and line feeds are percent-encoded."""
    return F.replace(F.replace(F.coalesce(value, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def record_header(captured: str) -> Column:
    """The WARC/1.1 header block of a page record."""
    revisit = F.col("refers_to").isNotNull()
    number = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), number("page_id")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), header_value(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), number("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE + LINE))


def write_archive(pages: DataFrame, folder: str, least_shared: int = 100, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as header and payload tables under ``folder``.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with the smallest
    id is a response and the others are revisits of it; all smaller ones are responses. Null
    html is an empty payload. ``captured`` is the capture time for all records, as the table
    has none. Every row becomes a record: repeats of the first page and pages without an id
    are responses. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    digests = pages.select("page_id", "url", digest, F.octet_length(payload).cast("long").alias("size"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    records = digests.join(firsts, "digest").withColumn(
        "refers_to", F.when((F.col("size") >= least_shared) & (F.col("page_id") != F.col("first")), F.col("first"))
    )
    records.select("page_id", "digest", record_header(captured).alias("header")).write.parquet(f"{folder}/headers")
    pages.select(digest, payload.alias("payload")).dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Join headers and payloads back into records.

    Columns ``page_id``, ``header``, ``payload``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. Sizes and digests are taken from the stored bytes, and a
    payload that does not match the digest it is filed under raises an error.
    """
    own = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(own == F.col("digest"), own).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")).alias("payload_digest"),
    )
    headers = spark.read.parquet(f"{folder}/headers").select(
        F.regexp_extract("header", r"\r\nWARC-Record-ID: <urn:page:(-?\d+)>", 1).try_cast("long").alias("page_id"),
        "header",
        F.regexp_extract("header", r"\r\nWARC-Payload-Digest: sha256:([0-9a-f]+)", 1).alias("digest"),
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
    )
    return headers.join(payloads, "digest").drop("digest")


def archive_round_trip(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Archive pages and read their records back."""
    shared_dir(pages.sparkSession)
    write_archive(pages, folder, **options)
    return read_archive(pages.sparkSession, folder)
