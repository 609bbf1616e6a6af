"""Web pages written to and read from WARC 1.1 files.

Writing: each page is an HTTP response in chunked transfer encoding.  Of pages
with equal payloads the one with the largest page_id is stored, the others
become revisit records that refer to it; small payloads are always stored.
Every row has a record of its own.  Rows may share a page_id: of such rows with
equal payloads the first by url counts as the one stored, and NULL is a page_id
like any other, except that no page refers to it.
Records longer than a segment are cut into continuation records.

Reading: every file is parsed record by record.  The segments of a cut record
are brought together by the id of its first segment, put in order of their
numbers and checked against the stated total length; then the chunked encoding
is taken off.

Files hold a bounded number of records of bounded size, so one task can hold a
file whole.  A NULL payload is stored as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesyard.llm.stored import new_folder, stored

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4096
FILE_RECORDS = 1000
REVISIT_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PARSED = ("record_id string, page_id bigint, url string, digest string, refers_to bigint, segment int, total bigint, "
           "block binary")


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunked transfer encoding."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer encoding; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is shorter than its stated size")
        at = end + 2 + size + 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the blank lines that end it."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations; ``name`` is unique to it."""
    uri = None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    about = {"WARC-Record-ID": f"<{name}>", "WARC-Date": DATE, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", **about, "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _PROFILE}, b"")
        return
    block = _HTTP + to_chunks(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    kind = {"Content-Type": "application/http; msgtype=response"}
    if len(parts) == 1:
        yield record({"WARC-Type": "response", **about, **kind}, block)
        return
    yield record({"WARC-Type": "response", **about, **kind, "WARC-Segment-Number": 1}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", **about, "WARC-Record-ID": f"<{name}:{n}>", "WARC-Segment-Number": n,
                      "WARC-Segment-Origin-ID": f"<{name}>",
                      "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
        size = int(headers["content-length"])
        if not lines[0].startswith("WARC/") or data[end + 4 + size:end + 8 + size] != b"\r\n\r\n":
            raise ValueError(f"no valid record at byte {at}")
        yield headers, data[end + 4:end + 4 + size]
        at = end + 8 + size


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = zip(b["name"], b["url"], b["html"], b["digest"], b["refers_to"], strict=True)
        yield pd.DataFrame({"record": [r for name, url, html, digest, to in rows
                                       for r in page_records(name, url, html.encode(), digest, to)]})


def _page(urn: str | None) -> int | None:
    page = urn.strip("<>").split(":")[2] if urn else ""
    return int(page) if page else None


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for data in b["content"]:
            rows = []
            for h, block in parse_records(data):
                segment, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
                rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]), _page(h["warc-record-id"]),
                             h.get("warc-target-uri"), h["warc-payload-digest"].removeprefix("sha1:"), _page(h.get("warc-refers-to")),
                             segment and int(segment), total and int(total), block))
            out = pd.DataFrame(rows, columns=["record_id", "page_id", "url", "digest", "refers_to", "segment", "total", "block"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64", "segment": "Int32", "total": "Int64"})


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """The whole record of one origin id, from its segments in any order; repeated segments count once."""
    rows = rows.drop_duplicates("segment").sort_values("segment")
    block, total = b"".join(rows["block"]), rows["total"].max()
    if list(rows["segment"]) != list(range(1, len(rows) + 1)) or pd.isna(total) or len(block) != total:
        raise ValueError(f"segments of {rows['record_id'].iloc[0]} are missing or do not add up to the stated length")
    return rows.iloc[:1].assign(block=[block], total=total)


def _payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        body = [None if not x else from_chunks(x.partition(b"\r\n\r\n")[2]) for x in b["block"]]
        yield b[["page_id", "url", "digest", "refers_to"]].assign(payload=body)


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files to the new folder ``path``."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    ids = stored(pages.groupBy("page_id", "digest").agg(
        F.count("*").alias("copies"), (F.max(F.octet_length("html")) >= REVISIT_BYTES).alias("large")))
    newest = ids.where("large").groupBy("digest").agg(F.max("page_id").alias("newest"), F.sum("copies").alias("n")).where("n > 1")
    # What sets a page apart from one that is written as it is: other pages with its payload, or other rows with its id.
    notes = stored(ids.join(newest, "digest", "left").where("copies > 1 OR page_id IS DISTINCT FROM coalesce(newest, page_id)")
                   .select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "copies", "newest"))
    rows = pages.join(notes, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")
    in_order = Window.partitionBy("page_id", "digest").orderBy("url")
    rows = rows.where("coalesce(copies, 1) = 1").withColumn("copy", F.lit(0)).union(
        rows.where("copies > 1").withColumn("copy", F.row_number().over(in_order) - 1))
    name = lambda page, copy: F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"),
                                       F.col("digest"), F.lit(":"), copy.cast("string"))
    is_first = F.col("page_id").eqNullSafe(F.col("newest")) & (F.col("copy") == 0)
    rows = rows.select(name("page_id", F.col("copy")).alias("name"), "url", "html", "digest", F.when(
        F.col("newest").isNotNull() & ~is_first, name("newest", F.lit(0))).alias("refers_to")).mapInPandas(_encode, "record binary")
    # The text writer puts the end of a record after each row and leaves the bytes as they are.
    (rows.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the WARC files of a folder: page_id, url, digest, refers_to and payload (NULL for revisits)."""
    records = spark.read.format("binaryFile").load(path).select("content").mapInPandas(_decode, _PARSED)
    cut = records.where("segment IS NOT NULL").groupBy("record_id").applyInPandas(_joined, _PARSED)
    return records.where("segment IS NULL").union(cut).mapInPandas(
        _payloads, "page_id bigint, url string, digest string, refers_to bigint, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the table ``pages`` to WARC files and describes what reading them gives back."""
    path = new_folder(spark)
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return describe(read_archives(spark, path))


def describe(pages: DataFrame) -> DataFrame:
    """Length and SHA-1 of every page read from archives; revisits take them from the record that they refer to."""
    read = stored(pages.select("page_id", "refers_to", F.col("digest").alias("stated"),
                               F.length("payload").cast("bigint").alias("n"), F.sha1("payload").alias("digest")))
    origin = read.where("refers_to IS NULL").select(F.col("page_id").alias("refers_to"), "stated", F.col("n").alias("of_n"),
                                                    F.col("digest").alias("of_digest")).distinct()
    return read.join(origin, ["refers_to", "stated"], "left").select(
        "page_id", F.coalesce("n", "of_n").alias("payload_bytes"), F.coalesce("digest", "of_digest").alias("payload_digest"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "refers_to")
