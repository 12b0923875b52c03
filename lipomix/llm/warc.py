"""Indexed WARC archives that support random access to records without a full scan.

Each record is a separate gzip member. The index stores its archive, offset, length, URL and digest
in an ordinary table: filter or join it, then pass the result to :func:`read_records`.
Executors access the archives through PyArrow's file systems (local, HDFS, S3, GCS, Azure).
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, make_valid_utf8, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from lipomix.llm.arrays import split_batches
from lipomix.llm.documents import deduplicate_by_key
from lipomix.llm.staging import stage
from lipomix.sources import files

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 100_000
# Reading through a gap of up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 4 << 20

# The WARC 1.1 profile for revisit records with an identical payload digest.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_IDENTITY = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
_LOCATION = [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
_INDEX = pa.schema([*_IDENTITY, *_LOCATION])
_RECORDS = pa.schema([*_IDENTITY, ("payload", pa.binary())])


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as the response, and the rest as revisits that refer to it. Null html becomes an
    empty payload, and a missing URL defaults to ``urn:page:<page_id>``. Rows are deduplicated by
    ``page_id``, keeping the maximum html. Pages with a null id are always responses. Payloads are
    never split across records, other columns are ignored, and empty input produces an empty index.

    The index is committed last and is the only manifest of the archives, so files from a failed
    attempt are never read. Fails if ``folder`` already contains an index.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    unique_pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    captures = unique_pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("payload_digest"),
    )
    originals = stage(
        captures.where(
            f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
        )
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records = captures.join(originals, "payload_digest", "left").select(
        *captures.columns, expr("if(page_id <> original, original, NULL) AS refers_to")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_partition, files.qualify_path(spark, folder), date)
    records.mapInArrow(write, from_arrow_schema(_INDEX)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(f"{folder}/index")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read one WARC record for each row of ``index_df``.

    All columns are read from the archives, so ``url`` is percent-encoded as in the record header.
    Revisits have a null ``payload``; use :func:`resolve_revisits` to populate it. A payload digest
    mismatch fails the job.
    """
    offset_bucket = expr(f"offset DIV {MAX_READ_BYTES}")
    return (
        index_df.select("archive", "offset", "length")
        .repartition(_estimate_read_partitions(index_df), "archive", offset_bucket)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_read_partition, files.qualify_path(index_df.sparkSession, folder)),
            from_arrow_schema(_RECORDS),
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response in ``records``, or with nulls if absent."""
    records = stage(records)
    responses = records.where("refers_to IS NULL")
    originals = responses.select(col("page_id").alias("refers_to"), *columns)
    revisits = records.where("refers_to IS NOT NULL").drop(*originals.columns[1:])
    return responses.unionByName(revisits.join(originals, "refers_to", "left"))


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read one page (``page_id``, ``url``, ``html``) for each row of ``index_df``.

    Revisits get the payload of the response they refer to, even if it is not in ``index_df``. Each
    response is read once for all of its revisits.
    """
    records = stage(read_records(index_df, folder))
    revisits = records.where("refers_to IS NOT NULL").drop("payload")
    referenced_ids = stage(revisits.selectExpr("refers_to AS page_id").distinct())
    originals = stage(
        read_index(index_df.sparkSession, folder).join(referenced_ids, "page_id")
    )
    payloads = stage(
        read_records(originals, folder).selectExpr("page_id AS refers_to", "payload")
    )
    resolved_revisits = revisits.join(payloads.hint("merge"), "refers_to", "left")
    pages = records.where("refers_to IS NULL").unionByName(resolved_revisits)
    return pages.selectExpr("page_id", "url", "string(payload) AS html")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_bytes
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _estimate_read_partitions(index_df: DataFrame) -> int:
    """Estimate the partition count from the total size of the referenced records.

    Index rows are tiny, so Spark would otherwise assign all the reads to a few tasks.
    """
    n_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    parallelism = index_df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, n_bytes // (32 * MAX_READ_BYTES))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    sub_batches = split_batches(batches, MAX_READ_BYTES, "payload")
    pages = chain.from_iterable(batch.to_pylist() for batch in sub_batches)
    for first_page in pages:
        file_system.create_dir(path)
        tmp_path, content_hash, entries = (
            f"{path}/.{uuid.uuid4().hex}.open",
            hashlib.sha1(),
            [],
        )
        with file_system.open_output_stream(tmp_path, compression=None) as archive:
            archive.write(_build_warcinfo_record(date))
            for page in chain([first_page], pages):
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                record = _build_page_record(page, page.pop("payload"), date)
                entries.append(page | {"offset": archive.tell(), "length": len(record)})
                archive.write(record)
                content_hash.update(record)
                if archive.tell() >= ARCHIVE_BYTES or len(entries) >= ARCHIVE_RECORDS:
                    break
        # Name the archive by its content hash so that task retries do not create duplicates.
        name = f"{content_hash.hexdigest()}.warc.gz"
        file_system.move(tmp_path, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"archive": name} for entry in entries], _INDEX
        )


def _read_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with file_system.open_input_file(f"{path}/{name}") as archive:
            for group in coalesce_ranges(
                map(itemgetter("offset", "length"), archive_entries)
            ):
                start = group[0][0]
                data = archive.read_at(sum(group[-1]) - start, start)
                members = (
                    data[pos - start : pos - start + length] for pos, length in group
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, members)), _RECORDS
                )


def _build_warcinfo_record(date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    # Disable compression so that the record length does not depend on the random id.
    return _serialize_record(
        headers, b"software: lipomix\r\nformat: WARC File Format 1.1\r\n", level=0
    )


def _build_page_record(page: dict, payload: bytes, date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", _URI_PUNCTUATION
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if page["refers_to"] is None:
        return _serialize_record(headers, http_headers + payload)
    headers["WARC-Profile"] = _SAME_PAYLOAD
    headers["WARC-Refers-To"] = _record_id(page["refers_to"], digest, date)
    headers["Refers-To-Page-ID"] = page["refers_to"]
    return _serialize_record(headers, http_headers)


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    deterministic_id = uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id} {digest} {date}")
    return f"<{(uuid.uuid4() if page_id is None else deterministic_id).urn}>"


def _serialize_record(headers: dict, block: bytes, level: int = 4) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", level, mtime=0
    )


def _parse_record(member: bytes) -> dict:
    raw_headers, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"Record {headers['WARC-Record-ID']} does not match its digest."
            )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest.hex(),
        "payload": payload,
    }
