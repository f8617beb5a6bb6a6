"""Write pages to WARC archives and read archives back into complete payloads.

Long records are split into segments, which may span files. The reader groups segments by origin id,
sorts them by number and verifies the total length before decoding the chunked transfer encoding,
since a segment boundary can fall anywhere within a chunk. Unsegmented records are not shuffled.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from tablewright.llm import warc_format
from tablewright.llm.batches import SLICE_BYTES, Columns, map_groups, map_slices
from tablewright.llm.corpus import deduplicate_by_key
from tablewright.llm.warc_format import WarcFormatError
from tablewright.operators.joins import enable_skew_join
from tablewright.storage.folders import Folder, find_paths
from tablewright.storage.scratch import materialize, passing_scratch, releasing_shuffles

_RECORD_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "refers_to_record": "string",
    "stated_digest": "string",
    "content_type": "string",
    "archive": "string",
    "status": "string",
    "payload": "binary",
}
_SEGMENT_FIELDS = {
    **_RECORD_FIELDS,
    "origin": "string",
    "number": "long",
    "total_length": "long",
}

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_INTEGER = re.compile(r"-?[0-9]{1,19}")

_RENAMING_THREADS = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for output archives.

    A file contains at most ``records_per_file`` blocks of ``segment_bytes``, which limits the
    memory needed to read it. Payloads smaller than ``revisit_bytes`` are never deduplicated.
    """

    segment_bytes: int = 32 << 10
    chunk_bytes: int = 8 << 10
    records_per_file: int = 4096
    revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    root: str | None = None,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> str:
    """Write one record per page to ``.warc.gz`` files in a new folder and return its path.

    The folder is created under ``root``, which defaults to the cluster's shared folder. The payload
    is the UTF-8 encoded ``html``, or empty if null. Among pages with identical payloads, the lowest
    id is written as a response and the rest as revisits. Spaces and control characters in ``url``
    are percent-encoded, and a null URL is written as empty. Duplicate rows count as one page; empty
    input produces an archive with no records. Spark commits the files, so task retries leave no
    duplicates.
    """
    spark = pages.sparkSession
    folder = Folder.fresh(spark, "archives", root)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    with releasing_shuffles(spark), passing_scratch(spark):
        revisits = materialize(_find_revisits(payloads, layout.revisit_bytes))
        format_pages = partial(_format_pages, date=date, layout=layout)
        with_original_id = payloads.join(revisits, "page_id", "left")
        members = map_slices(
            with_original_id, format_pages, "member binary", by="payload"
        )
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", layout.records_per_file)
        writer.text(folder.path, compression="none", lineSep="\0")
    _rename_part_files(spark, folder)
    return folder.path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``. Each must fit in a task's memory.

    Returns one row per logical record: ``record_id``, ``record_type``, ``page_id`` (null in
    third-party archives), ``url``, ``refers_to_record``, ``stated_digest``, ``content_type``, the
    ``archive`` it starts in, ``status`` and ``payload``. A revisit has no payload of its own.

    ``status`` is ``ok`` on success. Otherwise the payload is null and the status is
    ``missing_segment``, ``conflicting_segments``, ``length_mismatch``, ``bad_http``,
    ``bad_chunking`` or ``digest_mismatch``. Identical segments are deduplicated. A truncated file
    yields the records before the truncation, plus one row with ``unreadable_archive``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = files.select("path", "content")
    parsed = materialize(
        map_slices(files, _parse_files, _schema(_SEGMENT_FIELDS), by="content")
    )
    segments = parsed.filter("origin IS NOT NULL")
    # Deduplicate before the shuffle so that each group is no larger than a single record.
    grouped = segments.groupBy(*(name for name in _SEGMENT_FIELDS if name != "archive"))
    segments = grouped.agg(F.min("archive").alias("archive"))
    by_origin = segments.withColumn("group", col("origin"))
    sort_keys = ["number", "archive"]
    reassembled = map_groups(
        by_origin,
        _reassemble_records,
        _schema(_RECORD_FIELDS),
        by="payload",
        order=sort_keys,
    )
    return parsed.filter("origin IS NULL").select(*_RECORD_FIELDS).union(reassembled)


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy each response's ``inherited`` columns and page id (as ``refers_to``) to its revisits.

    These are null if the response is not in ``records``. If several responses share an id, the one
    with the greatest values is used, so an intact copy takes precedence over a corrupt one. To
    shuffle less data, derive the columns you need from the payload first and inherit those instead.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("refers_to", *inherited)
    responses = records.filter(~is_revisit).select("record_id", "page_id", *inherited)
    responses = responses.toDF("refers_to_record", "refers_to", *inherited)
    referenced_responses = (
        responses.join(
            revisits.select("refers_to_record").distinct(), "refers_to_record", "semi"
        )
        .groupBy("refers_to_record")
        .agg(F.max(struct(*inherited, "refers_to")).alias("response"))
        .select("refers_to_record", "response.*")
    )
    resolved = revisits.join(
        enable_skew_join(referenced_responses), "refers_to_record", "left"
    )
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved)


def _schema(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def _rename_part_files(spark: SparkSession, folder: Folder) -> None:
    """Rename the ``.txt`` part files from Spark's text writer to ``.warc.gz``, in parallel."""

    def rename(path: str) -> None:
        name = path.rpartition("/")[2]
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(rename, find_paths(spark, folder.path, "part-*.txt")))


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to ``original_id``, the lowest page id with the same payload."""
    eligible = payloads.filter(length("payload") >= min_bytes)
    digests = materialize(
        eligible.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), count("*").alias("pages")
    )
    duplicates = digests.join(enable_skew_join(originals.filter("pages > 1")), "digest")
    return duplicates.filter("page_id != original_id").select("page_id", "original_id")


def _format_pages(
    batch: pa.RecordBatch, date: str, layout: ArchiveLayout
) -> Iterator[Columns]:
    members = [
        warc_format.format_record(headers, block)
        for page in batch.to_pylist()
        for headers, block in _build_page_records(page, date, layout)
    ]
    yield {"member": [_strip_trailing_zero(member) for member in members]}


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer restores as its required separator.

    A gzip member ends with the most significant byte of its uncompressed size. From 16 MB up that
    byte is nonzero, so an empty member is appended, which readers skip.
    """
    return (member if member.endswith(b"\0") else member + warc_format.EMPTY_MEMBER)[
        :-1
    ]


def _record_id(date: str, page_id: int, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{segment}').urn}>"


def _build_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[tuple[dict, bytes]]:
    origin_id = _record_id(date, page["page_id"])
    url = _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), page["url"] or "")
    capture_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **capture_headers,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(page['payload']).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original_id"] is not None:
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, page["original_id"]),
        }
        yield headers | revisit_headers, warc_format.RESPONSE_HEAD
        return
    block = warc_format.RESPONSE_HEAD + warc_format.encode_chunked(
        page["payload"], layout.chunk_bytes
    )
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(date, page["page_id"], segment_number),
                **capture_headers,
                "WARC-Segment-Origin-ID": origin_id,
            }
            if segment_number == len(offsets):
                headers["WARC-Segment-Total-Length"] = len(block)
        if len(offsets) > 1:
            headers["WARC-Segment-Number"] = segment_number
        yield headers, block[offset : offset + layout.segment_bytes]


def _parse_files(batch: pa.RecordBatch) -> Iterator[Columns]:
    for path, content in zip(batch["path"], batch["content"], strict=True):
        yield from _batch_records(
            _parse_file(path.as_py(), content.as_py()), _SEGMENT_FIELDS
        )


def _parse_file(path: str, content: bytes) -> Iterator[dict]:
    """Yield decoded records, or segments with their raw block as the payload."""
    try:
        for headers, block in warc_format.parse_records(content):
            record = {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "page_id": _parse_integer(headers.get("page-id")),
                "url": headers.get("warc-target-uri") or None,
                "refers_to_record": headers.get("warc-refers-to"),
                "stated_digest": headers.get("warc-payload-digest"),
                "content_type": headers.get("content-type"),
                "archive": path,
            }
            if (
                "warc-segment-number" not in headers
                and record["record_type"] != "continuation"
            ):
                yield _decode_record(record, block)
            elif origin_id := headers.get(
                "warc-segment-origin-id", record["record_id"]
            ):
                yield record | {
                    "origin": origin_id,
                    "number": _parse_integer(headers.get("warc-segment-number")),
                    "total_length": _parse_integer(
                        headers.get("warc-segment-total-length")
                    ),
                    "payload": block,
                }
            else:
                yield record | {"status": "missing_segment"}
    except WarcFormatError as error:
        yield {"archive": path, "status": str(error)}


def _parse_integer(text: str | None) -> int | None:
    is_int64 = text and _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _reassemble_records(
    batch: pa.RecordBatch, origins: np.ndarray
) -> Iterator[Columns]:
    rows = batch.to_pylist()
    return _batch_records(
        (_merge_segments(rows[start:end]) for start, end in pairwise(origins)),
        _RECORD_FIELDS,
    )


def _merge_segments(segments: list[dict]) -> dict:
    """Merge one origin's segments into a record. They must be sorted by segment number."""
    record = segments[0] | {"payload": None}
    total_length = segments[-1]["total_length"]
    blocks = {segment["number"]: segment["payload"] for segment in segments}
    if any(segment["payload"] != blocks[segment["number"]] for segment in segments):
        return record | {"status": "conflicting_segments"}
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        return record | {"record_id": record["origin"], "status": "missing_segment"}
    block = b"".join(blocks.values())
    if len(block) != total_length:
        return record | {"status": "length_mismatch"}
    return _decode_record(record, block)


def _decode_record(record: dict, block: bytes) -> dict:
    if record["record_type"] == "revisit":
        return record | {"status": "ok"}
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    try:
        payload = warc_format.extract_http_payload(block) if is_http else block
    except WarcFormatError as error:
        return record | {"status": str(error)}
    if not _digest_matches(record["stated_digest"] or "", payload):
        return record | {"status": "digest_mismatch"}
    return record | {"status": "ok", "payload": payload}


def _digest_matches(expected_digest: str, payload: bytes) -> bool:
    """Verify a hex or base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    value = value.rstrip("=")
    return value == digest.hex() or value == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _batch_records(
    records: Iterable[dict], fields: dict[str, str]
) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.get("payload") or b"") + 512
        if buffered_bytes >= 4 * SLICE_BYTES:
            yield {name: [record.get(name) for record in buffer] for name in fields}
            buffer, buffered_bytes = [], 0
    yield {name: [record.get(name) for record in buffer] for name in fields}
