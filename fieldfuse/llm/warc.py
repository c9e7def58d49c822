"""Web archives: write pages as WARC, normalise whole-file gzip into one member per record, and read by index.

A single gzip stream is not splittable, so one task must read it from the start. Normalising decompresses it once,
writes each record as a separate gzip member, and lists the members in a sidecar index. This allows parallel random
access to the records.

Tasks stream files directly on any filesystem that `pyarrow.fs` supports. Files are renamed into place only when
complete, so a retried task overwrites its earlier attempt and a failed task leaves at most a hidden temporary file.
"""

import gzip
import io
import itertools
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha1,
    spark_partition_id,
)

from fieldfuse.llm import warc_format
from fieldfuse.llm.frames import (
    Columns,
    Store,
    map_batches,
    scratch,
    slice_batches,
    repartition_if_small,
    stored,
    choose_task_count,
)
from fieldfuse.operators.joins import join_lookup, materialize_join_side
from fieldfuse.runtime import MIB
from fieldfuse.sources import files

ARCHIVE_EXTENSION = ".warc.gz"

# Sidecar index file name. The prefix stops Spark's readers from skipping it when the archive starts with `_` or `.`.
INDEX_NAME = "index-{archive}.jsonl"

MANIFEST_SCHEMA = "archive string, n_records bigint"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
RECORD_SCHEMA = """
    archive string, offset bigint, record_type string, record_id string, url string, page_id bigint,
    refers_to bigint, declared_bytes bigint, declared_digest string, payload binary"""

# Standard WARC profile for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RANGE_BYTES = MIB
TASK_BYTES = 64 * MIB


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write a record per row of `page_id`, `url` and `html` into a new `folder`, as one gzip stream per partition.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` is written as a
    response, and its duplicates as revisit records with no payload. Returns each file's `archive` name and `n_records`.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes `about:blank`, and
    whitespace in urls is percent-encoded. Every row produces a record: rows tied for the largest id and rows with a
    null id are responses. Other columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder = _create_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in slice_batches(batches, "payload", RANGE_BYTES)
            for row in batch.to_pylist()
        )
        for file_number, records in itertools.groupby(
            rows, lambda row: row["file_number"]
        ):
            name = f"pages-{file_number:05d}{ARCHIVE_EXTENSION}"
            n_records = 0
            with (
                _atomic_write(f"{folder}/{name}") as file,
                gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
            ):
                for n_records, record in enumerate(records, 1):
                    stream.write(_encode_page(record, warc_date))
            yield {"archive": [name], "n_records": [n_records]}

    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    payloads = repartition_if_small(
        pages.select(col("page_id").cast("bigint"), col("url").cast("string"), payload)
    )
    payloads = payloads.withColumn("digest", sha1("payload"))
    with scratch(spark) as store:
        records = payloads.join(
            materialize_join_side(_find_revisits(payloads, min_revisit_bytes, store)),
            ["page_id", "digest"],
            "left",
        )
        numbered_records = records.withColumn("file_number", spark_partition_id())
        return stored(
            map_batches(numbered_records, write_partition, MANIFEST_SCHEMA), "archives"
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite every `*.warc.gz` in the `source` folder to `target`, with one gzip member per record and an index.

    Record bytes and order are preserved regardless of the input's member boundaries. Each file is streamed once, by
    one task, in constant memory. A corrupt or truncated file fails the job with an error naming the file. Empty files
    and names starting with `_` or `.` are included. Returns each file's `archive` name and `n_records`; an empty
    folder produces no rows.
    """
    if files.qualify_path(spark, source) == files.qualify_path(spark, target):
        raise ValueError("archives cannot be normalised in place")
    target = _create_folder(spark, target)

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                n_records = _normalise_file(path, target, level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is no sound archive: {error}") from error
            yield {"archive": [posixpath.basename(path)], "n_records": [n_records]}

    with scratch(spark) as store:
        listing = store(_list_archives(spark, files.qualify_path(spark, source)))
        n_files, n_bytes = listing.agg(count("*"), F.sum("n_bytes")).first()
        n_tasks = min(
            choose_task_count(spark, n_bytes or 0, TASK_BYTES), max(n_files, 1)
        )
        return stored(
            map_batches(
                listing.repartition(n_tasks), normalise_partition, MANIFEST_SCHEMA
            ),
            "archives",
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each record's archive, offset, length, type, id and url."""
    return spark.read.json(
        files.escape_glob(folder),
        INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=INDEX_NAME.format(archive="*"),
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by rows of `read_index`. Filter the index first to decompress only what is needed.

    `payload` is the content block without its HTTP headers, and is empty for a revisit. `declared_bytes` and
    `declared_digest` come from the headers and describe the full payload. Reads are partitioned by byte range, so a
    large file is read in parallel.
    """
    spark = index.sparkSession
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (archive, _), members in itertools.groupby(
            entries, lambda entry: (entry["archive"], entry["range"])
        ):
            records = list(_read_members(folder, archive, list(members)))
            yield {name: [record[name] for record in records] for name in records[0]}

    members = index.select(
        "archive", "offset", "length", floor(col("offset") / RANGE_BYTES).alias("range")
    )
    n_tasks = choose_task_count(
        spark, members.agg(F.sum("length")).first()[0] or 0, TASK_BYTES
    )
    members_by_range = members.repartition(
        n_tasks, "archive", "range"
    ).sortWithinPartitions("archive", "offset")
    return map_batches(members_by_range, read_partition, RECORD_SCHEMA)


def _find_revisits(payloads: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return the `page_id`, `digest` and `refers_to` page of each revisit, without shuffling payloads."""
    candidates = store(
        payloads.filter(octet_length("payload") >= min_bytes)
        .select("page_id", "digest")
        .distinct()
    )
    duplicates = (
        candidates.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), count("*").alias("n"))
        .filter("n > 1")
    )
    return join_lookup(
        candidates, duplicates.drop("n"), on="digest", row_key="page_id"
    ).filter("page_id < refers_to")


def _encode_page(page: dict, warc_date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {page["digest"]}')}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": warc_format.format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = warc_format.build_http_header(len(page["payload"]))
    if page["refers_to"] is None:
        return warc_format.encode_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["refers_to"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return warc_format.encode_record(headers | revisit_headers, http_header)


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's `path` and `n_bytes`. Listing runs in a task because Spark's file sources skip some files."""

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, fs_path = _resolve_filesystem(folder)
        entries = fs.get_file_info(FileSelector(fs_path))
        archives = [
            entry
            for entry in entries
            if entry.is_file and entry.base_name.endswith(ARCHIVE_EXTENSION)
        ]
        yield {
            "path": [f"{folder}/{entry.base_name}" for entry in archives],
            "n_bytes": [entry.size for entry in archives],
        }

    return map_batches(
        spark.range(1, numPartitions=1), list_folder, "path string, n_bytes bigint"
    )


def _normalise_file(path: str, folder: str, level: int) -> int:
    name, n_records = posixpath.basename(path), 0
    fs, fs_path = _resolve_filesystem(path)
    # The index is committed last, so it never references a missing archive.
    with (
        _atomic_write(f"{folder}/{INDEX_NAME.format(archive=name)}") as index,
        _atomic_write(f"{folder}/{name}") as archive,
        fs.open_input_stream(
            fs_path, compression=None, buffer_size=RANGE_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
    ):
        for headers, offset, length in warc_format.rewrite_as_members(
            decompressed, archive, level
        ):
            entry = {
                "archive": name,
                "offset": offset,
                "length": length,
            } | _extract_index_fields(headers)
            index.write(json.dumps(entry).encode() + b"\n")
            n_records += 1
    return n_records


def _read_members(folder: str, archive: str, members: list[dict]) -> Iterator[dict]:
    """Fetch nearby gzip members with a single range read and decode them."""
    fs, fs_path = _resolve_filesystem(f"{folder}/{archive}")
    start = members[0]["offset"]
    stop = members[-1]["offset"] + members[-1]["length"]
    with fs.open_input_file(fs_path) as file:
        data = memoryview(file.read_at(stop - start, start))
    for member in members:
        pos = member["offset"] - start
        record = zlib.decompress(
            data[pos : pos + member["length"]], warc_format.GZIP_FORMAT
        )
        yield {"archive": archive, "offset": member["offset"]} | _decode_record(
            io.BytesIO(record)
        )


def _decode_record(record: BinaryIO) -> dict:
    record.readline()
    headers, _ = warc_format.read_fields(record)
    block = io.BytesIO(record.read(int(headers["content-length"])))
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        block.readline()
        http_headers, _ = warc_format.read_fields(block)
    return _extract_index_fields(headers) | {
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to": _parse_int64(headers.get("refers-to-page-id")),
        "declared_bytes": _parse_int64(http_headers.get("content-length")),
        "declared_digest": warc_format.parse_digest(headers.get("warc-payload-digest")),
        "payload": block.read(),
    }


def _extract_index_fields(headers: dict[str, str]) -> dict:
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
    }


def _parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is missing or invalid."""
    is_int64 = (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_int64 else None


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _create_folder(spark: SparkSession, folder: str) -> str:
    folder = files.qualify_path(spark, folder)
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)
    return folder


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{posixpath.dirname(fs_path)}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=RANGE_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
