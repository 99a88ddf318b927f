"""Indexed WARC archives with random access to records.

Each record is a separate gzip member, and a Parquet index stores its file, offset, length, URL and digest.
To read pages, filter the index with any DataFrame operation: the selected byte ranges are sorted, nearby
ranges are coalesced into a single read, and the rest of the archive is skipped.
"""

from __future__ import annotations

import gzip
import hashlib
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.steps import (
    Record,
    freeing_shuffles,
    map_groups,
    map_records,
    staged,
)
from tallyhouse.llm.text import or_empty
from tallyhouse.operators.dedup import with_first_id
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.files import Folder

# Protocol constants for WARC 1.1 (ISO 28500) and HTTP.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

_METADATA_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string"
# Files are split into sections of 2^26 bytes; a single task reads a section's selected records.
_SECTION_BITS = 26


class CorruptRecord(ValueError):
    """Raised when the bytes at an indexed offset do not match the index entry."""


@dataclass(frozen=True)
class Archive:
    """A folder of `.warc.gz` files and their index. Must be accessible to Spark and Arrow on every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        date: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 2**30,
    ) -> None:
        """Write one record per row of `pages`, using the UTF-8 `html` as the payload (empty if null).

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is written as a
        response and the others as revisits of it. Duplicate rows produce duplicate records. A page with a null id
        is always a response, and a page with a null URL has no target URI. Empty input produces an empty index.

        Each task attempt writes its own files, and only the index entries of a successful attempt are committed,
        so a lost executor at worst leaves an orphaned file. Fails if the folder already contains an index.
        """
        payload = F.col("payload")
        df = pages.select(
            F.col("page_id").cast("long"),
            "url",
            or_empty("html").cast("binary").alias("payload"),
        )
        df = df.withColumn("version", F.xxhash64(payload))
        candidates = df.filter(F.length(payload) >= min_revisit_bytes)
        digests = candidates.select(
            "page_id", "version", F.sha2(payload, 256).alias("digest")
        )
        duplicates = with_first_id(digests, ["digest"], "page_id").filter(
            F.col("first_id") < F.col("page_id")
        )
        revisits = staged(
            duplicates.select(
                "page_id", "version", F.col("first_id").alias("refers_to")
            ).distinct()
        )
        records = df.join(revisits, ["page_id", "version"], "left").drop("version")
        warc_date = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(
            _write_files, folder=self._uri(), date=warc_date, file_bytes=file_bytes
        )
        index = map_records(
            records,
            write_files,
            f"file string, offset long, length long, {_METADATA_SCHEMA}",
        )
        Folder(self.spark, self.folder).create()
        with freeing_shuffles(self.spark):
            index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index, which has one row per record.

        Columns: `file`, `offset`, `length`, `page_id`, `url`, `record_type`, `refers_to` and `payload_digest`.
        """
        return self.spark.read.parquet(f"{self.folder}/index")

    def read_records(
        self, entries: DataFrame, max_gap: int = 2**16, max_read: int = 2**23
    ) -> DataFrame:
        """Read the records for the given index entries as stored, including `payload` and `payload_bytes`.

        Both are null for revisits. Ranges up to `max_gap` bytes apart are coalesced into one read of up to
        `max_read` bytes. A digest mismatch fails the job. URLs are returned percent-encoded.
        """
        ranges = entries.select("file", "offset", "length", "payload_digest")
        sections = ranges.withColumn("section", F.shiftright("offset", _SECTION_BITS))
        read_section = partial(
            _read_section, folder=self._uri(), max_gap=max_gap, max_read=max_read
        )
        schema = f"{_METADATA_SCHEMA}, payload_bytes long, payload binary"
        return map_groups(
            sections, ["file", "section"], read_section, schema, order=["offset"]
        )

    def read_pages(
        self, entries: DataFrame, content: Sequence[str] = ("payload_bytes", "payload")
    ) -> DataFrame:
        """Read records like `read_records`, filling each revisit's `content` columns from its original response.

        The response does not have to be in `entries`.
        """
        response_keys = (
            entries.select(F.col("refers_to").alias("page_id"), "payload_digest")
            .dropna()
            .distinct()
        )
        responses = (
            self.index()
            .join(response_keys, response_keys.columns, "semi")
            .dropDuplicates(response_keys.columns)
        )
        originals = self.read_records(responses).select(
            F.col("page_id").alias("origin"),
            "payload_digest",
            F.struct(*content).alias("revisited"),
        )
        join_keys = ["origin", "payload_digest"]
        origin_column = {"origin": F.coalesce("refers_to", "page_id")}
        records = self.read_records(entries).withColumns(origin_column)
        joined = salted_join(
            records,
            staged(originals),
            join_keys,
            "left",
            ["page_id"],
            entries.withColumns(origin_column),
        )
        resolved_columns = (
            F.coalesce(column, f"revisited.{column}").alias(column)
            for column in content
        )
        return joined.select(
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "payload_digest",
            *resolved_columns,
        )

    def _uri(self) -> str:
        return Folder(self.spark, self.folder).uri()


def coalesce_ranges(
    entries: Iterable[Record], max_gap: int, max_read: int
) -> Iterator[list[Record]]:
    """Batch offset-sorted index entries into reads. A record larger than `max_read` gets its own batch."""
    batch = []
    for entry in entries:
        if batch and (
            entry["offset"] - _end_offset(batch[-1]) > max_gap
            or _end_offset(entry) - batch[0]["offset"] > max_read
        ):
            yield batch
            batch = []
        batch.append(entry)
    if batch:
        yield batch


def _end_offset(entry: Record) -> int:
    return entry["offset"] + entry["length"]


def _write_files(
    pages: Iterator[Record], folder: str, date: str, file_bytes: int
) -> Iterator[Record]:
    filesystem, path = FileSystem.from_uri(folder)
    for first_page in pages:
        filename = f"{uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=2**20
        ) as stream:
            offset = stream.write(_info_record(filename, date))
            for page in chain([first_page], pages):
                payload = page.pop("payload")
                page["payload_digest"] = hashlib.sha256(payload).hexdigest()
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                length = stream.write(_page_record(page, payload, date))
                yield page | {"file": filename, "offset": offset, "length": length}
                offset += length
                if offset >= file_bytes:
                    break


def _read_section(
    entries: Iterator[Record], folder: str, max_gap: int, max_read: int
) -> Iterator[Record]:
    filesystem, path = FileSystem.from_uri(folder)
    first_entry = next(entries)
    with filesystem.open_input_file(f"{path}/{first_entry['file']}") as stream:
        for batch in coalesce_ranges(chain([first_entry], entries), max_gap, max_read):
            start = batch[0]["offset"]
            data = stream.read_at(_end_offset(batch[-1]) - start, start)
            for entry in batch:
                record = _parse_gzip_member(
                    data[entry["offset"] - start : _end_offset(entry) - start]
                )
                if record["payload_digest"] != entry["payload_digest"]:
                    raise CorruptRecord(
                        f"wrong digest at offset {entry['offset']} of {entry['file']}"
                    )
                yield record


def _info_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
    }
    block = b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def _page_record(page: Record, payload: bytes, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        """Derive the record id from the page, so a revisit can reference its response without a lookup."""
        name = f"{date}/{page_id}/{page['payload_digest']}"
        return f"<{(uuid4() if page_id is None else uuid5(NAMESPACE_URL, name)).urn}>"

    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is None:
        return _build_gzip_member(headers, _HTTP_HEAD % len(payload) + payload)
    revisit_headers = {
        "WARC-Refers-To": build_record_id(page["refers_to"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _build_gzip_member(
        headers | {"WARC-Profile": _REVISIT_PROFILE} | revisit_headers,
        _HTTP_HEAD % len(payload),
    )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        [_VERSION, *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def _parse_gzip_member(member: bytes) -> Record:
    header_bytes, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    if version != _VERSION:
        raise CorruptRecord(f"not a {_VERSION} record")
    headers = dict(line.split(": ", 1) for line in lines)
    ids = {
        "page_id": headers.get("Page-ID"),
        "refers_to": headers.get("Refers-To-Page-ID"),
    }
    record = {name: value and int(value) for name, value in ids.items()}
    record |= {
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
    }
    if record["record_type"] == "revisit":
        return record | {
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:")
        }
    payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    digest = hashlib.sha256(payload).hexdigest()
    return record | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
