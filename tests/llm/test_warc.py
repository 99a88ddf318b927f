"""Pages round-trip through a WARC archive byte for byte, and only the selected byte ranges are read."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.warc import Archive, coalesce_ranges
from tests.llm.corpus import TextGenerator, make_documents_df, sha256, write_table
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 50, "x" * 99
# Synthetic pages; one payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (3, "http://a.test/3", LARGE),
    (0, "http://a.test/0", LARGE),
    (0, "http://a.test/0", LARGE),
    (9, None, LARGE),
    (None, "http://a.test/none", LARGE),
    (4, "http://a.test/4", SMALL),
    (5, "", SMALL),
    (
        6,
        "http://a.test/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (7, "http://a.test/7", None),
    (8, "http://a.test/8", TextGenerator()(300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    archive = Archive(spark, str(tmp_path_factory.mktemp("crawl") / "new folder"))
    archive.write(make_documents_df(spark, PAGES, SCHEMA), file_bytes=1000)
    return archive


def test_all_payloads_round_trip(archive):
    expected = sort_rows((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert (
        collect_sorted_rows(archive.read_pages(archive.index()), "page_id", "payload")
        == expected
    )


def test_revisit_record_resolves_payload_when_selected_alone(archive):
    selected_df = archive.index().filter("url = 'http://a.test/3'")
    assert collect_sorted_rows(
        archive.read_records(selected_df), "record_type", "refers_to", "payload"
    ) == [("revisit", 0, None)]
    assert collect_sorted_rows(
        archive.read_pages(selected_df), "page_id", "payload"
    ) == [(3, LARGE.encode())]


def test_index_offsets_point_to_valid_warc_records(archive):
    headers_by_page = {}
    for entry in archive.index().collect():
        content = (Path(archive.folder) / entry.file).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        header, _, body = gzip.decompress(
            content[entry.offset : entry.offset + entry.length]
        ).partition(b"\r\n\r\n")
        headers_by_page[entry.page_id] = fields = dict(
            line.split(": ") for line in header.decode("ascii").split("\r\n")[1:]
        )
        assert (
            body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            and fields["WARC-Type"] == entry.record_type
        )
    assert headers_by_page[3]["WARC-Refers-To"] == headers_by_page[0]["WARC-Record-ID"]


def test_nearby_ranges_are_coalesced_up_to_max_read_size():
    ranges = [(0, 10), (15, 5), (26, 4), (30, 200), (230, 1)]
    entries = [{"offset": offset, "length": length} for offset, length in ranges]
    reads = coalesce_ranges(entries, max_gap=5, max_read=100)
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 15],
        [26],
        [30],
        [230],
    ]


def test_read_fails_on_digest_mismatch(archive):
    with pytest.raises(PythonException, match="wrong digest"):
        archive.read_records(
            archive.index().withColumn("payload_digest", F.lit(sha256("other")))
        ).collect()


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(make_documents_df(spark, PAGES, SCHEMA))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["pages", "empty"])
def test_job_reports_responses_and_revisits(spark, tmp_path, pages):
    result_df = jobs.warc_round_trip(
        spark, write_table(spark, tmp_path, "pages", SCHEMA, pages)
    )
    expected_revisits = {3: ("revisit", 0), 9: ("revisit", 0)}
    assert collect_sorted_rows(result_df) == sort_rows(
        (
            page_id,
            len((html or "").encode()),
            sha256(html or ""),
            *expected_revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in pages
    )
