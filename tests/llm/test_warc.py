"""Tests for WARC archives: round trips, file format and indexed reads."""

import gzip
import re
import shutil

import pytest
from pyspark.sql import functions as F

from stakelens.llm import warc
from stakelens.llm.jobs import archive_pages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_dir,
    generate_text,
    run_reference_query,
)
from tests.support import (
    AS_OF,
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    get_sample_dir,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "é" * 50,
    "e" * 99,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4,
]
URLS = ["https://site.example/ä b", None, "", "http://x.example/\r\nWARC-Type: revisit"]
PAGES = [(100 - i, URLS[i % 4], html) for i, html in enumerate(PAYLOADS * 3)]


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_job_matches_reference_query(spark, tmp_path, source):
    data_dir = (
        get_sample_dir("sf0.01")
        if source == "sample"
        else create_corpus_dir(tmp_path, pages=create_df(spark, PAGE_SCHEMA, PAGES))
    )
    assert_tables_equal(
        archive_pages(spark, data_dir), run_reference_query("archive_pages", data_dir)
    )


def test_pages_round_trip_with_full_or_filtered_index(spark, tmp_path):
    index_df = warc.write_archives(
        create_df(spark, PAGE_SCHEMA, PAGES),
        str(tmp_path / "new crawl"),
        AS_OF,
        archive_bytes=1000,
    )
    assert index_df.select("file").distinct().count() > 5
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_rows_equal(warc.read_pages(index_df, index_df), expected)
    assert_rows_equal(
        warc.read_pages(index_df.filter("page_id > 88"), index_df),
        [page for page in expected if page[0] > 88],
    )


def test_archives_are_standard_gzipped_warc(spark, tmp_path):
    warc.write_archives(
        create_df(spark, PAGE_SCHEMA, PAGES), str(tmp_path / "crawl"), AS_OF
    )
    data = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("crawl/records/*.warc.gz")
    )
    record_types = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, len(fields), fields["WARC-Date"]) == (
            "WARC/1.1",
            len(lines),
            "2022-11-15T00:00:00Z",
        )
        assert re.fullmatch("<urn:uuid:.*>", fields["WARC-Record-ID"])
        assert (
            data.startswith(b"HTTP/1.1 200 OK")
            and data[length : length + 4] == b"\r\n\r\n"
        )
        record_types.append(fields["WARC-Type"])
        data = data[length + 4 :]
    assert (record_types.count("response"), record_types.count("revisit")) == (
        len(PAGES) - 8,
        8,
    )


def test_nearby_reads_are_coalesced_up_to_size_limit():
    byte_ranges = [
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 100),
        (151, 10),
        (151, 10),
    ]
    reads = warc.coalesce_reads(
        [{"offset": offset, "length": length} for offset, length in byte_ranges],
        max_gap=5,
        max_read=50,
    )
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [41],
        [51],
        [151, 151],
    ]


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(i, "http://site.example", generate_text(i)) for i in range(5)],
    ).coalesce(1)
    index_df = warc.write_archives(pages_df, str(tmp_path / "crawl"), AS_OF)
    (archive_path,) = tmp_path.glob("crawl/records/*.warc.gz")
    # Corrupt the first record and add an orphaned file like one left by a failed task.
    archive_path.write_bytes(bytes(40) + archive_path.read_bytes()[40:])
    archive_path.with_name("stray.warc.gz").write_bytes(b"cut off")
    assert_rows_equal(
        warc.read_records(index_df.filter("offset > 0")).select("page_id"),
        [(1,), (2,), (3,), (4,)],
    )
    with pytest.raises(Exception, match="decompressing"):
        warc.read_records(index_df).collect()
    with pytest.raises(Exception, match="does not match the index"):
        warc.read_records(
            index_df.filter("offset > 0").withColumn("payload_digest", F.lit("0"))
        ).collect()


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, None, generate_text(0)) for page_id in (None, 1, 1, 2, 2)],
    )
    colliding_df = pages_df.withColumns({"payload": F.lit(1), "original": F.lit(1)})
    index_df = warc.write_archives(colliding_df, str(tmp_path / "a"), AS_OF)
    assert_rows_equal(
        warc.read_records(index_df)["page_id", "refers_to"],
        [(None, None), (1, None), (1, None), (2, 1), (2, 1)],
    )
    assert warc.read_records(
        warc.write_archives(
            create_df(spark, PAGE_SCHEMA, []), str(tmp_path / "b"), AS_OF
        )
    ).isEmpty()


def test_copied_archives_can_be_reindexed(spark, tmp_path):
    pages = [*PAGES, (None, "http://long.example/", generate_text("long", 40_000))]
    original_index_df = warc.write_archives(
        create_df(spark, PAGE_SCHEMA, pages), str(tmp_path / "crawl"), AS_OF
    )
    copied_paths = list(
        shutil.copytree(tmp_path / "crawl/records", tmp_path / "a copy").iterdir()
    )
    rebuilt_index_df = warc.index_archives(spark, map(str, copied_paths * 2))
    assert_tables_equal(
        rebuilt_index_df.drop("file", "url"), original_index_df.drop("file", "url")
    )
    assert_rows_equal(
        warc.read_pages(rebuilt_index_df, rebuilt_index_df).drop("url"),
        [(page_id, html or "") for page_id, _, html in pages],
    )
    assert warc.index_archives(spark, []).isEmpty()

    # Truncate an archive to simulate an interrupted copy.
    copied_paths[0].write_bytes(copied_paths[0].read_bytes()[:-3])
    with pytest.raises(Exception, match="is cut off"):
        rebuilt_index_df.collect()


def test_consecutive_large_payloads_are_split_into_small_batches():
    records = [{"payload": bytes(3 << 20)}] * 10 + [{"payload": None}] * 300
    batch_sizes = [
        (len(batch), batch.nbytes)
        for batch in warc._iter_batches(records, warc.RECORD_SCHEMA)
    ]
    assert sum(num_rows for num_rows, _ in batch_sizes) == len(records)
    assert max(num_bytes for _, num_bytes in batch_sizes) < 10 << 20
