"""Test WARC round trips, conformance to the standard record layout, and filter pushdown before payload decoding."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from daymark.llm.warc import archive_pages, list_captures, read_warc
from daymark.llm.warc_source import DEFAULT_SCHEMA, WarcReader
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import create_dataframe, get_executed_plan, generate_text

# Synthetic pages, one of which has a body that looks like a WARC record header.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
BODIES = [
    None,
    "",
    "<p>é🙂</p>",
    "<p>é🙂</p>",
    "a",
    "a",
    FAKE_WARC_HEADER,
    generate_text(1, 300_000),
]
URLS = ["http://example.com/", None, "http://example.com/\r\nWARC-Type: y"]
PAGES = [(page_id, URLS[page_id % 3], html) for page_id, html in enumerate(BODIES)]


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_directly(path, *filters, schema=DEFAULT_SCHEMA):
    reader = WarcReader({"path": str(path)}, StructType.fromDDL(schema))
    assert not list(reader.pushFilters(list(filters)))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    rows = [*PAGES, PAGES[2], PAGES[3], (None, None, BODIES[2])]
    archive_pages(
        create_dataframe(spark, rows, "pages").coalesce(1),
        str(archive_dir),
        min_revisit_bytes=2,
    )
    return archive_dir


def test_duplicate_payloads_become_revisit_records_referencing_last_page(
    spark, archives
):
    expected = [
        (n, *get_payload_length_and_digest(BODIES[n]), "response", None)
        for n in (0, 1, 3, 3, 4, 5, 6, 7)
    ]
    expected += [
        (page_id, *get_payload_length_and_digest(BODIES[2]), "revisit", 3)
        for page_id in (2, 2, None)
    ]
    actual = collect_sorted_rows(list_captures(spark, str(archives)).drop("url"))
    assert actual == [*sorted(expected[:-1]), expected[-1]]


def test_predicate_pushdown_with_downstream_filters_returns_correct_rows(
    spark, archives
):
    predicate = "warc_type = 'response' AND warc_page_id > 2 AND length(payload) > 1"
    records_df = read_warc(
        spark,
        str(archives),
        "warc_type string, warc_page_id long, payload binary",
        predicate,
    )
    post_scan_plan = get_executed_plan(records_df).partition("BatchScan")[0]
    assert (
        "length(payload" in post_scan_plan
        and "response" not in post_scan_plan
        and "> 2" not in post_scan_plan
    )
    union_df = records_df.filter("warc_page_id = 3").union(
        records_df.filter("warc_page_id > 3")
    )
    assert collect_sorted_rows(union_df, "warc_page_id", "payload") == [
        (n, BODIES[n].encode()) for n in (3, 3, 6, 7)
    ]


def test_standard_gzip_reads_a_record_at_each_offset(spark, archives):
    (archive_path,) = archives.glob("*.warc.gz")
    for record in read_directly(archive_path):
        header, _, remainder = gzip.decompress(
            archive_path.read_bytes()[record["offset"] :]
        ).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: re")
            and header.count(b"\nWARC-Type") == 1
        )
        assert remainder[: record["content_length"] + 4].endswith(
            record["payload"] + b"\r\n\r\n"
        )


def test_filtered_or_pruned_payloads_are_not_decoded(spark, archives, tmp_path):
    (archive_path,) = archives.glob("*.warc.gz")
    # Deliberately corrupt bytes in the middle of the long page.
    corrupted = bytearray(archive_path.read_bytes())
    corrupted[100_000:100_100] = bytes(100)
    (tmp_path / "damaged.warc.gz").write_bytes(corrupted)
    assert len(read_directly(tmp_path, api.EqualTo(("warc_type",), "revisit"))) == 3
    assert len(read_directly(tmp_path, schema="warc_type string")) == 11
    with pytest.raises(ValueError, match="damaged.warc.gz"):
        read_directly(tmp_path)


@pytest.mark.parametrize("packing", ["plain", "by record", "whole"])
def test_reads_third_party_archives_and_detects_truncation(spark, tmp_path, packing):
    def build_record(warc_type, block, extra_headers=b""):
        return b"WARC/1.0\r\nwarc-type:%s\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
            warc_type,
            extra_headers,
            len(block),
            block,
        )

    long_block = generate_text(2, 300_000).encode()
    folded_header = b"WARC-Target-URI: http://example.com/a\r\n  b\r\n"
    records = [
        build_record(b"warcinfo", b""),
        build_record(b"resource", long_block),
        build_record(b"metadata", b"x", folded_header),
    ] * 2
    parts_by_format = {
        "plain": records,
        "by record": map(gzip.compress, records),
        "whole": [gzip.compress(b"".join(records), 1)],
    }
    archive_path = tmp_path / "other.warc"
    archive_path.write_bytes(b"".join(parts_by_format[packing]))
    assert [row["payload"] for row in read_directly(archive_path)] == [
        b"",
        long_block,
        b"x",
    ] * 2
    non_https_filter = api.Not(api.StringStartsWith(("warc_target_uri",), "https"))
    assert [
        row["warc_target_uri"] for row in read_directly(archive_path, non_https_filter)
    ] == ["http://example.com/a b"] * 2
    archive_path.write_bytes(archive_path.read_bytes()[:-5000])
    with pytest.raises(ValueError, match="cut off"):
        read_directly(archive_path, non_https_filter)


def test_small_files_share_a_partition_and_draft_files_are_ignored(spark, tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 40,
        "c.warc.gz": 40,
        "skipped.warc": 5,
        "d.warc.gz.draft": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        {"path": str(tmp_path), "partitionBytes": "100"},
        StructType.fromDDL(DEFAULT_SCHEMA),
    )
    payload_filter = api.IsNotNull(("payload",))
    assert list(
        reader.pushFilters(
            [api.Not(api.StringContains(("file",), "skipped")), payload_filter]
        )
    ) == [payload_filter]
    files_by_partition = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert files_by_partition == [["a.warc"], ["b.warc", "c.warc.gz"]]
