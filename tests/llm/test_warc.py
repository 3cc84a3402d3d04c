import gzip
import json
import shutil
from datetime import datetime
from random import Random

import pytest

from quaywatch.llm.warc import fetch_domains, fetch_urls, read_archive, write_archive
from quaywatch.llm.warc_files import format_record, parse_record, url_key
from tests.llm.made_up import generate_text, table, add_conflicting_columns

SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic test pages, including a URL and a payload that attempt WARC header injection.
PAGES = [
    (1, "http://example.org/a", "é" * 500),
    (2, "https://www.example.org/b?y=2&x=1", "é" * 500),
    (3, None, "é" * 500),
    (4, "http://example.org:8080/", "x" * 999),
    (5, "http://example-shop.org/", "x" * 999),
    (6, "", None),
    (7, "http://example.net/ü \r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "no scheme", generate_text(Random(13), 20_000)),
    *(
        (page_id, "http://busy.test/", f"capture {page_id}")
        for page_id in range(10, 40)
    ),
    *((page_id, f"http://site{page_id}.test/", "") for page_id in range(40, 70)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = add_conflicting_columns(
        table(spark, SCHEMA, [*PAGES, PAGES[0], (None, "x", "x")]),
        "payload digest original",
    )
    write_archive(
        pages,
        str(archive_dir),
        datetime(2026, 1, 2),
        block_lines=4,
        shard_blocks=3,
        max_file_bytes=2000,
    )
    return archive_dir


def collect_page_ids(records):
    return sorted(row.page_id for row in records.collect())


def test_pages_round_trip_and_only_large_duplicate_payloads_are_revisits(
    spark, archive
):
    records = read_archive(spark, str(archive)).orderBy("page_id").collect()
    assert [(row.page_id, row.payload.decode()) for row in records] == [
        (page_id, html or "") for page_id, _, html in PAGES
    ]
    assert {
        (row.page_id, row.refers_to) for row in records if row.record_type != "response"
    } == {(1, 3), (2, 3)}
    assert (records[2].url, records[2].date) == ("about:blank", "2026-01-02T00:00:00Z")


def test_files_are_valid_gzip_and_store_duplicate_payload_once(archive):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive.glob("warc/*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    assert content.count("é".encode() * 500) == 1


def test_url_lookup_spans_blocks_and_shards(spark, archive):
    urls = [
        "HTTP://BUSY.test:80",
        "https://busy.test/#top",
        "http://www.example.org/b?x=1&y=2",
        "http://a.a",
        "zz",
        None,
    ]
    records = fetch_urls(
        table(spark, "url STRING", [(url,) for url in urls]), str(archive)
    )
    assert collect_page_ids(records) == [2, 3, 6, *range(10, 40)]


def test_domain_lookup_matches_subdomains_and_ports_but_not_longer_names(
    spark, archive
):
    domains = table(
        spark, "domain STRING", [("example.org",), ("www.example.org",), (None,), ("",)]
    )
    assert collect_page_ids(fetch_domains(domains, str(archive))) == [1, 2, 4]


def test_lookup_requires_only_matching_warc_file(spark, archive, tmp_path):
    index_lines = [
        line
        for file in archive.glob("index/*")
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    (entry,) = (
        json.loads(line.partition(" ")[2])
        for line in index_lines
        if line.startswith("test,site55)/ ")
    )
    partial_archive = shutil.copytree(
        archive, tmp_path / "sparse", ignore=shutil.ignore_patterns("*.warc.gz")
    )
    shutil.copy(archive / entry["record"]["file"], partial_archive / "warc")
    assert collect_page_ids(
        fetch_urls(
            table(spark, "url STRING", [("http://site55.test/",)]), str(partial_archive)
        )
    ) == [55]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(table(spark, SCHEMA, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_url_key_reverses_host_and_canonicalises_url():
    assert (
        url_key("https://user@WWW.Example.org.:443/A b?z=1&a=2#part")
        == "org,example,www)/a%20b?a=2&z=1"
    )


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(
            format_record(1, "http://example.org/", b"payload", "2026-01-02T00:00:00Z")[
                :-5
            ]
        )
