"""Write pages to WARC files and look them up through a two-level capture index.

An archive is a folder with three parts:

- ``warc/``: the records. Large duplicate payloads are stored once, and the duplicates become revisit records.
- ``index/``: one line per record, sorted by reversed-host URL key (SURT) and split into compressed blocks. Each
  *shard* of blocks is followed by its directory, a sparse index with the first and last key of every block.
- ``shards/``: a small Parquet table with each shard's key range and directory location.

A lookup binary-searches the shards, a directory and a block, and reads only the byte ranges it needs. The
shard table is written last and references only files from successful tasks, so an archive is either
complete or absent. Tasks access the folder, an absolute path or a URI, through PyArrow's file systems.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, from_json, lit, octet_length

from quaywatch.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_partitions,
    rows_to_columns,
)
from quaywatch.llm.corpus import (
    BROADCAST_BYTES,
    deduplicate_by_key,
    get_shuffle_partitions,
    text_bytes,
    text_as_utf8,
)
from quaywatch.llm.scratch import ScratchTables
from quaywatch.llm.warc_files import (
    MemberReader,
    MemberWriter,
    format_record,
    parse_block,
    parse_record,
    url_key,
)
from quaywatch.operators.joins import skew_join, broadcast_if_small

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 1024**3

# These defaults give one million records per shard. A lookup collects one row per shard to the driver.
BLOCK_LINES = 250
SHARD_BLOCKS = 4000

# File offsets are bucketed by this size; records that start in the same bucket are read by the same task.
_READ_STRETCH_BYTES = 16 * 1024
_OUTPUT_ROWS = 10_000

_LOCATION_TYPE = "STRUCT<file: STRING, offset: BIGINT, length: BIGINT>"
_SHARD_SCHEMA = f"first STRING, last STRING, directory {_LOCATION_TYPE}"
_RECORD_SCHEMA = "page_id BIGINT, url STRING, date STRING, record_type STRING, refers_to BIGINT, payload BINARY"

Item = TypeVar("Item")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    block_lines: int = BLOCK_LINES,
    shard_blocks: int = SHARD_BLOCKS,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write a new indexed archive with one record per page (``page_id``, ``url``, ``html``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response and the others as revisits. Null HTML becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. Rows with a null id are dropped, and duplicate ids keep the row with the greatest HTML
    value. Other columns are ignored. Empty input produces a valid, empty archive.
    """
    date = f"{(captured_at or datetime.now(UTC)):%Y-%m-%dT%H:%M:%SZ}"
    unique_pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        col("page_id").cast("bigint"),
        text_as_utf8("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    with ScratchTables(pages.sparkSession) as scratch:
        large_pages = unique_pages.filter(octet_length("payload") >= min_revisit_bytes)
        digests = scratch.store(
            large_pages.selectExpr(
                "page_id", "url", "unhex(sha2(payload, 256)) AS digest"
            )
        )
        revisits = scratch.store(_find_revisits(digests))
        records = unique_pages.join(
            broadcast_if_small(revisits, BROADCAST_BYTES), "page_id", "left"
        )
        write_partition = partial(
            _write_records, folder=folder, date=date, max_file_bytes=max_file_bytes
        )
        schema = (
            f"page_id BIGINT, refers_to BIGINT, key STRING, record {_LOCATION_TYPE}"
        )
        captures = scratch.store(map_partitions(records, write_partition, schema))

        originals = captures.selectExpr("page_id AS refers_to", "record AS original")
        resolved_revisits = skew_join(
            captures.filter("refers_to IS NOT NULL"), originals, "refers_to", "inner"
        )
        index_lines = (
            resolved_revisits.unionByName(
                captures.filter("refers_to IS NULL"), allowMissingColumns=True
            )
            .selectExpr("key", "to_json(struct(page_id, record, original)) AS entry")
            .repartitionByRange("key", "entry")
            .sortWithinPartitions("key", "entry")
        )
        write_partition = partial(
            _write_shards,
            folder=folder,
            block_lines=block_lines,
            shard_blocks=shard_blocks,
        )
        map_partitions(index_lines, write_partition, _SHARD_SCHEMA).write.parquet(
            f"{folder}/shards"
        )


def fetch_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Fetch the distinct records whose URL key matches that of any ``url``. See :func:`read_archive` for the schema."""
    keys = map_batches(urls.select(text_as_utf8("url")), _keys, "low STRING").distinct()
    return _fetch_key_ranges(keys.withColumn("high", concat("low", lit(" "))), folder)


def fetch_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Fetch the distinct records for each ``domain`` and its subdomains. Null and empty domains match nothing."""
    host_keys = map_batches(
        domains.filter("domain != ''").select("domain"), _keys, "key STRING"
    )
    # A reversed host ends at ')' (path), ',' (subdomain) or ':' (port); the next ASCII character bounds each range.
    bounds = "stack(3, host || ')', host || '*', host || ',', host || '-', host || ':', host || ';') AS (low, high)"
    return _fetch_key_ranges(
        host_keys.selectExpr("substring_index(key, ')', 1) AS host")
        .distinct()
        .selectExpr(bounds),
        folder,
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records: ``page_id``, ``url``, ``date``, ``record_type``, ``refers_to`` and the full ``payload``.

    A revisit's payload is read from the original response, whose page id is in ``refers_to``.
    """
    return _fetch_key_ranges(
        spark.range(1, numPartitions=1).select(
            lit("").alias("low"), lit("\x7f").alias("high")
        ),
        folder,
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    digest_stats = digests.groupBy("digest").agg(
        F.max("page_id").alias("page_id"), count("*").alias("pages")
    )
    originals = digests.join(digest_stats.filter("pages > 1"), "page_id", "left_semi")
    originals_by_digest = originals.selectExpr(
        "digest", "struct(page_id, url) AS original"
    )
    return (
        skew_join(digests.drop("url"), originals_by_digest, "digest", "inner")
        .filter("page_id != original.page_id")
        .select("page_id", "original")
    )


def _fetch_key_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose key falls in any half-open range [``low``, ``high``).

    The lookup is repartitioned at each index level, so a hot key is spread across many tasks, and
    each task reads its part of a file in offset order.
    """
    shard_table = key_ranges.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{folder}/shards"
    )
    shards = sorted(
        (first, last, tuple(directory))
        for first, last, directory in shard_table.collect()
    )
    find_blocks = partial(_find_blocks, folder=folder, shards=shards)
    blocks = map_partitions(
        key_ranges.sortWithinPartitions("low"),
        find_blocks,
        f"low STRING, high STRING, block {_LOCATION_TYPE}",
    )
    find_entries = partial(_find_entries, folder=folder)
    offset_bucket = expr(f"record.offset DIV {_READ_STRETCH_BYTES}")
    entries = (
        map_partitions(
            blocks.repartition("block").sortWithinPartitions("block", "low"),
            find_entries,
            "entry STRING",
        )
        .select(
            from_json(
                "entry", f"record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
            ).alias("entry")
        )
        .select("entry.*")
        .repartition(
            get_shuffle_partitions(key_ranges.sparkSession),
            "record.file",
            offset_bucket,
        )
        .sortWithinPartitions("record")
    )
    return map_partitions(
        entries, partial(_read_records, folder=folder), _RECORD_SCHEMA
    )


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[Columns]:
    with MemberWriter(folder, "warc/{}.warc.gz", max_file_bytes) as writer:
        for batch in batches:
            pages = batch.to_pylist()
            locations = [
                writer.append(format_record(date=date, **page)) for page in pages
            ]
            refers_to = [
                page["original"] and page["original"]["page_id"] for page in pages
            ]
            yield batch["page_id"], refers_to, [
                url_key(page["url"]) for page in pages
            ], locations


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int, shard_blocks: int
) -> Iterator[Columns]:
    with MemberWriter(folder, "index/{}.gz", MAX_FILE_BYTES) as writer:
        blocks = (
            (
                lines[0][0],
                lines[-1][0],
                writer.append(
                    "".join(f"{key} {entry}\n" for key, entry in lines).encode()
                ),
            )
            for lines in _iter_chunks(_iter_rows(batches), block_lines)
        )
        for directory in _iter_chunks(blocks, shard_blocks):
            yield [directory[0][0]], [directory[-1][1]], [
                writer.append(f"{json.dumps(directory)}\n".encode())
            ]


def _keys(batch: pa.RecordBatch) -> Iterator[Columns]:
    yield [[url_key(url) for url in batch[0].to_pylist()]]


def _find_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, shards: Sequence[tuple]
) -> Iterator[Columns]:
    with MemberReader(folder) as reader:
        read_directory = lru_cache(2)(
            lambda location: json.loads(reader.read(*location))
        )
        matches = (
            (low, high, tuple(block))
            for low, high in _iter_rows(batches)
            for directory in _find_overlapping_locations(shards, low, high)
            for block in _find_overlapping_locations(
                read_directory(directory), low, high
            )
        )
        yield from map(rows_to_columns, _iter_chunks(matches, _OUTPUT_ROWS))


def _find_entries(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    """Yield each matching entry once: a block's ranges are sorted, so each search resumes where the last ended."""

    def iter_matching_entries(reader: MemberReader) -> Iterator[str]:
        for block, key_ranges in groupby(_iter_rows(batches), itemgetter(2)):
            (keys, entries), end = parse_block(reader.read(**block)), 0
            for low, high, _ in key_ranges:
                start = bisect_left(keys, low, end)
                end = bisect_left(keys, high, end)
                yield from entries[start:end]

    with MemberReader(folder) as reader:
        yield from (
            [entries]
            for entries in _iter_chunks(iter_matching_entries(reader), _OUTPUT_ROWS)
        )


def _read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    records, buffered_bytes = [], 0
    with MemberReader(folder) as reader:
        for record_location, original_location in _iter_rows(batches):
            (headers, payload), refers_to = (
                parse_record(reader.read(**record_location)),
                None,
            )
            if original_location:
                original_headers, payload = parse_record(
                    reader.read(**original_location)
                )
                if original_headers["WARC-Record-ID"] != headers["WARC-Refers-To"]:
                    raise ValueError(
                        f"the index leads {headers['WARC-Record-ID']} to the wrong response"
                    )
                refers_to = int(original_headers["Page-ID"])
            metadata = (
                headers[name] for name in ("WARC-Target-URI", "WARC-Date", "WARC-Type")
            )
            records.append((int(headers["Page-ID"]), *metadata, refers_to, payload))
            if (buffered_bytes := buffered_bytes + len(payload)) >= BATCH_BYTES or len(
                records
            ) == _OUTPUT_ROWS:
                yield rows_to_columns(records)
                records, buffered_bytes = [], 0
    if records:
        yield rows_to_columns(records)


def _find_overlapping_locations(
    directory: Sequence[Sequence], low: str, high: str
) -> list:
    """Return the locations of the sorted (first key, last key, location) entries overlapping [``low``, ``high``)."""
    start = bisect_left(directory, low, key=itemgetter(1))
    end = bisect_left(directory, high, key=itemgetter(0))
    return [location for _, _, location in directory[start:end]]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_chunks(items: Iterator[Item], size: int) -> Iterator[list[Item]]:
    while chunk := list(islice(items, size)):
        yield chunk
