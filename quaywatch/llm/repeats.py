"""Exact substring deduplication: find and remove long repeated byte strings with one suffix array per shard.

1. Every window of ``min_length`` bytes has an *anchor* (minimizer), the minimum hash of its shorter substrings.
   Texts are split into overlapping *pieces* whose windows share an anchor. Identical windows therefore fall
   in pieces with the same anchor, so the corpus can be sharded by anchor without missing a repeat.
2. Anchors that occur once are dropped, and identical pieces are deduplicated into one *variant*. Up to this
   point only hashes and positions are shuffled.
3. The variants of an anchor are indexed in one enhanced suffix array, whose LCP interval tree gives the maximal
   repeats and all their occurrences. With a single variant the tree has one node, the piece itself,
   unless the piece is *periodic*: it contains its anchor twice and so may have internal repeats.
4. A skewed anchor with too many variants for one task, e.g. at the boundary of common boilerplate, is resharded
   by longer anchors. The final anchor length is the full window, so the recursion always terminates.

Pieces are treated as identical if both their 64-bit anchors and their 64-bit digests match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    first,
    octet_length,
    size,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from quaywatch.llm.arrays import (
    distinct,
    flatten_bytes,
    slice_by_budget,
    expand_ranges,
    find_run_bounds,
)
from quaywatch.llm.batches import Columns, map_batches, map_groups, with_batch_column
from quaywatch.llm.corpus import (
    BROADCAST_BYTES,
    deduplicate_by_key,
    text_bytes,
    join_texts,
)
from quaywatch.llm.scratch import ScratchTables, stored
from quaywatch.llm.suffix_array import maximal_repeats, window_hashes
from quaywatch.operators.joins import skew_join, broadcast_if_small

MIN_LENGTH = 200

# Maximum variants per anchor in one suffix array. Each variant is shorter than two windows.
MAX_VARIANTS = 4096

# Small anchor groups are batched into a suffix array of about this size. Hashing uses strides that fit the CPU cache.
_SHARD_BYTES = 128 * 1024
_STRIDE = 32 * 1024

_VARIANT_KEYS = ["anchor", "digest"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"

# Takes a shard's bytes, offsets and minimum repeat length; yields the positions, lengths and digests of its repeats.
_RepeatReporter = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or share a document; matches never cross documents. Adds
    ``spans`` (the merged removed ranges, as byte offsets ``start`` and ``end``), ``n_bytes``, ``n_removed`` and
    ``kept``, the remaining bytes. With ``whole_characters``, partial UTF-8 characters are dropped from ``kept``.

    Null text is treated as empty. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    maximum text. Existing columns named like the four new ones are overwritten. Empty input returns no rows.
    """
    deduplicated = deduplicate_by_key(
        docs.drop("spans", "n_bytes", "n_removed", "kept")
    )
    with ScratchTables(docs.sparkSession) as scratch:
        covered_spans = _RepeatFinder(
            min_length, max_variants, itemised=False, scratch=scratch
        ).in_documents(deduplicated)
        merged_spans = _merge_overlaps(
            covered_spans.selectExpr("doc_id", "start", "start + length AS end"),
            ["doc_id"],
        )
        spans = stored(
            merged_spans.groupBy("doc_id").agg(
                expr("sort_array(collect_list(struct(start, end))) AS spans")
            )
        )
    docs_with_spans = (
        deduplicated.select("doc_id", struct("*").alias("document"))
        .join(broadcast_if_small(spans, BROADCAST_BYTES), "doc_id", "left")
        .withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))
    )
    content = text_bytes("document.text")
    remove_fn = partial(_remove_spans, whole_characters=whole_characters)
    return with_batch_column(
        docs_with_spans,
        "kept",
        "binary",
        remove_fn,
        when(size("spans") > 0, content),
        col("spans"),
    ).select(
        "document.*",
        "spans",
        octet_length(content).cast("bigint").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        coalesce("kept", content).alias("kept"),
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Return one row (``doc_id``, ``start``) per occurrence of each repeat of at least ``min_length`` bytes.

    A group is keyed by its first occurrence and length (``first_doc_id``, ``first_start``, ``length``) and has
    ``occurrences`` rows. Repeats that span multiple shards are merged. If part of a
    long repeat has additional occurrences, the repeat may be reported as the segments around that part.
    The groups cover exactly the bytes :func:`remove_repeats` removes, with the same null and duplicate id handling.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        finder = _RepeatFinder(min_length, max_variants, itemised=True, scratch=scratch)
        occurrences = scratch.store(
            finder.in_documents(deduplicate_by_key(docs.select("doc_id", "text")))
        )
        first_occurrences = occurrences.groupBy("repeat").agg(
            expr("min(struct(doc_id, start)) AS first")
        )
        relative_offsets = skew_join(
            occurrences, first_occurrences, "repeat"
        ).selectExpr(
            "repeat", "length", "first", "doc_id", "start - first.start AS shift"
        )
        # Segments of the same long repeat have identical offsets relative to their first occurrences.
        merge_keys = ["first_doc_id", "occurrences", "shifts"]
        segments = (
            relative_offsets.groupBy("repeat", "length", "first")
            .agg(
                expr("count(*) AS occurrences"),
                expr("bit_xor(xxhash64(doc_id, shift)) AS shifts"),
            )
            .selectExpr(
                "*",
                "first.doc_id AS first_doc_id",
                "first.start",
                "first.start + length AS end",
            )
        )
        merged = _merge_overlaps(segments, merge_keys, "min(repeat) AS repeat")
        return stored(
            skew_join(
                relative_offsets.select("repeat", "doc_id", "shift"),
                merged,
                "repeat",
                "inner",
            ).selectExpr(
                "first_doc_id",
                "start AS first_start",
                "end - start AS length",
                "occurrences",
                "doc_id",
                "start + shift AS start",
            )
        )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeats as (``doc_id``, ``start``, ``length``, ``repeat``): each occurrence if ``itemised``, else their union."""

    window: int
    max_variants: int
    itemised: bool
    scratch: ScratchTables

    def in_documents(self, docs: DataFrame) -> DataFrame:
        if self.window < 1:
            raise ValueError("min_length must be positive")
        anchor_lengths = (
            max(1, self.window // 3),
            self.window - self.window // 8,
            self.window,
        )
        return self._in_texts(
            docs.select("doc_id", text_bytes().alias("text")), anchor_lengths
        )

    def _in_texts(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        id_type = texts.schema["doc_id"].dataType.simpleString()
        split_fn = partial(
            _split_at_anchors,
            window=self.window,
            anchor_length=anchor_lengths[0],
            each_period=self.itemised,
        )
        with ScratchTables(texts.sparkSession) as inner_scratch:
            schema = f"doc_id {id_type}, start INT, length INT, anchor BIGINT, digest BIGINT, periodic BOOLEAN"
            pieces = inner_scratch.store(map_batches(texts, split_fn, schema))
            anchors = pieces.groupBy("anchor").agg(
                expr("count(*) > 1 OR bool_or(periodic) AS recurs")
            )
            repeated_anchors = anchors.filter("recurs").select("anchor")
            pieces = self.scratch.store(
                skew_join(
                    pieces, repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
                )
            )

        variants = self.scratch.store(
            pieces.groupBy(*_VARIANT_KEYS, "periodic").agg(
                *(first(name).alias(name) for name in ("doc_id", "start", "length")),
                expr("count(*) > 1 AS repeated"),
            )
        )
        variant_counts = self.scratch.store(
            variants.groupBy("anchor").agg(expr("count(*) AS variants"))
        )
        variants = skew_join(variants, variant_counts, "anchor", "inner")
        whole_piece_repeats = variants.filter(
            "variants = 1 AND NOT periodic"
        ).selectExpr(
            *_VARIANT_KEYS, "0 AS offset", "length", "struct(anchor, digest) AS repeat"
        )
        contents = self._contents(variants.filter("variants > 1 OR periodic"), texts)
        is_skewed = col("variants") > self.max_variants
        if len(anchor_lengths) == 1 or variant_counts.filter(is_skewed).isEmpty():
            shard_repeats = self._in_shards(contents)
        else:
            contents = self.scratch.store(contents)
            skewed_texts = contents.filter(is_skewed).selectExpr(
                "struct(anchor, digest, copy) AS doc_id", "text"
            )
            resharded = self._in_texts(skewed_texts, anchor_lengths[1:]).filter(
                "doc_id.copy = 0"
            )
            shard_repeats = self._in_shards(contents.filter(~is_skewed)).unionByName(
                resharded.selectExpr(
                    "doc_id.anchor",
                    "doc_id.digest",
                    "start AS offset",
                    "length",
                    "repeat",
                )
            )
        return skew_join(
            pieces.drop("length"),
            whole_piece_repeats.unionByName(shard_repeats),
            _VARIANT_KEYS,
            "inner",
        ).selectExpr("doc_id", "start + offset AS start", "length", "repeat")

    def _contents(self, variants: DataFrame, texts: DataFrame) -> DataFrame:
        """Extract the bytes of each variant. A repeated variant is emitted twice to represent all its duplicates."""
        variants_by_doc = variants.groupBy("doc_id").agg(
            expr(
                "collect_list(struct(anchor, digest, variants, repeated, start, length)) AS pieces"
            )
        )
        return (
            join_texts(self.scratch.store(variants_by_doc), texts)
            .selectExpr(
                "inline(transform(pieces, p -> struct(p, substring(text, p.start + 1, p.length) AS text)))"
            )
            .selectExpr(
                "p.anchor",
                "p.digest",
                "p.variants",
                "text",
                "explode(sequence(0, int(p.repeated))) AS copy",
            )
        )

    def _in_shards(self, contents: DataFrame) -> DataFrame:
        scan_fn = partial(
            _scan_shards,
            window=self.window,
            report=_find_all_occurrences if self.itemised else _find_covered_spans,
        )
        schema = "anchor BIGINT, digest BIGINT, offset INT, length INT, content BIGINT"
        return map_groups(
            contents.drop("variants"), ["anchor"], scan_fn, schema
        ).selectExpr(
            *_VARIANT_KEYS,
            "offset",
            "length",
            "struct(anchor, content AS digest) AS repeat",
        )


def _merge_overlaps(spans: DataFrame, keys: list[str], *agg_exprs: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key. All spans for a key must belong to the same document."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*keys, "run")
        .agg(*map(expr, ("min(start) AS start", "max(end) AS end", *agg_exprs)))
    )


def _split_at_anchors(
    batch: pa.RecordBatch, window: int, anchor_length: int, each_period: bool
) -> Iterator[Columns]:
    """Split texts by anchor. ``each_period`` also splits where an anchor recurs, so shifted periodic texts align."""
    data, offsets = flatten_bytes(batch["text"])
    if len(data) < window:
        return
    run_starts, anchors, expiry_positions = _find_anchor_runs(
        data, window, anchor_length
    )
    windows_end = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = distinct(
        np.concatenate(
            (
                run_starts,
                offsets,
                windows_end,
                expiry_positions + 1 if each_period else offsets,
            )
        )
    )
    rows = offsets.searchsorted(bounds[:-1], "right") - 1
    # The anchor never changes in periodic text, so cap pieces at the number of windows one anchor occurrence can span.
    max_windows = window - anchor_length + 1
    piece_counts = np.where(
        bounds[:-1] < windows_end[rows], -(-np.diff(bounds) // max_windows), 0
    )
    run_idx, piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = bounds[run_idx] + piece_idx * max_windows
    rows = rows[run_idx]
    ends = np.minimum(starts + max_windows, bounds[run_idx + 1]) + window - 1
    anchors = anchors[run_starts.searchsorted(starts, "right") - 1].view(np.int64)
    is_periodic = expiry_positions.searchsorted(starts) < expiry_positions.searchsorted(
        ends - window
    )
    digests = _hash_spans(data, starts, ends)
    yield batch["doc_id"].take(rows), starts - offsets[
        rows
    ], ends - starts, anchors, digests, is_periodic


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor run's start and anchor, and the positions of windows that begin with their own anchor."""
    hashes_per_window = window - anchor_length + 1
    stride_results = []
    for start in range(0, len(data) - window + 1, _STRIDE):
        hashes = window_hashes(
            data[start : start + _STRIDE + window - 1], anchor_length
        )
        rolling_min, width = hashes, 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = find_run_bounds(rolling_min)[:-1]
        stride_results.append(
            (
                start + run_starts,
                rolling_min[run_starts],
                start + np.flatnonzero(rolling_min == hashes[: len(rolling_min)]),
            )
        )
    positions, anchors, expiry_positions = map(np.concatenate, zip(*stride_results))
    run_starts = find_run_bounds(anchors)[:-1]
    return positions[run_starts], anchors[run_starts], expiry_positions


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = data.data
    digests = (
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _scan_shards(
    batch: pa.RecordBatch, bounds: np.ndarray, window: int, report: _RepeatReporter
) -> Iterator[Columns]:
    _, byte_offsets = flatten_bytes(batch["text"])
    for chunk in slice_by_budget(np.diff(byte_offsets[bounds]), _SHARD_BYTES):
        shard = batch.slice(
            bounds[chunk.start], bounds[chunk.stop] - bounds[chunk.start]
        )
        anchors, digests, copy_idx = (
            shard[name].to_numpy() for name in (*_VARIANT_KEYS, "copy")
        )
        data, offsets = flatten_bytes(shard["text"])
        for positions, lengths, repeat_digests in report(data, offsets, window):
            rows = offsets.searchsorted(positions, "right") - 1
            columns = (
                anchors[rows],
                digests[rows],
                positions - offsets[rows],
                lengths,
                repeat_digests,
            )
            yield [column[copy_idx[rows] == 0] for column in columns]


def _find_all_occurrences(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for length, positions in maximal_repeats(data, offsets, window):
        digest = _hash_spans(data, positions[:1], positions[:1] + length)
        yield positions, np.full(len(positions), length), digest.repeat(len(positions))


def _find_covered_spans(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the union of all repeat occurrences, which is sufficient for removal and shuffles far fewer rows."""
    max_lengths = np.zeros(len(data), np.int32)
    # Intervals are yielded in post-order, so iterating in reverse writes the longest repeat last.
    for length, positions in reversed(list(maximal_repeats(data, offsets, window))):
        max_lengths[positions] = length
    if len(starts := np.flatnonzero(max_lengths)):
        running_max_end = np.maximum.accumulate(starts + max_lengths[starts])
        is_new_span = starts[1:] >= running_max_end[:-1]
        starts = starts[np.append(True, is_new_span)]
        ends = running_max_end[np.append(is_new_span, True)]
        yield starts, ends - starts, np.zeros_like(starts)


def _remove_spans(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        parts = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    rows = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [remove_from_text(text, spans) if spans else None for text, spans in rows],
        pa.binary(),
    )
