"""Exact Jaccard similarity self-join on word shingles that uses set relations to avoid redundant work.

1. Deduplicate documents with identical shingle sets.
2. Group sets that share a MinHash band under a *leader*, and delta-encode them against it in bundles
   of bounded size. Members verified as connected to the leader form one *unit* with it. Every other
   bundle or singleton set is its own unit. MinHash only affects how sets are bundled.
3. Build an inverted index on the units' prefixes. Probing its posting lists in blocks generates every
   candidate pair of units that could contain a link.
4. Verify each candidate pair by intersecting the pivots and deriving the members' overlaps from the result.

Pairs within a connected unit cannot change a component, so a large group of near-duplicates takes
linear time unless link counts are requested.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct
from xxhash import xxh3_128_digest

from quaywatch.llm.arrays import slice_by_budget, find_run_bounds, split_lists
from quaywatch.llm.batches import Columns, map_batches, map_groups, rows_to_columns
from quaywatch.llm.corpus import (
    BROADCAST_BYTES,
    deduplicate_by_key,
    get_shuffle_partitions,
    text_as_utf8,
    join_texts,
)
from quaywatch.llm.scratch import ScratchTables, stored
from quaywatch.llm.shingles import (
    SHINGLE_WORDS,
    Bundle,
    meets_jaccard_threshold,
    propagate_min_labels,
    min_hash_bands,
    select_prefix_tokens,
    probe_posting_lists,
    shingle_sets,
)
from quaywatch.operators.graphs import connected_components
from quaywatch.operators.joins import skew_join, broadcast_if_small
from quaywatch.session import checkpointed

THRESHOLD = 0.8

# A leader's group is split into bundles of about BUNDLE_SETS sets, or fewer if they reach BUNDLE_SHINGLES shingles.
BUNDLE_SETS = 256
BUNDLE_SHINGLES = 250_000

# Index buckets target a quarter of this many entries. Buckets that exceed the full limit are probed in tiles.
TILE_ENTRIES = 200_000

# Size of the shingle frequency table, at one byte per hash bucket. Independent of corpus size.
FREQUENCY_BUCKETS = 1 << 22

_MIN_HASH_SHINGLES = 32 * 1024

# Members of a ``joined`` unit are known to be in the same component, and ``unit`` is their minimum id.
_BUNDLE_SCHEMA = "unit BIGINT, joined BOOLEAN, " + ", ".join(
    f"{name} ARRAY<BIGINT>" for name in Bundle._fields
)


def jaccard_components(
    docs_df: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    bundle_sets: int = BUNDLE_SETS,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id) per document.

    Each document is a set of distinct ``width``-word shingles, with ASCII letters lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``count_links`` adds ``n_links``, which requires comparing all bundle pairs within each near-duplicate group.

    Texts that are null or contain no words have an empty set and no links. Rows with a null id are
    dropped, and duplicate ids keep the greatest text. Other columns are ignored. Empty input returns an
    empty DataFrame. ``bundle_sets`` and ``tile_entries`` control task size and never affect the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = deduplicate_by_key(docs_df.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), text_as_utf8().alias("text")
    )
    with ScratchTables(docs_df.sparkSession) as scratch:
        schema = "doc_id BIGINT, size BIGINT, digest BINARY, bands ARRAY<BIGINT>, recurrences ARRAY<INT>"
        signatures_df = scratch.store(
            map_batches(texts_df, partial(_compute_signatures, width=width), schema)
        )
        sets_df = scratch.store(_deduplicate_sets(signatures_df))
        members_df = scratch.store(_assign_leaders(sets_df, bundle_sets, scratch))
        bundle_fn = partial(_build_bundles, width=width, threshold=ratio)
        bundles_df = scratch.store(
            map_groups(
                join_texts(members_df, texts_df),
                ["leader", "part"],
                bundle_fn,
                _BUNDLE_SCHEMA,
            )
        )
        singletons_df = scratch.store(
            sets_df.join(members_df, "doc_id", "left_anti").select("doc_id", "copies")
        )

        prefixes_df = scratch.store(
            _build_prefixes(
                texts_df,
                singletons_df,
                bundles_df,
                _estimate_shingle_frequencies(signatures_df),
                width,
                ratio,
            )
        )
        pairs_df = scratch.store(
            _filter_by_prefix_overlap(
                _generate_candidate_pairs(prefixes_df, ratio, tile_entries),
                prefixes_df,
                ratio,
            )
        )
        candidate_singletons_df = singletons_df.join(
            pairs_df.selectExpr("explode(array(unit, other)) AS doc_id").distinct(),
            "doc_id",
        )
        singleton_texts_df = join_texts(
            scratch.store(candidate_singletons_df), texts_df
        )
        singleton_bundles_df = map_batches(
            singleton_texts_df,
            partial(_build_singleton_bundles, width=width),
            _BUNDLE_SCHEMA,
        )
        self_join_df = bundles_df if count_links else bundles_df.filter("NOT joined")
        pairs_df = pairs_df.union(
            self_join_df.selectExpr("unit", "unit AS other").distinct()
        )
        links_df = scratch.store(
            _verify_candidate_pairs(
                pairs_df, bundles_df.union(scratch.store(singleton_bundles_df)), ratio
            )
        )
        components_df = _assign_component_ids(
            signatures_df, sets_df, bundles_df, links_df
        )
        return stored(components_df if count_links else components_df.drop("n_links"))


def drop_near_duplicates(
    docs_df: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the lowest-id document of each component from :func:`jaccard_components`, preserving all columns."""
    deduped_df = deduplicate_by_key(docs_df)
    canonical_ids_df = (
        jaccard_components(deduped_df, width, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return deduped_df.join(canonical_ids_df.hint("shuffle_hash"), "doc_id", "left_semi")


def _deduplicate_sets(signatures_df: DataFrame) -> DataFrame:
    return (
        signatures_df.filter("size > 0")
        .groupBy("digest", "size", "bands")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _assign_leaders(
    sets_df: DataFrame, bundle_sets: int, scratch: ScratchTables
) -> DataFrame:
    """Assign sets that share a band to a ``leader`` and a ``part`` of its group. Leaders are replicated to each part."""
    bands_df = sets_df.selectExpr("doc_id", "size", "copies", "explode(bands) AS band")
    band_leaders_df = (
        bands_df.groupBy("band")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    followers_df = scratch.store(
        skew_join(bands_df, band_leaders_df, "band", "inner")
        .filter("leader < doc_id")
        .groupBy("doc_id", "size", "copies")
        .agg(F.min("leader").alias("leader"))
    )
    groups_df = followers_df.groupBy("leader").agg(
        expr(
            f"ceil(greatest(count(*) / {bundle_sets}, sum(size) / {BUNDLE_SHINGLES})) AS n_parts"
        )
    )
    non_leaders_df = followers_df.join(
        groups_df.selectExpr("leader AS doc_id"), "doc_id", "left_anti"
    )
    follower_parts_df = skew_join(
        non_leaders_df, groups_df, "leader", "inner"
    ).selectExpr(
        "doc_id", "copies", "leader", "pmod(xxhash64(doc_id), n_parts) AS part"
    )
    parts_df = follower_parts_df.selectExpr(
        "leader AS doc_id", "explode(array(0, part)) AS part"
    ).distinct()
    leader_parts_df = skew_join(parts_df, sets_df, "doc_id", "inner").selectExpr(
        "doc_id", "copies", "doc_id AS leader", "part"
    )
    return leader_parts_df.union(follower_parts_df)


def _build_prefixes(
    texts_df: DataFrame,
    singletons_df: DataFrame,
    bundles_df: DataFrame,
    frequencies: np.ndarray,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Build (``unit``, ``size``, ``tokens``, ``positions``) rows, ordering prefixes by one global frequency table."""
    frequencies_bc = texts_df.sparkSession.sparkContext.broadcast(frequencies)
    schema = "unit BIGINT, size INT, tokens ARRAY<BIGINT>, positions ARRAY<INT>"

    def compute_text_prefixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = shingle_sets(batch["text"], width)
        prefixes = [
            select_prefix_tokens(tokens, frequencies_bc.value, threshold)
            for tokens in sets
        ]
        yield batch["doc_id"], [len(tokens) for tokens in sets], prefixes, [None] * len(
            sets
        )

    def compute_bundle_prefixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        units = zip(batch["unit"].to_pylist(), _read_bundles(batch.to_struct_array()))
        yield rows_to_columns(
            [
                (unit, *row)
                for unit, bundle in units
                for row in _merge_bundle_prefixes(
                    bundle, frequencies_bc.value, threshold
                )
            ]
        )

    singleton_ids_df = singletons_df.selectExpr("doc_id AS unit").hint("shuffle_hash")
    singleton_prefixes_df = map_batches(texts_df, compute_text_prefixes, schema).join(
        singleton_ids_df, "unit", "left_semi"
    )
    return singleton_prefixes_df.union(
        map_batches(bundles_df, compute_bundle_prefixes, schema)
    )


def _estimate_shingle_frequencies(signatures_df: DataFrame) -> np.ndarray:
    """Return the log-scaled count of within-batch shingle repeats for each hash bucket.

    An estimate is sufficient because any token ordering produces the same links.
    """
    repeats_df = signatures_df.selectExpr("explode(recurrences) AS cell")
    log_counts = (
        repeats_df.groupBy("cell")
        .agg(expr("tinyint(log2(1 + count(*))) AS level"))
        .toArrow()
    )
    frequencies = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    frequencies[log_counts["cell"].to_numpy()] = log_counts["level"].to_numpy()
    return frequencies


def _generate_candidate_pairs(
    prefixes_df: DataFrame, threshold: Fraction, tile_entries: int
) -> DataFrame:
    """Return distinct (``unit``, ``other``) candidate pairs.

    Skewed buckets are salted into stripes, and each pair of stripes is probed as one tile.
    """
    (n_entries,) = prefixes_df.selectExpr("coalesce(sum(size(tokens)), 0)").first()
    n_buckets = max(
        8 * get_shuffle_partitions(prefixes_df.sparkSession),
        4 * n_entries // tile_entries,
    )
    entries_df = prefixes_df.selectExpr(
        "unit", "size", "positions", "posexplode(tokens) AS (place, token)"
    ).selectExpr(
        "unit",
        "size",
        "token",
        "coalesce(positions[place], place) AS position",
        f"int(token % {n_buckets}) AS bucket",
    )
    skewed_buckets_df = entries_df.groupBy("bucket").agg(
        expr(f"int(ceil(count(*) / {tile_entries})) AS stripes")
    )
    skewed_buckets_df = broadcast_if_small(
        checkpointed(skewed_buckets_df.filter("stripes > 1")), BROADCAST_BYTES
    )
    tiled_df = (
        skew_join(entries_df, skewed_buckets_df, "bucket")
        .fillna({"stripes": 1})
        .selectExpr(
            "*",
            "pmod(hash(unit), stripes) AS stripe",
            "explode(sequence(0, stripes - 1)) AS facing",
        )
        .selectExpr(
            *entries_df.columns,
            "bigint(least(stripe, facing)) * stripes + greatest(stripe, facing) AS tile",
            "tinyint(sign(stripe - facing)) AS side",
        )
    )
    probe_fn = partial(_probe_inverted_index, threshold=threshold)
    return map_groups(
        tiled_df, ["bucket", "tile"], probe_fn, "unit BIGINT, other BIGINT"
    ).distinct()


def _filter_by_prefix_overlap(
    pairs_df: DataFrame, prefixes_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune singleton pairs with insufficient prefix overlap before fetching their full sets.

    A token in the prefix that ends first in the global order can only be shared if it is also in the other prefix.
    """
    singletons_df = prefixes_df.filter("positions IS NULL").selectExpr(
        "unit", "struct(size, tokens) AS a"
    )
    max_overlap = "size(array_intersect(a.tokens, b.tokens)) + greatest(a.size - size(a.tokens), b.size - size(b.tokens))"
    can_match = meets_jaccard_threshold(
        expr(max_overlap).cast("bigint"), expr("a.size + b.size"), threshold
    )
    pair_prefixes_df = skew_join(
        skew_join(pairs_df, singletons_df, "unit"),
        singletons_df.toDF("other", "b"),
        "other",
    )
    return pair_prefixes_df.filter(expr("a IS NULL OR b IS NULL") | can_match).select(
        "unit", "other"
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, bundles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per bundle pair and linked set, with its link count, ``node`` and minimum reachable node."""
    left_df = bundles_df.select("unit", struct("*").alias("left"))
    right_df = bundles_df.select(col("unit").alias("other"), struct("*").alias("right"))
    bundle_pairs_df = skew_join(
        skew_join(pairs_df, left_df, "unit", "inner"), right_df, "other", "inner"
    )
    bundle_pairs_df = bundle_pairs_df.filter(
        "unit != other OR left.ids[0] <= right.ids[0]"
    ).select("left", "right")
    verify_fn = partial(_verify_batch, threshold=threshold)
    return map_batches(
        bundle_pairs_df,
        verify_fn,
        "doc_id BIGINT, links BIGINT, node BIGINT, other BIGINT",
    )


def _assign_component_ids(
    signatures_df: DataFrame,
    sets_df: DataFrame,
    bundles_df: DataFrame,
    links_df: DataFrame,
) -> DataFrame:
    nodes_df = bundles_df.filter("joined").selectExpr(
        "explode(ids) AS doc_id", "unit AS node"
    )
    link_counts_df = links_df.groupBy("doc_id").agg(F.sum("links").alias("links"))
    set_nodes_df = sets_df.join(nodes_df, "doc_id", "left").join(
        link_counts_df, "doc_id", "left"
    )
    set_nodes_df = set_nodes_df.withColumn("node", coalesce("node", "doc_id"))
    set_components_df = skew_join(
        set_nodes_df, connected_components(links_df), "node"
    ).selectExpr(
        "digest",
        "coalesce(root, node) AS root",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    return skew_join(signatures_df, set_components_df, "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def _compute_signatures(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Compute the size, digest and MinHash bands of each document's shingle set.

    The first row also carries the frequency bucket of every shingle repeat across the batch's distinct sets.
    """
    sets = shingle_sets(batch["text"], width)
    digests = [xxh3_128_digest(tokens) for tokens in sets]
    sizes = np.array([len(tokens) for tokens in sets])
    bands = np.concatenate(
        [
            min_hash_bands(sets[chunk])
            for chunk in slice_by_budget(sizes, _MIN_HASH_SHINGLES)
        ]
    )
    tokens = np.concatenate(list(dict(zip(digests, sets)).values()))
    tokens.sort()
    repeat_buckets = (tokens[1:][tokens[1:] == tokens[:-1]] % FREQUENCY_BUCKETS).astype(
        np.int32
    )
    yield batch["doc_id"], sizes, digests, list(bands), [
        repeat_buckets,
        *[None] * (len(sets) - 1),
    ]


def _build_bundles(
    batch: pa.RecordBatch, bounds: np.ndarray, width: int, threshold: Fraction
) -> Iterator[Columns]:
    sets = shingle_sets(batch["text"], width)
    ids, copies, parts = (
        batch[name].to_numpy() for name in ("doc_id", "copies", "part")
    )

    def build_bundle(pivot: int, rows: np.ndarray) -> Bundle:
        return Bundle.around(
            sets[pivot], [sets[row] for row in rows], ids[rows], copies[rows]
        )

    records = []
    for start, end in pairwise(bounds):
        rows = start + ids[start:end].argsort()
        leader = rows[0]
        group = build_bundle(leader, rows)
        is_connected = (
            propagate_min_labels(group.links(group, threshold), group.ids, group.ids)[0]
            == ids[leader]
        )
        has_small_delta = np.bincount(group.owners, minlength=len(rows)) < group.sizes
        if len(connected_rows := rows[is_connected][int(parts[leader] > 0) :]):
            records.append((ids[leader], True, *build_bundle(leader, connected_rows)))
        if len(unconnected_rows := rows[~is_connected & has_small_delta]):
            records.append(
                (
                    ids[unconnected_rows[0]],
                    len(unconnected_rows) == 1,
                    *build_bundle(leader, unconnected_rows),
                )
            )
        records.extend(
            (ids[row], True, *build_bundle(row, np.array([row])))
            for row in rows[~is_connected & ~has_small_delta]
        )
    if records:
        yield rows_to_columns(records)


def _build_singleton_bundles(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    ids, copies = (batch[name].to_numpy()[:, None] for name in ("doc_id", "copies"))
    rows = zip(shingle_sets(batch["text"], width), ids, copies)
    yield rows_to_columns(
        [
            (doc_ids[0], True, *Bundle.around(tokens, [tokens], doc_ids, counts))
            for tokens, doc_ids, counts in rows
        ]
    )


def _merge_bundle_prefixes(
    bundle: Bundle, frequencies: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    """For each set size in the bundle, yield the members' distinct prefix tokens and their earliest positions."""
    prefixes = [
        select_prefix_tokens(tokens, frequencies, threshold) for tokens in bundle.sets()
    ]
    for size in set(bundle.sizes.tolist()):
        prefix_matrix = np.column_stack(
            [prefixes[member] for member in np.flatnonzero(bundle.sizes == size)]
        )
        tokens, first_indices = np.unique(prefix_matrix, return_index=True)
        yield size, tokens, (first_indices // prefix_matrix.shape[1]).astype(np.int32)


def _probe_inverted_index(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> Iterator[Columns]:
    units, tokens, sizes, positions, sides = (
        batch[name].to_numpy().astype(np.int64)
        for name in ("unit", "token", "size", "position", "side")
    )
    for start, end in pairwise(bounds):
        rows = start + tokens[start:end].argsort()
        posting_bounds = find_run_bounds(tokens[rows])
        is_shared = np.minimum.reduceat(
            units[rows], posting_bounds[:-1]
        ) < np.maximum.reduceat(units[rows], posting_bounds[:-1])
        rows = rows[np.repeat(is_shared, np.diff(posting_bounds))]
        rows = rows[np.lexsort((positions[rows], sizes[rows], tokens[rows]))]
        for probes, candidates in probe_posting_lists(
            tokens[rows], sizes[rows], positions[rows], threshold
        ):
            left, right = rows[probes], rows[candidates]
            is_valid = (units[left] != units[right]) & (sides[left] == -sides[right])
            pairs = np.sort([units[left[is_valid]], units[right[is_valid]]], axis=0)
            pairs = pairs[:, np.lexsort(pairs)]
            yield [column[find_run_bounds(*pairs)[:-1]] for column in pairs]


def _verify_batch(batch: pa.RecordBatch, threshold: Fraction) -> Iterator[Columns]:
    results = []
    for (left, left_nodes), (right, right_nodes) in zip(
        _read_bundles_with_nodes(batch["left"]),
        _read_bundles_with_nodes(batch["right"]),
    ):
        links = left.links(right, threshold)
        if not links.any():
            continue
        left_labels, right_labels = propagate_min_labels(links, left_nodes, right_nodes)
        if left.ids[0] == right.ids[0]:
            results.append(
                (left.ids, links @ right.copies - left.copies, left_nodes, left_labels)
            )
        else:
            results.append((left.ids, links @ right.copies, left_nodes, left_labels))
            results.append((right.ids, left.copies @ links, right_nodes, right_labels))
    if results:
        ids, link_counts, nodes, labels = map(np.concatenate, zip(*results))
        yield [column[link_counts > 0] for column in (ids, link_counts, nodes, labels)]


def _read_bundles_with_nodes(
    rows: pa.StructArray,
) -> Iterator[tuple[Bundle, np.ndarray]]:
    """Yield each bundle with its members' graph node ids. Members of a ``joined`` unit share a single node."""
    units, joined_flags = (rows.field(name).to_pylist() for name in ("unit", "joined"))
    for unit, is_joined, bundle in zip(units, joined_flags, _read_bundles(rows)):
        yield bundle, np.full_like(bundle.ids, unit) if is_joined else bundle.ids


def _read_bundles(rows: pa.StructArray) -> Iterator[Bundle]:
    return map(Bundle, *(split_lists(rows.field(name)) for name in Bundle._fields))
