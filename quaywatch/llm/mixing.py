"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling in pure Spark SQL.

Each source's documents are concatenated in a seeded order and split into fixed-size blocks. Block
``j`` (0-based) of a source with share ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. After any
number of slots, every source is less than one block away from its target share (Baruah et al., 1996).

With integer weights, the schedule repeats with a period equal to their sum. One period is computed,
and each block's slot is derived from it with a join and arithmetic. Sources too small to get a slot
in the period are pooled into one stream, where they are interleaved by their own releases and deadlines.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quaywatch.llm.corpus import (
    BROADCAST_BYTES,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from quaywatch.llm.scratch import stored
from quaywatch.operators.joins import broadcast_if_small

BLOCK_SIZE = 4096

# Maximum sum of weights. Bounds the number of streams and the size of the broadcast tables.
MAX_PERIOD = 20_000

# Default weights are proportional to the square root of each source's size and sum to about this value.
TEMPERED_PARTS = 1000
TEMPERATURE = 2.0

# Sources with fewer parts than this are pooled into one stream, leaving at most two streams per part.
_MIN_PARTS = 0.5

# A weight of this size has a rounding error of at most 1%.
_TARGET_MIN_WEIGHT = 50

# Slices per band. Cumulative sums over a source's slices are computed within each band, then across bands.
_BAND_SLICES = 32

# Appending copies the array, so the schedule is accumulated in chunks of 128 slots.
_EARLIEST_DEADLINE_FIRST = """
    aggregate(
        sequence(0, period - 1, 128),
        named_struct(
            'given', array_repeat(0, size(lanes)),
            'stretches', CAST(array() AS array<array<struct<lane: int, turn: int>>>)),
        (done, opening) -> aggregate(
            sequence(opening, least(opening + 128, period) - 1),
            named_struct('given', done.given, 'turns', CAST(array() AS array<struct<lane: int, turn: int>>)),
            (state, slot) -> transform(
                array(array_min(transform(lanes, (each, lane) -> if(
                    state.given[lane] * period DIV each.weight <= slot,
                    named_struct('deadline', ((state.given[lane] + 1) * period - 1) DIV each.weight + 1, 'lane', lane),
                    NULL))).lane),
                winner -> named_struct(
                    'given', transform(state.given, (blocks, lane) -> blocks + int(lane = winner)),
                    'turns', concat(state.turns, array(named_struct('lane', winner, 'turn', state.given[winner]))))
            )[0],
            state -> named_struct('given', state.given, 'stretches', concat(done.stretches, array(state.turns)))),
        done -> flatten(done.stretches))
"""


def build_weight_table(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    """Build a (``source``, ``weight``) DataFrame from integer weights such as ``{"web": 70, "books": 30}``."""
    entries = array(
        *(struct(lit(source), lit(float(weight))) for source, weight in weights.items())
    )
    return spark.range(1, numPartitions=1).select(
        inline(entries.cast("array<struct<source: string, weight: double>>"))
    )


def build_schedule(weights: DataFrame) -> DataFrame:
    """Build one schedule period, mapping each block (``turn``) of a ``source`` to a slot (``beat``), both 0-based.

    Also returns the source's ``weight`` and the ``period``. Weights of duplicate sources are summed.
    """
    nonzero_weights = weights.filter("weight != 0")
    period, n_invalid = nonzero_weights.selectExpr(
        "sum(weight)", "count_if(weight < 0 OR weight != floor(weight))"
    ).first()
    if n_invalid or (period or 0) > MAX_PERIOD:
        raise ValueError(
            f"weights must be whole numbers from 0 that sum to at most {MAX_PERIOD}"
        )
    return (
        nonzero_weights.groupBy("source")
        .agg(expr("bigint(sum(weight)) AS weight"))
        .selectExpr(
            "array_sort(collect_list(struct(source, weight))) AS lanes",
            "sum(weight) AS period",
        )
        .selectExpr("*", f"posexplode({_EARLIEST_DEADLINE_FIRST}) AS (beat, taken)")
        .selectExpr(
            "lanes[taken.lane].source AS source",
            "lanes[taken.lane].weight AS weight",
            "period",
            "taken.turn",
            "beat",
        )
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame | None = None,
    volume: float = 1.0,
    block_size: int = BLOCK_SIZE,
    max_epochs: int | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan a mixture of ``volume`` times the corpus size, with one row per document segment in a block.

    Returns ``doc_id``, ``source``, ``size`` and ``epoch``; the segment's ``start`` in the document and its ``length``;
    its source's ``block`` and its ``offset`` in that block; and the block's ``release``, ``deadline`` and ``slot``.
    A document that is not sampled, or whose source has no weight, gets one row with only the first three columns set.
    Each source repeats for as many epochs as its share requires, so every slot is full. If ``max_epochs`` is set,
    a source stops after that many epochs and its remaining slots stay empty.

    ``size`` defaults to the text length in characters, and ``weights`` to the square roots of the source sizes.
    With default weights, sources below ``_MIN_PARTS`` are pooled into one stream and share its blocks by weight, so
    their number is unlimited. If the pool is still below ``_MIN_PARTS``, the smallest remaining source is added to it.
    The last column, ``stream``, is the pool's minimum source name for pooled sources, and the source otherwise.

    Null and empty texts have size 1, and long texts continue into their source's next blocks. Deadline ties are
    broken by ascending source. A null source is treated like any other. Rows with a null id are dropped, the
    rest are deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    if block_size < 1 or volume < 0 or (max_epochs is not None and max_epochs < 1):
        raise ValueError(
            "block_size and max_epochs must be positive, and volume not negative"
        )
    doc_size = greatest(length("text") if size is None else size, lit(1)).cast("bigint")
    unique_docs = deduplicate_by_key(
        docs.select("doc_id", "text", "source", doc_size.alias("size"))
    )
    doc_sizes = stored(
        unique_docs.select("doc_id", col("source").cast("string"), "size")
    )
    sources = stored(
        doc_sizes.groupBy("source").agg(
            expr("sum(size) AS extent"), expr("count(*) AS documents")
        )
    )
    total_size, n_docs, tempered_total = sources.selectExpr(
        "coalesce(sum(extent), 0)",
        "coalesce(sum(documents), 1)",
        f"sum(pow(extent, {1 / TEMPERATURE}D))",
    ).first()
    doc_sizes = doc_sizes.withColumn("own_source", col("source"))
    pooled_sources = None
    if weights is None:
        parts = F.pow("extent", 1 / TEMPERATURE) / lit(tempered_total) * TEMPERED_PARTS
        sources, pooled_sources = _pool_small_sources(
            sources.withColumn("parts", parts)
        )
        weights = _quantise_weights(sources)

    n_slots = math.ceil(volume * total_size / block_size)
    schedule = stored(build_schedule(weights))
    quotas = schedule.groupBy("source", "weight", "period").agg(
        expr(
            f"({n_slots} DIV period * weight + count_if(beat < {n_slots} % period)) * {block_size} AS quota"
        )
    )
    rows_per_slice = math.ceil(
        n_docs / (16 * get_shuffle_partitions(docs.sparkSession))
    )
    n_slices = ceil(col("documents") / rows_per_slice)
    streams = _join_on_source(quotas, sources).withColumn("slices", n_slices)
    if pooled_sources is None:
        segments = _expand_epochs(
            _join_on_source(doc_sizes, broadcast(streams)), max_epochs, seed
        )
    else:
        stream_docs = _join_on_source(
            doc_sizes, broadcast(streams.filter("NOT pooled"))
        )
        pool = streams.filter("pooled").first()
        share = col("parts") / pool.parts * pool.quota
        pooled_sources = pooled_sources.withColumns(
            {"slices": n_slices, "share": share, "quota": ceil(share)}
        )
        pooled_docs = _expand_epochs(
            _join_on_source(
                stream_docs.filter("pooled IS NULL")[doc_sizes.columns], pooled_sources
            ),
            max_epochs,
            seed,
        )
        segments = _expand_epochs(
            stream_docs.filter("NOT pooled"), max_epochs, seed
        ).unionByName(
            _interleave_pooled_sources(pooled_docs, pool, block_size, seed),
            allowMissingColumns=True,
        )
    blocks_expr = f"sequence(origin DIV {block_size}, (least(origin + span, quota) - 1) DIV {block_size})"
    block_segments = segments.selectExpr(
        "*", f"explode_outer({blocks_expr}) AS block"
    ).selectExpr(
        "*",
        f"greatest(origin, block * {block_size}) AS position",
        "int(block % weight) AS turn",
    )
    return _join_on_source(
        block_segments, broadcast(schedule.select("source", "turn", "beat")), "turn"
    ).selectExpr(
        "doc_id",
        "own_source AS source",
        "size",
        "epoch",
        "skipped + position - origin AS start",
        f"least(origin + span, (block + 1) * {block_size}) - position AS length",
        "block",
        f"position % {block_size} AS offset",
        "block * period DIV weight AS release",
        "((block + 1) * period - 1) DIV weight + 1 AS deadline",
        "block DIV weight * period + beat AS slot",
        "if(epoch IS NULL, NULL, source) AS stream",
    )


def apply_mixture_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per document start in a :func:`plan_mixture` plan, in plan order.

    Documents are not split, so a source may exceed its share by the remainder of its latest document.
    """
    doc_starts = broadcast_if_small(
        stored(plan.filter("start = 0").select("doc_id", "slot", "offset")),
        BROADCAST_BYTES,
    )
    unique_docs = deduplicate_by_key(docs).select(
        "doc_id", struct("*").alias("document")
    )
    return (
        unique_docs.join(doc_starts, "doc_id")
        .orderBy("slot", "offset")
        .select("document.*")
    )


def _pool_small_sources(sources: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Merge small sources into one ``pooled`` stream. Return all streams and the pooled sources, if any."""
    is_small = col("parts") < _MIN_PARTS
    pooled_parts, next_larger = sources.select(
        F.sum(when(is_small, col("parts"))),
        F.min(when(~is_small, struct("parts", "source"))),
    ).first()
    if pooled_parts is None:
        return sources, None
    if pooled_parts < _MIN_PARTS:
        is_small |= col("source").eqNullSafe(next_larger.source)
    pooled_sources = sources.filter(is_small)
    pool = pooled_sources.selectExpr(
        "min(source) AS source",
        *(f"sum({name}) AS {name}" for name in ("extent", "documents", "parts")),
    )
    unpooled_sources = sources.filter(~is_small).selectExpr("*", "false AS pooled")
    return (
        stored(unpooled_sources.unionByName(pool.selectExpr("*", "true AS pooled"))),
        pooled_sources,
    )


def _quantise_weights(streams: DataFrame) -> DataFrame:
    """Round ``parts`` to integer weights, first scaling up as far as the smallest needs and ``MAX_PERIOD`` allows."""
    min_parts, n_streams = streams.selectExpr("min(parts)", "count(*)").first()
    scale = min(
        math.ceil(_TARGET_MIN_WEIGHT / (min_parts or TEMPERED_PARTS)),
        (MAX_PERIOD - n_streams // 2) // TEMPERED_PARTS,
    )
    return streams.selectExpr("source", f"round(parts * {scale}) AS weight")


def _expand_epochs(
    doc_sizes: DataFrame, max_epochs: int | None, seed: int
) -> DataFrame:
    """Emit a segment per ``epoch`` in which a document starts within its source's quota, or else one with a null epoch.

    A segment has length ``span``, document offset ``skipped`` and stream offset ``origin``. Here each is a whole document.
    """
    sliced = doc_sizes.withColumn("lot", _seeded_hash("doc_id", seed)).selectExpr(
        "*", "shiftright(lot * slices, 32) AS slice", "0L AS skipped", "size AS span"
    )
    limit_expr = (
        "quota" if max_epochs is None else f"least(quota, extent * {max_epochs})"
    )
    epochs_expr = f"if(origin < quota, sequence(0, int(({limit_expr} - origin - 1) DIV extent)), NULL)"
    return (
        _with_stream_offset(sliced)
        .selectExpr("*", f"explode_outer({epochs_expr}) AS epoch")
        .withColumn("origin", expr("epoch * extent + origin"))
    )


def _interleave_pooled_sources(
    pooled_docs: DataFrame, pool: Row, block_size: int, seed: int
) -> DataFrame:
    """Interleave all epochs of the pooled sources into one stream, in segments of at most one block.

    A segment is released at ``origin / share`` and due at ``(origin + span) / share``. It is scheduled between the two
    with a fixed per-source jitter. Ordering by deadline alone would make thousands of similar sources all lag at once.
    """
    starts_expr = f"if(epoch IS NULL, NULL, sequence(0L, least(size, quota - origin) - 1, {block_size}L))"
    virtual_time = try_divide(
        col("origin") + _seeded_hash("source", seed) / 2**32 * col("span"), col("share")
    )
    n_slices = 32 * get_shuffle_partitions(pooled_docs.sparkSession)
    sliced = stored(
        pooled_docs.withColumn("skipped", explode_outer(expr(starts_expr)))
        .withColumns(
            {
                "origin": expr("origin + skipped"),
                "span": expr(f"least(size - skipped, {block_size})"),
            }
        )
        .select(
            *("doc_id", "own_source", "size", "epoch", "skipped", "span"),
            *(
                lit(pool[name]).cast("bigint").alias(name)
                for name in ("weight", "period", "quota")
            ),
            lit(pool.source).alias("source"),
            struct(virtual_time.alias("moment"), "origin").alias("lot"),
            # A source's last segment may be due long after the stream ends at time 1. Bound the slice index, preserving order.
            floor(n_slices - n_slices / (1 + virtual_time)).alias("slice"),
        )
    )
    within_quota = col("origin") < col("quota")
    return (
        _with_stream_offset(sliced)
        .filter(within_quota | expr("epoch IS NULL OR epoch = 0 AND skipped = 0"))
        .withColumns(
            {name: when(within_quota, col(name)) for name in ("epoch", "origin")}
        )
    )


def _seeded_hash(column: str, seed: int) -> Column:
    """Return a seeded hash in the range [0, 2^32)."""
    return shiftrightunsigned(xxhash64(column, lit(seed)), 32)


def _with_stream_offset(segments: DataFrame) -> DataFrame:
    """Add each segment's stream offset (``origin``) as a cumulative sum in ``lot`` order, within and then across slices."""
    sliced = segments.filter("slice IS NOT NULL")
    local_offset = F.sum("span").over(
        Window.partitionBy("source", "slice").orderBy("lot", "doc_id")
    ) - col("span")
    with_offsets = _join_on_source(
        sliced.withColumn("origin", local_offset),
        _compute_slice_offsets(sliced),
        "slice",
    )
    return (
        with_offsets.withColumn("origin", expr("origin + before"))
        .unionByName(segments.filter("slice IS NULL"), allowMissingColumns=True)
        .drop("lot", "slice", "before")
    )


def _compute_slice_offsets(segments: DataFrame) -> DataFrame:
    """Compute each slice's offset in its source (``before``). A source's window partition holds only one row per band."""
    offset_in_band = "aggregate(filter(members, other -> other.slice < slice), 0L, (sum, other) -> sum + other.size)"
    return (
        segments.groupBy("source", "slice")
        .agg(F.sum("span").alias("size"))
        .groupBy("source", expr(f"slice DIV {_BAND_SLICES}").alias("band"))
        .agg(
            F.sum("size").alias("total"),
            expr("collect_list(struct(slice, size)) AS members"),
        )
        .selectExpr(
            "source",
            "members",
            "sum(total) OVER (PARTITION BY source ORDER BY band) - total AS before",
        )
        .selectExpr("*", "inline(members)")
        .selectExpr("source", "slice", f"before + {offset_in_band} AS before")
    )


def _join_on_source(df: DataFrame, other: DataFrame, *join_keys: str) -> DataFrame:
    """Left join on ``source`` (null-safe) and any additional join keys."""
    left, right = (side.withColumn("_source", struct("source")) for side in (df, other))
    return left.join(right.drop("source"), ["_source", *join_keys], "left").drop(
        "_source"
    )
