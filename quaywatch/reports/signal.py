"""Data quality reports for staged pings: zone codes, late-arriving data, signal gaps and vessel names."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    to_date,
    trim,
    when,
)

from quaywatch.functions.times import seconds_to_hours, longer_than, seconds_between
from quaywatch.functions.zones import at_terminal, normalise_zone_code
from quaywatch.operators.pings import filter_complete_pings, is_usable, build_tracks
from quaywatch.operators.running import accumulate_counts, median
from quaywatch.operators.timeline import (
    build_counted_segments,
    merge_segments_into_runs,
    with_quantile_slices,
)
from quaywatch.rules import (
    REFRESH_INTERVAL,
    LATENESS_THRESHOLD,
    SIGNAL_GAP_THRESHOLD,
    UNKNOWN_VESSEL_NAME,
)
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import PINGS, TERMINALS


def zone_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged zone codes that match no terminal, suggesting a code where one matches after normalisation."""
    terminals = read_table(spark, data_dir, TERMINALS)
    code_lookup = terminals.groupBy(normalise_zone_code().alias("spelling")).agg(
        F.min("zone_code").alias("suggested_code")
    )
    return (
        read_table(spark, data_dir, PINGS)
        .filter("zone_code IS NOT NULL")
        .join(terminals, "zone_code", "left_anti")
        .groupBy("zone_code")
        .agg(
            count("*").alias("pings"), count_distinct("vessel_id").alias("vessel_count")
        )
        .withColumn("spelling", normalise_zone_code())
        .join(code_lookup, "spelling", "left")
        .drop("spelling")
    )


def landing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, future-dated, incomplete, duplicate and out-of-order pings per landing day."""
    pings = read_table(spark, data_dir, PINGS)
    deduplicated_counts = (
        filter_complete_pings(pings)
        .groupBy("event_time", "vessel_id")
        .agg(min_by(to_date("landed_at"), "ingest_seq").alias("landing_day"))
        .groupBy("landing_day")
        .agg(count("*").alias("originals"))
    )
    return (
        _compute_daily_ingest_counts(pings)
        .join(deduplicated_counts, "landing_day", "left")
        .withColumn("resent", expr("pings - incomplete - coalesce(originals, 0)"))
        .select(
            "landing_day",
            "pings",
            "late_5m",
            "late_1h",
            "from_future",
            "incomplete",
            "resent",
            "out_of_order",
        )
    )


def vessel_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's exact median and maximum ping gap, and the number of gaps longer than 24 hours."""
    is_long_gap = col("gap") > SIGNAL_GAP_THRESHOLD.total_seconds()
    return (
        accumulate_counts(
            _count_ping_gaps(build_tracks(read_table(spark, data_dir, PINGS))),
            ["vessel_id"],
            "gap",
        )
        .groupBy("vessel_id")
        .agg(
            F.sum("occurrences").alias("pings"),
            (median("gap").cast("double") / 60).alias("median_gap_minutes"),
            seconds_to_hours(F.max("gap")).alias("longest_gap_hours"),
            count_if(is_long_gap).alias("silences"),
            count_if(is_long_gap & col("same_berth")).alias("berth_silences"),
        )
    )


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of reported vessel names. The vessel dimension keeps only the latest name."""
    named_pings = (
        build_tracks(read_table(spark, data_dir, PINGS))
        .withColumn("vessel_name", trim("vessel_name"))
        .filter(~col("vessel_name").isin("", UNKNOWN_VESSEL_NAME))
    )
    segments = build_counted_segments(
        named_pings, "vessel_id", ["vessel_name"], "event_time", count="pings"
    )
    return merge_segments_into_runs(
        segments, "vessel_id", "vessel_name", pings=F.sum("pings")
    ).selectExpr(
        "vessel_id",
        "first_time AS valid_from",
        "following.first_time AS valid_to",
        "vessel_name",
        "pings",
        "following IS NULL AS is_current",
    )


def _compute_daily_ingest_counts(pings: DataFrame) -> DataFrame:
    """Compute the counts per landing day that depend only on a ping and its vessel's previously ingested ping.

    Pings are range-partitioned into slices by ``ingest_seq``. Only a vessel's first and last complete ping in each
    slice stay unaggregated, and these boundary rows share a window partition for comparison across slices.
    """
    slice_window = Window.partitionBy("sender", "stretch").orderBy("ingest_seq")
    boundary_window = Window.partitionBy("edge.sender").orderBy("edge.ingest_seq")
    boundary_ping = expr(
        "CASE WHEN sender IS NOT NULL AND (earlier IS NULL OR later IS NULL)"
        " THEN struct(sender, ingest_seq, event_time, earlier IS NULL AS opens) END"
    )
    metric_conditions = {
        "pings": lit(True),
        "late_5m": longer_than("event_time", "landed_at", REFRESH_INTERVAL),
        "late_1h": longer_than("event_time", "landed_at", LATENESS_THRESHOLD),
        "from_future": longer_than("landed_at", "event_time", timedelta(0)),
        "incomplete": isnull("sender"),
        "out_of_order": expr("sender IS NOT NULL AND event_time < earlier"),
    }
    vessel_id_if_complete = when(
        is_usable() & isnotnull("event_time"), col("vessel_id")
    )
    return (
        with_quantile_slices(pings, "ingest_seq", "stretch")
        .select(
            vessel_id_if_complete.alias("sender"),
            "stretch",
            "ingest_seq",
            "event_time",
            "landed_at",
        )
        .withColumns(
            {
                "earlier": lag("event_time").over(slice_window),
                "later": lead("event_time").over(slice_window),
            }
        )
        .groupBy(to_date("landed_at").alias("landing_day"), boundary_ping.alias("edge"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn("previous", lag("edge.event_time").over(boundary_window))
        .withColumn(
            "out_of_order",
            expr("out_of_order + if(edge.opens AND edge.event_time < previous, 1, 0)"),
        )
        .groupBy("landing_day")
        .agg(*(F.sum(name).alias(name) for name in metric_conditions))
    )


def _count_ping_gaps(track_pings: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``gap`` (seconds since the previous ping) per vessel.

    A vessel's first gap is null. Only its first and last ping of each day stay unaggregated, and these boundary
    rows share a window partition to compute gaps across days.
    """
    day_window = Window.partitionBy("vessel_id", "day").orderBy("event_time")
    boundary_window = Window.partitionBy(
        "vessel_id", expr("CASE WHEN edge IS NULL THEN gap END")
    ).orderBy("edge.event_time")
    boundary_ping = expr(
        "CASE WHEN earlier IS NULL OR later IS NULL THEN struct(event_time, zone_code) END"
    )
    return (
        track_pings.withColumn("day", to_date("event_time"))
        .withColumns(
            {
                "earlier": lag("event_time").over(day_window),
                "later": lead("event_time").over(day_window),
            }
        )
        .groupBy(
            "vessel_id",
            seconds_between("earlier", "event_time").alias("gap"),
            boundary_ping.alias("edge"),
        )
        .agg(count("*").alias("occurrences"))
        .withColumn("previous", lag("edge").over(boundary_window))
        .select(
            "vessel_id",
            "occurrences",
            coalesce(
                "gap", seconds_between("previous.event_time", "edge.event_time")
            ).alias("gap"),
            (
                at_terminal("edge.zone_code")
                & expr("edge.zone_code = previous.zone_code")
            ).alias("same_berth"),
        )
    )
