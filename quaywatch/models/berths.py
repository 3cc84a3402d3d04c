"""Cluster vessel positions to locate the berths within each terminal.

Implements k-means on exact positions using DataFrame aggregations: each iteration is a single pass over all
terminals and restarts. Exact sums and hash-based sampling make the centres deterministic for the same pings.
Each pass uses only longs and doubles, since decimals or structs would need an object per position or a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
)

from quaywatch.functions.zones import at_terminal
from quaywatch.operators.joins import skew_join, broadcast_if_small
from quaywatch.operators.pings import first_per_group, build_tracks
from quaywatch.session import cached, checkpointed
from quaywatch.sources.inputs import read_tables
from quaywatch.sources.schemas import PINGS, TERMINALS

MAX_BERTHS = 4
RESTARTS = 6

# Stop once no terminal's relative error reduction exceeds MIN_GAIN, or after MAX_STEPS iterations.
MIN_GAIN = 0.001
MAX_STEPS = 25

_FIT_KEYS = ["zone_code", "restart"]

# Coordinates have six decimal places, so ``x`` and ``y`` represent them exactly as integer microdegrees.
_MICRODEGREES_PER_DEGREE = 10**6


def berth_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to four k-means centres per registered terminal, each with its ping count and squared error."""
    pings, terminals = read_tables(spark, data_dir, PINGS, TERMINALS)
    terminal_pings = build_tracks(pings).join(
        terminals.filter(at_terminal()), "zone_code", "left_semi"
    )
    coordinates = terminal_pings.selectExpr(
        "zone_code",
        f"bigint(lon * {_MICRODEGREES_PER_DEGREE}) AS x",
        f"bigint(lat * {_MICRODEGREES_PER_DEGREE}) AS y",
    )
    with cached(coordinates.groupBy("zone_code", "x", "y").count()) as positions:
        fits = _run_lloyd_iterations(positions, _initialise_centres(positions))
        best_fits = first_per_group(fits, ["zone_code"], asc("error"), asc("restart"))
        berths = checkpointed(
            _with_nearest_centre(positions, best_fits)
            .groupBy("fit", "nearest")
            .agg(
                F.sum("count").alias("pings"),
                expr("sum(count * distance) AS squared_error"),
            )
            .join(best_fits, "fit")
        )
    return berths.selectExpr(
        "zone_code",
        "row_number() OVER (PARTITION BY zone_code ORDER BY nearest) AS cluster_no",
        "centres[nearest].lat AS centre_lat",
        "centres[nearest].lon AS centre_lon",
        "pings",
        "squared_error",
        "sum(pings) OVER (PARTITION BY zone_code) AS terminal_pings",
    )


def _initialise_centres(positions: DataFrame) -> DataFrame:
    """Seed k-means++ ``centres`` per terminal and restart. Weighted sampling picks the smallest exponential variate."""

    def sample_centre(
        candidates: DataFrame, keys: list[str], centre_index: int, weight_sql: str
    ) -> DataFrame:
        uniform_sql = f"(shiftrightunsigned(xxhash64(y, x, restart, {centre_index}), 11) + 1) / pow(2, 53)"
        centre_sql = f"struct(min_by(x, lot) / {_MICRODEGREES_PER_DEGREE} AS lon, min_by(y, lot) / {_MICRODEGREES_PER_DEGREE} AS lat)"
        return (
            candidates.withColumn(
                "lot", expr(f"try_divide(-ln({uniform_sql}), {weight_sql})")
            )
            .groupBy(keys)
            .agg(expr(f"if(min(lot) IS NULL, array(), array({centre_sql})) AS drawn"))
        )

    restarts = positions.withColumn("restart", explode(sequence(lit(1), lit(RESTARTS))))
    fits = _assign_fit_ids(
        sample_centre(restarts, _FIT_KEYS, 0, "count").withColumnRenamed(
            "drawn", "centres"
        )
    )
    for centre_index in range(1, MAX_BERTHS):
        sampled_centres = sample_centre(
            _with_nearest_centre(positions, fits),
            ["fit"],
            centre_index,
            "count * distance",
        )
        fits = _assign_fit_ids(
            sampled_centres.join(fits, "fit").selectExpr(
                *_FIT_KEYS, "centres || drawn AS centres"
            )
        )
    return fits


def _run_lloyd_iterations(positions: DataFrame, fits: DataFrame) -> DataFrame:
    """Run Lloyd's algorithm. Each fit's ``error`` is measured before the final update of its centres.

    Errors are summed as three integers: the integer part, the first nine decimal places and the next nine.
    """
    fits = fits.withColumn("error", lit(None).cast("decimal(38,18)"))
    for _ in range(MAX_STEPS):
        fits = _assign_fit_ids(
            _with_nearest_centre(positions, fits)
            .withColumn("error", expr("count * distance"))
            .withColumn("nanos", expr("(error - floor(error)) * 1e9"))
            .groupBy("fit", "nearest")
            .agg(
                expr(
                    f"double(sum(x * count) / {_MICRODEGREES_PER_DEGREE}BD) / sum(count) AS lon"
                ),
                expr(
                    f"double(sum(y * count) / {_MICRODEGREES_PER_DEGREE}BD) / sum(count) AS lat"
                ),
                expr("CAST(sum(floor(error)) AS DECIMAL(18,0)) AS units"),
                expr("CAST(sum(floor(nanos)) * 1e-9BD AS DECIMAL(19,9)) AS nanos"),
                expr(
                    "CAST(sum(floor((nanos - floor(nanos)) * 1e9 + 0.5D)) * 1e-18BD AS DECIMAL(19,18)) AS attos"
                ),
            )
            .join(fits.selectExpr("fit", *_FIT_KEYS, "error AS before"), "fit")
            .groupBy("fit", *_FIT_KEYS, "before")
            .agg(
                expr("collect_list(struct(lon, lat)) AS centres"),
                expr("sum(units + nanos + attos) AS error"),
            )
        )
        convergence = fits.groupBy("zone_code").agg(
            expr(f"min(error) >= {1 - MIN_GAIN}D * min(before) AS settled")
        )
        if convergence.filter("settled IS NOT TRUE").isEmpty():
            break
    return fits


def _assign_fit_ids(fits: DataFrame) -> DataFrame:
    """Add a unique ``fit`` grouping key, sort the centres for deterministic tie-breaking, and checkpoint."""
    return checkpointed(
        fits.withColumns(
            {"fit": monotonically_increasing_id(), "centres": sort_array("centres")}
        )
    )


def _with_nearest_centre(positions: DataFrame, fits: DataFrame) -> DataFrame:
    """Join positions to each fit of their terminal, adding the ``nearest`` centre index and squared ``distance``."""
    centre_indices = range(MAX_BERTHS)
    centre_exprs = (
        f"get(centres, {n}).{axis} AS {axis}_{n}"
        for n in centre_indices
        for axis in ("lon", "lat")
    )
    distance_exprs = (
        f"(lon - lon_{n}) * (lon - lon_{n}) + (lat - lat_{n}) * (lat - lat_{n}) AS to_{n}"
        for n in centre_indices
    )
    positions_in_degrees = positions.selectExpr(
        "*",
        f"x / {_MICRODEGREES_PER_DEGREE} AS lon",
        f"y / {_MICRODEGREES_PER_DEGREE} AS lat",
    )
    return (
        skew_join(
            positions_in_degrees,
            broadcast_if_small(fits.selectExpr("fit", *_FIT_KEYS, *centre_exprs)),
            "zone_code",
            "inner",
        )
        .selectExpr("*", *distance_exprs)
        .withColumn("distance", least(*(f"to_{n}" for n in centre_indices)))
        .withColumn(
            "nearest",
            expr(
                f"CASE distance {' '.join(f'WHEN to_{n} THEN {n}' for n in centre_indices)} END"
            ),
        )
    )
