import math
from decimal import Decimal

from quaywatch.functions.geo import EARTH_RADIUS_KM, grid_cell, distance_km_to
from quaywatch.functions.zones import normalise_zone_code
from tests.support import assert_same_rows, create_df


def test_computes_great_circle_distance(spark):
    point_pairs = [
        (1, 0, 0, 1, 0),
        (2, 0, 179.5, 0, -179.5),
        (3, 45, 10, -45, -170),
        (4, 5, 5, 5, 5),
    ]
    df = create_df(
        spark, "id INT, lat DOUBLE, lon DOUBLE, y DOUBLE, x DOUBLE", point_pairs
    )
    distances_df = df.selectExpr("*", "struct(y AS lat, x AS lon) AS other").select(
        "id", distance_km_to("other")
    )
    km_per_degree = math.radians(EARTH_RADIUS_KM)
    assert_same_rows(
        distances_df,
        [(1, km_per_degree), (2, km_per_degree), (3, 180 * km_per_degree), (4, 0.0)],
    )


def test_grid_cell_floors_without_precision_loss(spark):
    df = create_df(
        spark,
        "lat DECIMAL(9,6), lon DECIMAL(9,6)",
        [(Decimal("-0.001"), Decimal("0.29"))],
    )
    assert_same_rows(df.select(*grid_cell(100).values()), [(-1, 29)])


def test_normalise_zone_code_only_trims_spaces_and_uppercases_ascii(spark):
    codes_df = create_df(spark, "zone_code STRING", [(" quay a ",), ("\tb",), ("é",)])
    assert_same_rows(
        codes_df.select(normalise_zone_code()), [("QUAY A",), ("\tB",), ("é",)]
    )
