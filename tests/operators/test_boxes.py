import math
from decimal import Decimal
from random import Random

from quaywatch.operators.boxes import with_containing_boxes
from quaywatch.sources.schemas import COVERAGE_BOXES
from tests.made_up import make_bounding_box
from tests.support import assert_same_rows, create_df


def test_returns_all_containing_boxes_per_point_sorted_by_id(spark):
    rng = Random(0)
    # Bounds are sampled independently, so some boxes have min > max and contain no points.
    boxes = [
        (box_id, *(Decimal(rng.randint(-12, 12)) / 4 for _ in range(4)))
        for box_id in range(60, 0, -1)
    ]
    boxes += [(61, *make_bounding_box("170", "999", "-999", "-170"))]
    degrees = [
        quarter / 4 + offset
        for quarter in range(-13, 14)
        for offset in (0, 3e-7, -3e-7)
    ]
    points = [(rng.choice(degrees), rng.choice(degrees)) for _ in range(500)]
    points += [
        (500.0, -500.0),
        (1e300, 0.0),
        (math.inf, -math.inf),
        (math.nan, 0.0),
        (None, 0.0),
        (0.0, None),
    ]

    def find_containing_box_ids(lat, lon):
        if None in (lat, lon):
            return []
        return sorted(
            box_id
            for box_id, *bounds in boxes
            if float(bounds[0]) <= lat <= bounds[1] and bounds[2] <= lon <= bounds[3]
        )

    actual = with_containing_boxes(
        create_df(
            spark,
            "id INT, lat DOUBLE, lon DOUBLE",
            [(point_id, *point) for point_id, point in enumerate(points)],
        ),
        create_df(spark, COVERAGE_BOXES.schema, boxes),
        "boxes",
    )
    expected = [
        (point_id, find_containing_box_ids(*point))
        for point_id, point in enumerate(points)
    ]
    assert_same_rows(actual.select("id", "boxes.box_id"), expected)
