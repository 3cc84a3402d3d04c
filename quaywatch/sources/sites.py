"""Site configuration for ingestion: manually maintained tables of coverage areas, excluded vessels and geofences."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from quaywatch.sources.inputs import read_tables
from quaywatch.sources.schemas import (
    COVERAGE_BOXES,
    GEOFENCES,
    SERVICE_VESSELS,
    TableSpec,
)

SITE_TABLES = (COVERAGE_BOXES, SERVICE_VESSELS, GEOFENCES)


@dataclass(frozen=True)
class Site:
    """A site's subscribed coverage areas, vessel exclusion list and terminal geofences.

    A coordinate of exactly zero usually means that the transmitter has no GPS fix. A site on the
    equator or the prime meridian sets ``zero_is_position`` to keep such reports.
    """

    coverage_boxes: DataFrame
    service_vessels: DataFrame
    geofences: DataFrame
    zero_is_position: bool = False


def read_site(
    spark: SparkSession, data_dir: str, zero_is_position: bool = False
) -> Site:
    """Read the three site tables from a data folder."""
    return Site(*read_tables(spark, data_dir, *SITE_TABLES), zero_is_position)


def read_csv_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a hand-edited ``<table>.csv``. A wrong header or a mistyped number fails instead of becoming null."""
    return spark.read.csv(
        f"{folder}/{spec.name}.csv",
        spec.schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_ligurian_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read a bundled site table or the terminals table for the container terminals of Genoa and Vado Ligure.

    The files are read on the driver because executors may not have the package installed.
    """
    text = (files("quaywatch.sources") / "liguria" / f"{spec.name}.csv").read_text(
        encoding="utf-8"
    )
    header, *records = csv.reader(text.splitlines())
    df = spark.createDataFrame(
        [[value or None for value in record] for record in records], header
    )
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in spec.types.items()
        )
    )
