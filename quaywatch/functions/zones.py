"""Predicates on zone codes. Codes are matched exactly, and a null code satisfies no predicate."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import col, equal_null, translate, trim

from quaywatch.rules import OPEN_SEA


def at_terminal(zone_col: str = "zone_code") -> Column:
    """Check whether the zone code identifies a terminal."""
    return col(zone_col) != OPEN_SEA


def in_open_sea(zone_col: str = "zone_code") -> Column:
    """Check whether the zone code is open sea, i.e. outside all terminals."""
    return col(zone_col) == OPEN_SEA


def enters_terminal(zone_col: str = "zone_code") -> Column:
    """Check whether the row is at a terminal and the ``previous`` struct is null or has a different zone."""
    return at_terminal(zone_col) & ~equal_null(zone_col, f"previous.{zone_col}")


def normalise_zone_code(zone_col: str = "zone_code") -> Column:
    """Trim spaces and uppercase ASCII letters, to help detect mistyped zone codes."""
    return translate(trim(zone_col), ascii_lowercase, ascii_uppercase)
