"""Import calls from an external store, enforcing database-style integrity constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, expr, isnull, when

from quaywatch.operators.calls import CALL_KEY, get_max_call_id, with_new_call_ids
from quaywatch.operators.joins import skew_join, with_match_flag
from quaywatch.plans.calls import call_id_metadata
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.session import cached
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import CALL_IMPORTS, TERMINALS, TableSpec
from quaywatch.sources.warehouse import CALL_FACTS, VESSEL_DIMENSION, Warehouse

_COLUMNS = ["vessel_id", "zone_code", "arrival", "departure"]

# Audit log of every submitted row and its verdict. Rejected rows go to the 'quarantined' partition.
IMPORT_VERDICTS = TableSpec(
    "call_import_verdicts",
    f"{CALL_IMPORTS.schema}, copies BIGINT, verdict STRING",
    {"outcome": "if(verdict = 'loaded', 'loaded', 'quarantined')"},
)


def validate_imports(
    incoming: DataFrame, calls: DataFrame, vessels: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Deduplicate incoming rows, adding their occurrence count (``copies``) and first matching ``verdict``.

    Otherwise valid rows that share a vessel and arrival are all rejected as conflicts.
    """
    rows = incoming.groupBy(_COLUMNS).agg(count("*").alias("copies"))
    rows = with_match_flag(rows, vessels, ["vessel_id"], "known_vessel")
    rows = with_match_flag(rows, terminals, ["zone_code"], "known_terminal")
    rows = with_match_flag(rows, calls.select(CALL_KEY).distinct(), CALL_KEY, "stored")
    validated = rows.withColumn(
        "refusal",
        when(isnull("arrival"), "missing_arrival")
        .when(~col("known_vessel"), "unknown_vessel")
        .when(~col("known_terminal"), "unknown_terminal")
        .when(expr("departure <= arrival"), "bad_interval")
        .when(col("stored"), "already_stored"),
    )
    conflicting_keys = (
        validated.filter("refusal IS NULL")
        .groupBy(CALL_KEY)
        .agg(count("*").alias("claims"))
        .filter("claims > 1")
    )
    return skew_join(validated, conflicting_keys, CALL_KEY).selectExpr(
        *_COLUMNS,
        "copies",
        "coalesce(refusal, if(claims > 1, 'conflict', 'loaded')) AS verdict",
    )


def import_calls(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Record a verdict for every incoming row, then append the valid rows with new call IDs."""
    snapshot = warehouse.calls.current()
    audit_log = warehouse.table(IMPORT_VERDICTS)
    calls = snapshot.read()
    with cached(
        validate_imports(
            incoming, calls, warehouse.vessels.read(), warehouse.terminals.read()
        )
    ) as validated:
        match_conditions = [
            equal_null(f"new.{column}", f"old.{column}") for column in _COLUMNS
        ]
        already_logged = expr("old.verdict IN (new.verdict, 'loaded')")
        audit_log.append(
            validated.alias("new").join(
                audit_log.read().alias("old"),
                [*match_conditions, already_logged],
                "left_anti",
            )
        )
        new_calls = with_new_call_ids(
            validated.filter("verdict = 'loaded'"), get_max_call_id(calls)
        )
        facts = new_calls.selectExpr(
            "*", "NULL AS added_at", "NULL AS added_in_run", "NULL AS closed_in_run"
        )
        warehouse.calls.append(facts, call_id_metadata(snapshot), snapshot)


def read_quarantined_imports(warehouse: Warehouse) -> DataFrame:
    """Return the rejected rows with their verdicts. They can be resubmitted once the cause is fixed."""
    return (
        warehouse.table(IMPORT_VERDICTS).current().only({"outcome=quarantined"}).read()
    )


def load_calls_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import calls into a scratch warehouse and return the verdict for each row."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, VESSEL_DIMENSION, TERMINALS, CALL_FACTS
    )
    import_calls(warehouse, read_table(spark, data_dir, CALL_IMPORTS))
    return warehouse.table(IMPORT_VERDICTS).read()
