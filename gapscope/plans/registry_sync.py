"""Incrementally sync the stored all-measure registry by writing only changed rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapscope.measures import Measure
from gapscope.operators.measure_registry import REGISTRY_KEY, evaluate_gaps
from gapscope.operators.snapshots import diff_registries
from gapscope.operators.staging import filter_records_as_of, stage_records
from gapscope.records import Records
from gapscope.sources.keyed_table import KeyedTable
from gapscope.sources.scratch import materialize_to_parquet

_REGISTRY_SCHEMA = (
    "quality_measure string, patient_id string, is_treated boolean, has_gap boolean, "
    "gap_reason string"
)


def get_registry_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the registry table stored in ``folder``, keyed by measure and patient."""
    return KeyedTable(
        spark, folder, StructType.fromDDL(_REGISTRY_SCHEMA), tuple(REGISTRY_KEY)
    )


def sync_registry(
    table: KeyedTable, raw: Records, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Sync the table to the registry snapshot for ``as_of`` and return the changes.

    Upserts and deletes are applied atomically. A rerun after a failure detects the same changes,
    and a rerun after success is a no-op.
    """
    snapshot = evaluate_gaps(
        stage_records(filter_records_as_of(raw, as_of), as_of), measures, as_of
    )
    changes = materialize_to_parquet(diff_registries(table.read(), snapshot), "changes")
    if not changes.isEmpty():
        table.upsert(
            changes.filter(F.isnotnull("new_row")).select(*REGISTRY_KEY, "new_row.*"),
            deleted_keys=changes.filter(F.isnull("new_row")),
        )
    return changes.drop("new_row")
