"""Backfill dated snapshots of the heart-failure registry for trend and gap episode analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gapscope.operators.snapshots import build_all_classes_snapshots
from gapscope.operators.staging import stage_records
from gapscope.records import Records
from gapscope.sources.database import Database

SNAPSHOT_TABLE = "gap_registry_snapshots"


def backfill_snapshots(
    raw: Records, snapshot_dates: Sequence[date], database: Database
) -> DataFrame:
    """Overwrite the registry snapshots for ``snapshot_dates`` only, and return all snapshots."""
    snapshots = build_all_classes_snapshots(
        stage_records(raw, max(snapshot_dates)), snapshot_dates
    )
    return database.replace_days(SNAPSHOT_TABLE, snapshots, snapshot_dates)
