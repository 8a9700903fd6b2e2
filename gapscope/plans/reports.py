"""Reports on the stored registry. Each raises ``MissingTableError`` if it has not been built."""

from pyspark.sql import DataFrame

from gapscope.operators.dashboard import build_exploration_report, build_kpi_cards
from gapscope.plans.marts import REGISTRY_TABLE
from gapscope.sources.database import Database


def refresh_dashboard(database: Database) -> DataFrame:
    """Return the dashboard's KPI cards for every filter combination."""
    return build_kpi_cards(database.read(REGISTRY_TABLE))


def explore_cohort(database: Database) -> DataFrame:
    """Return a breakdown of the registry by status, reason, gender and race."""
    return build_exploration_report(database.read(REGISTRY_TABLE))
