"""Queries for the heart-failure dashboard's tables and charts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscope.operators import dashboard
from gapscope.operators.dashboard import RegistryFilter
from gapscope.plans.marts import REGISTRY_TABLE
from gapscope.plans.reports import explore_cohort, refresh_dashboard
from gapscope.queries.heart_failure import (
    gap_registry_all_classes,
    gap_registry_lenient,
)
from gapscope.queries.inputs import EXTRACT_DATE
from gapscope.sources.database import Database

SAVED_FILTERS = {
    "women_with_gap": RegistryFilter(gender="F", ages=(50, 80), has_gap=True),
    "white_treated": RegistryFilter(race="white", has_gap=False),
    "seniors_in_state": RegistryFilter(state="VR", ages=(65, 120)),
}
SAVED_SEARCHES = ("BETA-?blocker", "^(vr|kl)$", "^7[0-9]$", "")


def _load_default_view(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return dashboard.filter_known_age(gap_registry_lenient(spark, folder, as_of))


def _stored(registry: DataFrame) -> Database:
    database = Database.scratch(registry.sparkSession, "reports")
    database.replace(REGISTRY_TABLE, registry)
    return database


def dashboard_refresh(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Write the lenient registry, then compute its headline KPIs for every filter combination."""
    return refresh_dashboard(_stored(gap_registry_lenient(spark, folder, as_of)))


def cohort_exploration_report(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Write the all-classes registry, then aggregate it by status, reason, gender and race."""
    return explore_cohort(_stored(gap_registry_all_classes(spark, folder, as_of)))


def filter_registry(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    filters: Mapping[str, RegistryFilter] = SAVED_FILTERS,
) -> DataFrame:
    """Return the registry rows that match each named filter."""
    return dashboard.filter_registry(
        gap_registry_lenient(spark, folder, as_of), filters
    )


def search_registry(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    patterns: Sequence[str] = SAVED_SEARCHES,
) -> DataFrame:
    """Return the registry rows that match each regular expression."""
    return dashboard.search_registry(
        gap_registry_lenient(spark, folder, as_of), patterns
    )


def registry_facets(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the available filter values: genders, races and age range."""
    return dashboard.get_registry_facets(gap_registry_lenient(spark, folder, as_of))


def therapy_coverage(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count treated and untreated patients per drug class."""
    return dashboard.compute_therapy_coverage(_load_default_view(spark, folder, as_of))


def gap_reason_counts(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count patients per gap reason, most frequent first."""
    return dashboard.count_gap_reasons(_load_default_view(spark, folder, as_of))


def gap_rate_by_segment(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute gap rates by gender and by race, ranked in ascending order."""
    return dashboard.rank_segments(
        dashboard.compute_gap_rate_by_segment(_load_default_view(spark, folder, as_of))
    )


def care_funnel(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the funnel of diagnosed, recently seen and fully treated patients."""
    return dashboard.build_care_funnel(gap_registry_lenient(spark, folder, as_of))


def age_histogram(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute a 20-bin histogram of patient age by gap status."""
    return dashboard.compute_age_histogram(
        gap_registry_all_classes(spark, folder, as_of)
    )


def mean_age_by_status(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute mean patient age by gap status."""
    return dashboard.compute_mean_age_by_status(
        gap_registry_all_classes(spark, folder, as_of)
    )


def demographic_breakdown(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count patients per combination of gender, race and gap status."""
    return dashboard.compute_demographic_breakdown(
        gap_registry_all_classes(spark, folder, as_of)
    )
