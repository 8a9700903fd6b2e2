"""Queries for the heart-failure cohort, its gap registries and their history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscope.functions.dates import month_ends
from gapscope.measures import HEART_FAILURE
from gapscope.operators import (
    definitions,
    heart_failure,
    snapshots,
    spot_checks,
    summaries,
)
from gapscope.plans.backfill import backfill_snapshots
from gapscope.queries.inputs import (
    EXTRACT_DATE,
    load_heart_failure_measure,
    load_lenient_records,
    load_staged_records,
)
from gapscope.sources.database import Database
from gapscope.sources.extract import read_records


def patient_cohort(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return demographics and visit history for registered patients with active heart failure."""
    return heart_failure.build_patient_cohort(
        load_staged_records(spark, folder, as_of), as_of
    )


def gap_registry_all_classes(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the warehouse registry of recently seen patients; any missing drug class is a gap."""
    return heart_failure.build_all_classes_registry_from_records(
        load_staged_records(spark, folder, as_of), as_of
    )


def gap_registry_lenient(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the dashboard registry of all patients with an open diagnosis, recently seen or not."""
    return heart_failure.build_lenient_registry(
        load_lenient_records(spark, folder, as_of), as_of
    )


def gap_flags(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute heart-failure treated and gap flags; any one listed drug counts as treated."""
    staged = load_staged_records(spark, folder, as_of)
    return heart_failure.compute_gap_flags(
        staged, HEART_FAILURE.diagnosis_codes, HEART_FAILURE.drug_codes
    )


def gap_registry_active_therapy(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the registry that counts only active prescriptions as treatment."""
    return heart_failure.build_active_therapy_registry(
        load_staged_records(spark, folder, as_of)
    )


def active_therapy_summary(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute summary counts and rates for ``gap_registry_active_therapy``."""
    registry = gap_registry_active_therapy(spark, folder, as_of)
    return summaries.summarize_active_therapy(registry, as_of)


def compare_gap_definitions(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize where the five heart-failure gap definitions agree and differ."""
    raw = read_records(spark, folder)
    measure = load_heart_failure_measure(spark, folder)
    return definitions.count_verdict_patterns(
        definitions.definition_verdicts(raw, measure, as_of)
    )


def gap_evidence(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count prescriptions per gap patient and flag those ever prescribed a recommended drug."""
    staged = load_staged_records(spark, folder, as_of)
    registry = heart_failure.build_all_classes_registry_from_records(staged, as_of)
    return spot_checks.summarize_gap_evidence(
        registry, staged.medications, HEART_FAILURE.drug_codes
    )


def sample_gap_patients(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    patients: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample gap patients for manual review, with up to ten prescriptions each."""
    staged = load_staged_records(spark, folder, as_of)
    registry = heart_failure.build_all_classes_registry_from_records(staged, as_of)
    return spot_checks.sample_gap_patients(
        registry, staged.medications, patients, seed=seed
    )


def gap_rate_trend(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Backfill 12 month-end registry snapshots and return the gap rate per month."""
    snapshot_dates = month_ends(as_of, 12)
    database = Database.scratch(spark, "snapshots")
    snapshots_df = backfill_snapshots(
        read_records(spark, folder), snapshot_dates, database
    )
    return snapshots.compute_gap_rate_trend(snapshots_df, snapshot_dates)


def gap_status_history(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Track when each patient's gap opened, changed and closed across 12 month-end snapshots."""
    snapshot_dates = month_ends(as_of, 12)
    snapshots_df = snapshots.build_all_classes_snapshots(
        load_staged_records(spark, folder, as_of), snapshot_dates
    )
    return snapshots.build_gap_status_history(snapshots_df, snapshot_dates)


def gap_closure_funnel(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    baseline_date: date = date(2023, 12, 31),
) -> DataFrame:
    """Build the diagnosis-to-gap-closure funnel by comparing the lenient registry on two dates."""
    return snapshots.build_gap_closure_funnel(
        load_lenient_records(spark, folder, as_of), baseline_date, as_of
    )
