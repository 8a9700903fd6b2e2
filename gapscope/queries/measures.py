"""Queries that evaluate all of the extract's configured measures at once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gapscope.operators import (
    blind_spots,
    measure_registry,
    measure_rules,
    outreach,
    summaries,
    therapy,
)
from gapscope.queries.inputs import EXTRACT_DATE, measure_verdicts, load_staged_records
from gapscope.sources.extract import read_measures, read_table

FIRST_PRESCRIPTION_DATE = date(2021, 7, 1)


def diagnosed_patients(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return patients with an active qualifying diagnosis for each measure."""
    conditions = load_staged_records(spark, folder, as_of).conditions
    return measure_rules.get_diagnosed_patients(
        conditions, read_measures(spark, folder)
    )


def treated_patients(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return patients who started a qualifying drug within each measure's lookback window."""
    medications = load_staged_records(spark, folder, as_of).medications
    return measure_rules.get_treated_patients(medications, read_measures(spark, folder))


def lab_breaches(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find diagnosed patients with any off-target lab result in each measure's lookback window."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return measure_rules.find_lab_breaches(
        staged.observations, staged.conditions, measures, as_of
    )


def latest_lab_results(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each diagnosed patient's latest result per lab target, with an off-target flag."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return measure_rules.evaluate_latest_lab_results(
        staged.observations, staged.conditions, measures, as_of
    )


def encounter_eligible(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the eligible patients for each measure that has an encounter requirement."""
    encounters = load_staged_records(spark, folder, as_of).encounters
    return measure_rules.get_encounter_eligible_patients(
        encounters, read_measures(spark, folder), as_of
    )


def gap_registry_as_documented(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the registry, enforcing encounter requirements and using only latest lab results."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return measure_registry.build_strict_gap_registry(staged, measures, as_of)


def measure_rates(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the denominator, numerator, gap rate and treatment rate per measure."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    verdicts = measure_registry.evaluate_gaps(staged, measures, as_of)
    return summaries.compute_measure_rates(
        measure_registry.with_condition(verdicts, measures), as_of
    )


def headline_kpis(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute cohort size, treated and gap counts, gap rate and gap-free rate per measure."""
    return summaries.compute_headline_kpis(
        measure_verdicts(spark, folder, as_of), ["quality_measure"]
    )


def lookback_sensitivity(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Evaluate each measure with lookback windows of 90, 180, 365 and 730 days."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return measure_registry.compute_lookback_sensitivity(staged, measures, as_of)


def outreach_list(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build a ranked outreach list from each measure's registry, with gap patients first."""
    return outreach.build_outreach_list(measure_verdicts(spark, folder, as_of))


def patient_gap_burden(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Aggregate open gaps across all measures into one outreach row per patient."""
    encounters = load_staged_records(spark, folder, as_of).encounters
    return outreach.compute_patient_gap_burden(
        measure_verdicts(spark, folder, as_of), encounters, as_of
    )


def provider_gap_scorecard(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Rank providers per measure by the gap rate of their attributed patients."""
    providers = outreach.attribute_providers(
        read_table(spark, folder, "encounters"), as_of
    )
    return outreach.build_provider_gap_scorecard(
        measure_verdicts(spark, folder, as_of), providers
    )


def utilization_by_gap_status(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize visits, hospital stays and cost by measure and gap status."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    verdicts = measure_registry.evaluate_gaps(staged, measures, as_of)
    return outreach.compute_utilization_by_gap_status(verdicts, staged, as_of)


def therapy_lapsing_soon(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find treated patients whose latest prescription ages out of the lookback within 90 days."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return therapy.find_lapsing_therapy(staged, measures, as_of)


def therapy_days_covered(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE, days: int = 366
) -> DataFrame:
    """Compute days covered and longest lapse per patient and drug class over the last ``days``."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return therapy.compute_therapy_days_covered(
        staged, measures, as_of - timedelta(days - 1), as_of
    )


def time_to_therapy(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    start_date: date = FIRST_PRESCRIPTION_DATE,
) -> DataFrame:
    """Summarize time to first qualifying drug per measure, for diagnoses since ``start_date``."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return therapy.summarize_time_to_therapy(
        therapy.compute_therapy_wait_times(staged, measures, start_date, as_of)
    )


def missed_opportunity_visits(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DATE,
    start_date: date = date(2023, 7, 1),
) -> DataFrame:
    """Find recent visits where a diagnosed patient went untreated, and when therapy followed."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return blind_spots.find_missed_opportunity_visits(
        staged, measures, start_date, as_of
    )


def overdue_lab_tests(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find diagnosed patients with no usable recent result for one of their measure's lab tests."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return blind_spots.find_overdue_lab_tests(staged, measures, as_of)
