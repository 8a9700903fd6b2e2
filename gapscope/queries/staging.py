"""Queries for staged tables and per-patient histories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscope.operators import history
from gapscope.plans.staging import stage_with_quarantine
from gapscope.queries.inputs import (
    EXTRACT_DATE,
    load_lenient_records,
    load_staged_records,
)
from gapscope.sources.extract import read_records
from gapscope.sources.scratch import new_scratch_path


def _stage_table(
    spark: SparkSession, folder: str, table: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    quarantine_path = new_scratch_path(spark, "staging")
    return stage_with_quarantine(
        read_records(spark, folder), table, as_of, quarantine_path
    )


def stage_patients(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Stage one typed row per patient, quarantining rows with an unparseable birth date."""
    return _stage_table(spark, folder, "patients", as_of)


def stage_conditions(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Stage typed diagnoses with an active flag, quarantining rows with an unparseable date."""
    return _stage_table(spark, folder, "conditions", as_of)


def stage_medications(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Stage typed prescriptions with their age, quarantining rows with an unparseable date."""
    return _stage_table(spark, folder, "medications", as_of)


def stage_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Stage typed encounters with their costs, quarantining rows with an unparseable timestamp."""
    return _stage_table(spark, folder, "encounters")


def stage_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stage typed lab results and vital signs, quarantining rows with an unparseable date."""
    return _stage_table(spark, folder, "observations")


def lenient_patients(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return one row per patient with full name and age, without normalizing text values."""
    return load_lenient_records(spark, folder, as_of).patients


def lenient_conditions(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return all coded diagnoses, with unparseable dates set to null."""
    return load_lenient_records(spark, folder, as_of).conditions


def lenient_medications(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return all coded prescriptions, with unparseable dates set to null."""
    return load_lenient_records(spark, folder, as_of).medications


def lenient_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return all encounters that have an ID, with unparseable dates set to null."""
    return load_lenient_records(spark, folder).encounters


def lenient_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all coded observations, with unparseable values and dates set to null."""
    return load_lenient_records(spark, folder).observations


def known_patient_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Filter staged observations to registered patients."""
    staged = load_staged_records(spark, folder)
    return history.filter_registered_patients(staged.observations, staged.patients)


def patient_conditions(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each registered patient's latest record per diagnosis code."""
    staged = load_staged_records(spark, folder, as_of)
    return history.get_latest_patient_conditions(
        staged.conditions, staged.patients, as_of
    )


def medication_recency(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Add recency flags and a newest-first rank per drug to registered patients' prescriptions."""
    staged = load_staged_records(spark, folder, as_of)
    return history.medication_recency(staged.medications, staged.patients)


def encounter_summary(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize each registered patient's visit counts, first and last visit, and claim cost."""
    staged = load_staged_records(spark, folder, as_of)
    return history.summarize_encounters(staged.encounters, staged.patients, as_of)


def recently_seen(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return patients with a leniently staged encounter in the last 365 days."""
    return history.get_recently_seen_patients(
        load_lenient_records(spark, folder, as_of).encounters, as_of
    )
