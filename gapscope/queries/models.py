"""Queries that fit the statistical models to an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscope.models import (
    adjusted_odds,
    gap_risk,
    note_classifier,
    segments,
    standardization,
)
from gapscope.operators.history import aggregate_visits
from gapscope.operators.outreach import aggregate_open_gaps
from gapscope.queries.inputs import (
    EXTRACT_DATE,
    load_measure_registry,
    measure_verdicts,
    load_parsed_replies,
    load_staged_records,
)
from gapscope.sources.extract import read_measures, read_table

# Training, scoring and evaluation dates for the risk model.
BACKTEST_DATES = (date(2023, 6, 30), date(2023, 12, 31), EXTRACT_DATE)


def standardized_gap_rates(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Standardize each measure's gap rate to the population's age, gender and race distribution."""
    patients = load_staged_records(spark, folder, as_of).patients
    return standardization.compute_standardized_gap_rates(
        load_measure_registry(spark, folder, as_of), patients
    )


def adjusted_gap_odds(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate adjusted odds ratios of a gap for age, gender and race, per measure."""
    return adjusted_odds.adjusted_gap_odds(load_measure_registry(spark, folder, as_of))


def gap_risk_model(
    spark: SparkSession, folder: str, days: tuple[date, date, date] = BACKTEST_DATES
) -> DataFrame:
    """Backtest the six-month gap risk model, returning predictions and observed outcomes."""
    staged = load_staged_records(spark, folder)
    measures = read_measures(spark, folder)
    return gap_risk.backtest_gap_risk(staged, measures, *days)


def note_gap_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each note's gap probability with a classifier trained on the recorded replies."""
    notes = read_table(spark, folder, "clinical_notes")
    return note_classifier.predict_note_gaps(notes, load_parsed_replies(spark, folder))


def gap_patient_segments(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE, seed: int = 0
) -> DataFrame:
    """Cluster patients with open gaps into five outreach segments."""
    staged = load_staged_records(spark, folder, as_of)
    gaps = aggregate_open_gaps(measure_verdicts(spark, folder, as_of))
    visits = aggregate_visits(staged.encounters, as_of)
    return segments.cluster_gap_patients(gaps, staged.patients, visits, seed=seed)
