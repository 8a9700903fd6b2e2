"""Diagnosis, therapy, lab target and encounter eligibility rules for configured measures.

Every function takes staged tables and handles all measures in one scan. Patients need not be
registered.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import lookback_start, days_since
from gapscope.functions.frames import explode_rows, create_literal_df, alias_columns
from gapscope.measures import Measure
from gapscope.operators.evidence import (
    MEASURE_KEY,
    merge_evidence,
    match_measure_diagnoses,
    match_measure_prescriptions,
    match_lab_target_readings,
)
from gapscope.operators.history import filter_recent_visits

# Staged readings are decimal(10,4), so their range after scaling by 10,000 is less than this.
_READING_SPAN = 2 * 10**10


def build_diagnosis_evidence(
    conditions: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Build ``is_diagnosed`` evidence from active records matching a measure's diagnosis codes."""
    active = match_measure_diagnoses(conditions, measures).filter("is_active")
    return active.select(*MEASURE_KEY, F.lit(True).alias("is_diagnosed"))


def build_therapy_evidence(
    medications: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Build ``last_start_date`` evidence from listed drugs started in or after the lookback window.

    Only the start date is checked. Discontinued drugs qualify; drugs started before the window do
    not, even if still active.
    """
    prescriptions = match_measure_prescriptions(medications, measures)
    recent = prescriptions.filter(F.col("days_since_start") <= F.col("lookback_days"))
    return recent.select(*MEASURE_KEY, F.col("med_start_date").alias("last_start_date"))


def get_readings_in_lookback(
    observations: DataFrame, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Return ``match_lab_target_readings`` rows in or after their measure's lookback window."""
    max_lookback = max((measure.lookback_days for measure in measures), default=0)
    recent = observations.filter(
        F.col("observation_date") >= lookback_start(as_of, max_lookback)
    )
    readings = match_lab_target_readings(recent, measures)
    return readings.filter(
        days_since("observation_date", as_of) <= F.col("lookback_days")
    )


def build_breach_evidence(
    observations: DataFrame, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Build ``last_breach_date`` evidence from off-target readings in the lookback window."""
    breaches = get_readings_in_lookback(observations, measures, as_of).filter(
        "is_breach"
    )
    return breaches.select(
        *MEASURE_KEY, F.col("observation_date").alias("last_breach_date")
    )


def get_diagnosed_patients(
    conditions: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Return each measure's denominator: patients with an active matching diagnosis."""
    return build_diagnosis_evidence(conditions, measures).select(MEASURE_KEY).distinct()


def get_treated_patients(
    medications: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Return each measure's treated patients and their latest drug start in the lookback window."""
    return merge_evidence(MEASURE_KEY, build_therapy_evidence(medications, measures))


def find_lab_breaches(
    observations: DataFrame,
    conditions: DataFrame,
    measures: Sequence[Measure],
    as_of: date,
) -> DataFrame:
    """Find diagnosed patients with any breach in the lookback window, even if since improved."""
    status = merge_evidence(
        MEASURE_KEY,
        build_diagnosis_evidence(conditions, measures),
        build_breach_evidence(observations, measures, as_of),
    )
    in_breach = status.filter(F.col("is_diagnosed") & F.isnotnull("last_breach_date"))
    return in_breach.drop("is_diagnosed")


def get_latest_readings(
    observations: DataFrame, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Return the latest numeric reading per measure, patient and target.

    Same-day ties are broken by highest severity.
    """
    value = F.col("observation_value_numeric")
    severity = (value * 10_000).cast("long") * F.when(F.col("is_ceiling"), 1).otherwise(
        -1
    )
    # Pack (day, severity) into one integer instead of a struct to get a hash aggregate with no sort.
    rank = F.unix_date("observation_date").cast("long") * _READING_SPAN + severity
    ranked = get_readings_in_lookback(observations, measures, as_of).withColumn(
        "rank", rank
    )
    latest = ranked.groupBy(*MEASURE_KEY, "target_name").agg(
        F.max_by("observation_date", "rank").alias("last_date"),
        F.max_by(value, "rank").alias("last_value"),
        F.max_by("is_breach", "rank").alias("is_breach"),
    )
    return latest.filter(F.isnotnull("last_value"))


def evaluate_latest_lab_results(
    observations: DataFrame,
    conditions: DataFrame,
    measures: Sequence[Measure],
    as_of: date,
) -> DataFrame:
    """Evaluate diagnosed patients using only their latest reading per lab target."""
    diagnosed = get_diagnosed_patients(conditions, measures)
    return get_latest_readings(observations, measures, as_of).join(
        diagnosed, MEASURE_KEY, "left_semi"
    )


def get_encounter_eligible_patients(
    encounters: DataFrame, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Return patients who meet the minimum visit count in each measure's lookback window.

    Only measures that require encounters are included. Visits are deduplicated by encounter id, so
    a resubmitted claim counts once.
    """
    encounter_measures = [measure for measure in measures if measure.encounter_required]
    if not encounter_measures:
        schema = "measure_name string, patient_id string, recent_visits bigint"
        return create_literal_df(encounters.sparkSession, [], schema)
    lookbacks = sorted({measure.lookback_days for measure in encounter_measures})
    visits = (
        filter_recent_visits(encounters, as_of, lookbacks[-1])
        .groupBy("patient_id", "encounter_id")
        .agg(days_since(F.max("encounter_date"), as_of).alias("days_ago"))
    )
    counts = visits.groupBy("patient_id").agg(
        *[
            F.count_if(F.col("days_ago") <= days).alias(f"within_{days}")
            for days in lookbacks
        ]
    )
    per_measure = counts.select(
        explode_rows(
            alias_columns(
                measure_name=measure.name,
                patient_id=F.col("patient_id"),
                recent_visits=F.col(f"within_{measure.lookback_days}"),
                needed=max(measure.min_encounters, 1),
            )
            for measure in encounter_measures
        )
    )
    return per_measure.filter(F.col("recent_visits") >= F.col("needed")).drop("needed")
