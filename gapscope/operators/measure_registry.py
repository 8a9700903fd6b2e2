"""Gap registries for configured measures: one row per measure and diagnosed patient."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import days_since
from gapscope.functions.frames import (
    is_true,
    create_literal_df,
    alias_columns,
    union_by_name,
)
from gapscope.functions.rates import pct
from gapscope.measures import Measure
from gapscope.operators.evidence import MEASURE_KEY, merge_evidence, join_settings
from gapscope.operators.measure_rules import (
    build_breach_evidence,
    build_diagnosis_evidence,
    get_encounter_eligible_patients,
    get_latest_readings,
    build_therapy_evidence,
)
from gapscope.records import Records

REGISTRY_KEY = ["quality_measure", "patient_id"]

# Gap reasons for configured measures. Reports group by these strings.
UNTREATED_AND_OFF_TARGET = "Missing medication + out-of-range lab value"
OFF_TARGET = "Out-of-range lab value"
UNTREATED = "Not on guideline-directed therapy"
NO_GAP = "Receiving appropriate therapy"

SENSITIVITY_LOOKBACK_DAYS = (90, 180, 365, 730)


def build_measure_evidence(
    staged: Records, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Union the diagnosis, therapy and lab breach evidence without aggregating it."""
    return union_by_name(
        [
            build_diagnosis_evidence(staged.conditions, measures),
            build_therapy_evidence(staged.medications, measures),
            build_breach_evidence(staged.observations, measures, as_of),
        ]
    )


def compute_measure_status(
    staged: Records, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Return the latest qualifying drug start and lab breach per measure and diagnosed patient."""
    status = merge_evidence(
        MEASURE_KEY, build_measure_evidence(staged, measures, as_of)
    )
    return status.filter("is_diagnosed").drop("is_diagnosed")


def gap_reason(treated: Column, off_target: Column) -> Column:
    """Map a diagnosed patient's treatment and lab status to a gap reason."""
    return (
        F.when(~treated & off_target, UNTREATED_AND_OFF_TARGET)
        .when(off_target, OFF_TARGET)
        .when(~treated, UNTREATED)
        .otherwise(NO_GAP)
    )


def evaluate_gaps(
    staged: Records, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Return the gap status per measure and diagnosed patient, without demographics.

    A gap means no qualifying drug start or a lab target breach, so treated patients can have one.
    """
    treated = F.isnotnull("last_start_date")
    off_target = F.isnotnull("last_breach_date")
    reason = gap_reason(treated, off_target)
    return compute_measure_status(staged, measures, as_of).select(
        F.col("measure_name").alias("quality_measure"),
        "patient_id",
        *alias_columns(
            is_treated=treated, has_gap=~treated | off_target, gap_reason=reason
        ),
    )


def with_condition(df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Add the ``condition`` of each row's ``quality_measure``."""
    conditions = [(measure.name, measure.condition) for measure in measures]
    return join_settings(df, "quality_measure", conditions, "condition string")


def build_gap_registry(
    staged: Records, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Join ``evaluate_gaps`` output to demographics, which are null for unregistered patients."""
    gap_status = with_condition(evaluate_gaps(staged, measures, as_of), measures)
    return gap_status.join(staged.patients, "patient_id", "left").select(
        "patient_id",
        "gender",
        "race",
        "age",
        "state",
        "zip",
        "is_treated",
        "has_gap",
        "condition",
        "quality_measure",
        "gap_reason",
    )


def build_strict_gap_registry(
    staged: Records, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Build a registry that enforces encounter requirements and uses only the latest readings."""
    readings = get_latest_readings(staged.observations, measures, as_of)
    status = merge_evidence(
        MEASURE_KEY,
        build_diagnosis_evidence(staged.conditions, measures),
        build_therapy_evidence(staged.medications, measures),
        readings.select(*MEASURE_KEY, "is_breach"),
        get_encounter_eligible_patients(staged.encounters, measures, as_of),
    )
    exempt_measures = [
        measure.name for measure in measures if not measure.encounter_required
    ]
    is_eligible = F.col("measure_name").isin(exempt_measures) | F.isnotnull(
        "recent_visits"
    )
    treated = F.isnotnull("last_start_date")
    off_target = is_true("is_breach")
    return status.filter(F.col("is_diagnosed") & is_eligible).select(
        *MEASURE_KEY,
        *alias_columns(
            is_treated=treated,
            last_lab_breach=off_target,
            has_gap=~treated | off_target,
        ),
    )


def compute_lookback_sensitivity(
    staged: Records,
    measures: Sequence[Measure],
    as_of: date,
    lookbacks: Sequence[int] = SENSITIVITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each measure's counts and gap rate for alternative lookback windows.

    The records are scanned once: the latest drug start and breach in the longest window determine
    the results for all shorter windows.
    """
    max_lookback_measures = [
        replace(measure, lookback_days=max(lookbacks)) for measure in measures
    ]
    status = compute_measure_status(staged, max_lookback_measures, as_of)
    all_measures = create_literal_df(
        status.sparkSession,
        [(measure.name,) for measure in measures],
        "measure_name string",
    )
    denominator = F.count("patient_id")

    def build_metrics(days: int) -> Column:
        treated = is_true(days_since("last_start_date", as_of) <= days)
        off_target = is_true(days_since("last_breach_date", as_of) <= days)
        gaps = denominator - F.count_if(treated & ~off_target)
        metrics = alias_columns(
            lookback_days=days,
            denominator=denominator,
            treated=F.count_if(treated),
            in_breach=F.count_if(off_target),
            gap_count=gaps,
            gap_rate_pct=pct(gaps, denominator),
        )
        return F.struct(*metrics)

    scenarios = F.array(*map(build_metrics, lookbacks)).alias("trials")
    per_measure = (
        union_by_name([status, all_measures]).groupBy("measure_name").agg(scenarios)
    )
    return per_measure.select("measure_name", F.inline("trials"))
