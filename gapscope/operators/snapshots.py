"""Point-in-time registry snapshots, built in one pass, and the changes between them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.dates import age_in_year, days_since, is_open, year_before
from gapscope.functions.frames import (
    all_of,
    is_true,
    create_literal_df,
    alias_columns,
    union_by_name,
)
from gapscope.functions.ordering import latest_is_active, recency_key
from gapscope.functions.rates import pct
from gapscope.measures import FULL_GDMT, Measure
from gapscope.operators.evidence import merge_evidence
from gapscope.operators.heart_failure import (
    DRUG_CLASS_FLAGS,
    build_drug_class_flags,
    evaluate_all_classes_gaps,
)
from gapscope.operators.history import filter_recent_visits
from gapscope.operators.measure_registry import REGISTRY_KEY
from gapscope.operators.summaries import build_funnel
from gapscope.records import Records


def _is_started_by(start: Column, day: date | Column) -> Column:
    return start.isNull() | (start <= F.lit(day))


def _get_cohort_membership_days(
    conditions: DataFrame, dates: Sequence[date], measure: Measure
) -> DataFrame:
    """Return, per patient, the ``dates`` on which any listed code's latest record was active."""
    start = F.col("condition_start_date")
    end = F.col("condition_end_date")
    flags = {f"open_{day:%Y%m%d}": day for day in dates}

    def is_active_on(day: date) -> Column:
        return latest_is_active(
            F.when(_is_started_by(start, day), recency_key(start, is_open(end, day)))
        )

    per_code = (
        conditions.filter(F.col("icd10_code").isin(measure.diagnosis_codes))
        .groupBy("patient_id", "icd10_code")
        .agg(*[is_active_on(day).alias(flag) for flag, day in flags.items()])
    )
    active_dates = F.array(
        *[F.when(F.bool_or(flag), day) for flag, day in flags.items()]
    )
    per_patient = per_code.groupBy("patient_id").agg(
        F.array_compact(active_dates).alias("days")
    )
    return per_patient.filter(F.size("days") > 0)


def _build_daily_timeline(staged: Records, measure: Measure) -> DataFrame:
    """Aggregate visits and the measure's prescriptions to one row per patient and calendar day."""
    visits = staged.encounters.select(
        "patient_id",
        F.col("encounter_date").alias("day"),
        "encounter_id",
        "total_claim_cost",
    )
    drug_starts = staged.medications.filter(
        F.col("rxnorm_code").isin(measure.drug_codes)
    ).select(
        "patient_id",
        F.col("med_start_date").alias("day"),
        *build_drug_class_flags(measure),
    )
    return (
        union_by_name([visits, drug_starts])
        .groupBy("patient_id", "day")
        .agg(
            F.count("encounter_id").alias("visits"),
            F.sum("total_claim_cost").alias("cost"),
            *[F.bool_or(flag).alias(flag) for flag in DRUG_CLASS_FLAGS],
        )
    )


def build_all_classes_snapshots(
    staged: Records, dates: Sequence[date], measure: Measure = FULL_GDMT
) -> DataFrame:
    """Build a ``build_all_classes_registry`` snapshot per date, identified by ``as_of_date``.

    Each snapshot ignores records that start after its date. The tables are read once, and rows are
    exploded by snapshot date only after being aggregated and filtered to the cohort.
    """
    as_of, day = F.col("as_of_date"), F.col("day")
    history = (
        _build_daily_timeline(staged, measure)
        .join(
            _get_cohort_membership_days(staged.conditions, dates, measure), "patient_id"
        )
        .withColumn("as_of_date", F.explode("days"))
        .filter(_is_started_by(day, as_of))
    )
    in_lookback = days_since(day, as_of) <= measure.lookback_days
    cohort = history.groupBy("patient_id", "as_of_date").agg(
        F.sum(F.when(day >= year_before(as_of), F.col("visits"))).alias(
            "encounters_last_12m"
        ),
        F.max(F.when(F.col("visits") > 0, day)).alias("last_encounter_date"),
        F.sum("cost").cast("decimal(28,2)").alias("total_cost"),
        *[
            F.bool_or(F.col(flag) & in_lookback).alias(flag)
            for flag in DRUG_CLASS_FLAGS
        ],
    )
    eligible = cohort.filter(F.col("encounters_last_12m") > 0).join(
        staged.patients, "patient_id"
    )
    return evaluate_all_classes_gaps(
        eligible.withColumn("age", age_in_year("birth_date", as_of)), "as_of_date"
    )


def compute_gap_rate_by_day(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute patient counts and the gap rate for each of ``dates``, including empty snapshots."""
    date_spine = create_literal_df(
        snapshots.sparkSession, [(day,) for day in dates], "as_of_date date"
    )
    selected_snapshots = snapshots.filter(F.col("as_of_date").isin(list(dates)))
    total = F.count("patient_id")
    gaps = F.count_if("has_care_gap")
    return (
        union_by_name([selected_snapshots, date_spine])
        .groupBy("as_of_date")
        .agg(
            *alias_columns(
                total_patients=total,
                patients_with_gap=gaps,
                gap_rate_pct=pct(gaps, total),
            )
        )
    )


def compute_gap_rate_trend(
    snapshots: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute gap rates from one snapshot per month. ``month`` is the first day of the month."""
    rates = compute_gap_rate_by_day(snapshots, month_ends)
    return rates.select(
        F.trunc("as_of_date", "month").alias("month"), *rates.columns[1:]
    )


def build_gap_status_history(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Collapse each patient's consecutive snapshots with the same gap reason into intervals."""
    sorted_dates = sorted(dates)
    status_key = ["patient_id", "gap_reason", "has_care_gap"]
    # Gaps and islands: the date index minus the row number is constant across consecutive snapshots.
    interval_id = F.array_position(
        F.lit(sorted_dates), F.col("as_of_date")
    ) - F.row_number().over(Window.partitionBy(*status_key).orderBy("as_of_date"))
    intervals = (
        snapshots.filter(F.col("as_of_date").isin(sorted_dates))
        .withColumn("spell", interval_id)
        .groupBy(*status_key, "spell")
        .agg(
            F.min("as_of_date").alias("first_snapshot"),
            F.max("as_of_date").alias("last_snapshot"),
            F.count("*").cast("int").alias("months"),
        )
    )
    return intervals.select(
        "patient_id",
        "first_snapshot",
        "last_snapshot",
        "months",
        "gap_reason",
        "has_care_gap",
        (F.col("last_snapshot") == sorted_dates[-1]).alias("is_current"),
    )


def build_gap_closure_funnel(
    lenient: Records, baseline_date: date, as_of: date, measure: Measure = FULL_GDMT
) -> DataFrame:
    """Build a four-stage lenient registry funnel, ending with gaps closed since ``baseline_date``.

    The status on each date ignores records that start after it. Each table is scanned once for both
    dates.
    """
    dates = {"was": baseline_date, "is": as_of}
    active_diagnoses = lenient.conditions.filter(
        F.col("icd10_code").isin(measure.diagnosis_codes) & F.col("is_active")
    )
    onset = F.col("onset_date")
    diagnosis_flags = {
        f"{prefix}_diagnosed": _is_started_by(onset, day)
        for prefix, day in dates.items()
    }
    drugs = lenient.medications.filter(
        F.isnotnull("patient_id") & F.col("rxnorm_code").isin(measure.drug_codes)
    ).select("patient_id", "start_date", *build_drug_class_flags(measure))
    therapy_flags = {}
    for prefix, day in dates.items():
        in_lookback = days_since("start_date", day).between(0, measure.lookback_days)
        therapy_flags |= {
            f"{prefix}_{flag}": F.col(flag) & in_lookback for flag in DRUG_CLASS_FLAGS
        }
    visits = filter_recent_visits(lenient.encounters, as_of, measure.lookback_days)
    status = merge_evidence(
        ["patient_id"],
        active_diagnoses.select("patient_id", *alias_columns(**diagnosis_flags)),
        drugs.select("patient_id", *alias_columns(**therapy_flags)),
        visits.select(
            "patient_id", (F.col("encounter_date") <= as_of).alias("is_seen")
        ),
    )
    was_treated, is_treated = (
        all_of(is_true(f"{p}_{flag}") for flag in DRUG_CLASS_FLAGS) for p in dates
    )
    on_therapy = F.col("is_seen") & is_treated
    stages = {
        "Diagnosed": F.lit(True),
        "Qualifying Encounter": F.col("is_seen"),
        "On Therapy": on_therapy,
        "Gap Closed": on_therapy & F.col("was_diagnosed") & ~was_treated,
    }
    return build_funnel(status.filter("is_diagnosed"), stages)


def diff_registries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two ``evaluate_gaps`` results.

    ``new_row`` holds the gap status to upsert, and is null for a delete.
    """

    def pack_status(df: DataFrame, name: str) -> DataFrame:
        status = F.struct("is_treated", "has_gap", "gap_reason")
        return df.select(*REGISTRY_KEY, status.alias(name))

    old_row = F.col("old_row")
    new_row = F.col("new_row")
    change = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .otherwise("updated")
    )
    joined = pack_status(old, "old_row").join(
        pack_status(new, "new_row"), REGISTRY_KEY, "full"
    )
    return joined.filter(~old_row.eqNullSafe(new_row)).select(
        *REGISTRY_KEY,
        *alias_columns(
            change=change,
            old_gap_reason=old_row["gap_reason"],
            new_gap_reason=new_row["gap_reason"],
            gap_closed=is_true(old_row["has_gap"] & ~new_row["has_gap"]),
        ),
        "new_row",
    )
