"""Per-patient diagnosis, prescription and visit histories built from staged tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.dates import lookback_start, days_since, year_before
from gapscope.functions.frames import is_true, alias_columns
from gapscope.functions.ordering import nulls_last_sort_fields, recency_key
from gapscope.operators.numbering import add_distributed_row_number
from gapscope.operators.skew import (
    HOT_KEY_MIN_ROWS,
    find_hot_keys,
    split_skewed_join,
    join_many_to_one,
)

# Maps each flag column to the maximum days since the prescription started (inclusive).
RECENCY_FLAGS = {"within_12_months": 365, "within_6_months": 180, "within_90_days": 90}
# Maps each count column to its encounter class.
VISIT_CLASS_COUNTS = {
    "outpatient_count": "outpatient",
    "inpatient_count": "inpatient",
    "ed_count": "emergency",
}


def filter_registered_patients(
    facts: DataFrame, patients: DataFrame, heavy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Filter records to registered patients using a skew-aware semi join."""
    hot_keys = find_hot_keys(facts, "patient_id", heavy_rows)
    matched = join_many_to_one(
        facts, patients.select("patient_id"), "patient_id", "left_semi", hot_keys
    )
    return matched.select(*facts.columns)


def get_latest_patient_conditions(
    conditions: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Return each registered patient's latest record per diagnosis code, active or not.

    ``total_conditions_count`` counts all of the patient's records, not the distinct codes. Counts
    are pre-aggregated, so the window that sums them processes only one row per code.
    """
    record_struct = F.struct(
        (-recency_key("condition_start_date", F.col("is_active"))).alias(
            "latest_first"
        ),
        *nulls_last_sort_fields(
            "condition_end_date",
            "encounter_id",
            "icd10_code_raw",
            "condition_description",
        ),
        "condition_start_date",
        "is_active",
    )
    latest_per_code = conditions.groupBy("patient_id", "icd10_code").agg(
        F.min(record_struct).alias("latest"), F.count("*").alias("records")
    )
    return latest_per_code.join(patients, "patient_id", "left_semi").select(
        "patient_id",
        "latest.encounter_id",
        "icd10_code",
        "latest.icd10_code_raw",
        "latest.condition_description",
        "latest.condition_start_date",
        "latest.condition_end_date",
        "latest.is_active",
        days_since("latest.condition_start_date", as_of).alias("days_since_diagnosis"),
        F.sum("records")
        .over(Window.partitionBy("patient_id"))
        .alias("total_conditions_count"),
    )


def medication_recency(
    medications: DataFrame, patients: DataFrame, heavy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return registered patients' prescriptions with recency flags and a newest-first rank per drug.

    For non-skewed keys, the join and the window share one shuffle. Patients with more than about
    ``heavy_rows`` prescriptions, such as a placeholder patient id, are ranked across many tasks.
    """
    partition_cols = ["patient_id", "rxnorm_code"]
    sort_order = [
        F.desc_nulls_first("med_start_date"),
        F.desc("is_active"),
        *map(F.asc_nulls_last, ("med_end_date", "encounter_id", "medication_name")),
    ]
    hot_keys = find_hot_keys(medications, "patient_id", heavy_rows)
    non_skewed, skewed = split_skewed_join(
        medications, patients.select("patient_id"), "patient_id", "left_semi", hot_keys
    )
    ranked = non_skewed.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_order)),
    )
    if hot_keys:
        ranked = ranked.unionByName(
            add_distributed_row_number(skewed, partition_cols, sort_order, "rank")
        )
    return ranked.select(
        "patient_id",
        "encounter_id",
        "rxnorm_code",
        "medication_name",
        "med_start_date",
        "med_end_date",
        "is_active",
        "days_since_start",
        *[
            is_true(F.col("days_since_start") <= max_days).alias(flag)
            for flag, max_days in RECENCY_FLAGS.items()
        ],
        F.col("rank").cast("int").alias("med_recency_rank"),
    )


def aggregate_visits(encounters: DataFrame, as_of: date) -> DataFrame:
    """Aggregate visit counts, dates and all-time cost per patient id, registered or not.

    Supports both batch and streaming DataFrames.
    """
    last_visit_date = F.max("encounter_date")
    past_year_count = F.count_if(F.col("encounter_date") >= year_before(as_of))
    return encounters.groupBy("patient_id").agg(
        *alias_columns(
            total_encounters=F.count("*"),
            first_encounter_date=F.min("encounter_date"),
            last_encounter_date=last_visit_date,
            days_since_last_encounter=days_since(last_visit_date, as_of),
            **{
                name: F.count_if(F.col("encounter_class") == visit_class)
                for name, visit_class in VISIT_CLASS_COUNTS.items()
            },
            encounters_last_12m=past_year_count,
            has_qualifying_encounter=past_year_count >= 1,
            total_cost=F.sum("total_claim_cost"),
        )
    )


def summarize_encounters(
    encounters: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Summarize the visit history of each registered patient with at least one visit."""
    return aggregate_visits(encounters, as_of).join(patients, "patient_id", "left_semi")


def filter_recent_visits(
    encounters: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Return visits that have a patient id and are within the lookback period or future-dated."""
    is_recent = F.col("encounter_date") >= lookback_start(as_of, lookback_days)
    return encounters.filter(F.isnotnull("patient_id") & is_recent)


def get_recently_seen_patients(
    encounters: DataFrame, as_of: date, lookback_days: int = 365
) -> DataFrame:
    """Return the distinct ids of patients with a visit at most ``lookback_days`` old."""
    return (
        filter_recent_visits(encounters, as_of, lookback_days)
        .select("patient_id")
        .distinct()
    )
