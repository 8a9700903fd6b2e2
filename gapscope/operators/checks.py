"""Data quality checks. Each ``check_`` function returns violating rows; an empty result passes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.frames import (
    any_of,
    quoted_columns,
    alias_columns,
    coalesce_zero,
    union_by_name,
    tag_matches,
)
from gapscope.measures import Measure
from gapscope.operators.evidence import MEASURE_KEY, join_settings
from gapscope.operators.staging import has_readable_dates, has_required_values
from gapscope.records import CLINICAL_TABLES, RAW_LAYOUTS, Records

# Raw columns that should never be null.
NOT_NULL_COLUMNS = {
    "patients": ("id", "birthdate", "gender"),
    "conditions": ("patient", "code"),
    "medications": ("patient", "code"),
    "encounters": ("id", "patient"),
    "observations": ("patient", "code"),
}
# Raw tables whose id column should be unique.
UNIQUE_ID_TABLES = ("patients", "encounters")
# Regex for an ICD-10 code without its dot, and the length of its category prefix.
ICD10_FORMAT = r"\A[A-Z][0-9]{2}[0-9A-Z]{0,4}\z"
ICD10_CATEGORY_LENGTH = 3


def check_not_null(raw: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per null in ``columns``, with raw values for tracing the source row."""
    layout = RAW_LAYOUTS[table]
    null_checks = {name: F.isnull(name) for name in columns}

    def column_or_null(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None).cast("string")

    return tag_matches(
        raw.filter(any_of(null_checks.values())), null_checks, "column_name"
    ).select(
        alias_columns(
            table_name=table,
            column_name=F.col("column_name"),
            patient_id=column_or_null(layout.patient),
            encounter_id=column_or_null(layout.encounter),
            record_date=column_or_null(layout.dates[0]),
            code=column_or_null(layout.code),
        )
    )


def check_unique(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null values of ``key`` with their occurrence counts."""
    counts = (
        rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("occurrence_count"))
    )
    return counts.filter(F.col("occurrence_count") > 1)


def check_unique_versions(rows: DataFrame, key: str) -> DataFrame:
    """Like ``check_unique``, but also count the distinct rows per key (1 for exact duplicates).

    Rows sharing a key are compared by a 128-bit fingerprint to avoid shuffling their contents.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for column in quoted_columns(rows) for expr in (column.isNull(), column)
    ]
    fingerprint = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (0, 1)]
    versions = (
        rows.dropna(subset=key)
        .groupBy(key, *fingerprint)
        .agg(F.count("*").alias("_copies"))
    )
    counts = versions.groupBy(key).agg(
        F.sum("_copies").alias("occurrence_count"),
        F.count("*").alias("distinct_versions"),
    )
    return counts.filter(F.col("occurrence_count") > 1)


def check_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Return duplicate staged patient IDs, which would cause join fan-out."""
    return check_unique(patients, "patient_id")


def check_icd10_format(conditions: DataFrame) -> DataFrame:
    """Return staged diagnoses with malformed codes, which would silently match no measure."""
    malformed = conditions.filter(~F.col("icd10_code").rlike(ICD10_FORMAT))
    return malformed.select("patient_id", "icd10_code", "condition_description")


def check_gap_flags(registry: DataFrame) -> DataFrame:
    """Return all-classes registry rows whose gap flag contradicts the missing-class flags.

    Rows where the comparison is null pass the check.
    """
    is_missing_drug_class = F.col("missing_beta_blocker") | F.col("missing_ace_arb")
    return registry.filter(F.col("has_care_gap") != is_missing_drug_class).select(
        "patient_id",
        "has_care_gap",
        "missing_beta_blocker",
        "missing_ace_arb",
        "gap_reason",
    )


def reconcile_staging_counts(raw: Records) -> DataFrame:
    """Count each table's raw rows as dropped, rejected, superseded or staged, plus staged orphans.

    All tables are aggregated by patient ID in one shuffle, which also shows which IDs exist in the
    staged patients table.
    """

    def select_status_flags(table: str) -> DataFrame:
        is_complete = has_required_values(table)
        flags = {
            f"{table}_raw": True,
            f"{table}_complete": is_complete,
            f"{table}_accepted": is_complete & has_readable_dates(table),
        }
        patient_id = F.col(RAW_LAYOUTS[table].patient).alias("patient_id")
        return raw[table].select(patient_id, *alias_columns(**flags))

    status_flags = union_by_name(map(select_status_flags, CLINICAL_TABLES))
    counts_per_patient = status_flags.groupBy("patient_id").agg(
        *[F.count_if(flag).alias(flag) for flag in status_flags.columns[1:]]
    )
    is_registered = F.col("patients_accepted") > 0

    def summarize_table(table: str) -> Column:
        raw_count, complete_count, accepted_count = (
            coalesce_zero(F.sum(f"{table}_{status}"))
            for status in ("raw", "complete", "accepted")
        )
        staged_count = (
            F.count_if(is_registered) if table == "patients" else accepted_count
        )
        orphan_count = F.when(~is_registered, F.col(f"{table}_accepted"))
        metrics = alias_columns(
            table_name=table,
            raw_rows=raw_count,
            dropped_rows=raw_count - complete_count,
            rejected_rows=complete_count - accepted_count,
            superseded_rows=accepted_count - staged_count,
            staged_rows=staged_count,
            orphan_rows=coalesce_zero(F.sum(orphan_count)),
            orphan_patients=F.count_if(orphan_count > 0),
        )
        return F.struct(*metrics)

    summaries = counts_per_patient.agg(
        F.array(*map(summarize_table, CLINICAL_TABLES)).alias("accounts")
    )
    return summaries.select(F.inline("accounts"))


def find_unlisted_related_codes(
    conditions: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Find active, unlisted codes that share an ICD-10 category with a measure's listed codes.

    ``missed_patients`` counts patients who have the code but no active listed code.
    """
    listed_by_category: dict[tuple[str, str], list[str]] = {}
    for measure in measures:
        for code in measure.diagnosis_codes:
            category = code[:ICD10_CATEGORY_LENGTH]
            listed_by_category.setdefault((category, measure.name), []).append(code)
    active_conditions = conditions.filter("is_active").withColumn(
        "category", F.substring("icd10_code", 1, ICD10_CATEGORY_LENGTH)
    )
    related_conditions = join_settings(
        active_conditions,
        "category",
        [(*key, codes) for key, codes in listed_by_category.items()],
        "measure_name string, listed array<string>",
    )
    patient_codes = related_conditions.select(
        *MEASURE_KEY,
        "icd10_code",
        F.array_contains("listed", F.col("icd10_code")).alias("listed"),
    ).distinct()
    has_listed_code = F.bool_or("listed").over(Window.partitionBy(*MEASURE_KEY))
    return (
        patient_codes.withColumn("is_missed", ~has_listed_code)
        .filter(~F.col("listed"))
        .groupBy("measure_name", "icd10_code")
        .agg(
            F.count("*").alias("patients"),
            F.count_if("is_missed").alias("missed_patients"),
        )
    )
