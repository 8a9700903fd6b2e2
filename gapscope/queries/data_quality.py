"""Data quality checks and profiling queries for the extract's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.functions.frames import union_by_name
from gapscope.operators import checks, false_gaps, linkage, profiling
from gapscope.operators.measure_rules import (
    get_diagnosed_patients,
    get_treated_patients,
)
from gapscope.operators.outreach import aggregate_open_gaps
from gapscope.plans import data_tests
from gapscope.queries.inputs import EXTRACT_DATE, measure_verdicts, load_staged_records
from gapscope.sources.extract import read_measures, read_records, read_table


def run_data_tests(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Run the 16 data tests and report the failures for each."""
    return data_tests.run_data_tests(read_records(spark, folder), as_of).report


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find all missing values in required raw columns."""
    return union_by_name(
        checks.check_not_null(read_table(spark, folder, table), table, columns)
        for table, columns in checks.NOT_NULL_COLUMNS.items()
    )


def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate raw patient and encounter IDs and count their conflicting versions."""
    return union_by_name(
        checks.check_unique_versions(read_table(spark, folder, table), "id").select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in checks.UNIQUE_ID_TABLES
    )


def check_icd10_format(spark: SparkSession, folder: str) -> DataFrame:
    """Find diagnoses with a malformed ICD-10 code."""
    return checks.check_icd10_format(load_staged_records(spark, folder).conditions)


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw row counts against staging outcomes for each table."""
    return checks.reconcile_staging_counts(read_records(spark, folder))


def unlisted_related_codes(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find related codes that a measure's list omits, and the patients missed as a result."""
    conditions = load_staged_records(spark, folder, as_of).conditions
    return checks.find_unlisted_related_codes(conditions, read_measures(spark, folder))


def link_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each patient ID to a person by transitively linking shared identifiers."""
    return linkage.link_duplicate_patients(read_table(spark, folder, "patients"))


def split_chart_gaps(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find untreated patients whose drug is recorded under another ID for the same person."""
    staged = load_staged_records(spark, folder, as_of)
    measures = read_measures(spark, folder)
    return false_gaps.find_split_chart_gaps(
        get_diagnosed_patients(staged.conditions, measures),
        get_treated_patients(staged.medications, measures),
        link_duplicate_patients(spark, folder),
    )


def deceased_with_open_gaps(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find deceased patients who are still on an outreach list."""
    gaps = aggregate_open_gaps(measure_verdicts(spark, folder, as_of))
    return false_gaps.find_deceased_with_open_gaps(
        gaps, read_table(spark, folder, "patients"), as_of
    )


def approx_code_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Count records and estimate patients per diagnosis, drug and lab code, by year and overall."""
    return profiling.approx_code_prevalence(load_staged_records(spark, folder))


def approx_lab_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of lab values per code and unit."""
    return profiling.approx_lab_percentiles(
        load_staged_records(spark, folder).observations
    )
