"""Input loaders shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscope.measures import HEART_FAILURE, Measure
from gapscope.notes.abstraction import parse_abstractions
from gapscope.notes.audit import parse_audit_log
from gapscope.operators.lenient import stage_leniently
from gapscope.operators.measure_registry import build_gap_registry, evaluate_gaps
from gapscope.operators.staging import stage_records
from gapscope.records import Records
from gapscope.sources.extract import (
    read_audit_lines,
    read_measures,
    read_records,
    read_table,
)

EXTRACT_DATE = date(2024, 6, 30)


def load_staged_records(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> Records:
    """Load the extract's clinical tables and apply standard staging."""
    return stage_records(read_records(spark, folder), as_of)


def load_lenient_records(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> Records:
    """Load the extract's clinical tables and apply lenient staging."""
    return stage_leniently(read_records(spark, folder), as_of)


def load_heart_failure_measure(spark: SparkSession, folder: str) -> Measure:
    """Load the heart-failure measure, falling back to an empty one that matches no patients."""
    matching_measures = (
        m for m in read_measures(spark, folder) if m.name == HEART_FAILURE.name
    )
    return next(
        matching_measures,
        Measure(HEART_FAILURE.name, HEART_FAILURE.condition, icd10_codes=()),
    )


def measure_verdicts(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Return gap verdicts for all of the extract's measures."""
    return evaluate_gaps(
        load_staged_records(spark, folder, as_of), read_measures(spark, folder), as_of
    )


def load_measure_registry(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Return gap verdicts with patient demographics for all of the extract's measures."""
    return build_gap_registry(
        load_staged_records(spark, folder, as_of), read_measures(spark, folder), as_of
    )


def load_parsed_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Load and parse the extract's recorded model replies."""
    return parse_abstractions(read_table(spark, folder, "model_replies"))


def load_audit_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load and parse the extract's audit log."""
    return parse_audit_log(read_audit_lines(spark, folder))
