"""Queries that run the streaming jobs until the entire extract has been processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscope.operators.measure_rules import get_diagnosed_patients
from gapscope.queries.inputs import EXTRACT_DATE, load_staged_records
from gapscope.sources.extract import read_measures, stream_table
from gapscope.sources.scratch import new_scratch_path
from gapscope.streaming.notes import monitor_audit_log, track_abstractions
from gapscope.streaming.records import (
    raise_lab_alerts,
    track_therapy_gaps,
    track_visits,
)


def stream_audit_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily gaps, failures and low-confidence results per model from the audit stream."""
    lines = stream_table(spark, folder, "audit_lines")
    return monitor_audit_log(lines, new_scratch_path(spark, "audit-monitor")).drain()


def stream_lab_alerts(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Emit one alert per diagnosed patient, lab target and day from the observation stream."""
    measures = read_measures(spark, folder)
    return raise_lab_alerts(
        stream_table(spark, folder, "observations"),
        get_diagnosed_patients(
            load_staged_records(spark, folder, as_of).conditions, measures
        ),
        measures,
        new_scratch_path(spark, "lab-alerts"),
    ).drain()


def stream_gap_closure(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the therapy-gap registry for all measures from the condition and medication streams."""
    return track_therapy_gaps(
        stream_table(spark, folder, "conditions"),
        stream_table(spark, folder, "medications"),
        read_measures(spark, folder),
        as_of,
        new_scratch_path(spark, "therapy-gaps"),
    ).drain()


def stream_encounter_summary(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Track visit count, last visit and cost per registered patient from the encounter stream."""
    return track_visits(
        stream_table(spark, folder, "encounters"),
        load_staged_records(spark, folder, as_of).patients,
        as_of,
        new_scratch_path(spark, "visits"),
    ).drain()


def stream_abstraction_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track completed, failed and pending abstractions from the note and reply streams."""
    return track_abstractions(
        stream_table(spark, folder, "clinical_notes"),
        stream_table(spark, folder, "model_replies"),
        new_scratch_path(spark, "abstraction-status"),
    ).drain()
