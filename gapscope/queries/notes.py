"""Queries for note abstraction and the audit log."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapscope.measures import HEART_FAILURE
from gapscope.notes import abstraction, audit, keywords, verification
from gapscope.notes.audit import AuditFilter
from gapscope.notes.extractors import make_replay_extractor
from gapscope.plans import audit_export
from gapscope.plans.note_batch import abstract_notes
from gapscope.queries.inputs import (
    EXTRACT_DATE,
    load_heart_failure_measure,
    load_audit_entries,
    measure_verdicts,
    load_parsed_replies,
    load_staged_records,
)
from gapscope.sources.extract import read_table
from gapscope.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

SAVED_FILTERS = {
    "confident_gaps": AuditFilter(
        condition="heart_failure",
        days=(date(2024, 1, 1), date(2024, 6, 30)),
        min_confidence=0.6,
        has_gap=True,
    ),
    "cleared_in_autumn": AuditFilter(
        days=(date(2023, 9, 1), date(2023, 11, 30)), has_gap=False
    ),
}


def _read_clinical_notes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clinical_notes")


def _read_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_replies")


def abstraction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the heart-failure abstraction request sent to the extractor for each note."""
    notes = _read_clinical_notes(spark, folder)
    return abstraction.build_abstraction_requests(
        notes, HEART_FAILURE.condition, HEART_FAILURE.name
    )


def parse_abstractions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each recorded reply into a typed result, or an error row on failure."""
    return load_parsed_replies(spark, folder).drop("model_used", "replied_at")


def abstract_notes_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the recorded replies, log one audit entry per note and return the entries."""
    extractor = make_replay_extractor(_read_model_replies(spark, folder))
    log_path = new_scratch_path(spark, "audit-log")
    batch = abstract_notes(
        _read_clinical_notes(spark, folder),
        extractor,
        log_path,
        "notes",
        notes_per_piece=None,
    )
    return batch.entries.select(
        "note_id",
        "audit_id",
        "patient_id",
        "condition",
        "measure_name",
        "model_used",
        "note_length_chars",
        "has_qualifying_diagnosis",
        "has_care_gap",
        "gap_reason",
        "confidence_score",
        "evidence_quote",
        "error",
    )


def retry_failed_abstractions(
    spark: SparkSession, folder: str, attempts: int = 3
) -> DataFrame:
    """Abstract each note, retrying failures up to ``attempts`` total, and return all logged calls.

    The nth call for a note replays that note's nth recorded reply.
    """
    notes = _read_clinical_notes(spark, folder)
    log_path = new_scratch_path(spark, "audit-log")
    for attempt in range(1, attempts + 1):
        extractor = make_replay_extractor(
            _read_model_replies(spark, folder), nth=attempt
        )
        batch = abstract_notes(
            notes, extractor, log_path, "notes", attempt=attempt, notes_per_piece=None
        )
        logger.info(
            "After attempt %d, %d notes still fail", attempt, batch.failing_notes()
        )
    last_attempt = F.max("attempt").over(Window.partitionBy("note_id"))
    return batch.entries.select(
        *("note_id", "attempt", "audit_id", "patient_id", "model_used"),
        F.col("abstracted_ts").alias("called_at"),
        *("status", "has_care_gap", "confidence_score", "error"),
        (F.col("attempt") == last_attempt).alias("is_latest"),
    )


def keyword_abstraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each note's heart-failure diagnosis, drugs and gap verdict using keyword rules."""
    return keywords.abstract_by_keywords(
        _read_clinical_notes(spark, folder), load_heart_failure_measure(spark, folder)
    )


def verify_evidence_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each reply's evidence quote appears in its source note."""
    return verification.verify_evidence_quotes(
        _read_model_replies(spark, folder), _read_clinical_notes(spark, folder)
    )


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failed calls, low-confidence replies and hallucinated quotes per model."""
    return verification.build_model_scorecard(
        _read_model_replies(spark, folder), _read_clinical_notes(spark, folder)
    )


def note_drug_reconciliation(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Reconcile heart-failure drugs documented as active in notes against coded prescriptions."""
    return verification.reconcile_note_medications(
        load_parsed_replies(spark, folder),
        _read_clinical_notes(spark, folder),
        load_staged_records(spark, folder, as_of),
        load_heart_failure_measure(spark, folder),
    )


def uncoded_diagnoses(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find patients with heart failure confirmed in notes but missing from coded diagnoses."""
    return verification.find_uncoded_diagnoses(
        load_parsed_replies(spark, folder),
        _read_clinical_notes(spark, folder),
        load_staged_records(spark, folder, as_of).conditions,
        load_heart_failure_measure(spark, folder),
    )


def read_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the audit log as typed entries, skipping blank and malformed lines."""
    return load_audit_entries(spark, folder)


def export_audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Export the audit log as a flat CSV and return the exported rows."""
    output_path = new_scratch_path(spark, "audit-export")
    return audit_export.export_audit_summary(
        load_audit_entries(spark, folder), output_path
    )


def audit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize logged abstractions, gaps found, mean confidence and low-confidence flags."""
    return audit.compute_audit_stats(load_audit_entries(spark, folder))


def filter_audit(
    spark: SparkSession, folder: str, filters: Mapping[str, AuditFilter] = SAVED_FILTERS
) -> DataFrame:
    """Return the rows of the audit page's review table that match each named filter."""
    return audit.filter_audit(load_audit_entries(spark, folder), filters)


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count logged abstractions per confidence band."""
    return audit.compute_confidence_histogram(load_audit_entries(spark, folder))


def abstraction_agreement(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the agreement rate between note and coded-record verdicts per measure."""
    verdicts = measure_verdicts(spark, folder, as_of)
    return audit.compute_abstraction_agreement(
        load_audit_entries(spark, folder), verdicts
    )


def confidence_calibration(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Measure how agreement with coded records varies with abstraction confidence."""
    verdicts = measure_verdicts(spark, folder, as_of)
    return audit.compute_confidence_calibration(
        load_audit_entries(spark, folder), verdicts
    )


def human_review_queue(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List patients whose latest abstraction needs manual review, with the reasons."""
    verdicts = measure_verdicts(spark, folder, as_of)
    return audit.build_human_review_queue(load_audit_entries(spark, folder), verdicts)
