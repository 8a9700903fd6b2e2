"""Audit log parsing and reporting."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import utc_day
from gapscope.functions.frames import (
    all_of,
    explode_rows,
    alias_columns,
    coalesce_zero,
    tag_matches,
)
from gapscope.functions.json_values import json_field, with_json_object
from gapscope.functions.parsing import try_parse_timestamp
from gapscope.functions.rates import pct
from gapscope.functions.text import coalesce_empty
from gapscope.operators.evidence import MEASURE_KEY
from gapscope.schemas import ABSTRACTION_RESULT_SCHEMA, AUDIT_ENTRY_SCHEMA

# Scores below the low threshold need human review; at or above the high one, the note was explicit.
LOW_CONFIDENCE_THRESHOLD = 0.6
HIGH_CONFIDENCE_THRESHOLD = 0.9

_RESULT_FIELD = "abstraction_result"


def parse_audit_log(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a flat, typed entry, skipping any that is not a single JSON object.

    A field that is missing or has the wrong JSON type becomes null without affecting other fields.
    ``abstracted_ts`` is ``abstracted_at`` parsed as a timestamp.
    """
    entry = F.col("_entry")
    envelope_fields = [
        field for field in AUDIT_ENTRY_SCHEMA if field.name != _RESULT_FIELD
    ]
    fields = {
        f.name: json_field(entry, f.name, f.dataType) for f in envelope_fields
    } | {
        f.name: json_field(entry, f"{_RESULT_FIELD}.{f.name}", f.dataType)
        for f in ABSTRACTION_RESULT_SCHEMA
    }
    parsed = with_json_object(lines, "_entry", F.col("line")).filter(entry.isNotNull())
    entries = parsed.select("line_no", *alias_columns(**fields))
    insert_index = entries.columns.index("abstracted_at") + 1
    abstracted_ts = try_parse_timestamp(F.col("abstracted_at")).alias("abstracted_ts")
    return entries.select(
        *entries.columns[:insert_index], abstracted_ts, *entries.columns[insert_index:]
    )


def is_low_confidence() -> Column:
    """Return whether an entry's score is low: true for failures (scored 0), null if missing."""
    return F.col("confidence_score") < LOW_CONFIDENCE_THRESHOLD


def flatten_audit(entries: DataFrame) -> DataFrame:
    """Select the dashboard's 14 audit export columns, replacing null text with empty strings."""

    def text_columns(*names: str) -> list[Column]:
        return [coalesce_empty(name).alias(name) for name in names]

    return entries.select(
        *text_columns("audit_id", "patient_id", "condition", "measure_name"),
        *text_columns("model_used", "abstracted_at"),
        coalesce_zero("note_length_chars").alias("note_length_chars"),
        F.col("has_qualifying_diagnosis").alias("has_qualifying_dx"),
        "has_care_gap",
        *text_columns("gap_reason"),
        "confidence_score",
        *text_columns("evidence_quote"),
        F.concat_ws(", ", "active_medications_mentioned").alias("active_medications"),
        *text_columns("abstractor_notes"),
    )


def compute_audit_stats(entries: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Null scores average as 0 but are not flagged as low."""
    total_count = F.count("*")
    gap_count = F.count_if("has_care_gap")
    # Round away floating-point summation error first so that exact halves round up.
    mean_score = F.round(F.round(F.avg(coalesce_zero("confidence_score")), 11), 3)
    return entries.agg(
        *alias_columns(
            total_abstractions=total_count,
            gaps_identified=gap_count,
            gap_rate_pct=pct(gap_count, total_count),
            avg_confidence_score=mean_score,
            low_confidence_flags=F.count_if(is_low_confidence()),
            last_abstracted_at=coalesce_empty(F.max_by("abstracted_at", "line_no")),
        )
    )


@dataclass(frozen=True)
class AuditFilter:
    """Filter criteria for the review table. ``None`` disables a filter."""

    condition: str | None = None
    days: tuple[date, date] | None = None
    min_confidence: float | None = None
    has_gap: bool | None = None

    def predicate(self) -> Column:
        """Build the combined filter predicate. ``days`` is an inclusive range of UTC dates."""
        equality_filters = {"condition": self.condition, "has_care_gap": self.has_gap}
        predicates = [
            F.col(name) == value
            for name, value in equality_filters.items()
            if value is not None
        ]
        if self.days:
            predicates.append(utc_day("abstracted_ts").between(*self.days))
        if self.min_confidence is not None:
            predicates.append(F.col("confidence_score") >= self.min_confidence)
        return all_of(predicates)


def filter_audit(
    entries: DataFrame, selections: Mapping[str, AuditFilter]
) -> DataFrame:
    """Return the review table rows matching each filter, tagged with its name in ``selection``."""
    predicates = {
        name: audit_filter.predicate() for name, audit_filter in selections.items()
    }
    return tag_matches(entries, predicates, "selection").select(
        "selection",
        "patient_id",
        "condition",
        "has_care_gap",
        "confidence_score",
        "evidence_quote",
        "abstracted_at",
    )


def _confidence_bands(low_threshold: float, high_threshold: float) -> dict[str, Column]:
    score = F.col("confidence_score")
    return {
        "ambiguous": score < low_threshold,
        "reasonable": (score >= low_threshold) & (score < high_threshold),
        "clear": score >= high_threshold,
        "missing": score.isNull(),
    }


def compute_confidence_histogram(
    entries: DataFrame,
    low_threshold: float = LOW_CONFIDENCE_THRESHOLD,
    high_threshold: float = HIGH_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Count entries per confidence band. All four bands are returned, even if empty."""
    bands = _confidence_bands(low_threshold, high_threshold)
    counts = entries.agg(
        F.count("*").alias("total"),
        *[F.count_if(predicate).alias(band) for band, predicate in bands.items()],
    )
    return counts.select(
        explode_rows(
            alias_columns(
                band=band, abstractions=F.col(band), share_pct=pct(band, "total")
            )
            for band in bands
        )
    )


def _join_latest_entries_to_registry(
    entries: DataFrame, registry: DataFrame, *columns: str
) -> DataFrame:
    """Left-join ``columns`` of the latest entry per patient and measure to the registry verdict."""
    latest = F.max_by(F.struct(*columns), F.struct("abstracted_ts", "line_no")).alias(
        "latest"
    )
    rule_verdicts = registry.select(
        F.col("quality_measure").alias("measure_name"),
        "patient_id",
        F.col("has_gap").alias("rule_has_gap"),
    )
    return (
        entries.dropna(subset=MEASURE_KEY)
        .groupBy(MEASURE_KEY)
        .agg(latest)
        .select(*MEASURE_KEY, "latest.*")
        .join(rule_verdicts, MEASURE_KEY, "left")
    )


def compute_abstraction_agreement(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute per-measure agreement of patients' latest note-based verdicts with the registry."""
    note_has_gap = F.col("has_care_gap")
    rule_has_gap = F.col("rule_has_gap")
    joined = _join_latest_entries_to_registry(entries, registry, "has_care_gap")
    return joined.groupBy("measure_name").agg(
        *alias_columns(
            patients=F.count("*"),
            unmatched=F.count_if(rule_has_gap.isNull()),
            no_verdict=F.count_if(rule_has_gap.isNotNull() & note_has_gap.isNull()),
            both_gap=F.count_if(note_has_gap & rule_has_gap),
            both_clear=F.count_if(~note_has_gap & ~rule_has_gap),
            note_only_gap=F.count_if(note_has_gap & ~rule_has_gap),
            rule_only_gap=F.count_if(~note_has_gap & rule_has_gap),
            agreement_pct=pct(
                F.count_if(note_has_gap == rule_has_gap),
                F.count(note_has_gap == rule_has_gap),
            ),
        )
    )


def compute_confidence_calibration(
    entries: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute agreement with the registry per confidence band to assess score calibration."""
    verdicts_match = F.col("has_care_gap") == F.col("rule_has_gap")
    joined = _join_latest_entries_to_registry(
        entries, registry, "has_care_gap", "confidence_score"
    )
    bands = _confidence_bands(LOW_CONFIDENCE_THRESHOLD, HIGH_CONFIDENCE_THRESHOLD)
    total_count = F.count("*")
    match_count = F.count_if(verdicts_match)
    return (
        tag_matches(joined.filter(verdicts_match.isNotNull()), bands, "band")
        .groupBy("band")
        .agg(
            *alias_columns(
                compared=total_count,
                agreeing=match_count,
                agreement_pct=pct(match_count, total_count),
            )
        )
    )


def build_human_review_queue(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Return patients whose latest abstraction needs human review.

    An abstraction is queued if it has no verdict, has low confidence, or contradicts the registry.
    """
    reason = (
        F.when(F.isnull("has_care_gap"), "no_verdict")
        .when(is_low_confidence(), "low_confidence")
        .when(F.col("has_care_gap") != F.col("rule_has_gap"), "disagrees")
    )
    entry_columns = (
        "line_no",
        "audit_id",
        "has_care_gap",
        "confidence_score",
        "evidence_quote",
    )
    queue = _join_latest_entries_to_registry(entries, registry, *entry_columns).select(
        *MEASURE_KEY,
        reason.alias("review_reason"),
        "line_no",
        "audit_id",
        "has_care_gap",
        "rule_has_gap",
        "confidence_score",
        "evidence_quote",
    )
    return queue.filter(F.isnotnull("review_reason"))
