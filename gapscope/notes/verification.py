"""Validation of extractor output against the source notes and coded records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import any_of, is_true, alias_columns
from gapscope.functions.rates import pct
from gapscope.functions.text import normalize_text, coalesce_empty
from gapscope.measures import DrugClass, Measure
from gapscope.notes.abstraction import (
    API_ERROR,
    OK,
    PARSE_ERROR,
    get_latest_replies,
    parse_abstractions,
)
from gapscope.notes.audit import LOW_CONFIDENCE_THRESHOLD, is_low_confidence
from gapscope.operators.checks import ICD10_CATEGORY_LENGTH
from gapscope.operators.evidence import merge_evidence
from gapscope.operators.measure_rules import build_diagnosis_evidence
from gapscope.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, join_many_to_one
from gapscope.records import Records

# Notes are large, so use a lower limit than usual on the number of hot keys to broadcast.
_MAX_HOT_NOTES = 200


def _with_quote_verdicts(
    replies: DataFrame, notes: DataFrame, hot_key_min_rows: int
) -> DataFrame:
    """Parse raw replies and add the evidence quote's match ``verdict`` and ``quote_position``."""
    hot_note_ids = find_hot_keys(replies, "note_id", hot_key_min_rows, _MAX_HOT_NOTES)
    note_texts = notes.select("note_id", "clinical_note")
    joined = join_many_to_one(
        parse_abstractions(replies), note_texts, "note_id", "left", hot_note_ids
    )
    note = coalesce_empty("clinical_note")
    quote = coalesce_empty("evidence_quote")
    has_quote = F.col("loose_quote") != ""
    is_exact_match = F.col("position") > 0
    verdict = (
        F.when(~has_quote, "no_quote")
        .when(is_exact_match, "verbatim")
        .when(normalize_text(note).contains(F.col("loose_quote")), "loose")
        .otherwise("not_found")
    )
    return joined.withColumns(
        {"loose_quote": normalize_text(quote), "position": F.instr(note, quote)}
    ).withColumns(
        {
            "verdict": verdict,
            "quote_position": F.when(has_quote & is_exact_match, F.col("position")),
        }
    )


def verify_evidence_quotes(
    replies: DataFrame, notes: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Check whether each successful reply's evidence quote appears in its note.

    The verdict is "verbatim", "loose" (matches after normalizing case and whitespace), "not_found"
    or "no_quote". ``quote_position`` is a 1-based code point index.
    """
    successful_replies = _with_quote_verdicts(replies, notes, hot_key_min_rows).filter(
        F.col("status") == OK
    )
    return successful_replies.select("reply_id", "note_id", "verdict", "quote_position")


def build_model_scorecard(replies: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute error counts, low-confidence rate and quote accuracy per model."""
    status = F.col("status")
    verdict = F.col("verdict")
    success_count = F.count_if(status == OK)
    checked_replies = _with_quote_verdicts(replies, notes, HOT_KEY_MIN_ROWS)
    return checked_replies.groupBy("model_used").agg(
        *alias_columns(
            calls=F.count("*"),
            api_errors=F.count_if(status == API_ERROR),
            parse_errors=F.count_if(status == PARSE_ERROR),
            answers=success_count,
            low_confidence_pct=pct(
                F.count_if((status == OK) & is_low_confidence()), success_count
            ),
            verbatim_quote_pct=pct(F.count_if(verdict == "verbatim"), success_count),
            invented_quote_pct=pct(F.count_if(verdict == "not_found"), success_count),
        )
    )


def reconcile_note_medications(
    results: DataFrame, notes: DataFrame, staged: Records, measure: Measure
) -> DataFrame:
    """Compare each diagnosed patient's latest abstracted note with prescriptions, per drug class.

    A "note_only" finding suggests that an apparent gap may just be a missing prescription record.
    """
    latest_per_note = get_latest_replies(
        results.filter(F.col("status") == OK), "active_medications_mentioned"
    )
    latest_per_patient = (
        latest_per_note.join(notes.select("note_id", "patient_id"), "note_id")
        .groupBy("patient_id")
        .agg(
            F.max("note_id").alias("note_id"),
            F.max_by("active_medications_mentioned", "note_id").alias("mentioned"),
        )
    )
    classes_by_flag = {
        f"class_{index}": drug_class
        for index, drug_class in enumerate(measure.drug_classes)
    }
    code = F.col("rxnorm_code")
    prescriptions = staged.medications.filter(
        code.isin(measure.drug_codes)
        & (F.col("days_since_start") <= measure.lookback_days)
    ).select(
        "patient_id",
        *[
            code.isin(list(drug_class.rxnorm_codes)).alias(flag)
            for flag, drug_class in classes_by_flag.items()
        ],
    )
    diagnoses = build_diagnosis_evidence(staged.conditions, [measure]).drop(
        "measure_name"
    )
    diagnosed_patients = merge_evidence(
        ["patient_id"], diagnoses, prescriptions
    ).filter("is_diagnosed")

    def build_comparison(flag: str, drug_class: DrugClass) -> Column:
        def matches_drug_class(mention: Column) -> Column:
            return any_of(
                F.lower(mention).contains(name.lower())
                for name in drug_class.generic_names
            )

        in_note = is_true(F.exists("mentioned", matches_drug_class))
        return F.struct(F.lit(drug_class.name), in_note, is_true(flag))

    comparisons = F.array(
        *[
            build_comparison(flag, drug_class)
            for flag, drug_class in classes_by_flag.items()
        ]
    ).cast("array<struct<class_name: string, in_note: boolean, in_records: boolean>>")
    in_note = F.col("in_note")
    in_records = F.col("in_records")
    finding = (
        F.when(in_note & in_records, "both")
        .when(in_note, "note_only")
        .when(in_records, "records_only")
        .otherwise("neither")
    )
    return (
        diagnosed_patients.join(latest_per_patient, "patient_id")
        .select("patient_id", "note_id", F.inline(comparisons))
        .select("patient_id", "class_name", "note_id", "in_note", "in_records")
        .withColumn("finding", finding)
    )


def find_uncoded_diagnoses(
    results: DataFrame, notes: DataFrame, conditions: DataFrame, measure: Measure
) -> DataFrame:
    """Find patients with a diagnosis confirmed in a note but no active code listed by the measure.

    Each note's latest successful abstraction is used if it meets the confidence threshold. The
    output includes the latest confirming note, and ``coding`` indicates whether the patient has a
    resolved listed code, an active code that is only related to the listed ones, or neither.
    """
    diagnosis_column = "has_qualifying_diagnosis"
    detail_columns = ("evidence_quote", "has_care_gap")
    latest_per_note = get_latest_replies(
        results.filter(F.col("status") == OK),
        diagnosis_column,
        "confidence_score",
        *detail_columns,
    )
    is_confirmed = F.col(diagnosis_column)
    patient_summaries = (
        latest_per_note.filter(F.col("confidence_score") >= LOW_CONFIDENCE_THRESHOLD)
        .join(notes.select("note_id", "patient_id").dropna(), "note_id")
        .groupBy("patient_id")
        .agg(
            F.count_if(is_confirmed).alias("confirming_notes"),
            F.count_if(~is_confirmed).alias("denying_notes"),
            F.max(F.when(is_confirmed, F.struct("note_id", *detail_columns))).alias(
                "latest"
            ),
        )
    )
    code = F.col("icd10_code")
    categories = sorted(
        {listed_code[:ICD10_CATEGORY_LENGTH] for listed_code in measure.diagnosis_codes}
    )
    is_listed = code.isin(measure.diagnosis_codes)
    coded_diagnoses = conditions.filter(
        F.substring(code, 1, ICD10_CATEGORY_LENGTH).isin(categories)
    ).select(
        "patient_id",
        F.when(is_listed, F.col("is_active")).alias("listed_is_active"),
        (~is_listed & F.col("is_active")).alias("has_related"),
    )
    coding_status = (
        F.when(F.isnotnull("listed_is_active"), "resolved")
        .when(F.col("has_related"), "related_code")
        .otherwise("not_coded")
    )
    return (
        patient_summaries.filter(F.col("confirming_notes") > 0)
        .join(merge_evidence(["patient_id"], coded_diagnoses), "patient_id", "left")
        .filter(~is_true("listed_is_active"))
        .select(
            "patient_id",
            "confirming_notes",
            "denying_notes",
            "latest.*",
            coding_status.alias("coding"),
        )
    )
