"""Offline keyword-based extractor for environments where model calls are not allowed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import any_of, alias_columns
from gapscope.functions.text import contains_any_term, coalesce_empty, strip_whitespace
from gapscope.measures import Measure

HEART_FAILURE_TERMS = ("heart failure", "HF")
# A sentence containing any of these terms does not confirm the diagnosis it mentions.
DIAGNOSIS_EXCLUSION_TERMS = ("no", "suspected", "ruled out", "family")
# Drugs mentioned in the same sentence as any of these terms are treated as discontinued.
DISCONTINUATION_TERMS = ("stopped", "discontinued")

_SENTENCE_END_PATTERN = r"\n|\.(?=\s|\z)"


def split_sentences(note: Column | str) -> Column:
    """Split a note on newlines and on periods followed by whitespace or the end of the text."""
    return F.split(coalesce_empty(note), _SENTENCE_END_PATTERN)


def _find_drug_mentions(text: Column, drug_names: Sequence[str]) -> Column:
    matches = F.array(
        *[F.when(contains_any_term(text, [name]), name) for name in drug_names]
    )
    return F.array_compact(matches.cast("array<string>"))


def abstract_by_keywords(
    notes: DataFrame,
    measure: Measure,
    diagnosis_terms: Sequence[str] = HEART_FAILURE_TERMS,
) -> DataFrame:
    """Extract each note's diagnosis flag, mentions of the measure's drugs, and care gap flag.

    A gap is flagged if the diagnosis is confirmed and any drug class has no active drug. The first
    confirming sentence is used as the evidence quote.
    """
    drug_names = sorted(
        {
            name
            for drug_class in measure.drug_classes
            for name in drug_class.generic_names
        }
    )
    confirming_sentences = F.filter(
        "sentences",
        lambda text: contains_any_term(text, diagnosis_terms)
        & ~contains_any_term(text, DIAGNOSIS_EXCLUSION_TERMS),
    )
    discontinuation_sentences = F.filter(
        "sentences", lambda text: contains_any_term(text, DISCONTINUATION_TERMS)
    )
    mentioned_drugs = _find_drug_mentions(F.col("clinical_note"), drug_names)
    parsed_notes = (
        notes.withColumn("sentences", split_sentences("clinical_note"))
        .withColumns(
            {
                "quote": F.get(confirming_sentences, 0),
                "stops": F.array_join(discontinuation_sentences, "\n"),
            }
        )
        .withColumn("discontinued", _find_drug_mentions(F.col("stops"), drug_names))
        .withColumn("active", F.array_except(mentioned_drugs, "discontinued"))
    )
    is_missing_drug_class = any_of(
        ~any_of(F.array_contains("active", name) for name in drug_class.generic_names)
        for drug_class in measure.drug_classes
    )
    return parsed_notes.select(
        "note_id",
        "patient_id",
        *alias_columns(
            has_qualifying_diagnosis=F.isnotnull("quote"),
            active_drugs=F.col("active"),
            discontinued_drugs=F.col("discontinued"),
            has_care_gap=F.isnotnull("quote") & is_missing_drug_class,
            evidence_quote=coalesce_empty(strip_whitespace("quote")),
        ),
    )
