"""The heart-failure cohort and four care gap definitions.

The definitions answer different questions, so their results intentionally differ:

==============================  ===========================  ================  =================
function                        inclusion criteria           recent visit      required therapy
==============================  ===========================  ================  =================
build_all_classes_registry      latest record is active      required          both classes
build_lenient_registry          any record without a stop    reported          both classes
compute_gap_flags               any active record            ignored           any listed drug
build_active_therapy_registry   any active, dotted record    ignored           any, still active
==============================  ===========================  ================  =================

The fifth definition, for any configured measure, is ``measure_registry.build_gap_registry``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import is_true, alias_columns
from gapscope.functions.ordering import latest_is_active, recency_key
from gapscope.measures import FULL_GDMT, HEART_FAILURE, Measure
from gapscope.operators.evidence import merge_evidence
from gapscope.operators.history import filter_recent_visits, aggregate_visits
from gapscope.records import Records

# Maps each flag column to its drug class.
DRUG_CLASS_FLAGS = {"on_beta_blocker": "beta_blockers", "on_ace_arb": "ace_arb"}

# Gap reasons, in order: neither class, no beta-blocker, no ACE/ARB, both classes.
ALL_CLASSES_REASONS = (
    "Missing both beta-blocker and ACE/ARB",
    "Missing beta-blocker",
    "Missing ACE inhibitor or ARB",
    "On complete GDMT",
)
LENIENT_REASONS = (
    "Missing both beta-blocker and ACE/ARB",
    "Missing beta-blocker therapy",
    "Missing ACE inhibitor or ARB therapy",
    "Receiving full GDMT",
)

_PATIENT_KEY = ["patient_id"]


def _flag_patients(records: DataFrame, flag_col: str) -> DataFrame:
    """Return evidence rows with ``flag_col`` set to true for every patient in ``records``."""
    return records.select("patient_id", F.lit(True).alias(flag_col))


def _build_diagnosis_evidence(
    conditions: DataFrame, code_col: str, codes: Sequence[str]
) -> DataFrame:
    active_diagnoses = conditions.filter(
        F.col(code_col).isin(list(codes)) & F.col("is_active")
    )
    return _flag_patients(active_diagnoses, "is_diagnosed")


def _filter_recent_prescriptions(
    medications: DataFrame, codes: Sequence[str], lookback_days: int
) -> DataFrame:
    matches_code = F.col("rxnorm_code").isin(list(codes))
    return medications.filter(
        matches_code & (F.col("days_since_start") <= lookback_days)
    )


def build_drug_class_flags(measure: Measure) -> list[Column]:
    """Return one flag column per drug class, true when the prescription's code is in that class."""
    return [
        F.col("rxnorm_code")
        .isin(list(measure.drug_class(name).rxnorm_codes))
        .alias(flag)
        for flag, name in DRUG_CLASS_FLAGS.items()
    ]


def _build_drug_class_evidence(medications: DataFrame, measure: Measure) -> DataFrame:
    recent_meds = _filter_recent_prescriptions(
        medications, measure.drug_codes, measure.lookback_days
    )
    return recent_meds.select("patient_id", *build_drug_class_flags(measure))


def _evaluate_drug_class_gaps(patients: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Default null drug class flags (no evidence) to false, and add the gap flag and reason."""
    beta_blocker, ace_arb = map(is_true, DRUG_CLASS_FLAGS)
    neither, no_beta_blocker, no_ace_arb, both = reasons
    reason = (
        F.when(~beta_blocker & ~ace_arb, neither)
        .when(~beta_blocker, no_beta_blocker)
        .when(~ace_arb, no_ace_arb)
        .otherwise(both)
    )
    return patients.withColumns(
        {
            "on_beta_blocker": beta_blocker,
            "on_ace_arb": ace_arb,
            "has_care_gap": ~(beta_blocker & ace_arb),
            "gap_reason": reason,
        }
    )


def build_patient_cohort(
    staged: Records, as_of: date, measure: Measure = FULL_GDMT
) -> DataFrame:
    """Return registered heart-failure patients with their visit history (null if no visits).

    Only the latest record per diagnosis code is considered, so a later resolved record supersedes
    an earlier active one with the same code.
    """
    is_latest_active = latest_is_active(
        recency_key("condition_start_date", F.col("is_active"))
    )
    active_diagnoses = (
        staged.conditions.filter(F.col("icd10_code").isin(measure.diagnosis_codes))
        .groupBy("patient_id", "icd10_code")
        .agg(is_latest_active.alias("is_open"))
        .filter("is_open")
    )
    visits = aggregate_visits(staged.encounters, as_of).select(
        "patient_id",
        "total_encounters",
        "last_encounter_date",
        "encounters_last_12m",
        "has_qualifying_encounter",
        "total_cost",
    )
    return (
        staged.patients.join(active_diagnoses, "patient_id", "left_semi")
        .join(visits, "patient_id", "left")
        .withColumn("has_hf_diagnosis", F.lit(True))
    )


def evaluate_all_classes_gaps(members: DataFrame, *leading_cols: str) -> DataFrame:
    """Build registry rows from recently seen cohort members joined to their drug class evidence."""
    return _evaluate_drug_class_gaps(members, ALL_CLASSES_REASONS).select(
        *leading_cols,
        "patient_id",
        "birth_date",
        "age",
        "gender",
        "race",
        "ethnicity",
        "state",
        "zip",
        "encounters_last_12m",
        "last_encounter_date",
        "total_cost",
        "on_beta_blocker",
        "on_ace_arb",
        *alias_columns(
            on_full_gdmt=~F.col("has_care_gap"),
            missing_beta_blocker=~F.col("on_beta_blocker"),
            missing_ace_arb=~F.col("on_ace_arb"),
        ),
        "has_care_gap",
        "gap_reason",
    )


def build_all_classes_registry(
    cohort: DataFrame, medications: DataFrame, measure: Measure = FULL_GDMT
) -> DataFrame:
    """Build the registry of recently seen patients from ``build_patient_cohort``.

    A patient has a gap if either drug class is missing.
    """
    drug_evidence = merge_evidence(
        _PATIENT_KEY, _build_drug_class_evidence(medications, measure)
    )
    eligible_patients = cohort.filter("has_qualifying_encounter")
    return evaluate_all_classes_gaps(
        eligible_patients.join(drug_evidence, "patient_id", "left")
    )


def build_all_classes_registry_from_records(
    staged: Records, as_of: date, measure: Measure = FULL_GDMT
) -> DataFrame:
    """Run ``build_all_classes_registry`` from staged records when no stored cohort is available."""
    cohort = build_patient_cohort(staged, as_of, measure)
    return build_all_classes_registry(cohort, staged.medications, measure)


def build_lenient_registry(
    staged: Records, as_of: date, measure: Measure = FULL_GDMT
) -> DataFrame:
    """Build the registry of all patients with an active diagnosis from leniently staged tables.

    A patient has a gap if either drug class is missing. Diagnoses with a null patient id are
    grouped into one row that matches no prescriptions or visits.
    """
    meds_with_patient_id = staged.medications.filter(F.isnotnull("patient_id"))
    evidence = merge_evidence(
        _PATIENT_KEY,
        _build_diagnosis_evidence(
            staged.conditions, "icd10_code", measure.diagnosis_codes
        ),
        _build_drug_class_evidence(meds_with_patient_id, measure),
        _flag_patients(
            filter_recent_visits(staged.encounters, as_of, measure.lookback_days),
            "is_seen",
        ),
    )
    diagnosed = evidence.filter("is_diagnosed").join(
        staged.patients, "patient_id", "left"
    )
    return _evaluate_drug_class_gaps(diagnosed, LENIENT_REASONS).select(
        "patient_id",
        "full_name",
        "gender",
        "race",
        "ethnicity",
        "age",
        "state",
        "zip",
        "on_beta_blocker",
        "on_ace_arb",
        is_true("is_seen").alias("has_qualifying_encounter"),
        "has_care_gap",
        "gap_reason",
        *alias_columns(quality_measure=measure.name, condition=measure.condition),
    )


def compute_gap_flags(
    staged: Records,
    icd10_codes: Sequence[str],
    rxnorm_codes: Sequence[str],
    lookback_days: int = 365,
) -> DataFrame:
    """Return only the treated and gap flags for the given undotted diagnosis codes and drug codes.

    Only registered patients' prescriptions count, so an unregistered patient is always untreated.
    """
    evidence = merge_evidence(
        _PATIENT_KEY,
        _build_diagnosis_evidence(staged.conditions, "icd10_code", icd10_codes),
        _flag_patients(
            _filter_recent_prescriptions(
                staged.medications, rxnorm_codes, lookback_days
            ),
            "has_drug",
        ),
        _flag_patients(staged.patients, "is_registered"),
    )
    is_treated = is_true(F.col("has_drug") & F.col("is_registered"))
    return evidence.filter("is_diagnosed").select(
        "patient_id", *alias_columns(is_treated=is_treated, has_gap=~is_treated)
    )


def build_active_therapy_registry(
    staged: Records, measure: Measure = HEART_FAILURE
) -> DataFrame:
    """Build the registry of patients with an active diagnosis matching a dotted ICD-10 code.

    A patient has a gap unless a recent prescription is still active.
    """
    recent_meds = _filter_recent_prescriptions(
        staged.medications, measure.drug_codes, measure.lookback_days
    )
    evidence = merge_evidence(
        _PATIENT_KEY,
        _build_diagnosis_evidence(
            staged.conditions, "icd10_code_raw", measure.icd10_codes
        ),
        _flag_patients(recent_meds.filter("is_active"), "has_drug"),
    )
    is_treated = is_true("has_drug")
    diagnosed = evidence.filter("is_diagnosed").join(
        staged.patients, "patient_id", "left"
    )
    return diagnosed.select(
        "patient_id",
        "gender",
        "race",
        "birth_date",
        "age",
        *alias_columns(
            has_hf_diagnosis=True,
            is_receiving_gdmt=is_treated,
            has_care_gap=~is_treated,
        ),
    )
