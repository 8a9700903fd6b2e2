"""Compare the five heart-failure gap definitions using a single scan of each table.

Building the five registries would read diagnoses and prescriptions five times. Instead, each raw
row produces evidence for all definitions at once. The standard definitions only use rows that
pass staging validation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import days_since, is_open, year_before
from gapscope.functions.frames import all_of, any_of, is_true, alias_columns
from gapscope.functions.ordering import recency_key
from gapscope.functions.parsing import readable_day
from gapscope.functions.text import trim_upper, remove_dots
from gapscope.measures import FULL_GDMT, HEART_FAILURE, Measure
from gapscope.operators.evidence import merge_evidence
from gapscope.operators.heart_failure import DRUG_CLASS_FLAGS
from gapscope.operators.lenient import is_stop_date_missing
from gapscope.operators.measure_rules import build_breach_evidence
from gapscope.operators.staging import has_readable_dates, stage_records
from gapscope.records import Records


def definition_verdicts(
    raw: Records, configured_measure: Measure, as_of: date
) -> DataFrame:
    """Return each definition's gap flag (null if excluded) for every patient in any registry."""
    staged = stage_records(raw, as_of)
    recent_visits = staged.encounters.filter(
        F.col("encounter_date") >= year_before(as_of)
    )
    evidence = merge_evidence(
        ["patient_id"],
        _build_diagnosis_flags(raw.conditions, configured_measure, as_of),
        _build_prescription_flags(raw.medications, configured_measure, as_of),
        raw.patients.select(
            alias_columns(
                patient_id=F.col("id"), registered=has_readable_dates("patients")
            )
        ),
        recent_visits.select("patient_id", *alias_columns(seen=True)),
        build_breach_evidence(staged.observations, [configured_measure], as_of).drop(
            "measure_name"
        ),
    )

    def build_gap_flag(is_eligible: Column, *requirements: Column | str) -> Column:
        return F.when(is_eligible, ~all_of(map(is_true, requirements)))

    latest_recency_keys = [
        F.col(f"latest_{code}") for code in FULL_GDMT.diagnosis_codes
    ]
    in_cohort = any_of(key.bitwiseAND(1) == 1 for key in latest_recency_keys) & F.col(
        "registered"
    )
    verdicts = {
        "all_classes": build_gap_flag(in_cohort & F.col("seen"), *DRUG_CLASS_FLAGS),
        "lenient": build_gap_flag(
            F.col("lenient_diagnosis"),
            *[f"lenient_{flag}" for flag in DRUG_CLASS_FLAGS],
        ),
        "configured": build_gap_flag(
            F.col("configured_diagnosis"),
            "configured_drug",
            F.isnull("last_breach_date"),
        ),
        "ad_hoc": build_gap_flag(
            F.col("active_diagnosis"), "recent_drug", "registered"
        ),
        "active_therapy": build_gap_flag(F.col("dotted_diagnosis"), "active_drug"),
    }
    patient_verdicts = evidence.filter(F.isnotnull("patient_id")).select(
        "patient_id", *alias_columns(**verdicts)
    )
    return patient_verdicts.dropna(how="all", subset=list(verdicts))


def count_verdict_patterns(verdicts: DataFrame) -> DataFrame:
    """Count patients per combination of results (gap, ok or out) from ``definition_verdicts``."""
    definition_names = verdicts.drop("patient_id").columns
    label_cols = [
        F.when(F.isnull(name), "out")
        .when(F.col(name), "gap")
        .otherwise("ok")
        .alias(name)
        for name in definition_names
    ]
    patterns = verdicts.groupBy(*label_cols).agg(
        F.count("*").alias("patients"), F.min("patient_id").alias("first_patient_id")
    )
    return patterns.withColumn(
        "all_agree", F.size(F.array_distinct(F.array(*definition_names))) == 1
    )


def _build_diagnosis_flags(
    raw: DataFrame, configured_measure: Measure, as_of: date
) -> DataFrame:
    dotted_code = trim_upper("code")
    measures = (FULL_GDMT, HEART_FAILURE, configured_measure)
    diagnosis_codes = {code for measure in measures for code in measure.diagnosis_codes}
    is_active = is_open(readable_day(F.col("stop")), as_of)
    records = raw.filter(
        remove_dots(dotted_code).isin(sorted(diagnosis_codes))
    ).withColumns(
        {
            "plain": remove_dots(dotted_code),
            "recency": F.when(
                has_readable_dates("conditions"),
                recency_key(readable_day(F.col("start")), is_active),
            ),
        }
    )
    code = F.col("plain")
    is_valid_and_active = F.col("recency").bitwiseAND(1) == 1
    recency_cols = {
        f"latest_{c}": F.when(code == c, F.col("recency"))
        for c in FULL_GDMT.diagnosis_codes
    }
    return records.select(
        alias_columns(
            patient_id=F.col("patient"),
            **recency_cols,
            lenient_diagnosis=code.isin(FULL_GDMT.diagnosis_codes)
            & is_stop_date_missing(),
            configured_diagnosis=code.isin(configured_measure.diagnosis_codes)
            & is_valid_and_active,
            active_diagnosis=code.isin(HEART_FAILURE.diagnosis_codes)
            & is_valid_and_active,
            dotted_diagnosis=dotted_code.isin(list(HEART_FAILURE.icd10_codes))
            & is_valid_and_active,
        )
    )


def _build_prescription_flags(
    raw: DataFrame, configured_measure: Measure, as_of: date
) -> DataFrame:
    drug_codes = {
        *FULL_GDMT.drug_codes,
        *HEART_FAILURE.drug_codes,
        *configured_measure.drug_codes,
    }
    records = raw.filter(trim_upper("code").isin(sorted(drug_codes))).withColumns(
        {
            "staged_code": F.when(
                has_readable_dates("medications"), trim_upper("code")
            ),
            "days": days_since(readable_day(F.col("start")), as_of),
        }
    )

    def is_qualifying_drug(
        code_col: str, measure: Measure, drug_class: str | None = None
    ) -> Column:
        codes = (
            measure.drug_class(drug_class).rxnorm_codes
            if drug_class
            else measure.drug_codes
        )
        return F.col(code_col).isin(list(codes)) & (
            F.col("days") <= measure.lookback_days
        )

    recent_drug = is_qualifying_drug("staged_code", HEART_FAILURE)
    return records.select(
        alias_columns(
            patient_id=F.col("patient"),
            **{
                flag: is_qualifying_drug("staged_code", FULL_GDMT, c)
                for flag, c in DRUG_CLASS_FLAGS.items()
            },
            **{
                f"lenient_{flag}": is_qualifying_drug("code", FULL_GDMT, c)
                for flag, c in DRUG_CLASS_FLAGS.items()
            },
            configured_drug=is_qualifying_drug("staged_code", configured_measure),
            recent_drug=recent_drug,
            active_drug=recent_drug & is_open(readable_day(F.col("stop")), as_of),
        )
    )
