"""Schemas for the input tables, extractor responses and audit entries."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_TEXTS = ArrayType(_TEXT)


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_string_schema(column_names: list[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, _TEXT) for name in column_names])


def _build_raw_schema(column_names: str) -> StructType:
    return build_string_schema(column_names.split())


# Input table schemas, with columns in file order. The five clinical tables hold raw strings.
TABLE_SCHEMAS = {
    "patients": _build_raw_schema(
        "id birthdate deathdate ssn drivers passport prefix first last suffix maiden marital "
        "race ethnicity gender birthplace address city state county fips zip lat lon "
        "healthcare_expenses healthcare_coverage income"
    ),
    "conditions": _build_raw_schema("start stop patient encounter code description"),
    "medications": _build_raw_schema(
        "start stop patient payer encounter code description base_cost payer_coverage "
        "dispenses totalcost reasoncode reasondescription"
    ),
    "encounters": _build_raw_schema(
        "id start stop patient organization provider payer encounterclass code description "
        "base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription"
    ),
    "observations": _build_raw_schema(
        "date patient encounter category code description value units type"
    ),
    "quality_measures": _build_struct(
        measure_name=_TEXT,
        condition_name=_TEXT,
        icd10_codes=_TEXTS,
        drug_classes=ArrayType(
            _build_struct(class_name=_TEXT, rxnorm_codes=_TEXTS, generic_names=_TEXTS)
        ),
        lab_targets=ArrayType(
            _build_struct(
                target_name=_TEXT,
                loinc_code=_TEXT,
                direction=_TEXT,
                threshold=DoubleType(),
            )
        ),
        lookback_days=IntegerType(),
        encounter_required=BooleanType(),
        min_encounters=IntegerType(),
    ),
    "clinical_notes": _build_struct(
        note_id=LongType(), patient_id=_TEXT, clinical_note=_TEXT
    ),
    "model_replies": _build_struct(
        reply_id=LongType(),
        note_id=LongType(),
        model_used=_TEXT,
        replied_at=TimestampType(),
        reply_text=_TEXT,
        call_error=_TEXT,
    ),
    "audit_lines": _build_struct(line_no=LongType(), line=_TEXT),
}

# The JSON object that an extractor returns for one note.
ABSTRACTION_RESULT_SCHEMA = _build_struct(
    has_qualifying_diagnosis=BooleanType(),
    qualifying_icd10_codes_found=_TEXTS,
    active_medications_mentioned=_TEXTS,
    medications_explicitly_discontinued=_TEXTS,
    lab_values_found=ArrayType(
        _build_struct(loinc_code=_TEXT, value=DoubleType(), units=_TEXT, date=_TEXT)
    ),
    has_care_gap=BooleanType(),
    gap_reason=_TEXT,
    confidence_score=DoubleType(),
    evidence_quote=_TEXT,
    abstractor_notes=_TEXT,
)

# One line of the audit log.
AUDIT_ENTRY_SCHEMA = _build_struct(
    audit_id=_TEXT,
    patient_id=_TEXT,
    condition=_TEXT,
    measure_name=_TEXT,
    abstraction_result=ABSTRACTION_RESULT_SCHEMA,
    model_used=_TEXT,
    abstracted_at=_TEXT,
    note_length_chars=IntegerType(),
    error=_TEXT,
)
