"""Load measure definitions from YAML files or a ``quality_measures`` table."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Row

from gapscope.measures import GREATER_THAN, LESS_THAN, DrugClass, LabTarget, Measure

# Definitions are small configuration data, so a larger table indicates the wrong input.
MAX_MEASURES = 10_000


def measures_from_table(definitions_df: DataFrame) -> list[Measure]:
    """Collect measures from a table with the ``quality_measures`` schema, sorted by name.

    Null arrays are treated as empty, and a null ``encounter_required`` is treated as false.
    """
    rows = definitions_df.take(MAX_MEASURES + 1)
    if len(rows) > MAX_MEASURES:
        raise ValueError(f"Expected at most {MAX_MEASURES} measure definitions")
    return sorted(map(_measure_from_row, rows), key=lambda measure: measure.name)


def _measure_from_row(row: Row) -> Measure:
    return Measure(
        name=row.measure_name,
        condition=row.condition_name,
        icd10_codes=_to_strings(row.icd10_codes),
        drug_classes=tuple(
            DrugClass(
                drug_class.class_name,
                _to_strings(drug_class.rxnorm_codes),
                _to_strings(drug_class.generic_names),
            )
            for drug_class in row.drug_classes or ()
        ),
        lab_targets=tuple(
            LabTarget(lab.target_name, lab.loinc_code, lab.direction, lab.threshold)
            for lab in row.lab_targets or ()
        ),
        lookback_days=row.lookback_days,
        encounter_required=bool(row.encounter_required),
        min_encounters=row.min_encounters or 1,
    )


def read_measure_file(path: str | Path) -> Measure:
    """Read a measure from a YAML file. Requires PyYAML.

    All scalars are loaded as strings so that unquoted codes keep their leading zeros.
    """
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading measure files needs PyYAML") from error
    try:
        return measure_from_mapping(
            yaml.load(Path(path).read_text("utf-8"), yaml.BaseLoader)
        )
    except KeyError as error:
        raise ValueError(f"{path} lacks the key {error}") from error


def measure_from_mapping(document: Mapping[str, Any]) -> Measure:
    """Build a measure from a parsed definition file. Descriptive keys are ignored."""
    interventions = _get_section(document, "target_interventions")
    rules = _get_section(document, "gap_definition")
    return Measure(
        name=document["quality_measure"]["name"],
        condition=document["condition"]["name"],
        icd10_codes=_to_strings(document["diagnosis_codes"]["icd10"]),
        drug_classes=tuple(
            DrugClass(
                name,
                _to_strings(drug_class.get("rxnorm_codes")),
                _to_strings(drug_class.get("generic_names")),
            )
            for name, drug_class in _get_section(interventions, "medications").items()
        ),
        lab_targets=tuple(
            _parse_lab_target(name, lab)
            for name, lab in _get_section(interventions, "lab_targets").items()
        ),
        lookback_days=int(rules.get("lookback_days", Measure.lookback_days)),
        encounter_required=str(rules.get("encounter_required")).lower()
        in ("true", "yes"),
        min_encounters=int(rules.get("min_encounters", Measure.min_encounters)),
    )


def _parse_lab_target(name: str, lab: Mapping[str, Any]) -> LabTarget:
    direction = lab["direction"]
    if direction not in (LESS_THAN, GREATER_THAN):
        # A typo would otherwise silently turn an upper bound into a lower bound.
        raise ValueError(
            f"Lab target {name}: direction must be {LESS_THAN} or {GREATER_THAN}"
        )
    return LabTarget(name, str(lab["loinc_code"]), direction, float(lab["threshold"]))


def _is_blank(value: Any) -> bool:
    return value in (None, "", "null", "~")


def _get_section(parent: Mapping[str, Any], key: str) -> Mapping[str, Any]:
    return {} if _is_blank(parent.get(key)) else parent[key]


def _to_strings(values: Iterable[Any] | None) -> tuple[str, ...]:
    if _is_blank(values):
        return ()
    if isinstance(values, str):
        raise ValueError(f"Expected a list, found {values!r}")
    return tuple(str(value) for value in values)
