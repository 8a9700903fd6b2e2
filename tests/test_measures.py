"""Tests for measures defined in code, YAML files and the quality measures table."""

from pathlib import Path

import pytest

from gapscope.measures import (
    HEART_FAILURE,
    STANDARD_MEASURES,
    DrugClass,
    LabTarget,
    Measure,
    find_measure,
)
from gapscope.sources.definitions import read_measure_file
from gapscope.sources.extract import read_measures

MINIMAL_MEASURE_YAML = "quality_measure: {name: M}\ncondition: {name: c}\ndiagnosis_codes: {icd10: [I10]}\n"


def read(tmp_path: Path, yaml_text: str) -> Measure:
    (tmp_path / "measure.yaml").write_text(yaml_text)
    return read_measure_file(tmp_path / "measure.yaml")


def test_codes_are_normalized_and_deduplicated():
    assert HEART_FAILURE.diagnosis_codes == ["I500", "I501", "I5020", "I5030", "I509"]
    drug_classes = (DrugClass("a", ("2", "1")), DrugClass("b", ("2",)))
    assert Measure("M", "c", ("I48.91", "I4891"), drug_classes).drug_codes == ["1", "2"]


def test_standard_measures_match_measures_table(spark, extracts):
    def get_criteria(measure):
        return (
            measure.diagnosis_codes,
            measure.drug_codes,
            measure.lab_targets,
            measure.condition,
        )

    configured_measures = read_measures(spark, extracts["sf0.001"])
    for measure in STANDARD_MEASURES:
        assert get_criteria(
            find_measure(configured_measures, measure.name)
        ) == get_criteria(measure)
    with pytest.raises(KeyError, match="UNHEARD_OF"):
        find_measure(configured_measures, "UNHEARD_OF")


def test_parses_example_measure_file():
    example_path = Path(__file__).parents[1] / "examples" / "kidney_protection.yaml"
    assert read_measure_file(example_path) == Measure(
        name="KIDNEY_PROTECTION_GAP",
        condition="kidney_disease",
        icd10_codes=("N18.31", "N18.32", "N18.4"),
        drug_classes=(
            DrugClass("ace_arb", ("29046", "83515"), ("lisinopril", "ramipril")),
        ),
        lab_targets=(
            LabTarget("filtration", "33914-3", "greater_than", 30.0),
            LabTarget("potassium", "2823-3", "less_than", 5.5),
        ),
        lookback_days=270,
        min_encounters=2,
    )


def test_allows_missing_optional_sections_and_preserves_leading_zeros(tmp_path):
    assert read(tmp_path, MINIMAL_MEASURE_YAML) == Measure(
        "M", "c", ("I10",), encounter_required=False
    )
    interventions_yaml = "target_interventions: {lab_targets: null, medications: {a: {rxnorm_codes: [0123]}}}"
    assert read(tmp_path, MINIMAL_MEASURE_YAML + interventions_yaml).drug_codes == [
        "0123"
    ]


@pytest.mark.parametrize(
    ("interventions", "complaint"),
    [
        (
            "lab_targets: {t: {loinc_code: 1, threshold: 1, direction: less}}",
            "direction must be",
        ),
        (
            "lab_targets: {t: {loinc_code: 1, direction: less_than}}",
            "lacks the key 'threshold'",
        ),
        ("medications: {a: {rxnorm_codes: 123}}", "Expected a list"),
    ],
)
def test_rejects_invalid_measure_file(tmp_path, interventions, complaint):
    with pytest.raises(ValueError, match=complaint):
        read(
            tmp_path, f"{MINIMAL_MEASURE_YAML}target_interventions: {{{interventions}}}"
        )
