"""Quality measure definitions: qualifying diagnoses, drug classes and lab targets.

Measures are declarative, so adding one requires no code changes. ``gapscope.sources.definitions``
loads measures from YAML files and from a table.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

LESS_THAN = "less_than"
GREATER_THAN = "greater_than"


@dataclass(frozen=True)
class DrugClass:
    """Interchangeable drugs, with RxNorm codes for prescriptions and generic names for notes."""

    name: str
    rxnorm_codes: tuple[str, ...]
    generic_names: tuple[str, ...] = ()


@dataclass(frozen=True)
class LabTarget:
    """An exclusive upper or lower bound on lab readings. A reading at the threshold is a breach."""

    name: str
    loinc_code: str
    direction: str
    threshold: float

    @property
    def is_ceiling(self) -> bool:
        """Whether this is an upper bound (``less_than``). Any other direction is a lower bound."""
        return self.direction == LESS_THAN


@dataclass(frozen=True)
class Measure:
    """A quality measure definition. Codes are opaque strings and require an exact match."""

    name: str
    condition: str
    icd10_codes: tuple[str, ...]
    drug_classes: tuple[DrugClass, ...] = ()
    lab_targets: tuple[LabTarget, ...] = ()
    lookback_days: int = 365
    encounter_required: bool = True
    min_encounters: int = 1

    @property
    def diagnosis_codes(self) -> list[str]:
        """The distinct diagnosis codes, with dots removed to match the staging format."""
        return sorted({code.replace(".", "") for code in self.icd10_codes})

    @property
    def drug_codes(self) -> list[str]:
        """The distinct RxNorm codes across all drug classes."""
        return sorted(
            {
                code
                for drug_class in self.drug_classes
                for code in drug_class.rxnorm_codes
            }
        )

    def drug_class(self, name: str) -> DrugClass:
        """Look up a drug class by name, raising ``KeyError`` if it is not found."""
        for drug_class in self.drug_classes:
            if drug_class.name == name:
                return drug_class
        raise KeyError(f"Measure {self.name} has no drug class {name!r}")


def find_measure(measures: Iterable[Measure], name: str) -> Measure:
    """Look up a measure by name, raising ``KeyError`` if it is not found."""
    for measure in measures:
        if measure.name == name:
            return measure
    raise KeyError(f"No measure is named {name!r}")


# The standard measures: ICD-10 diagnoses, RxNorm drugs with generic names, and LOINC lab targets.
# They are short demonstration lists, not validated clinical value sets.
_BETA_BLOCKERS = DrugClass(
    "beta_blockers",
    ("866511", "854901", "200031"),
    ("carvedilol", "metoprolol succinate", "bisoprolol"),
)
_ACE_ARB = DrugClass(
    "ace_arb",
    ("29046", "214354", "18867"),
    ("lisinopril", "enalapril", "losartan", "valsartan"),
)
HEART_FAILURE = Measure(
    name="HF_GDMT_GAP",
    condition="heart_failure",
    icd10_codes=("I50.0", "I50.1", "I50.9", "I50.20", "I50.30"),
    drug_classes=(_BETA_BLOCKERS, _ACE_ARB),
)
DIABETES = Measure(
    name="DM_CONTROL_GAP",
    condition="diabetes_type2",
    icd10_codes=("E11.9", "E11.65", "E11.0"),
    drug_classes=(
        DrugClass(
            "statins",
            ("301542", "83367", "861634"),
            ("atorvastatin", "rosuvastatin", "simvastatin"),
        ),
    ),
    lab_targets=(LabTarget("hba1c", "4548-4", LESS_THAN, 8.0),),
)
HYPERTENSION = Measure(
    name="HTN_CONTROL_GAP",
    condition="hypertension",
    icd10_codes=("I10", "I11.9", "I12.9", "I13.10"),
    drug_classes=(
        DrugClass(
            "ace_arb",
            ("29046", "214354", "18867", "83515"),
            ("lisinopril", "enalapril", "losartan", "ramipril"),
        ),
        DrugClass(
            "calcium_channel_blockers",
            ("17767", "73494", "866427"),
            ("amlodipine", "nifedipine", "diltiazem"),
        ),
        DrugClass(
            "thiazide_diuretics",
            ("310798", "198369"),
            ("hydrochlorothiazide", "chlorthalidone"),
        ),
    ),
    lab_targets=(LabTarget("systolic_bp", "8480-6", LESS_THAN, 140.0),),
)
STANDARD_MEASURES = (HEART_FAILURE, DIABETES, HYPERTENSION)

# Registries that require full guideline-directed medical therapy (GDMT), meaning both drug
# classes, accept one additional ACE/ARB code.
FULL_GDMT = replace(
    HEART_FAILURE,
    drug_classes=(
        _BETA_BLOCKERS,
        replace(_ACE_ARB, rxnorm_codes=(*_ACE_ARB.rxnorm_codes, "49276")),
    ),
)
