"""Builders for test extracts. All people, ID numbers, notes and replies here are synthetic."""

import csv
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gapscope.records import Records
from gapscope.schemas import TABLE_SCHEMAS

AS_OF = date(2024, 6, 30)
CATCH_ALL_PATIENT_ID = "catch-all-0"


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Columns omitted from a row are null."""
    assert all(set(row) <= set(TABLE_SCHEMAS[table].names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def records(spark: SparkSession, **tables: list[dict]) -> Records:
    """Build raw records from the given tables. Omitted tables are empty."""
    return Records(lambda table: make_dataframe(spark, table, tables.get(table, [])))


def add_part_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Add a part file to a table atomically, as a streaming file source requires."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_extract(folder: Path, tables: dict[str, list[dict]], parts: int = 1) -> str:
    for table in TABLE_SCHEMAS:
        for part in range(parts):
            add_part_file(folder, table, tables.get(table, [])[part::parts])
    return str(folder)


def write_csv(path: Path, rows: list, **dialect) -> str:
    """Write a single CSV file with the standard library writer. The first row is the header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, **dialect).writerows(rows)
    return str(path)


def write_export(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to a CSV file in ``folder``."""
    for table, rows in tables.items():
        columns = TABLE_SCHEMAS[table].names
        write_csv(
            folder / f"{table}.csv", [columns, *[map(row.get, columns) for row in rows]]
        )
    return str(folder)


# Al has both drug classes, Bo has one, and Cy has no drugs or visits. Dee's only record has a bad date.
SMALL_CLINIC = {
    "patients": [
        {"id": name, "birthdate": "1950-05-05", "gender": gender, "race": "white"}
        for name, gender in (("al", "M"), ("bo", "F"), ("cy", "F"))
    ],
    "conditions": [
        *[
            {"patient": name, "code": "I50.9", "start": "2022-01-01"}
            for name in ("al", "bo", "cy")
        ],
        {"patient": "dee", "code": " i50.9", "start": "31.12.2022"},
        {"patient": "al", "code": "E11.9", "start": "2022-01-01"},
    ],
    "medications": [
        {"patient": name, "code": code, "start": "2024-01-01"}
        for name, code in (("al", "866511"), ("al", "29046"), ("bo", "29046"))
    ],
    "encounters": [
        {"id": name, "patient": name, "start": "2024-03-01"} for name in ("al", "bo")
    ],
    "observations": [
        {"patient": "al", "code": "4548-4", "date": "2024-03-01", "value": "7.1"}
    ],
}

BOUNDARY_DATES = (
    "2024-06-30 2024-07-01 2024-06-29 2023-06-29 2023-06-30 2023-07-01 2023-12-31 2024-01-01 "
    "2024-01-02 2024-02-29 2023-02-28 2024-03-31 2024-04-01 2022-07-01 2021-07-01 2025-01-01 "
    "0001-01-02 1582-10-10 9000-12-31"
).split()
TIMES_OF_DAY = [
    "",
    "",
    "",
    "T00:00:00",
    "T23:59:59Z",
    "T23:59:59.999999Z",
    "T12:00:00.5",
]
INVALID_DATES = [
    *"2023-02-30 2024-13-01 2024-1-5 2024 31.12.2022 NULL 0000-01-01 ２０２４-01-01".split(),
    *"2024-01-01T24:00:00 2024-01-01T10:00 2024-01-01Z 2024-01-01T10:00:00+01:00".split(),
    *[
        "",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01 10:00:00",
        "2024-01-01T10:00:00.1234567",
    ],
]
NUMERIC_STRINGS = [
    *"7.9 8 8.0 7.99996 7.99994 7.995 -7.995 +8 .5 5. 0.49 4.5 1.4e2 1.4E+2 139.99995 120".split(),
    *"999999.99994 999999.99995 99999999 1e30 0 -0 >9 $80.10 NaN Infinity 1,5 8d 0x10 ８".split(),
    *["", " 9.1 ", "9.1\t", "7.1 (repeat)", None],
]
DIAGNOSIS_CODES = [
    *"I50.9 I50.9 I50.9 I50.20 I50.0 I509 i50.1 I50.22 I50 E11.9 E11.9 E11.8 E03.9 D50.9".split(),
    *["I5", "88805009", " i50.9 ", "I50.9\t", "I50.9\n", "", None],
]
DRUG_CODES = [
    *"866511 854901 200031 29046 214354 18867 49276 83367 83367 700 29046.0 029046 1".split(),
    *[" 29046 ", "", None],
]
DESCRIPTIONS = [
    None,
    "",
    "Plain",
    " ÉLAN Ünit ",
    'say "hi", \\ twice\r\nplease',
    "N/A",
    "\tTab",
]
NOTE_SENTENCES = [
    "Known heart failure",
    " HEART FAILURE, coded I50.9 🙂",
    "Problem list carries hf\r",
    "No evidence of heart failure",
    "Family history of HF",
    "HFpEF is not a term, nor is CHF",
    "Heart failure was Ruled Out",
    "Takes Velodolol 12.5 mg",
    "Continues nerapril and tamerolol citrate",
    "Takes velodololx and énerapril",
    "Stopped nerapril",
    "VELODOLOL discontinued; a+b (forte) goes on",
    'Says  "tired",\tand \x00 more \\',
]
MEASURES = [
    {
        "measure_name": name,
        "condition_name": condition,
        "icd10_codes": codes,
        "drug_classes": classes
        and [
            {
                "class_name": class_name,
                "rxnorm_codes": drug_codes.split(),
                "generic_names": generics,
            }
            for class_name, drug_codes, generics in classes
        ],
        "lab_targets": targets
        and [
            dict(
                zip(
                    ("target_name", "loinc_code", "direction", "threshold"),
                    target,
                    strict=True,
                )
            )
            for target in targets
        ],
        **dict(
            zip(
                ("lookback_days", "encounter_required", "min_encounters"),
                rules,
                strict=True,
            )
        ),
    }
    for name, condition, codes, classes, targets, rules in [
        (
            "HF_GDMT_GAP",
            "heart_failure",
            ["I50.0", "I50.1", "I50.9", "I509", "I50.20", "I50.30"],
            [
                (
                    "beta_blockers",
                    "866511 854901 200031",
                    ["velodolol", "Tamerolol citrate"],
                ),
                ("ace_arb", "29046 29046 214354 18867", ["nerapril", "a+b (forte)"]),
            ],
            None,
            (365, True, 1),
        ),
        (
            "SUGAR",
            "diabetes/type 2",
            ["E11.9"],
            [
                ("statins", "83367", []),
                ("also_statins", "83367 700", []),
                ("none", "", []),
            ],
            [("hba1c", "4548-4", "less_than", 8.0)],
            (180, True, 2),
        ),
        (
            "THYROID",
            "shared",
            ["E03.9"],
            [("hormones", "700", [])],
            [
                ("ceiling", "3016-3", "less_than", 4.5),
                ("floor", "3016-3", "above", 0.5),
            ],
            (730, None, None),
        ),
        ("ANEMIA", "shared", ["D50.9", "I5"], [], [], (90, True, 0)),
        ("NOBODY", "rare", [], None, None, (365, False, 3)),
    ]
]


class _EdgeCaseRowGenerator:
    """Generates rows from small pools of problematic values, so ties and edge cases are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = [f"p{n}" for n in range(90)] + ["P1", "p1 ", "", "é7", "￥", "🙂"]

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def patient(self) -> str | None:
        return (
            CATCH_ALL_PATIENT_ID
            if self.sometimes(1 / 3)
            else self.pick([*self.ids, None, "unknown-3"])
        )

    def day(self, null_rate: float = 0.04) -> str | None:
        if self.sometimes(null_rate):
            return None
        if self.sometimes(0.07):
            return self.pick(INVALID_DATES)
        random_date = str(AS_OF - timedelta(self.random.randint(-30, 1200)))
        return self.pick([random_date, self.pick(BOUNDARY_DATES)]) + self.pick(
            TIMES_OF_DAY
        )

    def registration(self) -> dict:
        birthdate = f"{self.pick([1930, 1949, 1950, 1959, 1980, 2030])}-12-31{self.pick(TIMES_OF_DAY)}"
        id_numbers = [None, "000-00-0000", "N/A"] * 150 + [f"X{n}" for n in range(150)]
        return {
            "id": self.pick([*self.ids, CATCH_ALL_PATIENT_ID, None]),
            "birthdate": self.pick([birthdate] * 6 + [None, self.pick(INVALID_DATES)]),
            "deathdate": self.day(0.9),
            "gender": self.pick(
                ["F", "F", "F", "M", "M", "m", " F", "F\t", "All", None]
            ),
            "race": self.pick(
                ["white"] * 3 + ["black", "asian", "White ", "métis", "N/A", None]
            ),
            "state": self.pick(["VR", "VR", "kl", "ZZ", None]),
            "zip": self.pick(["02134", "", None]),
            **{
                name: self.pick(DESCRIPTIONS)
                for name in ("first", "last", "ethnicity", "city")
            },
            **{name: self.pick(id_numbers) for name in ("ssn", "drivers", "passport")},
        }

    def period(self, codes: list, null_stop_rate: float) -> dict:
        return {
            "start": self.day(),
            "stop": self.day(null_stop_rate),
            "patient": self.patient(),
            "encounter": self.pick(["e1", "e2", None]),
            "code": self.pick(codes),
            "description": self.pick(DESCRIPTIONS),
        }

    def visit(self) -> dict:
        return {
            "id": self.pick([None] + [f"e{n}" for n in range(25)]),
            "start": self.day(),
            "stop": self.day(0.5),
            "patient": self.patient(),
            "provider": self.pick(["dr-a", "dr-b", "Dr-b", "dr-c", None]),
            "encounterclass": self.pick(
                ["outpatient", " Inpatient", "EMERGENCY", "home", None]
            ),
            "description": self.pick(DESCRIPTIONS),
            "total_claim_cost": self.pick(NUMERIC_STRINGS),
            "payer_coverage": self.pick(NUMERIC_STRINGS),
            "reasoncode": self.pick(DIAGNOSIS_CODES),
        }

    def reading(self) -> dict:
        return {
            "date": self.day(),
            "patient": self.patient(),
            "code": self.pick(
                ["4548-4", "4548-4", " 4548-4", "3016-3", "3016-3", "x-1", None]
            ),
            "description": self.pick(DESCRIPTIONS),
            "value": self.pick(NUMERIC_STRINGS),
            "units": self.pick(["%", " MMOL ", "", None]),
        }

    def note(self) -> str | None:
        sentences = self.random.sample(NOTE_SENTENCES, self.random.randint(0, 5))
        text = "".join(
            sentence + self.pick([". ", ".\n", "\n", ".", ", "])
            for sentence in sentences
        )
        return self.pick([text] * 12 + [None, "Walks daily. " * 4000 + text])

    def spoil(self, fields: dict) -> dict:
        """Randomly drop some fields and give others the wrong JSON type."""
        invalid_values = [
            None,
            "true",
            7,
            0.25,
            True,
            ["x", 1, None],
            [{"value": "9"}],
            {"a": 1},
        ]
        return {
            name: self.pick(invalid_values) if self.sometimes(0.06) else value
            for name, value in fields.items()
            if not self.sometimes(0.03)
        }

    def result(self) -> dict:
        quote = self.pick(NOTE_SENTENCES)
        lab = {
            "loinc_code": "4548-4",
            "value": self.pick([8, 7.5]),
            "units": "%",
            "date": None,
        }
        return self.spoil(
            {
                "has_qualifying_diagnosis": self.sometimes(0.7),
                "qualifying_icd10_codes_found": ["I50.9"],
                "active_medications_mentioned": self.pick(
                    [[], ["NERAPRIL 5", "", "velodolol"]]
                ),
                "medications_explicitly_discontinued": [],
                "lab_values_found": [self.spoil(lab)],
                "has_care_gap": self.sometimes(0.5),
                "gap_reason": self.pick(DESCRIPTIONS),
                "confidence_score": self.pick([0, 0.59, 0.6, 0.89, 0.9, 1, 1.7, -0.2]),
                "evidence_quote": self.pick(
                    [quote, quote, quote.upper() + "\n", " \t", ".*"]
                ),
                "abstractor_notes": "NaN, ] and {braces} are text here",
                "Has_Care_Gap": True,
            }
        )

    def damaged(self, document: dict) -> str:
        """Serialize ``document`` to JSON, deliberately corrupting it 25% of the time."""
        text = json.dumps(document, ensure_ascii=self.sometimes(0.5))
        if self.sometimes(0.75):
            return self.pick([text, text, f" \t{text} \r"])
        return self.pick(
            [
                *[
                    "",
                    "null",
                    "{}",
                    '"{}"',
                    '{"a": NaN}',
                    '{"a": 01}',
                    "{'a': 1}",
                    f"[{text}]",
                ],
                *[text[:-9], f"{text[:-1]},}}", f"Here it is: {text}"],
                *[
                    text + suffix
                    for suffix in (text, f",{text}", " done", "}", "]", ",1]")
                ],
            ]
        )

    def reply(self, index: int) -> dict:
        text = self.damaged(self.result())
        code_blocks = [
            f"```json\n{text}\n```",
            f"\n```{text}``` ok",
            f"```{text}",
            f"```JSON {text}```",
        ]
        return {
            "reply_id": index * 3,
            "note_id": 4 if self.sometimes(1 / 3) else 2 * self.random.randrange(160),
            "model_used": self.pick(["small", "large"]),
            "replied_at": datetime(
                2024, 6, self.random.randint(1, 30), 23, 30, tzinfo=UTC
            ),
            "reply_text": self.pick([text] * 5 + code_blocks + [None]),
            "call_error": self.pick([None] * 12 + ["timed out", ""]),
        }

    def audit_line(self) -> str:
        entry = {
            "audit_id": f"a{self.random.randrange(300)}",
            "patient_id": self.patient(),
            "condition": self.pick(["heart_failure", "heart_failure", "Heart_Failure"]),
            "measure_name": self.pick(
                ["HF_GDMT_GAP", "HF_GDMT_GAP", "SUGAR", "hf_gdmt_gap"]
            ),
            "abstraction_result": self.result(),
            "model_used": self.pick(["small", "large", "unknown"]),
            "abstracted_at": self.pick(
                [self.day()] * 5 + ["2023-11-30T23:59:59Z", "2023-09-01"]
            ),
            "note_length_chars": self.pick([0, 250, 2**40]),
            "error": self.pick([None, None, None, "timed out"]),
        }
        return self.damaged(self.spoil(entry))

    def repeated(self, row_factory, n_rows: int) -> list[dict]:
        rows = [row_factory() for _ in range(n_rows)]
        return rows + self.random.sample(rows, n_rows // 10)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all nine tables with nulls, duplicates, ties, corrupt data and one hot patient ID."""
    generator = _EdgeCaseRowGenerator(seed)
    return {
        "patients": generator.repeated(generator.registration, 240)
        + [{"id": CATCH_ALL_PATIENT_ID}],
        "conditions": generator.repeated(
            lambda: generator.period(DIAGNOSIS_CODES, 0.6), 900
        ),
        "medications": generator.repeated(
            lambda: generator.period(DRUG_CODES, 0.3), 1800
        ),
        "encounters": generator.repeated(generator.visit, 800),
        "observations": generator.repeated(generator.reading, 1500),
        "quality_measures": MEASURES,
        "clinical_notes": [
            {
                "note_id": 2 * n,
                "patient_id": generator.patient(),
                "clinical_note": generator.note(),
            }
            for n in range(150)
        ],
        "model_replies": [generator.reply(n) for n in range(450)],
        "audit_lines": [
            {"line_no": 2 * n, "line": generator.audit_line()} for n in range(500)
        ],
    }
