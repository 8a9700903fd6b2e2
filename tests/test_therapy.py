"""Check therapy days covered against a brute-force daily count."""

from datetime import date, timedelta
from itertools import groupby, product

import pytest

from gapscope.measures import DIABETES
from gapscope.operators.staging import stage_records
from gapscope.operators.therapy import compute_therapy_days_covered
from tests.extracts import AS_OF, records

FIRST_DAY = date(2023, 7, 1)


@pytest.mark.parametrize("period", [1, 62, 366])
def test_days_covered_at_period_and_bitmap_boundaries(spark, period):
    def offset_to_date(offset):
        return None if offset is None else str(FIRST_DAY + timedelta(offset))

    boundaries = sorted({-9, 0, 1, 61, 62, 63, 124, period - 1, period, period + 1})
    spans_by_patient = {
        f"{span}": [span, (100, 110)]
        for span in product(boundaries, [*boundaries, None])
    }
    raw = records(
        spark,
        conditions=[
            {"patient": patient, "code": "E11.9"} for patient in spans_by_patient
        ],
        medications=[
            {
                "patient": patient,
                "code": "83367",
                "start": offset_to_date(start),
                "stop": offset_to_date(end),
            }
            for patient, spans in spans_by_patient.items()
            for start, end in spans
        ],
    )
    expected = {}
    for patient, spans in spans_by_patient.items():
        daily_coverage = [
            any(
                start <= offset and (end is None or offset < end)
                for start, end in spans
            )
            for offset in range(period)
        ]
        break_lengths = [
            len(list(run))
            for is_covered, run in groupby(daily_coverage)
            if not is_covered
        ]
        expected[patient] = (sum(daily_coverage), max(break_lengths, default=0))
    last_day = FIRST_DAY + timedelta(period - 1)
    rows = compute_therapy_days_covered(
        stage_records(raw, AS_OF), [DIABETES], FIRST_DAY, last_day
    ).collect()
    assert {
        row.patient_id: (row.covered_days, row.longest_break_days) for row in rows
    } == expected
