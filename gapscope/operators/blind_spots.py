"""Detection of care gaps that the registry misses by evaluating patients only on the as-of date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import days_since
from gapscope.functions.frames import explode_rows, is_true, alias_columns
from gapscope.measures import Measure
from gapscope.operators.evidence import (
    MEASURE_KEY,
    merge_evidence,
    join_settings,
    match_measure_diagnoses,
    match_measure_prescriptions,
    match_lab_target_readings,
)
from gapscope.operators.measure_rules import (
    build_diagnosis_evidence,
    build_therapy_evidence,
)
from gapscope.records import Records


def find_missed_opportunity_visits(
    staged: Records, measures: Sequence[Measure], start_date: date, end_date: date
) -> DataFrame:
    """Find visit dates in the range on which a patient had an active diagnosis but was untreated.

    ``previous_start`` and ``next_start`` are the nearest start dates of a listed drug before and
    after the visit. Records are pre-aggregated by date to bound the size of each patient's arrays.
    """
    drug_measures = [measure for measure in measures if measure.drug_codes]
    diagnoses = match_measure_diagnoses(staged.conditions, drug_measures).select(
        *MEASURE_KEY,
        F.greatest("condition_start_date", F.lit(start_date)).alias("day"),
        F.coalesce("condition_end_date", F.lit(date.max)).alias("diagnosed_until"),
    )
    prescription_starts = match_measure_prescriptions(
        staged.medications, drug_measures
    ).select(*MEASURE_KEY, *alias_columns(day=F.col("med_start_date"), is_start=True))
    diagnosis_interval = F.when(
        F.col("diagnosed_until") > F.col("day"), F.struct("day", "diagnosed_until")
    )
    histories = (
        merge_evidence([*MEASURE_KEY, "day"], diagnoses, prescription_starts)
        .groupBy(MEASURE_KEY)
        .agg(
            F.collect_list(diagnosis_interval).alias("spells"),
            F.collect_list(F.when(F.col("is_start"), F.col("day"))).alias("starts"),
        )
        .filter(F.size("spells") > 0)
    )
    visits = (
        staged.encounters.filter(F.col("encounter_date").between(start_date, end_date))
        .groupBy("patient_id", F.col("encounter_date").alias("visit_date"))
        .agg(F.count_distinct("encounter_id").alias("visits"))
    )

    visit_date = F.col("visit_date")
    lookbacks = [(m.name, m.lookback_days) for m in drug_measures]
    is_diagnosed = F.exists(
        "spells",
        lambda s: (s["day"] <= visit_date) & (visit_date < s["diagnosed_until"]),
    )
    is_treated = F.exists(
        "starts",
        lambda start: days_since(start, visit_date).between(0, F.col("lookback_days")),
    )
    histories_with_lookback = join_settings(
        histories, "measure_name", lookbacks, "lookback_days int"
    )
    return (
        histories_with_lookback.join(visits, "patient_id")
        .filter(is_diagnosed & ~is_treated)
        .select(
            *MEASURE_KEY,
            "visit_date",
            "visits",
            F.array_max(F.filter("starts", lambda start: start < visit_date)).alias(
                "previous_start"
            ),
            F.array_min(F.filter("starts", lambda start: start > visit_date)).alias(
                "next_start"
            ),
        )
    )


def find_overdue_lab_tests(
    staged: Records, measures: Sequence[Measure], as_of: date
) -> DataFrame:
    """Find diagnosed patients with no numeric result in the lookback window, per measure and test.

    A missing result cannot breach a lab target, so ``passes_as_no_gap`` flags patients the registry
    reports as having no gap. ``reason`` is "unusable_result" (recent but non-numeric), "lapsed"
    (older than the lookback window) or "no_result".
    """
    lab_measures = [measure for measure in measures if measure.lab_targets]
    loinc_codes_by_measure = {
        m.name: sorted({target.loinc_code for target in m.lab_targets})
        for m in lab_measures
    }
    test_indices = range(max(map(len, loinc_codes_by_measure.values()), default=1))

    def with_test_codes(df: DataFrame) -> DataFrame:
        return join_settings(
            df,
            "measure_name",
            list(loinc_codes_by_measure.items()),
            "tests array<string>",
        )

    observation_date = F.col("observation_date")
    is_recent = days_since(observation_date, as_of) <= F.col("lookback_days")
    is_numeric = F.isnotnull("observation_value_numeric")

    def build_evidence_columns(index: int) -> list[Column]:
        """Pivot one test's evidence into columns so a measure's tests share one row and shuffle."""
        matches_test = F.col("loinc_code") == F.get("tests", index)
        return [
            F.when(matches_test & is_numeric, observation_date).alias(
                f"last_result_{index}"
            ),
            F.when(matches_test & is_recent, is_numeric).alias(
                f"recent_is_usable_{index}"
            ),
        ]

    readings = with_test_codes(
        match_lab_target_readings(staged.observations, lab_measures)
    ).select(
        *MEASURE_KEY,
        (is_recent & F.col("is_breach")).alias("is_off_target"),
        *[column for index in test_indices for column in build_evidence_columns(index)],
    )
    evidence = merge_evidence(
        MEASURE_KEY,
        build_diagnosis_evidence(staged.conditions, lab_measures),
        build_therapy_evidence(staged.medications, lab_measures),
        readings,
    )
    per_test = with_test_codes(evidence.filter("is_diagnosed")).select(
        "*",
        explode_rows(
            alias_columns(
                loinc_code=F.get("tests", index),
                last_result_date=F.col(f"last_result_{index}"),
                recent_is_usable=F.col(f"recent_is_usable_{index}"),
            )
            for index in test_indices
        ),
    )
    reason = (
        F.when(F.isnotnull("recent_is_usable"), "unusable_result")
        .when(F.isnotnull("last_result_date"), "lapsed")
        .otherwise("no_result")
    )
    passes_as_no_gap = F.isnotnull("last_start_date") & ~is_true("is_off_target")
    return per_test.filter(
        F.isnotnull("loinc_code") & ~is_true("recent_is_usable")
    ).select(
        *MEASURE_KEY,
        "loinc_code",
        "last_result_date",
        *alias_columns(reason=reason, passes_as_no_gap=passes_as_no_gap),
    )
