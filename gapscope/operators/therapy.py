"""Therapy metrics: time to initiation, days covered and upcoming lapses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.frames import alias_columns, coalesce_zero, union_by_name
from gapscope.functions.rates import pct
from gapscope.measures import Measure
from gapscope.operators.evidence import (
    MEASURE_KEY,
    match_drug_class_prescriptions,
    merge_evidence,
    join_settings,
    match_measure_diagnoses,
    match_measure_prescriptions,
)
from gapscope.operators.measure_rules import (
    build_diagnosis_evidence,
    build_therapy_evidence,
)
from gapscope.records import Records

# Days per coverage bitmask. Uses 62 of a long's 64 bits to avoid overflow.
_DAYS_PER_BITMASK = 62


def find_lapsing_therapy(
    staged: Records, measures: Sequence[Measure], as_of: date, within_days: int = 90
) -> DataFrame:
    """Return diagnosed patients whose therapy lapses within ``within_days`` unless renewed."""
    evidence = merge_evidence(
        MEASURE_KEY,
        build_diagnosis_evidence(staged.conditions, measures),
        build_therapy_evidence(staged.medications, measures),
    )
    lookbacks = [(measure.name, measure.lookback_days) for measure in measures]
    diagnosed = join_settings(
        evidence.filter("is_diagnosed"), "measure_name", lookbacks, "days long"
    )
    days_left = F.datediff("last_start_date", F.lit(as_of)) + F.col("days") + 1
    return diagnosed.filter(days_left <= within_days).select(
        *MEASURE_KEY,
        "last_start_date",
        F.date_add(F.lit(as_of), days_left.cast("int")).alias("lapse_date"),
        days_left.cast("int").alias("days_left"),
    )


def _mask_days_before(day_offset: Column, mask_offset: int, width: int) -> Column:
    """Return a ``width``-day mask from ``mask_offset`` with the days before ``day_offset`` set."""
    num_bits = F.least(F.greatest(day_offset - mask_offset, F.lit(0)), F.lit(width))
    return F.call_function("shiftleft", F.lit(1).cast("long"), num_bits) - 1


def compute_therapy_days_covered(
    staged: Records, measures: Sequence[Measure], first_day: date, last_day: date
) -> DataFrame:
    """Compute the period's days covered and longest break per diagnosed patient and drug class.

    A prescription covers its start date (inclusive) to its end date (exclusive). Each is encoded
    as a bitmap of the period, and overlaps are merged with a bitwise OR, which avoids a sort and
    allows map-side aggregation.
    """
    period_days = (last_day - first_day).days + 1
    mask_ranges = {
        f"days_from_{offset}": (offset, min(_DAYS_PER_BITMASK, period_days - offset))
        for offset in range(0, period_days, _DAYS_PER_BITMASK)
    }
    class_key = [*MEASURE_KEY, "class_name"]

    intervals = match_drug_class_prescriptions(staged.medications, measures).select(
        *class_key,
        F.datediff("med_start_date", F.lit(first_day)).alias("start"),
        F.coalesce(
            F.datediff("med_end_date", F.lit(first_day)), F.lit(period_days)
        ).alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    coverage_masks = intervals.filter(
        (start < F.least(end, F.lit(period_days))) & (end > 0)
    ).select(
        *class_key,
        *[
            (
                _mask_days_before(end, *mask_range)
                - _mask_days_before(start, *mask_range)
            ).alias(name)
            for name, mask_range in mask_ranges.items()
        ],
    )
    drug_classes = [
        (m.name, drug_class.name) for m in measures for drug_class in m.drug_classes
    ]
    diagnosed = join_settings(
        build_diagnosis_evidence(staged.conditions, measures),
        "measure_name",
        drug_classes,
        "class_name string",
    )
    bitmaps = (
        union_by_name([diagnosed, coverage_masks])
        .groupBy(class_key)
        .agg(
            F.bool_or("is_diagnosed").alias("is_diagnosed"),
            *[coalesce_zero(F.bit_or(name)).alias(name) for name in mask_ranges],
        )
        .filter("is_diagnosed")
    )

    covered_days = sum(F.bit_count(name) for name in mask_ranges)
    bit_strings = [
        F.lpad(F.bin(name), width, "0")
        for name, (_, width) in reversed(mask_ranges.items())
    ]
    # Among all-zero strings, the lexicographic maximum is also the longest.
    longest_zero_run = F.length(F.array_max(F.split(F.concat(*bit_strings), "1+")))
    longest_break = F.when(covered_days == 0, period_days).otherwise(longest_zero_run)
    return bitmaps.select(
        *class_key,
        *alias_columns(
            covered_days=covered_days,
            covered_pct=pct(covered_days, F.lit(period_days)),
            longest_break_days=longest_break,
        ),
    )


def compute_therapy_wait_times(
    staged: Records, measures: Sequence[Measure], first_day: date, last_day: date
) -> DataFrame:
    """Compute days to the first qualifying prescription for patients first diagnosed in the period.

    Prescriptions that start before the diagnosis are ignored; ``wait_days`` is null if none remain.
    """
    onsets = (
        match_measure_diagnoses(staged.conditions, measures)
        .groupBy(MEASURE_KEY)
        .agg(
            F.min("condition_start_date").alias("onset"),
            F.bool_or("is_active").alias("active"),
        )
        .filter(F.col("active") & F.col("onset").between(first_day, last_day))
    )
    # The collected set is bounded by the period length, regardless of prescription count.
    start_dates = (
        match_measure_prescriptions(staged.medications, measures)
        .filter(F.col("med_start_date").between(first_day, last_day))
        .groupBy(MEASURE_KEY)
        .agg(F.collect_set("med_start_date").alias("start_days"))
    )
    first_start = F.array_min(F.filter("start_days", lambda day: day >= F.col("onset")))
    return onsets.join(start_dates, MEASURE_KEY, "left").select(
        *MEASURE_KEY, "onset", F.datediff(first_start, "onset").alias("wait_days")
    )


def summarize_time_to_therapy(wait_times: DataFrame) -> DataFrame:
    """Return therapy start counts and the exact median and 90th percentile wait per measure."""
    wait_days = F.col("wait_days")
    patient_count = F.col("count")
    started = F.sum(F.when(wait_days.isNotNull(), patient_count))
    window = Window.partitionBy("measure_name")
    histogram = (
        wait_times.groupBy("measure_name", "wait_days")
        .count()
        .withColumns(
            {
                "all_waits": started.over(window),
                "no_longer": started.over(window.orderBy(wait_days)),
            }
        )
    )

    def wait_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("no_longer") * 100 >= F.col("all_waits") * percent, wait_days)
        )

    return histogram.groupBy("measure_name").agg(
        *alias_columns(
            new_patients=F.sum(patient_count),
            started=coalesce_zero(started),
            started_within_90_days=coalesce_zero(
                F.sum(F.when(wait_days <= 90, patient_count))
            ),
            median_wait_days=wait_percentile(50),
            p90_wait_days=wait_percentile(90),
        )
    )
