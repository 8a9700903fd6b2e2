"""Detect false-positive gaps caused by record-keeping issues, which should not trigger outreach."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.parsing import readable_day
from gapscope.operators.evidence import MEASURE_KEY
from gapscope.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, join_many_to_one
from gapscope.sources.scratch import materialize_to_parquet


def find_deceased_with_open_gaps(
    gaps: DataFrame, raw_patients: DataFrame, as_of: date
) -> DataFrame:
    """Return the patients from ``aggregate_open_gaps`` who died on or before ``as_of``.

    Registries ignore death dates and deceased patients get no new prescriptions, so they
    accumulate on outreach lists. Uses the earliest parseable death date across all versions of
    the patient record.
    """
    deaths = (
        raw_patients.withColumn("day", readable_day(F.col("deathdate")))
        .filter(F.col("day") <= as_of)
        .groupBy(F.col("id").alias("patient_id"))
        .agg(F.min("day").alias("death_date"))
    )
    return gaps.join(deaths, "patient_id").select(
        "patient_id", "death_date", "gap_count", "gap_measures"
    )


def find_split_chart_gaps(
    diagnosed: DataFrame,
    treated: DataFrame,
    patient_links: DataFrame,
    heavy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Find untreated patients whose prescription is recorded under another id for the same person.

    Takes the outputs of ``get_diagnosed_patients``, ``get_treated_patients`` and
    ``link_duplicate_patients``. ``treated_as`` is the id with the latest qualifying start date,
    with ties broken by the smallest id.
    """
    linked_charts = materialize_to_parquet(
        patient_links.filter(F.col("linked_ids") > 1), "linked-charts"
    )
    latest_first = (-F.unix_date("last_start_date")).alias("latest_first")
    drug_struct = F.struct(
        latest_first, F.col("patient_id").alias("treated_as"), "last_start_date"
    )
    drugs_by_measure = (
        treated.join(linked_charts, "patient_id")
        .groupBy("person_id", "measure_name")
        .agg(F.min(drug_struct).alias("drug"))
        .groupBy("person_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure_name", "drug"))).alias(
                "drugs"
            )
        )
    )
    untreated = diagnosed.join(treated, MEASURE_KEY, "left_anti").join(
        linked_charts, "patient_id"
    )
    hot_keys = find_hot_keys(linked_charts, "person_id", heavy_rows)
    return (
        join_many_to_one(untreated, drugs_by_measure, "person_id", "inner", hot_keys)
        .withColumn("drug", F.try_element_at("drugs", "measure_name"))
        .dropna(subset="drug")
        .select(*MEASURE_KEY, "person_id", "drug.treated_as", "drug.last_start_date")
    )
