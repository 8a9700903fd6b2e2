"""Live tables over streams of raw coded records.

Each job stores its table and checkpoint in ``folder`` and resumes from there on restart. Its state
is valid only for the as-of date, measures and patients of its first run, so changing any of them
requires a new folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import broadcast_if_small, alias_columns, create_empty_df
from gapscope.functions.tasks import get_task_slots
from gapscope.measures import Measure
from gapscope.operators.evidence import (
    MEASURE_KEY,
    merge_evidence,
    match_lab_target_readings,
)
from gapscope.operators.history import aggregate_visits
from gapscope.operators.measure_rules import (
    build_diagnosis_evidence,
    build_therapy_evidence,
)
from gapscope.operators.staging import (
    stage_conditions,
    stage_encounters,
    stage_medications,
    stage_observations,
)
from gapscope.sources.filesystem import TASK_COMMIT_OPTIONS, exists
from gapscope.sources.scratch import checkpoint_rows
from gapscope.streaming.live_table import (
    LiveTable,
    start_upsert_stream,
    start_stream,
    get_table_folder,
)
from gapscope.streaming.members import MemberKeyTable

ALERT_KEY = [*MEASURE_KEY, "target_name", "observation_date"]


def track_therapy_gaps(
    conditions: DataFrame,
    medications: DataFrame,
    measures: Sequence[Measure],
    as_of: date,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Open a gap on a diagnosis and close it on a prescription, regardless of arrival order.

    The two streams feed one aggregation; a stream-stream join would keep every record in state.
    """
    evidence_df = merge_evidence(
        MEASURE_KEY,
        build_diagnosis_evidence(stage_conditions(conditions, as_of), measures),
        build_therapy_evidence(stage_medications(medications, as_of), measures),
    )

    def build_gap_status(updates_df: DataFrame) -> DataFrame:
        is_treated = F.isnotnull("last_start_date")
        return updates_df.filter("is_diagnosed").select(
            *MEASURE_KEY,
            *alias_columns(is_treated=is_treated, has_therapy_gap=~is_treated),
            "last_start_date"
        )

    return start_upsert_stream(
        evidence_df, MEASURE_KEY, folder, every, build_gap_status
    )


def track_visits(
    encounters: DataFrame,
    patients: DataFrame,
    as_of: date,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain the visit count, last visit, eligibility and cost of the staged ``patients``."""
    patient_keys = MemberKeyTable(patients.select("patient_id"), folder)
    visit_totals_df = aggregate_visits(stage_encounters(encounters), as_of).select(
        "patient_id",
        "total_encounters",
        "last_encounter_date",
        "encounters_last_12m",
        "has_qualifying_encounter",
        "total_cost",
    )
    return start_upsert_stream(
        visit_totals_df, ["patient_id"], folder, every, patient_keys.among
    )


def raise_lab_alerts(
    observations: DataFrame,
    diagnosed_patients: DataFrame,
    measures: Sequence[Measure],
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Append one alert per diagnosed patient, lab target and day with an off-target reading.

    Duplicates can arrive years late, so no watermark could safely evict deduplication state.
    Instead, each batch is deduplicated against the matching month partitions of the alert table,
    which also makes batch replays idempotent.
    """
    spark = observations.sparkSession
    cohort = MemberKeyTable(diagnosed_patients.select(MEASURE_KEY), folder)
    output_columns = [*ALERT_KEY, "loinc_code", "threshold"]
    date_col = F.col("observation_date")
    breaches_df = (
        match_lab_target_readings(stage_observations(observations), measures)
        .filter("is_breach")
        .select(
            *output_columns, (F.year(date_col) * 100 + F.month(date_col)).alias("month")
        )
    )
    table_path = get_table_folder(folder)
    schema = breaches_df.schema

    def read_alerts() -> DataFrame:
        if not exists(spark, table_path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(table_path)

    def append_new_alerts(batch_df: DataFrame) -> None:
        alerts_df = checkpoint_rows(cohort.among(batch_df.distinct()))
        row_count, months = alerts_df.agg(F.count("*"), F.collect_set("month")).first()
        pruned_df = read_alerts().filter(F.col("month").isin(months))
        existing_df = pruned_df.join(
            broadcast_if_small(alerts_df, row_count), ALERT_KEY, "left_semi"
        )
        # A live batch spans only one or two months, so salt each across its share of the tasks.
        salt = F.pmod(
            F.xxhash64(*ALERT_KEY),
            F.lit(get_task_slots(spark) // max(len(months), 1) or 1),
        )
        new_df = alerts_df.join(existing_df, ALERT_KEY, "left_anti").repartition(
            "month", salt
        )
        new_df.write.options(**TASK_COMMIT_OPTIONS).mode("append").partitionBy(
            "month"
        ).parquet(table_path)

    query = start_stream(breaches_df, append_new_alerts, folder, every)
    return LiveTable(query, lambda: read_alerts().select(output_columns))
