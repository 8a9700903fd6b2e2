"""Summaries and samples for manually validating gap results against patients' prescriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.frames import broadcast_if_small, coalesce_zero
from gapscope.operators.summaries import get_gap_column_name
from gapscope.sources.scratch import checkpoint_rows


def summarize_gap_evidence(
    registry: DataFrame, medications: DataFrame, rxnorm_codes: Sequence[str]
) -> DataFrame:
    """Count each gap patient's all-time prescriptions, in total and for ``rxnorm_codes``.

    ``needs_review`` does not imply an error: prescriptions older than the lookback also set it.
    """
    counts = medications.groupBy("patient_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("rxnorm_code").isin(list(rxnorm_codes))).alias("listed"),
    )
    gaps = registry.filter(get_gap_column_name(registry))
    return gaps.join(counts, "patient_id", "left").select(
        "patient_id",
        "gap_reason",
        coalesce_zero("total").alias("total_medications"),
        coalesce_zero("listed").alias("target_medications"),
        (coalesce_zero("listed") > 0).alias("needs_review"),
    )


def sample_gap_patients(
    registry: DataFrame,
    medications: DataFrame,
    patients: int = 1,
    max_rows: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample gap patients and return up to ``max_rows`` latest prescriptions for each.

    Sampling ranks patients by a seeded hash, so it does not depend on row order or partitioning.
    A patient without prescriptions produces one row with null medication columns.
    """
    sample_key = F.xxhash64(F.lit(seed).cast("long"), "patient_id")
    candidates = (
        registry.filter(get_gap_column_name(registry)).select("patient_id").distinct()
    )
    sampled = checkpoint_rows(
        candidates.orderBy(sample_key, "patient_id").limit(patients)
    )
    output_cols = ["rxnorm_code", "medication_name", "is_active", "days_since_start"]
    recency_window = Window.partitionBy("patient_id").orderBy(
        F.asc_nulls_last("days_since_start"), *output_cols
    )
    # Spark applies a row_number limit within each task before it shuffles.
    prescriptions = (
        medications.join(
            broadcast_if_small(sampled, patients), "patient_id", "left_semi"
        )
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= max_rows)
    )
    return sampled.join(prescriptions, "patient_id", "left").select(
        "patient_id", *output_cols
    )
