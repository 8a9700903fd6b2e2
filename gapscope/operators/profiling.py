"""Data profiling of staged tables, for sizing new measures and choosing thresholds.

Profiles use mergeable sketches, so even a heavily skewed code shuffles a few kilobytes per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import alias_columns, union_by_name
from gapscope.functions.text import coalesce_empty
from gapscope.records import Records

# Maps each staged table to its (code column, date column).
CODED_TABLES = {
    "conditions": ("icd10_code", "condition_start_date"),
    "medications": ("rxnorm_code", "med_start_date"),
    "observations": ("loinc_code", "observation_date"),
}
PERCENTILES = (5, 25, 50, 75, 95)


def approx_code_prevalence(staged: Records, lg_config_k: int = 13) -> DataFrame:
    """Count records and estimate distinct patients per code, by year and overall ("all").

    The default HyperLogLog sketch size gives a standard error of about 1%.
    """
    records = union_by_name(
        staged[table].select(
            alias_columns(
                source=table,
                code=F.col(code_col),
                year=F.year(date_col),
                # Hash the id because sketches skip empty strings, which are valid patient ids.
                patient=F.xxhash64("patient_id"),
            )
        )
        for table, (code_col, date_col) in CODED_TABLES.items()
    )
    yearly = records.groupBy("source", "code", "year").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("patient", lg_config_k).alias("patients"),
    )
    periods = F.array(F.lit("all"), F.lpad(F.col("year").cast("string"), 4, "0"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("patients"))
    return (
        yearly.withColumn("period", F.explode(periods))
        .dropna(subset="period")
        .groupBy("source", "code", "period")
        .agg(
            *alias_columns(
                records=F.sum("records"),
                approx_patients=F.least(estimate, F.sum("records")),
            )
        )
    )


def approx_lab_percentiles(observations: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute the exact count and range, and approximate percentiles, per lab test and unit.

    Percentiles have a relative rank error of 1/``accuracy``. A test reported in two units produces
    two rows with very different values.
    """
    value_col = "observation_value_numeric"
    fractions = [percent / 100 for percent in PERCENTILES]
    stats = observations.groupBy(
        "loinc_code", coalesce_empty("units").alias("units")
    ).agg(
        F.count(value_col).alias("readings"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.percentile_approx(value_col, fractions, accuracy).alias("percentiles"),
    )
    estimates = {
        f"p{percent:02d}": F.col("percentiles")[index]
        for index, percent in enumerate(PERCENTILES)
    }
    return (
        stats.filter(F.col("readings") > 0).withColumns(estimates).drop("percentiles")
    )
