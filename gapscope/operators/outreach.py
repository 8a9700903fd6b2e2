"""Outreach lists, provider attribution and utilization metrics for the all-measure registry."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.dates import year_before
from gapscope.functions.frames import broadcast_if_small, alias_columns, coalesce_zero
from gapscope.functions.parsing import readable_day
from gapscope.functions.rates import pct
from gapscope.operators.history import aggregate_visits
from gapscope.operators.numbering import add_distributed_row_number
from gapscope.operators.summaries import get_gap_column_name
from gapscope.records import Records
from gapscope.sources.scratch import checkpoint_rows

UNATTRIBUTED = "unattributed"


def outreach_sort_order(registry: DataFrame) -> list[Column]:
    """Return the outreach sort order: patients with a gap first, then by id."""
    return [F.desc(get_gap_column_name(registry)), F.asc_nulls_last("patient_id")]


def build_outreach_list(registry: DataFrame) -> DataFrame:
    """Number all registry rows in outreach order within each measure."""
    output_cols = ["patient_id", "has_gap", "gap_reason"]
    numbered = add_distributed_row_number(
        registry.select("quality_measure", *output_cols),
        ["quality_measure"],
        outreach_sort_order(registry),
        "position",
    )
    return numbered.select("quality_measure", "position", *output_cols)


def preview_outreach_list(registry: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of any registry in outreach order, without a full sort."""
    return registry.orderBy(outreach_sort_order(registry)).limit(limit)


def aggregate_open_gaps(registry: DataFrame) -> DataFrame:
    """Return one row per patient with any gap, with counts and the affected measure names."""
    per_patient = registry.groupBy("patient_id").agg(
        *alias_columns(
            measure_count=F.count("*"),
            gap_count=F.count_if("has_gap"),
            untreated_count=F.count_if(~F.col("is_treated")),
            gap_measures=F.sort_array(
                F.collect_list(F.when(F.col("has_gap"), F.col("quality_measure")))
            ),
        )
    )
    return per_patient.filter(F.col("gap_count") > 0)


def compute_patient_gap_burden(
    registry: DataFrame, encounters: DataFrame, as_of: date
) -> DataFrame:
    """Join ``aggregate_open_gaps`` output to the latest visit date on or before ``as_of``.

    Gaps are grouped by patient so that one contact can address all of them.
    """
    last_visits = (
        encounters.filter(F.col("encounter_date") <= as_of)
        .groupBy("patient_id")
        .agg(F.max("encounter_date").alias("last_seen"))
    )
    return aggregate_open_gaps(registry).join(last_visits, "patient_id", "left")


def attribute_providers(raw_encounters: DataFrame, as_of: date) -> DataFrame:
    """Attribute each patient to the provider with most distinct visits in the year to ``as_of``.

    Ties are broken by most recent visit, then by smallest provider id.
    """
    visits = (
        raw_encounters.dropna(subset=["id", "patient", "provider"])
        .withColumn("day", readable_day(F.col("start")))
        .filter(F.col("day").between(F.date_add(year_before(as_of), 1), as_of))
        .groupBy("patient", "provider", "id")
        .agg(F.max("day").alias("day"))
    )
    per_provider = visits.groupBy("patient", "provider").agg(
        (-F.count("*")).alias("most_first"),
        (-F.unix_date(F.max("day"))).alias("latest_first"),
    )
    top_provider = F.min(F.struct("most_first", "latest_first", "provider"))
    return per_provider.groupBy(F.col("patient").alias("patient_id")).agg(
        top_provider["provider"].alias("provider")
    )


def build_provider_gap_scorecard(
    registry: DataFrame, providers: DataFrame
) -> DataFrame:
    """Rank attributed providers by ascending gap rate within each measure. Ties share a rank.

    Unattributed patients form one unranked row per measure. There can be many providers but only
    1,001 distinct rounded rates, so ranks are computed from provider counts per rate.
    """
    total, gaps = F.count("*"), F.count_if("has_gap")
    scores = checkpoint_rows(
        registry.join(providers, "patient_id", "left")
        .groupBy("quality_measure", "provider")
        .agg(
            *alias_columns(
                patients=total, gap_count=gaps, gap_rate_pct=pct(gaps, total)
            )
        )
    )
    rate_key = ["quality_measure", "gap_rate_pct"]
    counts = scores.groupBy(rate_key).agg(F.count("provider").alias("tied"))
    running_total = F.sum("tied").over(
        Window.partitionBy("quality_measure").orderBy("gap_rate_pct")
    )
    ranks = checkpoint_rows(
        counts.select(*rate_key, (running_total - F.col("tied") + 1).alias("rank"))
    )
    return scores.join(broadcast_if_small(ranks, ranks.count()), rate_key).select(
        "quality_measure",
        F.coalesce("provider", F.lit(UNATTRIBUTED)).alias("provider"),
        "patients",
        "gap_count",
        "gap_rate_pct",
        F.when(F.isnotnull("provider"), F.col("rank").cast("int")).alias("rate_rank"),
    )


def compute_utilization_by_gap_status(
    registry: DataFrame, staged: Records, as_of: date
) -> DataFrame:
    """Aggregate registered patients' all-time visits and claim costs by measure and gap status."""
    count_cols = ("total_encounters", "ed_count", "inpatient_count")
    cost = coalesce_zero(F.sum("total_cost")).cast("decimal(28,2)")
    return (
        registry.join(staged.patients, "patient_id", "left_semi")
        .join(aggregate_visits(staged.encounters, as_of), "patient_id", "left")
        .groupBy("quality_measure", "has_gap")
        .agg(
            *alias_columns(
                patients=F.count("*"),
                **{name: coalesce_zero(F.sum(name)) for name in count_cols},
                total_cost=cost,
                cost_per_patient=cost.cast("double") / F.count("*"),
            )
        )
    )
