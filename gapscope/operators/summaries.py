"""Summary counts and rates for the registries."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import explode_rows, alias_columns
from gapscope.functions.rates import pct, pct_or_zero, remaining_pct


def get_gap_column_name(registry: DataFrame) -> str:
    """Return the name of the gap flag column, which varies by registry definition."""
    return "has_care_gap" if "has_care_gap" in registry.columns else "has_gap"


def quality_summary(registry: DataFrame, as_of: date) -> DataFrame:
    """Summarize the all-classes registry in one row. Rates are null if it is empty."""
    total = F.count("*")
    return registry.agg(
        *alias_columns(
            total_patients_in_cohort=total,
            patients_on_full_gdmt=F.count_if("on_full_gdmt"),
            patients_with_gap=F.count_if("has_care_gap"),
            missing_beta_blocker_count=F.count_if("missing_beta_blocker"),
            missing_ace_arb_count=F.count_if("missing_ace_arb"),
            on_beta_blocker_count=F.count_if("on_beta_blocker"),
            on_ace_arb_count=F.count_if("on_ace_arb"),
            gap_rate_pct=pct(F.count_if("has_care_gap"), total),
            gdmt_adherence_pct=pct(F.count_if("on_full_gdmt"), total),
            beta_blocker_rate_pct=pct(F.count_if("on_beta_blocker"), total),
            ace_arb_rate_pct=pct(F.count_if("on_ace_arb"), total),
            male_patients=F.count_if(F.col("gender") == "M"),
            female_patients=F.count_if(F.col("gender") == "F"),
            avg_patient_age=F.avg("age"),
            as_of_date=as_of,
        )
    )


def summarize_measures(registry: DataFrame) -> DataFrame:
    """Count patients with and without a gap for each measure in the lenient registry."""
    total = F.count("*")
    gaps = F.count_if("has_care_gap")
    return registry.groupBy("quality_measure", "condition").agg(
        *alias_columns(
            total_patients=total,
            patients_with_gap=gaps,
            patients_on_gdmt=total - gaps,
            gap_rate_pct=pct(gaps, total),
            gdmt_adherence_pct=pct(total - gaps, total),
        )
    )


def compute_measure_rates(registry: DataFrame, as_of: date) -> DataFrame:
    """Compute gap and adherence rates for each configured measure that has patients.

    Adherence is the percentage of patients treated. A treated patient who breaches a lab target also
    has a gap, so the two rates can sum to more than 100.
    """
    total = F.count("*")
    treated = F.count_if("is_treated")
    gaps = F.count_if("has_gap")
    return registry.groupBy("condition", "quality_measure").agg(
        *alias_columns(
            denominator=total,
            numerator=treated,
            gap_count=gaps,
            gap_rate_pct=pct(gaps, total),
            adherence_pct=pct(treated, total),
            as_of_date=as_of,
        )
    )


def summarize_active_therapy(registry: DataFrame, as_of: date) -> DataFrame:
    """Return a one-row summary of the registry that counts only active prescriptions."""
    total = F.count("*")
    treated = F.count_if("is_receiving_gdmt")
    gaps = F.count_if("has_care_gap")
    return registry.agg(
        *alias_columns(
            total_patients=total,
            diagnosed_patients=F.count_if("has_hf_diagnosis"),
            patients_on_gdmt=treated,
            patients_with_gap=gaps,
            gap_rate_pct=pct(gaps, total),
            gdmt_adherence_pct=pct(treated, total),
            as_of_date=as_of,
        )
    )


def compute_headline_kpis(registry: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total, treated and gap counts and rates for any registry, overall or per group.

    Here adherence is 100 minus the gap rate, and an empty registry has a gap rate of 0.
    """
    total = F.count("*")
    gaps = F.count_if(get_gap_column_name(registry))
    treated = (
        F.count_if("is_treated") if "is_treated" in registry.columns else total - gaps
    )
    gap_rate = pct_or_zero(gaps, total)
    return registry.groupBy(*by).agg(
        *alias_columns(
            total_patients=total,
            treated_count=treated,
            gap_count=gaps,
            gap_rate_pct=gap_rate,
            adherence_pct=remaining_pct(gap_rate),
        )
    )


def build_funnel(patients: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count patients matching each stage's predicate, also as a percentage of the first stage."""
    counts_df = patients.agg(F.array(*map(F.count_if, stages.values())).alias("counts"))
    stage_counts = F.col("counts")
    return counts_df.select(
        explode_rows(
            alias_columns(
                stage_no=index + 1,
                stage=stage,
                patients=stage_counts[index],
                pct_of_first=pct(stage_counts[index], stage_counts[0]),
            )
            for index, stage in enumerate(stages)
        )
    )
