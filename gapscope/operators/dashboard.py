"""Aggregations for the dashboard pages and the analyst report.

Each table is built from a registry. Rows are first aggregated to counts per category, so windows
and collected lists only hold categories, never patient-level rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gapscope.functions.frames import (
    all_of,
    any_of,
    explode_rows,
    alias_columns,
    coalesce_zero,
    union_by_name,
    tag_matches,
)
from gapscope.functions.rates import pct, pct_or_zero, remaining_pct, rounded_mean
from gapscope.operators.heart_failure import DRUG_CLASS_FLAGS
from gapscope.operators.summaries import build_funnel, get_gap_column_name

# Columns shown in the patient table, if present in the registry.
DISPLAY_COLUMNS = (
    "patient_id",
    "age",
    "gender",
    "race",
    "state",
    "on_beta_blocker",
    "on_ace_arb",
    "has_care_gap",
    "has_gap",
    "gap_reason",
)
# Filter option labels.
ALL = "All"
ALL_PATIENTS = "All Patients"
GAP_ONLY = "Care Gap Only"
ON_GDMT = "On GDMT"


@dataclass(frozen=True)
class RegistryFilter:
    """Filter criteria for the patient table. ``None`` disables a filter."""

    gender: str | None = None
    race: str | None = None
    state: str | None = None
    ages: tuple[int, int] | None = None
    has_gap: bool | None = None

    def predicate(self, gap_col: str) -> Column:
        """Build the filter predicate. Strings must match exactly and the age range is inclusive."""
        filter_values = {
            "gender": self.gender,
            "race": self.race,
            "state": self.state,
            gap_col: self.has_gap,
        }
        predicates = [
            F.col(name) == value
            for name, value in filter_values.items()
            if value is not None
        ]
        if self.ages:
            predicates.append(F.col("age").between(*self.ages))
        return all_of(predicates)


def filter_known_age(registry: DataFrame) -> DataFrame:
    """Drop rows with a null age, as the dashboard's age slider does even in the default view."""
    return registry.filter(F.isnotnull("age"))


def _build_patient_table(registry: DataFrame) -> DataFrame:
    display_cols = [name for name in DISPLAY_COLUMNS if name in registry.columns]
    return filter_known_age(registry).select(display_cols)


def filter_registry(
    registry: DataFrame, selections: Mapping[str, RegistryFilter]
) -> DataFrame:
    """Return the patient table rows matching each named filter, tagged with its ``selection``."""
    gap_col = get_gap_column_name(registry)
    predicates = {
        name: selection.predicate(gap_col) for name, selection in selections.items()
    }
    return tag_matches(
        _build_patient_table(registry).filter(any_of(predicates.values())),
        predicates,
        "selection",
    )


def search_registry(registry: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the patient table rows where any column matches a ``pattern``, ignoring case.

    Patterns are Java regular expressions. Each column is matched separately, and nulls never match.
    """
    patient_table = _build_patient_table(registry)
    string_cols = [F.col(name).cast("string") for name in patient_table.columns]
    predicates = {
        pattern: any_of(col.rlike(f"(?idu){pattern}") for col in string_cols)
        for pattern in patterns
    }
    return tag_matches(patient_table, predicates, "pattern")


def get_registry_facets(registry: DataFrame) -> DataFrame:
    """Return a single row of filter options: genders, races and the age range."""
    return registry.agg(
        F.array_sort(F.collect_set("gender")).alias("genders"),
        F.array_sort(F.collect_set("race")).alias("races"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def build_kpi_cards(registry: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of gender, race and status, including empty ones."""
    has_age = F.isnotnull("age")
    count_predicates = {
        "total_patients": has_age,
        "gap_count": has_age & F.col("has_care_gap"),
        **{flag: has_age & F.col(flag) for flag in DRUG_CLASS_FLAGS},
    }
    group_counts = registry.groupBy("gender", "race", "has_care_gap").agg(
        *[
            F.count_if(predicate).alias(name)
            for name, predicate in count_predicates.items()
        ]
    )

    def explode_filter_options(
        df: DataFrame, genders: Column, races: Column, statuses: list
    ) -> DataFrame:
        no_filter = F.lit([ALL])
        return (
            df.withColumn("gender", F.explode(F.array_union(no_filter, genders)))
            .withColumn("race", F.explode(F.array_union(no_filter, races)))
            .withColumn(
                "status", F.explode(F.array(*map(F.lit, [ALL_PATIENTS, *statuses])))
            )
            .dropna(subset=["gender", "race"])
        )

    status_label = F.when(F.col("has_care_gap"), GAP_ONLY).otherwise(ON_GDMT)
    exploded_counts = explode_filter_options(
        group_counts, F.array("gender"), F.array("race"), [status_label]
    )
    all_combinations = explode_filter_options(
        get_registry_facets(registry),
        F.col("genders"),
        F.col("races"),
        [GAP_ONLY, ON_GDMT],
    )
    filter_cols = ["gender", "race", "status"]
    cards = (
        union_by_name([exploded_counts, all_combinations.select(filter_cols)])
        .groupBy(filter_cols)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in count_predicates])
    )
    gap_rate = pct_or_zero("gap_count", "total_patients")
    return cards.select(
        *filter_cols,
        "total_patients",
        "gap_count",
        *alias_columns(
            treated_count=F.col("total_patients") - F.col("gap_count"),
            gap_rate_pct=gap_rate,
            adherence_pct=remaining_pct(gap_rate),
            beta_blocker_pct=pct_or_zero("on_beta_blocker", "total_patients"),
            ace_arb_pct=pct_or_zero("on_ace_arb", "total_patients"),
        ),
    )


def compute_therapy_coverage(
    registry: DataFrame, flags: Sequence[str] = tuple(DRUG_CLASS_FLAGS)
) -> DataFrame:
    """Count the patients with and without therapy for each ``on_<drug class>`` flag."""
    counts = registry.agg(
        F.count("*").alias("total"), *[F.count_if(flag).alias(flag) for flag in flags]
    )
    return counts.select(
        explode_rows(
            alias_columns(
                drug_class=flag.removeprefix("on_"),
                on_count=F.col(flag),
                missing_count=F.col("total") - F.col(flag),
                on_pct=pct_or_zero(flag, "total"),
            )
            for flag in flags
        )
    )


def count_gap_reasons(registry: DataFrame, gaps_only: bool = True) -> DataFrame:
    """Count patients per reason, ranked most frequent first. A registry has at most four reasons."""
    filtered = registry.filter(get_gap_column_name(registry)) if gaps_only else registry
    counts = filtered.groupBy("gap_reason").agg(F.count("*").alias("patients"))
    entry = F.struct((-F.col("patients")).alias("most_first"), "gap_reason", "patients")
    ranking = counts.agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return ranking.select(F.posexplode("entries").alias("index", "entry")).select(
        "entry.gap_reason", "entry.patients", (F.col("index") + 1).alias("position")
    )


def _group_by_segment(
    registry: DataFrame, segments: Mapping[str, Column], label_col: str
) -> GroupedData:
    """Group the registry by each named segment expression, excluding null segments."""
    labels = explode_rows(
        alias_columns(**{label_col: name}, segment=value)
        for name, value in segments.items()
    )
    return (
        registry.select("*", labels)
        .filter(F.isnotnull("segment"))
        .groupBy(label_col, "segment")
    )


def compute_gap_rate_by_segment(
    registry: DataFrame, dimensions: Sequence[str] = ("gender", "race")
) -> DataFrame:
    """Compute the gap rate for each non-null value of each dimension."""
    total = F.count("*")
    gap_count = F.count_if(get_gap_column_name(registry))
    segments = {name: F.col(name).cast("string") for name in dimensions}
    return _group_by_segment(registry, segments, "dimension").agg(
        *alias_columns(
            gap_count=gap_count, total=total, gap_rate_pct=pct(gap_count, total)
        )
    )


def rank_segments(rates: DataFrame) -> DataFrame:
    """Rank ``compute_gap_rate_by_segment`` rows within each dimension by ascending gap rate."""
    rank_window = Window.partitionBy("dimension").orderBy("gap_rate_pct", "segment")
    return rates.withColumn("position", F.row_number().over(rank_window))


def compute_age_histogram(registry: DataFrame, bins: int = 20) -> DataFrame:
    """Count patients per equal-width age bin and gap status, using two sets of bin edges.

    Bins span all ages when ``edges`` is "shared", and the ages within a gap status when it is "own".
    """
    gap_col = get_gap_column_name(registry)
    age_counts = (
        filter_known_age(registry)
        .groupBy(gap_col, "age")
        .count()
        .withColumn("edges", F.explode(F.lit(["shared", "own"])))
    )
    bounds_window = Window.partitionBy(
        "edges", (F.col("edges") == "own") & F.col(gap_col)
    )
    min_age = F.min("age").over(bounds_window)
    with_bounds = age_counts.withColumns(
        {"low": min_age, "span": F.max("age").over(bounds_window) - min_age}
    )
    bin_index = F.floor(F.try_divide((F.col("age") - F.col("low")) * bins, "span"))
    bin_number = F.least(coalesce_zero(bin_index) + 1, F.lit(bins)).cast("int")

    def get_bin_edge(edge_index: Column) -> Column:
        return F.col("low") + edge_index * F.col("span") / bins

    return with_bounds.groupBy(
        "edges",
        gap_col,
        *alias_columns(
            bin=bin_number,
            bin_low=get_bin_edge(bin_number - 1),
            bin_high=get_bin_edge(bin_number),
        ),
    ).agg(F.sum("count").alias("patients"))


def compute_mean_age_by_status(registry: DataFrame) -> DataFrame:
    """Compute the patient count and mean age, rounded to one decimal, per gap status."""
    return registry.groupBy(get_gap_column_name(registry)).agg(
        *alias_columns(patients=F.count("*"), mean_age=rounded_mean("age"))
    )


def build_care_funnel(registry: DataFrame) -> DataFrame:
    """Count diagnosed, recently seen and fully treated patients. Stages are counted independently.

    If the registry has no qualifying encounter flag, every patient counts as recently seen.
    """
    encounter_col = "has_qualifying_encounter"
    stages = {
        "HF Diagnosed": F.lit(True),
        "Qualifying Encounter": (
            F.col(encounter_col) if encounter_col in registry.columns else F.lit(True)
        ),
        "Receiving Full GDMT": ~F.col(get_gap_column_name(registry)),
    }
    return build_funnel(registry, stages)


def compute_demographic_breakdown(registry: DataFrame) -> DataFrame:
    """Count patients per combination of gender, race and gap status. Nulls form their own groups."""
    groups = registry.groupBy("gender", "race", get_gap_column_name(registry))
    return groups.agg(F.count("*").alias("patients"))


def build_exploration_report(registry: DataFrame) -> DataFrame:
    """Report patient count, gap rate and mean age, overall and by status, reason, gender and race."""
    has_gap = F.col(get_gap_column_name(registry))
    sections = {
        "overall": F.lit("all"),
        "status": F.when(has_gap, "gap").otherwise("treated"),
        "reason": F.col("gap_reason"),
        "gender": F.col("gender"),
        "race": F.col("race"),
    }
    total = F.count("*")
    gap_count = F.count_if(has_gap)
    return _group_by_segment(registry, sections, "section").agg(
        *alias_columns(
            patients=total,
            gap_count=gap_count,
            gap_rate_pct=pct(gap_count, total),
            mean_age=rounded_mean("age"),
        )
    )
