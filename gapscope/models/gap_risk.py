"""Prediction of future care gaps for patients who currently have none.

A gap opens when the latest prescription falls outside the lookback window without a renewal, or
when a lab reading crosses its threshold. The features therefore capture renewal patterns and the
margin between readings and their thresholds.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import days_since, is_open
from gapscope.functions.frames import is_true, alias_columns, union_by_name
from gapscope.measures import Measure
from gapscope.models.token_model import fit_token_model
from gapscope.operators.evidence import (
    MEASURE_KEY,
    match_measure_diagnoses,
    match_measure_prescriptions,
    match_lab_target_readings,
)
from gapscope.operators.measure_registry import REGISTRY_KEY
from gapscope.records import Records
from gapscope.sources.scratch import materialize_to_parquet

_DAYS_PER_YEAR = 365


def _build_events(staged: Records, measures: Sequence[Measure]) -> DataFrame:
    """Union each measure's diagnoses, prescriptions and lab readings into one dated event table."""
    diagnoses = match_measure_diagnoses(staged.conditions, measures).select(
        *MEASURE_KEY,
        *alias_columns(
            is_diagnosis=True,
            day=F.col("condition_start_date"),
            end=F.col("condition_end_date"),
        ),
    )
    prescriptions = match_measure_prescriptions(staged.medications, measures).select(
        *MEASURE_KEY,
        *alias_columns(
            is_drug=True, day=F.col("med_start_date"), end=F.col("med_end_date")
        ),
        "lookback_days",
    )
    headroom = F.col("threshold") - F.col("observation_value_numeric")
    margin = F.when(F.col("is_ceiling"), headroom).otherwise(-headroom)
    readings = match_lab_target_readings(staged.observations, measures).select(
        *MEASURE_KEY,
        *alias_columns(
            day=F.col("observation_date"),
            margin=F.try_divide(margin, F.abs("threshold")),
        ),
        "is_breach",
        "lookback_days",
    )
    return union_by_name([diagnoses, prescriptions, readings])


def _has_gap(as_of: date) -> Column:
    """Aggregate events into the gap status on ``as_of``; null for patients not in the registry."""
    days_ago = days_since("day", as_of)
    in_lookback = days_ago.between(0, F.col("lookback_days"))
    diagnosed = (
        F.col("is_diagnosis") & ~is_true(days_ago < 0) & is_open(F.col("end"), as_of)
    )
    treated = is_true(F.bool_or(F.col("is_drug") & in_lookback))
    off_target = is_true(F.bool_or(F.col("is_breach") & in_lookback))
    return F.when(F.bool_or(diagnosed), ~treated | off_target)


def _history_features(as_of: date) -> Column:
    """Aggregate events dated on or before ``as_of`` into a struct of point-in-time features."""
    days_ago = days_since("day", as_of)
    is_drug = F.col("is_drug")
    prescribed = is_drug & (days_ago >= 0)
    in_past_year = days_ago.between(0, _DAYS_PER_YEAR)
    features = alias_columns(
        last_started_ago=F.min(F.when(prescribed, days_ago)),
        supply_ended_ago=days_since(F.max(F.when(prescribed, F.col("end"))), as_of),
        recent_starts=F.count_if(is_drug & in_past_year),
        earlier_starts=F.count_if(
            is_drug & days_ago.between(_DAYS_PER_YEAR + 1, 2 * _DAYS_PER_YEAR)
        ),
        recent_readings=F.count_if(F.isnotnull("is_breach") & in_past_year),
        recent_margin=F.min(F.when(in_past_year, F.col("margin"))),
        earlier_breaches=F.count_if(
            F.col("is_breach") & days_ago.between(0, 2 * _DAYS_PER_YEAR)
        ),
    )
    return F.struct(*features)


def _tokens(history: Column, horizon_days: int) -> Column:
    """Encode a patient's history as bucketed feature tokens.

    Renewal patterns matter mainly when the latest prescription lapses within the horizon.
    """

    def bucketize(field: str, *edges: float) -> Column:
        bucket = sum((history[field] >= edge).cast("int") for edge in edges)
        return F.coalesce(bucket.cast("string"), F.lit("none"))

    measure = F.col("quality_measure")
    lapses = (history["last_started_ago"] + horizon_days > F.col("lookback_days")).cast(
        "string"
    )
    features = {
        "lapses": [lapses],
        "measure": [measure, lapses],
        "last_start": [
            lapses,
            bucketize("last_started_ago", 60, 120, 180, 240, 300, 450),
        ],
        "supply": [lapses, bucketize("supply_ended_ago", -60, 0, 30, 90)],
        "renewals": [lapses, bucketize("recent_starts", 2, 3, 5)],
        "earlier_renewals": [lapses, bucketize("earlier_starts", 1, 2, 4)],
        "readings": [bucketize("recent_readings", 1, 2, 4, 8)],
        "margin": [measure, bucketize("recent_margin", 0.03, 0.06, 0.12, 0.25)],
        "earlier_breaches": [
            bucketize("earlier_breaches", 1, 2),
            bucketize("recent_readings", 1),
        ],
    }
    return F.array(
        *[F.concat_ws("|", F.lit(name), *parts) for name, parts in features.items()]
    )


def backtest_gap_risk(
    staged: Records,
    measures: Sequence[Measure],
    train_date: date,
    score_date: date,
    eval_date: date,
) -> DataFrame:
    """Return predicted ``risk`` and actual ``later_gap`` for patients gap-free on ``score_date``.

    The model is trained on patients with no gap on ``train_date``, labelled with their gap status
    on ``score_date``. Features use only records dated on or before each example's as-of date.
    ``later_gap`` is the gap status on ``eval_date``, or null if the patient has left the registry,
    and is never passed to the model.

    Gap statuses and features for all three dates are computed in one scan and one shuffle.
    """
    per_patient = (
        _build_events(staged, measures)
        .groupBy(F.col("measure_name").alias("quality_measure"), "patient_id")
        .agg(
            *alias_columns(
                lookback_days=F.max("lookback_days"),
                earlier_gap=_has_gap(train_date),
                earlier_history=_history_features(train_date),
                gap=_has_gap(score_date),
                history=_history_features(score_date),
                later_gap=_has_gap(eval_date),
            )
        )
    )
    cases = materialize_to_parquet(
        per_patient.filter(~F.col("earlier_gap") | ~F.col("gap")), "risk-cases"
    )

    def build_tokens(history_col: str, as_of: date, outcome_date: date) -> Column:
        return _tokens(F.col(history_col), (outcome_date - as_of).days).alias("tokens")

    # Many patients share the same bucketed features, so train on weighted distinct patterns.
    examples = (
        cases.filter(~F.col("earlier_gap") & F.isnotnull("gap"))
        .groupBy(
            build_tokens("earlier_history", train_date, score_date),
            F.col("gap").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
    )
    model = fit_token_model(examples, hash_bits=14, penalty=2.0)
    to_score = cases.filter(~F.col("gap")).select(
        *REGISTRY_KEY, build_tokens("history", score_date, eval_date), "later_gap"
    )
    return model.score(to_score, "risk").select(*REGISTRY_KEY, "risk", "later_gap")
