"""Adjusted odds ratios of a care gap by age, gender and race.

Patients with identical covariates contribute equally to the likelihood. Spark therefore aggregates
each registry to counts per covariate pattern, and the regression is fitted exactly on those counts.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.tasks import register_module_by_value

register_module_by_value(__name__)

# The reference patient is a white male of this age.
BASELINE_AGE = 65
BASELINE_RACE = "WHITE"
NAMED_RACES = ("BLACK", "ASIAN", "NATIVE")

_ODDS_SCHEMA = "quality_measure string, term string, odds_ratio double, patients bigint"
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-11


def _regression_terms() -> dict[str, Column]:
    race = F.col("race")
    return {
        "intercept": F.lit(1),
        "age_decade": (F.col("age") - BASELINE_AGE) / 10,
        "female": F.col("gender") == "F",
        **{f"race_{name.lower()}": race == name for name in NAMED_RACES},
        "race_other": ~race.isin(BASELINE_RACE, *NAMED_RACES),
    }


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Minimise summed log loss plus an L2 penalty using Newton's method.

    The penalty is half the sum of squared coefficients, excluding the intercept.
    """
    penalty = np.ones(design.shape[1])
    penalty[0] = 0.0

    def loss(beta: np.ndarray) -> float:
        logit = design @ beta
        return trials @ np.logaddexp(0, logit) - events @ logit + penalty @ beta**2 / 2

    beta = np.zeros_like(penalty)
    for _ in range(_MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (trials * probs - events) + penalty * beta
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(beta - step) > loss(beta) * (1 + _TOLERANCE):
            step /= 2
        beta -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return beta


def adjusted_gap_odds(registry: DataFrame) -> DataFrame:
    """Return the odds ratio of each logistic regression term, for measures with both outcomes.

    Only patients with a known age and race and a gender of M or F are included. A small ridge
    penalty keeps the estimates finite when everyone in a small group has the same outcome.
    """
    terms = _regression_terms()
    term_names = list(terms)

    def fit_measure(strata: pd.DataFrame) -> pd.DataFrame:
        strata = strata.sort_values(term_names)
        trials = strata["patients"].to_numpy(float)
        events = strata["gaps"].to_numpy(float)
        if events.sum() in (0, trials.sum()):
            return pd.DataFrame()
        beta = _fit_ridge_logistic(strata[term_names].to_numpy(float), trials, events)
        return pd.DataFrame(
            {
                "quality_measure": strata["quality_measure"].iloc[0],
                "term": term_names,
                "odds_ratio": np.exp(beta),
                "patients": strata["patients"].sum(),
            }
        )

    strata = (
        registry.dropna(subset=["age", "race"])
        .where(F.col("gender").isin("M", "F"))
        .withColumns({name: term.cast("double") for name, term in terms.items()})
        .groupBy("quality_measure", *term_names)
        .agg(F.count("*").alias("patients"), F.count_if("has_gap").alias("gaps"))
    )
    return strata.groupBy("quality_measure").applyInPandas(fit_measure, _ODDS_SCHEMA)
