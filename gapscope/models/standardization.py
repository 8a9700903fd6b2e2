"""Gap rates made comparable across measures by raking each cohort to a reference population.

Patients with the same age band, gender and race always get the same weight. Spark therefore
aggregates each cohort into these strata, and raking iterates only over the aggregated counts.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscope.functions.tasks import register_module_by_value

register_module_by_value(__name__)

# Inclusive lower bound of each age band except the youngest.
AGE_BAND_STARTS = (45, 65, 75)
_MARGIN_COLUMNS = ("age_band", "gender", "race")
_RATES_SCHEMA = (
    "quality_measure string, patients bigint, crude_gap_rate double, "
    "standardized_gap_rate double, effective_patients double"
)


def _assign_strata(patients: DataFrame) -> DataFrame:
    age_band = sum((F.col("age") >= start).cast("int") for start in AGE_BAND_STARTS)
    return patients.dropna(subset=["age", "gender", "race"]).withColumn(
        "age_band", age_band
    )


def _rake_weights(strata: pd.DataFrame, iterations: int) -> pd.DataFrame:
    """Compute a cohort's gap rates using iterative proportional fitting to population margins."""
    patients = strata["patients"].to_numpy(float)
    gaps = strata["gaps"].to_numpy(float)
    margins = [
        (pd.factorize(strata[name])[0], strata[f"population_{name}"].to_numpy(float))
        for name in _MARGIN_COLUMNS
    ]
    weights = np.ones(len(strata))
    for _ in range(iterations):
        for category, target in margins:
            weights *= target / np.bincount(category, weights * patients)[category]
    total_weight = weights @ patients
    return pd.DataFrame(
        {
            "quality_measure": [strata["quality_measure"].iloc[0]],
            "patients": [strata["patients"].sum()],
            "crude_gap_rate": [gaps.sum() / patients.sum()],
            "standardized_gap_rate": [weights @ gaps / total_weight],
            "effective_patients": [total_weight**2 / (weights**2 @ patients)],
        }
    )


def compute_standardized_gap_rates(
    registry: DataFrame, patients: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each measure's crude gap rate and its rate standardised to all staged ``patients``.

    Patients with an unknown age, gender or race are excluded. ``effective_patients`` is Kish's
    effective sample size, which reflects the precision lost to weighting.
    """
    population = _assign_strata(patients).groupBy(*_MARGIN_COLUMNS).count()
    targets = population.select(
        *_MARGIN_COLUMNS,
        *[
            F.sum("count").over(Window.partitionBy(name)).alias(f"population_{name}")
            for name in _MARGIN_COLUMNS
        ],
    )
    cohorts = (
        _assign_strata(registry)
        .groupBy("quality_measure", *_MARGIN_COLUMNS)
        .agg(F.count("*").alias("patients"), F.count_if("has_gap").alias("gaps"))
    )

    def rake_cohort(strata: pd.DataFrame) -> pd.DataFrame:
        return _rake_weights(strata.sort_values(list(_MARGIN_COLUMNS)), iterations)

    strata = cohorts.join(targets, list(_MARGIN_COLUMNS))
    return strata.groupBy("quality_measure").applyInPandas(rake_cohort, _RATES_SCHEMA)
