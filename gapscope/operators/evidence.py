"""Evidence aggregation and code lookups shared by all gap definitions.

Each source table is projected to narrow *evidence* rows: a key and a signal such as a diagnosis
flag or a drug start date. ``merge_evidence`` unions them and takes the maximum of each signal per
key. This needs one shuffle regardless of the number of tables and measures, and map-side
aggregation prevents skew from patients with many records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import (
    broadcast_if_small,
    create_literal_df,
    union_by_name,
)
from gapscope.measures import Measure

MEASURE_KEY = ["measure_name", "patient_id"]


def merge_evidence(keys: Sequence[str], *evidence: DataFrame) -> DataFrame:
    """Return one row per key with the maximum of every other column, or null if it has no value."""
    unioned = union_by_name(evidence)
    signal_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in signal_cols]
    )


def join_settings(
    df: DataFrame, join_key: str, settings: Sequence[tuple], ddl: str
) -> DataFrame:
    """Join configuration values, given as tuples whose first element is the string join key."""
    lookup = create_literal_df(df.sparkSession, settings, f"{join_key} string, {ddl}")
    return df.join(broadcast_if_small(lookup, len(settings)), join_key)


def _join_code_lookup(
    records: DataFrame, code_col: str, lookup_rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Join records to lookup rows by code. Filtering on the codes enables predicate pushdown."""
    codes = sorted({row[0] for row in lookup_rows})
    return join_settings(
        records.filter(F.col(code_col).isin(codes)), code_col, lookup_rows, ddl
    )


def match_measure_diagnoses(
    conditions: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Return one row per staged diagnosis and matching measure, adding ``measure_name``."""
    lookup_rows = [
        (code, measure.name) for measure in measures for code in measure.diagnosis_codes
    ]
    return _join_code_lookup(
        conditions, "icd10_code", lookup_rows, "measure_name string"
    )


def match_measure_prescriptions(
    medications: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Return one row per staged prescription and matching measure, adding its name and lookback."""
    lookup_rows = [
        (code, measure.name, measure.lookback_days)
        for measure in measures
        for code in measure.drug_codes
    ]
    return _join_code_lookup(
        medications,
        "rxnorm_code",
        lookup_rows,
        "measure_name string, lookback_days int",
    )


def match_drug_class_prescriptions(
    medications: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Return one row per staged prescription and matching (measure, drug class) pair."""
    lookup_rows = [
        (code, measure.name, drug_class.name)
        for measure in measures
        for drug_class in measure.drug_classes
        for code in sorted(set(drug_class.rxnorm_codes))
    ]
    return _join_code_lookup(
        medications,
        "rxnorm_code",
        lookup_rows,
        "measure_name string, class_name string",
    )


def match_lab_target_readings(
    observations: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Join staged readings that have a date to lab targets by LOINC code, ignoring units.

    ``is_breach`` is true when the value is at or beyond the threshold, and null when the value
    is not numeric.
    """
    lookup_rows = [
        (
            lab.loinc_code,
            m.name,
            m.lookback_days,
            lab.name,
            lab.is_ceiling,
            float(lab.threshold),
        )
        for m in measures
        for lab in m.lab_targets
    ]
    readings = _join_code_lookup(
        observations,
        "loinc_code",
        lookup_rows,
        "measure_name string, lookback_days int, target_name string, "
        "is_ceiling boolean, threshold double",
    )
    value = F.col("observation_value_numeric")
    threshold = F.col("threshold")
    is_breach = F.when(F.col("is_ceiling"), value >= threshold).otherwise(
        value <= threshold
    )
    return readings.filter(F.isnotnull("observation_date")).withColumn(
        "is_breach", is_breach
    )
