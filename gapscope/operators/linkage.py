"""Record linkage for people registered under multiple patient ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.operators.components import connected_components
from gapscope.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, join_many_to_one

IDENTIFIER_COLUMNS = ("ssn", "drivers", "passport")


def link_duplicate_patients(
    raw_patients: DataFrame,
    identifier_cols: Sequence[str] = IDENTIFIER_COLUMNS,
    heavy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Map each patient id to a person (the smallest transitively linked id) and their id count.

    Two ids are linked if they share a value in the same identifier column. Values with no digit
    from 1 to 9, such as 000-00-0000, are placeholders and are ignored. Each id is linked only to
    the smallest id sharing the value, so the edge count grows linearly rather than quadratically.
    """

    def join_group_aggregates(
        df: DataFrame, aggregates: DataFrame, join_key: str
    ) -> DataFrame:
        return join_many_to_one(
            df, aggregates, join_key, "inner", find_hot_keys(df, join_key, heavy_rows)
        )

    registrations = raw_patients.dropna(subset="id")
    match_keys = [
        F.when(F.col(name).rlike("[1-9]"), F.concat(F.lit(f"{name}:"), name))
        for name in identifier_cols
    ]
    patient_match_keys = registrations.select(
        "id", F.explode(F.array(*match_keys)).alias("claim")
    ).dropna()
    shared_match_keys = (
        patient_match_keys.groupBy("claim")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    edges = join_group_aggregates(
        patient_match_keys, shared_match_keys, "claim"
    ).select("id", "first")
    components = connected_components(edges.toDF("a", "b"), heavy_rows)
    people = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("linked_ids")
    )
    nodes = registrations.select(F.col("id").alias("node")).distinct()
    return nodes.join(
        join_group_aggregates(components, people, "component"), "node", "left"
    ).select(
        F.col("node").alias("patient_id"),
        F.coalesce("person_id", "node").alias("person_id"),
        F.coalesce("linked_ids", F.lit(1)).alias("linked_ids"),
    )
