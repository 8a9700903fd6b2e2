"""Tests that skew handling preserves results and distributes hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from gapscope.notes.verification import verify_evidence_quotes
from gapscope.operators.history import filter_registered_patients, medication_recency
from gapscope.operators.linkage import link_duplicate_patients
from gapscope.operators.numbering import add_distributed_row_number
from gapscope.operators.skew import find_hot_keys
from gapscope.queries.inputs import load_staged_records
from gapscope.queries.sql import load_statement
from gapscope.sources.extract import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.extracts import CATCH_ALL_PATIENT_ID, make_dataframe


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_finds_hot_keys_at_default_threshold(spark):
    keys_df = spark.range(300_000).select(
        F.expr("if(id < 100000, -1, id)").alias("key")
    )
    assert find_hot_keys(keys_df, "key") == [-1]


def test_skew_handling_matches_reference_sql(spark, extracts, like_a_cluster):
    extract_dir = extracts["odd"]
    staged = load_staged_records(spark, extract_dir)
    notes_df = read_table(spark, extract_dir, "clinical_notes")
    replies_df = read_table(spark, extract_dir, "model_replies")
    assert find_hot_keys(staged.medications, "patient_id", 100) == [
        CATCH_ALL_PATIENT_ID
    ]
    results = {
        "medication_recency": medication_recency(
            staged.medications, staged.patients, 12
        ),
        "known_patient_observations": filter_registered_patients(
            staged.observations, staged.patients, 10
        ),
        "verify_evidence_quotes": verify_evidence_quotes(replies_df, notes_df, 4),
    }
    for name, result_df in results.items():
        assert_same_rows(
            result_df.toArrow(), run_sql(load_statement(name), extract_dir)
        )


def test_row_numbering_distributes_identical_rows_across_partitions(
    spark, like_a_cluster
):
    duplicates_df = spark.range(40_000).selectExpr("string(null) AS key", "7 AS x")
    numbered_df = add_distributed_row_number(
        duplicates_df, ["key"], [F.desc("x")], "number"
    )
    stats = numbered_df.agg(
        F.min("number"), F.max("number"), F.count_distinct("number")
    ).first()
    assert stats == (1, 40_000, 40_000)
    assert largest_partition_share(numbered_df) < 0.2


def test_linkage_resolves_long_chain_and_large_star_components(spark):
    """Link a shuffled chain of 400 IDs and 300 IDs sharing a passport. Identifiers are synthetic."""
    chain_ids = random.Random(0).sample([f"c{n:03d}" for n in range(400)], 400)
    rows = [
        *[
            {
                "id": patient_id,
                "ssn": f"S1-{index // 2}",
                "drivers": f"D1-{(index + 1) // 2}",
            }
            for index, patient_id in enumerate(chain_ids)
        ],
        *[
            {"id": f"s{n:03d}", "passport": "X1", "ssn": "000-00-0000"}
            for n in range(300)
        ],
        {"id": "other column", "ssn": "X1"},
        {"id": "filler", "ssn": "000-00-0000"},
        {"id": None, "ssn": "S1-0", "passport": "X1"},
    ]
    linked_df = link_duplicate_patients(
        make_dataframe(spark, "patients", rows), heavy_rows=200
    )
    assert sorted(linked_df.groupBy("person_id", "linked_ids").count().collect()) == [
        ("c000", 400, 400),
        ("filler", 1, 1),
        ("other column", 1, 1),
        ("s000", 300, 300),
    ]
