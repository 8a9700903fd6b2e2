"""Tests that streaming results match batch results despite out-of-order data and failed batches."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gapscope.functions.frames import create_literal_df
from gapscope.measures import DIABETES
from gapscope.operators.measure_rules import get_diagnosed_patients
from gapscope.queries.inputs import load_staged_records
from gapscope.queries.sql import load_statement
from gapscope.sources.extract import read_measures, stream_table
from gapscope.streaming import live_table, notes, records
from gapscope.streaming.members import MemberKeyTable
from tests.comparison import assert_same_rows, run_sql
from tests.extracts import (
    AS_OF,
    SMALL_CLINIC,
    add_part_file,
    make_edge_case_tables,
    write_extract,
)

STREAMED_TABLES = {
    "stream_audit_monitor": ["audit_lines"],
    "stream_lab_alerts": ["observations"],
    "stream_gap_closure": ["conditions", "medications"],
    "stream_encounter_summary": ["encounters"],
    "stream_abstraction_status": ["clinical_notes", "model_replies"],
}


def start(spark, name, static_dir, source_dir, output_dir) -> live_table.LiveTable:
    streams = [
        stream_table(spark, str(source_dir), table) for table in STREAMED_TABLES[name]
    ]
    staged = load_staged_records(spark, static_dir)
    measures = read_measures(spark, static_dir)
    job, job_args = {
        "stream_audit_monitor": (notes.monitor_audit_log, []),
        "stream_lab_alerts": (
            records.raise_lab_alerts,
            [get_diagnosed_patients(staged.conditions, measures), measures],
        ),
        "stream_gap_closure": (records.track_therapy_gaps, [measures, AS_OF]),
        "stream_encounter_summary": (records.track_visits, [staged.patients, AS_OF]),
        "stream_abstraction_status": (notes.track_abstractions, []),
    }[name]
    return job(*streams, *job_args, str(output_dir))


def inject_failure_before_commit(patch) -> None:
    """Make streams fail after a micro-batch is written but before it is committed."""
    original_start_stream = live_table.start_stream

    def start_failing_stream(stream_df, write_batch, *args):
        def write_batch_and_fail(batch_df):
            write_batch(batch_df)
            raise RuntimeError("stopped for the test")

        return original_start_stream(stream_df, write_batch_and_fail, *args)

    patch.setattr(live_table, "start_stream", start_failing_stream)
    patch.setattr(records, "start_stream", start_failing_stream)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_matches_batch_after_failure(
    spark, extracts, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables()
    source_dir = tmp_path / "arrivals"
    for rows in (tables[table] for table in STREAMED_TABLES[name]):
        random.Random(1).shuffle(rows)

    def append_and_process(part: int):
        for table in STREAMED_TABLES[name]:
            add_part_file(source_dir, table, tables[table][part::3])
        return start(spark, name, extracts["odd"], source_dir, tmp_path / "job").drain()

    append_and_process(0)
    with monkeypatch.context() as patch:
        inject_failure_before_commit(patch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            append_and_process(1)
    assert_same_rows(
        append_and_process(2).toArrow(), run_sql(load_statement(name), extracts["odd"])
    )


def test_restart_does_not_duplicate_uncommitted_alerts(spark, extracts, tmp_path):
    extract_dir = extracts["odd"]
    expected = (
        start(spark, "stream_lab_alerts", extract_dir, extract_dir, tmp_path / "whole")
        .drain()
        .toArrow()
    )
    uncommitted_dir = (
        tmp_path / "killed" / "table" / "_temporary" / "0" / "task_0_0000_m_000000"
    )
    shutil.copytree(tmp_path / "whole" / "table", uncommitted_dir)
    restarted_df = start(
        spark, "stream_lab_alerts", extract_dir, extract_dir, tmp_path / "killed"
    ).drain()
    assert_same_rows(restarted_df.toArrow(), expected)


def test_running_stream_opens_then_closes_therapy_gap(spark, extracts, tmp_path):
    source_dir = write_extract(
        tmp_path / "arrivals", {"conditions": SMALL_CLINIC["conditions"][:1]}
    )
    gap_table = records.track_therapy_gaps(
        stream_table(spark, source_dir, "conditions"),
        stream_table(spark, source_dir, "medications"),
        read_measures(spark, extracts["odd"]),
        AS_OF,
        str(tmp_path / "job"),
        every="100 milliseconds",
    )

    def collect_gaps():
        gap_table.query.processAllAvailable()
        return gap_table.read().select("patient_id", "has_therapy_gap").collect()

    try:
        assert collect_gaps() == [("al", True)]
        add_part_file(source_dir, "medications", SMALL_CLINIC["medications"])
        assert collect_gaps() == [("al", False)]
    finally:
        gap_table.query.stop()


def test_single_patient_batch_reads_one_file_of_initial_member_table(spark, tmp_path):
    patients_df = spark.range(1000).select(F.hex("id").alias("patient_id"))
    MemberKeyTable(patients_df, str(tmp_path))
    members = MemberKeyTable(patients_df.limit(0), str(tmp_path))
    files = sorted(tmp_path.rglob("part-*"))
    prunable_files = [
        path
        for path in files
        if "7" not in pq.read_table(path)["patient_id"].to_pylist()
    ]
    assert len(prunable_files) == len(files) - 1 >= 7
    for path in prunable_files:
        # Corrupt the file so that the test fails if it is read.
        path.write_bytes(b"?" * path.stat().st_size)
    batch_df = create_literal_df(spark, [("7", 1)], "patient_id string, visits int")
    assert members.among(batch_df).collect() == [("7", 1)]


def test_single_month_of_alerts_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    patients = [str(number) for number in range(200)]
    observations = [
        dict(patient=p, code="4548-4", date="2024-06-01", value="9") for p in patients
    ]
    source_dir = write_extract(tmp_path / "arrivals", {"observations": observations})
    diagnosed_rows = [(DIABETES.name, patient) for patient in patients]
    diagnosed_df = create_literal_df(
        spark, diagnosed_rows, "measure_name string, patient_id string"
    )
    stream_df = stream_table(spark, source_dir, "observations")
    alerts_df = records.raise_lab_alerts(
        stream_df, diagnosed_df, [DIABETES], str(tmp_path / "job")
    ).drain()
    assert alerts_df.count() == 200
    assert len(alerts_df.inputFiles()) > 2
