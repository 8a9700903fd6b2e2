"""End-to-end CLI tests, from loading a CSV export to generating reports."""

import json

import pytest

from gapscope.cli import main
from tests.comparison import read_exported_rows
from tests.extracts import SMALL_CLINIC, write_csv, write_export, write_extract


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str, status: int = 0) -> str:
        assert main(command_line.split(), spark) == status
        return capsys.readouterr().out

    return run_command


def test_warehouse_commands_end_to_end(run, tmp_path):
    export = write_export(tmp_path / "export", SMALL_CLINIC)
    output = tmp_path / "output"
    source_args = "--raw-database cli_raw --as-of 2024-06-30"
    assert "skipped" in run(f"load {export} --database cli_raw")
    assert "gap_flag_logic" in run(f"test {source_args}")
    assert "50.0" in run(f"marts {source_args} --database cli_marts")
    assert "HTN_CONTROL_GAP" in run(f"gaps {source_args} --output {output}")
    assert "inserted" in run(f"sync {source_args} --output {tmp_path}/registry")
    assert "2024-05-01" in run(
        f"backfill {source_args} --database cli_marts --months 2"
    )
    daily_command = f"daily {source_args} --database cli_marts --log {tmp_path}/log --output {output}"
    assert "2024-06-30" in run(daily_command)
    run(f"report --database cli_marts --output {output}")
    sections = {
        row["section"] for row in read_exported_rows(output / "cohort_report.csv")
    }
    assert sections == {"overall", "status", "reason", "gender", "race"}
    full_run_command = (
        f"full-run {export} --database cli_full --output {output} --as-of 2024-06-30"
    )
    assert "75.0" in run(full_run_command)


def test_stage_replay_and_merge_commands(run, tmp_path):
    extract = write_extract(tmp_path / "extract", SMALL_CLINIC)
    output = tmp_path / "output"
    as_of_arg = "--as-of 2024-06-30"
    run(f"stage --extract {extract} --database cli_staged {as_of_arg}")
    corrections = "31.12.2022=2022-12-31 NULL="
    run(
        f"replay --database cli_staged --correct {corrections} --output {output} {as_of_arg}"
    )
    assert [
        row["patient_id"] for row in read_exported_rows(output / "changed_verdicts.csv")
    ] == ["dee"]
    run(f"gaps --staged-database cli_staged --output {output} {as_of_arg}")
    assert len(read_exported_rows(output / "heart_failure_gaps_20240630.csv")) == 4
    assert "observations" in run(f"merge --extract {extract} --database cli_merged")


def test_failed_data_tests_set_the_exit_status(run, extracts):
    run(f"test --extract {extracts['odd']}", status=1)


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        ("therapy-gaps", 4),
        ("visits", 2),
        ("lab-alerts", 0),
        ("note-status", 0),
        ("audit-days", 0),
    ],
)
def test_streams_process_available_data_and_terminate(run, tmp_path, table, rows):
    extract = write_extract(tmp_path / "extract", SMALL_CLINIC)
    stdout = run(f"stream {table} {extract} 2024-06-30 --output {tmp_path}/live")
    assert stdout.startswith(f"{rows} rows")


def test_audit_commands(run, tmp_path):
    log_path = tmp_path / "log.jsonl"
    log_path.write_text(
        '{"audit_id": "a", "abstraction_result": {"has_care_gap": true}}\n\n'
    )
    assert json.loads(run(f"audit-stats --log {log_path}"))["gaps_identified"] == 1
    run(f"audit-export --log {log_path} --output {tmp_path}")
    assert [
        row["audit_id"] for row in read_exported_rows(tmp_path / "summary.csv")
    ] == ["a"]


def test_abstract_command_is_idempotent(run, settings, tmp_path):
    # Stub the model service with a response file. The response and the notes are synthetic.
    response_path = tmp_path / "response.json"
    response_path.write_text(
        json.dumps({"content": [{"text": '{"has_care_gap": true}'}]})
    )
    settings(
        {
            "spark.gapscope.model.url": response_path.as_uri(),
            "spark.gapscope.model.name": "m",
        }
    )
    notes_path = write_csv(
        tmp_path / "notes.csv", [["clinical_note"], ["Two\nlines"], ["One"]]
    )
    for _ in range(2):
        stats = json.loads(
            run(f"abstract {notes_path} --log {tmp_path}/log --batch-id monday")
        )
    assert (stats["total_abstractions"], stats["gaps_identified"]) == (2, 2)


def test_abstract_command_requires_model_config(run, tmp_path):
    with pytest.raises(SystemExit, match="spark.gapscope.model.url"):
        run(f"abstract notes.csv --log {tmp_path} --batch-id monday")
