"""Tests for batch note abstraction and audit logging. All notes, replies, URLs and keys are synthetic."""

import json
import time
import urllib.error
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from gapscope.notes.extractors import make_client_extractor
from gapscope.notes.hosted_model import (
    CHAT,
    SYSTEM_PROMPT,
    MESSAGES,
    TruncatedResponseError,
    HostedModel,
    ModelNotConfiguredError,
)
from gapscope.plans.note_batch import abstract_notes
from gapscope.queries import notes as note_queries
from gapscope.queries.sql import build_standalone_sql
from gapscope.schemas import ABSTRACTION_RESULT_SCHEMA, AUDIT_ENTRY_SCHEMA
from tests.comparison import assert_same_rows, run_sql
from tests.extracts import make_dataframe

URL = "https://model.invalid/v1"
NOTES = [
    {"note_id": note_id, "patient_id": patient_id, "clinical_note": text}
    for note_id, (patient_id, text) in enumerate(
        [
            ("a", "Private words 🙂"),
            ("a", "Private words 🙂"),
            ("b", "prose"),
            (None, None),
        ]
    )
]


def make_stub_extractor(model_name: str):
    """Build a stub that returns non-JSON for "prose", times out on empty notes and otherwise succeeds."""

    def stub_client(request: str) -> str:
        if request.endswith("\n"):
            raise TimeoutError
        return (
            "Well..."
            if request.endswith("prose")
            else '```json\n{"has_care_gap": true}\n```'
        )

    return make_client_extractor(lambda: stub_client, model_name, tasks=2)


def read_log_lines(log_dir: Path) -> list[str]:
    part_files = sorted(log_dir.rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_batch_uses_latest_recorded_reply_per_note(spark, extracts, extract):
    entries = note_queries.abstract_notes_batch(spark, extracts[extract]).toArrow()
    expected_sql = """
        SELECT note_id, patient_id, 'heart_failure' AS condition, 'HF_GDMT_GAP' AS measure_name,
               model_used, note_length_chars, has_qualifying_diagnosis, has_care_gap,
               if(reply_id IS NULL, 'API error', gap_reason) AS gap_reason,
               if(reply_id IS NULL, 0, confidence_score) AS confidence_score,
               if(reply_id IS NULL, '', evidence_quote) AS evidence_quote,
               if(reply_id IS NULL, 'no reply', error) AS error
        FROM abstraction_requests
        LEFT JOIN model_replies USING (note_id)
        LEFT JOIN parse_abstractions USING (note_id, reply_id)
        QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY reply_id DESC) = 1"""
    assert_same_rows(
        entries.drop_columns("audit_id"),
        run_sql(build_standalone_sql(expected_sql), extracts[extract]),
    )
    assert len(entries["audit_id"].drop_null().unique()) == entries.num_rows


def test_every_note_is_logged_once_without_its_text(spark, tmp_path):
    (tmp_path / "earlier.jsonl").write_text(
        '{"audit_id": "old", "abstracted_at": "2030"}\n{"cut'
    )
    notes_df = make_dataframe(spark, "clinical_notes", NOTES)
    start_time = datetime.now(UTC)
    batch = abstract_notes(notes_df, make_stub_extractor("m"), str(tmp_path), "monday")
    results_df = batch.entries.select(
        "note_id", "note_length_chars", "has_care_gap", "error"
    )
    assert sorted(results_df.collect()) == [
        (0, 15, True, None),
        (1, 15, True, None),
        (2, 5, None, "JSON parse error"),
        (3, 0, None, "TimeoutError"),
    ]
    timestamps = [
        json.loads(line)["abstracted_at"] for line in read_log_lines(tmp_path)
    ]
    assert batch.log_stats == (5, 2, 40.0, 0.0, 2, timestamps[-1])
    assert len(set(timestamps)) == 4
    assert all(
        start_time < datetime.fromisoformat(ts) < datetime.now(UTC) for ts in timestamps
    )
    assert [list(json.loads(line)) for line in read_log_lines(tmp_path)] == [
        AUDIT_ENTRY_SCHEMA.names
    ] * 4
    assert "Private" not in "".join(read_log_lines(tmp_path))


def test_restart_skips_already_logged_notes(spark, tmp_path):
    def run_batch(notes, model_name, batch_id):
        notes_df = make_dataframe(spark, "clinical_notes", notes)
        entries_df = abstract_notes(
            notes_df, make_stub_extractor(model_name), str(tmp_path), batch_id
        ).entries
        return [row.model_used for row in entries_df.orderBy("note_id").collect()]

    run_batch(NOTES[1:3], "first", "monday")
    assert run_batch(NOTES, "second", "monday") == [
        "second",
        "first",
        "first",
        "second",
    ]
    assert run_batch(NOTES, "third", "monday") == ["second", "first", "first", "second"]
    assert len(read_log_lines(tmp_path)) == 4
    assert run_batch(NOTES, "fourth", "tuesday") == ["fourth"] * 4
    updated_notes = [NOTES[0] | {"clinical_note": "Other words"}, NOTES[1]]
    assert run_batch(updated_notes, "fifth", "tuesday") == ["fifth", "fourth"]


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_retries_replay_replies_in_order_until_success(spark, extracts, extract):
    entries = note_queries.retry_failed_abstractions(spark, extracts[extract]).toArrow()
    expected_sql = """
        SELECT note_id, attempt, patient_id, model_used, replied_at::TIMESTAMP AS called_at,
               coalesce(status, 'api_error') AS status, has_care_gap,
               if(reply_id IS NULL, 0, confidence_score) AS confidence_score,
               if(reply_id IS NULL, 'no reply', error) AS error,
               attempt = 3 OR status IS NOT DISTINCT FROM 'ok' AS is_latest
        FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM clinical_notes)
        LEFT JOIN (
            SELECT *, row_number() OVER (PARTITION BY note_id ORDER BY reply_id) AS attempt
            FROM model_replies JOIN parse_abstractions USING (note_id, reply_id)
        ) USING (note_id, attempt)
        QUALIFY attempt
             <= coalesce(min(attempt) FILTER (status = 'ok') OVER (PARTITION BY note_id), 3)"""
    assert_same_rows(
        entries.drop_columns("audit_id"),
        run_sql(build_standalone_sql(expected_sql), extracts[extract]),
    )
    assert len(entries["audit_id"].drop_null().unique()) == entries.num_rows


def test_failed_notes_are_retried_once_per_attempt(spark, tmp_path):
    notes_df = make_dataframe(spark, "clinical_notes", NOTES)
    ok_extractor = make_client_extractor(lambda: lambda request: "{}", "m")
    assert (
        abstract_notes(
            notes_df, make_stub_extractor("m"), str(tmp_path), "monday"
        ).failing_notes()
        == 2
    )
    for extractor, attempt in (
        (make_stub_extractor("m"), 2),
        (ok_extractor, 2),
        (ok_extractor, 3),
        (ok_extractor, 4),
    ):
        batch = abstract_notes(
            notes_df, extractor, str(tmp_path), "monday", attempt=attempt
        )
    assert batch.failing_notes() == 0
    assert sorted(batch.entries.select("note_id", "attempt", "status").collect()) == [
        *[(0, 1, "ok"), (1, 1, "ok")],
        *[(2, 1, "parse_error"), (2, 2, "parse_error"), (2, 3, "ok")],
        *[(3, 1, "api_error"), (3, 2, "api_error"), (3, 3, "ok")],
    ]


def test_interruption_loses_at_most_one_chunk(spark, tmp_path):
    notes_df = make_dataframe(
        spark, "clinical_notes", [{"note_id": n} for n in range(60)]
    )
    chunk_sizes = []

    def fail_on_last_chunk(requests_df):
        chunk_sizes.append(requests_df.count())
        if len(chunk_sizes) == 3:
            raise InterruptedError
        return make_stub_extractor("m")(requests_df)

    with pytest.raises(InterruptedError):
        abstract_notes(
            notes_df, fail_on_last_chunk, str(tmp_path), "monday", notes_per_piece=20
        )
    assert len(read_log_lines(tmp_path)) == 60 - chunk_sizes[-1] > 30
    abstract_notes(
        notes_df, make_stub_extractor("m"), str(tmp_path), "monday", notes_per_piece=20
    )
    assert len(read_log_lines(tmp_path)) == 60


def test_failed_job_preserves_output_of_completed_tasks(spark, tmp_path):
    def connect():
        if TaskContext.get().partitionId() == 0:
            return lambda request: "{}"
        deadline = time.monotonic() + 60
        while not list(tmp_path.glob("run-*/part-*")) and time.monotonic() < deadline:
            time.sleep(0.05)
        raise RuntimeError("executor lost for the test")

    notes_df = make_dataframe(
        spark, "clinical_notes", [{"note_id": note_id} for note_id in range(40)]
    )
    with pytest.raises(PythonException, match="executor lost"):
        abstract_notes(
            notes_df,
            make_client_extractor(connect, "first", tasks=2),
            str(tmp_path),
            "monday",
        )
    committed_count = len(read_log_lines(tmp_path))
    entries = abstract_notes(
        notes_df, make_stub_extractor("second"), str(tmp_path), "monday"
    ).entries.collect()
    assert 0 < committed_count < 40 and len(read_log_lines(tmp_path)) == 40
    assert sorted(row.note_id for row in entries) == list(range(40))
    assert sum(row.model_used == "first" for row in entries) == committed_count


def test_hosted_model_is_called_from_executors(spark, tmp_path):
    def echo_transport(url, headers, body, timeout):
        note = json.loads(body)["messages"][0]["content"].rpartition("\n")[2]
        return json.dumps(
            {"content": [{"text": json.dumps({"evidence_quote": note})}]}
        ).encode()

    notes_df = make_dataframe(spark, "clinical_notes", NOTES)
    model = HostedModel(URL, "reader", transport=echo_transport)
    extractor = make_client_extractor(model.connect, model.name)
    entries_df = abstract_notes(notes_df, extractor, str(tmp_path), "monday").entries
    assert sorted(
        entries_df.select("note_id", "model_used", "evidence_quote", "error").collect()
    ) == [
        (note["note_id"], "reader", note["clinical_note"] or "", None) for note in NOTES
    ]


def test_hosted_model_loads_from_spark_config_with_env_var_api_key(spark, settings):
    with pytest.raises(ModelNotConfiguredError, match="spark.gapscope.model.url"):
        HostedModel.from_session(spark)
    model_config = {
        "url": URL,
        "name": "reader",
        "protocol": CHAT,
        "header.X-Key": "$MODEL_KEY",
    }
    settings(
        {f"spark.gapscope.model.{key}": value for key, value in model_config.items()}
    )
    settings({"spark.gapscope.model.max_tokens": "9000"})
    expected = HostedModel(
        URL, "reader", CHAT, {"X-Key": "$MODEL_KEY"}, max_tokens=9000
    )
    assert HostedModel.from_session(spark) == expected


@pytest.mark.parametrize(
    ("protocol", "response"),
    [
        (MESSAGES, {"content": [{"text": "{"}], "stop_reason": "max_tokens"}),
        (CHAT, {"choices": [{"message": {"content": "{"}, "finish_reason": "length"}]}),
    ],
)
def test_truncated_response_raises_error_with_token_limit(protocol, response):
    model = HostedModel(
        URL, "reader", protocol, transport=lambda *_: json.dumps(response).encode()
    )
    with pytest.raises(
        TruncatedResponseError, match=f"limit of {model.max_tokens} tokens"
    ):
        model.connect()("request")


def make_mock_hosted_model(status_codes: list[int], calls: list) -> HostedModel:
    def transport(url, headers, body, timeout):
        calls.append((headers, json.loads(body)))
        status = status_codes[len(calls) - 1]
        if status != 200:
            raise urllib.error.HTTPError(url, status, "refused", None, None)
        return b'{"choices": [{"message": {"content": "answer"}}]}'

    headers = {"Authorization": "Bearer $MODEL_KEY"}
    return HostedModel(
        URL, "reader", CHAT, headers, first_pause_seconds=0, transport=transport
    )


def test_retries_transient_http_errors(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    calls = []
    assert (
        make_mock_hosted_model([429, 503, 200], calls).connect()("request") == "answer"
    )
    headers, body = calls[-1]
    assert headers["Authorization"] == "Bearer not-a-real-key"
    assert [message["content"] for message in body["messages"]] == [
        SYSTEM_PROMPT,
        "request",
    ]


@pytest.mark.parametrize(("status", "tries"), [(401, 1), (500, 4)])
def test_raises_on_non_retryable_error_or_exhausted_retries(monkeypatch, status, tries):
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    calls = []
    with pytest.raises(urllib.error.HTTPError):
        make_mock_hosted_model([status] * 9, calls).connect()("request")
    assert len(calls) == tries


def test_system_prompt_mentions_every_result_schema_field():
    assert [
        name for name in ABSTRACTION_RESULT_SCHEMA.names if name not in SYSTEM_PROMPT
    ] == []
