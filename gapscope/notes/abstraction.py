"""Request building, reply parsing and audit entries for clinical note abstraction."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import alias_columns
from gapscope.functions.json_values import json_field, with_json_object
from gapscope.functions.text import coalesce_empty
from gapscope.schemas import ABSTRACTION_RESULT_SCHEMA

OK = "ok"
API_ERROR = "api_error"
PARSE_ERROR = "parse_error"

# The request template and the fallback messages for failed abstractions.
REQUEST_FORMAT = (
    "Patient ID: %s\nCondition: %s\nQuality Measure: %s\n\nClinical Note:\n%s"
)
API_ERROR_REASON = "API error"
API_ERROR_PREFIX = "Error: "
NO_REPLY = "no reply"
PARSE_ERROR_REASON = "Parse error — model returned non-JSON"
PARSE_ERROR_TEXT = "JSON parse error"

_CODE_FENCE = "```"


def build_abstraction_requests(
    notes: DataFrame, condition: str, measure_name: str
) -> DataFrame:
    """Replace ``clinical_note`` with a ``request`` holding the full note, and the note's length."""
    note = coalesce_empty("clinical_note")
    request = F.format_string(
        REQUEST_FORMAT,
        coalesce_empty("patient_id"),
        F.lit(condition),
        F.lit(measure_name),
        note,
    )
    requests = notes.withColumns(
        {"request": request, "note_length_chars": F.length(note)}
    )
    return requests.drop("clinical_note")


def _strip_code_fence(reply: Column) -> Column:
    """Extract the first fenced block if the reply starts with one; otherwise return it as is."""
    block = F.regexp_replace(
        F.split_part(reply, F.lit(_CODE_FENCE), F.lit(2)), r"\Ajson", ""
    )
    return F.when(reply.rlike(rf"\A\s*+{_CODE_FENCE}"), block).otherwise(reply)


def parse_abstractions(replies: DataFrame) -> DataFrame:
    """Parse ``reply_text`` and ``call_error`` into ``status``, typed result columns and ``error``.

    Failed calls and replies that are not a single JSON object still produce a row, with null
    findings and a confidence of 0 so that it is flagged for manual review.
    """
    call_failed = F.isnotnull("call_error") | F.isnull("reply_text")
    body = F.when(~call_failed, _strip_code_fence(F.col("reply_text")))
    parsed = F.col("_answer")

    def select_by_status(ok, api_error, parse_error) -> Column:
        return (
            F.when(parsed.isNotNull(), ok)
            .when(call_failed, api_error)
            .otherwise(parse_error)
        )

    call_error = F.coalesce("call_error", F.lit(NO_REPLY))
    fallbacks = {
        "gap_reason": (API_ERROR_REASON, PARSE_ERROR_REASON),
        "confidence_score": (0.0, 0.0),
        "evidence_quote": ("", ""),
        "abstractor_notes": (
            F.concat(F.lit(API_ERROR_PREFIX), call_error),
            PARSE_ERROR_TEXT,
        ),
    }
    result = {
        f.name: json_field(parsed, f.name, f.dataType)
        for f in ABSTRACTION_RESULT_SCHEMA
    }
    result |= {
        name: select_by_status(result[name], *values)
        for name, values in fallbacks.items()
    }
    return with_json_object(replies, "_answer", body).select(
        *[name for name in replies.columns if name not in ("reply_text", "call_error")],
        *alias_columns(
            status=select_by_status(OK, API_ERROR, PARSE_ERROR),
            **result,
            error=select_by_status(None, call_error, PARSE_ERROR_TEXT),
        ),
    )


def get_latest_replies(replies: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the reply with the highest ``reply_id`` for each ``note_id``."""
    latest_reply = F.max_by(F.struct(*columns), "reply_id").alias("last")
    return replies.groupBy("note_id").agg(latest_reply).select("note_id", "last.*")


def build_note_key(batch_id: str, condition: str, measure_name: str) -> Column:
    """Build a note's audit ID prefix. It is stable across retries, so restarts are idempotent.

    The key includes a content hash, so a different note that reuses an ID is not skipped as
    already processed.
    """
    batch_key = F.lit(json.dumps([batch_id, condition, measure_name]))
    content_hash = F.xxhash64("patient_id", "clinical_note")
    return F.sha2(
        F.concat_ws(":", batch_key, F.hex("note_id"), F.hex(content_hash)), 256
    )


def derive_audit_status() -> Column:
    """Derive the original reply's ``status`` from a parsed audit entry."""
    return (
        F.when(F.isnull("error"), OK)
        .when(F.col("gap_reason") == PARSE_ERROR_REASON, PARSE_ERROR)
        .otherwise(API_ERROR)
    )


def build_audit_entries(
    results: DataFrame, condition: str, measure_name: str
) -> DataFrame:
    """Build a nine-field audit entry for each parsed result, using its own call's timestamp.

    The note's length is logged, not its text.
    """
    return results.select(
        alias_columns(
            audit_id=F.col("audit_id"),
            patient_id=F.col("patient_id"),
            condition=condition,
            measure_name=measure_name,
            abstraction_result=F.struct(*ABSTRACTION_RESULT_SCHEMA.names),
            model_used=F.col("model_used"),
            abstracted_at=F.col("replied_at"),
            note_length_chars=F.col("note_length_chars"),
            error=F.col("error"),
        )
    )
