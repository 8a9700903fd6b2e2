"""Live tables over streams of notes, model replies and audit lines.

Each job stores its table and checkpoint in ``folder`` and resumes from there on restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import utc_day
from gapscope.functions.frames import alias_columns, coalesce_zero, union_by_name
from gapscope.notes.abstraction import OK, parse_abstractions
from gapscope.notes.audit import is_low_confidence, parse_audit_log
from gapscope.streaming.live_table import LiveTable, start_upsert_stream

PENDING = "pending"
UNKNOWN_MODEL = "unknown"


def monitor_audit_log(
    lines: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain counts of gaps, failures and low-confidence entries per UTC day and model.

    Malformed lines and entries without a parseable timestamp are dropped.
    """
    entries_df = parse_audit_log(lines).filter(F.isnotnull("abstracted_ts"))
    daily_metrics_df = entries_df.groupBy(
        *alias_columns(
            day=utc_day("abstracted_ts"),
            model_used=F.coalesce("model_used", F.lit(UNKNOWN_MODEL)),
        )
    ).agg(
        *alias_columns(
            entries=F.count("*"),
            gaps=F.count_if("has_care_gap"),
            failures=F.count("error"),
            low_confidence=F.count_if(is_low_confidence()),
            avg_confidence=F.avg(coalesce_zero("confidence_score")),
        )
    )
    return start_upsert_stream(daily_metrics_df, ["day", "model_used"], folder, every)


def track_abstractions(
    notes: DataFrame, replies: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Track each note's latest reply status, or pending if none, regardless of arrival order."""
    arrivals_df = notes.select(
        "note_id", "patient_id", F.lit(True).alias("has_arrived")
    )
    attempts_df = parse_abstractions(replies).select(
        "note_id",
        F.struct("reply_id", "status", "replied_at", "has_care_gap").alias("reply"),
    )
    progress_df = (
        union_by_name([arrivals_df, attempts_df])
        .groupBy("note_id")
        .agg(
            *alias_columns(
                has_arrived=F.bool_or("has_arrived"),
                patient_id=F.max("patient_id"),
                attempts=F.count("reply"),
                failed_attempts=F.count_if(F.col("reply.status") != OK),
                last=F.max("reply"),
            )
        )
    )

    def build_note_status(updates_df: DataFrame) -> DataFrame:
        return updates_df.filter("has_arrived").select(
            "note_id",
            "patient_id",
            F.coalesce("last.status", F.lit(PENDING)).alias("status"),
            "attempts",
            "failed_attempts",
            F.col("last.reply_id").alias("last_reply_id"),
            F.col("last.replied_at").alias("last_replied_at"),
            "last.has_care_gap",
        )

    return start_upsert_stream(
        progress_df, ["note_id"], folder, every, build_note_status
    )
