"""Find and track care gaps: patients with a diagnosis who lack therapy or miss a lab target."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapscope.functions.dates import month_ends
from gapscope.measures import HEART_FAILURE, STANDARD_MEASURES, Measure
from gapscope.notes.audit import compute_audit_stats, parse_audit_log
from gapscope.notes.extractors import make_client_extractor
from gapscope.notes.hosted_model import HostedModel, ModelNotConfiguredError
from gapscope.operators.measure_rules import get_diagnosed_patients
from gapscope.operators.snapshots import compute_gap_rate_trend
from gapscope.operators.staging import stage_records
from gapscope.plans.audit_export import export_audit_summary
from gapscope.plans.backfill import backfill_snapshots
from gapscope.plans.chart_merge import merge_patient_charts
from gapscope.plans.daily import daily_refresh
from gapscope.plans.data_tests import run_data_tests
from gapscope.plans.full_run import run_heart_failure_pipeline
from gapscope.plans.gap_analysis import run_gap_analysis
from gapscope.plans.ingest import load_export
from gapscope.plans.marts import build_marts
from gapscope.plans.note_batch import abstract_notes
from gapscope.plans.registry_sync import get_registry_table, sync_registry
from gapscope.plans.replay import replay_quarantine, find_verdict_changes
from gapscope.plans.reports import explore_cohort, refresh_dashboard
from gapscope.plans.staging import read_staged, write_staged
from gapscope.records import Records
from gapscope.session import build_session
from gapscope.sources.audit_log import read_log_lines
from gapscope.sources.csv_files import export_csv, read_notes
from gapscope.sources.database import Database
from gapscope.sources.definitions import read_measure_file
from gapscope.sources.extract import read_records, stream_table
from gapscope.streaming.notes import monitor_audit_log, track_abstractions
from gapscope.streaming.records import (
    raise_lab_alerts,
    track_therapy_gaps,
    track_visits,
)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_ALL_ROWS = 2**31 - 1
_STREAMING_TABLES = (
    "therapy-gaps",
    "visits",
    "lab-alerts",
    "note-status",
    "audit-days",
)


def _show(report: DataFrame) -> None:
    report.show(_ALL_ROWS, truncate=False)


def _read_raw_records(spark: SparkSession, options: Options) -> Records:
    if options.extract:
        return read_records(spark, options.extract)
    return Database(spark, options.raw_database).records()


def _stage_raw_records(spark: SparkSession, options: Options) -> Records:
    if options.staged_database:
        return read_staged(Database(spark, options.staged_database), options.as_of)
    return stage_records(_read_raw_records(spark, options), options.as_of)


def _parse_correction(text: str) -> tuple[str, str | None]:
    old_value, new_value = text.rsplit("=", 1)
    return old_value, new_value or None


def _load_measures(options: Options) -> Sequence[Measure]:
    return [read_measure_file(path) for path in options.measures] or STANDARD_MEASURES


def _read_audit_entries(spark: SparkSession, options: Options) -> DataFrame:
    return parse_audit_log(read_log_lines(spark, options.log))


def _load(spark: SparkSession, options: Options) -> None:
    """Load a folder of health-record CSV files into raw text tables."""
    _show(
        load_export(options.export, Database(spark, options.database)).drop(
            "column_names"
        )
    )


def _stage(spark: SparkSession, options: Options) -> None:
    """Store the staged tables, so that the day's analyses read less, and quarantine the rest."""
    write_staged(
        _read_raw_records(spark, options),
        options.as_of,
        Database(spark, options.database),
    )


def _replay(spark: SparkSession, options: Options) -> None:
    """Release corrected rows from quarantine into staging, and export the verdicts that change."""
    database = Database(spark, options.database)
    _show(replay_quarantine(dict(options.correct), options.as_of, database))
    changes = find_verdict_changes(database, _load_measures(options), options.as_of)
    print(export_csv(changes, options.output, "changed_verdicts.csv"))


def _merge(spark: SparkSession, options: Options) -> None:
    """Store the record tables with split charts merged and repeated rows removed."""
    report = merge_patient_charts(
        _read_raw_records(spark, options), Database(spark, options.database)
    )
    count_cols = ["raw_rows", "moved_rows", "kept_rows", "repeated_rows"]
    _show(report.groupBy("table_name").sum(*count_cols).toDF("table_name", *count_cols))


def _rebuild_marts(spark: SparkSession, options: Options) -> None:
    """Rebuild the heart-failure cohort, gap registry and quality summary."""
    database = Database(spark, options.database)
    build_marts(_read_raw_records(spark, options), options.as_of, database).show(
        vertical=True, truncate=False
    )


def _run_data_tests(spark: SparkSession, options: Options) -> int:
    """Run the sixteen data tests, and exit with 1 if any fails."""
    result = run_data_tests(_read_raw_records(spark, options), options.as_of)
    _show(result.report.orderBy("test_name"))
    return 0 if result.passed else 1


def _run_full_pipeline(spark: SparkSession, options: Options) -> None:
    """Go from a CSV export to the dashboard's heart-failure tables and files."""
    database = Database(spark, options.database)
    _show(
        run_heart_failure_pipeline(
            options.export, options.as_of, database, options.output
        )
    )


def _export_gaps(spark: SparkSession, options: Options) -> None:
    """Export a call list for each measure, and report its rates."""
    staged = _stage_raw_records(spark, options)
    _show(
        run_gap_analysis(
            staged, _load_measures(options), options.as_of, options.output
        ).report
    )


def _sync(spark: SparkSession, options: Options) -> None:
    """Bring a stored all-measure registry up to the as-of day, and count the changes."""
    table = get_registry_table(spark, options.output)
    changes = sync_registry(
        table, _read_raw_records(spark, options), _load_measures(options), options.as_of
    )
    _show(
        changes.groupBy("quality_measure", "change")
        .count()
        .orderBy("quality_measure", "change")
    )


def _run_daily(spark: SparkSession, options: Options) -> None:
    """Rebuild the marts, add the day to the summary history and export the audit log."""
    raw = _read_raw_records(spark, options)
    database = Database(spark, options.database)
    history = daily_refresh(
        raw,
        _read_audit_entries(spark, options),
        options.as_of,
        database,
        options.output,
    )
    _show(history.orderBy("as_of_date", ascending=False))


def _backfill(spark: SparkSession, options: Options) -> None:
    """Store month-end snapshots of the heart-failure registry, and report the trend."""
    dates = month_ends(options.as_of, options.months)
    snapshots = backfill_snapshots(
        _read_raw_records(spark, options), dates, Database(spark, options.database)
    )
    _show(compute_gap_rate_trend(snapshots, dates).orderBy("month"))


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a stored table current as files arrive in an extract folder."""
    as_of = options.as_of
    measures = _load_measures(options)
    staged = stage_records(read_records(spark, options.extract), as_of)
    read_stream = partial(stream_table, spark, options.extract)
    sink_args = (options.output, options.every)
    match options.table:
        case "therapy-gaps":
            streams = read_stream("conditions"), read_stream("medications")
            job = track_therapy_gaps(*streams, measures, as_of, *sink_args)
        case "visits":
            job = track_visits(
                read_stream("encounters"), staged.patients, as_of, *sink_args
            )
        case "lab-alerts":
            diagnosed = get_diagnosed_patients(staged.conditions, measures)
            job = raise_lab_alerts(
                read_stream("observations"), diagnosed, measures, *sink_args
            )
        case "note-status":
            job = track_abstractions(
                read_stream("clinical_notes"), read_stream("model_replies"), *sink_args
            )
        case _:
            job = monitor_audit_log(read_stream("audit_lines"), *sink_args)
    print(f"{job.drain().count()} rows in {options.output}")


def _export_report(spark: SparkSession, options: Options) -> None:
    """Export the dashboard's cards and the analyst's report for a stored registry."""
    database = Database(spark, options.database)
    print(export_csv(refresh_dashboard(database), options.output, "headline_cards.csv"))
    print(export_csv(explore_cohort(database), options.output, "cohort_report.csv"))


def _abstract_notes(spark: SparkSession, options: Options) -> None:
    """Have the hosted model read a CSV of notes, and log one audit entry for each."""
    try:
        model = HostedModel.from_session(spark)
    except ModelNotConfiguredError as error:
        raise SystemExit(str(error)) from error
    batch = abstract_notes(
        read_notes(spark, options.notes),
        make_client_extractor(model.connect, model.name, options.tasks),
        options.log,
        options.batch_id,
        options.condition,
        options.measure_name,
        options.attempt,
    )
    print(
        json.dumps(
            batch.log_stats.asDict() | {"failing_notes": batch.failing_notes()},
            indent=2,
        )
    )


def _show_audit_stats(spark: SparkSession, options: Options) -> None:
    """Print the audit log's headline figures."""
    print(
        json.dumps(
            compute_audit_stats(_read_audit_entries(spark, options)).first().asDict(),
            indent=2,
        )
    )


def _export_audit_log(spark: SparkSession, options: Options) -> None:
    """Export the audit log as a flat CSV."""
    export_audit_summary(_read_audit_entries(spark, options), options.output)


# Maps each subcommand to its handler and arguments. "raw" expands to the mutually exclusive raw
# source options; "records" expands to the same group plus --staged-database.
_COMMANDS: dict[str, tuple[Command, str]] = {
    "load": (_load, "export --database"),
    "stage": (_stage, "raw --database --as-of"),
    "replay": (_replay, "--database --correct --output --measures --as-of"),
    "merge": (_merge, "raw --database"),
    "marts": (_rebuild_marts, "raw --database --as-of"),
    "test": (_run_data_tests, "raw --as-of"),
    "full-run": (_run_full_pipeline, "export --database --output --as-of"),
    "gaps": (_export_gaps, "records --output --measures --as-of"),
    "sync": (_sync, "raw --output --measures --as-of"),
    "daily": (_run_daily, "raw --database --log --output --as-of"),
    "backfill": (_backfill, "raw --database --months --as-of"),
    "stream": (_stream, "table extract as_of --output --every --measures"),
    "report": (_export_report, "--database --output"),
    "abstract": (
        _abstract_notes,
        "notes --log --batch-id --attempt --condition --measure-name --tasks",
    ),
    "audit-stats": (_show_audit_stats, "--log"),
    "audit-export": (_export_audit_log, "--log --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    today = datetime.now(UTC).date()
    argument_specs = {
        "export": dict(help="folder with patients.csv, conditions.csv and so on"),
        "notes": dict(help="CSV with the columns patient_id and clinical_note"),
        "table": dict(choices=_STREAMING_TABLES, help="the table to keep current"),
        "extract": dict(help="folder with one <table>.parquet per table"),
        "as_of": dict(
            type=date.fromisoformat, help="YYYY-MM-DD; the same on every restart"
        ),
        "--every": dict(
            help='such as "5 minutes"; by default take in what is there and end'
        ),
        "--database": dict(required=True, help="database that holds the job's tables"),
        "--output": dict(required=True, help="folder for the job's files"),
        "--log": dict(required=True, help="folder of the audit log"),
        "--as-of": dict(
            type=date.fromisoformat, default=today, help="YYYY-MM-DD; default today"
        ),
        "--measures": dict(
            nargs="+", default=[], help="YAML files; default the standard three"
        ),
        "--months": dict(type=int, default=12, help="number of month ends; default 12"),
        "--batch-id": dict(
            required=True, help="name of this batch; reuse it to resume"
        ),
        "--attempt": dict(
            type=int, default=1, help="2 or more retries the batch's failed notes"
        ),
        "--correct": dict(
            type=_parse_correction,
            nargs="+",
            required=True,
            help="CELL=DATE, or CELL= to empty it",
        ),
        "--condition": dict(
            default=HEART_FAILURE.condition, help="default %(default)s"
        ),
        "--measure-name": dict(default=HEART_FAILURE.name, help="default %(default)s"),
        "--tasks": dict(type=int, help="number of tasks that call the model"),
    }
    parser = argparse.ArgumentParser(prog="gapscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            if option in ("raw", "records"):
                source = subparser.add_mutually_exclusive_group(required=True)
                source.add_argument(
                    "--raw-database", help="database that the load command filled"
                )
                source.add_argument(
                    "--extract", help="folder with one <table>.parquet per table"
                )
                if option == "records":
                    source.add_argument(
                        "--staged-database", help="database that stage filled"
                    )
            else:
                subparser.add_argument(option, **argument_specs[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gapscope").setLevel(logging.INFO)
    return options.command(spark or build_session(), options) or 0
