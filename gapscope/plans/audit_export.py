"""Export the audit log as a flat CSV for the dashboard."""

from pyspark.sql import DataFrame

from gapscope.notes.audit import flatten_audit
from gapscope.sources.csv_files import export_csv

AUDIT_EXPORT = "summary.csv"


def export_audit_summary(entries: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite ``summary.csv`` with the flattened audit entries and return them.

    Nothing is written if the log is empty.
    """
    summary = flatten_audit(entries)
    if not summary.isEmpty():
        export_csv(summary, output_folder, AUDIT_EXPORT)
    return summary
