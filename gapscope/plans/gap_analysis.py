"""Run gap analysis for the configured measures and export an outreach list for each."""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import run_timestamp
from gapscope.functions.frames import create_literal_df
from gapscope.functions.tasks import run_concurrently
from gapscope.measures import Measure
from gapscope.operators.measure_registry import build_gap_registry
from gapscope.operators.outreach import outreach_sort_order
from gapscope.operators.summaries import compute_headline_kpis
from gapscope.records import Records
from gapscope.sources.csv_files import export_csv
from gapscope.sources.scratch import materialize_to_parquet

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GapAnalysis:
    """The registry of all measures, one report row per measure, and each measure's export path."""

    registry: DataFrame
    report: DataFrame
    exports: dict[str, str]


def run_gap_analysis(
    staged: Records,
    measures: Sequence[Measure],
    as_of: date,
    output_folder: str | None = None,
    run_time: datetime | None = None,
) -> GapAnalysis:
    """Build the registry for all measures in one pass and compute its KPI report.

    If ``output_folder`` is set, export one CSV per measure, sorted in outreach order and including
    the run timestamp.
    """
    # Sort by measure so each export can skip other measures' rows using Parquet statistics.
    sorted_df = build_gap_registry(staged, measures, as_of).sortWithinPartitions(
        "quality_measure"
    )
    registry = materialize_to_parquet(sorted_df, "registry")
    report = _build_report(registry, measures)
    for row in report.take(len(measures)):
        logger.info("%s", row.asDict())
    if output_folder is None:
        return GapAnalysis(registry, report, {})

    export_df = registry.withColumn("identified_at", run_timestamp(run_time))
    filenames = build_export_filenames(measures, as_of)

    def export_measure(measure_name: str) -> str:
        df = export_df.filter(F.col("quality_measure") == measure_name)
        return export_csv(
            df.orderBy(outreach_sort_order(df)), output_folder, filenames[measure_name]
        )

    paths = run_concurrently(registry.sparkSession, export_measure, filenames)
    return GapAnalysis(registry, report, dict(zip(filenames, paths, strict=True)))


def build_export_filenames(measures: Sequence[Measure], as_of: date) -> dict[str, str]:
    """Map each measure name to a filename of the form ``<condition>_gaps_<YYYYMMDD>.csv``.

    Unsafe filename characters are replaced with underscores. If measures share a condition, the
    measure name is appended to the condition.
    """

    def sanitize(text: str) -> str:
        return re.sub(r"[^\w-]", "_", text)

    stem_counts = Counter(sanitize(measure.condition) for measure in measures)
    filenames = {}
    for measure in measures:
        stem = sanitize(measure.condition)
        if stem_counts[stem] > 1:
            stem += f"_{sanitize(measure.name)}"
        filenames[measure.name] = f"{stem}_gaps_{as_of:%Y%m%d}.csv"
    if len(set(filenames.values())) < len(measures):
        raise ValueError("Two measures would be exported under the same name")
    return filenames


def _build_report(registry: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Return headline KPIs per measure. Measures with no patients get 0 gaps and 100% adherence."""
    measures_df = create_literal_df(
        registry.sparkSession,
        [(measure.name, measure.condition) for measure in measures],
        "quality_measure string, condition string",
    )
    kpis = compute_headline_kpis(registry, by=["quality_measure"])
    report = measures_df.join(kpis, "quality_measure", "left")
    return report.fillna({"adherence_pct": 100.0}).fillna(0)
