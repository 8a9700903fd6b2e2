"""The warehouse's sixteen data quality tests for raw tables, staged tables and the registry."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import explode_rows, alias_columns, union_by_name
from gapscope.operators import checks
from gapscope.operators.heart_failure import build_all_classes_registry_from_records
from gapscope.operators.staging import stage_records
from gapscope.records import Records
from gapscope.sources.scratch import checkpoint_rows


@dataclass(frozen=True)
class DataTestRun:
    """Data test results. ``report`` has the columns ``test_name``, ``failures`` and ``passed``."""

    report: DataFrame
    _violations: Mapping[str, Callable[[], DataFrame]]

    @cached_property
    def passed(self) -> bool:
        """Whether every test passed."""
        return self.report.filter(~F.col("passed")).isEmpty()

    def violations(self, test_name: str) -> DataFrame:
        """Return the rows that fail the given test."""
        return self._violations[test_name]()


def run_data_tests(
    raw: Records, as_of: date, registry: DataFrame | None = None
) -> DataTestRun:
    """Run all data tests without stopping at the first failure.

    Pass a stored all-classes ``registry`` to validate it; otherwise one is built from ``raw``.
    """
    staged = stage_records(raw, as_of)
    if registry is None:
        registry = build_all_classes_registry_from_records(staged, as_of)
    tests = {
        f"unique:{table}.id": partial(checks.check_unique, raw[table], "id")
        for table in checks.UNIQUE_ID_TABLES
    } | {
        "no_duplicate_patients": partial(
            checks.check_duplicate_patients, staged.patients
        ),
        "valid_icd10_codes": partial(checks.check_icd10_format, staged.conditions),
        "gap_flag_logic": partial(checks.check_gap_flags, registry),
    }
    failure_counts = [
        get_violations().agg(*alias_columns(test_name=name, failures=F.count("*")))
        for name, get_violations in tests.items()
    ]
    for table, columns in checks.NOT_NULL_COLUMNS.items():
        test_names = {column: f"not_null:{table}.{column}" for column in columns}
        failure_counts.append(_count_nulls(raw[table], test_names))
        for column, name in test_names.items():
            tests[name] = partial(checks.check_not_null, raw[table], table, [column])
    report = union_by_name(failure_counts).withColumn("passed", F.col("failures") == 0)
    return DataTestRun(checkpoint_rows(report), tests)


def _count_nulls(df: DataFrame, test_names: Mapping[str, str]) -> DataFrame:
    """Count the failures for all of a table's not-null tests in a single scan."""
    null_counts = df.agg(
        *[F.count_if(F.isnull(column)).alias(column) for column in test_names]
    )
    results = [
        alias_columns(test_name=name, failures=F.col(column))
        for column, name in test_names.items()
    ]
    return null_counts.select(explode_rows(results))
