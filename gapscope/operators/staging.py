"""Standard staging: convert raw string tables to typed, normalized tables.

A raw row is *dropped* if it lacks a required value, *rejected* if it has an unparseable date, and
otherwise *accepted*. Rejected rows are quarantined for repair (``get_rejected_rows``), because
imputing their dates could wrongly add patients to outreach lists or remove them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import age_in_year, days_since, is_open
from gapscope.functions.frames import all_of, alias_columns, with_columns_no_pushdown
from gapscope.functions.ordering import descending_iso_text, nulls_last_sort_fields
from gapscope.functions.parsing import (
    parse_iso_timestamp,
    readable_day,
    try_parse_decimal,
)
from gapscope.functions.text import trim_lower, trim_upper, remove_dots
from gapscope.records import RAW_LAYOUTS, Records


def has_required_values(table: str) -> Column:
    """Check that a raw row's required id and code columns are non-null."""
    return all_of(F.isnotnull(name) for name in RAW_LAYOUTS[table].required)


def has_readable_dates(table: str) -> Column:
    """Check that each date in a raw row is null or parseable. Empty strings fail the check."""
    return all_of(
        F.isnull(name) | readable_day(F.col(name)).isNotNull()
        for name in RAW_LAYOUTS[table].dates
    )


def get_rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Return the unmodified raw rows that staging rejects for an unparseable date."""
    return raw.filter(has_required_values(table) & ~has_readable_dates(table))


def _get_accepted_rows(raw: DataFrame, table: str) -> DataFrame:
    """Return the accepted raw rows, adding a parsed ``<name>_day`` column for each date.

    Date parsing is the expensive part of staging. Blocking pushdown of the date check skips parsing
    for rows that a downstream code or patient filter discards.
    """
    date_cols = RAW_LAYOUTS[table].dates
    parsed_dates = {f"{name}_day": readable_day(F.col(name)) for name in date_cols}
    parsed = with_columns_no_pushdown(
        raw.filter(has_required_values(table)), **parsed_dates
    )
    return parsed.filter(
        all_of(F.isnull(name) | F.isnotnull(f"{name}_day") for name in date_cols)
    )


def stage_patients(raw: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate patients by id, keeping the record with the latest birth date.

    Ties are broken by the demographic columns in ascending order, nulls last.
    """
    demographic_cols = ["gender", "race", "ethnicity", "city", "state", "zip"]
    normalized = _get_accepted_rows(raw, "patients").withColumns(
        {name: trim_upper(name) for name in ("gender", "race", "ethnicity")}
    )
    sort_key = F.struct(
        descending_iso_text("birthdate").alias("latest_first"),
        *nulls_last_sort_fields(*demographic_cols),
        F.col("birthdate_day").alias("birth_date"),
    )
    deduped = normalized.groupBy(F.col("id").alias("patient_id")).agg(
        F.min(sort_key).alias("kept")
    )
    return deduped.select(
        "patient_id",
        "kept.birth_date",
        age_in_year("kept.birth_date", as_of).alias("age"),
        *[f"kept.{name}" for name in demographic_cols],
    )


def stage_conditions(raw: DataFrame, as_of: date) -> DataFrame:
    """Stage diagnoses with normalized codes (with and without dots) and an active flag."""
    code, end = trim_upper("code"), F.col("stop_day")
    return _get_accepted_rows(raw, "conditions").select(
        alias_columns(
            patient_id=F.col("patient"),
            encounter_id=F.col("encounter"),
            condition_start_date=F.col("start_day"),
            condition_end_date=end,
            icd10_code_raw=code,
            icd10_code=remove_dots(code),
            condition_description=F.col("description"),
            is_active=is_open(end, as_of),
        )
    )


def stage_medications(raw: DataFrame, as_of: date) -> DataFrame:
    """Stage prescriptions with an active flag and days since start. Codes remain strings."""
    start, end = F.col("start_day"), F.col("stop_day")
    return _get_accepted_rows(raw, "medications").select(
        alias_columns(
            patient_id=F.col("patient"),
            encounter_id=F.col("encounter"),
            med_start_date=start,
            med_end_date=end,
            rxnorm_code=trim_upper("code"),
            medication_name=trim_lower("description"),
            is_active=is_open(end, as_of),
            days_since_start=days_since(start, as_of),
        )
    )


def stage_encounters(raw: DataFrame) -> DataFrame:
    """Stage encounters with UTC timestamps and two-decimal costs. Unparseable costs become null."""
    cost_cols = ("base_encounter_cost", "total_claim_cost", "payer_coverage")
    return _get_accepted_rows(raw, "encounters").select(
        alias_columns(
            encounter_id=F.col("id"),
            patient_id=F.col("patient"),
            encounter_start_ts=parse_iso_timestamp(F.col("start")),
            encounter_end_ts=parse_iso_timestamp(F.col("stop")),
            encounter_date=F.col("start_day"),
            encounter_class=trim_lower("encounterclass"),
            encounter_description=trim_lower("description"),
            reason_icd10_code=trim_upper("reasoncode"),
            reason_description=trim_lower("reasondescription"),
            payer=F.col("payer"),
            **{name: try_parse_decimal(F.col(name), 18, 2) for name in cost_cols},
        )
    )


def stage_observations(raw: DataFrame) -> DataFrame:
    """Stage observations with the raw value and, where numeric, its parsed decimal value."""
    return _get_accepted_rows(raw, "observations").select(
        alias_columns(
            patient_id=F.col("patient"),
            encounter_id=F.col("encounter"),
            observation_date=F.col("date_day"),
            loinc_code=trim_upper("code"),
            observation_name=trim_lower("description"),
            observation_value_raw=F.col("value"),
            observation_value_numeric=try_parse_decimal(F.col("value"), 10, 4),
            units=trim_lower("units"),
            observation_type=trim_lower("type"),
        )
    )


def stage_records(raw: Records, as_of: date) -> Records:
    """Apply standard staging to all five tables."""
    steps = {
        "patients": lambda: stage_patients(raw.patients, as_of),
        "conditions": lambda: stage_conditions(raw.conditions, as_of),
        "medications": lambda: stage_medications(raw.medications, as_of),
        "encounters": lambda: stage_encounters(raw.encounters),
        "observations": lambda: stage_observations(raw.observations),
    }
    return Records(lambda table: steps[table]())


def filter_records_as_of(raw: Records, as_of: date) -> Records:
    """Filter out raw records that start after ``as_of``.

    Lookback windows have no upper bound, so a historical run would otherwise include later records.
    All patients are kept, as are records with a null or unparseable start date.
    """

    def filter_table(table: str) -> DataFrame:
        if table == "patients":
            return raw.patients
        start = F.col(RAW_LAYOUTS[table].dates[0])
        # ISO dates sort lexicographically, so a string comparison avoids parsing most rows.
        has_started = F.substring(start, 1, 10) <= as_of.isoformat()
        return raw[table].filter(has_started | readable_day(start).isNull())

    return Records(filter_table)
