"""Lenient staging for runs that must not fail on or quarantine invalid rows.

Unparseable dates become null, strings are not normalized except for diagnosis codes, and a record
is active only if its stop column is null or empty.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.dates import age_in_year, days_since
from gapscope.functions.frames import alias_columns
from gapscope.functions.ordering import nulls_last_sort_fields
from gapscope.functions.parsing import readable_day, try_parse_decimal
from gapscope.functions.text import trim_upper, remove_dots
from gapscope.records import Records


def is_stop_date_missing() -> Column:
    """Check whether the raw stop column is null or an empty string."""
    return F.isnull("stop") | (F.col("stop") == "")


def stage_patients_leniently(raw: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate patients by id (including null), keeping the smallest raw birth date string."""
    attribute_cols = ["full_name", "gender", "race", "ethnicity", "state", "zip"]
    versions = raw.withColumn("full_name", F.concat("first", F.lit(" "), "last"))
    deduplicated = versions.groupBy(F.col("id").alias("patient_id")).agg(
        F.min(F.struct(*nulls_last_sort_fields("birthdate", *attribute_cols))).alias(
            "kept"
        )
    )
    return deduplicated.select(
        "patient_id",
        *[f"kept.{name}" for name in attribute_cols],
        "kept.birthdate",
        age_in_year(readable_day(F.col("kept.birthdate")), as_of).alias("age"),
    )


def stage_conditions_leniently(raw: DataFrame, as_of: date) -> DataFrame:
    """Stage diagnoses with a non-null code, uppercasing the code and removing dots."""
    onset_date = readable_day(F.col("start"))
    return raw.filter(F.isnotnull("code")).select(
        alias_columns(
            patient_id=F.col("patient"),
            encounter_id=F.col("encounter"),
            icd10_code=remove_dots(trim_upper("code")),
            condition_name=F.col("description"),
            onset_date=onset_date,
            resolved_date=readable_day(F.col("stop")),
            is_active=is_stop_date_missing(),
            days_since_onset=days_since(onset_date, as_of),
        )
    )


def stage_medications_leniently(raw: DataFrame, as_of: date) -> DataFrame:
    """Stage prescriptions with a non-null code, leaving the code and name unchanged."""
    start_date = readable_day(F.col("start"))
    return raw.filter(F.isnotnull("code")).select(
        alias_columns(
            patient_id=F.col("patient"),
            encounter_id=F.col("encounter"),
            rxnorm_code=F.col("code"),
            medication_name=F.col("description"),
            start_date=start_date,
            stop_date=readable_day(F.col("stop")),
            is_active=is_stop_date_missing(),
            days_since_start=days_since(start_date, as_of),
        )
    )


def stage_encounters_leniently(raw: DataFrame) -> DataFrame:
    """Stage visits with a non-null id, selecting the ids, class, date and description."""
    return raw.filter(F.isnotnull("id")).select(
        alias_columns(
            encounter_id=F.col("id"),
            patient_id=F.col("patient"),
            encounter_class=F.col("encounterclass"),
            encounter_date=readable_day(F.col("start")),
            description=F.col("description"),
        )
    )


def stage_observations_leniently(raw: DataFrame) -> DataFrame:
    """Stage observations with a non-null code, parsing values to two decimal places."""
    return raw.filter(F.isnotnull("code")).select(
        alias_columns(
            patient_id=F.col("patient"),
            encounter_id=F.col("encounter"),
            loinc_code=F.col("code"),
            observation_name=F.col("description"),
            numeric_value=try_parse_decimal(F.col("value"), 10, 2),
            units=F.col("units"),
            observation_date=readable_day(F.col("date")),
        )
    )


def stage_leniently(raw: Records, as_of: date) -> Records:
    """Apply lenient staging to all five tables."""
    steps = {
        "patients": lambda: stage_patients_leniently(raw.patients, as_of),
        "conditions": lambda: stage_conditions_leniently(raw.conditions, as_of),
        "medications": lambda: stage_medications_leniently(raw.medications, as_of),
        "encounters": lambda: stage_encounters_leniently(raw.encounters),
        "observations": lambda: stage_observations_leniently(raw.observations),
    }
    return Records(lambda table: steps[table]())
