"""Warehouse view definitions: five staging views and three patient history views.

Catalog views must be defined in SQL, so these mirror the DataFrame logic in ``operators.staging``
and ``operators.history``. Tests verify that both implementations return the same rows. Creating a
view does not read any data.
"""

from datetime import date
from string import Template

from gapscope.functions.parsing import (
    parse_iso_timestamp_sql,
    try_parse_date_sql,
    try_parse_decimal_sql,
)
from gapscope.operators.history import RECENCY_FLAGS, VISIT_CLASS_COUNTS
from gapscope.records import CLINICAL_TABLES, RAW_LAYOUTS, Records
from gapscope.sources.database import Database


def _cost_decimal_sql(column: str) -> str:
    return f"{try_parse_decimal_sql(column, 18, 2)} AS {column}"


_RECENCY_FLAGS_SQL = ", ".join(
    f"coalesce(days_since_start <= {days}, false) AS {flag}"
    for flag, days in RECENCY_FLAGS.items()
)
_VISIT_CLASS_COUNTS_SQL = ", ".join(
    f"count_if(encounter_class = '{visit_class}') AS {name}"
    for name, visit_class in VISIT_CLASS_COUNTS.items()
)

# Placeholders: $day is the as-of date, $<table> a raw table's valid rows, $<view> an upstream view.
VIEWS = {
    "stg_patients": """
        SELECT patient_id, birth_date, year($day) - year(birth_date) AS age,
               gender, race, ethnicity, city, state, zip
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY patient_id
                ORDER BY birthdate DESC NULLS LAST, gender NULLS LAST, race NULLS LAST,
                         ethnicity NULLS LAST, city NULLS LAST, state NULLS LAST, zip NULLS LAST
            ) AS version
            FROM (
                SELECT id AS patient_id, birthdate, birthdate_day AS birth_date, city, state, zip,
                       upper(trim(gender)) AS gender, upper(trim(race)) AS race,
                       upper(trim(ethnicity)) AS ethnicity
                FROM $patients
            )
        )
        WHERE version = 1""",
    "stg_conditions": """
        SELECT patient AS patient_id, encounter AS encounter_id,
               start_day AS condition_start_date, stop_day AS condition_end_date,
               upper(trim(code)) AS icd10_code_raw, replace(upper(trim(code)), '.') AS icd10_code,
               description AS condition_description, coalesce(stop_day > $day, true) AS is_active
        FROM $conditions""",
    "stg_medications": """
        SELECT patient AS patient_id, encounter AS encounter_id,
               start_day AS med_start_date, stop_day AS med_end_date,
               upper(trim(code)) AS rxnorm_code, lower(trim(description)) AS medication_name,
               coalesce(stop_day > $day, true) AS is_active,
               datediff($day, start_day) AS days_since_start
        FROM $medications""",
    "stg_encounters": f"""
        SELECT id AS encounter_id, patient AS patient_id,
               {parse_iso_timestamp_sql("start")} AS encounter_start_ts,
               {parse_iso_timestamp_sql("stop")} AS encounter_end_ts,
               start_day AS encounter_date, lower(trim(encounterclass)) AS encounter_class,
               lower(trim(description)) AS encounter_description,
               upper(trim(reasoncode)) AS reason_icd10_code,
               lower(trim(reasondescription)) AS reason_description, payer,
               {_cost_decimal_sql("base_encounter_cost")}, {_cost_decimal_sql("total_claim_cost")},
               {_cost_decimal_sql("payer_coverage")}
        FROM $encounters""",
    "stg_observations": f"""
        SELECT patient AS patient_id, encounter AS encounter_id, date_day AS observation_date,
               upper(trim(code)) AS loinc_code, lower(trim(description)) AS observation_name,
               value AS observation_value_raw,
               {try_parse_decimal_sql("value", 10, 4)} AS observation_value_numeric,
               lower(trim(units)) AS units, lower(trim(type)) AS observation_type
        FROM $observations""",
    "int_patient_conditions": """
        SELECT patient_id, encounter_id, icd10_code, icd10_code_raw, condition_description,
               condition_start_date, condition_end_date, is_active,
               datediff($day, condition_start_date) AS days_since_diagnosis, total_conditions_count
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY patient_id, icd10_code
                ORDER BY condition_start_date DESC NULLS FIRST, is_active DESC,
                         condition_end_date NULLS LAST, encounter_id NULLS LAST,
                         icd10_code_raw NULLS LAST, condition_description NULLS LAST
            ) AS recency
            FROM $stg_conditions
        )
        JOIN (
            SELECT patient_id, count(*) AS total_conditions_count
            FROM $stg_conditions GROUP BY patient_id
        ) USING (patient_id)
        LEFT SEMI JOIN $stg_patients USING (patient_id)
        WHERE recency = 1""",
    # Rank within each day and add later days' counts, so a skewed patient key spans multiple tasks.
    "int_active_medications": f"""
        WITH days AS (
            SELECT patient_id, rxnorm_code, med_start_date, count(*) AS started
            FROM $stg_medications GROUP BY patient_id, rxnorm_code, med_start_date
        ), registered_days AS (
            SELECT struct(patient_id, rxnorm_code, med_start_date) AS drug_day,
                   sum(started) OVER (
                       PARTITION BY patient_id, rxnorm_code ORDER BY med_start_date DESC NULLS FIRST
                   ) - started AS started_later
            FROM days LEFT SEMI JOIN $stg_patients USING (patient_id)
        )
        SELECT patient_id, encounter_id, rxnorm_code, medication_name, med_start_date, med_end_date,
               is_active, days_since_start, {_RECENCY_FLAGS_SQL},
               CAST(started_later + row_number() OVER (
                   PARTITION BY drug_day
                   ORDER BY is_active DESC, med_end_date NULLS LAST, encounter_id NULLS LAST,
                            medication_name NULLS LAST
               ) AS INT) AS med_recency_rank
        FROM (
            SELECT *, struct(patient_id, rxnorm_code, med_start_date) AS drug_day
            FROM $stg_medications
        )
        JOIN registered_days USING (drug_day)""",
    "int_encounter_summary": f"""
        SELECT * FROM (
            SELECT patient_id, count(*) AS total_encounters,
                   min(encounter_date) AS first_encounter_date,
                   max(encounter_date) AS last_encounter_date,
                   datediff($day, max(encounter_date)) AS days_since_last_encounter,
                   {_VISIT_CLASS_COUNTS_SQL},
                   count_if(encounter_date >= add_months($day, -12)) AS encounters_last_12m,
                   count_if(encounter_date >= add_months($day, -12)) > 0
                       AS has_qualifying_encounter,
                   sum(total_claim_cost) AS total_cost
            FROM $stg_encounters GROUP BY patient_id
        )
        LEFT SEMI JOIN $stg_patients USING (patient_id)""",
}


def create_views(raw: Records, as_of: date, database: Database) -> None:
    """Create the views for ``as_of``. They are not materialized and reflect raw table reloads.

    If the raw tables are in the catalog, the views are named ``<database>.<view>`` and are visible
    to every session sharing it. Otherwise they are session-scoped temporary views named
    ``<database>_<view>``.
    """
    database.create()
    substitutions = {"day": f"DATE '{as_of.isoformat()}'"}
    for table in CLINICAL_TABLES:
        raw_df = raw[table]
        source = f"{raw.database}.{table}"
        if not raw.database:
            source = database.expose(f"raw_{table}", raw_df)
        substitutions[table] = _accepted_rows_sql(source, table)
    for view, sql_template in VIEWS.items():
        substitutions[view] = (
            database.qualified(view) if raw.database else f"{database.name}_{view}"
        )
        view_type = "VIEW" if raw.database else "TEMPORARY VIEW"
        query = Template(sql_template).substitute(substitutions)
        database.spark.sql(
            f"CREATE OR REPLACE {view_type} {substitutions[view]} AS {query}"
        )


def _accepted_rows_sql(source: str, table: str) -> str:
    """Build a subquery for a raw table's valid rows, adding each parsed date as ``<name>_day``."""
    layout = RAW_LAYOUTS[table]
    date_exprs = ", ".join(
        f"{try_parse_date_sql(name)} AS {name}_day" for name in layout.dates
    )
    predicates = [f"{name} IS NOT NULL" for name in layout.required]
    predicates += [
        f"({name} IS NULL OR {name}_day IS NOT NULL)" for name in layout.dates
    ]
    return f"(SELECT * FROM (SELECT *, {date_exprs} FROM {source}) WHERE {' AND '.join(predicates)})"
