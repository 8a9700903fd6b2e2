"""Tests for models and estimates against brute-force references and held-out outcomes."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from gapscope.queries import data_quality, models
from gapscope.queries.sql import build_standalone_sql
from gapscope.schemas import TABLE_SCHEMAS
from tests.comparison import assert_same_rows, run_sql
from tests.extracts import write_extract


def run_reference_query(sql: str, extract_dir: str) -> pd.DataFrame:
    return run_sql(build_standalone_sql(sql), extract_dir).to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    u_statistic = (
        scores.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def load_tables(extract_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{extract_dir}/{table}.parquet").to_pylist()
        for table in TABLE_SCHEMAS
    }


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_standardized_rates_match_patient_level_raking(spark, extracts, extract):
    extract_dir = extracts[extract]
    margins_sql = (
        "(age >= 45)::INT + (age >= 65)::INT + (age >= 75)::INT AS band, gender, race"
    )
    population = run_reference_query(
        f"SELECT {margins_sql} FROM stage_patients", extract_dir
    ).dropna()
    cohorts = run_reference_query(
        f"SELECT quality_measure, has_gap, {margins_sql} FROM run_gap_analysis",
        extract_dir,
    )
    expected = {}
    for measure, cohort in cohorts.dropna().groupby("quality_measure"):
        weights = pd.Series(1.0, cohort.index)
        for column in ["band", "gender", "race"] * 20:
            target_totals = cohort[column].map(population[column].value_counts())
            weights *= target_totals / weights.groupby(cohort[column]).transform("sum")
        weighted_rate = weights[cohort.has_gap].sum() / weights.sum()
        effective_sample_size = weights.sum() ** 2 / (weights**2).sum()
        expected[measure] = pytest.approx(
            (len(cohort), cohort.has_gap.mean(), weighted_rate, effective_sample_size),
            rel=1e-9,
        )
    rates = models.standardized_gap_rates(spark, extract_dir).collect()
    assert {row.quality_measure: row[1:] for row in rates} == expected


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_adjusted_odds_minimize_l2_regularized_loss(spark, extracts, extract):
    extract_dir = extracts[extract]
    patients = run_reference_query(
        """SELECT quality_measure, has_gap, 1 AS intercept, (age - 65) / 10 AS age_decade,
                  gender = 'F' AS female, race = 'BLACK' AS race_black,
                  race = 'ASIAN' AS race_asian, race = 'NATIVE' AS race_native,
                  race NOT IN ('WHITE', 'BLACK', 'ASIAN', 'NATIVE') AS race_other
           FROM run_gap_analysis
           WHERE age IS NOT NULL AND race IS NOT NULL AND gender IN ('M', 'F')""",
        extract_dir,
    )
    by_measure = patients.groupby("quality_measure")
    cohorts = {
        measure: group for measure, group in by_measure if group.has_gap.nunique() > 1
    }
    odds = models.adjusted_gap_odds(spark, extract_dir).toPandas()
    assert set(odds.quality_measure) == set(cohorts)
    for measure, fit in odds.groupby("quality_measure"):
        cohort = cohorts[measure]
        beta = np.log(fit.odds_ratio.to_numpy())
        design_matrix = cohort[fit.term].to_numpy(float)
        residuals = 1 / (1 + np.exp(-design_matrix @ beta)) - cohort.has_gap.to_numpy(
            float
        )
        gradient = design_matrix.T @ residuals + np.where(
            fit.term == "intercept", 0, beta
        )
        assert np.abs(gradient).max() < 1e-8
        assert list(fit.patients) == [len(cohort)] * 7


def test_risk_model_meets_auc_and_calibration_thresholds_on_later_period(
    spark, extracts
):
    extract_dir = extracts["sf0.1"]
    predictions = models.gap_risk_model(spark, extract_dir).toArrow()
    expected_sql = """SELECT quality_measure, patient_id, later.has_gap AS later_gap
               FROM (FROM dated_verdicts WHERE as_of = DATE '2023-12-31' AND NOT has_gap)
               LEFT JOIN (FROM dated_verdicts WHERE as_of = DATE '2024-06-30') later
                   USING (quality_measure, patient_id)"""
    assert_same_rows(
        predictions.drop_columns("risk"),
        run_sql(build_standalone_sql(expected_sql), extract_dir),
    )
    assert predictions.to_pandas().risk.between(0, 1).all()
    labeled = predictions.to_pandas().dropna()
    assert area_under_curve(labeled.risk, labeled.later_gap) >= 0.72
    assert abs(labeled.risk.mean() - labeled.later_gap.mean()) <= 0.05


def test_risk_scores_ignore_records_after_scoring_date(spark, extracts, tmp_path):
    tables = load_tables(extracts["sf0.01"])
    for table, column in (("medications", "start"), ("observations", "date")):
        tables[table] = [
            row for row in tables[table] if (row[column] or "")[:4] != "2024"
        ]
    expected, actual = (
        models.gap_risk_model(spark, extract_dir).drop("later_gap").toArrow()
        for extract_dir in (
            extracts["sf0.01"],
            write_extract(tmp_path, tables, parts=3),
        )
    )
    assert_same_rows(actual, expected)


def test_note_classifier_meets_auc_threshold_on_held_out_notes(spark, extracts):
    extract_dir = extracts["sf0.1"]
    predictions = models.note_gap_classifier(spark, extract_dir).toArrow()
    expected_sql = """SELECT note_id,
                       CASE WHEN verdict IS NULL THEN 'unlabeled' WHEN note_id % 5 = 0 THEN 'test'
                            ELSE 'train' END AS split,
                       verdict AS label
                FROM clinical_notes LEFT JOIN (
                    SELECT note_id, if(confidence_score >= 0.6, has_care_gap, NULL) AS verdict
                    FROM parse_abstractions
                    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY note_id)
                ) USING (note_id)"""
    assert_same_rows(
        predictions.drop_columns("gap_probability"),
        run_sql(build_standalone_sql(expected_sql), extract_dir),
    )
    notes = predictions.to_pandas().merge(
        run_reference_query("FROM clinical_notes", extract_dir).fillna("")
    )
    assert notes.gap_probability.between(0, 1).all()
    assert notes.groupby("clinical_note").gap_probability.nunique().max() == 1
    held_out = notes[notes.split == "test"]
    assert area_under_curve(held_out.gap_probability, held_out.label) >= 0.85


def test_note_classifier_does_not_leak_held_out_labels(spark, extracts, tmp_path):
    tables = load_tables(extracts["sf0.01"])
    tables["model_replies"] = [
        row for row in tables["model_replies"] if row["note_id"] % 5
    ]
    expected, actual = (
        models.note_gap_classifier(spark, extract_dir)
        .select("note_id", "gap_probability")
        .toArrow()
        for extract_dir in (
            extracts["sf0.01"],
            write_extract(tmp_path, tables, parts=3),
        )
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("extract", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, extracts, extract):
    extract_dir = extracts[extract]
    segments = models.gap_patient_segments(spark, extract_dir).toArrow()
    expected_sql = """SELECT patient_id, age, gap_count,
                         coalesce(encounters_last_12m, 0) AS encounters_last_12m,
                         coalesce(total_cost, 0) AS total_cost
                  FROM patient_gap_burden JOIN stage_patients USING (patient_id)
                  LEFT JOIN encounter_summary USING (patient_id)
                  WHERE age IS NOT NULL"""
    assert_same_rows(
        segments.drop_columns("segment"),
        run_sql(build_standalone_sql(expected_sql), extract_dir),
    )
    patients = segments.to_pandas()
    cost = patients.total_cost.astype(float).clip(lower=0)
    features = np.c_[
        patients.age,
        patients.gap_count,
        np.log1p(patients.encounters_last_12m),
        np.log1p(cost),
    ]
    features = (features - features.mean(0)) / features.std(0)
    assert set(patients.segment) == set(range(5))
    centroids = np.array(
        [features[patients.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == patients.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(patients)), patients.segment].sum()
        <= 0.55 * (features**2).sum()
    )


def test_segments_do_not_depend_on_file_layout(spark, extracts, tmp_path):
    reordered = {
        table: rows[::-1] for table, rows in load_tables(extracts["sf0.01"]).items()
    }
    original_segments, reordered_segments = (
        models.gap_patient_segments(spark, extract_dir).toArrow()
        for extract_dir in (
            extracts["sf0.01"],
            write_extract(tmp_path, reordered, parts=3),
        )
    )
    assert_same_rows(original_segments, reordered_segments)


def test_single_patient_produces_one_segment(spark, extracts, tmp_path):
    tables = {
        "quality_measures": load_tables(extracts["odd"])["quality_measures"],
        "patients": [{"id": "a", "birthdate": "1950-01-01"}],
        "conditions": [{"patient": "a", "code": "I50.9"}],
    }
    segments_df = models.gap_patient_segments(spark, write_extract(tmp_path, tables))
    assert segments_df.collect() == [("a", 74, 1, 0, 0, 0)]


@pytest.mark.parametrize("extract", ["sf0.1", "odd"])
def test_approx_patient_counts_per_code_are_within_tolerance(spark, extracts, extract):
    exact_counts = run_reference_query(
        """SELECT source, code, period, count(*) AS records, count(DISTINCT patient_id) AS exact
           FROM (
               SELECT *, unnest(['all', strftime(day, '%Y')]) AS period FROM (
                   SELECT 'conditions', icd10_code, condition_start_date, patient_id
                   FROM stage_conditions UNION ALL
                   SELECT 'medications', rxnorm_code, med_start_date, patient_id
                   FROM stage_medications UNION ALL
                   SELECT 'observations', loinc_code, observation_date, patient_id
                   FROM stage_observations
               ) AS coded(source, code, day, patient_id)
           )
           WHERE period IS NOT NULL GROUP BY ALL""",
        extracts[extract],
    )
    estimates = data_quality.approx_code_prevalence(spark, extracts[extract]).toPandas()
    merged = estimates.merge(exact_counts)
    assert len(merged) == len(estimates) == len(exact_counts)
    assert (merged.approx_patients >= 1).all()
    assert (
        (merged.approx_patients - merged.exact).abs()
        <= np.maximum(3, merged.exact / 10)
    ).all()


@pytest.mark.parametrize("extract", ["sf0.1", "odd"])
def test_approx_percentiles_are_within_one_percent_rank_error(spark, extracts, extract):
    readings_sql = """SELECT loinc_code, coalesce(units, '') AS unit,
                         list_sort(list(observation_value_numeric)) AS readings
                  FROM stage_observations WHERE observation_value_numeric IS NOT NULL
                  GROUP BY ALL"""
    readings_by_lab = {
        (code, unit): v
        for code, unit, v in run_reference_query(readings_sql, extracts[extract]).values
    }
    percentile_rows = data_quality.approx_lab_percentiles(
        spark, extracts[extract]
    ).collect()
    assert {(row.loinc_code, row.units) for row in percentile_rows} == set(
        readings_by_lab
    )
    for row in percentile_rows:
        values = readings_by_lab[row.loinc_code, row.units]
        assert (row.readings, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (5, 25, 50, 75, 95):
            estimate = row[f"p{percentile:02d}"]
            assert (values < estimate).sum() <= (percentile + 1) / 100 * len(values) + 1
            assert (values <= estimate).sum() >= (percentile - 1) / 100 * len(
                values
            ) - 1
