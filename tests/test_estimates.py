"""Test approximate aggregations against exact results, and models against held-out years or simulated data."""

import json
import math
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from curbline.analysis import sketches
from curbline.models.arrest_likelihood import fit_arrest_likelihood, train
from curbline.models.contagion import CHANNELS, attribute_violence
from curbline.models.forecast import district_violence_forecast
from curbline.models.intervals import arrest_rate_intervals
from curbline.models.report import ConvergenceError
from curbline.models.segment_risk import segment_risk
from curbline.models.trajectories import trajectory_groups
from curbline.plans import estimates, inputs
from curbline.plans.sql import expand_includes
from curbline.settings import DEFAULT_SETTINGS
from curbline.sources.scratch import materialize
from curbline.sources.tables import read_table, read_tables
from tests.helpers import (
    make_df,
    make_incident,
    collect_rows,
    collect_sql_rows,
    make_street,
)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def yearly_counts(spark, data_dir):
    return materialize(inputs.load_yearly_counts(spark, data_dir, DEFAULT_SETTINGS))


def test_approx_distinct_cases_within_five_percent(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        """SELECT coalesce(district::VARCHAR, 'all'), coalesce(year(date)::VARCHAR, 'all'),
                  count(*), count(DISTINCT upper(trim(case_number)))
           FROM incidents WHERE year(date) BETWEEN 2014 AND 2026 AND district IS NOT NULL AND trim(case_number) != ''
           GROUP BY CUBE (district, year(date))""",
    )
    expected = [(*row[:3], pytest.approx(row[3], rel=0.05, abs=1)) for row in exact]
    assert collect_rows(estimates.approx_distinct_cases(spark, data_dir)) == expected


def test_distance_quantiles_within_half_percent_rank_error(spark, data_dir):
    query = """SELECT district, list(least_m ORDER BY least_m)
                   FROM (SELECT incident_id, min(distance_m) AS least_m FROM {{nearest_street}} GROUP BY ALL)
                   JOIN incidents USING (incident_id) WHERE district IS NOT NULL GROUP BY district"""
    exact = dict(collect_sql_rows(data_dir, expand_includes(query)))
    rows = collect_rows(estimates.approx_match_distance_quantiles(spark, data_dir))
    assert [row[0] for row in rows] == list(exact)
    for district, n, over_100m, *quantiles, max_distance in rows:
        values = np.array(exact[district])
        assert (n, over_100m, max_distance) == (
            len(values),
            (values > 100).sum(),
            pytest.approx(values[-1]),
        )
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = values[int((q - 0.005) * n) - 1]
            high = values[min(math.ceil((q + 0.005) * n), n - 1)]
            assert low - 1e-3 <= estimate <= high + 1e-3


def test_finds_frequent_blocks_when_cardinality_exceeds_sketch_capacity(spark):
    block_expr = """CASE WHEN id % 3 = 0 THEN ' hot' WHEN id % 150 IN (1, 2, 4) THEN 'BUSY' WHEN id % 75 = 5 THEN 'CALM'
                    ELSE string(id) END AS block"""
    incidents = spark.range(150_000).selectExpr(
        "7 AS district", "TIMESTAMP_NTZ '2020-01-01' AS date", block_expr
    )
    assert collect_rows(sketches.find_frequent_blocks(incidents)) == [
        (7, "BUSY", pytest.approx(3_000, abs=375), 150_000),
        (7, "HOT", pytest.approx(50_000, abs=375), 150_000),
    ]


def test_confidence_intervals_match_reference_bootstrap_and_are_deterministic(
    yearly_counts,
):
    rows = collect_rows(arrest_rate_intervals(yearly_counts))
    assert rows == collect_rows(arrest_rate_intervals(yearly_counts.repartition(5)))
    by_year = yearly_counts.where("yearly_violent_count > 0").toPandas().groupby("year")
    for (year, num_segments, rate, std_error, low, high), (
        expected_year,
        year_pdf,
    ) in zip(rows, by_year, strict=True):
        violent = year_pdf.yearly_violent_count.to_numpy()
        arrests = year_pdf.yearly_violent_arrests.to_numpy()
        sample_indices = np.random.default_rng(year).integers(
            0, len(year_pdf), (10_000, len(year_pdf))
        )
        rates = (
            100
            * arrests[sample_indices].sum(axis=1)
            / violent[sample_indices].sum(axis=1)
        )
        assert (year, num_segments, rate) == (
            expected_year,
            len(year_pdf),
            pytest.approx(100 * arrests.sum() / violent.sum()),
        )
        assert std_error == pytest.approx(rates.std(), rel=0.1)
        assert [low, high] == pytest.approx(
            np.quantile(rates, [0.025, 0.975]), abs=0.4 * rates.std()
        )


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_arrest_model_outperforms_offense_type_baseline(spark, data_dir, tmp_path):
    incidents = read_table(spark, data_dir, "incidents")
    fitted = fit_arrest_likelihood(incidents, str(tmp_path))
    labeled = incidents.where("arrest IS NOT NULL").toPandas()
    training = labeled[labeled.date.dt.year.between(2014, 2023)]
    scored = labeled[labeled.date.dt.year.between(2024, 2026)].merge(
        fitted.scores.toPandas(), how="outer", validate="1:1"
    )
    assert scored.probability.between(0, 1).all()
    assert scored.arrested.equals(scored.arrest)

    baseline_scores = scored.primary_type.map(
        training.groupby("primary_type").arrest.mean()
    ).fillna(training.arrest.mean())
    auc = area_under_roc(scored.arrest, scored.probability)
    assert auc > area_under_roc(scored.arrest, baseline_scores) + 0.02
    assert scored.probability.mean() == pytest.approx(scored.arrest.mean(), abs=0.03)
    (report_path,) = (tmp_path / "quality").glob("*.json")
    assert json.loads(report_path.read_text())["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_arrest_model_scores_null_and_unseen_features(spark, tmp_path):
    null_feature_row = make_incident(
        2, "2025-01-01", primary_type=None, description=None
    )
    rows = [
        make_incident(1),
        null_feature_row,
        make_incident(3, "2026-01-01", arrest=None),
    ]
    ((incident_id, _, probability),) = collect_rows(
        fit_arrest_likelihood(make_df(spark, "incidents", rows), str(tmp_path)).scores
    )
    assert incident_id == 2
    assert 0 < probability < 0.5


def test_forecast_outperforms_prior_year_baseline_without_data_leakage(
    spark, data_dir, tmp_path
):
    incidents = read_table(spark, data_dir, "incidents")
    fitted = district_violence_forecast(incidents, str(tmp_path))
    assert fitted.quality["forecast_error"] < fitted.quality["last_year_error"]
    query = """SELECT district, '2025' || year_month[5:],
                          count(*) FILTER (year = 2025), count(*) FILTER (year = 2024)
                   FROM {{classified_incidents}} WHERE is_violent = 1 AND year IN (2024, 2025) AND district IS NOT NULL
                   GROUP BY ALL"""
    nonzero_counts = fitted.scores.where("actual_count + last_year_count > 0").drop(
        "forecast"
    )
    assert collect_rows(nonzero_counts) == collect_sql_rows(
        data_dir, expand_includes(query)
    )

    fitted_without_holdout = district_violence_forecast(
        incidents.where("year(date) <= 2024"), str(tmp_path)
    )
    assert collect_rows(
        fitted_without_holdout.scores.drop("actual_count")
    ) == collect_rows(fitted.scores.drop("actual_count"))


def test_top_risk_quintile_captures_most_violence_without_data_leakage(
    spark, data_dir, yearly_counts, tmp_path
):
    streets = read_table(spark, data_dir, "streets")
    fitted = segment_risk(yearly_counts, streets, str(tmp_path))
    ranked = fitted.scores.toPandas().sort_values(
        ["expected_violent", "trans_id"], ascending=[False, True]
    )
    assert list(ranked.risk_rank) == list(
        range(1, streets.select("trans_id").dropna().distinct().count() + 1)
    )
    top_quintile_share = (
        ranked.actual_violent.head(math.ceil(len(ranked) / 5)).sum()
        / ranked.actual_violent.sum()
    )
    assert top_quintile_share == pytest.approx(fitted.quality["share_on_top_fifth"])
    assert top_quintile_share > 0.5
    assert 0.7 < ranked.expected_violent.sum() / ranked.actual_violent.sum() < 1.4

    fitted_without_holdout = segment_risk(
        yearly_counts.where("year <= 2024"), streets, str(tmp_path)
    )
    assert collect_rows(
        fitted_without_holdout.scores.drop("actual_violent")
    ) == collect_rows(fitted.scores.drop("actual_violent"))


def test_trajectory_clusters_are_compact_and_ordered_by_centroid(
    spark, yearly_counts, tmp_path
):
    assignments = (
        trajectory_groups(yearly_counts, str(tmp_path))
        .scores.toPandas()
        .set_index("trans_id")
        .sort_index()
    )
    full_years = yearly_counts.where("year <= 2025").toPandas()
    counts = full_years.pivot(
        index="trans_id", columns="year", values="yearly_total_crimes"
    )
    trajectories = np.log1p(counts.fillna(0))
    assert list(assignments.total_crimes) == list(counts.sum(axis=1))

    centroids = trajectories.groupby(assignments.group_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.sum(axis=1).is_monotonic_increasing
    distances = np.linalg.norm(
        trajectories.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(trajectories)), assignments.group_no - 1
    ]
    assert assigned_distances == pytest.approx(assignments.centre_distance.to_numpy())
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (trajectories - trajectories.mean()) ** 2
    ).to_numpy().sum()
    saved_cluster_sizes = collect_rows(
        spark.read.parquet(str(tmp_path / "groups")), "group_no", "segments"
    )
    assert saved_cluster_sizes == sorted(assignments.group_no.value_counts().items())


def test_handles_fewer_distinct_trajectories_than_clusters(spark, tmp_path):
    rows = [("a", 2015, 9), ("b", 2020, 1), ("c", 2020, 1), ("d", 2026, 4)]
    counts = make_df(spark, "trans_id string, year int, yearly_total_crimes long", rows)
    assert collect_rows(trajectory_groups(counts, str(tmp_path)).scores) == [
        ("a", 9, 2, 0),
        ("b", 1, 1, 0),
        ("c", 1, 1, 0),
    ]


def test_risk_model_trains_on_earliest_years_and_is_always_saved(spark, tmp_path):
    def fit_risk_model(violent_in_2015):
        count_columns = "yearly_violent_count long, yearly_total_crimes long, yearly_gun_poss_count long"
        counts = make_df(
            spark,
            f"trans_id string, year int, {count_columns}",
            [("1", 2015, violent_in_2015, 9, 0)],
        )
        output_dir = tmp_path / str(violent_in_2015)
        fitted = segment_risk(
            counts,
            make_df(spark, "streets", [make_street(1), make_street(2)]),
            str(output_dir),
        )
        *_, coefficient_2015 = GeneralizedLinearRegressionModel.load(
            str(output_dir / "model")
        ).coefficients[:5]
        return fitted.quality["expected_total"], coefficient_2015

    assert fit_risk_model(0) == (0, 0)
    expected_total, coefficient_2015 = fit_risk_model(9)
    assert expected_total > 0 and coefficient_2015 > 1


def test_unconverged_fit_raises_and_writes_no_output(
    spark, data_dir, yearly_counts, tmp_path
):
    incidents, streets = read_tables(spark, data_dir, "incidents", "streets")
    facts = inputs.fact_rows(spark, data_dir, DEFAULT_SETTINGS)
    output_dir = str(tmp_path)
    fit_fns = [
        partial(attribute_violence, facts, streets, output_dir),
        partial(segment_risk, yearly_counts, streets, output_dir),
        partial(trajectory_groups, yearly_counts, output_dir),
        partial(
            train, incidents.where("arrest IS NOT NULL"), f"{output_dir}/model", 2023
        ),
    ]
    for fit in fit_fns:
        with pytest.raises(ConvergenceError):
            fit(max_passes=2)
    assert not list(tmp_path.iterdir())


def test_detects_synthetic_contagion_in_sample_data(spark, data_dir, tmp_path):
    facts = inputs.create_fact_builder(spark, data_dir, DEFAULT_SETTINGS).build(
        spark.read.parquet(f"{data_dir}/contagion_incidents.parquet")
    )
    fitted = attribute_violence(
        facts, read_table(spark, data_dir, "streets"), str(tmp_path)
    )
    assert fitted.quality["contagion_share"] == pytest.approx(0.4, abs=0.12)


def simulate_violent_incidents(
    same_street_rate, adjacent_rate, num_streets=60, num_days=2000
):
    """Simulate (street, day, is_triggered) incidents on a chain of streets, given mean offspring per incident."""
    rng = np.random.default_rng(4)
    events = [
        (s, day, False)
        for s in range(num_streets)
        for day in rng.integers(0, num_days, rng.integers(10, 90))
    ]
    for source, day, _ in events:
        neighbours = [
            other for other in (source - 1, source + 1) if 0 <= other < num_streets
        ]
        offspring = [
            (source, day + rng.integers(1, 4))
            for _ in range(rng.poisson(same_street_rate))
        ]
        offspring += [
            (rng.choice(neighbours), day + rng.integers(4, 11))
            for _ in range(rng.poisson(adjacent_rate))
        ]
        events += [
            (s, offspring_day, True)
            for s, offspring_day in offspring
            if offspring_day < num_days
        ]
    return events


@pytest.mark.parametrize(("same_street", "touching"), [(0.3, 0.15), (0, 0)])
def test_recovers_contagion_parameters_from_simulated_incidents(
    spark, tmp_path, same_street, touching
):
    events = simulate_violent_incidents(same_street, touching)
    rows = [
        (n, s, str(s), datetime(2015, 1, 1) + timedelta(days=int(day)), 1)
        for n, (s, day, _) in enumerate(events)
    ]
    facts = make_df(
        spark,
        "incident_id long, street_id long, trans_id string, date timestamp_ntz, is_violent int",
        rows,
    )
    streets = make_df(
        spark,
        "streets",
        [make_street(n, (100 * n, 0), (100 * n + 100, 0)) for n in range(60)],
    )
    fitted = attribute_violence(facts, streets, str(tmp_path))

    true_rates = dict.fromkeys(CHANNELS, 0) | {
        "same_street_days_1_to_3": same_street,
        "touching_days_4_to_10": touching,
    }
    assert {name: fitted.quality[name] for name in CHANNELS} == pytest.approx(
        true_rates, abs=0.04
    )
    assert fitted.quality["passes"] < 15
    is_triggered = np.array([event[2] for event in events])
    probabilities = np.array(
        [
            row[1]
            for row in collect_rows(
                fitted.scores, "incident_id", "contagion_probability"
            )
        ]
    )
    assert probabilities.mean() == pytest.approx(is_triggered.mean(), abs=0.05)
    assert np.mean((probabilities > 0.5) == is_triggered) > 0.8
