"""Tests for approximate jobs, comparing estimates with exact values and models with simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, when

from tallyflow.functions.numbers import parse_count
from tallyflow.jobs.deliveries.profiles import (
    PERCENTS,
    file_profile,
    review_sample,
    size_quantiles,
)
from tallyflow.jobs.demography.models import age_profile_clusters, decline_risk
from tallyflow.jobs.sql import AGE_CELLS, CONSECUTIVE_YEARS, parse_count_sql
from tallyflow.sources.datasets import read_dataset
from tests.comparing import to_multiset, run_sql


def fetch(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT file_year, provincia, count(*), count(DISTINCT municipio),
        count(DISTINCT [municipio, seccion, sexo, edad]) FROM population_ages GROUP BY ALL"""
    expected = {row[:2]: row[2:] for row in fetch(data_dir, sql)}
    actual = {row[:2]: row[2:] for row in file_profile(spark, data_dir).collect()}
    assert actual.keys() == expected.keys()
    for group, (row_count, *estimates) in actual.items():
        assert row_count == expected[group][0]
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(estimates, expected[group][1:])
        )


def test_quantiles_are_input_values_within_rank_tolerance(
    spark, medium_dir, awkward_dir
):
    sql = f"""SELECT file_year, sexo, {parse_count_sql("total")} AS people FROM population_rows
        WHERE sexo IN ('Ambos sexos', 'Hombres', 'Mujeres') AND people IS NOT NULL ORDER BY people"""
    for input_dir in (medium_dir, awkward_dir):
        groups = defaultdict(list)
        for year, sex, population in fetch(input_dir, sql):
            groups[year, sex].append(population)
        actual = size_quantiles(spark, input_dir).collect()
        assert len(actual) == len(groups) * len(PERCENTS)
        for year, sex, percentile, count, population in actual:
            values = groups[year, sex]
            min_rank = bisect_left(values, population) + 1
            max_rank = bisect_right(values, population)
            tolerance = 0.005 * count + 1
            assert count == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )


def test_review_sample_returns_unchanged_rows_from_every_stratum(spark, data_dir):
    rows = set(fetch(data_dir, "FROM population_rows"))
    stratum_sizes = Counter(row[1:3] for row in rows)
    sample = review_sample(spark, data_dir).collect()
    assert len({row[:6] for row in sample} & rows) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert all(row.stratum_rows == stratum_sizes[row[1:3]] for row in sample)


def test_clustering_is_deterministic_and_beats_senior_share_baseline(
    spark, medium_dir, configure
):
    age_counts = defaultdict(lambda: np.zeros(18))
    sql = f"""WITH {AGE_CELLS} SELECT provincia, municipio, age, people FROM cells
        WHERE file_year = 2025 AND sexo = 'Ambos sexos' AND age IS NOT NULL AND people > 0"""
    for province, municipality, age, population in fetch(medium_dir, sql):
        age_counts[province, municipality][age // 5] += population
    profiles = {place: counts / counts.sum() for place, counts in age_counts.items()}

    def compute_inertia(groups):
        return sum(
            ((points - points.mean(axis=0)) ** 2).sum()
            for points in map(np.array, groups)
        )

    actual = age_profile_clusters(spark, medium_dir).collect()
    assert {row[:2]: row.people for row in actual} == {
        place: counts.sum() for place, counts in age_counts.items()
    }
    clusters = [
        [profiles[row[:2]] for row in actual if row.cluster == cluster_id]
        for cluster_id in range(5)
    ]
    baseline_clusters = np.array_split(
        sorted(profiles.values(), key=lambda shares: shares[13:].sum()), 5
    )
    assert compute_inertia(clusters) <= 0.9 * compute_inertia(baseline_clusters)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "100k",
        }
    )
    assert to_multiset(age_profile_clusters(spark, medium_dir)) == to_multiset(actual)


def test_risk_model_beats_prior_year_base_rate_on_holdout_year(spark, medium_dir):
    sql = f"""WITH {CONSECUTIVE_YEARS} SELECT provincia, municipio, a.people < a.people_before AS fell, b.people < b.people_before
        FROM steps a JOIN steps b USING (provincia, municipio) WHERE a.file_year = 2024 AND b.file_year = 2025"""
    places = fetch(medium_dir, sql)
    predictions = decline_risk(spark, medium_dir).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        (*row[:2], row[3]) for row in places
    )
    labels = np.array([row.declined for row in predictions])
    risk = np.array([row.risk for row in predictions])
    base_rate = np.mean([row[2] for row in places])
    assert np.mean((risk - labels) ** 2) < 0.9 * np.mean((base_rate - labels) ** 2)


def test_risk_model_has_no_leakage_from_target_year(spark, tmp_path, small_dir):
    df = read_dataset(spark, small_dir, "population_rows")
    # Leave unparseable counts unchanged, because they determine whether a place appears in the output.
    is_valid_target = (col("file_year") == 2025) & parse_count("total").isNotNull()
    modified_df = df.withColumn(
        "total", when(is_valid_target, "1").otherwise(col("total"))
    )
    modified_df.repartition(3).write.parquet(str(tmp_path / "population_rows.parquet"))
    expected_df, actual_df = (
        decline_risk(spark, input_dir).drop("declined")
        for input_dir in (small_dir, str(tmp_path))
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_models_handle_small_and_edge_case_inputs(spark, awkward_dir):
    assert all(
        0 <= row.cluster < 5
        for row in age_profile_clusters(spark, awkward_dir).collect()
    )
    assert all(0 <= row.risk <= 1 for row in decline_risk(spark, awkward_dir).collect())
    assert age_profile_clusters(spark, awkward_dir, year=1900).isEmpty()
    assert decline_risk(spark, awkward_dir, year=1900).isEmpty()
