"""Compare nearest-neighbour search with brute force, using small cells so that each query searches many of them."""

from datetime import date

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatgauge import OutlierSettings
from seatgauge.operators import neighbour_tasks, neighbours, outliers
from seatgauge.operators.neighbour_tasks import pack_cell, search_cell
from seatgauge.operators.neighbours import NeighbourIndex, SearchSpec
from seatgauge.runtime import materialize, create_local_df
from tests.compare import assert_same_rows

CURVE_SCHEMA = "country string, route string, departure_date date, departure_time string, flight_no bigint, curve array<double>"


def make_synthetic_curves(count, seed):
    """Generate mostly smooth curves, with 2% random noise curves and one third identical duplicates."""
    rng = np.random.default_rng(seed)
    curves = rng.uniform(0.5, 1, (count, 1)) - rng.uniform(
        0, 0.03, (count, 1)
    ) * np.arange(16)
    curves += rng.normal(0, 0.01, curves.shape)
    curves[: count // 50] = rng.uniform(0, 1.2, (count // 50, 16))
    curves[-(count // 3) :] = 1.0
    return curves


def create_curves_df(spark, curves_by_country):
    rows = [
        (country, "AAABBB", date(2023, 6, 1), None, flight_no, curve)
        for country, curves in curves_by_country.items()
        for flight_no, curve in enumerate(curves)
    ]
    return materialize(create_local_df(spark, rows, CURVE_SCHEMA))


def brute_force_knn_distances(curves, k):
    return np.array(
        [np.sort(np.linalg.norm(curves - curve, axis=1))[1 : k + 1] for curve in curves]
    )


def filter_by_country(pdf, country):
    return pdf[pdf.country == country].sort_values("flight_no")


def create_cell_table(vectors):
    ids = np.arange(len(vectors))
    return pa.table(
        {
            "cell": ["all"] * len(ids),
            "id": ids,
            "vector": list(vectors),
            "reach": ids + np.inf,
        }
    )


def distances_in_cell(queries, points, k, **options):
    spec = SearchSpec(
        k, "", lambda distances, _: {"distances": list(distances)}, **options
    )
    result = search_cell(
        create_cell_table(queries), pack_cell(create_cell_table(points)), spec
    )
    return neighbour_tasks.as_matrix(result.sort_by("id")["distances"])


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of query-point pairs compared at each search step (current process only)."""
    pair_counts = []
    original_within = neighbour_tasks._Cell._within

    def within_spy(cell, queries, limit, members, with_ids):
        pair_counts.append(len(queries) * len(members))
        return original_within(cell, queries, limit, members, with_ids)

    monkeypatch.setattr(neighbour_tasks._Cell, "_within", within_spy)
    return pair_counts


@pytest.fixture(scope="module")
def countries():
    return {
        "CL": make_synthetic_curves(1500, 1),
        "PE": make_synthetic_curves(12, 2),
        "EC": np.ones((1, 16)),
        "AR": np.ones((40, 16)),
    }


def test_multilevel_search_is_exact_for_out_of_sample_queries(spark, monkeypatch):
    # Broadcast the single first-level split, and force a shuffle join for the many second-level splits.
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_SPLITS", 1)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 3))
    queries = rng.normal(scale=3, size=(200, 3))
    points[0] = 1e9

    def create_vectors_df(vectors):
        rows = [("all", vector_id, vector) for vector_id, vector in enumerate(vectors)]
        return materialize(
            create_local_df(
                spark, rows, "group string, id bigint, vector array<double>"
            )
        )

    def build_result_columns(distances, ids):
        return {"distances": distances.tolist(), "neighbour_ids": ids.tolist()}

    schema = "distances array<double>, neighbour_ids array<bigint>"
    index = NeighbourIndex.build(create_vectors_df(points), cell_size=30)
    assert len(index.splits) >= 2
    assert index.points.groupBy("cell").count().agg(
        F.max("count"), F.sum("count")
    ).first() <= (30, 3000)
    actual = index.nearest(
        create_vectors_df(queries),
        SearchSpec(5, schema, build_result_columns, with_ids=True),
    ).collect()
    assert len(actual) == len(queries)
    for row in actual:
        distances = np.linalg.norm(points - queries[row.id], axis=1)
        assert row.neighbour_ids == list(np.argsort(distances)[:5])
        np.testing.assert_allclose(row.distances, np.sort(distances)[:5], rtol=1e-10)


def test_multi_cell_search_does_not_shuffle_distances(
    spark, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TOUR", 2500)
    vectors = np.random.default_rng(7).uniform(size=(6000, 16))
    curves_df = create_curves_df(spark, {"CL": vectors})
    bytes_before = shuffled_bytes()
    result = outliers.compute_neighbour_distances(
        curves_df, OutlierSettings(cell_size=4100)
    ).toPandas()
    assert 0 < shuffled_bytes() - bytes_before < 3000 * len(vectors)
    expected = brute_force_knn_distances(vectors, 1000).mean(axis=1)
    np.testing.assert_allclose(
        filter_by_country(result, "CL").mean_distance, expected, rtol=1e-12
    )


def test_cell_replication_is_bounded_with_many_query_batches(
    spark, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TOUR", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(neighbour_tasks, "LEAF_BYTES_IN_MEMORY", 100_000)
    vectors = np.random.default_rng(9).uniform(size=(2000, 16))
    curves_df = create_curves_df(spark, {"CL": vectors})
    bytes_before = shuffled_bytes()
    result = outliers.compute_neighbour_distances(
        curves_df, OutlierSettings(neighbours=50, cell_size=500)
    ).toPandas()
    assert 0 < shuffled_bytes() - bytes_before < 25 * vectors.nbytes
    expected = brute_force_knn_distances(vectors, 50).mean(axis=1)
    np.testing.assert_allclose(
        filter_by_country(result, "CL").mean_distance, expected, rtol=1e-12
    )


def test_multi_cell_search_skips_empty_cells():
    leaves = pack_cell(create_cell_table(np.eye(3))).drop_columns("cell").to_pylist()
    queries = [
        {"id": 5, "vector": [3.0, 0.0, 0.0], "reach": np.inf, "cells": ["all", "empty"]}
    ]
    batch = pa.record_batch(
        {"cell": ["all", None], "leaves": [leaves, None], "queries": [None, queries]}
    )
    (actual,) = neighbour_tasks.search_tours(
        [batch], SearchSpec(1, "", lambda distances, _: {"nearest": distances[:, 0]})
    )
    assert actual.to_pylist() == [{"id": 5, "nearest": 2.0}]


def test_mean_median_and_largest_distances_match_brute_force(spark, countries):
    settings = OutlierSettings(neighbours=20, cell_size=100)
    result = outliers.compute_neighbour_distances(
        create_curves_df(spark, countries), settings
    ).toPandas()
    for country in ("CL", "PE", "AR"):
        actual = filter_by_country(result, country)
        expected = brute_force_knn_distances(countries[country], 20)
        assert set(actual.neighbours) == {expected.shape[1]}
        np.testing.assert_allclose(
            actual.mean_distance, expected.mean(axis=1), atol=1e-12
        )
        np.testing.assert_allclose(
            actual.median_distance, np.median(expected, axis=1), atol=1e-12
        )
        np.testing.assert_allclose(
            actual.largest_distance, expected.max(axis=1), atol=1e-12
        )
    singleton = filter_by_country(result, "EC").iloc[0]
    assert (
        singleton.neighbours == 0
        and np.isnan(
            [
                singleton.mean_distance,
                singleton.median_distance,
                singleton.largest_distance,
            ]
        ).all()
    )


@pytest.mark.parametrize(
    ("measure", "reduce", "share"),
    [("mean", np.mean, 0.001), ("largest", np.max, 0.05)],
)
def test_drop_outlier_flights_matches_brute_force(
    spark, countries, measure, reduce, share
):
    settings = OutlierSettings(
        neighbours=20, share=share, measure=measure, cell_size=100
    )
    inliers = outliers.drop_outlier_flights(
        create_curves_df(spark, countries), settings
    ).toPandas()
    for country in ("CL", "PE", "AR"):
        scores = reduce(brute_force_knn_distances(countries[country], 20), axis=1)
        expected = np.flatnonzero(scores - np.quantile(scores, 1 - share) <= 1e-9)
        assert list(filter_by_country(inliers, country).flight_no) == list(expected)
    assert len(filter_by_country(inliers, "EC")) == 1


def test_approximate_search_bounds_distances_cheaply_and_is_exact_for_isolated_curves(
    compared_pairs,
):
    curves = np.unique(make_synthetic_curves(6000, 8), axis=0)
    upper_bounds = distances_in_cell(curves, curves, 101, rough=True)[:, 1:]
    exact = brute_force_knn_distances(curves, 100)
    assert sum(compared_pairs) < 400 * len(curves)
    assert (upper_bounds >= exact - 1e-12).all()
    most_isolated = np.argsort(exact[:, -1])[-40:]
    np.testing.assert_allclose(
        upper_bounds[most_isolated], exact[most_isolated], rtol=1e-10
    )


def test_estimated_scores_are_within_tolerance_and_flag_same_outliers(spark):
    # The worst case is a tight cluster whose size is close to the neighbour count k.
    cluster = np.random.default_rng(3).normal(0.1, 0.002, (1010, 16))
    curves_by_country = {
        "CL": np.vstack([make_synthetic_curves(7000, 4), cluster]),
        "PE": make_synthetic_curves(300, 5),
    }
    result = outliers.estimate_outliers(
        create_curves_df(spark, curves_by_country), OutlierSettings(cell_size=4100)
    ).toPandas()
    for country, curves in curves_by_country.items():
        actual = filter_by_country(result, country)
        exact = brute_force_knn_distances(curves, 1000).mean(axis=1)
        error = np.abs(actual.score.to_numpy() - exact)
        assert (error <= outliers.ESTIMATE_TOLERANCE * exact + 1e-9).all() and (
            actual.score >= exact - 1e-9
        ).all()
        assert list(actual.is_outlier) == list(exact - np.quantile(exact, 0.999) > 1e-9)
        assert (error.max() > 1e-6) == (country == "CL")


def test_search_prunes_smooth_cluster_for_offset_noisy_queries(compared_pairs):
    rng = np.random.default_rng(10)
    smooth = rng.normal(size=(20_000, 16)) * np.repeat([0.2, 0.001], [4, 12])
    noisy = rng.normal(size=(600, 16)) * 0.15 + np.repeat([0, 1], [4, 12])
    actual = distances_in_cell(noisy, np.vstack([smooth, noisy]), 101)
    assert sum(compared_pairs) < 1000 * len(noisy)
    np.testing.assert_allclose(
        actual[:, 1:], brute_force_knn_distances(noisy, 100), rtol=1e-10
    )


def test_adding_large_country_does_not_change_estimates_for_other_countries(
    spark, countries
):
    settings = OutlierSettings(neighbours=20, cell_size=100)
    baseline_df = outliers.estimate_outliers(
        create_curves_df(spark, countries), settings
    )
    extended_df = outliers.estimate_outliers(
        create_curves_df(spark, {"BR": make_synthetic_curves(4000, 6), **countries}),
        settings,
    )
    assert_same_rows(extended_df.where("country <> 'BR'"), baseline_df)


@hypothesis.settings(max_examples=25, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    count=st.integers(1, 20_000),
    k=st.integers(1, 1500),
    distinct=st.sampled_from([1, 40, 20_000]),
    offset=st.sampled_from([0.0, 1e6]),
    with_ids=st.booleans(),
)
def test_leaf_pruning_within_cell_preserves_all_neighbours(
    count, k, distinct, offset, with_ids
):
    rng = np.random.default_rng(count)
    points = (
        offset + make_synthetic_curves(distinct, k)[rng.integers(0, distinct, count)]
    )
    points[count // 2] *= 1e4
    queries = np.vstack(
        [
            points[:: count // 30 + 1],
            points[count // 2],
            offset + rng.uniform(-1, 2, (5, 16)),
        ]
    )

    def to_arrow_table(vectors):
        ids = np.arange(len(vectors))
        return pa.table(
            {
                "cell": ["all"] * len(ids),
                "id": ids,
                "vector": list(vectors),
                "reach": ids + np.inf,
            }
        )

    spec = SearchSpec(
        k,
        "",
        lambda distances, ids: {"distances": list(distances), "ids": list(ids)},
        with_ids,
    )
    actual = search_cell(
        to_arrow_table(queries), pack_cell(to_arrow_table(points)), spec
    ).to_pylist()
    assert sorted(row["id"] for row in actual) == list(range(len(queries)))
    for row in actual:
        distances = np.linalg.norm(points - queries[row["id"]], axis=1)
        np.testing.assert_allclose(
            row["distances"],
            np.append(np.sort(distances), [np.inf] * k)[:k],
            rtol=1e-10,
        )
        if with_ids:
            assert len(set(row["ids"][:count])) == min(k, count)
            np.testing.assert_allclose(
                distances[row["ids"][:count]], row["distances"][:count], rtol=1e-10
            )


def test_approximate_search_with_large_k_bounds_distances_in_few_steps(compared_pairs):
    curves = np.unique(make_synthetic_curves(6000, 9), axis=0)
    upper_bounds = distances_in_cell(curves, curves, 1001, rough=True)[:, 1:]
    assert len(compared_pairs) < len(curves) / neighbour_tasks.QUERIES_PER_BLOCK
    assert (upper_bounds >= brute_force_knn_distances(curves, 1000) - 1e-12).all()


def test_exact_scores_replace_bounds_without_shuffling_all_curves(
    spark, spark_conf, shuffled_bytes
):
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    vector = F.array(*[F.rand(seed) for seed in range(16)])
    columns = {"vector": vector, "score": F.lit(9.0), "is_exact": F.lit(False)}
    curves_df = materialize(spark.range(5000).withColumns(columns))
    bytes_before = shuffled_bytes()

    def search_stub(queries_df, _):
        return queries_df.withColumn("score", F.lit(1.0))

    updated_df = materialize(
        outliers._compute_exact_scores(
            curves_df, curves_df.where("id < 10"), search_stub, OutlierSettings()
        )
    )
    assert shuffled_bytes() - bytes_before < 5000
    assert set(updated_df.groupBy("score", "is_exact").count().collect()) == {
        (1.0, True, 10),
        (9.0, False, 4990),
    }
