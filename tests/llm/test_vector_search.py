import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from postflow.llm import exact_search, plans, vectors
from postflow.llm.definitions import load_sql_definition
from postflow.llm.exact_search import exact_top_k, segment_lengths, segment_statistics
from postflow.llm.multi_index import Codebooks, MultiIndex
from postflow.llm.vectors import TopKTile, Vectors
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    assert_matches_statement,
    read_table_rows,
    with_extra_columns,
)

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0, 2.0]),
    (0, [1.0, 0.0, 2.0]),
    (1, [3.0]),
    (1, [9.0, 9.0, 9.0]),
    (2, [1.0, 5.0, 1.0]),
    (3, [0.0, 0.0, 0.0]),
    (4, []),
    (5, [-1.0, 0.0, 0.0]),
    (100, None),
    (200, [1.0, None, 1.0]),
    (300, [math.nan, 1.0, 1.0]),
    (400, [-math.inf, 1.0, 1.0]),
    (None, [8.0, 8.0, 8.0]),
]


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    ).coalesce(3)
    return with_extra_columns(df, "rank", "shard", "cell", "score")


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def recall(actual, expected):
    true_pairs = {(row[0], row[2]) for row in expected}
    return len(true_pairs & {(row[0], row[2]) for row in actual}) / len(true_pairs)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "ITEM_VALUES_PER_TILE", 700)
    monkeypatch.setattr(vectors, "QUERY_VALUES_PER_TILE", 700)


@pytest.fixture(scope="module")
def tied_matrix():
    """Return integer-valued vectors with widely varying norms and many tied scores.

    One third of the rows are identical.
    """
    rng = np.random.default_rng(0)
    matrix = rng.integers(-2, 3, (600, 11)) * rng.integers(1, 5, (600, 1))
    matrix[::3] = matrix[0]
    return matrix.astype(float)


def test_exact_and_full_depth_index_search_match_brute_force(
    spark, small_tiles, tied_matrix
):
    items = Vectors.of(create_vectors_df(spark, enumerate(tied_matrix.tolist())))
    queries = items.where(col("vec_id") % 7 == 0)
    index = MultiIndex.build(items, training_vectors=100)
    assert (
        index.cell_sizes.sum() == 600
        and index.cell_sizes.max() > 3 * items.rows_per_shard()
    )
    for result_df in (
        exact_top_k(queries, items, 6),
        index.search(queries, 6, depth=600),
    ):
        assert collect_rows(result_df) == list(
            brute_force_top_k(tied_matrix, range(0, 600, 7), 6)
        )
        assert "Broadcast" not in get_physical_plan(
            result_df
        ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize("dimension", [1, 7, 64])
def test_finer_segments_give_tighter_distance_bounds(dimension):
    left, right = np.random.default_rng(1).normal(size=(2, 200, dimension))
    bounds = [
        np.linalg.norm(
            segment_statistics(left, length) - segment_statistics(right, length), axis=1
        )
        for length in segment_lengths(dimension)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert bounds[-1] == pytest.approx(np.linalg.norm(left - right, axis=1))


def test_coarse_to_fine_search_prunes_smooth_vectors_without_false_negatives(
    monkeypatch,
):
    def paired_products_spy(left, right, left_rows, right_rows):
        recorded_dims.append(left.shape[1])
        return vectors.paired_products(left, right, left_rows, right_rows)

    matrix = np.random.default_rng(2).normal(size=(5000, 64)).cumsum(axis=1)
    recorded_dims = []
    table = pa.table({"vec_id": np.arange(5000), "embedding": matrix.tolist()})
    tile = TopKTile(table[:20], table, 64, 3, skip_own_id=True)
    monkeypatch.setattr(exact_search, "paired_products", paired_products_spy)
    exact_search.search_coarse_to_fine(tile)
    expected = [
        (query_id, *match)
        for query_id, _, *match in brute_force_top_k(matrix, range(20), 3)
    ]
    assert_same_rows(collect_rows(tile.best()), expected)
    assert min(recorded_dims) < 64


def test_nearest_cells_yields_all_cells_by_ascending_distance():
    rng = np.random.default_rng(3)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    cell_distances = np.add.outer(*codebooks.distances(query)).ravel()
    assert list(codebooks.nearest_cells(query)) == np.argsort(cell_distances).tolist()


def test_clustered_vectors_reach_target_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    matrix = np.float32(centroids + rng.normal(0, 0.2, (4000, 16))).astype(float)
    items = Vectors.of(create_vectors_df(spark, enumerate(matrix.tolist())))
    queries = items.where(col("vec_id") % 20 == 0)
    index = MultiIndex.build(items, 48)
    depth = index.depth_for_recall(queries, 10, calibration_queries=80)
    actual = collect_rows(index.search(queries, 10, depth))
    assert (
        depth < 400
        and recall(actual, list(brute_force_top_k(matrix, range(0, 4000, 20), 10)))
        >= 0.9
    )


@pytest.mark.parametrize(
    ("plan", "rows", "matches"),
    [
        (
            plans.exact_neighbours,
            EDGE_CASE_VECTORS,
            [(1, 3 << 16), (2, 3 << 16), (3, 0), (4, 0), (5, -1 << 16)],
        ),
        (
            plans.approximate_neighbours,
            EDGE_CASE_VECTORS,
            [(1, 3.0), (2, 3.0), (5, -1.0)],
        ),
        (plans.approximate_neighbours, [(0, [1.0])], []),
        (plans.exact_neighbours, [], []),
        (plans.approximate_neighbours, [], []),
    ],
)
def test_plans_handle_edge_case_vectors_and_small_inputs(
    spark, tmp_path, plan, rows, matches
):
    create_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, rank, *match) for rank, match in enumerate(matches, 1)]
    assert collect_rows(plan(spark, str(tmp_path))) == expected


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**40, 0]),
        (4, [-(2**62), 0]),
    ]
    items = Vectors.of(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")
    )
    actual = collect_rows(exact_top_k(items.where(col("vec_id") == 0), items, 4))
    expected = [(3, 2**63 - 1), (2, 2**60 + 2), (1, 2**60 + 1), (4, -(2**63))]
    assert [row[2:] for row in actual] == expected


def test_exact_plan_matches_sql_definition(spark, sample_dir):
    result_df = plans.exact_neighbours(spark, sample_dir)
    assert_matches_statement(
        result_df, sample_dir, load_sql_definition("exact_neighbours")
    )


def test_approximate_plan_reaches_90_percent_recall_with_exact_scores(
    spark, large_sample_dir
):
    rows = read_table_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    matrix = np.array([vector for _, vector in rows])
    expected = list(brute_force_top_k(matrix, range(0, len(matrix), 20), 20))
    actual = collect_rows(plans.approximate_neighbours(spark, large_sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[query_id] @ matrix[vec_id] for query_id, _, vec_id, _ in actual]
    )
    assert recall(actual, expected) >= 0.9
