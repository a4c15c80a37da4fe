import math

import numpy as np

from heliosweep.llm import queries
from heliosweep.llm.embedding_dedup import embedding_components
from tests.llm.support import label_connected_components, sorted_rows, read


def brute_force(vectors: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.9
    roots = label_connected_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    return [
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in enumerate(roots)
    ]


def test_sample_embeddings_match_brute_force(sample):
    rows = sorted(read(sample, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force(np.array([row["embedding"] for row in rows]))
    expected = [
        (rows[i]["vec_id"], degree, rows[root]["vec_id"], is_root)
        for i, degree, root, is_root in expected
    ]
    assert sorted_rows(
        queries.embedding_duplicates(sample.spark, sample.folder).collect()
    ) == sorted_rows(expected)


def test_pruning_and_tiling_preserve_all_edges(spark, as_if_huge):
    """Use anisotropic clusters with cosine similarities on both sides of the threshold; a third are duplicates."""
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(80, 24)).repeat(8, axis=0) + 0.33 * rng.normal(size=(640, 24))
    ) * 0.85 ** np.arange(24)
    vectors = (
        np.vstack([vectors, vectors[:1].repeat(300, axis=0), 3 * vectors[:20]])
        .astype(np.float32)
        .astype(float)
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    assert sorted_rows(embedding_components(df).collect()) == sorted_rows(
        brute_force(vectors)
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows],
        "vec_id long, embedding array<double>",
    )
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    conflicting_cols_df = df.selectExpr("*", "0 AS vector", "0 AS id")
    assert sorted_rows(
        embedding_components(conflicting_cols_df).collect()
    ) == sorted_rows(expected)
    assert embedding_components(df.limit(0)).collect() == []
