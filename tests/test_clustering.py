import numpy as np
import pytest

from tests.support import brute_force
from tests.support.tables import read_rows, collect_tuples
from ticketloom.plans.models import ticket_topic_clusters
from ticketloom.sources.store import Table


def validate_and_score_clusters(
    rows: list[tuple], vectors: np.ndarray, max_clusters: int
) -> float:
    """Validate (id, cluster, size, distance) rows and return the ratio of within-cluster to total sum of squares."""
    ids, assignments, sizes, distances = map(np.array, zip(*rows))
    cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
    centroids = np.array(
        [vectors[assignments == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    centroid_distances = np.stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids], axis=1
    )
    assert len(cluster_ids) <= max_clusters and cluster_ids.tolist() == [
        ids[assignments == cluster_id].min() for cluster_id in cluster_ids
    ]
    assert sizes.tolist() == np.bincount(cluster_indices)[cluster_indices].tolist()
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), cluster_indices]
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98
    assert len(
        {(row.tobytes(), cluster_id) for row, cluster_id in zip(vectors, assignments)}
    ) == len({row.tobytes() for row in vectors})
    return distances.sum() / (np.square(vectors - vectors.mean(axis=0)).sum() or 1)


def test_topic_clusters_converge_and_are_compact(spark, data_dir):
    texts = {
        row["row_id"]: row["short_description"] or ""
        for row in read_rows(data_dir, "raw_tickets")
    }
    rows = collect_tuples(ticket_topic_clusters(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(
        row_id for row_id, text in texts.items() if text.split()
    )
    assert (
        validate_and_score_clusters(
            rows, brute_force.word_vectors([texts[row[0]] for row in rows]), 20
        )
        <= 0.8
    )
