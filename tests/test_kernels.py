"""Property-based tests comparing the in-task graph kernels with brute force on small graphs."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from timepoint.operators.graph import kernels

nodes = st.sampled_from("abcdefg")
graphs = st.dictionaries(
    st.tuples(nodes, nodes), st.sampled_from([0.5, 1.0, 2.0]), min_size=1, max_size=20
).map(lambda weights: [(*endpoints, weight) for endpoints, weight in weights.items()])
deterministic_settings = settings(derandomize=True, deadline=None, database=None)


def table(columns, rows):
    return pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])


def batches_to_rows(batches):
    return [
        tuple(row.values()) for batch in batches for row in pa.table(batch).to_pylist()
    ]


@deterministic_settings
@given(
    graphs, st.sets(st.tuples(nodes, nodes), min_size=1), st.sampled_from([1, 20, 1000])
)
def test_shortest_paths_match_brute_force_for_any_pairs_and_chunk_size(
    edges, pairs, chunk_cells
):
    with patch.object(kernels, "CHUNK_CELLS", chunk_cells):
        actual = batches_to_rows(
            kernels.best_routes(
                table("source target weight", edges), table("origin dest", pairs), True
            )
        )
    expected = {
        (a, b): shortest
        for a, b in pairs
        if (shortest := brute_force.shortest_paths(edges, a).get(b))
    }
    assert {(a, b): (cost, tuple(path)) for a, b, cost, path, _ in actual} == expected


@deterministic_settings
@given(graphs)
def test_betweenness_matches_brute_force(edges):
    origins = table("origin", brute_force.get_nodes(edges))
    actual = batches_to_rows(
        kernels.path_shares(table("source target weight", edges), origins)
    )
    assert {node: total for node, total, _ in actual} == pytest.approx(
        brute_force.betweenness(edges)
    )
