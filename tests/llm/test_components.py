import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.components import EDGE_SCHEMA, component_roots, star_edges
from cartcast.runtime import create_local_df
from tests.llm.corpora import reference_components
from tests.support import session_settings


def reference_component_roots(edges):
    components = reference_components({node for edge in edges for node in edge}, edges)
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
@settings(deadline=None)
def test_star_edges_point_to_smallest_node_in_component(edges):
    nodes, roots = star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(zip(nodes, roots)) == reference_component_roots(edges)


def test_finds_roots_of_path_and_star_graphs_spanning_arrow_batches(spark):
    path = random.Random(0).sample(range(-100, 100), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1100)),
        (7000, 7000),
    ]
    edges_df = create_local_df(
        spark, EDGE_SCHEMA, [{"node": node, "root": root} for node, root in edges]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        assert sorted(
            map(tuple, component_roots(edges_df).collect())
        ) == reference_component_roots(edges)
