import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from segmentry.llm.components import connected_components, reduce_to_star_edges
from tests.llm.graphs import reference_connected_components
from tests.support import create_df, collect_sorted_tuples


def non_root_components(edges):
    root_by_node = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in root_by_node.items() if node != root}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_star_edges_preserve_connected_components(edges):
    leaves, roots = reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(leaves.tolist(), roots.tolist())) == non_root_components(edges)


def test_components_match_reference_on_chains_hubs_loops_and_random_edges():
    rng = random.Random(0)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1100), 100)),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    assert dict(
        collect_sorted_tuples(
            connected_components(create_df("node long, other long", *edges))
        )
    ) == non_root_components(edges)
