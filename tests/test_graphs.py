"""Test hierarchy traversal and connected components against brute-force implementations."""

from collections import defaultdict
from random import Random

import pytest

from playshelf.operators.components import find_connected_components
from playshelf.operators.hierarchy import aggregate_descendants, find_roots
from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.running import run_checks_concurrently

_random = Random(11)
_ids = _random.sample(range(1000), 150)

PARENTS = {
    "deep_chain": dict(zip(_ids, _ids[1:])),
    "loops_only": dict(zip(_ids[:37], [*_ids[1:37], _ids[0]]))
    | {-1: -1, -2: -3, -3: -2},
    "long_tail_on_a_loop": dict(zip(_ids[:70], [*_ids[1:70], _ids[66]])),
    "random": {id: _random.choice([*_ids, -1, -2, -3]) for id in _ids},
    "star": dict.fromkeys(_ids, 1000) | {1000: -1},
}


def walk_ancestors(parents: dict, id: int) -> list[int]:
    """Return `id` and its ancestors in order, stopping at a root or before a node repeats."""
    path = [id]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def check_roots(links, parents):
    paths = [walk_ancestors(parents, id) for id in parents]
    assert_same_rows(
        find_roots(links).collect(),
        [
            (p[0], None, None) if p[-1] in parents else (p[0], p[-1], len(p) - 1)
            for p in paths
        ],
    )


def check_totals(links, parents):
    distances = defaultdict(dict)
    for id in parents:
        for distance, ancestor in enumerate(walk_ancestors(parents, id)):
            distances[ancestor][id] = distance
    assert_same_rows(
        aggregate_descendants(
            links.selectExpr("*", "id AS amount"), ["amount"]
        ).collect(),
        [
            (
                id,
                list(subtree.values()).count(1),
                len(subtree) - 1,
                max(subtree.values()),
                sum(subtree),
            )
            for id, subtree in distances.items()
            if id in parents and len(subtree) > 1
        ],
    )


def check_components(links, parents):
    components = {id: {id} for edge in parents.items() for id in edge}
    for id, parent in parents.items():
        merged = components[id] | components[parent]
        components |= dict.fromkeys(merged, merged)
    assert_same_rows(
        find_connected_components(links).collect(),
        [
            (id, min(members))
            for id, members in components.items()
            if id != min(members)
        ],
    )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    def run_check(check, shape):
        check(
            create_df(spark, PARENTS[shape].items(), "id bigint, parent bigint"),
            PARENTS[shape],
        )

    yield from run_checks_concurrently(request, run_check)


@pytest.mark.parametrize("shape", PARENTS)
@pytest.mark.parametrize("check", [check_components, check_totals, check_roots])
def test_graph_operator_matches_brute_force(outcomes, check, shape):
    outcomes(check=check, shape=shape)
