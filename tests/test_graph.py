import random
from collections import Counter
from itertools import pairwise

import pytest

from crawlshelf.operators import graph
from crawlshelf.sources.scratch import scratch_scope
from tests.support import naive
from tests.support.plans import watched
from tests.support.tables import assert_same_rows, frame, settings


def link_table(spark, links):
    return frame(
        spark, [{"src": src, "dst": dst} for src, dst in links], "src int, dst int"
    )


def node_table(spark, nodes):
    return frame(spark, [{"node": node} for node in nodes], "node int")


def random_links(rng, nodes, count):
    return {tuple(rng.sample(nodes, 2)) for _ in range(count)}


@pytest.mark.parametrize(
    ("path", "tail", "cycle"), [(1, 0, 1), (4, 70, 2), (17, 1, 16), (300, 3, 65)]
)
def test_resolve_chains_matches_sequential_traversal(spark, path, tail, cycle):
    rng = random.Random(path)
    nodes = rng.sample(range(10_000), path + tail + cycle + 60)
    acyclic_chain = nodes[:path]
    cyclic_chain = nodes[path:-60]
    other_nodes = nodes[-60:]
    pointers = dict(pairwise([*acyclic_chain, None])) | dict(
        pairwise([*cyclic_chain, cyclic_chain[tail]])
    )
    pointers |= {
        node: rng.choice([None, -1, *other_nodes, cyclic_chain[-1], acyclic_chain[0]])
        for node in other_nodes
    }
    pointers_df = frame(
        spark,
        [{"node": node, "next": next_node} for node, next_node in pointers.items()],
        "node int, next int",
    )
    expected = [
        dict(
            zip(
                ("node", "last", "length", "ending"),
                (node, *naive.chain(pointers, node)),
            )
        )
        for node in pointers
    ]
    assert_same_rows(graph.resolve_chains(pointers_df), expected)


@pytest.mark.parametrize("seed", [0, 1])
def test_distances_match_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(10_000), 600)
    unreachable = {(-1, -2), (-2, -1), (-3, nodes[300])}
    links = set(pairwise(nodes[:500])) | random_links(rng, nodes, 12) | unreachable
    sources = {nodes[0], nodes[450], -9}
    distances = naive.distances(links, sources)
    expected = [
        {"node": node, "depth": depth, "parent": parent}
        for node, (depth, parent) in distances.items()
    ]
    assert max(row["depth"] for row in expected) > 50
    assert_same_rows(
        graph.distances(
            link_table(spark, links), node_table(spark, [*sources, *sources])
        ),
        expected,
    )


def test_search_with_skip_links_bounds_rows_written_and_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph, "STEPS_PER_MERGE", 3)
    sources = range(-3000, 1)
    links = {(node, node + step) for node in range(24) for step in (1, 2)}
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf), scratch_scope(spark):
        with watched(spark) as metrics:
            distances_df = graph.distances(
                link_table(spark, links), node_table(spark, sources)
            )
        assert dict(distances_df.where("node > 0").drop("parent").collect()) == {
            n: (n + 1) // 2 for n in range(1, 26)
        }
        assert len(list(tmp_path.iterdir())) <= 8 and metrics.rows_written < 9 * len(
            sources
        )


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 400)
    links = (
        set(pairwise(nodes[:120]))
        | {(nodes[120], node) for node in nodes[120:300]}
        | random_links(rng, nodes[300:], 50)
    )
    undirected_links = links | {(dst, src) for src, dst in links}
    component_by_node = {}
    for node in sorted({src for src, _ in undirected_links}):
        if node not in component_by_node:
            component_by_node |= dict.fromkeys(
                naive.distances(undirected_links, {node}), node
            )
    expected = [
        {"node": node, "component": min_node}
        for node, min_node in component_by_node.items()
    ]
    assert_same_rows(graph.connected_components(link_table(spark, links)), expected)


@pytest.mark.parametrize(
    ("link_count", "iterations"), [(0, 3), (15, 20), (150, 1), (150, 7)]
)
def test_page_rank_matches_power_iteration(spark, link_count, iterations):
    nodes = list(range(60))
    links = random_links(random.Random(0), nodes, link_count)
    out_degree = Counter(src for src, _ in links)
    in_degree = Counter(dst for _, dst in links)
    expected = [
        {
            "node": node,
            "score": score,
            "in_links": in_degree[node],
            "out_links": out_degree[node],
        }
        for node, score in naive.page_rank(set(nodes), links, iterations).items()
    ]
    assert_same_rows(
        graph.page_rank(node_table(spark, nodes), link_table(spark, links), iterations),
        expected,
    )
