"""Graph algorithms on distinct links (src, dst): chain resolution, shortest paths, connected components and PageRank.

Self-loops are ignored. Iterations checkpoint their state to shared storage and release earlier checkpoints, which
truncates lineage and limits the cost of a lost executor to one step. Most crawled URLs are books with no outgoing
links; these leaf nodes are excluded from the iterations and joined back at the end.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.operators.skew import HotKeys, salted_join
from crawlshelf.sources.scratch import materialize, release

STRIDE_GROWTH = 4
ITERATIONS_PER_WRITE = 5
STEPS_PER_MERGE = 8


def follow(pointers: DataFrame) -> DataFrame:
    """Follow `next` (another node or null) from every `node` using pointer jumping.

    If a walk `ended`, `target` is its terminal node and `steps` is the distance to it. All other walks reach a cycle.
    """
    walks = materialize(
        pointers.select(
            "node",
            "next",
            F.coalesce("next", "node").alias("target"),
            F.isnotnull("next").cast("bigint").alias("steps"),
            F.isnull("next").alias("ended"),
            F.col("node").alias("lowest"),
        )
    )
    stride = 1
    # A longer walk can only terminate if the walk from one of its later nodes ends in exactly `stride - 1` steps.
    while not walks.where(F.col("ended") & (F.col("steps") == stride - 1)).isEmpty():
        previous_walks = walks
        walks = _extend_walks(walks)
        stride = stride * STRIDE_GROWTH
        release(previous_walks)
    return walks


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walks starting at its target. `lowest` is the minimum node visited."""
    continuations = walks.select(
        F.col("node").alias("target"),
        F.struct("target", "steps", "ended", "lowest").alias("ahead"),
    )
    extended = walks.where("not ended")
    hot_keys = HotKeys(extended, ["target"])
    for _ in range(STRIDE_GROWTH - 1):
        extended = hot_keys.join(extended, continuations).selectExpr(
            "node",
            "next",
            "ahead.target",
            "steps + ahead.steps AS steps",
            "ahead.ended",
            "least(lowest, ahead.lowest) AS lowest",
        )
    return materialize(extended.union(walks.where("ended")))


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Return the `last` node, `length` in nodes and `ending` of the `next` chain starting at each `node`.

    A chain ends when `next` is null ('last_page'), refers to an unknown node ('missing'), or would revisit
    a node ('loop').
    """
    pointers = materialize(pointers)
    nodes = pointers.select(F.col("node").alias("next"), F.col("node").alias("held"))
    walks = follow(
        salted_join(pointers, nodes, ["next"], "left").select(
            "node", F.col("held").alias("next")
        )
    )
    end_reason = F.when(F.isnull("next"), "last_page").otherwise("missing")
    end_reasons = pointers.select(
        F.col("node").alias("target"), end_reason.alias("ending")
    )
    resolved = salted_join(walks.where("ended"), end_reasons, ["target"]).select(
        "node",
        F.col("target").alias("last"),
        (F.col("steps") + 1).alias("length"),
        "ending",
    )
    if not (cyclic_walks := walks.where("not ended")).isEmpty():
        resolved = resolved.unionByName(
            _resolve_cycles(cyclic_walks).withColumn("ending", F.lit("loop"))
        )
    return resolved.withColumn("length", F.col("length").cast("int"))


def _resolve_cycles(walks: DataFrame) -> DataFrame:
    """Resolve each cyclic walk by traversing its cycle once and stopping at the entry node's predecessor."""
    cycle_nodes = _find_cycle_nodes(walks)
    tail_nodes = walks.join(cycle_nodes, "node", "left_anti").select("node", "next")
    entry_walks = follow(tail_nodes.union(cycle_nodes.select("node", F.lit(None))))
    predecessors = cycle_nodes.select(
        F.col("next").alias("target"), F.col("node").alias("last"), "lap"
    )
    return salted_join(entry_walks, predecessors, ["target"]).selectExpr(
        "node", "last", "steps + lap AS length"
    )


def _find_cycle_nodes(walks: DataFrame) -> DataFrame:
    """Return the nodes on cycles, with the cycle length as `lap`. They are the targets of sufficiently long walks."""
    input_walks = walks
    while True:
        targets = walks.join(
            walks.select(F.col("target").alias("node")).distinct(), "node"
        )
        cycle_lengths = targets.groupBy("lowest").agg(F.count("*").alias("lap"))
        cycle_nodes = materialize(
            HotKeys(walks, ["lowest"]).join(targets, cycle_lengths)
        )
        # Two targets share a successor only where a tail joins a cycle or another tail.
        shared_successors = cycle_nodes.groupBy("next").count().where("count > 1")
        if cycle_nodes.where("lap >= steps").isEmpty() and shared_successors.isEmpty():
            return cycle_nodes
        previous_walks = walks
        walks = _extend_walks(walks)
        release(
            cycle_nodes, *([] if previous_walks is input_walks else [previous_walks])
        )


def distances(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `node` reachable from a seed, its minimum `depth`, and its smallest `parent` at the previous depth.

    Pagination creates long chains of pages with in-degree 1. Each is a known distance from a junction node,
    so the search visits only junctions and the iteration count does not grow with chain length.
    """
    links = materialize(links).where("src != dst")
    seeds = seeds.select("node").distinct()
    hot_keys = HotKeys(links, ["src"])
    sources = links.select(F.col("src").alias("dst")).distinct()
    non_leaf_links = materialize(salted_join(links, sources, ["dst"], "left_semi"))
    incoming = (
        non_leaf_links.select(F.col("dst").alias("node"), "src", F.lit(1).alias("ways"))
        .union(sources.select("dst", F.lit(None), F.lit(0)))
        .union(seeds.select("node", F.lit(None), F.lit(2)))
    )
    parent_pointers = incoming.groupBy("node").agg(
        F.when(F.sum("ways") == 1, F.min("src")).alias("next")
    )
    junction_offsets = (
        follow(parent_pointers)
        .where("ended")
        .selectExpr("node AS src", "target AS junction", "steps")
    )

    junctions = junction_offsets.where("steps = 0").select(F.col("src").alias("dst"))
    contracted_links = (
        hot_keys.join(
            salted_join(non_leaf_links, junctions, ["dst"], "left_semi"),
            junction_offsets,
        )
        .where(F.col("junction") != F.col("dst"))
        .groupBy(F.col("junction").alias("src"), "dst")
        .agg((F.min("steps") + 1).alias("length"))
    )
    junction_depths = _shortest_paths(
        materialize(contracted_links), seeds
    ).withColumnRenamed("node", "junction")
    next_depths = salted_join(
        junction_offsets, junction_depths, ["junction"]
    ).selectExpr("src", "int(depth + steps + 1) AS depth")
    candidates = hot_keys.join(links, next_depths).select(
        F.col("dst").alias("node"), "depth", F.col("src").alias("parent")
    )
    candidates = candidates.union(seeds.select("node", F.lit(0), F.lit(None)))
    return (
        candidates.groupBy("node")
        .agg(F.min(F.struct("depth", "parent")).alias("best"))
        .select("node", "best.*")
    )


def _shortest_paths(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run Bellman-Ford over links weighted by `length`. Each step writes and propagates only improved depths."""

    def get_min_depths(*depths: DataFrame) -> DataFrame:
        return (
            reduce(DataFrame.union, depths)
            .groupBy("node")
            .agg(F.min("depth").alias("depth"))
        )

    hot_keys = HotKeys(links, ["src"])
    checkpoints = [
        materialize(seeds.select("node", F.lit(0).cast("bigint").alias("depth")))
    ]
    while not checkpoints[-1].isEmpty():
        if len(checkpoints) > STEPS_PER_MERGE:
            superseded = checkpoints[:-1]
            checkpoints = [
                materialize(get_min_depths(*checkpoints[:-1])),
                checkpoints[-1],
            ]
            release(*superseded)
        messages = hot_keys.join(links, checkpoints[-1].toDF("src", "depth"))
        candidates = get_min_depths(
            messages.selectExpr("dst AS node", "depth + length AS depth")
        )
        known_depths = reduce(DataFrame.union, checkpoints).toDF("known", "known_depth")
        checkpoints.append(
            materialize(
                candidates.join(
                    known_depths,
                    F.expr("known = node AND known_depth <= depth"),
                    "left_anti",
                )
            )
        )
    return get_min_depths(*checkpoints)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with the smallest node in its connected `component`, ignoring link direction.

    Each round points every node at its smallest neighbour and contracts the resulting trees into their roots. This
    at least halves the graph every two rounds, and repeats until no links remain.
    """
    labels, links = _contract_trees(materialize(links.select("src", "dst")))
    while not links.isEmpty():
        roots, links = _contract_trees(links)
        root_mapping = roots.selectExpr("node AS target", "target AS root")
        joined = salted_join(
            labels.select("node", "target"), root_mapping, ["target"], "left"
        )
        previous_labels = labels
        labels = materialize(
            joined.selectExpr("node", "coalesce(root, target) AS target")
        )
        release(previous_labels, roots)
    return labels.select("node", F.col("target").alias("component"))


def _contract_trees(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node with its tree's root as `target`, and the links between those roots. Releases `links`."""
    endpoints = links.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least("src", "dst").alias("low"),
    )
    roots = follow(
        endpoints.groupBy("node").agg(
            F.min(F.when(F.col("low") < F.col("node"), F.col("low"))).alias("next")
        )
    )
    with_roots = links
    for column in links.columns:
        with_roots = HotKeys(links, [column]).join(
            with_roots, roots.select("node", "target").toDF(column, f"{column}_root")
        )
    contracted_links = materialize(
        with_roots.select("src_root", "dst_root")
        .toDF("src", "dst")
        .where("src != dst")
        .distinct()
    )
    release(links)
    return roots, contracted_links


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its PageRank `score`, `in_links` and `out_links`. Dangling nodes spread rank evenly.

    Every iteration gives all nodes the same base rank, which then propagates along the links. A score is therefore
    a weighted sum of power series terms, where term k (`wave` k) is the mass reaching a node in k hops if every node
    starts with 1. The terms need no global aggregation between iterations and shrink quickly. The weights are
    derived from their sums.
    """
    links = materialize(links).where("src != dst")
    incidences = (
        nodes.select("node", F.lit(0).alias("arrives"), F.lit(0).alias("leaves"))
        .union(links.select("dst", F.lit(1), F.lit(0)))
        .union(links.select("src", F.lit(0), F.lit(1)))
    )
    degrees = materialize(
        incidences.groupBy("node").agg(
            F.sum("arrives").alias("in_links"), F.sum("leaves").alias("out_links")
        )
    )
    sources = degrees.where("out_links > 0").select(
        F.col("node").alias("src"), (damping / F.col("out_links")).alias("share")
    )
    hot_keys = HotKeys(links, ["src"])
    non_leaf_links = hot_keys.join(
        salted_join(
            links, sources.select(F.col("src").alias("dst")), ["dst"], "left_semi"
        ),
        sources,
    )
    terms = _waves(materialize(non_leaf_links), sources.select("src"), iterations)

    num_nodes = max(degrees.count(), 1)
    mass_by_hop = dict(terms.groupBy("wave").sum("amount").collect())
    # base_ranks[k] is the base rank from k iterations ago. Mass not propagated along links forms the next one.
    base_ranks = [1 / num_nodes]
    for _ in range(iterations):
        base_ranks.insert(
            0,
            (
                1
                - damping
                * sum(
                    rank * mass_by_hop.get(hop, 0)
                    for hop, rank in enumerate(base_ranks)
                )
            )
            / num_nodes,
        )

    # Compute the scores before the final iteration, the only one that has to reach the leaf nodes.
    weight = F.get(F.lit(base_ranks), F.col("wave") + 1)
    source_ranks = (
        terms.groupBy("src")
        .agg(F.sum(F.col("amount") * weight).alias("amount"))
        .join(sources, "src")
    )
    contributions = (
        hot_keys.join(links, source_ranks)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.expr("sum(amount * share) AS received"))
    )
    score = F.coalesce("received", F.lit(0.0)) + base_ranks[0]
    return degrees.join(contributions, "node", "left").select(
        "node", score.alias("score"), "in_links", "out_links"
    )


def _waves(links: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Return up to `count` series terms as (src, amount, wave), weighting links by `share`. Stops at an empty term."""
    hot_keys = HotKeys(links, ["src"])
    term = sources.select("src", F.lit(1.0).alias("amount"), F.lit(0).alias("wave"))
    batches = [term]
    for batch_start in range(1, count, ITERATIONS_PER_WRITE):
        hops = range(batch_start, min(batch_start + ITERATIONS_PER_WRITE, count))
        pending_terms = []
        for hop in hops:
            term = (
                hot_keys.join(links, term)
                .groupBy(F.col("dst").alias("src"))
                .agg(F.expr("sum(amount * share) AS amount"))
            )
            pending_terms.append(term.withColumn("wave", F.lit(hop)))
        batches.append(materialize(reduce(DataFrame.union, pending_terms)))
        term = batches[-1].where(F.col("wave") == hops[-1])
        if term.isEmpty():
            break
    return reduce(DataFrame.union, batches)
