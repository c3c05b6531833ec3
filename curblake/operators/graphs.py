"""Graph algorithms implemented as iterative joins over ``source`` to ``target`` edges.

Each runs until convergence. State is checkpointed to shared scratch space after every iteration,
which truncates lineage and lets the job survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.functions.columns import single_row_dataframe
from curblake.session import shuffle_partitions
from curblake.sources.scratch import IterationCheckpointer, materialize

DAMPING = 0.85
# Self-loop probability of PageRank's virtual node. Without it, scores oscillate between steps.
_KEPT = 0.5

# Several steps run as one job between convergence checks.
_RANK_STEPS_PER_PASS = 16
_PATH_STEPS_PER_PASS = 4


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (smallest connected node) and the component size.

    Edges are treated as undirected. Uses the large-star, small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and even a
    long chain converges in a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer()
    edge_cols = ("source", "target")
    edges = input_edges.select(
        F.greatest(*edge_cols).alias("high"), F.least(*edge_cols).alias("low")
    )
    edges = checkpointer.store(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))

    component = F.coalesce("low", "node").alias("component")
    members = edges.withColumnRenamed("high", "node")
    sizes = edges.groupBy(F.col("low").alias("component")).agg(
        F.count("*").alias("others")
    )
    return (
        nodes.join(members, "node", "left")
        .select(*nodes.columns, component)
        .join(sizes, "component", "left")
        .withColumn("component_size", F.coalesce("others", F.lit(0)) + 1)
        .drop("others")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return edges.join(minima, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    minima = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    relinked = edges.join(minima, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges with a positive ``weight``.

    Teleportation and dangling-node mass go through one virtual node (null) that redistributes them
    uniformly. This needs one edge per node instead of one per pair, and makes each step a single
    join. Iteration stops when the scores are within ``tolerance`` of their limit in L1 distance.
    """
    checkpointer = IterationCheckpointer()
    node_count = nodes.count()
    transitions = materialize(
        _build_transition_probabilities(nodes, edges, damping, node_count)
    )
    scores = nodes.select("node", F.lit(1 / max(node_count, 1)).alias("score"))
    join_condition = F.col("node").eqNullSafe(F.col("source"))
    target_node = F.col("target").alias("node")
    inflow = F.sum(F.col("score") * F.col("chance")).alias("score")

    def propagate(scores: DataFrame) -> DataFrame:
        return scores.join(transitions, join_condition).groupBy(target_node).agg(inflow)

    error = 1.0
    while error >= tolerance:
        for _ in range(_RANK_STEPS_PER_PASS):
            scores = propagate(scores)
        scores = checkpointer.store(scores)
        signed_scores = propagate(scores).unionByName(
            scores.withColumn("score", -F.col("score"))
        )
        residuals = signed_scores.groupBy("node").agg(
            F.abs(F.sum("score")).alias("shift")
        )
        # Each step reduces the error by at least the fraction sent to the virtual node.
        error = (residuals.agg(F.sum("shift")).first()[0] or 0.0) / min(
            1 - damping, _KEPT
        )
    real_nodes = scores.filter(F.col("node").isNotNull())
    return real_nodes.withColumn(
        "score", F.col("score") / real_nodes.agg(F.sum("score")).scalar()
    )


def _build_transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Return each ``source`` to ``target`` probability as ``chance``; null is the virtual node."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = edges.join(out_weights, "source").select(
        "source", "target", (F.col("weight") / F.col("total") * damping).alias("chance")
    )
    sources = nodes.withColumnRenamed("node", "source")
    to_virtual = sources.join(out_weights, "source", "left").select(
        "source",
        F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping).alias("chance"),
    )
    from_virtual = nodes.select(
        F.col("node").alias("target"),
        F.lit((1 - _KEPT) / max(node_count, 1)).alias("chance"),
    )
    self_loop = single_row_dataframe(nodes.sparkSession, chance=_KEPT)
    for virtual_edges in (to_virtual, from_virtual, self_loop):
        transitions = transitions.unionByName(virtual_edges, allowMissingColumns=True)
    return transitions


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each ``source`` to each other reachable ``target``.

    Edge lengths must be positive integers. ``link_count`` is the fewest hops among the shortest
    paths. Paths stay partitioned by source while they are extended one edge at a time.
    """
    checkpointer = IterationCheckpointer()
    # Encode (length, hop count) as one sortable cost; safe as no shortest path reuses an edge.
    scale = edges.count() + 1
    direct_paths = edges.select(
        "source", "target", (F.col("length") * scale + 1).alias("cost")
    )
    # Zero-cost self-loops preserve the paths that a step cannot improve.
    self_loops = edges.select(
        F.col("target").alias("source"), "target", F.lit(0).alias("cost")
    )
    hops = materialize(direct_paths.unionByName(self_loops.distinct()))
    hops = hops.toDF("target", "next", "step_cost")

    paths = direct_paths
    previous_state = None
    state = ()
    while state != previous_state:
        paths = paths.repartition(shuffle_partitions(edges.sparkSession), "source")
        for _ in range(_PATH_STEPS_PER_PASS):
            paths = (
                paths.join(hops, "target")
                .groupBy("source", F.col("next").alias("target"))
                .agg(F.min(F.col("cost") + F.col("step_cost")).alias("cost"))
            )
        paths = checkpointer.store(paths)
        # Pairs are only added and costs only decrease, so unchanged totals imply convergence.
        totals = paths.agg(F.count("*"), F.sum(F.col("cost").cast("decimal(28,0)")))
        previous_state = state
        state = tuple(totals.first())
    return paths.filter(F.col("source") != F.col("target")).select(
        "source",
        "target",
        F.call_function("div", F.col("cost"), F.lit(scale)).alias("length"),
        (F.col("cost") % scale).cast("int").alias("link_count"),
    )
