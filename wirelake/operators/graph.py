"""Connected components and PageRank, implemented as iterative joins and aggregations.

Each pass is written to the shared checkpoint directory. This truncates lineage, so losing an
executor only requires recomputing the current pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wirelake.lake.scratch import materialize, materialize_with_metrics
from wirelake.operators.joins import skew_lookup_join

_ITERATIONS_PER_PASS = 12
_LINKS_PER_TASK = 1_000_000


def connected_components(rows: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Return each distinct node's `group` (the smallest node in its component) and `group_size`.

    Nodes are connected, directly or transitively, by shared non-null `link_col` values. Nodes that
    share a value are linked to the smallest of them rather than pairwise, so a value shared by n
    nodes produces n - 1 edges. Isolated nodes skip the iterations.
    """
    memberships = materialize(
        rows.select(col(node_col).alias("node"), link_col).distinct()
    )
    linked = memberships.filter(isnotnull(link_col))
    shared_links = (
        linked.groupBy(link_col)
        .agg(F.min("node").alias("parent"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    edges = skew_lookup_join(linked, shared_links, link_col, "inner").filter(
        col("node") != col("parent")
    )
    stars = contract_to_stars(materialize(edges.select("node", "parent")))

    sizes = stars.groupBy("parent").agg((count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", col("parent"))
    components = skew_lookup_join(stars, sizes, "parent").unionByName(roots)
    return (
        memberships.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias(node_col),
            coalesce("parent", "node").alias("group"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges from `node` to a smaller `parent` until all point to their component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and each pass roughly halves the
    length of a path.
    """
    while True:
        rewired = _small_star(_large_star(edges)).groupBy("node", "parent")
        edges, metrics = materialize_with_metrics(
            rewired.agg(F.max("moved").alias("moved")), moved=count_if("moved")
        )
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    return skew_lookup_join(edges, grandparents, "parent").select(
        "node",
        coalesce("above", "parent").alias("parent"),
        isnotnull("above").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach the other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    is_min_parent = col("parent") == col("least")
    return skew_lookup_join(edges, min_parents, "node").select(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        col("least").alias("parent"),
        (col("moved") | ~is_min_parent).alias("moved"),
    )


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_task: int = _LINKS_PER_TASK,
) -> DataFrame:
    """Compute the weighted PageRank `score` per `node` from `links` (`node`, `target`, `weight`).

    Dangling nodes distribute their score uniformly. That only rescales the solution of
    x = 1 + damping * P'x, so this system is iterated and the scores are normalised once at the end.
    The total (L1) error is at most about `tolerance`. Both inputs are read more than once.
    """
    transitions = materialize(
        _build_salted_transitions(nodes, links, damping, links_per_task)
    )
    scores = transitions.filter(isnotnull("salts")).select(
        "node", lit(1.0).alias("score"), "salts"
    )
    exploded_salt = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    agg_exprs = [
        (1 + F.sum(col("score") * col("share"))).alias("score"),
        F.max(when(isnotnull("salts"), col("score"))).alias("previous"),
        F.max("salts").alias("salts"),
    ]
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            contributions = scores.select("node", "score", exploded_salt).join(
                transitions, ["node", "salt"]
            )
            scores = contributions.groupBy(col("target").alias("node")).agg(*agg_exprs)
        scores, metrics = materialize_with_metrics(
            scores,
            total=zeroifnull(F.sum("score")),
            gain=zeroifnull(F.sum(col("score") - col("previous"))),
        )
        # Scores never decrease, and each iteration adds at most `damping` times the previous gain.
        if metrics["gain"] * damping / (1 - damping) <= tolerance * metrics["total"]:
            total = lit(metrics["total"])
            return scores.select("node", try_divide("score", total).alias("score"))


def _build_salted_transitions(
    nodes: DataFrame, links: DataFrame, damping: float, links_per_task: int
) -> DataFrame:
    """Compute each link's damped transition probability, `share`, salting the links of hot nodes.

    Every node also gets a zero-weight self-loop, which keeps the node in each iteration's output
    and carries its number of `salts`.
    """
    outgoing = links.groupBy("node").agg(
        F.sum("weight").alias("total"), ceil(count("*") / links_per_task).alias("salts")
    )
    transitions = skew_lookup_join(links, outgoing, "node").select(
        "node",
        "target",
        (damping * col("weight") / col("total")).alias("share"),
        pmod(xxhash64("target"), "salts").alias("salt"),
    )
    self_loops = nodes.join(outgoing, "node", "left").select(
        "node",
        col("node").alias("target"),
        lit(0.0).alias("share"),
        lit(0).alias("salt"),
        coalesce("salts", lit(1)).alias("salts"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)
