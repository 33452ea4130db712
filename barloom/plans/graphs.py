"""Graph traversal in a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from barloom.plans.scratch import materialize


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following `target` to a node with no outgoing pointer.

    Returns `node`, the final `target` and the number of `hops`. Nodes that lead into a cycle are
    dropped.
    """
    state = pointers.selectExpr("node", "target", "bigint(1) as hops", "false as ended")
    unresolved_count = None
    while True:
        state = materialize(_pointer_jump(_pointer_jump(state)), "pointers")
        previous_count = unresolved_count
        unresolved_count = state.filter("not ended").count()
        # Acyclic paths resolve at least one node per pass, so no progress means only cycles remain.
        if unresolved_count in (0, previous_count):
            return state.filter("ended").drop("ended")


def merge_overlapping_sets(members: DataFrame) -> DataFrame:
    """Assign each `node` the smallest node of its connected component as `label`.

    `members` lists sets of connected nodes, each labelled by its smallest node.
    """
    while True:
        nodes = members.groupBy("node").agg(
            F.min("label").alias("lowest"), F.max("label").alias("highest")
        )
        if nodes.filter("lowest != highest").isEmpty():
            return nodes.select("node", col("lowest").alias("label"))
        min_labels = (
            members.join(nodes, "node")
            .groupBy("label")
            .agg(F.min("lowest").alias("node"))
        )
        # Pointer jumping: taking the label's own label doubles the distance covered per pass.
        label_map = materialize(
            min_labels.join(nodes, "node").select("label", "lowest"), "labels"
        )
        relabelled = members.join(label_map, "label").select(
            "node", col("lowest").alias("label")
        )
        members = materialize(relabelled.distinct(), "members")


def _pointer_jump(state: DataFrame) -> DataFrame:
    successors = state.select("node", struct("target", "hops", "ended")).toDF(
        "target", "next"
    )
    return state.join(successors, "target", "left").select(
        "node",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        coalesce("next.ended", lit(True)).alias("ended"),
    )
