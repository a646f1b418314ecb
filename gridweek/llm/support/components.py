"""Connected components by hooking and pointer jumping, using joins that Spark can split on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from gridweek.llm.support.frames import StagingArea


def connected_components(edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each ``doc_id`` to the smallest id reachable from it, as ``component_id``.

    An edge is a ``doc_id`` with a smaller ``linked_id``. The smallest id of each component gets no row.
    Each iteration relinks a document to its grandparent (or to its parent, the smallest neighbour, if that
    is a root) and links its other neighbours to the same target, so paths halve and the edge count never grows.
    """
    while True:
        parents = staging.stage(
            edges.groupBy("doc_id").agg(F.min("linked_id").alias("lowest"))
        )
        target = coalesce("beyond", "lowest")
        edges = staging.stage(
            edges.join(parents, "doc_id")
            .join(parents.toDF("lowest", "beyond"), "lowest", "left")
            .select(
                expr("if(linked_id = lowest, doc_id, linked_id)").alias("doc_id"),
                target.alias("linked_id"),
                (col("linked_id") != target).alias("moved"),
            )
        )
        if edges.where("moved").count() == 0:
            return parents.toDF("doc_id", "component_id")
