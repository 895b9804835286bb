"""Connected components of large graphs by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats and links to oneself do not
    matter. Union-find by rounds: every node joins its smallest neighbour, the links are
    rewritten between the nodes that remain, and each round is written to the checkpoint
    folder. The links shrink at every round and never leave the executors.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = links.selectExpr("explode(array(a, b)) AS node").distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        parents = (links.unionByName(links.selectExpr("b AS a", "a AS b"))
                   .groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.col("a"), F.min("b")).alias("parent")).checkpoint())
        up = lambda column: parents.select(F.col("node").alias(column), F.col("parent").alias(f"{column}_up"))
        labels = (labels.join(up("component"), "component", "left")
                  .select("node", F.coalesce("component_up", "component").alias("component")).checkpoint())
        links = (links.join(up("a"), "a").join(up("b"), "b")
                 .selectExpr("least(a_up, b_up) AS a", "greatest(a_up, b_up) AS b")
                 .where("a <> b").distinct().checkpoint())
    return labels
