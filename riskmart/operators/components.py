"""Connected components of a node-key incidence table by min-label propagation.

Nodes are linked when they share a key.  Each round moves every node's label to the smallest
label among the nodes sharing any of its keys (node -> key -> node), then lets every node take
its label's own label (pointer jumping), which halves the remaining distances, so even a long
chain settles in a number of rounds logarithmic in its length.  Labels only ever move to
smaller ids of the same component, and a fixed point has one label -- the smallest id -- per
component.  Rounds run until no label changes; there is no round limit.  Per-key minima are
partial aggregates, so a key shared by a huge number of nodes costs one partial row per task.
Each round's labels are written as a table in the shared checkpoint folder and read back, so
every round starts from a fresh, short plan and a lost executor recomputes only the current
round.  Tables that no later plan reads are deleted, so only the final labels stay there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.session import checkpoint_root


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) where component is the smallest node id connected to it.

    ``nodes`` has column ``node``; ``links`` has (``node``, ``key``) incidences.
    """
    spark = nodes.sparkSession
    work = f"{checkpoint_root(spark)}/components/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def discard(name: str) -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    edges = stored(
        links.select(F.col(node).alias("node"), F.col(key).alias("key"))
        .where(F.col("node").isNotNull() & F.col("key").isNotNull()).distinct(),
        "edges",
    )
    labels = stored(
        nodes.select(F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct().withColumn("label", F.col("node")),
        "labels_0",
    )
    rnd = 0
    while True:
        rnd += 1
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        reach = edges.join(key_min, "key").groupBy("node").agg(F.min("key_label").alias("reach"))
        stepped = labels.join(reach, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least(F.col("label"), F.coalesce(F.col("reach"), F.col("label"))).alias("label")
        )
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        updated = stored(
            stepped.join(parent, "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label"), "_old")
            .withColumn("_moved", F.col("label") < F.col("_old"))
            .drop("_old"),
            f"labels_{rnd}",
        )
        moved = updated.where("_moved").limit(1).count()
        discard(f"labels_{rnd - 1}")
        labels = updated.drop("_moved")
        if moved == 0:
            discard("edges")
            return labels.withColumnRenamed("node", node).withColumnRenamed("label", "component")
