"""Connected components of a graph given as an edge table.

Large-star and small-star steps alternate: each node's neighbours are linked to
the smallest node among them, once for neighbours above the node and once for
those below, until every component is a star around its smallest node. The
number of rounds grows with the logarithm of the graph's size, not with the
length of its chains. Only minima meet at a node, never its list of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from there.

    Unlike a checkpoint, this runs the plan a single time. The files stay under
    the session's ``spark.checkpoint.dir``, since the result is read lazily. The
    shuffle files that led to it are of no more use, so Spark frees them at once.
    """
    path, conf = run_dir(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _link_to_smallest(edges: DataFrame, below: bool) -> DataFrame:
    """One star step over edges (a, b) with a > b; its edges again have a > b."""
    if below:
        around = edges
    else:
        around = edges.union(edges.select("b", "a")).toDF("a", "b")
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = around.join(smallest, "a")
    moved = met.where(F.col("b") != F.col("m") if below else F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if below:
        moved = moved.union(smallest)
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (two columns of one type): ``node`` and ``component``,
    the smallest node that it reaches. Edges with a null end are left out."""
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) == F.col(b)).alias("loop"))
    nodes = staged(edges.where(F.col("loop").isNotNull()).distinct(), "edges")
    links, seen = nodes.where(~F.col("loop")).select("a", "b"), None
    while True:
        links = staged(_link_to_smallest(_link_to_smallest(links, below=False), below=True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    alone = nodes.where("loop").select("a").join(links.select("a").union(links.select("b")), "a", "left_anti")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()).union(alone.select("a", "a")))
