"""Connected components of a graph given as a table of links.

Links are rewritten in rounds until every node points at the least node of its
component.  Each round has two steps: every node's greater neighbours are linked
to the least node around it, then every node and its smaller neighbours are.
The number of rounds grows with the logarithm of the longest chain, and the number
of links never grows.  Before the first round, each task joins what it can among the links
that it reads, so a dense group starts with about one link for each node.  The links of one node meet in one task, a few bytes each, so a
node that most others link to makes that task long but not large.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.session import work_path

TASK_LINKS = 1 << 18


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node that a link names; component is its least node.

    Links may repeat, point either way, form loops or join a node to itself;
    links with a null end are left out.  Each round is written to the shared
    working folder.
    """
    spark = links.sparkSession
    folder = work_path(spark, f"components-{uuid.uuid4().hex}")
    ends = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    nodes = ends.select(F.explode(F.array(left, right)).alias("node")).distinct()
    _tidy(ends.select(F.col(left).alias("u"), F.col(right).alias("v"))).write.parquet(f"{folder}/links")
    edges = _joined_in_tasks(spark.read.parquet(f"{folder}/links"))

    before, turn = None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
        edges = _small_star(_large_star(edges))
    return (nodes.join(edges.select(F.col("u").alias("node"), "v"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def _tidy(edges: DataFrame) -> DataFrame:
    # Each link once, from its greater end to its smaller one.
    return (edges.where("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _joined_in_tasks(edges: DataFrame) -> DataFrame:
    """Links from each node to the least one that the links of its task join it to."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lower: dict = {}

        def least(node):
            while (below := lower.setdefault(node, node)) != node:
                lower[node] = node = lower[below]
            return node

        for batch in batches:
            for u, v in zip(batch["u"].tolist(), batch["v"].tolist()):
                u, v = least(u), least(v)
                lower[max(u, v)] = min(u, v)
        yield pd.DataFrame([(node, least(node)) for node in lower], columns=["u", "v"])

    return _tidy(edges.coalesce(1 + edges.count() // TASK_LINKS).mapInPandas(join, edges.schema))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                        .alias("e")).select("e.u", "e.v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _tidy(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _tidy(moved.unionByName(least.withColumnRenamed("m", "v")))
