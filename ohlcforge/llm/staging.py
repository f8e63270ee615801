"""Intermediate tables and groups of linked rows, kept where every executor can read them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcforge.plans.workspace import output_path


def new_folder(df: DataFrame, name: str) -> str:
    """A path below the session's shared folder that no other run uses."""
    return output_path(df.sparkSession, f"{name}-{uuid4().hex}")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that later steps don't redo it, even
    if executors are lost."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b), where root is the smallest
    node that links lead to; roots themselves have no row.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node next to it. Only links are held, never a whole component.
    Links to itself and nulls are left out. Each step shuffles its links once by node, for both the
    smallest neighbour and the join with it.
    """

    def tidy(a: str, b: str, rows: DataFrame) -> DataFrame:
        pair = rows.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        known = F.col(a).isNotNull() & F.col(b).isNotNull()
        return pair.where(known & (F.col("node") != F.col("root"))).repartition("node").distinct()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    edges = tidy("a", "b", links).checkpoint()
    before = state(edges)
    while True:
        both = edges.union(edges.select("root", "node")).repartition("node")
        least = both.groupBy("node").agg(F.min("root").alias("m"))
        least = least.select("node", F.least("m", "node").alias("m"))
        larger = both.join(least, "node").where(F.col("root") > F.col("node"))
        edges = tidy("root", "m", larger.select("root", "m"))
        least = edges.groupBy("node").agg(F.min("root").alias("m"))
        smaller = edges.join(least, "node").select("root", "m")
        edges = tidy("root", "m", smaller.union(least.select("node", "m"))).checkpoint()
        if (now := state(edges)) == before:
            return edges
        before = now
