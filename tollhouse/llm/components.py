"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tollhouse.llm.corpus import prepare_join_lookup
from tollhouse.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component``, the smallest id reachable via ``pairs`` (doc_id, other_id).

    In each iteration a node picks its smallest neighbour as its parent, reassigns its other edges to that parent, and
    shortcuts to its grandparent (based on Liu and Tarjan, 2019). The edge count never grows and path lengths halve
    until every component is a star. Duplicate edges are allowed, and edges with a null endpoint are ignored.
    """
    edges = _orient_edges(pairs, col("doc_id"), col("other_id"), moved=lit(True))
    while not edges.filter("moved").isEmpty():
        parents = prepare_join_lookup(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        is_parent = col("low") == col("parent")
        new_src = when(is_parent, col("high")).otherwise(col("parent"))
        edges = _orient_edges(
            with_parents,
            new_src,
            coalesce("above", "low"),
            moved=~is_parent | col("above").isNotNull(),
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("component"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    grouped_edges = df.filter(src != dst).groupBy(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return materialize(grouped_edges.agg(F.max(moved).alias("moved")))
