"""Ancestor lookup in a parent-child hierarchy of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    isnotnull,
    size,
    when,
)

from landtally.storage.workspace import checkpoint


def find_leaf_ancestors(hierarchy: DataFrame) -> DataFrame:
    """Return ``item`` and ``ancestor`` pairs for every leaf (an item that is no ``parent_item``).

    Each item must have at most one parent. Uses pointer jumping: each item tracks the ancestors
    found so far and the highest one, ``top``. Each iteration appends the ancestors of ``top``,
    doubling the depth covered. A path ends at a root, or in a cycle once it gains no new ancestors.
    """
    edges = hierarchy.select("item", col("parent_item").alias("top")).dropna()
    paths = edges.withColumn("ancestors", array("top"))
    extended = coalesce(array_union("ancestors", "further"), "ancestors")
    new_top = when(size(extended) > size("ancestors"), col("next_top"))
    while not paths.where(isnotnull("top")).isEmpty():
        joined = paths.join(paths.toDF("top", "next_top", "further"), "top", "left")
        paths = checkpoint(
            joined.select("item", new_top.alias("top"), extended.alias("ancestors"))
        )
    leaves = paths.join(edges.select(col("top").alias("item")), "item", "left_anti")
    return leaves.select("item", explode("ancestors").alias("ancestor"))
