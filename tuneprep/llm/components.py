"""Distributed connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneprep.llm.tables import Workspace


def connected_components(
    edges: DataFrame, workspace: Workspace, known: DataFrame | None = None
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the graph with edges ``(a, b)``.

    ``root`` is the smallest node in the component. ``known`` is a previous result to resume from.
    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees
    to their roots. This takes a logarithmic number of iterations, and no task ever holds an entire
    component.
    """
    roots = known
    while True:
        if roots is not None:
            edges = relabel_with_roots(
                relabel_with_roots(edges, "a", roots), "b", roots
            )
        normalized = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = workspace.store(
            normalized.filter(F.col("a") < F.col("b")).distinct(), "links"
        )
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        if edges.isEmpty():
            return parents if roots is None else roots
        roots = _compress_paths(
            parents if roots is None else roots.unionByName(parents), workspace
        )


def relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` by its root."""
    joined = df.join(roots.select(F.col("node").alias(column), "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(*df.columns)


def _compress_paths(forest: DataFrame, workspace: Workspace) -> DataFrame:
    """Point every node at its root by pointer jumping, halving the tree depth each iteration."""
    forest = workspace.store(forest, "forest")
    while True:
        grandparents = forest.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        joined = workspace.store(forest.join(grandparents, "root", "left"), "forest")
        if joined.filter(F.isnotnull("above")).isEmpty():
            return forest
        forest = joined.select("node", F.coalesce("above", "root").alias("root"))
