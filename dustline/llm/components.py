"""Connected components by randomised contraction, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.sources.workspace import Workspace


def find_connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """For ``links`` (a, b), every linked ``node`` with a ``root``: one node of its component.

    In each pass every node joins whichever of itself and its neighbours has the least hash, and the
    links are redrawn between those. The hash changes with the pass, so even a long chain shrinks by
    a constant share each time. A node's neighbours are reduced before they are shuffled, and each
    pass is stored in ``workspace``, from which the result reads.
    """
    links = workspace.store(links.select("a", "b").filter(F.col("a") != F.col("b")))
    passes = []
    while not links.isEmpty():
        parents = workspace.store(_find_min_neighbours(links, seed=len(passes)))
        passes.append(parents)
        for end in ("a", "b"):
            moved = links.join(parents.withColumnRenamed("node", end), end)
            links = moved.drop(end).withColumnRenamed("root", end)
        ordered = links.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        links = workspace.store(ordered.filter(F.col("a") != F.col("b")).distinct())

    roots = passes.pop() if passes else links.toDF("node", "root")
    for parents in reversed(passes):
        onward = parents.join(roots.toDF("root", "next"), "root", "left")
        roots = onward.select("node", F.coalesce("next", "root").alias("root"))
    return roots


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    def rank(node: str):
        return F.xxhash64(F.lit(seed), node)

    lesser = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    offers = links.select(
        F.explode(F.array("a", "b")).alias("node"), lesser.alias("root")
    )
    return offers.groupBy("node").agg(F.min_by("root", rank("root")).alias("root"))
