"""Connected components of large graphs, as DataFrames.

Links are rewired towards smaller ids until every component is a star around
its smallest id: each node's larger neighbours go to its smallest neighbour,
then its smaller ones do. The number of steps grows with the logarithm of the
graph's size, and each step is a grouped minimum and a join, so no node's
neighbours need to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import shared_work_dir


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links (a, b) with a > b; ``larger``: of each node's larger neighbours, else of the smaller ones."""
    if larger:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = links.select(F.col("b").alias("a"), F.col("a").alias("to")).join(least, "a")
        return moved.select(F.col("to").alias("a"), F.col("least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
    return moved.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for each id in ``links`` (a, b), the component's smallest id itself left out.

    Links may repeat, go either way and lead from an id to itself; ids must not
    be null. Every step is written to the shared checkpoint folder.
    """
    shared_work_dir(links.sparkSession)
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    current, state = ordered.distinct().checkpoint(), None
    while True:
        for larger in (True, False):
            current = _towards_smallest(current, larger).distinct()
        current = current.checkpoint()
        # Equal sums over all links mean that nothing has moved.
        digest = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            return current.toDF("id", "component_id")
        state = digest


def spanning_links(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all items that ``linked`` connects, found breadth first.

    ``linked(i, rest)`` tells which of ``rest`` link with ``i``. What is
    connected already isn't compared again, so a group of copies costs one pass.
    """
    left, links = np.arange(size), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            found = linked(i, left)
            links += [(i, j) for j in left[found]]
            queue += left[found].tolist()
            left = left[~found]
    return links
