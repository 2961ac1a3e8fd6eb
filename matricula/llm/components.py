"""Connected components of a graph held in a DataFrame.

Each round lets every node join its first neighbour and renames both ends of all links, so
whole stars and long chains shrink together.  The first round goes by id, which settles the
stars around a smallest member at once; later rounds go by a fresh hash, which also halves
chains of ascending ids.  Links stay distributed, and every round cuts its lineage with a
written table, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.plans.lineage import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the undirected ``links (a, b)``.

    The component is named after its smallest id.  Links of an id to itself and repeated
    links change nothing; ids without links don't appear.
    """
    links = reliable_checkpoint(links.select("a", "b").where("a <> b").distinct())
    moves = []
    while not links.isEmpty():
        turn = len(moves)
        order = (lambda c: c) if not turn else (lambda c: F.xxhash64(c, F.lit(turn)))
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("o"), F.col("b").alias("to"))).alias("n"))
        here = F.struct(order(F.col("a")).alias("o"), F.col("a").alias("to"))
        move = reliable_checkpoint(first.select(F.col("a").alias("id"), F.least(F.col("n"), here)["to"].alias("to")))
        moves.append(move)
        links = reliable_checkpoint(
            links.join(move.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(move.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = moves[-1]
    for move in reversed(moves[:-1]):
        later = roots.select(F.col("id").alias("to"), F.col("to").alias("root"))
        roots = move.join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    roots = reliable_checkpoint(roots)
    names = roots.groupBy("to").agg(F.min("id").alias("component"))
    return roots.join(names, "to").select("id", "component")
