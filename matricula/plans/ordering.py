"""Dense 1-based positions in a total order, without a single-partition window.

A window ``row_number()`` with no partition moves every row into one task.
Instead the rows are range-partitioned on the order, sorted inside each
partition and numbered locally; a table with one row per partition (its size is
bounded by the partition count, not by the data) gives each partition its
offset.  The ranged data is checkpointed first so that every branch sees the
same partitioning even if a task is re-run.

Callers mark inputs that are small by nature, such as the categories, as
``bounded``; those are numbered with a plain window in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.plans.lineage import reliable_checkpoint

_MID, _PART, _N, _OFF = "_ord_mid", "_ord_part", "_ord_n", "_ord_off"


def with_positions(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    start: int = 1,
    num_partitions: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add ``name``: ``start`` for the first row in ``order``, then +1 per row.

    ``order`` must be a total order (end it with a unique key) so positions are
    reproducible.  ``start`` may be a Python int or a literal column.
    """
    first = start if isinstance(start, Column) else F.lit(start)
    if bounded:
        return df.withColumn(name, (first - 1 + F.row_number().over(Window.orderBy(*order))).cast("long"))
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged).withColumn(_PART, F.shiftrightunsigned(_MID, 33))
    offsets = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(_PART, F.coalesce(F.sum(_N).over(running), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PART), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (first + F.col(_OFF) + local).cast("long"))
        .drop(_MID, _PART, _OFF)
    )
