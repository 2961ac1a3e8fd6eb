"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A fixed fold of each document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(folds))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, column: str, per_class: int, most_bytes: int
) -> tuple[pa.Array, list[int]]:
    """Texts and 0/1 labels of up to ``per_class`` documents of each class.

    Documents are taken in the order of a hash of their ids, so the sample is the same on
    every run; longer texts than ``most_bytes`` are left out.  At most ``2 * per_class *
    most_bytes`` bytes reach the driver.  Null ids, labels and texts never enter the sample.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(column).cast("int").alias("label")).dropna()
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class rows, so they can go to every task that scans the texts.
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .where(F.octet_length("text") <= most_bytes).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    return rows.column("text").combine_chunks().cast(pa.string()), rows.column("label").to_pylist()
