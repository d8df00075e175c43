"""Values of a key attached to every row that has it, also where one key holds most rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that the rows of one key are dealt to.
PARTS = 512


def _dealt(rows: DataFrame, deal_by: str) -> DataFrame:
    return rows.withColumn("_part", F.pmod(F.xxhash64(deal_by), F.lit(PARTS)).cast("int"))


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str], deal_by: str) -> DataFrame:
    """Left join to a table with one row per key, with the rows of each key spread over tasks.

    Rows are dealt to parts by a hash of ``deal_by``; each part of a key gets its own copy of the
    table's row. Rows with a null key match nothing and are spread, too.
    """
    keys = list(keys)
    dealt = _dealt(rows, deal_by)
    copies = dealt.select(*keys, "_part").distinct().join(table, keys)
    return dealt.join(copies, [*keys, "_part"], "left").drop("_part")


def with_group_value(
    rows: DataFrame, key: str, deal_by: str, part: Column, whole: Callable[[str], Column], name: str
) -> DataFrame:
    """Add to every row an aggregate over all rows with the same ``key``, as column ``name``.

    A plain join to the aggregated table would send all rows of a key to one task. Here they are
    dealt to parts by a hash of ``deal_by``: ``part`` is aggregated for each part, ``whole`` combines
    the at most ``PARTS`` values of a key, and every part gets the result back. ``part`` must be
    an aggregate that can be combined, such as a minimum (combined by ``F.min``) or a count
    (by ``F.sum``). Rows whose key is null are dropped.
    """
    dealt = _dealt(rows.where(F.col(key).isNotNull()), deal_by)
    parts = dealt.groupBy(key, "_part").agg(part.alias("_value"))
    wholes = parts.select(key, "_part", whole("_value").over(Window.partitionBy(key)).alias(name))
    return dealt.join(wholes, [key, "_part"]).drop("_part")
