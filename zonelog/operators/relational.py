"""Generic table operators: keyed pair joins, tagged unions, ordered output,
per-key value lists and ranked top-k reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def counted(df: DataFrame, into: Observation | str, **conditions: Column) -> DataFrame:
    """The same rows; how many meet each condition is counted as they pass.

    The counts are read from ``into`` once an action has run. With a name in its
    place, they go to the session's query listeners.
    """
    return df.observe(into, *[F.count(F.when(c, 1)).alias(name) for name, c in conditions.items()])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, so no task sees more than its own
    input plus k rows per partition. The window that numbers the rows then
    runs on at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias(rank_col), "*")


def pair_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_payload: Sequence[str],
    right_payload: Sequence[str],
    key_name: str = "key",
) -> DataFrame:
    """One row for each key found on both sides.

    The row pairs the greatest left payload with the least right payload,
    payloads compared as structs in column order (nulls first). Each side is
    first reduced to one row per key with a partial and a final aggregate, so
    a key held by many rows costs no more in the join than any other key.
    Output: ``key_name``, ``l`` and ``r`` structs.
    """
    lsel = left.filter(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias(key_name)).agg(
        F.max(F.struct(*left_payload)).alias("l")
    )
    rsel = right.filter(F.col(right_key).isNotNull()).groupBy(
        F.col(right_key).alias(key_name)
    ).agg(F.min(F.struct(*right_payload)).alias("r"))
    return lsel.join(rsel, key_name, "inner")


def tagged_union(*dfs: DataFrame, tag_col: str = "source_tag") -> DataFrame:
    """Bag union of the inputs; each row gets its input's 1-based position."""
    tagged = [df.select(F.lit(i).cast("int").alias(tag_col), "*") for i, df in enumerate(dfs, 1)]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def sort_by_key(df: DataFrame, keys: Sequence[str], total: bool = True) -> DataFrame:
    """Ascending order by ``keys``.

    ``total=True`` gives one global order (a range-partitioned sort, so it
    does not funnel through one task); ``False`` sorts within hash partitions
    of the keys, as a reducer does.
    """
    if total:
        return df.orderBy(*keys)
    return df.repartition(*keys).sortWithinPartitions(*keys)


def concat_values(df: DataFrame, key: str, value: str, sep: str = ";") -> DataFrame:
    """``key, joined``: each key's values sorted ascending, each followed by ``sep``."""
    return df.groupBy(key).agg(
        F.concat(F.array_join(F.array_sort(F.collect_list(value)), sep), F.lit(sep)).alias(
            "joined"
        )
    )


def payload_of(fields: Column, payload: int | str, key_index: int, sep: str = ";") -> Column:
    """A field by position, all ``"fields"`` joined by ``sep``, the ``"rest"`` without the key, or ``"raw"``."""
    if payload == "raw":
        return F.col("raw")
    if payload == "fields":
        return F.array_join(fields, sep)
    if payload == "rest":
        return F.array_join(F.filter(fields, lambda x, i: i != key_index), sep)
    return F.get(fields, F.lit(payload))


def select_key_payload(
    fields_df: DataFrame, key_index: int, payload: int | str, fields_col: str = "fields", sep: str = ";"
) -> DataFrame:
    """Key by 0-based field position, and a payload.

    ``payload`` is a field position, ``"raw"`` for the line as it came,
    ``"fields"`` for its trimmed fields joined by ``sep``, or ``"rest"`` for
    those without the key. Rows too short to hold the key are dropped.
    """
    fields = F.col(fields_col)
    keep = [c for c in fields_df.columns if c not in (fields_col, "raw")]
    return fields_df.filter(F.size(fields) > key_index).select(
        *keep, F.get(fields, key_index).alias("key"), payload_of(fields, payload, key_index, sep).alias("payload")
    )
