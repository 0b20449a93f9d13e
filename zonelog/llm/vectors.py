"""Numeric vectors in DataFrames, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sound(vector: Column) -> Column:
    """Whether a vector is there and each of its components is a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def grid_points(
    rows: DataFrame, id_col: str, vector_col: str, scale: int, offset: int = 0, width: int | None = None
) -> DataFrame:
    """``id, point``: each sound vector with components x as integers ``floor(scale * x) + offset``.

    Vectors that are null, or hold a null, NaN or infinity, are left out. So
    are those without exactly ``width`` components; by default that is the
    length most vectors have (the greater of equally common ones).
    """
    sound = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        is_sound(F.col("vector"))
    )
    if width is None:
        lengths = sound.groupBy(F.size("vector").alias("width")).count()
        usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
        width = usual.width if usual else 0
    on_grid = F.transform("vector", lambda x: F.floor(x.cast("double") * scale) + offset)
    return sound.where(F.size("vector") == width).select("id", on_grid.alias("point"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(m)`` over matrices ``m`` that hold all of ``points`` between them.

    ``part`` returns arrays of one shape, which bounds what each task sends on
    and what the driver gets, however many points there are. ``kind`` is
    ``double``, or ``bigint`` for exact sums of integers.
    """

    def run(batches):
        held = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column("point")))
                held = found if held is None else held + found
        if held is not None:
            flat = np.ravel(held)
            yield pa.RecordBatch.from_pydict({
                "cell": np.arange(len(flat), dtype=np.int32),
                "value": flat,
                "shape": pa.array([list(held.shape)] * len(flat), pa.list_(pa.int32())),
            })

    cells = points.select("point").mapInArrow(run, f"cell int, value {kind}, shape array<int>")
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value"), F.first("shape").alias("shape"))
    found = sums.orderBy("cell").toArrow()
    if not found.num_rows:
        return np.zeros(0)
    return found.column("value").to_numpy().reshape(found.column("shape")[0].as_py())
