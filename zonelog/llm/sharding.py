"""Deal documents into shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash. A row's rank divided
by the size of its source says how far down the source it stands; sorted by
that fraction, every stretch of rows holds each source in proportion, and
equal cuts make the shards. Ranks come from counts per hash range and row
numbers inside a range, so no source is ranked in one task. Everything is
built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelog.llm.tables import stored
from zonelog.sources.tables import load_table

ROWS_PER_CELL = 50_000
LEAST_CELLS = 1024


def _ranked(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with their place, from 0, among the rows of ``group``.

    ``cell`` is a range of the order's first column, so places are the rows of
    lower cells plus the row number in the own one.
    """
    cells = stored(rows.groupBy(*group, "cell").agg(F.count("*").alias("here")), f"{name}-cells")
    below = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(
        cells.select(*group, "cell", F.coalesce(F.sum("here").over(below), F.lit(0)).alias("before")),
        f"{name}-offsets",
    )
    own = Window.partitionBy(*group, "cell").orderBy(*order)
    numbered = rows.withColumn("number", F.row_number().over(own) - 1)
    return numbered.join(before, [*group, "cell"]).withColumn(name, F.col("before") + F.col("number")).drop("before", "number", "cell")


def mixed_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, their place in it from 0.

    ``rows`` has ``stratum`` (string; nulls are one stratum) and columns to keep;
    all of them must be sortable. Shard sizes differ by one row at most, and in
    each shard every stratum has its share of all rows, give or take a row for
    each stratum. Equal rows are interchangeable. The result depends on the
    rows and the seed only, not on how they are partitioned.
    """
    keep = rows.columns
    known = F.coalesce(F.concat(F.lit("="), "stratum"), F.lit(""))
    shuffled = stored(
        rows.withColumn("__group", known).withColumn("__order", F.xxhash64(F.lit(seed), *keep)), "shard-rows"
    )
    total = shuffled.count()
    cells = max(LEAST_CELLS, total // ROWS_PER_CELL)
    spread = (F.col("__order") / F.lit(2.0**64) + 0.5) * cells
    ranked = _ranked(
        shuffled.withColumn("cell", F.floor(spread)), ["__group"], ["__order", *keep], "__rank"
    )
    sizes = stored(shuffled.groupBy("__group").agg(F.count("*").alias("__size")), "stratum-sizes")
    # Spread over its own step, so that equal fractions of small strata don't pile up.
    offset = (F.pmod(F.xxhash64("__group", F.lit(seed)), F.lit(1 << 20)) + 0.5) / (1 << 20)
    placed = stored(
        ranked.join(sizes, "__group").withColumn("__fraction", (F.col("__rank") + offset) / F.col("__size"))
        .withColumn("cell", F.floor(F.col("__fraction") * cells)).drop("__size", "__order"),
        "shard-fractions",
    )
    ordered = _ranked(placed, [], ["__fraction", "__group", "__rank"], "__place")
    shard: Column = F.expr(f"((__place + 1) * {shards} - 1) div {max(total, 1)}")
    start = F.expr(f"(shard * {total}) div {shards}")
    dealt = ordered.withColumn("shard", shard.cast("int"))
    return dealt.withColumn("slot", F.col("__place") - start).select(*keep, "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards that hold the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col("source").alias("stratum"),
    )
    return mixed_shards(docs, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
