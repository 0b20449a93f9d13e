"""Working tables and row identity shared by the document operators.

Two rows with the same id and the same text are one document: they share a
key and get the same result. Rows that share only the id stay apart.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelog.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back.

    That cuts the lineage, so a lost executor never repeats the work behind
    it, and it gives joins an input that adaptive execution can split.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"llm/{purpose}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a document's id and text; nulls count too."""
    return F.xxhash64(
        F.col(id_col), F.col(id_col).isNull(), F.col(text_col), F.col(text_col).isNull()
    )


def whole_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Each row of ``docs`` as one struct ``row``, beside ``columns``.

    Working columns then never meet the caller's own, whatever their names;
    ``select("row.*")`` brings those back.
    """
    return docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), *columns)


def free_name(docs: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``docs`` has that name."""
    taken = {c.lower() for c in docs.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def quoted(name: str) -> str:
    """A column name as Spark reads it whole, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def sieve_slots(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a Bloom filter of ``2 ** bits`` bits."""
    mask = np.uint64((1 << bits) - 1)
    return hashes & mask, (hashes >> np.uint64(64 - bits)) & mask


def sieve(slots: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter with the places in column ``slot`` set, as 64-bit words.

    Its size is fixed, whatever the data; when overfull it lets more through.
    """
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("held")
    )
    out = np.zeros(1 << (bits - 6), np.uint64)
    for part in cells.toArrow().to_batches():
        out[part.column("cell").to_numpy()] = part.column("held").to_numpy().view(np.uint64)
    return out


def passes(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter; none that is in it is left out."""
    bits = (len(held) * 64).bit_length() - 1
    out = np.ones(len(hashes), bool)
    for slot in sieve_slots(hashes, bits):
        out &= (held[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    return out


def texts_of(docs: DataFrame, keys: DataFrame, bits: int = 26) -> DataFrame:
    """``key, packed``: the text of each document in ``keys`` (column ``key``), compressed.

    ``docs`` has ``key`` and ``text``. A fixed-size filter keeps most other
    texts out of the shuffle; the join then settles what it lets through.
    """
    both = keys.select(F.explode(F.array(*[F.expr(x) for x in (
        f"key & {(1 << bits) - 1}", f"shiftrightunsigned(key, {64 - bits})"
    )])).alias("slot"))
    held = docs.sparkSession.sparkContext.broadcast(sieve(both, bits))

    def run(batches):
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(passes(held.value, keys)))
            packed = [packer.compress((x.as_py() or "").encode()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(packed, pa.binary())], ["key", "packed"]
            )

    found = docs.select("key", "text").mapInArrow(run, "key bigint, packed binary")
    return found.join(keys, "key", "left_semi").dropDuplicates(["key"])


def unpacked(column: pa.Array) -> pa.Array:
    """The texts that ``texts_of`` compressed."""
    reader = zstandard.ZstdDecompressor()
    return pa.array([reader.decompress(x.as_buffer()).decode() for x in column], pa.string())


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one id in three, by checksum."""
    digits = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(digits.cast("binary")) % 3 == 1
