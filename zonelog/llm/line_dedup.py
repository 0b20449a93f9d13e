"""Remove lines that repeat an earlier line up to one changed word.

Two lines are within one word edit if and only if they have a common variant:
both lose the word at the same place and are equal then, or one loses a word
and equals the other. Each line emits all such variants as hashed keys. Of keys that several lines
share, the earliest line is joined back to the others and their distance is
verified, so a key shared by very many lines costs one row for each and no pairs
among them.

Equal lines meet by their hash alone, however short they are. Variants are for
lines with enough words: one word makes a short line another one, as in
"Chapter 1" and "Chapter 2".

Only lines that share a half with another line emit variants. One edit leaves
the words before or after the middle as they are, so no other line can match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.tables import document_key, passes, quoted, sieve, sieve_slots, stored
from zonelog.llm.text import SPACED, blocks, gapped_hashes, mixed, run_hashes, utf8, word_hashes, words
from zonelog.sources.tables import load_table

FILTER_BITS = 26
LINES_AT_ONCE = 256
WHOLE, SHORTER, REPLACED = range(3)


def _lines(batch: pa.RecordBatch, least_words: int):
    """Row, number in the text, first word and end of each line with enough words."""
    data, starts = utf8(batch.column("text"))
    breaks = np.flatnonzero(data == 10) + 1
    begins = np.sort(np.concatenate([starts[:-1], breaks]), kind="stable")
    begin, end, _ = words(data, starts, SPACED)
    hashes = word_hashes(data, begin, end)
    # A line break at the end of a text starts a last, empty line there.
    before = np.searchsorted(breaks, starts[:-1], "right")
    row = np.repeat(np.arange(batch.num_rows), np.diff(np.append(before, len(breaks))) + 1)
    first = np.searchsorted(begin, np.append(begins, len(data)))
    number = np.arange(len(begins)) - np.searchsorted(row, row)
    long = np.diff(first) >= least_words
    return row[long], number[long], first[:-1][long], first[1:][long], hashes


def _line_rows(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            row, number, start, end, hashes = _lines(batch, 1)
            long = end - start >= least_words
            begin, stop = start[long], end[long]
            halves = []
            for longer in (stop - begin, stop - begin + 1):
                half = (longer - 1) // 2
                size = mixed(longer.astype(np.uint64))
                halves.append(run_hashes(hashes, begin, begin + half) ^ size)
                halves.append(~run_hashes(hashes, stop - (longer - half), stop) ^ size)
            halves = np.stack(halves, 1).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("key").take(pa.array(row)),
                    pa.array(number.astype(np.int32)),
                    pa.array(run_hashes(hashes, start, end).view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.append(0, 4 * np.cumsum(long)).astype(np.int32)), pa.array(halves)
                    ),
                ],
                ["doc_id", "key", "number", "line", "halves"],
            )

    return run


def _place_hash(keys: np.ndarray, number: np.ndarray) -> np.ndarray:
    return mixed(keys.view(np.uint64) + mixed(number.astype(np.uint64)))


def _place_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, number = (batch.column(c).to_numpy() for c in ("key", "number"))
        held = np.concatenate([_place_hash(keys, number), np.unique(keys).view(np.uint64)])
        slots = np.concatenate(sieve_slots(held, FILTER_BITS)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])


def _variant_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = sieve_slots(batch.column("variant").to_numpy().view(np.uint64), FILTER_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(slots).view(np.int64))], ["slot"])


def _line_words(least_words: int, held):
    """Word hashes of the lines that the filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            # Most documents have no such line; their words are never hashed.
            for part in blocks([batch.filter(pa.array(passes(held.value, keys)))]):
                row, number, start, end, hashes = _lines(part, least_words)
                keys = part.column("key").to_numpy()[row]
                there = passes(held.value, _place_hash(keys, number))
                own = [hashes[s:e].view(np.int64) for s, e in zip(start[there], end[there], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[there]),
                        pa.array(number[there].astype(np.int32)),
                        pa.array(own, pa.list_(pa.int64())),
                    ],
                    ["key", "number", "words"],
                )

    return run


def _variants(held=None):
    """Each line's own hash and its variants, or those of them that the filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, LINES_AT_ONCE):
                part = batch.slice(at, LINES_AT_ONCE)
                lines = part.column("line").to_numpy()
                shorter = [gapped_hashes(x.values.to_numpy().view(np.uint64)) for x in part.column("words")]
                replaced = [mixed(x ^ mixed(np.arange(1, len(x) + 1, dtype=np.uint64))) for x in shorter]
                sizes = [len(x) for x in shorter]
                line = np.concatenate([lines, np.repeat(lines, sizes), np.repeat(lines, sizes)])
                role = np.repeat(np.array([WHOLE, SHORTER, REPLACED], np.int32), [len(lines), sum(sizes), sum(sizes)])
                variant = np.concatenate([lines.view(np.uint64), *shorter, *replaced])
                if held is not None:
                    there = passes(held.value, variant)
                    line, role, variant = line[there], role[there], variant[there]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line), pa.array(role), pa.array(variant.view(np.int64))], ["line", "role", "variant"]
                )

    return run


def within_one_edit(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one word added, dropped or replaced turns ``a`` into ``b``."""
    short, long = sorted((len(a), len(b)))
    if long - short > 1:
        return False
    ahead = np.append(a[:short] != b[:short], True).argmax()
    behind = np.append(a[::-1][:short] != b[::-1][:short], True).argmax()
    return ahead + behind >= long - 1


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("words"), batch.column("other_words"), strict=True)
        close = [within_one_edit(a.values.to_numpy(), b.values.to_numpy()) for a, b in pairs]
        yield batch.select(["line"]).filter(pa.array(close, pa.bool_()))


def repeated_lines(docs: DataFrame, least_words: int = 6) -> DataFrame:
    """``key, lines``: for each document with any, the numbers of its repeated lines.

    A line is repeated if it is equal to an earlier line of any document, or if
    both have ``least_words`` words or more and differ by one word added,
    dropped or replaced. Earlier means a
    smaller doc_id (nulls last), then ``key``, then line number, from 0. Texts
    are cut into lines at line feeds and into words at ASCII white space, with
    A to Z taken as a to z. Lines without a word are never repeated. All lines
    are judged on the input, not on what is left of it.

    Null and empty texts have no lines to compare. Rows repeated with the same
    id and text are one document. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", document_key().alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(
        texts.mapInArrow(
            _line_rows(least_words),
            f"doc_id {kind}, key bigint, number int, line bigint, halves array<bigint>",
        ),
        "lines",
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "number")
    lines = stored(
        found.groupBy("line").agg(
            F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves")
        ),
        "distinct-lines",
    )
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = stored(
        halves.groupBy("half").agg(F.min("line").alias("x"), F.max("line").alias("y"))
        .where("x < y").select("half"),
        "shared-halves",
    )
    likely = halves.join(shared, "half").select("line").distinct()
    likely = stored(
        lines.join(likely, "line").select("line", "first", "first.key", "first.number"), "likely-lines"
    )
    context = docs.sparkSession.sparkContext
    held = sieve(likely.select("key", "number").mapInArrow(_place_slots, "slot bigint"), FILTER_BITS)
    emitted = texts.select("key", "text").mapInArrow(
        _line_words(least_words, context.broadcast(held)), "key bigint, number int, words array<bigint>"
    )
    near = stored(
        emitted.join(likely, ["key", "number"]).dropDuplicates(["key", "number"]), "near-lines"
    )
    # A line without one word meets whole lines; a line with one word replaced meets its like.
    # Few variants have a second line, so the others are dropped while they are bare hashes.
    fields = "line bigint, role int, variant bigint"
    met = stored(
        near.select("line", "words").mapInArrow(_variants(), fields)
        .groupBy("variant").agg(F.min("line").alias("x"), F.max("line").alias("y"))
        .where("x < y").select("variant"),
        "shared-variants",
    )
    held = sieve(met.mapInArrow(_variant_slots, "slot bigint"), FILTER_BITS)
    keys = stored(
        near.select("line", "words").mapInArrow(_variants(context.broadcast(held)), fields)
        .join(met, "variant").join(near.select("line", "first"), "line"),
        "variant-lines",
    )
    earliest = keys.groupBy("variant").agg(
        F.min(F.when(F.col("role") == WHOLE, F.col("first"))).alias("whole"),
        F.min(F.when(F.col("role") != WHOLE, F.col("first"))).alias("other"),
    )
    pairs = (
        keys.join(earliest, "variant")
        .select("line", "first", F.when(F.col("role") == SHORTER, F.col("whole")).otherwise(F.col("other")).alias("earlier"))
        .where("earlier < first")
        .select("line", "earlier.key", "earlier.number")
        .distinct()
    )
    pairs = stored(pairs, "line-pairs")
    other = near.select("key", "number", F.col("words").alias("other_words"))
    close = pairs.join(other, ["key", "number"]).join(near.select("line", "words"), "line")
    close = close.select("line", "words", "other_words").mapInArrow(_close_pairs, "line bigint").distinct()
    marks = stored(
        lines.join(close.withColumn("close", F.lit(True)), "line", "left")
        .where("close or first < last").select("line", "first", "close"),
        "repeated-lines",
    )
    return (
        found.join(marks, "line")
        .where(F.col("close").isNotNull() | (place > F.col("first")))
        .groupBy("key")
        .agg(F.collect_set("number").alias("lines"))
    )


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = []
        for text, gone in zip(batch.column(at), batch.column("lines").to_pylist(), strict=True):
            text = text.as_py()
            if gone:
                gone = set(gone)
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def drop_repeated_lines(docs: DataFrame, least_words: int = 6, removed: str = "__lines") -> DataFrame:
    """``docs`` without ``repeated_lines``, with their numbers in a column named ``removed``.

    All rows and columns stay, but for one already named ``removed``, which is
    replaced. A document of repeated lines only has an empty text, and one
    without repeated lines keeps its text and a null in that column.
    """
    gone = repeated_lines(docs, least_words)
    others = [c for c in docs.columns if c not in ("text", removed)]
    # The text travels beside the other columns, so that it is not moved twice.
    keyed = docs.select(
        F.struct(*[F.col(quoted(c)) for c in others]).alias("row"), "text", document_key().alias("key")
    )
    joined = keyed.join(gone, "key", "left").select("row", "text", "lines")
    own = [F.col("text") if c == "text" else F.col(f"row.{quoted(c)}") for c in docs.columns if c != removed]
    return joined.mapInArrow(_without_lines, joined.schema).select(*own, F.col("lines").alias(removed))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many it lost."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "text", F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias("n_removed")
    )
