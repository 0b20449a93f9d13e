"""Remove byte passages that occur earlier in the corpus, by column-wise suffix sorting.

To spread the suffixes over a cluster, every window of ``length`` bytes is
filed under its anchor, the 24-byte gram in it with the least hash. Equal
windows have the same anchor at the same distance, so windows of different
anchors never need comparing, and the texts around one anchor can be laid
under each other with their anchors aligned.

Each stack of such texts is then sorted like a collection in a multi-document
Burrows-Wheeler construction: from the last column to the first, every text
gives one symbol per round, which updates the order of the suffixes and the
lengths of their common prefixes. Because texts are aligned, only suffixes at
the same column can repeat each other and one round is linear in the texts.
Stacks stream through a task in the order of Spark's sorted shuffle files.

Texts around an anchor that are equal as a whole are settled by hash before
that, so only different ones are sorted.

An anchor can have too many texts for one stack. Windows that start at nearly
the same distance before it have most of their bytes in common, so its texts
are filed again by ranges of that distance, under the bytes that all windows of
a range cover. Equal windows stay together, and what is still too large is filed
by narrower ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.tables import document_key, passes, sieve, sieve_slots, stored, texts_of
from zonelog.llm.text import blocks, mixed, run_hashes, utf8
from zonelog.operators.graph import union_all
from zonelog.sources.tables import load_table

GRAM = 24
STACK_ROWS = 1000
RANGES = 4
BLOCK_ROWS = 8192
PIECE = 1 << 20
FILTER_BITS = 26
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and position of each anchor in a text, and the first and last window it stands for."""
    found = []
    for low in range(0, len(data) - length + 1, PIECE):
        part = _CODES[data[low : low + PIECE + length - 1]]
        for step, factor in ((1, 3), (2, 5), (4, 7), (8, 11)):
            part = part[:-step] * np.uint64(factor << 32 | 0x9E3779B1) + part[step:]
            part ^= part >> np.uint64(31)
        # 16 bytes and the last 8 of them shifted by 8 make the 24-byte gram.
        part = mixed(part[:-8] * np.uint64(0xD6E8FEB86659FD93) + part[8:])
        place = np.arange(len(part), dtype=np.uint64)
        best = _least((part >> np.uint64(21) << np.uint64(21)) | place, length - GRAM + 1)
        at = (best & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        found.append((part[at[first]], at[first] + low, first + low, last + low))
    if not found:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _anchor_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, starts = utf8(batch.column("text"))
            found = [anchors(data[a:b], length)[0] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    return run


def _text_ranks(table: pa.Table | pa.RecordBatch, *more: str) -> np.ndarray:
    """Each row's rank by doc_id (nulls last), key and ``more``."""
    order = pc.sort_indices(table, [(x, "ascending") for x in ("doc_id", "key", *more)]).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def _cut_hashes(length: int, held):
    """The texts around shared anchors, as places and hashes.

    Of equal ones in a block, only the first is left to compare. The others are
    repeated as a whole; they come as joined spans ``start`` to ``end``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, once = np.unique(batch.column("key").to_numpy(), return_index=True)
            batch = batch.take(pa.array(once))  # a repeated row doesn't repeat itself
            data, starts = utf8(batch.column("text"))
            rows = [anchors(data[a:b], length) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            text = np.repeat(np.arange(len(rows)), [len(x[0]) for x in rows])
            anchor, spot, first, last = (np.concatenate(x) for x in zip(*rows, strict=True))
            keep = passes(held.value, anchor)
            anchor, spot, first, last, text = (x[keep] for x in (anchor, spot, first, last, text))
            cut = run_hashes(_CODES[data], starts[text] + first, starts[text] + last + length)
            order = np.lexsort([spot, _text_ranks(batch)[text], cut])
            again = np.zeros(len(cut), bool)
            again[order[1:]] = cut[order[1:]] == cut[order[:-1]]
            gone, left = np.flatnonzero(again), np.flatnonzero(~again)
            start, end = first[gone], last[gone] + length
            new = np.append(True, (text[gone][1:] != text[gone][:-1]) | (start[1:] > end[:-1]))[: len(gone)]
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(gone))[: len(begins)] - 1
            row = pa.array(np.concatenate([text[left], text[gone][begins]]))
            none = np.arange(len(row)) >= len(left)
            rest = np.zeros(len(begins), np.int64)
            column = lambda x, y, mask: pa.array(np.concatenate([x, y]).astype(np.int64), mask=mask)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(row),
                    batch.column("key").take(row),
                    column(anchor[left].view(np.int64), rest, none),
                    column(cut[left].view(np.int64), rest, none),
                    column(spot[left], rest, none),
                    column(first[left], start[begins], None),
                    column(last[left] + length, end[ends], None),
                ],
                ["doc_id", "key", "anchor", "cut", "spot", "start", "end"],
            )

    return run


def _anchor_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = sieve_slots(batch.column("anchor").to_numpy().view(np.uint64), FILTER_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(slots).view(np.int64))], ["slot"])


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor, from its first window to the end of its last."""
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        packed, places = batch.column("packed"), batch.column("places")
        for i in range(batch.num_rows):
            text = reader.decompress(packed[i].as_buffer())
            own = places[i].values
            start, end = (own.field(x).to_pylist() for x in ("start", "end"))
            cut = [text[a:b] for a, b in zip(start, end, strict=True)]
            same = pa.array(np.full(len(own), i))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(same), batch.column("key").take(same)]
                + [own.field(x) for x in ("anchor", "large", "spot", "start")]
                + [pa.array(cut, pa.binary())],
                ["doc_id", "key", "anchor", "large", "spot", "start", "cut"],
            )


def _by_ranges(length: int):
    """Each text once for every part of the distances ``low`` to ``high`` at which it has windows.

    Its new ``anchor`` is the hash of the bytes that all windows of that part
    cover, ``cut`` is what its own windows there cover, and ``whole`` the hash of that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "cut"):
            data, at = utf8(batch.column("cut"))
            codes, held = _CODES[data], data.tobytes()
            low, high, spot, start = (batch.column(x).to_numpy() for x in ("low", "high", "spot", "start"))
            farthest = spot - start
            nearest = farthest - np.diff(at) + length
            for i in range(RANGES):
                near, far = (low + (high + 1 - low) * x // RANGES for x in (i, i + 1))
                first, last = np.minimum(farthest, far - 1), np.maximum(nearest, near)
                row = np.flatnonzero(first >= last)
                near, far, first, last = near[row], far[row] - 1, first[row], last[row]
                place = (at[:-1] + farthest)[row]
                begin, end = place - first, place - last + length
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "key": batch.column("key").take(pa.array(row)),
                    "anchor": run_hashes(codes, place - near, place - far + length).view(np.int64),
                    "whole": run_hashes(codes, begin, end).view(np.int64),
                    "low": near,
                    "high": far,
                    "spot": spot[row],
                    "start": spot[row] - first,
                    "cut": pa.array([held[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def repeated_windows(
    columns: np.ndarray, inside: np.ndarray, place: np.ndarray, length: int
) -> np.ndarray:
    """Which windows of aligned texts repeat one of an earlier text.

    ``columns`` has a text in each row, ``place`` its rank from 0, and ``inside``
    tells for which columns a window of ``length`` bytes starts there. The
    result is shaped like ``inside``.
    """
    rows, width = columns.shape
    order = np.arange(rows)
    shared = np.zeros(rows, np.uint8)
    later = np.zeros_like(inside)
    for column in range(width - 1, -1, -1):
        symbols = columns[order, column]
        moved = np.argsort(symbols, kind="stable")
        ends = np.empty(2 * rows - 2, np.int64)
        ends[::2], ends[1::2] = moved[:-1] + 1, moved[1:] + 1
        same = symbols[moved[1:]] == symbols[moved[:-1]]
        # Between two texts with the same symbol, the least prefix length counts.
        common = np.minimum.reduceat(np.append(shared, 0), ends)[::2] if rows > 1 else shared[:0]
        shared = np.zeros(rows, np.uint8)
        shared[1:] = np.where(same, np.minimum(common, length - 1) + 1, 0)
        order = order[moved]
        if column < inside.shape[1]:
            starts = np.flatnonzero(shared < length)
            there = inside[order, column]
            least = np.minimum.reduceat(np.where(there, place[order], rows), starts)
            least = np.repeat(least, np.diff(np.append(starts, rows)))
            later[order, column] = there & (place[order] > least)
    return later


def _sorted_stacks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole stacks, many small ones together, from batches sorted by anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < BLOCK_ROWS:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        anchor = table.column("anchor").to_numpy()
        edges = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        at = 0
        while len(ahead := edges[edges >= at + BLOCK_ROWS]) or (len(edges) and edges[-1] > at):
            upto = ahead[0] if len(ahead) else edges[-1]
            yield table.slice(at, upto - at)
            at = upto
        held = table.slice(at).to_batches()
    if sum(x.num_rows for x in held):
        yield pa.Table.from_batches(held)


def _judge_stacks(length: int):
    """The spans of each text that repeat an earlier one of its stack."""
    width = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _sorted_stacks(batches):
            table = table.combine_chunks()
            cut = table.column("cut").chunk(0)
            size = np.diff(np.frombuffer(cut.buffers()[1], np.int32)[cut.offset : cut.offset + len(cut) + 1])
            data = np.frombuffer(b"".join(cut.to_pylist()), np.uint8)
            spot, begin = (table.column(x).to_numpy() for x in ("spot", "start"))
            ahead, behind = spot - begin, spot - begin - size + length
            row = np.repeat(np.arange(len(size)), size)
            columns = np.zeros((len(size), width - 1 + length), np.uint8)
            columns[row, np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size) + (width - 1 - ahead)[row]] = data
            start = np.arange(width)
            inside = (start >= (width - 1 - ahead)[:, None]) & (start <= (width - 1 - behind)[:, None])
            later = repeated_windows(columns, inside, _text_ranks(table, "spot"), length)
            steps = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, begin), (_, end) = np.nonzero(steps == 1), np.nonzero(steps == -1)
            base = (spot - width + 1)[row]
            out = pa.table({
                "key": table.column("key").take(pa.array(row)),
                "start": pa.array(base + begin, pa.int64()),
                "end": pa.array(base + end - 1 + length, pa.int64()),
            })
            yield from out.combine_chunks().to_batches()

    return run


def _split_stacks(large: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The texts of ``large`` stacks in stacks of at most ``STACK_ROWS``, and spans settled on the way.

    A range of one distance has only equal texts left, so this always ends.
    """
    columns = ["doc_id", "key", "anchor", "spot", "start", "cut"]
    kind = large.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, key bigint, anchor bigint, whole bigint, low bigint, high bigint, spot bigint, start bigint, cut binary"
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "start")
    stacks, spans = [], []
    large = large.select(*columns, F.lit(0).cast("long").alias("low"), F.lit(length - GRAM).cast("long").alias("high"))
    while not large.isEmpty():
        texts = stored(large.mapInArrow(_by_ranges(length), fields), "texts-by-range")
        least = F.min(F.struct(place.alias("place"), "low", "high", "spot", "cut")).alias("least")
        firsts = stored(texts.groupBy("anchor", "whole").agg(least, F.count("*").alias("copies")), "distinct-by-range")
        several = firsts.where("copies > 1").select("anchor", "whole", "least.place")
        again = texts.join(several, ["anchor", "whole"]).where(place > F.col("place"))
        spans.append(again.select("key", "start", (F.col("start") + F.octet_length("cut")).alias("end")))
        # Written first, so that the texts of one large stack can be joined in several tasks.
        sizes = stored(firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "sizes-by-range")
        left = stored(
            firsts.join(sizes, "anchor").select("least.place.*", "anchor", "least.low", "least.high", "least.spot", "least.cut", "n"),
            "stacks-by-range",
        )
        stacks.append(left.where(F.col("n") <= STACK_ROWS).select(*columns))
        large = left.where(F.col("n") > STACK_ROWS).select(*columns, "low", "high")
    return stacks, spans


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``key, spans``: byte ranges of each document that repeat an earlier passage.

    A range is part of the result if it lies in a string of ``length`` bytes
    that also starts earlier: in a document with a smaller doc_id (nulls last,
    then by ``key``), or before in the same one. Passages never reach over the
    end of a document and are judged on the input. Spans may overlap; documents
    without any are left out. Null and empty texts have none. Rows repeated with
    the same id and text are one document. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", document_key().alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = stored(
        texts.select("text").mapInArrow(_anchor_hashes(length), "anchor bigint").groupBy("anchor").count().where("count > 1").select("anchor"),
        "shared-anchors",
    )
    held = docs.sparkSession.sparkContext.broadcast(sieve(shared.mapInArrow(_anchor_slots, "slot bigint"), FILTER_BITS))
    fields = f"doc_id {kind}, key bigint, anchor bigint, cut bigint, spot bigint, start bigint, end bigint"
    places = stored(texts.mapInArrow(_cut_hashes(length, held), fields), "anchor-places")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "start", "spot", "end")
    # Equal texts around an anchor: all but the first are repeated as a whole.
    cuts = stored(
        places.where("anchor is not null").groupBy("anchor", "cut").agg(F.min(place).alias("first"), F.max(place).alias("last")),
        "distinct-cuts",
    )
    several = cuts.where("first < last").select("anchor", "cut", "first")
    whole = places.join(several, ["anchor", "cut"]).where(place > F.col("first")).select("key", "start", "end")
    # Different texts around one anchor can still share some windows.
    sizes = stored(cuts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor-sizes")
    large = (F.col("n") > STACK_ROWS).alias("large")
    per_text = stored(
        cuts.join(sizes, "anchor").select("first.*", "anchor", large).groupBy("doc_id", "key").agg(
            F.collect_list(F.struct("anchor", "large", "spot", "start", "end")).alias("places")
        ),
        "texts-to-compare",
    )
    found = texts_of(texts, per_text.select("key")).join(per_text, "key")
    around = stored(
        found.select("doc_id", "key", "packed", "places").mapInArrow(
            _cut_texts, f"doc_id {kind}, key bigint, anchor bigint, large boolean, spot bigint, start bigint, cut binary"
        ),
        "texts-around-anchors",
    )
    stacks, settled = _split_stacks(around.where("large"), length)
    judged = (
        union_all([around.where("not large").drop("large"), *stacks])
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_judge_stacks(length), "key bigint, start bigint, end bigint")
    )
    done = places.where("anchor is null").select("key", "start", "end")
    spans = union_all([done, whole, judged, *settled])
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for packed, spans in zip(batch.column("packed"), batch.column("spans"), strict=True):
            text, kept, at, runs, gone = reader.decompress(packed.as_buffer()), [], 0, 0, 0
            begins, ends = (spans.values.field(x).to_numpy() for x in ("start", "end"))
            for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
                if begin > at or runs == 0:
                    kept.append(text[at:begin])
                    runs, at = runs + 1, begin
                gone += max(0, end - at)
                at = max(at, end)
            kept.append(text[at:])
            rows.append((gone, runs, b"".join(kept)))
        gone, runs, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["key", "n_removed", "n_spans", "kept"],
        )


def without_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``key, n_removed, n_spans, kept``: what is left of each document that loses bytes.

    ``kept`` are the remaining bytes, which can end inside a character. See
    ``repeated_spans``; documents that lose nothing are left out.
    """
    spans = stored(repeated_spans(docs, length), "repeated-spans")
    texts = docs.select("text", document_key().alias("key"))
    cut = texts_of(texts, spans.select("key")).join(spans, "key")
    return cut.select("key", "packed", "spans").mapInArrow(
        _cut_out, "key bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what it loses as repeated 100-byte passages, and a digest of the rest."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = without_repeated_passages(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select(
        "doc_id", document_key().alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole")
    )
    return whole.join(cut, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("sha", "whole").alias("kept_sha256"),
    )
