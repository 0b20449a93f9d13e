"""Find benchmark passages in training documents by winnowing.

Of every run of consecutive word k-grams that fills a window, the one with
the least hash is kept as a fingerprint. A passage of at least one window
that a document shares with a benchmark item therefore has a fingerprint that
both sides keep. Documents emit only fingerprints that can be in the
benchmark, extend each to the windows around it, and join those windows with
the windows of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.tables import document_key, passes, sieve, sieve_slots, stored, whole_rows
from zonelog.llm.text import ALPHANUMERIC, blocks, grams, utf8, word_hashes, words
from zonelog.sources.tables import load_table

HITS = "array<struct<start:int,length:int,hash:bigint>>"


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` consecutive values."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = pick(out[:-step], out[step:]) if len(out) > step else out[:0]
        reach += step
    return out


def fingerprints(hashes: np.ndarray, first: np.ndarray, gram: int, window: int) -> np.ndarray:
    """Positions of the k-grams that are least in some window of one text.

    ``first`` holds the first word of each text and the total. All of several
    equal least k-grams are kept.
    """
    values = grams(hashes, gram)
    width = window - gram + 1
    least = sliding(np.minimum, values, width)
    if len(least) == 0:
        return np.zeros(0, np.int64)
    start = np.arange(len(least))
    whole = first[np.searchsorted(first, start, "right")] >= start + window
    padding = np.zeros(width - 1, np.uint64)
    least = np.concatenate([padding, np.where(whole, least, np.uint64(0)), padding])
    return np.flatnonzero(sliding(np.maximum, least, width) == values)


def gram_at(hashes: np.ndarray, start: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word runs that begin at ``start``."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    return grams(hashes[start[:, None] + np.arange(n)].T, n)[0]


def _benchmark_windows(window: int, gram: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, starts = utf8(batch.column("text"))
            begin, end, first = words(data, starts, ALPHANUMERIC)
            hashes = word_hashes(data, begin, end)
            items, lengths, found, kept = [], [], [], []
            for i in range(batch.num_rows):
                own = hashes[first[i] : first[i + 1]]
                length = min(len(own), window)
                if length == 0:
                    continue
                runs = np.unique(grams(own, length))
                marks = fingerprints(own, np.array([0, len(own)]), gram, window)
                marks = grams(own, gram)[marks] if length == window else runs[:0]
                found.append(runs)
                lengths.append(np.full(len(runs), length, np.int32))
                items.append(np.full(len(runs), i))
                slots = np.concatenate(sieve_slots(np.concatenate([runs, marks]), bits))
                kept += [slots.astype(np.int64)] + [slots[:0].astype(np.int64)] * (len(runs) - 1)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(np.concatenate(items))),
                        pa.array(np.concatenate(lengths)),
                        pa.array(np.concatenate(found).view(np.int64)),
                        pa.array(kept, pa.list_(pa.int64())),
                    ],
                    ["item_id", "length", "hash", "slots"],
                )

    return run


def _document_hits(window: int, gram: int, short: list[int], held):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, starts = utf8(batch.column("text"))
            begin, end, first = words(data, starts, ALPHANUMERIC)
            hashes = word_hashes(data, begin, end)
            marks = fingerprints(hashes, first, gram, window)
            marks = marks[passes(held.value, gram_at(hashes, marks, gram))]
            around = (marks[:, None] - np.arange(window - gram + 1)).ravel()
            hits = []
            for length, start in [(window, np.unique(around))] + [
                (n, np.arange(max(0, len(hashes) - n + 1))) for n in short
            ]:
                start = start[(start >= 0) & (start + length <= len(hashes))]
                row = np.searchsorted(first, start, "right") - 1
                inside = start + length <= first[row + 1] if len(start) else start < 0
                start, row = start[inside], row[inside]
                found = gram_at(hashes, start, length) if length == window else grams(hashes, length)[start]
                there = passes(held.value, found)
                hits.append((row[there], start[there], np.full(there.sum(), length), found[there]))
            row, start, length, found = (np.concatenate(x) for x in zip(*hits, strict=True))
            order = np.argsort(row, kind="stable")
            row, start, length, found = row[order], start[order], length[order], found[order]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array((start - first[row]).astype(np.int32)),
                    pa.array(length.astype(np.int32)),
                    pa.array(found.view(np.int64)),
                ],
                ["start", "length", "hash"],
            )
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("key"),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(offsets), spans),
                ],
                ["doc_id", "key", "n_words", "hits"],
            )

    return run


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 5, filter_bits: int = 24
) -> DataFrame:
    """``doc_id, key, n_words, hit_words, item_ids``: benchmark passages in each document.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A to Z taken as a to z. A passage is ``window`` consecutive words of an
    item; an item with fewer words is one passage. ``hit_words`` are the
    positions of the document's words inside any such passage, ascending, and
    ``item_ids`` the items that own one.

    Null or empty texts have no words and no hits. An item without an id
    marks words but is not listed. Rows repeated with the same id and text
    each get the same result; ``key`` is ``tables.document_key``. Other
    columns of either table are ignored.

    Documents are sieved by a Bloom filter of ``2 ** filter_bits`` bits over
    the benchmark's hashes. Its size is fixed; a benchmark that overfills it
    lets more rows reach the join and changes no result.
    """
    items = benchmark.select("item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    known = stored(
        items.mapInArrow(
            _benchmark_windows(window, gram, filter_bits),
            f"item_id {kind}, length int, hash bigint, slots array<bigint>",
        ),
        "benchmark-windows",
    )
    held = sieve(known.select(F.explode("slots").alias("slot")), filter_bits)
    short = known.where(F.col("length") < window).select("length").distinct().collect()
    found = stored(
        docs.select("doc_id", "text", document_key().alias("key")).mapInArrow(
            _document_hits(
                window,
                gram,
                sorted(r.length for r in short),
                docs.sparkSession.sparkContext.broadcast(held),
            ),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key bigint, n_words bigint, hits {HITS}",
        ),
        "benchmark-candidates",
    )
    hit = (
        found.where(F.size("hits") > 0)
        .select("key", F.inline("hits"))
        .join(known.select("item_id", "length", "hash"), ["length", "hash"])
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    covered = F.flatten(
        F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - F.lit(1)))
    )
    return found.drop("hits").join(
        hit.select("key", F.array_sort(F.array_distinct(covered)).alias("hit_words"), "item_ids"),
        "key",
        "left",
    ).select(
        "doc_id",
        "key",
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast(f"array<{kind}>")).alias("item_ids"),
    )


def _is_contaminated(share: int = 20):
    """At least one word in ``share`` lies in a benchmark passage."""
    hit = F.size("hit_words")
    return (hit > 0) & (share * hit >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it comes from benchmark items.

    ``contaminated`` is true when at least one word in twenty lies inside a
    13-word benchmark passage; ``items_sha256`` is the digest of the matching
    item ids, sorted as text and joined by commas.
    """
    hits = benchmark_hits(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")
    )
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        _is_contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that ``contamination_report`` calls contaminated."""
    bad = benchmark_hits(docs, benchmark).where(_is_contaminated())
    kept = whole_rows(docs, document_key().alias("key")).join(bad.select("key").distinct(), "key", "left_anti")
    return kept.select("row.*")
