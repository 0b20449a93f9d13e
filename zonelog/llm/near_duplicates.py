"""Group documents whose sets of word n-grams overlap, by an exact Jaccard join.

Two sets with a Jaccard similarity of at least t share one of their first
``n - ceil(t * n) + 1`` tokens in any fixed order. The order here puts rare
tokens first. A rare token in that prefix is indexed alone. If two similar
sets share no rare token, they share several frequent ones in a prefix that is
a little longer; those tokens are dealt into so few classes that two shared
ones must meet in a class, so frequent tokens are indexed as pairs. A token
that very many documents share therefore never forms an index entry of its
own.

Documents with equal sets count as one from the start, and of index entries
with the same members one is kept. In each entry, all sets are first compared
with two of its members only, which settles groups of near copies, and all
entries of up to three sets, in a linear number of steps. Sets that are still
apart after that are compared with each other, behind exact bounds on their
similarity. A pair that shares several entries is compared in the least one;
only sets that share none of their first few may meet more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.components import components
from zonelog.llm.tables import document_key, stored, texts_of, unpacked, whole_rows
from zonelog.llm.text import SPACED, blocks, grams, mixed, utf8, word_hashes, words
from zonelog.sources.tables import load_table

SKETCH_BITS = 21
SKETCH_PARTS = 64
BINS = 512
COARSE_BINS = 64
#: Entries that a set carries along to tell where a pair has met already.
FIRST_ENTRIES = 8


def token_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word n-grams.

    A text with fewer than ``n`` words has one token, its whole sequence.
    """
    data, starts = utf8(column)
    begin, end, first = words(data, starts, SPACED)
    hashes = word_hashes(data, begin, end)
    own = (hashes[first[i] : first[i + 1]] for i in range(len(column)))
    return [np.unique(grams(x, min(n, len(x)) or 1)) for x in own]


def _count_tokens(n: int):
    """Each task's token counts by hash, in compressed parts that can be summed apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in blocks(batches):
            for tokens in token_sets(batch.column("text"), n):
                counts[tokens >> np.uint64(64 - SKETCH_BITS)] += 1
        packer = zstandard.ZstdCompressor()
        # The four bytes of a count lie apart, as the higher ones are nearly all zero.
        planes = counts.astype(np.int32).view(np.uint8).reshape(SKETCH_PARTS, -1, 4).transpose(0, 2, 1)
        parts = [packer.compress(x.tobytes()) for x in planes]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SKETCH_PARTS, dtype=np.int32)), pa.array(parts, pa.binary())],
            ["part", "counts"],
        )

    return run


def _sum_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << SKETCH_BITS) // SKETCH_PARTS, np.int64)
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        for counts in batch.column("counts"):
            planes = np.frombuffer(reader.decompress(counts.as_buffer()), np.uint8).reshape(4, -1)
            total += np.ascontiguousarray(planes.T).view(np.int32).ravel()
    yield pa.RecordBatch.from_arrays(
        [pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
        ["part", "counts"],
    )


def frequent_slots(docs: DataFrame, n: int) -> np.ndarray:
    """Hash slots that hold far more token occurrences than chance gives them.

    The counts cover all documents; their size is fixed. They only steer which
    tokens the index prefers, never which documents link.
    """
    summed = (
        docs.select("text")
        .mapInArrow(_count_tokens(n), "part int, counts binary")
        .groupBy("part")
        .applyInArrow(_sum_counts, "part int, counts binary")
    )
    parts = {r.part: np.frombuffer(r.counts, np.int64) for r in summed.collect()}
    if not parts:
        return np.zeros(1 << SKETCH_BITS, bool)
    counts = np.concatenate([parts[i] for i in range(SKETCH_PARTS)])
    return counts > counts.mean() + 5 * counts.mean() ** 0.5 + 8


def _prefix(size: int, percent: int) -> int:
    return size + (-percent * size) // 100 + 1


def index_entries(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Hashes under which a set is indexed; any two similar sets share one."""
    size = len(tokens)
    if size == 0:
        return tokens
    prefix = _prefix(size, percent)
    often = frequent[tokens >> np.uint64(64 - SKETCH_BITS)]
    rare, common = tokens[~often], tokens[often]
    entries = [rare[:prefix]]
    if len(rare) < 2 * prefix + 1:
        # The classes follow the smaller set of a pair, which this set may be or not.
        for scale in {size.bit_length(), (-(-percent * size // 100)).bit_length()}:
            classes = _prefix(1 << (scale - 1), percent)
            kept = common[: max(0, prefix + classes - len(rare))]
            group = mixed(kept) % np.uint64(classes)
            order = np.argsort(group, kind="stable")
            kept, group = kept[order], group[order]
            for step in range(1, len(kept)):
                same = group[step:] == group[:-step]
                if not same.any():
                    break
                pairs = mixed(kept[:-step][same]) ^ kept[step:][same]
                entries.append(mixed(pairs + np.uint64(scale)))
    return np.unique(np.concatenate(entries))


def _index(n: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = token_sets(batch.column("text"), n)
            ids = [int(mixed(x).sum(dtype=np.uint64)) for x in sets]
            bins = [np.bincount((x >> np.uint64(20)) % np.uint64(BINS), minlength=BINS) for x in sets]
            odd = [np.packbits((x & 1).astype(bool)).view(np.int64) for x in bins]
            sums = [x.reshape(COARSE_BINS, -1).sum(1).astype(np.int32) for x in bins]
            entries = [index_entries(x, frequent.value, percent).view(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("key"),
                    pa.array(np.array(ids, np.uint64).view(np.int64)),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(odd, pa.list_(pa.int64())),
                    pa.array(sums, pa.list_(pa.int32())),
                    pa.array(entries, pa.list_(pa.int64())),
                ],
                ["doc_id", "key", "set_id", "n_tokens", "odd", "bins", "entries"],
            )

    return run


def _similar(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, last = None, None
        for batch in batches:
            keep = []
            for i, b in enumerate(batch.column("b").to_pylist()):
                if b != last:
                    right, last = token_sets(unpacked(batch.column("packed_b").slice(i, 1)), n)[0], b
                a = token_sets(unpacked(batch.column("packed_a").slice(i, 1)), n)[0]
                both = len(np.intersect1d(a, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(right) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]
            ).filter(pa.array(keep, pa.bool_()))

    return run


def _odd_bins_allow(percent: int) -> Column:
    """A bound on the similarity from the sizes and the bins with an odd count.

    Tokens are dealt into bins by hash. Each bin whose count is odd on one
    side only stands for a token that the sets do not share.
    """
    uneven = sum(F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(BINS // 64))
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (
        (100 + percent) * uneven <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    )


def _coarse_bins_allow(percent: int) -> Column:
    """A bound from coarse bins: each count by which two differ is a token not shared."""
    apart = F.aggregate(
        F.zip_with("bins_a", "bins_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y
    )
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, key, n_tokens, component_id, first_key`` for every document.

    Documents link when their sets of word ``n``-grams have a Jaccard
    similarity of at least ``percent`` in a hundred. Words are cut at ASCII
    white space, with A to Z taken as a to z; a text of fewer than ``n`` words
    has its whole sequence as only token. ``component_id`` is the least doc_id
    that a document reaches over links, and ``first_key`` the key of the
    document of that group that comes first by doc_id (nulls last), then key.

    Null and empty texts have no tokens and link with nothing; their component
    is their own id. Repeated rows are in one group. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", document_key().alias("key"))
    frequent = spark.sparkContext.broadcast(frequent_slots(docs, n))
    kind = docs.schema["doc_id"].dataType.simpleString()
    indexed = stored(
        texts.mapInArrow(
            _index(n, percent, frequent),
            f"doc_id {kind}, key bigint, set_id bigint, n_tokens bigint, "
            "odd array<bigint>, bins array<int>, entries array<bigint>",
        ),
        "token-sets",
    )
    first = F.min_by(F.struct("doc_id", "key"), F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    sets = stored(
        indexed.where("n_tokens > 0")
        .groupBy("set_id")
        .agg(
            first.alias("first"),
            F.first("n_tokens").alias("n"),
            F.first("odd").alias("odd"),
            F.first("bins").alias("bins"),
            F.first("entries").alias("entries"),
        ),
        "distinct-sets",
    )
    entries = sets.select("set_id", F.explode("entries").alias("entry"))
    shared = stored(
        entries.groupBy("entry")
        .agg(
            F.min("set_id").alias("low"),
            F.max("set_id").alias("high"),
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("set_id")).alias("held"),
        )
        .where("low < high")
        .groupBy("low", "high", "size", "held")
        .agg(F.min("entry").alias("entry")),
        "shared-entries",
    )
    members = stored(entries.join(shared.drop("held"), "entry"), "entry-members")

    def side(name: str, table: DataFrame) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "set_id" else f"{c}_{name}") for c in table.columns])

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar, judged on their whole texts."""
        likely = pairs
        # One bound at a time, so that the many first pairs carry only what theirs needs.
        for known, allowed in (("odd", _odd_bins_allow), ("bins", _coarse_bins_allow)):
            shape = sets.select("set_id", "n", known)
            both = likely.join(side("a", shape), "a").join(side("b", shape), "b")
            likely = stored(both.where(allowed(percent)).select("a", "b"), "likely-pairs")
        ends = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        ends = stored(ends.join(sets.select("set_id", "first.key"), "set_id"), "compared-sets")
        text = stored(texts_of(texts, ends.select("key")).join(ends, "key").drop("key"), "compared-texts")
        both = likely.join(side("a", text), "a").join(side("b", text), "b")
        return stored(
            both.select("a", "b", "packed_a", "packed_b").mapInArrow(_similar(n, percent), "a bigint, b bigint"),
            "similar-pairs",
        )

    centred = members.select(F.col("set_id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    links = verified(centred.where("a <> b").distinct())
    groups = components(links)
    placed = members.where("size > 3").select("entry", "set_id").join(groups, members.set_id == groups.id, "left").select(
        "entry", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    placed = stored(placed, "placed-members")
    mixed_entries = stored(
        placed.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y"))
        .where("x < y").select("entry"),
        "mixed-entries",
    )
    apart = placed.join(mixed_entries, "entry")
    firsts = apart.groupBy("set_id").agg(
        F.slice(F.sort_array(F.collect_set("entry")), 1, FIRST_ENTRIES).alias("firsts")
    )
    apart = stored(apart.join(sets.select("set_id", "n", "odd", "bins").join(firsts, "set_id"), "set_id"), "members-apart")
    left, right = side("a", apart), side("b", apart)
    rest = left.join(
        right,
        (F.col("entry_a") == F.col("entry_b"))
        & (F.col("a") < F.col("b"))
        & (F.col("component_a") != F.col("component_b"))
        & _odd_bins_allow(percent)
        & _coarse_bins_allow(percent)
        # A pair that shares a lesser entry meets there.
        & (F.coalesce(F.array_min(F.array_intersect("firsts_a", "firsts_b")), "entry_a") >= F.col("entry_a")),
    ).select("a", "b").distinct()
    groups = components(links.union(verified(rest)))
    owned = stored(
        sets.select("set_id", "first").join(groups, sets.set_id == groups.id, "left").select(
            "set_id", "first", F.coalesce("component", "set_id").alias("component")
        ),
        "grouped-sets",
    )
    least = stored(
        owned.groupBy("component").agg(
            F.min_by("first", F.struct(F.col("first.doc_id").isNull(), "first")).alias("least")
        ),
        "first-documents",
    )
    named = stored(owned.join(least, "component").select("set_id", "least"), "named-sets")
    return (
        indexed.where("n_tokens > 0")
        .join(named, "set_id")
        .select("doc_id", "key", "n_tokens", F.col("least.doc_id").alias("component_id"), F.col("least.key").alias("first_key"))
        .union(indexed.where("n_tokens = 0").select("doc_id", "key", "n_tokens", "doc_id", "key"))
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: 90% of three-word shingles shared."""
    groups = near_duplicate_groups(load_table(spark, data_dir, "documents"), n=3, percent=90)
    return groups.select("doc_id", F.col("n_tokens").alias("n_shingles"), "component_id")


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the first by doc_id.

    Documents without words are in no group and stay. Of rows repeated with
    the same id and text, one stays.
    """
    groups = near_duplicate_groups(docs)
    going = groups.where("key <> first_key").select("key").distinct()
    kept = whole_rows(docs, document_key().alias("key")).join(going, "key", "left_anti")
    return kept.dropDuplicates(["key"]).select("row.*")
