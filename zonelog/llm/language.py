"""Identify a text's language by its nearest centroid of character n-grams.

A text becomes a vector of hashed byte n-grams, weighted by TF-IDF and scaled
to length one. Each language has several centroids, found by clustering its
sample, so that different kinds of text don't blur into one average. The
centroid with the greatest cosine similarity names the language; a text that
is farther from it than the sample's own texts are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.tables import held_out
from zonelog.llm.text import blocks, utf8
from zonelog.sources.tables import load_table

SLOTS = 4096
UNKNOWN = "und"
#: Letters of ASCII in lower case and bytes beyond ASCII; all others count as a space.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Centroids(NamedTuple):
    """A fitted model: IDF weights, unit centroids, their languages and least cosines."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray


def gram_counts(column: pa.Array) -> np.ndarray:
    """Hashed counts of the byte pairs and triples of each text (rows by ``SLOTS``)."""
    data, starts = utf8(column)
    low = _LETTERS[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    low[capital] += 32  # as from À to à
    pairs = low[:-1] * np.uint32(0x9E3779B1) + low[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + low[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - (SLOTS.bit_length() - 1))
    pairs, triples = pairs >> shift, triples >> shift
    out = np.zeros((len(column), SLOTS), np.float32)
    for i, (start, end) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        out[i] = np.bincount(pairs[start : max(start, end - 1)], minlength=SLOTS)
        out[i] += np.bincount(triples[start : max(start, end - 2)], minlength=SLOTS)
    return out


def _units(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighed = np.log1p(counts) * idf
    return weighed / np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-9)


def _clustered(units: np.ndarray, most: int, steps: int = 12) -> np.ndarray:
    """Up to ``most`` unit centroids, started from texts far from one another."""
    centres = units.mean(0, keepdims=True)
    while len(centres) <= most and len(centres) <= len(units):
        centres = np.vstack([centres, units[(units @ centres.T).max(1).argmin()]])
    centres = centres[1:]
    for _ in range(steps):
        near = (units @ centres.T).argmax(1)
        sums = np.stack([units[near == i].sum(0) for i in np.unique(near)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        counts = [x.tobytes() for x in gram_counts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"]
        )


def fit_centroids(docs: DataFrame, sample: int = 2000, clusters: int = 4) -> Centroids:
    """A model of the languages in ``docs`` (doc_id, text, lang).

    Rows without a text or language teach nothing. About ``sample`` texts are
    used in all, the same number for each language as far as it has them,
    chosen by a hash of id and text.
    """
    known = docs.where("text is not null and trim(text) <> '' and lang is not null")
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return Centroids(np.ones(SLOTS, np.float32), np.zeros((0, SLOTS)), [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / len(sizes) / n)])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    rows = known.where(place < share[F.col("lang")]).select("lang", "text")
    rows = rows.mapInArrow(_sample_counts, "lang string, counts binary").toArrow()
    langs = np.array(rows.column("lang").to_pylist(), object)
    counts = np.array([np.frombuffer(x, np.float32) for x in rows.column("counts").to_pylist()])
    counts = counts.reshape(-1, SLOTS)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    units = _units(counts, idf)
    vectors, languages, least = [], [], []
    for lang in sorted(set(langs)):
        own = units[langs == lang]
        for centre, near in ((c, own @ c) for c in _clustered(own, clusters)):
            vectors.append(centre)
            languages.append(lang)
            least.append(np.quantile(near, 0.005))
    return Centroids(idf, np.array(vectors, np.float32).reshape(-1, SLOTS), languages, np.array(least))


def _nearest(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            n = batch.num_rows
            langs, best, far = [UNKNOWN] * n, np.zeros(n), np.ones(n, bool)
            if model.languages:
                near = _units(gram_counts(batch.column("text")), model.idf) @ model.vectors.T
                at = near.argmax(1)
                best = near[np.arange(n), at].clip(0, 1).astype(float)
                langs, far = [model.languages[i] for i in at], best < model.least[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lettered"), pa.array(langs, pa.string()), pa.array(best), pa.array(far)],
                ["doc_id", "lettered", "lang", "score", "rejected"],
            )

    return run


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id, lang, score, rejected`` for every row of ``docs`` (doc_id, text).

    ``lang`` is the nearest centroid's language and ``score`` the cosine
    similarity to it. Null texts and texts without a letter, and all texts if
    the model knows no language, are ``und`` with score 0 and rejected.
    """
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        _nearest(docs.sparkSession.sparkContext.broadcast(model)),
        f"doc_id {kind}, lettered boolean, lang string, score double, rejected boolean",
    )
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("rejected") | ~F.col("lettered")).alias("rejected"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the documents."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_centroids(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected"
    )
