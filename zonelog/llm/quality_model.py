"""Score document quality by attention over its passages.

Labels belong to documents, but what makes one bad can sit in a few passages.
Each passage is encoded by itself, gated attention weighs the passages of a
document, and the weighted sum of their encodings gives the score. Encoder,
attention and classifier are learned together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelog.llm.tables import held_out
from zonelog.llm.text import SPACED, blocks, utf8, word_hashes, words
from zonelog.sources.tables import load_table

PASSAGE_WORDS = 128
GRAM_SLOTS = 256
Model = dict[str, np.ndarray]

#: Kind of each byte: other, capital, small letter, digit, white space, mark, symbol, beyond ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate(
    [range(65, 91), range(97, 123), range(48, 58), b" \t\n\r\x0b\x0c", b".,;:!?'\"()-", b"#*$%&|<>+=/\\@^_~`[]{}", range(128, 256)], 1
):
    KINDS[list(_bytes)] = _kind
FEATURES = GRAM_SLOTS + 8 + 3


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and each text's first passage (plus the total).

    A passage has ``PASSAGE_WORDS`` words, the last one of a text what is left.
    A text without words has one empty passage.
    """
    data, starts = utf8(column)
    begin, end, first = words(data, starts, SPACED)
    count = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    offsets = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(column)), count)
    number = np.arange(offsets[-1]) - offsets[text]
    out = np.zeros((offsets[-1], FEATURES), np.float32)
    if len(begin) == 0:
        return out, offsets
    at = np.minimum(first[text] + number * PASSAGE_WORDS, first[text + 1])
    passage = np.searchsorted(at, np.arange(len(begin)), "right") - 1
    place = np.where(number == 0, starts[text], begin[np.minimum(at, len(begin) - 1)])
    where = np.searchsorted(place, np.arange(len(data)), "right") - 1
    total = offsets[-1]
    pair = (data[:-1].astype(np.uint32) * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)) >> np.uint32(24)
    grams = np.bincount(where[:-1] * GRAM_SLOTS + pair, minlength=total * GRAM_SLOTS).reshape(total, -1)
    out[:, :GRAM_SLOTS] = np.sqrt(grams / np.maximum(1, grams.sum(1, keepdims=True)))
    kinds = np.bincount(where * 8 + KINDS[data], minlength=total * 8).reshape(total, -1)
    out[:, GRAM_SLOTS : GRAM_SLOTS + 8] = kinds / np.maximum(1, kinds.sum(1, keepdims=True))
    size = np.bincount(passage, minlength=total)
    hashes = word_hashes(data, begin, end)
    order = np.lexsort([hashes, passage])
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    out[:, -3] = np.bincount(passage[order][new], minlength=total) / np.maximum(1, size)
    out[:, -2] = np.bincount(passage, end - begin, total) / np.maximum(1, size) / 10
    out[:, -1] = np.log1p(size) / 5
    return out, offsets


def _forward(model: Model, x: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    h = np.tanh(((x - model["mean"]) / model["spread"]) @ model["encode"] + model["shift"])
    content, gate = np.tanh(h @ model["content"]), 1 / (1 + np.exp(-h @ model["gate"]))
    power = np.exp(np.clip((content * gate) @ model["weigh"], -30, 30))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    weight = power / np.add.reduceat(power, offsets[:-1])[text]
    z = np.add.reduceat(weight[:, None] * h, offsets[:-1])
    score = 1 / (1 + np.exp(-np.clip(z @ model["score"] + model["bias"], -30, 30)))
    return {"h": h, "content": content, "gate": gate, "weight": weight, "z": z, "score": score, "text": text}


def train(x: np.ndarray, offsets: np.ndarray, y: np.ndarray, steps: int = 400, width: int = 24) -> Model:
    """Fit encoder, attention and classifier to labels ``y`` (0 or 1) by Adam."""
    draw = np.random.default_rng(3)
    model: Model = {
        "mean": x.mean(0),
        "spread": x.std(0) + 1e-3,
        "encode": draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], width)),
        "shift": np.zeros(width),
        "content": draw.normal(0, width**-0.5, (width, 8)),
        "gate": draw.normal(0, width**-0.5, (width, 8)),
        "weigh": np.zeros(8),
        "score": draw.normal(0, width**-0.5, width),
        "bias": np.zeros(1),
    }
    scaled = (x - model["mean"]) / model["spread"]
    learned = [k for k in model if k not in ("mean", "spread")]
    first, second = ({k: np.zeros_like(model[k]) for k in learned} for _ in range(2))
    for step in range(1, steps + 1):
        f = _forward(model, x, offsets)
        h, content, gate, weight, text = (f[k] for k in ("h", "content", "gate", "weight", "text"))
        error = (f["score"] - y) / len(y)
        to_z = error[:, None] * model["score"]
        to_weight = (to_z[text] * h).sum(1)
        mean = np.add.reduceat(weight * to_weight, offsets[:-1])
        to_power = weight * (to_weight - mean[text])
        to_both = to_power[:, None] * model["weigh"]
        to_content = to_both * gate * (1 - content**2)
        to_gate = to_both * content * gate * (1 - gate)
        to_h = weight[:, None] * to_z[text] + to_content @ model["content"].T + to_gate @ model["gate"].T
        to_h *= 1 - h**2
        slopes = {
            "encode": scaled.T @ to_h + 1e-4 * model["encode"],
            "shift": to_h.sum(0),
            "content": h.T @ to_content,
            "gate": h.T @ to_gate,
            "weigh": (content * gate).T @ to_power,
            "score": f["z"].T @ error,
            "bias": error.sum(keepdims=True),
        }
        for k in learned:
            first[k] = 0.9 * first[k] + 0.1 * slopes[k]
            second[k] = 0.99 * second[k] + 0.01 * slopes[k] ** 2
            model[k] = model[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
            )
    return {k: v.astype(np.float32) for k, v in model.items()}


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        x, offsets = passages(batch.column("text"))
        rows = [x[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "passages"]
        )


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Model | None:
    """A model learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``sample`` labelled ids are used, those with the least hash.
    Conflicting or missing labels and ids teach nothing. Without any labelled
    document there is no model.
    """
    clear = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most").select("doc_id", "quality")
    )
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(_sample_rows, "quality int, passages binary").toArrow()
    )
    if rows.num_rows == 0:
        return None
    parts = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows.column("passages").to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    return train(np.concatenate(parts), offsets, rows.column("quality").to_numpy())


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            score, top = np.full(batch.num_rows, 0.5), np.zeros(batch.num_rows, np.int64)
            if shared.value is not None:
                x, offsets = passages(batch.column("text"))
                found = _forward(shared.value, x, offsets)
                score = found["score"].astype(float)
                order = np.lexsort([found["weight"], found["text"]])
                top = order[offsets[1:] - 1] - offsets[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array(top)], ["doc_id", "score", "top_passage"]
            )

    return run


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score, top_passage`` for every row of ``docs`` (doc_id, text).

    ``score`` is the probability of label 1, and ``top_passage`` the number,
    from 0, of the passage with the greatest weight. Null and empty texts are
    scored as one empty passage. Without a model all scores are 0.5.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        _scored(shared), f"doc_id {kind}, score double, top_passage bigint"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of two thirds of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "top_passage",
    )
