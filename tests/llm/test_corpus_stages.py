"""The stages of the corpus pipeline on odd documents, made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

#: Columns of the caller that carry names the operators use themselves.
CLASHING = [
    "ledger", "decoded", "row", "key", "lines", "removed_lines", "__lines", "__key", "__document_key",
    "component_id", "hit_words", "a.dotted name", "a`tick", "n_words",
]
SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(
    f"`{c.replace('`', '``')}` string" for c in CLASHING
)


def prose(seed, n=120):
    draw = random.Random(seed)
    common = "the of and to in that is was with for".split()
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(n)]
    words[::4] = [draw.choice(common) for _ in words[::4]]
    lines = [" ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n, 12)]
    return "\n".join(lines)


FOOTER = "All of these pages are kept by the friends of the old town library."
BENCHMARK = prose(99, 60)
TEXTS = {
    1: prose(1) + "\n" + FOOTER,
    2: prose(2) + "\n" + FOOTER,
    3: prose(1) + "\n" + FOOTER,
    4: prose(4) + "\n" + BENCHMARK,
    5: None,
    6: "",
    7: "too short",
    8: prose(8),
}


def table(spark, texts):
    rows = [(i, t, len(t or ""), *[f"{c} of {i}" for c in CLASHING]) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = spark.createDataFrame([("item", BENCHMARK), (None, None)], "item_id string, text string")
    items.write.parquet(os.path.join(path, "benchmark.parquet"))
    rows = [*TEXTS.items(), (8, TEXTS[8]), (None, prose(10))]
    table(spark, rows).write.parquet(os.path.join(path, "documents.parquet"))
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_a_stage_keeps_the_columns_of_the_caller(spark, data_dir, name, stage):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    out = stage(spark, docs, data_dir)
    assert [c for c in out.columns if c != "token_ids"] == docs.columns
    rows = out.collect()
    assert rows
    for row in rows:
        assert [row[c] for c in CLASHING] == [f"{c} of {row.doc_id}" for c in CLASHING]
        assert row.n_chars == len(row.text or "")
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_each_stage_takes_out_what_it_names(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    every = [None, *range(1, 9), 8]

    def after(stage):
        rows = stage(spark, docs, data_dir).collect()
        return {(r.doc_id, r.text) for r in rows}, [None] * sum(r.doc_id is None for r in rows) + sorted(r.doc_id for r in rows if r.doc_id)

    _, ids = after(corpus_pipeline.quality_stage)
    assert ids == [None, 1, 2, 3, 4, 8, 8]
    texts, ids = after(corpus_pipeline.line_stage)
    assert ids == every
    assert {(1, TEXTS[1]), (2, prose(2)), (3, ""), (5, None), (8, TEXTS[8])} <= texts
    _, ids = after(corpus_pipeline.near_duplicate_stage)
    assert ids == [None, 1, 2, 4, 5, 6, 7, 8]
    _, ids = after(corpus_pipeline.benchmark_stage)
    assert ids == [None, 1, 2, 3, 5, 6, 7, 8, 8]
    _, ids = after(corpus_pipeline.token_stage)
    assert ids == every


def test_the_whole_pipeline(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {r.doc_id for r in rows} >= {None, 1, 2, 8} and 4 not in {r.doc_id for r in rows}
    assert all(r.token_ids for r in rows if r.text)
