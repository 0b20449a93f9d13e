"""Document operators against brute-force versions, on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from zonelog.llm import decontamination, line_dedup, near_duplicates, quality_rules, repeated_passages, sharding
from zonelog.llm.tables import stored

SCHEMA = "doc_id long, text string, key string, line string"


def sentence(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, ties and odd texts."""
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(30, 120)) for _ in range(40)]
    for i in range(12):
        words = texts[i].split()
        words[draw.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
        texts.append(texts[i + 12])
        texts.append(sentence(draw, 20) + "\n" + texts[i][:300] + "\n" + sentence(draw, 9) + "\n" + texts[0][20:200])
    texts += [None, "", " \n\t", "one", "one", "é" * 300, "word " * 400, "\x00" * 250, sentence(draw, 30_000)]
    found = [(i, text) for i, text in enumerate(texts)]
    return found + [(None, texts[3]), found[5], found[5], (7, "another text under a used id " * 5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(3)


def distinct_rows(rows):
    """Rows repeated with the same id and text are one document."""
    return list(dict.fromkeys(rows))


def in_order(rows):
    return sorted(distinct_rows(rows), key=lambda r: (r[0] is None, r[0] or 0))


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    sets = []
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group, strict=True):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    want = Counter((i, len(s), least.get(g)) for (i, _), s, g in zip(rows, sets, group, strict=True))
    got = near_duplicates.near_duplicate_groups(docs, 3, 90).select("doc_id", "n_tokens", "component_id")
    assert Counter(map(tuple, got.collect())) == want


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    again = near_duplicates.near_duplicate_groups(kept).where("n_tokens > 0")
    assert again.groupBy("component_id", "first_key").count().where("count > 1").isEmpty()


def test_line_dedup_matches_pairwise_edits(docs, rows):
    exact, seen, shorter, gaps, want = set(), set(), set(), set(), {}
    ordered = in_order(rows)
    for row in ordered:
        kept = []
        for line in (row[1] or "").split("\n"):
            words = tuple(line.encode().lower().split())
            cuts = [words[:j] + words[j + 1 :] for j in range(len(words))] if len(words) >= 6 else []
            close = words in shorter or any(c in seen or (j, c) in gaps for j, c in enumerate(cuts))
            if words not in exact and not (cuts and close):
                kept.append(line)
            if words:
                exact.add(words)
            if cuts:
                seen.add(words)
                shorter.update(cuts)
                gaps.update(enumerate(cuts))
        want[row[0]] = "\n".join(kept) if row[1] is not None else None
    got = line_dedup.drop_repeated_lines(docs)
    assert got.count() == len(rows)
    del want[7]  # two texts have this id
    found = {r.doc_id: r.text for r in got.collect() if r.doc_id in want}
    assert found == want


def test_short_lines_are_compared_for_exact_repeats(spark):
    lines = ["All rights reserved", "版权所有。" * 20, "http://example.test/" + "a/" * 50, "Home", "Chapter"]
    texts = ["\n".join([*lines, "", f"Chapter {i}"]) for i in range(3)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {0: texts[0], 1: "\nChapter 1", 2: "\nChapter 2"}


def test_variants_that_no_other_line_has_are_not_written(spark, monkeypatch):
    written = {}

    def counted(df, purpose):
        out = stored(df, purpose)
        written[purpose] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "stored", counted)
    draw = random.Random(3)
    lines = ["all of these lines begin alike " + sentence(draw, 6) for _ in range(20)]
    lines.append(lines[0].replace("begin", "start"))
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert [r.doc_id for r in got.where("text = ''").collect()] == [20]
    assert max(n for purpose, n in written.items() if purpose != "shared-halves") <= len(lines)


def test_token_counts_are_sent_small():
    texts = pa.RecordBatch.from_pydict({"text": [sentence(random.Random(4), 5000)]})
    (tokens,) = near_duplicates.token_sets(texts.column("text"), 3)
    slots = np.unique(tokens >> np.uint64(64 - near_duplicates.SKETCH_BITS))
    (sent,) = near_duplicates._count_tokens(3)(iter([texts]))
    assert sent.column("counts").nbytes < 1 << 17
    sums = [near_duplicates._sum_counts((part,), iter([sent.slice(i, 1)])) for i, part in enumerate(sent["part"])]
    counts = np.concatenate([np.frombuffer(next(x)["counts"][0].as_py(), np.int64) for x in sums])
    assert np.array_equal(np.flatnonzero(counts), slots)


@pytest.mark.parametrize("stack", [2000, 2])
def test_passage_dedup_matches_every_window(docs, rows, stack, monkeypatch):
    monkeypatch.setattr(repeated_passages, "STACK_ROWS", stack)
    alone = [r for r in in_order(rows) if r[0] != 7]
    seen, want = set(), {}
    for i, text in alone:
        data = (text or "").encode()
        gone = set()
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone.update(range(s, s + 100))
            seen.add(data[s : s + 100])
        if gone:
            want[bytes(b for j, b in enumerate(data) if j not in gone), len(gone)] = 1
    got = repeated_passages.without_repeated_passages(docs.where("doc_id is null or doc_id <> 7"))
    assert {(bytes(r.kept), r.n_removed) for r in got.collect()} == set(want)


def test_a_passage_in_many_texts_is_not_written_window_by_window(spark, monkeypatch):
    written = []

    def counted(df, purpose):
        out = stored(df, purpose)
        written.append(out.count())
        return out

    monkeypatch.setattr(repeated_passages, "stored", counted)
    monkeypatch.setattr(repeated_passages, "STACK_ROWS", 20)
    draw = random.Random(5)
    passage = sentence(draw, 40)[:130]
    # The digits around the passage are made up for this test.
    texts = [f"{draw.getrandbits(400):0100x}{passage}{draw.getrandbits(400):0100x}" for _ in range(200)]
    got = repeated_passages.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # A byte beside the passage can repeat by chance, so a text may lose a little more.
    assert sorted(r.n_removed >= 130 for r in got.collect()) == [True] * 199
    assert max(written) <= 10 * len(texts)


def test_benchmark_hits_match_every_window(spark, docs, rows):
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    items = [(1, rows[0][1][:200]), (2, "one"), (3, None), (4, ""), (5, rows[2][1]), (5, rows[2][1]), (10, rows[4][1][5:150]), (None, rows[6][1][:120])]
    windows = {}
    for i, text in items:
        w = words(text)
        for s in range(max(0, len(w) - 13) + 1 if w else 0):
            windows.setdefault(tuple(w[s : s + 13]), set()).add(i)
    want = Counter()
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in windows:
                    hit.update(range(s, s + n))
                    found |= windows[tuple(w[s : s + n])] - {None}
        want[i, len(w), tuple(sorted(hit)), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(sorted(r.item_ids))) for r in got) == want


def test_rule_measures_and_ablation(docs, rows):
    want = Counter()
    for i, text in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[j : j + 3]) for j in range(len(w) - 2)]
        times = Counter(windows)
        again = {j + k for j, x in enumerate(windows) if times[x] > 1 for k in range(3)}
        filled = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        want[i, len(w), sum(map(len, w)), len(filled) - len(set(filled)), len(again)] += 1
    ledger = quality_rules.rule_ledger(docs).cache()
    got = ledger.select("doc_id", *[f"ledger.{x}" for x in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")])
    assert Counter(map(tuple, got.collect())) == want
    bits = [r.failed for r in ledger.select("ledger.failed").collect()]
    mask = quality_rules.policy_mask(quality_rules.POLICIES["base-1"])
    for r in quality_rules.rule_ablation(ledger, "base-1").collect():
        bit = quality_rules.policy_mask([r.rule])
        assert (r.failed, r.only) == (sum(b & bit > 0 for b in bits), sum(b & mask == bit for b in bits))


def test_shards_are_even_and_mixed(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(1003)] + [(5, None), (5, None)]
    got = sharding.mixed_shards(spark.createDataFrame(rows, "doc_id long, stratum string"), 8).collect()
    assert Counter((r.doc_id, r.stratum) for r in got) == Counter(rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    hot = Counter(r.shard for r in got if r.stratum == "hot")
    assert max(hot.values()) - min(hot.values()) <= 8


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert line_dedup.drop_repeated_lines(none).isEmpty()
    assert repeated_passages.without_repeated_passages(none).isEmpty()
    assert decontamination.drop_contaminated(none, items).isEmpty()
    assert decontamination.drop_contaminated(docs, items).count() == docs.count()
    assert quality_rules.keep_good(none).isEmpty()
    assert sharding.mixed_shards(none.selectExpr("doc_id", "text as stratum"), 4).isEmpty()
