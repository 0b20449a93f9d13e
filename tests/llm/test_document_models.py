"""Language, quality, token and URL operators on small inputs made up for the tests."""

import os
import random

import tiktoken

from zonelog.llm import language, quality_model, tokens, url_filter

WORDS = {"aa": ["the", "house", "with", "river", "north"], "bb": ["que", "casa", "con", "rio", "norte", "ñu"]}


def text(draw, lang, n=60):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, text(draw, lang), lang) for i in range(80) for lang in WORDS]
    model = language.fit_centroids(spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    asked = [(1, text(draw, "aa")), (2, text(draw, "bb").upper()), (3, None), (4, ""), (5, "12 !"), (None, text(draw, "bb")), (1, text(draw, "aa"))]
    frame = spark.createDataFrame(asked, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.lang) for r in language.identify(frame, model).collect())
    assert got == [(0, "bb"), (1, "aa"), (1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "und")]
    nothing = language.fit_centroids(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang for r in language.identify(frame, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    draw = random.Random(2)
    make = lambda i: (i, text(draw, "aa", 300) + (" $$$ %%% ###" * 60 if i % 2 else ""))
    docs = spark.createDataFrame([make(i) for i in range(120)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(3, 1), (None, 1), (4, None)], "doc_id long, quality int")
    model = quality_model.fit_quality(docs, labels)
    asked = spark.createDataFrame([make(i) for i in range(200, 240)] + [(1000, None), (1002, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in quality_model.score_quality(asked, model).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 0) for i in range(200, 240))
    assert abs(got[1000] - got[1002]) < 1e-5 and 0 <= got[1000] <= 1
    assert quality_model.fit_quality(docs, labels.where("false")) is None
    assert {r.score for r in quality_model.score_quality(asked, None).collect()} == {0.5}


def test_tokens_equal_the_public_encoder_and_decode(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab the\n  é漢🙂1!'s<|>") for _ in range(draw.randint(1, 80))) for _ in range(200)]
    texts += [None, "", "a" * 2000, "<|endoftext|>", " \n \n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, decoded string")
    got = tokens.encoded_documents(docs, ranks).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        source = texts[r.doc_id] or ""
        assert r.token_ids == " ".join(map(str, public.encode_ordinary(source)))
        assert bytes(r.decoded) == source.encode()


def test_very_long_words_are_encoded():
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    words = ["a" * 100_000, "".join(draw.choices("etaoinshrdlué漢", k=20_000)), *("ab" * n for n in (127, 128, 129)), "the"]
    coder = tokens.Coder(ranks)
    for _ in range(2):
        coder.learn(words)
        for word in words:
            assert coder.ids[word] == " ".join(map(str, public.encode_ordinary(word)))
            assert coder.pieces[word] == word.encode()


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/1?x#y", "http://example.net", "http://x.org/fr/a", "http://org/fr/", "http://borg/fr/", "ftp://www.example.com/de/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judged_pages(pages, url_filter.RULES).collect()}
    assert got == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.net", "", None, "allow"),
        4: ("x.org", "/fr/a", "org/fr/", "allow"),
        5: ("org", "/fr/", "org/fr/", "allow"),
        6: ("borg", "/fr/", None, "allow"),
        7: ("www.example.com", "/de/", "example.com/de/", "block"),
    }
    spam = [(i, f"http://shop.test/win/{i}") for i in range(60)] + [(100 + i, f"http://shop.test/help/{i}") for i in range(60)]
    labels = spark.createDataFrame([(i, i >= 100) for i, _ in spam if i % 2], "page_id long, good boolean")
    judged = url_filter.judged_pages(spark.createDataFrame(spam, "page_id long, url string"), {}, labels)
    assert all((r.verdict == "allow") == (r.page_id >= 100) for r in judged.collect())
    assert url_filter.judged_pages(pages.where("false"), url_filter.RULES).isEmpty()


def test_url_verdicts_do_not_switch_with_the_number_of_segments(spark):
    good = "<p>" + " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)) + "</p>"
    bad = "<script>" + good + "</script><p>win &amp; win</p>"
    for others in (10, 60, 400):
        urls = [("about", good)] * 4 + [("de/x", bad)] * 20 + [("win/x", bad)] * 20
        urls += [(f"page-{chr(97 + i % 26)}{chr(97 + i // 26)}", good) for i in range(others)]
        rows = [(i, f"http://example.com/{path}", html) for i, (path, html) in enumerate(urls)]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        judged = url_filter.judged_pages(pages, url_filter.RULES, url_filter.page_labels(pages))
        blocked = {r.path for r in judged.where("verdict = 'block'").collect()}
        assert blocked == {"/de/x", "/win/x"}


def test_url_templates_may_differ_in_deep_segments(spark):
    rows = [(i, f"http://deep.test/a/b/c/d/{'help' if i % 2 else 'casino'}/{i}") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(40)], "page_id long, good boolean")
    judged = url_filter.judged_pages(spark.createDataFrame(rows, "page_id long, url string"), {}, labels)
    assert all((r.verdict == "allow") == (r.page_id % 2 == 1) for r in judged.collect())


def _judged(spark, paths, bad):
    rows = [(i, f"http://x.example/{path}") for i, path in enumerate(paths)]
    labels = spark.createDataFrame([(i, not path.startswith(bad)) for i, path in enumerate(paths) if "new" not in path], "page_id long, good boolean")
    judged = url_filter.judged_pages(spark.createDataFrame(rows, "page_id long, url string"), {}, labels)
    return {r.path: r.verdict for r in judged.collect()}


def test_url_branches_without_labels_follow_the_branch_above(spark):
    paths = ["win/a/x"] * 50 + ["read/a/x"] * 50 + ["win/new/x", "read/new/x"]
    got = _judged(spark, paths, "win/")
    assert (got["/win/new/x"], got["/win/a/x"]) == ("block", "block")
    assert (got["/read/new/x"], got["/read/a/x"]) == ("allow", "allow")


def test_similar_url_branches_below_one_node_are_merged(spark):
    # Five bad pages, smoothed alone, do not reject a branch as clearly as those of its siblings do.
    pages = spark.createDataFrame(
        [("h", f"/{name}/x", good) for name, good, n in (("good", True, 60), ("bad-a", False, 5), ("bad-b", False, 5)) for _ in range(n)],
        "host string, path string, good boolean",
    )
    purity = {r.template: round(r.purity, 4) for r in url_filter.template_purity(pages).collect()}
    assert purity["bad-a/x"] == purity["bad-b/x"] == round(4 / 15, 4)
    assert purity["good/x"] > 0.9


def test_a_url_with_very_many_segments_is_judged(spark):
    long = "/".join(["a", "b"] * 50_000)
    got = _judged(spark, [long, long + "/new", "c"], "none")
    assert set(got.values()) == {"allow"} and len(got) == 3
