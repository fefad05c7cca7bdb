"""Page extraction on made-up pages, the character model's laws, and held-out accuracy of the classifiers."""

import random
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivepulse.llm import language_model, site_style, toxicity

PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</li></ul></nav>"
    "<div class='promo-box'>Buy</div><div>%s</div><article><h1>Head &amp; %d</h1><p><b>One</b>two\n  three<br>four"
    "<script>x('</p>')</script><div class=comments>Nice!</div></article><footer>End</footer></body></html>"
)


def test_main_text_of_made_up_site(spark):
    rows = [(i, f"https://News.example/{i}", PAGE % ("All rights reserved", i), "clash") for i in range(20)]
    rows += [(30 + i, f"https://few.example/{i}", PAGE % ("All rights reserved", i), "clash") for i in range(2)]
    rows += [(40, None, None, "x"), (41, "", "", "x"), (42, "no host", "plain <b>te</b>xt &lt;x&gt; 1 < 2", "x"), (43, "http://x", "<p" * 9, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = {r["page_id"]: r for r in site_style.extract_main_text(pages).collect()}
    for i in range(20):
        assert got[i]["text"] == f"Head & {i} Onetwo three four"
    assert got[30]["text"] == "All rights reserved Head & 0 Onetwo three four"
    assert (got[40]["text"], got[41]["text"], got[42]["text"]) == ("", "", "plain text <x> 1 < 2")
    assert all(r["n_chars"] == len(r["text"]) and r["url"] == dict((a, b) for a, b, *_ in rows)[i] for i, r in got.items())
    assert site_style.extract_main_text(pages.limit(0)).count() == 0


def test_boxes_repeated_within_main_are_cut_but_copied_articles_are_not(spark):
    made_up = "<main><div id='post-%d' class='entry post-%d'><div class='box'><p>Get our letter</p></div><div class='text'><p>%s</p></div></div></main>"
    stories = [f"Story {i} of this site is told here" for i in range(12)]
    copies = ["The same story on every page but one"] * 40 + ["Another story that only one page tells"]
    rows = [(i, "https://a.example/", made_up % (i, i, text)) for i, text in enumerate(stories)]
    rows += [(100 + i, "https://b.example/", made_up % (i, i, text)) for i, text in enumerate(copies)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(pages).collect()}
    assert [got[i] for i in range(12)] == stories
    assert all(text in got[100 + i] for i, text in enumerate(copies))


def test_lines_that_stories_share_stay(spark):
    made_up = (
        "<div id='top'>Our site</div><article><h1>Dish %d</h1><p>Story %d about it.</p><h2>Ingredients</h2><ul><li>Salt</li><li>Root %d</li></ul>"
        "<p>Serves four people.</p><div class='join'><h2>Our letter</h2><p>Join now</p></div></article>"
    )
    rows = [(i, "https://a.example/", made_up % (i, i, i)) for i in range(12)]
    got = site_style.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["text"] for r in got} == {f"Dish {i} Story {i} about it. Ingredients Salt Root {i} Serves four people." for i in range(12)}


@pytest.mark.parametrize("part", ["<p", "x <b y ", "<p '", "<p '>'", "<div>", "<div></x>", "<!", '<a href="x', "<div id=a><i></div></b>"])
def test_long_broken_pages_are_read_in_linear_time(part):
    before = time.process_time()
    site_style.text_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - before < 20


@pytest.mark.parametrize("around", [
    "<body class='single right-sidebar'>%s",
    "<body><div class='content-sidebar-wrap'>%s</div>",
    "<body><form id='page'><div class='widget'><main class='has-sidebar'>%s</main></div></form>",
    "<body><main><div class='widget widget-post'>%s</div></main>",
])
def test_layout_names_do_not_hide_the_article(around):
    made_up = (
        "<article><h1>Head</h1><p>The whole story</p><div class='share'>Share</div></article>"
        "<div class='sidebar'><article>Teaser</article></div>"
        "<div class='comments'><article class='comment-1'>A comment longer than the story itself</article></div>"
    )
    kept = [text for _, text, known in site_style.text_blocks(around % made_up + "<div class='cookie'>Cookies</div>") if known >= 0]
    assert kept == ["Head", "The whole story"]


def made_up_corpus(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choice(["banana", "cabana", "abacus", "nab"]) for _ in range(rng.randrange(1, 80))) for _ in range(300)]
    bad = ["".join(rng.choice("abcnus $#!") for _ in range(300)) for _ in range(60)]
    rows = [(i, t, "en", "x", 4.5) for i, t in enumerate(good + bad)] + [(900, None, "en", "x", 1.0), (901, "", None, "x", 1.0), (902, "banana nab", None, "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, gram string, perplexity double"), len(good)


def test_character_probabilities_add_up_to_one(spark):
    docs, _ = made_up_corpus(spark)
    weights, unseen = language_model.fit(docs.where("doc_id < 300"))
    rows = weights.collect()
    shard = language_model.WeightShard(*([r[c] for r in rows] for c in ("gram", "gain", "leave")))
    letters = [r["gram"] for r in rows if len(r["gram"]) == 1]

    def total(text):
        return shard.total(language_model._codes(text))

    for context in ("ban", "nab", "s b", "\n\n\n"):
        # What one more letter adds to a text is its log probability after that text.
        chances = [np.exp(unseen + total("\n\n\n" + context + c) - total("\n\n\n" + context)) for c in [*letters, "\u2603"]]
        assert sum(chances) == pytest.approx(1.0, abs=1e-6)


def test_counts_do_not_depend_on_how_much_is_counted_at_once(spark, monkeypatch):
    docs, _ = made_up_corpus(spark)
    once = sorted(map(tuple, language_model.count_grams(docs).collect()))
    monkeypatch.setattr(language_model, "COUNTED_CHARS", 50)
    assert sorted(map(tuple, language_model.count_grams(docs).collect())) == once


def test_good_text_is_kept_and_junk_rejected(spark):
    docs, good = made_up_corpus(spark)
    trusted = docs.where("doc_id < 300 and doc_id % 2 = 0").select("doc_id")
    got = {r["doc_id"]: r["accepted"] for r in language_model.judge(docs, trusted).collect()}
    assert sum(got[i] for i in range(good)) >= 0.97 * good
    assert not any(got[i] for i in range(good, good + 60))
    assert (got[900], got[901], got[902]) == (False, False, True)
    assert all(r["accepted"] for r in language_model.judge(docs.where("doc_id < 300"), trusted.limit(0)).collect())
    assert language_model.judge(docs.limit(0), trusted).count() == 0


def test_documents_without_id_are_accepted_by_their_own_text(spark):
    docs, _ = made_up_corpus(spark)
    odd = [(None, "banana nab cabana abacus " * 4, "en"), (None, "$#! u$ n#! $$# " * 9, "en"), (None, None, None)]
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id bigint, text string, lang string"))
    labels = docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"))
    got = language_model.accepted_documents(rows, labels).where("doc_id IS NULL").collect()
    assert list(map(tuple, got)) == odd[:1]


def test_perplexity_does_not_depend_on_the_number_of_shards(spark, monkeypatch):
    docs, _ = made_up_corpus(spark)
    odd = [(None, "banana nab", "en"), (None, "abacus nab", "en"), (5, "cabana", "en"), (5, "cabana", "en"), (None, None, None), (None, "#!$ #!$ u", "en")]
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id bigint, text string, lang string"))
    weights, unseen = language_model.fit(docs.where("doc_id < 300"))

    def found():
        got = language_model.perplexities(rows, weights, unseen).collect()
        return sorted((r["row_key"], r["doc_id"] or -1, r["chars"], round(r["perplexity"], 6)) for r in got)

    once = found()
    monkeypatch.setattr(language_model, "SHARD_WEIGHTS", -(-weights.count() // 3))
    assert found() == once and len(once) == rows.count()


def made_up_comments(count, seed):
    """Random words; toxic ones hold a few invented insults, some only told by how they begin."""
    rng = random.Random(seed)
    words = ["".join(p) for p in product("bdfk", "aeiou", "lmnrs", "aeo")]
    texts, labels = [], []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 150))]
        labels.append(float(i % 4 == 0))
        for _ in range(3 if labels[-1] else 0):
            text[rng.randrange(len(text))] = "grobnik" if rng.random() < 0.5 else "zwurf" + rng.choice(words)
        texts.append(" ".join(text))
    return texts, np.array(labels)


def test_toxicity_on_unseen_comments(spark):
    model = toxicity.train(*made_up_comments(600, 1))
    texts, labels = made_up_comments(300, 2)
    right = (model.scores(texts) >= 0.5) == (labels == 1)
    assert right.mean() > 0.95
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "bala " * 50_000 + "grobnik zwurfbala grobnik", 9)], "doc_id bigint, text string, score int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert 0 <= scores[1] == scores[2] < 0.5 < scores[3] <= 1
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_toxicity_without_labelled_documents(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, None), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    for some in (docs, docs.limit(0)):
        rows = toxicity.training_rows(some, labels)
        model = toxicity.train(rows["text"].tolist(), rows["toxic"].to_numpy(np.float64))
        assert [r["score"] for r in toxicity.score_documents(some, model).collect()] == [0.0] * some.count()
    one_kind = toxicity.train(["only clean", "texts here"], np.zeros(2))
    scores = one_kind.scores(["clean", "", None])
    assert ((scores >= 0) & (scores <= 1)).all()


def test_toxicity_does_not_depend_on_the_words_kept(monkeypatch):
    model = toxicity.train(*made_up_comments(200, 1))
    texts, _ = made_up_comments(120, 2)
    expected = model.scores(texts)
    monkeypatch.setattr(toxicity, "MOST_WORDS", 10)
    model.evidence.forget()
    got = np.concatenate([model.scores(texts[i : i + 30]) for i in range(0, len(texts), 30)])
    assert got == pytest.approx(expected, abs=1e-6)


def test_long_runs_without_spaces_are_read_to_their_end():
    model = toxicity.train(*made_up_comments(600, 1))
    clean, toxic = model.scores(["bala" * 30, "bala" * 30 + "grobnik"])
    assert toxic > clean


def test_gradients_equal_differences():
    rng = np.random.default_rng(5)
    network = toxicity.Network(3)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, y = rng.normal(size=(6, 3, toxicity.FEATURES)), np.array([0.0, 1.0, 1.0])

    def loss():
        p = toxicity._sigmoid(network.logits(x))
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()

    keep = {}
    grads = network.gradients(keep, toxicity._sigmoid(network.logits(x, keep)) - y)
    for name, values in network.p.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        values[at] += 0.01
        above = loss()
        values[at] -= 0.02
        below = loss()
        values[at] += 0.01
        assert grads[name][at] == pytest.approx((above - below) / 0.02, abs=2e-3), name
