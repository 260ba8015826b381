"""Classifiers, tokenizing, page texts and URL verdicts. All texts are made up for the tests."""

import os
import random
import time
import tracemalloc
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from loglens.llm import byte_bpe, html_text, jobs, language_id, toxicity, url_filter

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schn erf ung ost ich", "cc": "éau oui que ment", "dd": "щи ва ро ст ен", "ee": "zzo qir pax"}


def sentence(rng, lang, words=25):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(words)).capitalize() + "."


def test_language_id_on_held_out_texts(spark):
    rng = random.Random(0)
    rows = [(i, sentence(rng, lang), lang, 0.5) for i, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(-1, None, "aa", 0.0), (-2, "", "aa", 0.0), (-3, "12 !? 34", "bb", 0.0), (-4, sentence(rng, "aa", 20000), None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = language_id.train(docs.where("doc_id % 3 != 0"), rows_per_language=30)
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    held = [r for r in rows if r[0] % 3 == 0]
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in held) >= 0.97 * len(held)
    assert [got[i].lang_pred for i in (-1, -2, -3, -4)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[-1].ambiguous
    assert language_id.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_language_training_holds_little_more_than_its_features(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(sentence(rng, lang), lang) for lang in list(SYLLABLES) * 80], "text string, lang string")
    tracemalloc.start()
    language_id.train(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * docs.count() * 4 * language_id.FEATURES


@pytest.mark.parametrize("languages", [1, 2, 4, 9])
def test_codewords_differ(languages):
    code = language_id.codewords(languages)
    assert code.shape[0] == languages
    assert all((code[a] != code[b]).any() for a in range(languages) for b in range(a))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        text, toxic = sentence(rng, rng.choice(["aa", "cc"]), rng.randrange(5, 120)), int(i % 4 == 0)
        words = text.split()
        if toxic:  # invented insults
            words.insert(rng.randrange(len(words)), rng.choice(["blorg", "snarf!", "Gruftik"]))
        rows.append((i, " ".join(words), toxic, None if i % 7 == 0 else "aa"))
    rows += [(-1, None, 1, "aa"), (-2, "", 0, "aa"), (-3, "word", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.train(docs, docs.where("doc_id % 3 != 0"))
    got = {r.doc_id: r for r in toxicity.score(docs, model, lang=F.col("lang")).collect()}
    held = [r for r in rows if r[0] >= 0 and r[0] % 3 == 0]
    assert sum((got[i].score >= 0.3) == bool(toxic) for i, _, toxic, _ in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    for labels in (docs.limit(0), docs.where("toxic = 0")):
        assert toxicity.score(docs, toxicity.train(docs, labels)).where("score > 0.01").count() == 0


def test_toxicity_training_stays_finite_in_any_order():
    rng = random.Random(2)
    texts = [sentence(rng, "aa", 300) + (" blorg snarf" if i % 9 == 0 else "") for i in range(300)]  # invented insults
    for seed in range(4):
        order = random.Random(seed).sample(range(300), 300)
        model = toxicity.fit([texts[i] for i in order], [int(i % 9 == 0) for i in order], [None] * 300, [1.0] * 300)
        scores = [model.score(t) for t in texts]
        assert all(0 <= s <= 1 for s in scores)
        assert sum((s >= 0.3) == (i % 9 == 0) for i, s in enumerate(scores)) >= 295


def test_document_toxicity_job_scores_every_document(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    got = jobs.document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id", "left").collect()
    assert len(got) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.toxic is not None]
    toxic = [r.predicted for r in held if r.toxic]
    assert sum(toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in held if not r.toxic) <= 0.02 * (len(held) - len(toxic))


def test_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.read_ranks(spark, path)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKEN_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = ["", None, "a", "  two  spaces \n\n\t x", "<|endoftext|> <unk>", "日本語 テスト 😀👩‍👩‍👧", "naïve café's 123,456", "x" * 3000, "\x00\x01 \u2581", "the " * 5000]
    bpe = byte_bpe.BpeColumns(spark, path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").withColumn("ids", bpe.encode("text"))
    back = docs.withColumn("back", bpe.decode("ids")).withColumn("decoded", F.lit("old"))
    assert bpe.add_tokens(back.limit(0)).count() == 0
    for r in bpe.add_tokens(back).collect():
        assert (r.token_ids, r.decoded) == (r.ids, r.back)
        assert r.ids == reference.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page search-on"><header><a href=/>Home</a></header>
<nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<%s><h1>A &amp; B</h1><script>var t="</p>";</script><p>First  part<br>of <b>it</b>.<p>Yes.</%s>
<div id="comments"><p>Nice post, thank you for writing all of this down for us!</p></div><aside>More posts</aside><form>Mail <button>Go</button></form>
<footer>All rights</footer>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_of_a_page(spark, tag):
    rows = [(1, PAGE % (tag, tag), "old"), (2, None, "old"), (3, "", "old"), (4, "<nav><a href=x>menu</a></nav>", "old"), (5, "<p>unclosed & <b>bold", "old")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    assert [r.text for r in got.orderBy("page_id").collect()] == ["A & B\n\nFirst part of it.\n\nYes.", "", "", "", "unclosed & bold"]


STORY = "<h1>Headline</h1><p>%s</p><p>Short end.</p>" % ("A long sentence of the story. " * 8)
STORY_TEXT = "Headline\n\n%s\n\nShort end." % ("A long sentence of the story. " * 8).strip()
ASIDE = "<div class='sidebar'><p>Ten more posts that you may like to read today</p></div>"


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>%s</article>" + ASIDE + "</div>",
    "<div class='site has-sidebar'><div class='post'>%s</div>" + ASIDE + "</div><div class='site-footer'>All rights reserved</div>",
    "<form id='form1'><div class='search'><main>%s</main></div>" + ASIDE + "</form>",
    "<div class='widget'><div>%s</div></div><footer>All rights reserved</footer>",
    "<article>%s<div class='ad-slot'>Buy this now, it is cheap</div></article><div id='comments'><article class='comment-body'>"
    + "I think so too, and more than that. " * 40 + "</article></div>",
])
def test_names_on_wrappers_do_not_lose_the_text(page):
    assert html_text.main_text(page % STORY) == STORY_TEXT


@pytest.mark.parametrize("header", ["<header class='entry-header'>%s</header>", "<div class='entry-header'>%s</div>", "<header class='header'>%s</header>"])
def test_header_of_an_article_keeps_the_headline(header):
    page = "<header class='header'>Site</header><article>" + header % "<h1>Headline</h1>" + "<p>Text.</p></article>"
    assert html_text.main_text(page) == "Headline\n\nText."


def test_neighbours_overrule_a_block_of_unclear_look():
    linked = "<p>See <a href=x>the other story</a> for more</p>"
    (block,) = html_text.read_blocks(linked)
    assert html_text.log_odds(block, {}) < 0 and html_text.main_text(linked) == ""
    long = "<p>%s</p>" % ("A long sentence of the story. " * 8)
    assert "See the other story for more" in html_text.main_text(f"<div>{long}{linked}{long}</div>")


def test_looks_learned_from_marked_pages_judge_others(spark):
    terms = "Terms | Privacy | Imprint | Contact | Careers | Press | Partners | Status %d"
    story = "<p>The story goes on with number %d, as all stories do in the end.</p>"
    marked = [(i, f"<article>{story % i}{story % (i + 1)}</article><footer>{terms % i}</footer>", "old") for i in range(200)]
    pages = spark.createDataFrame([*marked, (-1, None, "old"), (-2, "", "old")], "page_id int, html string, text string")
    looks = html_text.learn_looks(pages)
    assert sum(boilerplate for boilerplate, _ in looks.values()) == 200 and sum(content for _, content in looks.values()) == 400
    plain = f"<div><div>{story % 1}{story % 2}</div><div><div>{terms % 3}</div></div></div>"
    assert "Terms" in html_text.main_text(plain) and "Terms" not in html_text.main_text(plain, looks)
    assert html_text.main_text(plain, looks).count("The story goes on") == 2
    assert [r.text for r in html_text.extract_text(pages, looks=looks).where("page_id < 0").collect()] == ["", ""]
    assert html_text.learn_looks(pages.limit(0)) == {}


def test_very_long_pages_take_seconds():
    page = "<div>%s</div>" % ("<p>A paragraph of the story, long enough.</p>" * 20000)
    start = time.monotonic()
    assert html_text.main_text(page).count("A paragraph") == 20000
    assert time.monotonic() - start < 5


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(1, 8)
        content, boilerplate = ([rng.randrange(6) + 0.5 for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.randrange(1, 4)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(keep):
            return sum(b if k else c for k, c, b in zip(keep, content, boilerplate, strict=True)) + sum(w for a, b, w in edges if keep[a] != keep[b])

        best = min(cost([bool(mask >> i & 1) for i in range(n)]) for mask in range(2**n))
        assert cost(html_text.content_side(content, boilerplate, edges)) == pytest.approx(best)


def test_url_rules_and_learned_templates(spark):
    rules = {"net/": "block", "ok.net/en/": "allow", "shop.com/ads/1": "block"}
    urls = ["http://A.ok.NET/en/1?x#y", "https://ok.net/fr/2", "net", None, "x://net", "x://net/", "http://notok.net/en/", "http://knet.org/en/", "http://ok.net/en"]
    urls += [f"http://shop.com/ads/{i}" for i in [*range(10, 20), *range(20, 25)]] + [f"http://shop.com/item/{i}.html" for i in range(30)] + ["a://b/c/d/e/f/g/h"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("a.ok.net", "/en/1", "ok.net/en/"), ("ok.net", "/fr/2", "net/"), ("", "", None), ("", "", None), ("net", "", None), ("net", "/", "net/"),
        ("notok.net", "/en/", "net/"), ("knet.org", "/en/", None), ("ok.net", "/en", "net/")]
    assert [got[i].verdict for i in range(9)] == ["allow", "block", "allow", "allow", "allow", "block", "block", "allow", "block"]
    ads = [r for r in got.values() if r.path.startswith("/ads/")]
    assert {r.verdict for r in ads} == {"block"} and sum(r.rule is None for r in ads) == 5
    assert {r.verdict for r in got.values() if r.path.startswith("/item/")} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
