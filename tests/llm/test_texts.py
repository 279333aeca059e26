"""Scores, languages, tokens, shards, contamination and page texts. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from lakesift.llm import contamination, language, quality, sentence_pieces, shards, token_counts, web_pages

WORDS = {"en": "the of and with that from have this which their".split(),
         "de": "der und nicht eine wird auch über für sind werden".split()}


def _prose(rng, lang, n=60):
    return " ".join(rng.choices(WORDS[lang], k=n)) + "."


def test_quality_tells_held_out_junk_from_prose(spark, documents):
    rng = random.Random(1)
    good = {i: i % 2 for i in range(400)}
    texts = {i: _prose(rng, "en") if g else rng.choice(["### $$$ ", "BUY!! NOW!! ", "a a a a "]) * rng.randint(5, 40)
             for i, g in good.items()}
    docs = documents([*texts.items(), (900, None), (901, "")])
    labels = spark.createDataFrame([*good.items(), (902, 1), (900, None)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    held = [i for i in good if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out == (i in held) for i in good)
    assert np.mean([found[i].predicted == good[i] for i in held]) > 0.95
    assert found[900].score == found[901].score and 0 <= found[900].score <= 1


def test_quality_without_labels_scores_everything(spark, documents, odd_rows):
    rows = quality.score_quality(documents(odd_rows), spark.createDataFrame([], "doc_id bigint, quality int")).collect()
    assert len(rows) == len(odd_rows) and all(r.score == pytest.approx(0.5) for r in rows)


def test_languages(spark, odd_rows):
    rng = random.Random(2)
    rows = [(_prose(rng, lang), lang) for lang in ("en", "de") for _ in range(100)] + [(None, "en"), ("12 %", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    trained = language.train_languages(docs)
    found = docs.select("text", "lang", language.language("text", trained).alias("r")).collect()
    assert all(r.r.lang_pred == r.lang and r.r.accepted for r in found if r.text and r.lang)
    assert all(r.r.lang_pred == "und" and not r.r.accepted for r in found if not r.text or not r.lang)
    odd = spark.createDataFrame(odd_rows, "id long, text string").select(language.language("text", trained).alias("r"))
    assert odd.count() == len(odd_rows)
    assert language.train_languages(docs.limit(0)) is None
    assert docs.select(language.language("text", None).alias("r")).where("r.accepted").count() == 0


def test_a_language_with_many_copies_of_a_text_is_learned(spark):
    rng = random.Random(4)
    rows = [(_prose(rng, "en"), "en") for _ in range(20)]
    rows += [(_prose(rng, "de"), "de") for _ in range(20)] + [(_prose(rng, "de"), "de")] * 20000
    trained = language.train_languages(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert trained.languages == ["de", "en"]
    assert trained.predict([t for t, _ in rows[:40]])[0] == [lang for _, lang in rows[:40]]


def test_pieces_cover_the_text_and_decode_back(documents, model, odd_rows):
    encoder = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*(t for _, t in odd_rows), "▁ a  b", " lead", "tail \n"]
    docs = documents(list(enumerate(texts)))
    rows = docs.select("text", sentence_pieces.pieces("text", model).alias("p")).select("text", "p.*").collect()
    for r in rows:
        data = (r.text or "").encode()
        assert list(r.ids) == encoder.encode(r.text or "")
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends)) == data
    digests = sentence_pieces.round_trip_digests(docs, model).collect()
    for r, text in zip(sorted(digests), texts):
        ids = encoder.encode(text or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(encoder.decode(ids).encode()).hexdigest()


def test_normalisation_follows_the_character_map(model):
    reference = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=True,
                                                      remove_extra_whitespaces=True, add_dummy_prefix=True)
    rules = sentencepiece_model_pb2.ModelProto.FromString(reference.serialized_model_proto()).normalizer_spec
    proto = sentencepiece_model_pb2.ModelProto.FromString(open(model, "rb").read())
    proto.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    encoder = sentence_pieces.SpanEncoder(proto.SerializeToString())
    for text in ["ﬁne ①  Ａb", "  a\tb  ", "été", "㌔ ½ x", "", "   "]:
        normal, first, after = encoder.align(text.encode())
        assert normal.decode() == encoder.processor.normalize(text)
        ids, starts, ends = encoder.encode(text)
        assert (starts <= ends).all() and len(ids) == len(starts)
    data = "ﬁ①".encode()
    _, starts, ends = encoder.encode(data.decode())
    assert starts[0] == 0 and ends[-1] == len(data)


def _grams(text):
    letters = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    data = " ".join(letters.split(" ")).encode()
    data = re.sub(b" +", b" ", data)
    return Counter(data[i:i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1))


def test_languages_match_plain_cosines(spark):
    # One text a language, so each centroid is that text and the nearest one can be found by hand.
    rng = random.Random(8)
    known = {lang: " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(80))
             for lang, letters in (("aa", "abcdeé"), ("bb", "cdefgh"), ("cc", "efghijß"), ("dd", "abefij"))}
    trained = language.train_languages(spark.createDataFrame([(t, lang) for lang, t in known.items()] * 3, "text string, lang string"))
    grams = {lang: _grams(t) for lang, t in known.items()}
    weight = lambda g: np.log(13 / (1 + 3 * sum(g in own for own in grams.values()))) + 0.1

    def cosine(a, b):
        length = lambda v: sum(n * weight(g) ** 2 for g, n in v.items()) ** 0.5
        return sum((n * b[g]) ** 0.5 * weight(g) ** 2 for g, n in a.items() if g in b) / (length(a) * length(b))

    texts = [" ".join(rng.sample(known[rng.choice(list(known))].split(), 12)) + " 7, " for _ in range(60)]
    names, scores, _ = trained.predict(texts)
    for text, name, score in zip(texts, names, scores):
        similar = {lang: cosine(_grams(text), own) for lang, own in grams.items()}
        assert name == max(similar, key=similar.get)
        # Hashed n-grams may share a place.
        assert abs(score - similar[name]) < 0.05


def test_quality_matches_plain_gaussian_densities():
    rng = np.random.default_rng(9)
    x = np.concatenate([rng.normal(0, 1, (80, 3)) @ rng.normal(0, 1, (3, 3)), rng.normal(1, 2, (50, 3))])
    y = np.repeat([0, 1], [80, 50])
    model = quality.fit_discriminant(x, y, shrinkage=0.2)
    pooled = [sum((v - sum(c) / len(c)) ** 2 for v in c) / len(c) + 1e-6 for c in x.T.tolist()]
    for row, ratio in zip(x, model.log_ratio(x)):
        density = []
        for c in (0, 1):
            own = x[y == c]
            away = own - own.mean(axis=0)
            covariance = 0.8 * sum(np.outer(a, a) for a in away) / len(own) + 0.2 * np.diag(pooled)
            d = row - own.mean(axis=0)
            density.append(-0.5 * d @ np.linalg.inv(covariance) @ d - 0.5 * np.log(np.linalg.det(covariance)))
        assert ratio == pytest.approx(np.arcsinh(density[1] - density[0]))
    # The calibrated scores expect as many good documents as there are.
    assert model.score(x).sum() == pytest.approx(50, abs=0.5)


@pytest.mark.parametrize("chunk, overlap", [(40, 4), (64, 1), (300, 16)])
def test_chunked_counts_equal_whole_counts(model, chunk, overlap):
    rng = random.Random(chunk)
    counter = token_counts.ChunkedCounter(open(model, "rb").read(), chunk, overlap)
    for parts in (["the ", "über", "  ", "\n", "𐍈", "中文", "1234", "▁"], ["a"], ["ab ", "c"], ["=", "-"]):
        text = "".join(rng.choices(parts, k=800))
        assert counter.count(text) == len(counter.processor.encode(text))


def test_token_counts_of_odd_rows(documents, model, odd_rows):
    rows = token_counts.count_tokens(documents(odd_rows), model, chunk_chars=5000).collect()
    encoder = sentencepiece.SentencePieceProcessor(model_file=model)
    assert sorted(r.n_tokens for r in rows) == sorted(len(encoder.encode(t or "")) for _, t in odd_rows)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)


def test_shards_are_even_gapless_and_repeatable(documents, odd_rows):
    docs = documents([(i, "x" * (i % 7)) for i in range(1000, 2003)] + odd_rows)
    rows = shards.shard_documents(docs).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(16)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, rows)) == sorted(map(str, shards.shard_documents(docs.repartition(7)).collect()))
    assert shards.shard_documents(documents([])).count() == 0


def test_drawn_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    drawn = [shards.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    matrix = np.array(shards.communication_matrix([10, 0, 25, 7], [14, 14, 14], 3))
    assert matrix.sum(axis=0).tolist() == [14, 14, 14] and matrix.sum(axis=1).tolist() == [10, 0, 25, 7]
    assert 0 <= shards.hypergeometric(rng, 10 ** 12, 10 ** 12, 10 ** 6) <= 10 ** 6


def _words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _hits(text, items):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        own = _words(passage)
        n = min(13, len(own))
        for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ():
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) == window:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(words))


def test_contamination_matches_brute_force(spark, documents, odd_rows):
    rng = random.Random(4)
    vocabulary = [*"abcdefgh", "É", "été", "Zz"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(10, text(30)), (9, text(13)), (8, text(5)), (7, "Lone"), (6, "two words"), (5, None), (4, "--")]
    rows = [(i, rng.choice(["-", "\n", " lone, "]).join(
        rng.choice([text(9), items[0][1][4:70], (items[1][1] or "").upper(), "two", "words"]) for _ in range(4)))
        for i in range(100, 160)]
    rows += [r for r in odd_rows if r[0] not in (None, 2)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r[0]: r[1:] for r in contamination.contamination(documents(rows), benchmark).collect()}
    assert found == {i: _hits(t, items) for i, t in rows}
    assert contamination.contamination(documents(odd_rows), benchmark).count() == len(odd_rows)
    assert contamination.contamination(documents(odd_rows), benchmark.limit(0)).where("n_hit > 0").count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Top</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>{article}
<aside>More</aside><div id='comments'><p>First!</p></div><form><p>Mail</p></form><footer>&copy; X</footer></body></html>"""


def test_pages_lose_everything_but_the_article():
    article = '<article><h1>A &amp; B</h1><p><b>One\n two<br>three<br><p title="a>b">F<i>ou</i>r &lt;5<!-- x --></article>'
    blocks = web_pages.blocks_of(PAGE.format(article=article))
    assert [t for _, t in blocks] == ["A & B", "One two three", "Four <5"]
    plain = web_pages.blocks_of(PAGE.format(article="<div><h1>Title</h1><p>Body</div><script>var a='</p>'</script>"))
    assert [t for _, t in plain] == ["Title", "Body"]
    inline = web_pages.blocks_of('<p>One <a class="x">two</a>, <span class="ad">not <b>this</b></span>three<p>x<i id=ads>y')
    assert [t for _, t in inline] == ["One two, three", "x"]
    for broken in ("", "<", "<p", "a < b", "<a href=\"x", "</div></p>text", "<!-- open", "<script>never closed"):
        web_pages.blocks_of(broken)


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>T</title><body><h1>A</h1><p>B</body></html>",
    "<head><title>T</title><link rel=x><h1>A</h1><p>B",
    "<head><title>T</title>A<p>B",
    '<html class="has-sidebar menu"><body class="no-sidebar search"><h1>A</h1><p>B</body></html>',
    '<body><article class="has-comments share"><h1>A</h1><p>B</article></body>',
    '<main id="search"><h1>A</h1><p>B</main>',
    '<div class="with-sidebar"><div class="entry-header"><h1>A</h1></div><p>B</div>',
    '<div class="sidebar"><main><h1>A</h1><p>B</main></div>',
    '<form><article><h1>A</h1><p>B</article></form>',
    '<article><h1>A</h1><p>B</article><div id="comments" class="comments-area"><article class="comment"><p>C</article></div>',
    '<article><h1>A</h1><p>B<section class="comments"><article><p>C</article></section></article>',
    '<div><h1>A</h1><p>B</div><div class="comment-list"><article><p>C</article></div><div class="site-footer">D</div>',
])
def test_the_article_is_found_in_any_frame(page):
    assert [t for _, t in web_pages.blocks_of(page)] == ["A", "B"]


def test_what_a_site_says_on_every_page_is_removed(spark):
    rows = [(i, f"https://Site.example/{i}", f"<body><div>Call us</div><div><p>Story {i}</p></div></body>")
            for i in range(40)]
    rows += [(100, "https://small.example/", "<body><div>Call us</div></body>"), (101, None, None), (None, "x", "<p>y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in web_pages.extract_main_text(pages).collect()}
    assert all(found[i].text == f"Story {i}" for i in range(40))
    assert found[100].text == "Call us" and found[101].text == "" and found[None].text == "y"
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert web_pages.extract_main_text(pages.limit(0)).count() == 0


def test_copies_and_repeats_within_a_page_are_no_sign_of_a_menu(spark):
    story = "<h1>Title {0}</h1>" + "".join(f"<p>Part {i} of {{0}}</p>" for i in range(12))
    cells = "<table>" + "<tr><td>yes<td>no" * 10 + "</table>"
    rows = [("https://copies.example/", story.format("A"))] * 10
    rows += [("https://mostly.example/", story.format(max(i, 85))) for i in range(100)]
    rows += [("https://one.example/", story.format("B") + cells)]
    rows += [("https://menu.example/", f"<div>Call us</div><div>{'Only here' if i == 3 else 'Home'}</div><p>Story {i}")
             for i in range(40)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in web_pages.extract_main_text(pages).collect()}
    for i, (url, html) in enumerate(rows[:111]):
        assert found[i].split("\n") == [t for _, t in web_pages.blocks_of(html)], url
    assert [found[111 + i] for i in range(5)] == ["Story 0", "Story 1", "Story 2", "Only here\nStory 3", "Story 4"]


@pytest.mark.parametrize("side", [
    "main-menu", "top-nav", "left-sidebar", "ad-slot", "cookie-bar", "comment-form", "post-comments", "related-posts"])
def test_parts_named_for_the_side_are_left_out(side):
    page = f'<body><h1>A</h1><div class="{side}"><p>Not this</p></div><p>B</body>'
    assert [t for _, t in web_pages.blocks_of(page)] == ["A", "B"]


def test_a_teaser_is_not_taken_for_the_article():
    page = f'<article><p>Read on</article><div id="content"><h1>A</h1><p>{"Story. " * 20}</div>'
    assert [t for _, t in web_pages.blocks_of(page)] == ["A", ("Story. " * 20).strip()]


def test_deep_and_long_pages_stay_small():
    blocks = web_pages.blocks_of("<div>x" * 170_000 + "</p></section>" * 1000)
    assert len(blocks) == 170_000 and max(len(node) for node, _ in blocks) <= 16


def test_a_menu_without_a_telling_name_is_removed(spark):
    rows = [(i, "https://site.example/", f'<div class="x7"><ul><li>Home<li>Prices</ul></div><div class="y2"><p>Story {i}</div>', 1)
            for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host int")
    assert {r.text for r in web_pages.extract_main_text(pages).collect()} == {f"Story {i}" for i in range(30)}
