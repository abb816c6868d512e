"""Page texts, and the trained classifiers on held-out rows."""

import os

from sightline.llm import html_text, language, quality

# A made-up page with everything that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="top ad">Buy</div>
<article><h1>Big &amp; small</h1><p><b>First   {0}<br>line<p>Second&nbsp;<i>one</i> <!-- no --><form><p>Mail?</p></form>
<aside>See also</aside><ul><li>x<li>y</ul><div id="comments"><p>Nice!</p></div></article>
<div class="cookie-notice">We use cookies</div><footer>&copy; Site</footer>"""
PLAIN = "<body><div class=wrap><div class=brand>Our shop</div><div class=text><p>Text {0}</p><p>More {0}</p></div></div>"


def test_page_texts(spark):
    rows = [(k, f"http://a.example/{k}", PAGE.format(k)) for k in range(20)]
    rows += [(100 + k, f"https://b.example:80/{k}", PLAIN.format(k)) for k in range(20)]
    rows += [(200, None, PLAIN.format(1)), (201, "http://a.example/", None), (202, "http://a.example/", ""),
             (203, "http://a.example/", PLAIN.format(9)), (204, "x", "<p>" * 3000 + "deep"), (205, "y", "a < b &lt; c <")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in html_text.extract_text(table).collect()}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got.values())
    for k in range(20):
        assert got[k]["text"] == f"Big & small\nFirst {k} line\nSecond one\nx\ny"
        assert got[100 + k]["text"] == f"Text {k}\nMore {k}"
    assert [got[k]["text"] for k in (201, 202, 204, 205)] == ["", "", "deep", "a < b < c <"]
    assert got[203]["text"].endswith("Text 9\nMore 9")
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(k, f"http://copies.example/{k}", PLAIN.format(1)) for k in range(20)]
    rows += [(100 + k, f"http://main.example/{k}", f"<main><p>Same</p></main><div>Brand</div><p>{k}</p>") for k in range(9)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(table).collect()}
    assert {got[k] for k in range(20)} == {"Our shop\nText 1\nMore 1"}
    assert all(got[100 + k] == f"Same\n{k}" for k in range(9))


def test_every_template_of_a_host_is_learned(spark):
    blog = "<div class=wrap><div class=brand>Our blog</div><div class=post>Post {0}</div><div class=more>More {0}</div></div>"
    wider = PLAIN.replace("</div></div>", "</div><div class=extra>Extra {0}</div></div>")
    rows = [(k, f"http://two.example/{k}", (PLAIN if k < 20 else blog).format(k)) for k in range(40)]
    rows.append((40, "http://two.example/40", blog.format(40)))
    rows += [(100 + k, f"http://one.example/{k}", (PLAIN if k else wider).format(k)) for k in range(20)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(table).collect()}
    assert all(got[k] == (f"Text {k}\nMore {k}" if k < 20 else f"Post {k}\nMore {k}") for k in range(41))
    assert got[100] == "Text 0\nMore 0\nExtra 0" and got[101] == "Text 1\nMore 1"


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 34 !", "en")], "doc_id long, text string, lang string")
    model = language.train_language(docs)
    got = language.predict_language(docs.select("doc_id", "text", "lang").unionByName(odd), model).join(
        docs.select("doc_id", "lang"), "doc_id", "left").toPandas()
    held = got[got.held_out & got.lang.notna()]
    assert len(got) == docs.count() + 3 and (held.lang == held.lang_pred).mean() > 0.97
    assert set(got[got.doc_id < 0].lang_pred) == {"und"} and got.score.between(0, 1).all()
    assert language.train_language(docs.limit(0)) is None


def test_a_rare_language_is_learned(spark):
    # Made-up sentences: 30 of 20,000 rows are in the second language.
    words = {"en": "the water house and people with green tree over".split(), "el": "το νερό σπίτι και άνθρωποι με πράσινο δέντρο".split()}
    rows = [(k, " ".join(words[lang][(k * i + i) % 8] for i in range(1, 20)), lang)
            for k in range(20_000) for lang in ["en" if k % 650 else "el"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.predict_language(docs.where("lang = 'el'"), language.train_language(docs)).collect()
    assert len(got) > 30 and {r["lang_pred"] for r in got} == {"el"}


def test_a_long_text_is_read_in_parts():
    import pyarrow as pa

    model = language.LanguageModel(["a", "b", "c"])
    block = "".join(chr(97 + k * k % 23) for k in range(10 * language.WINDOW))
    times = 3 * language.PIECE_BYTES // len(block) + 1
    shares = model.shares(pa.array(["x", block * times, "", block]))
    assert abs(shares[1] - shares[3]).max() < 1e-6 and not shares[2].any()


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    model = quality.train_quality(docs, labels)
    got = quality.score_quality(docs.select("doc_id", "text").unionByName(odd), model).join(
        labels, "doc_id", "left").toPandas()
    held = got[got.held_out & got.quality.notna()]
    assert len(got) == docs.count() + 2 and (held.quality == held.predicted).mean() > 0.93
    assert got.score.between(0, 1).all() and (got.predicted == (got.score >= 0.3)).all()
    assert quality.keep_good_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_pages_that_leave_things_open_take_linear_time():
    import time

    begun = time.time()
    for piece in ("<a ", '<a ">"', "<p class='x", "</div", "</div>", "<div><b></p>", "<!", "< <!-- "):
        html_text.parse(piece * (1_000_000 // len(piece)))
    assert time.time() - begun < 30
    texts = lambda page: html_text.read_page(page)[0]
    assert texts("<article><p>a < b <i>c</i> <a href='x'>d</a> e</article>") == ["a < b c d e"]
    assert texts("<article><p title=\"it's\">one</p><p title='>'>two</p><p title='>three</p>") == ["one", "two", "three"]
    assert texts("<article><xmp><b>x</b></xmp><math><mi>y</mi></math></article> <!-- open <p>z") == ["<b>x</b>", "y"]
