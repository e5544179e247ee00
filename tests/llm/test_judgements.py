"""Language, contamination, page text, embeddings, quality and the pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starledger.llm import contamination, embeddings, html_text, language, quality


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def test_held_out_documents_are_recognised(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "12 ² !", None),
            (5, "", None), (6, "chat", None), (7, "日本", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert [found[i][0] for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "fr"]
    assert found[7] == ("en", 0.5) and found[3][1] == 0
    assert language.identify(docs, language.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0
    assert {r.doc_id for r in language.keep_identified(docs, model, least=0.6).collect()} == {1, 2, 6}


def test_exact_and_near_passages(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    moved = " ".join([*(f"w{i}" for i in range(8)), "extra", *(f"w{i}" for i in range(8, 20))])
    docs = spark.createDataFrame([(1, "before " + passage.upper() + " after"), (2, "x " + moved), (3, None), (4, "short Item!"),
                                  (5, "w0 w1 w2 w3")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, passage), (8, "short item"), (9, None), (None, passage)], "item_id long, text string")
    index = contamination.build_index(docs)
    found = {r.doc_id: r for r in contamination.search(index, tests, slack=1).collect()}
    assert (found[1].items, [tuple(s) for s in found[1].spans]) == ([7], [(1, 20)])
    assert (found[2].items, found[2].near_items) == ([], [7])
    assert found[4].items == [8] and found[3].n_words == 0 and found[5].near_items == []


def test_search_in_blocks_gives_the_same(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionAll(docs.limit(20))  # keys may repeat
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    index = contamination.build_index(docs).cache()

    def found() -> list:
        return sorted((r.doc_id, r.n_words, sorted(r.items), [tuple(s) for s in r.spans]) for r in contamination.search(index, tests).collect())

    rows = found()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 3000)
    assert found() == rows and len(rows) == docs.count() and any(r[2] for r in rows)


ARTICLE = "A first paragraph, long enough to read. It has two sentences."
# An invented page with everything that does not belong to the article.
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><div id="sidebar"><p>Most read: this, that.</p></div>
<main><h1>The  title &amp; more</h1><p><b>{ARTICLE}<br>Next&nbsp;line</b><p>{ARTICLE}<script>var a = "</p>";</script>
<ul><li>One point<li>Another</ul><form><input><button>Send</button></form></main>
<section class="comments"><p>Great article, thanks a lot for it!</p></section><footer>&copy; 2020, all rights.</footer>"""


def test_only_the_article_is_left_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>bare &lt;text"), (5, "u", "<nav>x</nav>")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found[1] == f"The title & more {ARTICLE} Next line {ARTICLE} One point Another"
    assert [found[i] for i in range(2, 6)] == ["", "", "bare <text", ""]


def test_short_items_beside_long_paragraphs_stay():
    long = "A clause of this invented text, and one more. " * 9
    items, cells = [f"Item number {i}" for i in range(6)], [f"{i} kg" for i in range(6)]
    page = (f"<body><div><ul><li>Home<li>News</ul></div><article><p>{long}<p>{long}<ul><li>{'<li>'.join(items)}</ul>"
            f"<div><table><tr><td>{'<td>'.join(cells)}</table></div><p>{long}</article>")
    found = html_text.content(html_text.pieces(page))
    assert found == [long.strip()] * 2 + items + cells + [long.strip()]


@pytest.mark.parametrize("name", ["layout no-sidebar", "has-header", "sidebar-left-layout", "search"])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_wrappers_named_after_boxes_keep_the_article(name, tag):
    page = (f'<body><div class="{name}"><{tag}><p>{ARTICLE}</p></{tag}><div class="related-posts"><p>More, here.</p></div>'
            '</div><div class="comments"><p>Nice, thanks.</p></div>')
    assert html_text.content(html_text.pieces(page)) == [ARTICLE]


@pytest.mark.parametrize("page,text", [
    ('<p>He said <b class="share">this</b> word.', "He said this word."),
    ('<p>See <a title="foo>the text</a> and <a href="x">more</a>.', "See the text and more."),
    ("<p title='a > b'>Quoted.", "Quoted."),
    ('<div class="ad">Buy this, now.</div>', ""),
])
def test_names_and_quotes_inside_a_sentence(page, text):
    assert " ".join(html_text.content(html_text.pieces(page))) == text


def test_names_lower_a_score_and_ratios_decide():
    """An invented article with a section whose name begins like a box, long
    reader comments, and a short notice that no name gives away."""
    long, work, comment = "A line of this article, one of many. " * 12, "Earlier work, by other people. " * 12, "I liked this, really. " * 12
    page = (f'<div class="x1">New prices</div><article><h1>Title</h1><p>{long}<p>{long}<section id="related-work"><p>{work}</section>'
            f'<section class="comments-list"><p>{comment}</section></article><div>Call us</div>')
    assert html_text.content(html_text.pieces(page)) == ["Title", long.strip(), long.strip(), work.strip()]


def test_most_boxes_go_without_their_names(folder, monkeypatch):
    pages = pq.read_table(f"{folder}/pages.parquet")["html"].to_pylist()
    named = [html_text.content(html_text.pieces(page or "")) for page in pages]
    monkeypatch.setattr(html_text, "BOXES", frozenset())
    unnamed = [html_text.content(html_text.pieces(page or "")) for page in pages]
    assert sum(a == b for a, b in zip(named, unnamed)) > 0.75 * len(pages)


def test_links_match_all_cosines(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 24))
    rows = centres[draw.integers(0, 12, 400)] + draw.normal(size=(400, 24)) * draw.choice([0.05, 0.3, 0.5], (400, 1))
    rows[50:80] = rows[50]
    rows[100] = 0
    table = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    table += [(400, None), (401, [1.0, None] * 12), (402, [float("nan")] * 24), (403, [1.0, 2.0]), (404, [2.0, 4.0])]
    docs = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(docs).collect()}
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    unit = np.divide(rows, length, where=length > 0, out=np.zeros_like(rows))
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    lowest = np.arange(400)
    while (new := np.minimum(lowest, np.where(near, lowest, 400).min(1))).tolist() != lowest.tolist():
        lowest = new
    assert [found[i] for i in range(400)] == list(zip(near.sum(1).tolist(), lowest.tolist()))
    assert [found[i] for i in range(400, 405)] == [(0, 400), (0, 401), (0, 402), (1, 403), (1, 403)]


def test_quality_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    share = {r.quality: r.kept for r in found.where("toxic = 0").groupBy("quality").agg(
        F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert share[1] > 0.95 and share[0] < 0.1


def test_quality_by_weak_labels_alone(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = quality.score_quality(docs).join(labels.where("toxic = 0"), "doc_id")
    share = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("double")).alias("kept")).collect()}
    assert share[1] > 0.95 and share[0] < 0.3


def test_quality_without_judgements_or_rows(spark):
    good = "This is a plain sentence about the weather. It goes on for a while, and then it ends."
    rows = [(i, f"{good} Number {i}.") for i in range(40)] + [(i, "BUY!!! NOW!!! $$$ ###" * 3) for i in range(40, 60)] + [(60, None), (61, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality.score_quality(docs).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[i] for i in range(40, 62))
    assert quality.score_quality(docs.limit(0)).count() == 0


def judged_texts() -> list[tuple[int, str, bool | None]]:
    """Invented prose; texts judged bad use forms of one invented word, and
    forty copies of one of them, but for their full stops, share other rare words."""
    draw = random.Random(3)
    words = [a + b + c for a in ("lor", "mip", "dan", "ket", "sul") for b in ("an", "em", "ol", "us") for c in ("ta", "re", "vi", "so", "ne")]

    def prose(*more: str) -> str:
        chosen = [*(draw.choice(words) for _ in range(40)), *more]
        draw.shuffle(chosen)
        return " ".join(chosen[:20]) + ". " + " ".join(chosen[20:]) + "."

    rows = [(i, prose(), True) for i in range(120)]
    rows += [(i, prose(f"grumph{draw.choice(words)}", f"Grumph{draw.choice(words)}"), False) for i in range(200, 230)]
    copied = prose("grumphol", "grumphs") + " Quixotal zebrine."
    return rows + [(i, copied + "." * (i - 300), False) for i in range(300, 340)]


def test_telling_word_starts_equal_a_count_by_hand(spark):
    rows = judged_texts()
    docs = spark.createDataFrame([r[:2] for r in rows], "key long, text string")
    known = spark.createDataFrame([(r[0], r[2]) for r in rows], "key long, good boolean")
    found = set(quality.telling_starts(docs, known, quality.Fit()).tolist())
    texts = [r for r in rows if r[0] <= 300]  # near copies count once
    totals = {side: sum(r[2] == side for r in texts) for side in (True, False)}
    seen = {True: {}, False: {}}
    for _, text, good in texts:
        words = text.lower().replace(".", "").split()
        for start in {word[:n] for word in words for n in quality.START_BYTES}:
            seen[good][start] = seen[good].get(start, 0) + 1
    told = {start for start, n in seen[False].items() if n >= 4 and n * (totals[True] + 1) >= 30 * totals[False] * (seen[True].get(start, 0) + 1)}
    assert {"grum", "grump", "grumph"} <= told and "quix" not in told
    hashes = quality.Read.of(pa.array(sorted(told))).whole()
    assert found == set(hashes.tolist())


def test_judgements_reach_texts_of_flawless_form(spark):
    """Repeated rows, null and contradictory judgements, and columns whose
    names the scorer uses itself."""
    rows = judged_texts()
    odd = [(900, None), (901, "12 34"), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in [*(r[:2] for r in rows), *odd]], "good long, text string, key string, score double")
    known = [(r[0], r[2]) for r in rows if r[0] % 5] + [(None, True), (900, None), (1, False)]
    judged = spark.createDataFrame(known, "key long, good boolean")
    docs = docs.withColumnRenamed("good", "id")
    found = quality.score_quality(docs, judged.withColumnRenamed("key", "id"), key="id").collect()
    assert len(found) == len(rows) + len(odd)
    kept = {r.id: r.kept for r in found}
    assert all(kept[i] for i in range(120)) and not any(kept[i] for i in (*range(200, 230), *range(300, 340), 900))


def test_pipeline_runs_through(spark, data_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert 0 < out.count() < 200 and out.where("n_tokens is null").count() == 0


def test_pipeline_keeps_one_of_equal_rows_and_every_other_text(spark, tmp_path):
    """Invented documents: equal rows, one id with two texts, a near copy, a
    shared passage, a benchmark passage, a text without letters and nulls."""
    import corpus_pipeline

    draw = random.Random(9)
    words = [f"{a}{b}{c}" for a in ("lor", "mip", "dan", "ket") for b in ("an", "em", "ol", "us") for c in ("ta", "re", "vi", "so", "ne")]

    def prose(count: int) -> str:
        return " ".join(draw.choice(words) for _ in range(count))

    plain, copied, passage, question = prose(80), prose(90), prose(60), prose(30)
    texts = [(1, plain), (1, plain), (2, prose(70)), (2, prose(75)), (3, copied), (4, copied + " end"), (5, f"{prose(50)} | {passage} | {prose(50)}"),
             (6, f"{prose(50)} ~ {passage} ~ {prose(50)}"), (7, f"{prose(20)} {question} {prose(20)}"), (8, "12 34"), (9, None), (9, None)]
    texts += [(i, prose(40)) for i in range(10, 40)]
    rows = [(i, t, "xx", "web", len(t or ""), "a", 1) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept_text string, n_bytes int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", question), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = [(r.doc_id, r.decoded) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    whole = {(i, t) for i, t in texts if i in (1, 2, 3) or i >= 10}
    assert whole <= set(found) and len(found) == len(whole) + 2
    for i, mark in ((5, "|"), (6, "~")):  # only the shared passage and the spaces beside it went
        left = dict(found)[i]
        assert passage not in left and left == dict(texts)[i].replace(f" {passage} ", "")
