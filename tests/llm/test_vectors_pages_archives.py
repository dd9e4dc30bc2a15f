"""Operators on vectors, web pages and archives, and the whole pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import made_up_texts, same_component, table
from tripwash.llm import fixity, html, vectors


@pytest.mark.parametrize("part", [3, 1000])
def test_vector_links_equal_all_pairs(spark, part, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET_PART", part)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    rows = [centres[k % 12] + rng.standard_normal(16) * 0.2 for k in range(80)]
    rows = [[float(x) for x in np.float32(v)] for v in rows] + [[0.0] * 16, None, [float("nan")] + [1.0] * 15, []]
    rows += [rows[0], [2 * x for x in rows[1]], [None] + [1.0] * 15]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    usable = [bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in rows]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for v, ok in zip(rows, usable)]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if usable[a] and usable[b] and unit[a] @ unit[b] >= 0.9]
    got = {r.vec_id: r for r in vectors.similar_vectors(df).collect()}
    found, true = sum(r.n_links for r in got.values()), 2 * len(links)
    assert 0.97 * true <= found <= true and true > 100
    if found == true:
        assert [got[k].component_id for k in range(len(rows))] == same_component(links, len(rows))
    assert all(got[k].n_links == 0 and got[k].kept for k in range(len(rows)) if not usable[k])


# an invented page with the furniture that the extraction must leave out
PAGE = """<html><head><title>t</title><script>x="<p>no</p>"</script></head><body><header>site</header>
<nav><ul><li>menu</ul></nav><div class="cookie-notice">we use cookies</div>
<article><h1>A &amp; B</h1><p>first   <b>bold</b>
line<br>more<p>second &eacute;<div class="ad">buy</div><form>name</form>
<section id="comments"><p>nice</p></section></article><footer>end</footer></body></html>"""


def test_article_without_furniture():
    assert html.page_lines(PAGE) == (["A & B", "first bold line more", "second é"], True)


@pytest.mark.parametrize("markup, lines", [
    ('<a href="/hidden-gems">text</a><h2 title="The hidden valley">head</h2>', ["text", "head"]),
    ('<p class="ad">buy<p>next</p><p>more</p>', ["next", "more"]),
    ("<ul><li class=ad>buy<li>own</ul>after", ["own", "after"]),
    ('<div><span class="ad">buy</div>rest', ["rest"]),
    ("<table><tr><td class=ad>buy<td>own<tr class=ad><td>buy<tr><td>last</table>end", ["own", "last", "end"]),
    ('<div class="layout with-sidebar">words</div><div class="cookie-notice">we use cookies</div>', ["words"])])
def test_only_furniture_is_left_out(markup, lines):
    assert html.page_lines(f"<body>{markup}</body>") == (lines, False)
    page = f"<body><article>{markup}</article>outside</body>"
    assert html.page_lines(page) == (lines, True) and html.page_blocks(page)[0] == [*lines, "outside"]


@pytest.mark.parametrize("name, furniture", [
    ("comment-list", True), ("site-footer", True), ("cookie_notice", True), ("ad", True), ("main-navigation", True),
    ("with-sidebar", False), ("post-content", False), ("shadow", False), ("list", False), ("related-work", False)])
def test_class_names_of_furniture(name, furniture):
    page = f'<body><article>story<div class="{name}">words</div></article></body>'
    assert html.page_lines(page)[0] == (["story"] if furniture else ["story", "words"])


def test_empty_tables_give_no_rows(spark):
    assert html.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_other_dimensions_are_compared_among_themselves(spark):
    rng = np.random.default_rng(1)
    rows = [[float(x) for x in rng.standard_normal(3 + k % 3)] for k in range(60)]
    rows += [[2 * x for x in v] for v in rows]
    got = vectors.similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    unit = [np.array(v) / np.linalg.norm(v) for v in rows]
    true = [sum(len(a) == len(b) and a @ b >= 0.9 for b in unit) - 1 for a in unit]
    found = [r.n_links for r in got.orderBy("vec_id").collect()]
    assert all(f <= t for f, t in zip(found, true)) and sum(found) >= 0.97 * sum(true) and min(found) >= 1


def test_buckets_grow_slower_than_the_table_and_keep_similar_pairs():
    rng = np.random.default_rng(9)
    a, noise = rng.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(1, keepdims=True) * a
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    b = 0.9 * a + np.sqrt(1 - 0.81) * noise  # every pair has a cosine of exactly 0.9
    compared = []
    for size in (2_000, 100_000, 10_000_000):
        shape = vectors.hashing_shape(size)
        one, other = (vectors.bucket_ids(x[:800], shape) for x in (a, b))
        assert (one == other).any(1).mean() > 0.98
        compared.append(sum((one[:, None, k] == one[None, :, k]).mean() - 1 / 800 for k in range(one.shape[1])))
    assert compared[0] > 2 * compared[1] > 4 * compared[2]


def test_pages_are_compared_with_different_pages_of_their_kind(spark):
    plain = "<body><div>Site name</div><div>{}</div></body>"
    article = "<body><div>Site name</div><div>note {}</div><article>Site name<p>story {}</article></body>"
    rows = [("a/1?x=1", plain.format("one")), ("a/1?x=2", plain.format("one")), ("a/1?x=3", plain.format("one")),
            ("a/2", article.format(2, 2)), ("a/3", plain.format("three")), ("a/4", article.format(4, 4)),
            ("a/5?x=1", plain.format("five")), ("a/5?x=2", plain.format("five"))]
    df = spark.createDataFrame([(k, f"http://h.example/{u}", p) for k, (u, p) in enumerate(rows)]
                               + [(8, "http://alone.example/", article.format(8, 8))], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.main_text(df).collect()}
    assert [got[k] for k in range(9)] == ["one", "one", "one", "Site name\nstory 2", "three", "Site name\nstory 4",
                                          "five", "five", "Site name\nstory 8"]


def test_template_lines_are_found_by_comparing_neighbours(spark):
    page = "<body><div>Site name</div><div>{}</div><div>Read also</div></body>"
    rows = [(k, f"http://h.example/a/{k}", page.format(f"own words {k}")) for k in range(200)]
    rows += [(900, None, None), (901, "http://alone.example/", page.format("only")), (902, "http://h.example/a/7", PAGE)]
    got = {r.page_id: r for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows) and all(got[k].text == f"own words {k}" for k in range(200))
    assert got[900].text == "" and got[901].text == "Site name\nonly\nRead also"
    assert got[902].n_chars == len("A & B\nfirst bold line more\nsecond é")


def test_repeated_parts_of_an_article_are_template_text(spark):
    # invented pages of one site, each with the same box and teaser
    page = ('<body><article class="story"><div class="top"><h1>Weekly menu</h1></div><p>As ever, soup first.</p><p>Then {0}.</p>'
            '<div class="keep-up"><b>Never miss a dish</b><div>Leave your address</div></div>'
            '<div class="more"><p>As ever, bread.</p><p>And {0} again.</p></div></article>'
            '<article><h2>Our cooks</h2></article></body>')
    rows = [(k, f"http://h.example/menu/{k}", page.format(f"dish {k}")) for k in range(150)]
    rows.append((900, "http://alone.example/menu", page.format("rice")))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.main_text(df).collect()}
    own = "Weekly menu\nAs ever, soup first.\nThen {0}.\n{1}As ever, bread.\nAnd {0} again."
    assert all(got[k] == own.format(f"dish {k}", "") for k in range(150))
    assert got[900] == own.format("rice", "Never miss a dish\nLeave your address\n") + "\nOur cooks"


def test_an_article_repeated_in_a_longer_one_is_kept(spark):
    page = "<article><p>one</p><p>two</p>{}</article>"
    rows = [(1, "http://h.example/1", page.format("")), (2, "http://h.example/2", page.format("<p>three</p>"))]
    got = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["one\ntwo", "one\ntwo\nthree"]


def test_common_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(0, 12)), rng.integers(0, 5, rng.integers(0, 12))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        shared, rest = a[html.common_lines(a, b)].tolist(), iter(b.tolist())
        assert len(shared) == best[-1, -1] and all(x in rest for x in shared)


def test_audit_locates_damage(spark):
    # made-up archive records, some of them deliberately damaged, lost or added in the second copy
    rows = [(f"file{k % 3}", 5000 * k, f"record {k}".encode()) for k in range(400)]
    other = [r for r in rows if r[1] != 35_000]
    other[10] = (*other[10][:2], b"damaged")
    other.append(("file9", 0, b"extra"))
    make = lambda x: spark.createDataFrame(x, "archive string, offset long, record binary")
    found = {(r.archive, r.offset): (r.first_hash is None, r.second_hash is None)
             for r in fixity.audit_replicas(make(rows), make(other)).collect()}
    assert found == {("file1", 35_000): (False, True), other[10][:2]: (False, False), ("file9", 0): (True, False)}
    assert fixity.audit_replicas(make(rows), make(rows[::-1])).count() == 0
    again = fixity.audit_replicas(make(rows + [rows[3], ("a", 5, b"x"), ("a", 5, b"y")]), make([*rows, ("a", 5, b"z")])).collect()
    shape = sorted((r.archive, r.offset, r.first_hash is None, r.second_hash is None) for r in again)
    assert shape == [("a", 5, False, False), ("a", 5, False, True), (*rows[3][:2], False, True)]
    assert fixity.audit_replicas(make([]), make([])).count() == 0


def test_pipeline_stages(spark):
    docs = table(spark, made_up_texts(n=40)).withColumn("lang", F.lit("xx"))
    docs = docs.withColumns({name: F.lit("own") for name in ("score", "lang_pred", "size", "print", "component_id", "first")})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, "")
        assert docs.columns == columns and 0 < docs.count()
        if name == "near_copies":
            assert docs.count() <= before - 20
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == docs.select("doc_id").distinct().count()


def test_unlabelled_documents_with_letters_stay(spark):
    docs = table(spark, ["some words", "été", None, "", "12 ... !"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]
