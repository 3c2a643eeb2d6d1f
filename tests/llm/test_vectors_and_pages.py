"""Vector search, web archives and page text, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import io
import random
import zipfile

import numpy as np
import pytest

from tripscope.llm import page_text, topk_search, web_archives


def test_search_matches_brute_force(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(0, 0.2, (900, 16)).astype(np.float32)
    vectors[300:330] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] + [1.0] * 15), (902, [float("nan")] * 16), (903, [float("inf")] * 16), (None, [1.0] * 16), rows[5]]
    found = topk_search.search_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    expected = set()
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)


def test_search_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert topk_search.search_embeddings(spark.createDataFrame([], schema)).count() == 0
    few = topk_search.search_embeddings(spark.createDataFrame([(0, [1.0]), (1, [-2.0]), (2, [])], schema)).collect()
    assert [tuple(r) for r in few] == [(0, 1, 2, 0), (0, 2, 1, -2 * 1024 * 1024)]


def page(host: str, i: int, body: str, extra: str = "") -> tuple:
    """An invented page: menu, advert, article and footer."""
    return (
        i,
        f"http://{host}/{i}",
        f"<!DOCTYPE html><html><head><title>t{i}</title><script>var a='</p>';</script></head><body><nav><ul><li>Home<li>News</ul></nav>"
        f"<!-- x --><div class=\"ad box\">Buy {i}</div><div>Shared line</div>{body}{extra}<footer>&copy; {host} {i}</footer></body></html>",
    )


def test_main_text(spark):
    rows = [page("a.example", i, f"<article><h1>T &amp; {i}</h1><p><b>One\n two&nbsp;{i}<br><p>Three</p></article>") for i in range(10)]
    rows += [page("b.example", 20 + i, f"<p>Plain text {i} here</p><form>no</form>") for i in range(9)]
    comments = "<div class='comments'><p>me too</p><div>and me</div></div>"
    rows += [page("c.example", 40, f"<main><p>Kept</p>{comments}<p>Also kept</p></main>")]
    rows += [(50, None, None), (51, "not a url", ""), (52, "http://d.example", "just < text"), rows[0]]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    assert texts[3] == "T & 3\nOne two 3\nThree"  # "Three" stands on every page of the host, but in the article
    assert texts[22] == "Plain text 2 here"
    assert texts[40] == "Kept\nAlso kept"
    assert (texts[50], texts[51], texts[52]) == ("", "", "just < text")


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><div class='article-header'><h1>Title</h1><p>Lead</p></div><p class=social-history>Text</p></article>", "Title\nLead\nText"),
        ("<body><p id='notice-of-death'>Kept</p><div class='cookie-notice'>gone</div><div class='x site-footer'>gone</div>", "Kept"),
        ("<p title=it's>Hello, it's <b>me</b> here</p>", "Hello, it's me here"),
        ("<![if !IE]><p>One<![endif]></p></ bad><?x y?><p title=\"a>b\" odd\">Two</p><!-->Three<!-- a -- b -->", "One\nTwo\nThree"),
        ("<p a='1' b=\"open>Text</p>", "Text"),
        ("<article><p>The long story</p></article><article><p>Teaser</p></article>", "The long story"),
        ("<main><article><p>Short</p></article><p>Between</p><article>A longer one<article>its part</article></article></main>", "Between\nA longer one\nits part"),
        ("<article class='comment'>Me first</article><article>" + "Long " * 9 + "</article>", ("Long " * 9).strip()),
        ("1 < 2 &lt; 3 &amp;amp; <b", "1 < 2 < 3 &amp;"),
        ("<p>" + "x" * 300_000 + "<p " + "a=\"b\" " * 50_000, "x" * 300_000),
    ],
)
def test_no_article_text_is_lost_to_markup(html, text):
    assert page_text.main_text(html, frozenset(), frozenset()) == text


def test_copies_of_an_article_are_no_template(spark):
    rows = [page("a.example", i, "<p>One story</p><p>Its end</p>") for i in range(40)]
    rows += [page("a.example", 40 + i, f"<p>Other story {i}</p>") for i in range(9)]
    rows += [page("b.example", 50 + i, "<article><p>One story</p><p>Its end</p></article>") for i in range(10)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert {texts[i] for i in [*range(40), *range(50, 60)]} == {"One story\nIts end"}
    assert texts[41] == "Other story 1"


def test_template_text_is_known_by_its_place(spark):
    line = "<div>Shared line</div>"
    rows = [page("a.example", i, f"<section><div>Own text {i}</div>{line if i == 2 else ''}</section>") for i in range(12)]
    rows[0] = (*rows[0][:2], rows[0][2].replace(line, ""))
    rows[1] = (*rows[1][:2], rows[1][2].replace(line, line * 2))
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Own text {i}" + "\nShared line" * (i == 2) for i in range(12)}


def test_two_pages_make_a_template(spark):
    rows = [page(host, i, f"<p>Own text {i}</p>") for i, host in enumerate(["a.example", "a.example", "b.example"])]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {0: "Own text 0", 1: "Own text 1", 2: "Shared line\nOwn text 2"}


def test_archives_round_trip(spark):
    r = random.Random(2)
    large = ["".join(r.choices("abcdé <>\r\n", k=1500)) for _ in range(3)]
    htmls = [large[0], "small", large[1], large[0], None, "", "small", large[0], large[2]]
    rows = [(i, None if i == 2 else f"http://x.example/{i}\r\nWARC-Type: fake", h) for i, h in enumerate(htmls)]
    found = web_archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = set()
    for i, h in enumerate(htmls):
        data = (h or "").encode()
        last = max(j for j, other in enumerate(htmls) if other == h)
        revisit = len(data) >= 1000 and last != i
        expected.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    assert {tuple(x) for x in found} == expected and len(found) == len(rows)
    assert web_archives.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_of_odd_rows_in_several_packages(spark):
    schema = "page_id long, url string, html string, digest string, refers_to long, record_type string"
    copy = "copied page " * 100
    rows = [(i, None, html, "clash", 5, "clash") for i, html in ((1, copy), (2, copy), (2, copy), (None, copy), (None, "x"), (3, "x" * 2000))]
    folder = web_archives.new_run_folder(spark, "test-archives")
    packages = web_archives.write_packages(web_archives.refer_copies(spark.createDataFrame(rows, schema).repartition(1)), folder, package_bytes=300)
    assert packages.count() > 1
    found = [(r["page_id"], r["record_type"], r["refers_to"]) for r in web_archives.read_packages(packages, folder).collect()]
    response = lambda page: (page, "response", None)
    expected = [(1, "revisit", 2), response(2), response(2), response(None), response(None), response(3)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_vectors_and_pages_with_clashing_columns(spark):
    vectors = spark.createDataFrame([(i, [float(i)], i, "x", 1) for i in range(3)], "vec_id long, embedding array<double>, score int, vector string, shard int")
    assert [tuple(r) for r in topk_search.search_embeddings(vectors).collect()] == [(0, 1, 1, 0), (0, 2, 2, 0)]
    schema = "page_id long, url string, html string, host string, frame int, text string, tokens int"
    assert page_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0
    found = page_text.extract_main_text(spark.createDataFrame([(1, "http://a", "<p>One", "x", 1, "y", 2)], schema))
    assert [tuple(r) for r in found.collect()] == [(1, "http://a", "One", 3)]


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_of_plain_and_zip64_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("one.txt", b"first" * 9)
        z.writestr("packed", b"0" * 99, compress_type=zipfile.ZIP_DEFLATED)
        z.writestr("dir/zwei-ä.txt", b"second" * 9)
        z.comment = b"with a comment"
    members = web_archives.stored_members(file, len(file.getvalue()))
    assert set(members) == {"one.txt", "dir/zwei-ä.txt"}
    m = members["dir/zwei-ä.txt"]
    assert web_archives.read_at(file, m.begin, m.length) == b"second" * 9
