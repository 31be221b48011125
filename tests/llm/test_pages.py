"""Page operators on small made-up pages."""

import base64
import hashlib
import random

from pyspark.sql import functions as F

from quarry.llm import archives, main_text, url_rules
from quarry.operators.components import connected_components

RUNNING = "The cat sat on the mat and it was a long day for all of them, so that they were not able to go home."


def test_main_text_leaves_out_what_stands_around_it():
    page = (
        f"<head><title>T</title></head><nav><a href=/>Home</a></nav><div class='ad'>{RUNNING}</div><article><h1>Title &amp; more</h1>"
        f"<p><b>{RUNNING}<br><p>Short.</p><script>var a='</p>';</script></article><div id=comments><p>{RUNNING}</p></div><footer>&copy; all"
    )
    assert main_text.main_text(page) == f"Title & more\n\n{RUNNING}\n\nShort."
    assert main_text.main_text("") == main_text.main_text("<nav>x") == ""
    assert main_text.inherited([None, True, None, None, False, None], otherwise=False) == [True, True, True, False, False, False]


def test_elements_that_are_never_closed_do_not_hide_the_article():
    article = f"<article><p>{RUNNING}</p>"
    assert main_text.main_text(f"<head><title>x</title><script>'<p>'</script><body>{article}") == RUNNING
    for name in ("select", "button", "svg", "canvas"):
        assert main_text.main_text(f"{article}<{name}>Hidden<p>{RUNNING}</p></article>") == f"{RUNNING}\n\n{RUNNING}"
    assert main_text.main_text(f"{article}<button>A<p>{RUNNING}</p><button>B</button></article>") == f"{RUNNING}\n\n{RUNNING}"


def test_text_in_a_language_without_known_stop_words_is_kept():
    text = "Кошка сидела на окне и смотрела, как во дворе играют дети, а потом долго спала у тёплой печки до самого вечера."
    menu = "<ul><li><a href=/>Главная</a></li></ul>"
    assert main_text.main_text(f"<body>{menu}<div><p>{text}</p><p>{text}</p></div>{menu}") == f"{text}\n\n{text}"


def test_a_part_with_most_of_the_text_is_the_article():
    body = f"<nav><a href=/>Home</a></nav><h1>Title</h1><p>{RUNNING}</p><p>{RUNNING}</p><div class=sidebar><p>{RUNNING}</p></div><footer>All rights</footer>"
    want = f"Title\n\n{RUNNING}\n\n{RUNNING}"
    assert main_text.main_text(f"<body><form id=aspnet action=/><input name=q><select><option>x</select>{body}</form>") == want
    assert main_text.main_text(f"<form><nav>x</nav><article><h1>Title</h1><p>{RUNNING}</p><p>{RUNNING}</p></article></form>") == want
    for name in ("content no-sidebar", "with-header"):
        assert main_text.main_text(f"<div class='{name}'>{body}</div>") == want
    assert main_text.main_text(f"<div class=ads>{body}</div><p>Short.</p>") == "Short."


def test_comments_stay_outside_also_as_articles():
    comments = f"<section id=comments><article><p>{RUNNING}</p></article><article><p>{RUNNING}</p></article></section>"
    assert main_text.main_text(f"<article><h1>Title</h1><p>{RUNNING}</p></article>{comments}") == f"Title\n\n{RUNNING}"
    assert main_text.main_text(f"<h1>Title</h1><p>{RUNNING}</p>{comments}") == f"Title\n\n{RUNNING}"


def test_pages_of_short_blocks_keep_them():
    menu = "<ul><li><a href=/>首页</a></li><li><a href=/n>新闻</a></li></ul>"
    assert main_text.main_text(f"<body>{menu}<p>今天天气很好。</p><p>我们去公园散步。</p>{menu}") == "今天天气很好。\n\n我们去公园散步。"
    assert main_text.main_text(f"<nav>x</nav><h1>News</h1><p>It rained.</p><footer>y</footer>") == "News\n\nIt rained."


def test_null_pages_have_no_text(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "u", f"<p>{RUNNING}")], "page_id long, url string, html string")
    found = main_text.extract(pages.withColumn("text", F.lit(1))).collect()
    assert sorted(r.n_chars for r in found) == [0, 0, len(RUNNING)]


def test_archives_give_back_every_payload(spark):
    same = "é\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a.b/x", same), (3, "http://a.b/x", None), (2, None, ""), (5, "http://q\r\nX: 1/", same), (5, "http://q/", same), (9, "http://a.b/", "z\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    found = archives.archive(pages).collect()
    want = {i: (h or "").encode() for i, _, h in rows}
    assert len(found) == len(rows)
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(want[r.page_id]), base64.b32encode(hashlib.sha1(want[r.page_id]).digest()).decode())
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {
        (1, "response", None), (2, "response", None), (3, "revisit", 2), (5, "revisit", 1), (9, "response", None)
    }
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)


def test_loser_tree_merges_any_number_of_runs():
    r = random.Random(1)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((r.randrange(50),) for _ in range(r.randrange(9))) for _ in range(k)]
        assert [*archives.loser_tree(runs)] == sorted(x for run in runs for x in run)


def test_aliases_follow_a_blocked_page_unless_one_is_allowed(spark):
    pages = spark.createDataFrame([
        (1, "http://A.net/x#t", '<link rel="canonical" href="http://b.com/de/1">'),
        (2, "http://c.net/", "<META http-equiv=refresh content='0; url=http://b.com/de/2'>"),
        (3, "http://b.com/de/2", "<link href=/fr/ rel=canonical>"), (4, None, None), (5, "x", ""), (6, "https://m.example.org/es/?q", ""),
        (7, "x#y://example.org/es/1", ""),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([*url_rules.RULES], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {
        1: ("a.net", "/x", None, "block"), 2: ("c.net", "/", None, "allow"), 3: ("b.com", "/de/2", "com/de/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("m.example.org", "/es/", "example.org/es/", "block"),
        7: ("example.org", "/es/1", "example.org/es/", "block"),
    }


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
