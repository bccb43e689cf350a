"""Operators on web pages and vectors, against brute force and round trips."""

import io
import math
import random
import time

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from strata.llm.main_text import main_text, text_segments, text_within
from strata.llm.nearest_vectors import nearest_vectors
from strata.llm.top_products import top_products
from strata.llm.url_filter import judge_urls, split_name
from strata.llm.warc import archive_pages, parse_record, read_archives, read_records, record_bytes
from strata.session import new_work_dir

PAGES = "page_id long, url string, html string, host string, path string, text string"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "h", "p", "t") for row in rows], PAGES)


def test_main_text_leaves_out_surroundings(spark):
    # Made-up pages of one template; the last has lost its article.
    page = ('<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use</div>'
            '<div class="post post-{0}"><h1>Head {0}</h1><p>One &amp; <b>tw</b>o<br>three<p>Next\n\n line</div>'
            '<div class="comments"><p>Nice!</p></div><footer>&copy;</footer><script>var a="<p>x</p>";</script></body></html>')
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(4)] + [(8, None, None), (9, "http://a.org/", "only words")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text(pages(spark, rows)).collect()}
    text = "Head 2 One & two three Next line"
    assert got[2] == (text, len(text)) and got[8] == ("", 0) and got[9] == ("only words", 10) and len(got) == 6


def test_wrappers_named_like_surroundings_keep_their_article():
    # Made-up pages; only what the wrapper is called differs from a plain one.
    read = lambda html: " ".join("".join(text for _, text, _ in text_segments(html)).split())
    article, sidebar = "<article><h1>Head</h1><p>A long enough text</p></article>", '<div class="sidebar"><p>Also new</p></div>'
    for wrapper in ('div class="layout with-sidebar"', 'div class="no-sidebar"', 'div class="elementor-widget"', 'form id="page"', 'div class="comments-open"'):
        for inner in (article, article.replace("article", "div")):
            assert read(f"<body><{wrapper}>{inner}{sidebar}</{wrapper.split()[0]}></body>") == "Head A long enough text"
    assert read(f"<body><div class='ad'>{'Buy this now. ' * 9}</div>{article}</body>") == "Head A long enough text"
    pieces = "".join(f'<div class="widget w{i}"><p>Part {i}</p></div>' for i in range(4))
    assert read(f"<body>{pieces}</body>") == read(f"<article>{pieces}</article>") == "Part 0 Part 1 Part 2 Part 3"
    assert read("<main><div class='with-sidebar'><p>Whole text</p></div></main><div class='ad'>Buy this now, today</div>") == "Whole text"
    comments = '<div class="comments"><article class="comment"><p>' + "I think so too. " * 20 + "</p></article></div>"
    assert read(f"<body>{article}{comments}</body>") == read(f"<body><div>{article}</div>{comments}</body>") == "Head A long enough text"


def test_main_text_keeps_every_part_of_an_article(spark):
    # Made-up pages: a lead outside the main container, an article in two parts, and a heading that is a link.
    long, half = "long text {0} " * 20, "other half {0} " * 15
    forms = {"a.org": "<article><h1>Head {0}</h1><p>lead {0}</p><div class='content'>" + long + "</div></article>",
             "b.org": "<div><div class='content'>" + long + "</div><div>" + half + "</div></div>",
             "c.org": "<div><h1><a href='/'>Head {0}</a></h1><div class='post'>" + long + "</div></div>"}
    around = "<body><div class='top'>Call us any time</div><div class='links'><a href='/'>All</a> <a href='/b'>posts</a></div>{0}</body>"
    rows = [(10 * n + i, f"http://{host}/{i}", around.format(form.format(i))) for n, (host, form) in enumerate(forms.items()) for i in range(4)]
    got = {r["page_id"]: r["text"] for r in main_text(pages(spark, rows)).collect()}
    words = lambda text, i: " ".join(text.format(i).split())
    for i in range(4):
        assert got[i] == words("Head {0} lead {0} " + long, i)
        assert got[10 + i] == words(long + half, i)
        assert got[20 + i] == words("Head {0} " + long, i)


def test_main_text_of_pages_unlike_their_host(spark):
    # Made-up pages: most hold their article in one container, some in another, beside an empty one or a blurb.
    usual, other = "<div class='content'>{0}</div>", "<div class='content'>{0}</div><div class='film'>{1}</div>"
    article = lambda i: " ".join(f"word{i} of the text" for _ in range(20))
    rows = [(i, "http://a.org/x", usual.format(article(i))) for i in range(8)]
    rows += [(8, "http://a.org/y", other.format("", article(8))), (9, "http://a.org/z", other.format("A blurb", article(9)))]
    got = {r["page_id"]: r["text"] for r in main_text(pages(spark, rows)).collect()}
    assert all(got[i] == article(i) for i in range(9)) and article(9) in got[9]


def test_urls_by_rules_and_words(spark):
    assert split_name("freecasinobonus", {"free": 5, "casino": 2, "bonus": 3, "on": 50}, 100) == ["free", "casino", "bonus"]
    text = "<p>free news casino garden</p>" * 5
    rows = [(i, f"https://www.gardennews.net/en/{i}", text) for i in range(20)] + [(i, f"http://freecasino.net/{i}", text) for i in range(20, 26)]
    rows += [(30, "HTTP://WWW.Example.ORG/en/17?x#y", None), (31, "http://a.com/de/1", ""), (32, None, None), (33, "no scheme", None), (34, "http://x.org", None)]
    got = {r["page_id"]: r for r in judge_urls(pages(spark, rows)).collect()}
    assert [got[i]["verdict"] for i in (0, 22, 30, 31)] == ["allow", "block", "block", "block"]
    assert tuple(got[30])[1:4] == ("www.example.org", "/en/17", "example.org/en/1") and got[31]["rule"] == "com/de/"
    assert tuple(got[32])[1:4] == tuple(got[33])[1:4] == ("", "", None) and got[34]["rule"] is None and len(got) == len(rows)


def test_archives_round_trip(spark):
    big, small = "é<p>" * 400, "tiny"
    rows = [(1, "http://a/ b\r\nX: y", big), (2, "u", big), (3, None, big), (4, "u", small), (5, "u", small), (6, "u", None), (None, "u", big)]
    rows += [(100 + i, "u", f"<html>{i} " + "some common text of every page " * (i % 7 + 3)) for i in range(300)]
    got = read_archives(archive_pages(pages(spark, rows), new_work_dir(spark, "warc-test"))).collect()
    by_id = {r["record_id"]: r for r in got}
    assert len(got) == len(rows) and by_id["urn:page:3"]["payload"].decode() == big
    for name in ("urn:page:1", "urn:page:2", "urn:page:"):
        assert (by_id[name]["record_type"], by_id[name]["refers_to"], by_id[name]["payload_bytes"]) == ("revisit", "urn:page:3", 2000)
    assert all(by_id[f"urn:page:{i}"]["record_type"] == "response" for i in (4, 5, 6))


def test_damaged_archives_raise():
    record = record_bytes({"html": "text", "url": "u", "record_id": "urn:page:1", "refers_to": None}, "2020-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"text"
    for damaged in (record[:-1], record.replace(b"text\r", b"tExt\r"), record.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            parse_record(damaged)
    packed = zstandard.ZstdCompressor().compress(record)
    assert list(read_records(io.BytesIO(packed * 3))) == [record] * 3
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(packed + packed[:-5])))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(600)]
    rows[7:12] = [(i, rows[300][1]) for i in range(7, 12)]
    odd = [(700, None), (701, [1.0, None] + [0.0] * 6), (702, [float("nan")] * 8), (703, []), (None, rows[1][1]), (704, [1.0, 2.0]), rows[0]]
    return rows, odd


def test_top_products_and_nearest_match_brute_force(spark, vectors):
    rows, odd = vectors
    table = spark.createDataFrame([(*r, 1, 1) for r in rows + odd], "vec_id long, embedding array<double>, part int, rank int")
    x = np.array([v for _, v in rows])
    whole = np.floor(1024 * x)
    queries = range(0, 600, 100)
    wanted = {(q, k + 1, int(i), int(whole[q] @ whole[i])) for q in queries
              for k, i in enumerate(sorted((i for i in range(600) if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:10])}
    is_query = F.col("vec_id") % 100 == 0
    products = {tuple(r) for r in top_products(table, is_query).collect()}
    assert {r for r in products if r[0] != 700} == wanted

    found = nearest_vectors(table, is_query).collect()
    distance = lambda q, i: float(np.sqrt(((x[q] - x[i]) ** 2).sum()))
    near = {(q, int(i)) for q in queries for i in sorted((i for i in range(600) if i != q), key=lambda i: (distance(q, i), i))[:10]}
    assert len(near & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(near)
    assert all(r["score"] == pytest.approx(distance(r["query_id"], r["vec_id"]), abs=1e-12) for r in found)
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 300][:5] == [7, 8, 9, 10, 11]


def test_isolated_vectors_find_k_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(4200, 2))
    x[0] = 1e6
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [int(i) for i in np.argsort(((x - x[0]) ** 2).sum(axis=1))[1:11]]


def test_empty_tables(spark):
    no_pages, none = spark.createDataFrame([], PAGES), spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert main_text(no_pages).count() == judge_urls(no_pages).count() == 0
    assert read_archives(archive_pages(no_pages, new_work_dir(spark, "warc-empty"))).count() == 0
    assert top_products(none, F.lit(True)).count() == nearest_vectors(none, F.lit(True)).count() == 0


def test_split_is_the_best_of_all():
    """Made-up words of a few letters, so that many splits compete."""
    rng = random.Random(2)
    counts = {"".join(rng.choice("ab") for _ in range(rng.randrange(1, 6))): rng.randrange(1, 50) for _ in range(12)} | {"c" * 30: 9}
    total = 500

    def score(parts):
        return sum((math.log(counts[p]) if p in counts else -math.log(10) * len(p)) - math.log(total) for p in parts)

    for _ in range(60):
        name = "".join(rng.choice("abbac") for _ in range(rng.randrange(1, 11)))
        cuts = [[i for i in range(1, len(name)) if bits >> i & 1] for bits in range(0, 2 ** len(name), 2)]
        splits = [[name[a:b] for a, b in zip([0, *c], [*c, len(name)])] for c in cuts]
        assert math.isclose(score(split_name(name, counts, total)), max(map(score, splits)))
    assert split_name("a" + "c" * 30 + "x" * 5000, counts, total)[-2:] == ["c" * 30, "x" * 5000]


def test_unwanted_words_in_run_together_hosts(spark):
    """Made-up hosts: one with an unwanted word in a very long label, and sites that share its other words."""
    text = "garden flower bonus jackpot winner tulip " * 30
    bad = [f"https://{a}casino{b}.com/" for a in ("bonus", "jackpot", "winner") for b in ("bonus", "jackpot", "winner")]
    good = [f"https://{a}{b}.com/" for a in ("garden", "flower", "tulip") for b in ("garden", "flower", "tulip")]
    asked = {"https://jackpotbonuswinner.com/": "block", "https://tulipflowergarden.com/": "allow", f"https://{'garden' * 12}casinojackpot.com/": None}
    rows = [(i, url, text) for i, url in enumerate([*bad, *good, *asked])]
    got = {r["url"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"))
           .join(spark.createDataFrame(rows, "page_id long, url string, html string").select("page_id", "url"), "page_id").collect()}
    assert all(got[url] == "block" for url in bad) and all(got[url] == "allow" for url in good)
    assert all(verdict is None or got[url] == verdict for url, verdict in asked.items())


def test_text_after_self_closed_images_stays():
    assert text_within("<article><p>Intro</p><svg class='i'/><p>REST</p></article>") == "Intro REST"


def test_long_unclosed_lists_take_linear_time():
    page = "<main><p>Article text</p></main><ul>" + "<li class='menu-item'>x" * 40_000
    start = time.process_time()
    text_within(page)
    assert time.process_time() - start < 6
