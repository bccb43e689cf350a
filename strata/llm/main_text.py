"""Main text of web pages, without what a host repeats around it.

Pages of one host share a template. A container whose own text stays the same
while the pages' longest text changes belongs to the template. Every page
keeps its remaining text, in page order, but lists of links outside its main
container, and what surrounds an element that the page itself marks as article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.llm.url_filter import url_host
from strata.sources.tables import read_table

#: Comments, elements whose content is no text, tags, and declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*>""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CLASSES = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end where the next of their kind begins, with what may hold another such row between.
CLOSED_BY_NEXT = {"li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
                  "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements, and words in class, id or role, of what surrounds an article.
SURROUNDINGS = {"aside", "button", "dialog", "footer", "header", "menu", "nav"}
SURROUNDING_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
                     "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                     "notice", "pagination", "popup", "promo", "promotion", "related", "reply", "share", "sharing", "sidebar", "social",
                     "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words of what readers add, which may be longer than the article.
COMMENT_WORDS = {"comment", "comments", "disqus", "reply"}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
#: A page's main container is the deepest with this share of the highest score. Article and
#: main elements with this share of the page's text are taken at their word.
NEAR_BEST, ARTICLE_BONUS = 0.8, 1.5


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """An element's step in a generalised path, and the names by which it may surround the article."""
    words = lambda pattern: {w for value in pattern.findall(attributes) for w in re.findall(r"[a-z]+", value.lower())}
    names = frozenset() if tag in ("html", "body") else frozenset(words(NAMES) & SURROUNDING_WORDS | {tag} & {"form"})
    return ".".join([tag, *sorted(words(CLASSES))]), names


def _surrounding(names: list[frozenset[str]], texts: list[tuple[int, tuple[int, ...], tuple[int, ...] | None]]) -> set[int]:
    """Which of the elements with ``names`` do surround the article, and do not hold it.

    ``texts`` are the unlinked ones: size, the named elements around the text,
    and those around its article or main element, if it has one. An element
    holds the article if most text of such elements lies in it or, where none is
    free of smaller named elements, most of the page's without its comments.
    A name that most of the text bears in pieces tells nothing.
    """
    def holding_most(texts: list[tuple]) -> set[int]:
        held = Counter()
        for size, inside, _ in texts:
            held.update(dict.fromkeys(inside, size))
        total = sum(x[0] for x in texts)
        return {i for i, size in held.items() if 2 * size > total}

    comments = {i for i, own in enumerate(names) if own & COMMENT_WORDS}
    counted = [x for x in texts if comments.isdisjoint(x[1])] or texts
    large = holding_most(counted)
    articles = [x for x in counted if x[2] is not None and large.issuperset(x[2])]
    if articles:
        counted, large = articles, holding_most(articles)
    large |= holding_most([(size, holders, None) for size, _, holders in texts if holders is not None])
    by_name = Counter()
    for size, inside, _ in counted:
        by_name.update(dict.fromkeys({name for i in inside if i not in large for name in names[i]}, size))
    total = sum(x[0] for x in counted)
    common = {name for name, size in by_name.items() if 2 * size > total}
    return {i for i, own in enumerate(names) if i not in large and own - common}


def text_segments(html: str) -> list[tuple[str, str, bool]]:
    """(container path, text, whether linked) of what lies outside the surroundings, in page order.

    Where a block begins or ends, a space separates its text from the next.
    Unclosed elements end with the one around them, and a paragraph at the next block.
    A page's heading does not count as linked.
    """
    # Tag, path, whether in surroundings, whether linked, named elements around, and those around the article or main element.
    opened: list[tuple] = [("", "", False, False, (), None)]
    names, found_texts, at = [], [], 0
    for found in MARKUP.finditer(html):
        _, path, around, linked, inside, holders = opened[-1]
        if found.start() > at and not around:
            found_texts.append((path, unescape(html[at:found.start()]), linked, inside, holders))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and not around:
            found_texts.append((path, " ", linked, inside, holders))
        if found[2]:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == tag), 0)
            if depth:
                del opened[depth:]
        elif tag not in VOID and not found[4].endswith("/"):
            if tag not in INLINE:
                depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] not in INLINE), 0)
                if opened[depth][0] == "p":
                    del opened[depth:]
            if tag in CLOSED_BY_NEXT:
                same, holding = CLOSED_BY_NEXT[tag]
                depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i][0] in same or opened[i][0] in holding), 0)
                if opened[depth][0] in same:
                    del opened[depth:]
            _, path, around, linked, inside, holders = opened[-1]
            step, own = _element(tag, found[4])
            if tag in ("article", "main"):
                holders = holders if own else inside
            elif own:
                inside = (*inside, len(names))
                names.append(own)
            opened.append((tag, f"{path}>{step}" if tag in CONTAINERS else path, around or tag in SURROUNDINGS,
                           linked or tag == "a" and all(x[0] != "h1" for x in opened), inside, holders))
    if not opened[-1][2]:
        found_texts.append((opened[-1][1], unescape(html[at:]), *opened[-1][3:]))
    surrounding = _surrounding(names, [(len("".join(text.split())), inside, holders) for _, text, linked, inside, holders in found_texts
                                       if not linked and text.strip()]) if names else set()
    return [(path, text, linked) for path, text, linked, inside, _ in found_texts if surrounding.isdisjoint(inside)]


def container_scores(held: dict[str, int]) -> dict[str, float]:
    """Share of a page's unlinked text in each container path, more for those named as articles.

    ``held`` has the size of each path's own text.
    """
    total, scores = sum(held.values()), defaultdict(float)
    for path, size in held.items():
        steps = path.split(">")
        for depth in range(1, len(steps) + 1):
            if size:
                named = set(steps[depth - 1].split(".")) & ARTICLE_WORDS
                scores[">".join(steps[:depth])] += size / total * (ARTICLE_BONUS if named else 1)
    return scores


def best_path(scores: dict[str, float]) -> str:
    """The deepest path whose score is near the highest."""
    least = NEAR_BEST * max(scores.values(), default=0)
    return max((path for path, score in scores.items() if score >= least), key=lambda path: (path.count(">"), scores[path], path), default="")


def text_within(html: str, template: Iterable[str] = ()) -> str:
    """The page's main text; ``template`` are the paths whose own text its host repeats."""
    segments = text_segments(html)
    plain, links = Counter(), Counter()
    for path, text, linked in segments:
        (links if linked else plain)[path] += len("".join(text.split()))
    template = set(template)
    own = {path: size for path, size in plain.items() if size and path not in template}
    marked = {path for path in plain.keys() | links.keys() if any(step.split(".")[0] in ("article", "main") for step in path.split(">"))}
    if own and sum(size for path, size in own.items() if path in marked) >= NEAR_BEST * sum(own.values()):
        kept = marked
    else:
        main = best_path(container_scores(own))
        kept = {path for path, size in own.items() if size >= links[path]}
        kept |= {path for path in plain.keys() | links.keys() if own and (path == main or path.startswith(f"{main}>"))}
    return " ".join("".join(text if path in kept else " " for path, text, _ in segments).split())


def host_templates(pages: DataFrame) -> DataFrame:
    """The container paths, ``template``, whose own text each ``host`` repeats, from columns host and html."""
    def digest(text: str) -> int:
        return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, str], tuple[int, int, int, int]] = {}
            for host, html in zip(batch["host"], batch["html"]):
                own: dict[str, list[str]] = defaultdict(list)
                for path, text, linked in text_segments(html or ""):
                    if not linked:
                        own[path] += text.split()
                joined = {path: "".join(words) for path, words in own.items() if words}
                longest = digest(max(joined.values(), key=len, default=""))
                for path, text in joined.items():
                    value = digest(text)
                    a, b, c, d = seen.get((host, path), (value, value, longest, longest))
                    seen[host, path] = min(a, value), max(b, value), min(c, longest), max(d, longest)
            yield pd.DataFrame([(*key, *values) for key, values in seen.items()], columns=["host", "path", "low", "high", "page_low", "page_high"])

    spans = pages.select("host", "html").mapInPandas(texts, "host string, path string, low long, high long, page_low long, page_high long")
    spans = spans.groupBy("host", "path").agg(*(f(c).alias(c) for f, c in ((F.min, "low"), (F.max, "high"), (F.min, "page_low"), (F.max, "page_high"))))
    return spans.filter("low = high and page_low < page_high").groupBy("host").agg(F.collect_list("path").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and n_chars (its code points) of every row of ``pages`` (page_id, url, html).

    Text blocks are joined by one space, which also stands for any white space
    inside them. Null html, and pages with no text outside menus and the like,
    give an empty text. Pages without a host share one template.
    """
    own = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    templates = stored(host_templates(own), "templates").withColumnRenamed("host", "owner")

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([text_within(page or "", () if paths is None else paths) for page, paths in zip(html, template)], dtype=object)

    return (own.join(templates, F.col("host") == F.col("owner"), "left").select("page_id", "url", extract("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_text(read_table(spark, data_dir, "pages"))
