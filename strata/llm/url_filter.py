"""URL verdicts from rules and, where none fits, from the words in the URL.

Host names run words together. A unigram model, counted on the pages' own
text, splits them by the Viterbi algorithm. A multinomial naive Bayes
classifier over these words and the path's tokens learns from the URLs whose
host holds an unwanted word, against all others. It also finds the words that
come with unwanted ones.
"""

from __future__ import annotations

from math import inf, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.sources.tables import read_table

#: (verdict, host, path): fits the host and its subdomains if the path starts so.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Words of advertising, spam, gambling, adult, drug and loan sites, from which the classifier learns.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "loans", "pharmacy", "pills", "poker", "porn",
            "sex", "slots", "spam", "viagra", "xxx")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that ``name`` is run together from.

    A piece that is no known word of ``counts`` is ten times less likely with each character.
    """
    lengths = sorted({len(word) for word in counts})
    best: list[tuple[float, int]] = [(0.0, 0)]
    unknown = (-inf, 0)  # the best way to end in a piece that is no known word
    for end in range(1, len(name) + 1):
        score, start = max(unknown, (best[-1][0] - log(total), end - 1))
        unknown = (score - log(10), start)
        options = [unknown]
        for start in (end - n for n in lengths if n <= end):
            known = counts.get(name[start:end])
            if known:
                options.append((best[start][0] + log(known) - log(total), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segmented_hosts(hosts: DataFrame, texts: DataFrame, known_words: tuple[str, ...] = ()) -> DataFrame:
    """``host`` and its ``words``, by a unigram model of ``texts`` (html) and ``known_words``."""
    labels = hosts.select("host", F.explode(F.split("host", r"[^\p{L}\p{N}]+")).alias("label")).filter("label <> ''")
    names = labels.select("label").distinct()
    bare = F.lower(F.regexp_replace("html", r"<[^>]*>", " "))
    own = hosts.sparkSession.createDataFrame([(word,) for word in known_words], "word string")
    words = texts.select(F.explode(F.split(bare, r"[^\p{L}\p{N}]+")).alias("word")).unionByName(own).groupBy("word").count()
    words = stored(words, "words")
    total = words.agg(F.sum("count")).first()[0] or 1
    # A label's pieces as long as some word: a few lengths for each place in it.
    lengths = [row[0] for row in words.select(F.length("word").alias("n")).filter("n > 0").distinct().collect()]
    left = F.length("label") - F.col("start") + 1
    pieces = (names.select("label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("start"))
              .select("label", "start", F.explode(F.filter(F.lit(lengths) if lengths else F.array().cast("array<int>"), lambda n: n <= left)).alias("n"))
              .select("label", F.substring("label", F.col("start"), F.col("n")).alias("word")).distinct())

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_name(name, {x["word"]: x["count"] for x in (rows if rows is not None else ())}, total)
                          for name, rows in zip(names, known)])

    known = pieces.join(words, "word").groupBy("label").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    split_names = names.join(known, "label", "left").select("label", split("label", "known").alias("words"))
    return labels.join(split_names, "label").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
               unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """A verdict for the ``url`` of every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule and verdict: that of the longest fitting
    rule or, without one, the classifier's, ``block`` or ``allow``. A URL that
    is null or has no ``://`` has an empty host and path and is judged by the
    classes' shares alone. Digits in paths count by their number only. Repeated
    rows are judged alike.
    """
    shape = F.regexp_replace("path", r"\d", "0")
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path")).select(
        "page_id", "host", "path", shape.alias("shape"), longest_rule(rules).alias("found"))
    forms = stored(judged.groupBy("host", "shape").count(), "forms")
    hosts = segmented_hosts(forms.select("host").distinct(), pages.select("html"), unwanted)
    is_bad = F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, unwanted))), F.lit(False))
    forms = stored(forms.join(hosts, "host", "left").select("host", "shape", "words", F.when(is_bad, 0).otherwise(F.col("count")).alias("allow"),
                                                            F.when(is_bad, F.col("count")).otherwise(0).alias("block")), "examples")
    in_path = F.filter(F.split(F.lower("shape"), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    in_path = F.transform(in_path, lambda x: F.concat(F.lit("/"), x))
    tokens = stored(forms.select("host", "shape", "allow", "block", F.explode_outer(
        F.concat(F.coalesce("words", F.array().cast("array<string>")), in_path)).alias("token")), "tokens")

    counts = tokens.filter("token is not null").groupBy("token").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    counts = stored(counts, "token_counts")
    allow, block, kinds = counts.agg(F.coalesce(F.sum("allow"), F.lit(0)), F.coalesce(F.sum("block"), F.lit(0)), F.count("token")).first()
    pages_allow, pages_block = forms.agg(F.coalesce(F.sum("allow"), F.lit(0)), F.coalesce(F.sum("block"), F.lit(0))).first()
    weight = F.log((F.col("block") + 1) / F.lit(float(block + kinds))) - F.log((F.col("allow") + 1) / F.lit(float(allow + kinds)))
    odds = F.coalesce(F.sum("weight"), F.lit(0.0)) + log((pages_block + 1) / (pages_allow + 1))
    scored = (tokens.select("host", "shape", "token").join(counts.select("token", weight.alias("weight")), "token", "left")
              .groupBy("host", "shape").agg(odds.alias("odds")).select(F.col("host").alias("own_host"), F.col("shape").alias("own_shape"), "odds"))
    method = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return (judged.join(stored(scored, "odds"), (F.col("host") == F.col("own_host")) & (F.col("shape") == F.col("own_shape")), "left")
            .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", method).alias("verdict"), "odds"))


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_urls(read_table(spark, data_dir, "pages"))
