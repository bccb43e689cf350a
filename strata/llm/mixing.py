"""Mixing sources to target weights with hash-threshold histograms.

A source whose target is q times its size and a rest takes each document q
times, and once more the documents whose hash lies below a threshold. The
threshold comes from sums of words by source and hash bucket: the buckets that
fit the budget are taken, and only the boundary bucket is cut finer, until it
holds a single document. No rows are sorted, and the choice depends only on
the documents and the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.sources.tables import read_table

HASH_BITS, DIGIT_BITS = 60, 12
MOST_REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    runs = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.regexp_replace(runs, r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def _place(doc_id: str | Column, text: str | Column, seed: int) -> Column:
    """A document's fixed place in hash order, of HASH_BITS bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 64 - HASH_BITS)


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Adds ``weight``: 1, 2, 3 and again along the sources by code point, null last.

    One row per source goes through one window.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def share_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target``: the sum of ``source_size`` shared by ``weight``, at most
    MOST_REPEATS times a source's size; what a source cannot take is shared
    again among the others."""
    cap, level = MOST_REPEATS * F.col("source_size"), 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("weight") * level >= cap if level else F.lit(False)
        taken, open_weight = sources.agg(F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (total - taken) / open_weight <= level:
            break
        level = (total - taken) / open_weight
    return sources.withColumn("target", F.least(F.col("weight") * level, cap.cast("double")))


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash place up to which ``rows`` (source, size, place) fit its ``budget``.

    Returns source, ``place`` and ``used``, the words below it.
    """
    left = HASH_BITS
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("used"))
    while left > 0:
        inside = F.shiftright("place", left) == F.shiftright("start", left)
        left -= DIGIT_BITS
        digit = F.shiftleft(F.shiftright("place", left), left)
        sums = (rows.withColumnRenamed("source", "own").join(state, F.col("own").eqNullSafe(F.col("source"))).filter(inside)
                .groupBy("source", "budget", "used", digit.alias("bucket")).agg(F.sum("size").alias("words"), F.count("size").alias("n")))
        # At most 2 ** DIGIT_BITS rows per source.
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        over = sums.withColumn("before", F.col("used") + upto - F.col("words")).filter(F.col("before") + F.col("words") > F.col("budget"))
        edge = over.groupBy("source").agg(F.min(F.struct("bucket", "before", "n")).alias("edge"))
        state = stored(state.withColumnRenamed("source", "own").join(edge, F.col("own").eqNullSafe(F.col("source")), "left")
                       .select(F.col("own").alias("source"), "budget", F.coalesce("edge.bucket", F.lit(1 << HASH_BITS)).alias("start"),
                               F.coalesce("edge.before", "used").alias("used"), F.coalesce("edge.n", F.lit(0)).alias("n")), "thresholds")
        if (state.agg(F.max("n")).first()[0] or 0) <= 1:
            break
    return state.select("source", F.col("start").alias("place"), "used")


def _is_taken(limits: str = "limits") -> Column:
    return F.exists(limits, lambda x: (F.col("size") <= x["size"]) & (F.col("place") < x["place"]))


def mixing_plan(rows: DataFrame, weights=rotating_weights) -> DataFrame:
    """What each source contributes, from ``rows`` of source, size and place.

    Returns source, source_size, target, ``times`` (how often every document is
    taken) and ``limits``: a document is taken once more if its size and place
    are below those of any limit. The first limit fits the budget in hash
    order; the others fill what a long document at the boundary left open with
    shorter ones, the last with the first document that brings the sum nearer.
    """
    plan = share_targets(stored(weights(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources"))
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("times", times.cast("int")).withColumn("gap", F.col("target") - F.col("times") * F.col("source_size"))
    plan = stored(plan.withColumn("limits", F.expr("cast(array() as array<struct<size:double,place:bigint>>)")), "plan")
    named = F.col("own").eqNullSafe(F.col("source"))
    for last in (False, False, True):
        most = F.col("gap") * 2 - 0.5 if last else F.col("gap")
        open_rows = (rows.withColumnRenamed("source", "own").join(plan, named).filter(~_is_taken() & (F.col("size") <= most) & (F.col("size") > 0))
                     .select("source", "size", "place"))
        if last:
            found = open_rows.groupBy("source").agg(F.min(F.struct("place", "size")).alias("first")).select(
                "source", (F.col("first.place") + 1).alias("place"), F.col("first.size").alias("used"))
        else:
            found = _threshold(open_rows, plan.select("source", F.col("gap").alias("budget")))
        plan = stored(plan.withColumnRenamed("source", "own").join(found, named, "left").select(
            F.col("own").alias("source"), "source_size", "target", "times",
            F.when(F.col("place").isNull(), F.col("limits")).otherwise(F.array_append("limits", F.struct(most.alias("size"), F.col("place").alias("place")))).alias("limits"),
            (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap")), "plan")
    return plan.drop("gap")


def mix_sources(documents: DataFrame, weights=rotating_weights, seed: int = 0) -> DataFrame:
    """How often each document goes into a mix of the given source weights.

    ``documents`` has doc_id, text and source; further columns are ignored.
    ``weights`` adds a weight to a table with one row per source. Returns the
    struct ``document`` (the input row), size, source_size, target and
    ``copies``, from 0 to MOST_REPEATS. Null texts have size 0. A null source
    is a source. Repeated rows share a hash place and are taken together. An
    empty table gives an empty result.
    """
    columns = [word_count("text").alias("size"), _place("doc_id", "text", seed).alias("place"), "source"]
    plan = mixing_plan(stored(documents.select(*columns), "sizes"), weights).withColumnRenamed("source", "own")
    return (documents.select(F.struct("*").alias("document"), *columns)
            .join(plan, F.col("own").eqNullSafe(F.col("source")))
            .select("document", "size", "source_size", "target", (F.col("times") + _is_taken().cast("int")).alias("copies")))


def mixed_documents(documents: DataFrame, weights=rotating_weights, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    return (mix_sources(documents, weights, seed).filter("copies > 0")
            .select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.col("document.source").alias("source"))
