"""Nearest-neighbour labelling of embedding vectors.

Rows with a missing label, a missing or partly missing vector, or a vector
length other than the most common one are left out. Even ids train, odd ids
are labelled by a majority vote of their nearest training vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.neighbours import k_nearest_in_tiles
from strata.sources.tables import read_table


def usable_embeddings(emb: DataFrame) -> DataFrame:
    """Rows fit for distance computations: labelled, complete, of the usual length."""
    size = F.size("embedding")
    clean = emb.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull()
                       & ~F.exists("embedding", lambda x: x.isNull()))
    # One row per distinct vector length: tiny.
    usual = (clean.groupBy(size.alias("n")).count()
             .orderBy(F.desc("count"), "n").limit(1))
    return clean.join(F.broadcast(usual), size == F.col("n"), "left_semi")


def knn_classify(emb: DataFrame, k: int = 5) -> DataFrame:
    rows = usable_embeddings(emb)
    even = (F.col("vec_id") % 2) == 0
    train = rows.filter(even).select(F.col("vec_id").alias("rid"), F.col("embedding").alias("rvec"),
                                     F.col("label"))
    test = rows.filter(~even).select(F.col("vec_id").alias("qid"), F.col("embedding").alias("qvec"))
    near = k_nearest_in_tiles(test.withColumn("qgrp", F.lit(1)), train.select("rid", F.lit(0).alias("rgrp"), "rvec"), k, decimals=None)
    votes = (near.join(train.select("rid", "label"), "rid")
             .groupBy("qid", "label").agg(F.count(F.lit(1)).alias("votes")))
    best = Window.partitionBy("qid").orderBy(F.desc("votes"), "label")
    return (votes.withColumn("_r", F.row_number().over(best)).filter("_r = 1")
            .select(F.col("qid").cast("long").alias("vec_id"), F.col("label").cast("int").alias("predicted")))


def knn_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_classify(read_table(spark, data_dir, "embeddings"))


KNN_CLASSIFY_SQL = """
WITH clean AS (
  SELECT vec_id, embedding, label FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
usual AS (SELECT len(embedding) AS n FROM clean GROUP BY 1 ORDER BY count(*) DESC, n LIMIT 1),
rows AS (SELECT * FROM clean WHERE len(embedding) = (SELECT n FROM usual)),
tr AS (SELECT * FROM rows WHERE vec_id % 2 = 0),
te AS (SELECT * FROM rows WHERE vec_id % 2 <> 0),
d AS (
  SELECT te.vec_id AS q, tr.vec_id AS r, tr.label,
         sqrt(list_sum(list_transform(list_zip(te.embedding, tr.embedding),
                                      lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ^ 2))) AS dist
  FROM te, tr),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, r) AS rk FROM d) WHERE rk <= 5),
v AS (SELECT q, label, count(*) AS votes FROM top GROUP BY q, label)
SELECT q AS vec_id, label AS predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY q ORDER BY votes DESC, label) AS rk FROM v) WHERE rk = 1
"""
