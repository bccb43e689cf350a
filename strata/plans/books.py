"""Bestseller report on stand-in books: films as books, companies as authors.

Copies are removed keeping the first book, every book is scored, and the
best books of the best-scoring authors are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_first
from strata.sources.tables import read_tables


def stand_in_books(films: DataFrame, film_genres: DataFrame) -> DataFrame:
    """Rated films with a company, as (id, name, author, rating, reviews, genre)."""
    first_genre = film_genres.groupBy(F.col("movie_id").alias("id")).agg(F.min("genre").alias("genre"))
    return (films.filter(F.col("avg_rating").isNotNull() & F.col("production_company").isNotNull())
            .join(first_genre, "id", "left")
            .select("id", F.col("title").alias("name"), F.col("production_company").alias("author"),
                    F.col("avg_rating").alias("rating"), F.col("total_votes").alias("reviews"), "genre"))


def top_authors_books(books: DataFrame, authors: int = 5, per_author: int = 5) -> DataFrame:
    # The first book (smallest id) of each group of copies; the whole row is kept.
    deduped = keep_first(books.select("name", "rating", "reviews", "genre", "id", "author"),
                         ["name", "rating", "reviews", "genre"], ["id"])
    scored = deduped.withColumn(
        "score", (F.col("rating").cast("decimal(20,1)") * 1000 + F.col("reviews").cast("decimal(20,1)"))
        .cast("decimal(20,1)"))
    sums = scored.groupBy("author").agg(F.sum("score").cast("decimal(20,1)").alias("author_score"))
    top = sums.orderBy(F.col("author_score").desc(), F.col("author").asc()).limit(authors)
    # At most `authors` rows: a fixed, tiny side.
    picked = scored.join(F.broadcast(top), "author")
    w = Window.partitionBy("author").orderBy(F.col("score").desc(), F.col("id").asc())
    return (picked.withColumn("book_rank", F.row_number().over(w)).filter(F.col("book_rank") <= per_author)
            .select("author", "author_score", "id", F.substring("name", 1, 25).alias("short_name"),
                    "score", F.col("book_rank").cast("int")))


def top_authors_books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "films", "film_genres")
    return top_authors_books(stand_in_books(t["films"], t["film_genres"]))
