"""Movie questions against DuckDB statements of the same answers."""

import pytest

from strata.plans import movies, movies_sql
from tests.oracle import assert_same

NAMES = [n for n in movies.QUESTIONS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    t = movies.MovieTables.load(spark, data_dir)
    sql = getattr(movies_sql, name.upper() + "_SQL")
    assert_same(movies.QUESTIONS[name](t), data_dir, sql)


@pytest.mark.parametrize("question", [movies.director_release_gaps, movies.genre_list])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_listing_matches_sql(spark, request, which, question):
    data_dir = request.getfixturevalue(which)
    assert_same(question(movies.MovieTables.load(spark, data_dir)), data_dir, getattr(movies_sql, question.__name__.upper() + "_SQL"))


def test_director_gap_counts_each_film_once(spark):
    # Made-up films: one director with three dated films 10 and 20 days apart.
    films = spark.createDataFrame(
        [("m1", "A", 2019, "2019-01-01", 100, "USA", None, "English", "C", 7.0, 10, 7),
         ("m2", "B", 2019, "2019-01-11", 110, "USA", None, "English", "C", 8.0, 20, 8),
         ("m3", "C", 2019, "2019-01-31", 120, "USA", None, "English", "C", 9.0, 30, 9)],
        "id string, title string, year int, date_published string, duration int, country string, "
        "worlwide_gross_income string, languages string, production_company string, "
        "avg_rating double, total_votes int, median_rating int",
    ).withColumn("date_published", __import__("pyspark.sql.functions", fromlist=["col"]).col(
        "date_published").cast("date")).withColumn(
        "avg_rating", __import__("pyspark.sql.functions", fromlist=["col"]).col("avg_rating").cast("decimal(3,1)"))
    credits = spark.createDataFrame([("m1", "d1", "director"), ("m2", "d1", "director"),
                                     ("m3", "d1", "director")], "movie_id string, name_id string, category string")
    people = spark.createDataFrame([("d1", "Dee", None, None, None)],
                                   "id string, name string, height int, date_of_birth date, known_for_movies string")
    genres = spark.createDataFrame([("m1", "Drama")], "movie_id string, genre string")
    t = movies.MovieTables(films, genres, people, credits)
    row = movies.director_profile(t).collect()[0]
    assert row["number_of_movies"] == 3
    assert row["avg_inter_movie_days"] == 15.0
    assert row["total_votes"] == 60
    assert row["total_duration"] == 330
