"""Movie analytics: the question set over films, genres, people and credits.

Conventions shared by every question:

* A film is *rated* when ``avg_rating`` is not null; rating measures only
  count rated films.
* Text filters compare the whole stored value ignoring case, so a comma list
  such as ``'USA, India'`` equals only itself.
* People are grouped by name as stored: namesakes merge and null names form
  one group.
* "Top k" ties are broken by the stated key, so results are repeatable.

Global ranks are computed on reduced data (one row per group), and top-k
filters use ``orderBy().limit()`` or a rank filter that Spark turns into a
per-task group limit before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import leading_number, round_half_up
from strata.operators.numbering import with_next
from strata.operators.ranking import dense_rank_by
from strata.sources.tables import read_tables


@dataclass(frozen=True)
class MovieTables:
    films: DataFrame
    film_genres: DataFrame
    people: DataFrame
    film_credits: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "MovieTables":
        return cls(**read_tables(spark, data_dir, "films", "film_genres", "people", "film_credits"))


def _rated(films: DataFrame) -> DataFrame:
    return films.filter(F.col("avg_rating").isNotNull())


def _text_is(c: str | Column, value: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c) == F.lit(value.lower())


def _spelled_as(c: str, values: list[str]) -> Column:
    """The parameter spelling of a value matching one of ``values`` ignoring case."""
    expr = None
    for v in values:
        cond = _text_is(c, v)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def _genres_of_existing(t: MovieTables) -> DataFrame:
    return t.film_genres.join(t.films.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")


def _top_genres(t: MovieTables, k: int, films: DataFrame | None = None) -> DataFrame:
    """The ``k`` genres with most films (of ``films`` if given), ties by genre."""
    films = t.films if films is None else films
    counts = (t.film_genres.join(films.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
              .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("genre").asc()).limit(k).select("genre")


def _roles(t: MovieTables, categories: list[str]) -> DataFrame:
    """Credits of the given categories with the person's stored name."""
    return (t.film_credits.filter(F.col("category").isin(*categories))
            .join(t.people.select(F.col("id").alias("name_id"), "name"), "name_id"))


def _weighted_rating_2dp(rating: str, votes: str) -> tuple[Column, Column]:
    """Aggregates for sum(rating x votes) / sum(votes), rounded half up to 2 decimals.

    The rating has one decimal, so ``10 x rating`` is whole and the rounding
    is done in integers: exact, whatever the magnitudes.
    """
    num = F.sum((F.col(rating) * 10).cast("long") * F.col(votes).cast("long"))
    den = F.sum(F.col(votes).cast("long"))
    return num.alias("_num"), den.alias("_den")


def _finish_weighted(num: str = "_num", den: str = "_den") -> Column:
    hundredths = F.expr(f"(20 * {num} + {den}) div (2 * {den})")
    return (F.when(F.col(den) > 0, hundredths.cast("decimal(20,0)") / F.lit(100))
            .cast("decimal(10,2)"))


# ---------------------------------------------------------------- questions

def movie_table_counts(t: MovieTables) -> DataFrame:
    parts = [(name, getattr(t, name)) for name in ("films", "film_genres", "people", "film_credits")]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(
            F.lit(name).alias("table_name"), "total_rows")
        out = one if out is None else out.unionByName(one)
    return out


MOVIE_COLUMNS = ["id", "title", "year", "date_published", "duration", "country",
                 "worlwide_gross_income", "languages", "production_company"]


def _null_counts(df: DataFrame, cols: list[str], out_cols: tuple[str, str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return counts.unpivot([], cols, out_cols[0], out_cols[1])


def movie_null_counts(t: MovieTables) -> DataFrame:
    return _null_counts(t.films, MOVIE_COLUMNS, ("column_name", "null_count"))


def movies_per_year(t: MovieTables) -> DataFrame:
    return t.films.groupBy("year").agg(F.count(F.lit(1)).alias("number_of_movies"))


def movies_per_month(t: MovieTables) -> DataFrame:
    return (t.films.groupBy(F.month("date_published").cast("int").alias("month_num"))
            .agg(F.count(F.lit(1)).alias("number_of_movies")))


def movies_by_country(t: MovieTables, countries=("USA", "India"), year: int = 2019) -> DataFrame:
    countries = list(countries)
    return (t.films.filter((F.col("year") == year)
                           & F.lower("country").isin(*[c.lower() for c in countries]))
            .groupBy(_spelled_as("country", countries).alias("country_name"))
            .agg(F.count(F.lit(1)).alias("number_of_movies"))
            .select("country_name", F.lit(year).cast("int").alias("year"), "number_of_movies"))


def top_genre(t: MovieTables) -> DataFrame:
    counts = _genres_of_existing(t).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))
    return counts.orderBy(F.col("movie_count").desc(), F.col("genre").asc()).limit(1)


def single_genre_count(t: MovieTables) -> DataFrame:
    per_film = t.film_genres.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return per_film.agg(F.count_if(F.col("n") == 1).cast("long").alias("single_genre_movies"))


def single_genre_duration(t: MovieTables) -> DataFrame:
    singles = (t.film_genres.groupBy("movie_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("genre").alias("genre"))
               .filter(F.col("n") == 1))
    return (singles.join(t.films.select(F.col("id").alias("movie_id"), "duration"), "movie_id")
            .groupBy("genre").agg(round_half_up(F.avg("duration"), 2).alias("avg_duration")))


def genre_duration(t: MovieTables) -> DataFrame:
    return (t.film_genres.join(t.films.select(F.col("id").alias("movie_id"), "duration"), "movie_id")
            .groupBy("genre").agg(round_half_up(F.avg("duration"), 2).alias("avg_duration")))


def genre_rank(t: MovieTables) -> DataFrame:
    counts = _genres_of_existing(t).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))
    return dense_rank_by(counts, "movie_count", "genre_rank").select(
        "genre", "movie_count", F.col("genre_rank").cast("int"))


def rating_ranges(t: MovieTables) -> DataFrame:
    return _rated(t.films).agg(
        F.min("avg_rating").alias("min_avg_rating"), F.max("avg_rating").alias("max_avg_rating"),
        F.min("total_votes").alias("min_total_votes"), F.max("total_votes").alias("max_total_votes"),
        F.min("median_rating").alias("min_median_rating"),
        F.max("median_rating").alias("max_median_rating"))


def top_rated_movies(t: MovieTables, k: int = 10) -> DataFrame:
    """The ``k`` best-rated films; their dense rank among all rated films.

    Every rating above a kept film's rating is itself among the kept films, so
    the dense rank over the kept rows equals the rank over all rated films.
    """
    top = _rated(t.films).orderBy(F.col("avg_rating").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("avg_rating").desc())
    return top.select("id", "title", "avg_rating", F.dense_rank().over(w).cast("int").alias("movie_rank"))


def median_rating_counts(t: MovieTables) -> DataFrame:
    return _rated(t.films).groupBy("median_rating").agg(F.count(F.lit(1)).alias("movie_count"))


def hit_producers(t: MovieTables, rating: float = 8) -> DataFrame:
    counts = (_rated(t.films)
              .filter((F.col("avg_rating") > rating) & F.col("production_company").isNotNull())
              .groupBy("production_company").agg(F.count(F.lit(1)).alias("movie_count")))
    return dense_rank_by(counts, "movie_count", "prod_company_rank").withColumn(
        "prod_company_rank", F.col("prod_company_rank").cast("int"))


def genre_counts_in_month(t: MovieTables, year: int = 2017, month: int = 3,
                          country: str = "USA", votes: int = 1000) -> DataFrame:
    films = (_rated(t.films)
             .filter((F.col("year") == year) & (F.month("date_published") == month)
                     & _text_is("country", country) & (F.col("total_votes") > votes))
             .select(F.col("id").alias("movie_id")))
    return (t.film_genres.join(films, "movie_id", "left_semi")
            .groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count")))


def titles_with_prefix(t: MovieTables, prefix: str = "The", rating: float = 8) -> DataFrame:
    films = _rated(t.films).filter(F.lower("title").startswith(prefix.lower())
                                   & (F.col("avg_rating") > rating))
    return (films.join(t.film_genres, films["id"] == t.film_genres["movie_id"])
            .select("id", "title", "avg_rating", "genre"))


def median_rated_in_period(t: MovieTables, lo: str = "2018-04-01", hi: str = "2019-04-01",
                           median: int = 8) -> DataFrame:
    return (_rated(t.films)
            .filter((F.col("median_rating") == median)
                    & F.col("date_published").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .groupBy("median_rating").agg(F.count(F.lit(1)).alias("movie_count")))


def votes_by_language(t: MovieTables, languages=("German", "Italian")) -> DataFrame:
    languages = list(languages)
    return (_rated(t.films).filter(F.lower("languages").isin(*[x.lower() for x in languages]))
            .groupBy(_spelled_as("languages", languages).alias("languages"))
            .agg(F.sum("total_votes").cast("long").alias("total_votes")))


def name_null_counts(t: MovieTables) -> DataFrame:
    p = t.people
    return p.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"{c}_nulls")
                   for c in ("name", "height", "date_of_birth", "known_for_movies")])


def _top_names(counts: DataFrame, name_col: str, k: int) -> DataFrame:
    return counts.orderBy(F.col("movie_count").desc(), F.col(name_col).asc_nulls_last()).limit(k)


def top_directors_in_top_genres(t: MovieTables, rating: float = 8, k: int = 3) -> DataFrame:
    hits = _rated(t.films).filter(F.col("avg_rating") > rating)
    top = _top_genres(t, 3, hits)
    # Three genres: a fixed, tiny side.
    pairs = (t.film_genres.join(hits.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
             .join(F.broadcast(top), "genre", "left_semi"))
    counts = (_roles(t, ["director"]).join(pairs, "movie_id")
              .groupBy(F.col("name").alias("director_name"))
              .agg(F.count(F.lit(1)).alias("movie_count")))
    return _top_names(counts, "director_name", k)


def top_actors(t: MovieTables, median: int = 8, k: int = 2) -> DataFrame:
    films = _rated(t.films).filter(F.col("median_rating") > median).select(F.col("id").alias("movie_id"))
    counts = (_roles(t, ["actor", "actress"]).join(films, "movie_id", "left_semi")
              .groupBy(F.col("name").alias("actor_name"))
              .agg(F.count(F.lit(1)).alias("movie_count")))
    return _top_names(counts, "actor_name", k)


def producers_by_votes(t: MovieTables, k: int = 3) -> DataFrame:
    sums = (_rated(t.films).groupBy("production_company")
            .agg(F.sum("total_votes").cast("long").alias("vote_count")))
    top = sums.orderBy(F.col("vote_count").desc(), F.col("production_company").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("vote_count").desc())
    return top.select("production_company", "vote_count",
                      F.dense_rank().over(w).cast("int").alias("prod_comp_rank"))


def _weighted_ranking(roles: DataFrame, name_col: str, rating_col: str, rank_col: str,
                      min_movies: int) -> DataFrame:
    num, den = _weighted_rating_2dp("avg_rating", "total_votes")
    agg = (roles.groupBy(F.col("name").alias(name_col))
           .agg(F.sum("total_votes").cast("long").alias("total_votes"),
                F.count(F.lit(1)).alias("movie_count"), num, den)
           .filter(F.col("movie_count") >= min_movies)
           .withColumn(rating_col, _finish_weighted())
           .drop("_num", "_den"))
    ranked = dense_rank_by(agg, rating_col, rank_col)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def actor_ranking(t: MovieTables, country: str = "India", min_movies: int = 5) -> DataFrame:
    films = _rated(t.films).filter(_text_is("country", country)).select(
        F.col("id").alias("movie_id"), "avg_rating", "total_votes")
    roles = _roles(t, ["actor", "actress"]).join(films, "movie_id")
    return _weighted_ranking(roles, "actor_name", "actor_avg_rating", "actor_rank", min_movies)


def actress_ranking(t: MovieTables, country: str = "India", language: str = "Hindi",
                    min_movies: int = 3, k: int = 5) -> DataFrame:
    films = (_rated(t.films).filter(_text_is("country", country) & _text_is("languages", language))
             .select(F.col("id").alias("movie_id"), "avg_rating", "total_votes"))
    roles = _roles(t, ["actress"]).join(films, "movie_id")
    ranked = _weighted_ranking(roles, "actress_name", "actress_avg_rating", "actress_rank", min_movies)
    return ranked.orderBy(F.col("actress_rank").asc_nulls_last(), F.col("total_votes").desc(),
                          F.col("actress_name").asc_nulls_last()).limit(k)


def rating_bands(t: MovieTables, genre: str = "Thriller") -> DataFrame:
    films = _rated(t.films).join(
        t.film_genres.filter(_text_is("genre", genre)).select(F.col("movie_id").alias("id")),
        "id", "left_semi")
    r = F.col("avg_rating")
    band = (F.when(r > 8, "Superhit Movies").when(r >= 7, "Hit Movies")
            .when(r >= 5, "One-time-watch movies").otherwise("Flop movies"))
    return films.select("id", "title", band.alias("rating_category"))


def genre_running_duration(t: MovieTables) -> DataFrame:
    """Running and moving statistics over genres ordered by mean duration.

    The window runs over one row per genre, after aggregation.
    """
    means = (t.film_genres.join(t.films.select(F.col("id").alias("movie_id"), "duration"), "movie_id")
             .groupBy("genre").agg(F.avg("duration").alias("m"))
             .filter(F.col("m").isNotNull()))
    m3 = F.round(F.col("m").cast("decimal(38,12)"), 3)
    order = [F.col("m").asc(), F.col("genre").asc()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    moving = Window.orderBy(*order).rowsBetween(-6, 0)
    return (means.withColumn("m3", m3)
            .select("genre", round_half_up("m", 2).alias("avg_duration"),
                    F.sum("m3").over(running).cast("double").alias("running_total_duration"),
                    F.avg("m3").over(moving).cast("double").alias("moving_avg_duration")))


def top_grossing_per_year(t: MovieTables, genres: int = 3, k: int = 5) -> DataFrame:
    top = _top_genres(t, genres)
    films = (t.films.withColumn("income", leading_number("worlwide_gross_income"))
             .filter(F.col("income").isNotNull())
             .select(F.col("id").alias("movie_id"), "year", "title", "income"))
    # At most `genres` rows: a fixed, tiny side.
    rows = (t.film_genres.join(F.broadcast(top), "genre", "left_semi").join(films, "movie_id"))
    w = Window.partitionBy("year").orderBy(F.col("income").desc())
    return (rows.withColumn("movie_rank", F.dense_rank().over(w)).filter(F.col("movie_rank") <= k)
            .select("genre", "year", F.col("movie_id").alias("id"), F.col("title").alias("movie_name"),
                    F.col("income").alias("worldwide_gross_income"),
                    F.col("movie_rank").cast("int")))


def multilingual_hit_producers(t: MovieTables, median: int = 8) -> DataFrame:
    counts = (_rated(t.films)
              .filter((F.col("median_rating") >= median) & F.col("production_company").isNotNull()
                      & (F.instr("languages", ",") > 0))
              .groupBy("production_company").agg(F.count(F.lit(1)).alias("movie_count")))
    ranked = dense_rank_by(counts, "movie_count", "prod_comp_rank")
    return ranked.withColumn("prod_comp_rank", F.col("prod_comp_rank").cast("int"))


def top_drama_actresses(t: MovieTables, genre: str = "Drama", rating: float = 8,
                        k: int = 3) -> DataFrame:
    films = (_rated(t.films).filter(F.col("avg_rating") > rating)
             .join(t.film_genres.filter(_text_is("genre", genre)).select(F.col("movie_id").alias("id")),
                   "id", "left_semi")
             .select(F.col("id").alias("movie_id"), "avg_rating", "total_votes"))
    agg = (_roles(t, ["actress"]).join(films, "movie_id")
           .groupBy(F.col("name").alias("actress_name"))
           .agg(F.sum("total_votes").cast("long").alias("total_votes"),
                F.count(F.lit(1)).alias("movie_count"),
                (F.sum("avg_rating").cast("double") / F.count("avg_rating")).alias("_mean")))
    ranked = dense_rank_by(agg, "_mean", "actress_rank")
    return (ranked.orderBy(F.col("actress_rank").asc(), F.col("total_votes").desc(),
                           F.col("actress_name").asc_nulls_last()).limit(k)
            .select("actress_name", "total_votes", "movie_count",
                    F.col("_mean").cast("double").alias("actress_avg_rating"),
                    F.col("actress_rank").cast("int")))


def director_profile(t: MovieTables, k: int = 9) -> DataFrame:
    """Directors with most rated films, with their release gaps and totals.

    The mean gap between consecutive release dates telescopes to
    ``(last - first) / (n - 1)``, so no per-director sort is needed.
    """
    credits = (t.film_credits.filter(F.col("category") == "director")
               .select(F.col("name_id").alias("director_id"), "movie_id").distinct())
    films = t.films.select(F.col("id").alias("movie_id"), "date_published", "duration",
                           "avg_rating", "total_votes")
    rated = F.col("avg_rating").isNotNull()
    dated = F.col("date_published").isNotNull()
    per = (credits.join(films, "movie_id")
           .groupBy("director_id")
           .agg(F.count_if(rated).cast("long").alias("number_of_movies"),
                F.count_if(dated).alias("_n_dates"),
                F.min("date_published").alias("_first"), F.max("date_published").alias("_last"),
                F.avg(F.when(rated, F.col("avg_rating"))).alias("_avg"),
                F.sum(F.when(rated, F.col("total_votes"))).cast("long").alias("total_votes"),
                F.min(F.when(rated, F.col("avg_rating"))).alias("min_rating"),
                F.max(F.when(rated, F.col("avg_rating"))).alias("max_rating"),
                F.sum(F.when(rated, F.col("duration"))).cast("long").alias("total_duration")))
    top = per.orderBy(F.col("number_of_movies").desc(), F.col("director_id").asc()).limit(k)
    gap = F.when(F.col("_n_dates") >= 2,
                 F.datediff("_last", "_first") / (F.col("_n_dates") - 1))
    names = t.people.select(F.col("id").alias("director_id"), F.col("name").alias("director_name"))
    return (top.join(names, "director_id", "left")
            .select("director_id", "director_name", "number_of_movies",
                    round_half_up(gap, 2).alias("avg_inter_movie_days"),
                    round_half_up(F.col("_avg"), 2).alias("avg_rating"),
                    "total_votes", F.col("min_rating").cast("decimal(3,1)"),
                    F.col("max_rating").cast("decimal(3,1)"), "total_duration"))


def director_release_gaps(t: MovieTables) -> DataFrame:
    """Each dated film of each director with their next release date and the days until it."""
    dated = t.films.groupBy(F.col("id").alias("movie_id")).agg(F.min("date_published").alias("date_published")).filter("date_published is not null")
    credits = (t.film_credits.filter((F.col("category") == "director") & F.col("name_id").isNotNull())
               .select(F.col("name_id").alias("director_id"), "movie_id").distinct())
    names = t.people.groupBy(F.col("id").alias("director_id")).agg(F.min("name").alias("director_name"))
    films = with_next(credits.join(dated, "movie_id"), ["director_id"], ["date_published", "movie_id"], "next_release", F.unix_date("date_published"))
    return films.join(names, "director_id", "left").select(
        "director_id", "movie_id", "director_name", "date_published", "next_release",
        F.datediff("next_release", "date_published").alias("days_to_next"))


def genre_list(t: MovieTables) -> DataFrame:
    """The distinct genres, as stored."""
    return t.film_genres.select("genre").distinct()


QUESTIONS = {
    "movie_table_counts": movie_table_counts,
    "movie_null_counts": movie_null_counts,
    "movies_per_year": movies_per_year,
    "movies_per_month": movies_per_month,
    "movies_by_country": movies_by_country,
    "top_genre": top_genre,
    "single_genre_count": single_genre_count,
    "single_genre_duration": single_genre_duration,
    "genre_duration": genre_duration,
    "genre_rank": genre_rank,
    "rating_ranges": rating_ranges,
    "top_rated_movies": top_rated_movies,
    "median_rating_counts": median_rating_counts,
    "hit_producers": hit_producers,
    "genre_counts_in_month": genre_counts_in_month,
    "titles_with_prefix": titles_with_prefix,
    "median_rated_in_period": median_rated_in_period,
    "votes_by_language": votes_by_language,
    "name_null_counts": name_null_counts,
    "top_directors_in_top_genres": top_directors_in_top_genres,
    "top_actors": top_actors,
    "producers_by_votes": producers_by_votes,
    "actor_ranking": actor_ranking,
    "actress_ranking": actress_ranking,
    "rating_bands": rating_bands,
    "genre_running_duration": genre_running_duration,
    "top_grossing_per_year": top_grossing_per_year,
    "multilingual_hit_producers": multilingual_hit_producers,
    "top_drama_actresses": top_drama_actresses,
    "director_profile": director_profile,
}


def movie_question_report(t: MovieTables, out_dir: str, spark: SparkSession) -> DataFrame:
    """Answer every question and write each answer as its own parquet table.

    Returns one row per question: its name, the table written and its rows.
    """
    summary = []
    for name, question in QUESTIONS.items():
        path = f"{out_dir}/{name}"
        question(t).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        summary.append((name, path, rows))
    return spark.createDataFrame(summary, "question string, table_path string, answer_rows long")


def _job(question):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return question(MovieTables.load(spark, data_dir))
    run.__name__ = f"{question.__name__}_job"
    run.__doc__ = question.__doc__
    return run


movie_table_counts_job = _job(movie_table_counts)
movie_null_counts_job = _job(movie_null_counts)
movies_per_year_job = _job(movies_per_year)
movies_per_month_job = _job(movies_per_month)
movies_by_country_job = _job(movies_by_country)
top_genre_job = _job(top_genre)
single_genre_count_job = _job(single_genre_count)
single_genre_duration_job = _job(single_genre_duration)
genre_duration_job = _job(genre_duration)
genre_rank_job = _job(genre_rank)
rating_ranges_job = _job(rating_ranges)
top_rated_movies_job = _job(top_rated_movies)
median_rating_counts_job = _job(median_rating_counts)
hit_producers_job = _job(hit_producers)
genre_counts_in_month_job = _job(genre_counts_in_month)
titles_with_prefix_job = _job(titles_with_prefix)
median_rated_in_period_job = _job(median_rated_in_period)
votes_by_language_job = _job(votes_by_language)
name_null_counts_job = _job(name_null_counts)
top_directors_in_top_genres_job = _job(top_directors_in_top_genres)
top_actors_job = _job(top_actors)
producers_by_votes_job = _job(producers_by_votes)
actor_ranking_job = _job(actor_ranking)
actress_ranking_job = _job(actress_ranking)
rating_bands_job = _job(rating_bands)
genre_running_duration_job = _job(genre_running_duration)
top_grossing_per_year_job = _job(top_grossing_per_year)
multilingual_hit_producers_job = _job(multilingual_hit_producers)
top_drama_actresses_job = _job(top_drama_actresses)
director_profile_job = _job(director_profile)
director_release_gaps_job = _job(director_release_gaps)
genre_list_job = _job(genre_list)


def movie_question_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.session import new_work_dir
    return movie_question_report(MovieTables.load(spark, data_dir),
                                 new_work_dir(spark, "movie-report"), spark)
