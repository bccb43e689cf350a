"""DuckDB statements that state what the movie questions return.

Rounding half up is done on decimals (``CAST(x AS DECIMAL(38,12))``) so both
engines round the decimal value a double stands for.
"""

MOVIE_TABLE_COUNTS_SQL = """
SELECT 'films' AS table_name, count(*) AS total_rows FROM films
UNION ALL SELECT 'film_genres', count(*) FROM film_genres
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'film_credits', count(*) FROM film_credits
"""

MOVIE_NULL_COUNTS_SQL = """
UNPIVOT (SELECT count_if(id IS NULL) AS id, count_if(title IS NULL) AS title,
  count_if(year IS NULL) AS year, count_if(date_published IS NULL) AS date_published,
  count_if(duration IS NULL) AS duration, count_if(country IS NULL) AS country,
  count_if(worlwide_gross_income IS NULL) AS worlwide_gross_income,
  count_if(languages IS NULL) AS languages, count_if(production_company IS NULL) AS production_company
  FROM films) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

MOVIES_PER_YEAR_SQL = "SELECT year, count(*) AS number_of_movies FROM films GROUP BY year"

MOVIES_PER_MONTH_SQL = """
SELECT CAST(month(date_published) AS INTEGER) AS month_num, count(*) AS number_of_movies
FROM films GROUP BY 1
"""

MOVIES_BY_COUNTRY_SQL = """
SELECT CASE lower(country) WHEN 'usa' THEN 'USA' ELSE 'India' END AS country_name,
       2019 AS year, count(*) AS number_of_movies
FROM films WHERE year = 2019 AND lower(country) IN ('usa', 'india') GROUP BY 1
"""

TOP_GENRE_SQL = """
SELECT genre, count(*) AS movie_count FROM film_genres
WHERE movie_id IN (SELECT id FROM films) GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 1
"""

SINGLE_GENRE_COUNT_SQL = """
SELECT count(*) AS single_genre_movies FROM (SELECT movie_id FROM film_genres GROUP BY 1 HAVING count(*) = 1)
"""

SINGLE_GENRE_DURATION_SQL = """
WITH s AS (SELECT movie_id, min(genre) AS genre FROM film_genres GROUP BY 1 HAVING count(*) = 1)
SELECT s.genre, CAST(round(CAST(avg(f.duration) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_duration
FROM s JOIN films f ON f.id = s.movie_id GROUP BY s.genre
"""

GENRE_DURATION_SQL = """
SELECT g.genre, CAST(round(CAST(avg(f.duration) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_duration
FROM film_genres g JOIN films f ON f.id = g.movie_id GROUP BY g.genre
"""

GENRE_RANK_SQL = """
SELECT genre, movie_count, CAST(dense_rank() OVER (ORDER BY movie_count DESC) AS INTEGER) AS genre_rank
FROM (SELECT genre, count(*) AS movie_count FROM film_genres WHERE movie_id IN (SELECT id FROM films) GROUP BY 1)
"""

RATING_RANGES_SQL = """
SELECT min(avg_rating) AS min_avg_rating, max(avg_rating) AS max_avg_rating,
       min(total_votes) AS min_total_votes, max(total_votes) AS max_total_votes,
       min(median_rating) AS min_median_rating, max(median_rating) AS max_median_rating
FROM films WHERE avg_rating IS NOT NULL
"""

TOP_RATED_MOVIES_SQL = """
SELECT id, title, avg_rating, CAST(movie_rank AS INTEGER) AS movie_rank FROM (
  SELECT id, title, avg_rating, dense_rank() OVER (ORDER BY avg_rating DESC) AS movie_rank
  FROM films WHERE avg_rating IS NOT NULL)
ORDER BY avg_rating DESC, id LIMIT 10
"""

MEDIAN_RATING_COUNTS_SQL = """
SELECT median_rating, count(*) AS movie_count FROM films WHERE avg_rating IS NOT NULL GROUP BY 1
"""

HIT_PRODUCERS_SQL = """
SELECT production_company, movie_count,
       CAST(dense_rank() OVER (ORDER BY movie_count DESC) AS INTEGER) AS prod_company_rank
FROM (SELECT production_company, count(*) AS movie_count FROM films
      WHERE avg_rating > 8 AND production_company IS NOT NULL GROUP BY 1)
"""

GENRE_COUNTS_IN_MONTH_SQL = """
SELECT g.genre, count(*) AS movie_count FROM film_genres g JOIN films f ON f.id = g.movie_id
WHERE f.avg_rating IS NOT NULL AND f.year = 2017 AND month(f.date_published) = 3
  AND lower(f.country) = 'usa' AND f.total_votes > 1000
GROUP BY g.genre
"""

TITLES_WITH_PREFIX_SQL = """
SELECT f.id, f.title, f.avg_rating, g.genre FROM films f JOIN film_genres g ON g.movie_id = f.id
WHERE starts_with(lower(f.title), 'the') AND f.avg_rating > 8
"""

MEDIAN_RATED_IN_PERIOD_SQL = """
SELECT median_rating, count(*) AS movie_count FROM films
WHERE avg_rating IS NOT NULL AND median_rating = 8
  AND date_published BETWEEN DATE '2018-04-01' AND DATE '2019-04-01'
GROUP BY median_rating
"""

VOTES_BY_LANGUAGE_SQL = """
SELECT CASE lower(languages) WHEN 'german' THEN 'German' ELSE 'Italian' END AS languages,
       CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM films WHERE avg_rating IS NOT NULL AND lower(languages) IN ('german', 'italian') GROUP BY 1
"""

NAME_NULL_COUNTS_SQL = """
SELECT count_if(name IS NULL) AS name_nulls, count_if(height IS NULL) AS height_nulls,
       count_if(date_of_birth IS NULL) AS date_of_birth_nulls,
       count_if(known_for_movies IS NULL) AS known_for_movies_nulls
FROM people
"""

TOP_DIRECTORS_IN_TOP_GENRES_SQL = """
WITH hits AS (SELECT id FROM films WHERE avg_rating > 8),
top AS (SELECT genre FROM film_genres WHERE movie_id IN (SELECT id FROM hits)
        GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 3),
pairs AS (SELECT movie_id, genre FROM film_genres
          WHERE movie_id IN (SELECT id FROM hits) AND genre IN (SELECT genre FROM top))
SELECT p.name AS director_name, count(*) AS movie_count
FROM film_credits c JOIN people p ON p.id = c.name_id JOIN pairs x ON x.movie_id = c.movie_id
WHERE c.category = 'director'
GROUP BY p.name ORDER BY movie_count DESC, director_name NULLS LAST LIMIT 3
"""

TOP_ACTORS_SQL = """
SELECT p.name AS actor_name, count(*) AS movie_count
FROM film_credits c JOIN people p ON p.id = c.name_id
WHERE c.category IN ('actor', 'actress')
  AND c.movie_id IN (SELECT id FROM films WHERE avg_rating IS NOT NULL AND median_rating > 8)
GROUP BY p.name ORDER BY movie_count DESC, actor_name NULLS LAST LIMIT 2
"""

PRODUCERS_BY_VOTES_SQL = """
SELECT production_company, vote_count, CAST(prod_comp_rank AS INTEGER) AS prod_comp_rank FROM (
  SELECT production_company, CAST(sum(total_votes) AS BIGINT) AS vote_count,
         dense_rank() OVER (ORDER BY sum(total_votes) DESC) AS prod_comp_rank
  FROM films WHERE avg_rating IS NOT NULL GROUP BY production_company)
ORDER BY vote_count DESC, production_company NULLS LAST LIMIT 3
"""

_WEIGHTED = """
  CAST(CASE WHEN sum(CAST(f.total_votes AS BIGINT)) > 0 THEN
    CAST((20 * sum(CAST(f.avg_rating * 10 AS BIGINT) * CAST(f.total_votes AS BIGINT))
          + sum(CAST(f.total_votes AS BIGINT)))
         // (2 * sum(CAST(f.total_votes AS BIGINT))) AS DECIMAL(20,0)) / 100 END AS DECIMAL(10,2))
"""

ACTOR_RANKING_SQL = f"""
WITH a AS (
  SELECT p.name AS actor_name, CAST(sum(f.total_votes) AS BIGINT) AS total_votes,
         count(*) AS movie_count, {_WEIGHTED} AS actor_avg_rating
  FROM film_credits c JOIN people p ON p.id = c.name_id JOIN films f ON f.id = c.movie_id
  WHERE c.category IN ('actor', 'actress') AND f.avg_rating IS NOT NULL AND lower(f.country) = 'india'
  GROUP BY p.name HAVING count(*) >= 5)
SELECT *, CAST(dense_rank() OVER (ORDER BY actor_avg_rating DESC NULLS LAST) AS INTEGER) AS actor_rank FROM a
"""

ACTRESS_RANKING_SQL = f"""
WITH a AS (
  SELECT p.name AS actress_name, CAST(sum(f.total_votes) AS BIGINT) AS total_votes,
         count(*) AS movie_count, {_WEIGHTED} AS actress_avg_rating
  FROM film_credits c JOIN people p ON p.id = c.name_id JOIN films f ON f.id = c.movie_id
  WHERE c.category = 'actress' AND f.avg_rating IS NOT NULL AND lower(f.country) = 'india'
    AND lower(f.languages) = 'hindi'
  GROUP BY p.name HAVING count(*) >= 3)
SELECT *, CAST(dense_rank() OVER (ORDER BY actress_avg_rating DESC NULLS LAST) AS INTEGER) AS actress_rank
FROM a ORDER BY actress_rank, total_votes DESC, actress_name NULLS LAST LIMIT 5
"""

RATING_BANDS_SQL = """
SELECT id, title, CASE WHEN avg_rating > 8 THEN 'Superhit Movies' WHEN avg_rating >= 7 THEN 'Hit Movies'
  WHEN avg_rating >= 5 THEN 'One-time-watch movies' ELSE 'Flop movies' END AS rating_category
FROM films WHERE avg_rating IS NOT NULL
  AND id IN (SELECT movie_id FROM film_genres WHERE lower(genre) = 'thriller')
"""

GENRE_RUNNING_DURATION_SQL = """
WITH m AS (SELECT g.genre, avg(f.duration) AS m FROM film_genres g JOIN films f ON f.id = g.movie_id
           GROUP BY g.genre HAVING count(f.duration) > 0),
r AS (SELECT genre, m, round(CAST(m AS DECIMAL(38,12)), 3) AS m3 FROM m)
SELECT genre, CAST(round(CAST(m AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_duration,
  CAST(sum(m3) OVER (ORDER BY m, genre ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    AS running_total_duration,
  CAST(avg(m3) OVER (ORDER BY m, genre ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
    AS moving_avg_duration
FROM r
"""

TOP_GROSSING_PER_YEAR_SQL = """
WITH top AS (SELECT genre FROM film_genres WHERE movie_id IN (SELECT id FROM films)
             GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 3),
f AS (SELECT id, year, title,
             CAST(nullif(replace(regexp_extract(worlwide_gross_income, '([0-9][0-9,]*)', 1), ',', ''), '')
                  AS BIGINT) AS income
      FROM films),
x AS (SELECT g.genre, f.year, f.id, f.title AS movie_name, f.income AS worldwide_gross_income,
             dense_rank() OVER (PARTITION BY f.year ORDER BY f.income DESC) AS movie_rank
      FROM film_genres g JOIN f ON f.id = g.movie_id
      WHERE g.genre IN (SELECT genre FROM top) AND f.income IS NOT NULL)
SELECT genre, year, id, movie_name, worldwide_gross_income, CAST(movie_rank AS INTEGER) AS movie_rank
FROM x WHERE movie_rank <= 5
"""

MULTILINGUAL_HIT_PRODUCERS_SQL = """
SELECT production_company, movie_count,
       CAST(dense_rank() OVER (ORDER BY movie_count DESC) AS INTEGER) AS prod_comp_rank
FROM (SELECT production_company, count(*) AS movie_count FROM films
      WHERE avg_rating IS NOT NULL AND median_rating >= 8 AND production_company IS NOT NULL
        AND strpos(languages, ',') > 0 GROUP BY 1)
"""

TOP_DRAMA_ACTRESSES_SQL = """
WITH a AS (
  SELECT p.name AS actress_name, CAST(sum(f.total_votes) AS BIGINT) AS total_votes,
         count(*) AS movie_count, avg(CAST(f.avg_rating AS DECIMAL(18,6))) AS m
  FROM film_credits c JOIN people p ON p.id = c.name_id JOIN films f ON f.id = c.movie_id
  WHERE c.category = 'actress' AND f.avg_rating > 8
    AND f.id IN (SELECT movie_id FROM film_genres WHERE lower(genre) = 'drama')
  GROUP BY p.name)
SELECT actress_name, total_votes, movie_count, CAST(m AS DOUBLE) AS actress_avg_rating,
       CAST(dense_rank() OVER (ORDER BY m DESC) AS INTEGER) AS actress_rank
FROM a ORDER BY actress_rank, total_votes DESC, actress_name NULLS LAST LIMIT 3
"""

DIRECTOR_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT name_id AS director_id, movie_id FROM film_credits WHERE category = 'director'),
per AS (
  SELECT d.director_id,
    count(f.avg_rating) AS number_of_movies,
    count(f.date_published) AS n_dates, min(f.date_published) AS first_d, max(f.date_published) AS last_d,
    avg(CASE WHEN f.avg_rating IS NOT NULL THEN f.avg_rating END) AS a,
    CAST(sum(CASE WHEN f.avg_rating IS NOT NULL THEN f.total_votes END) AS BIGINT) AS total_votes,
    min(CASE WHEN f.avg_rating IS NOT NULL THEN f.avg_rating END) AS min_rating,
    max(CASE WHEN f.avg_rating IS NOT NULL THEN f.avg_rating END) AS max_rating,
    CAST(sum(CASE WHEN f.avg_rating IS NOT NULL THEN f.duration END) AS BIGINT) AS total_duration
  FROM d JOIN films f ON f.id = d.movie_id GROUP BY d.director_id
  ORDER BY number_of_movies DESC, director_id LIMIT 9)
SELECT per.director_id, p.name AS director_name, per.number_of_movies,
  CAST(round(CAST(CASE WHEN n_dates >= 2 THEN date_diff('day', first_d, last_d) / (n_dates - 1) END
                  AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_inter_movie_days,
  CAST(round(CAST(a AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_rating,
  total_votes, min_rating, max_rating, total_duration
FROM per LEFT JOIN people p ON p.id = per.director_id
"""

GENRE_LIST_SQL = "SELECT DISTINCT genre FROM film_genres"

DIRECTOR_RELEASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT name_id AS director_id, movie_id FROM film_credits WHERE category = 'director' AND name_id IS NOT NULL),
f AS (SELECT id AS movie_id, min(date_published) AS date_published FROM films GROUP BY id HAVING min(date_published) IS NOT NULL),
p AS (SELECT id AS director_id, min(name) AS director_name FROM people GROUP BY id)
SELECT director_id, movie_id, director_name, date_published,
  lead(date_published) OVER w AS next_release, date_diff('day', date_published, lead(date_published) OVER w) AS days_to_next
FROM d JOIN f USING (movie_id) LEFT JOIN p USING (director_id)
WINDOW w AS (PARTITION BY director_id ORDER BY date_published, movie_id)
"""
