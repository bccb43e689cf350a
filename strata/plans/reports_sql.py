"""DuckDB statements for the profiling, point-selection and bestseller queries."""

TABLE_PROFILE_SQL = """
WITH cols AS (SELECT * FROM (VALUES
  (1, 'id', 'string'), (2, 'title', 'string'), (3, 'year', 'int'), (4, 'date_published', 'date'),
  (5, 'duration', 'int'), (6, 'country', 'string'), (7, 'worlwide_gross_income', 'string'),
  (8, 'languages', 'string'), (9, 'production_company', 'string'), (10, 'avg_rating', 'decimal(3,1)'),
  (11, 'total_votes', 'int'), (12, 'median_rating', 'int')) t(pos, column_name, data_type)),
long AS (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM films) ON COLUMNS(*)
         INTO NAME column_name VALUE value),
per AS (SELECT column_name, count(value) AS non_null, count(DISTINCT value) AS distinct_values
        FROM long GROUP BY column_name)
SELECT c.column_name, c.data_type, (SELECT count(*) FROM films) AS rows,
       coalesce(p.non_null, 0) AS non_null, coalesce(p.distinct_values, 0) AS distinct_values
FROM cols c LEFT JOIN per p ON p.column_name = c.column_name
"""

POINTS_IN_BOX_SQL = """
SELECT b.box_id, f.id FROM films f JOIN (VALUES (1, 90.0, 120.0, 6.0, 8.0), (2, 150.0, 400.0, 1.0, 4.0))
  b(box_id, dlo, dhi, rlo, rhi)
  ON f.duration BETWEEN b.dlo AND b.dhi AND f.avg_rating BETWEEN b.rlo AND b.rhi
"""

NEAR_POINTS_SQL = """
WITH p AS (SELECT id, CAST(duration AS DOUBLE) AS x, CAST(avg_rating AS DOUBLE) AS y FROM films
           WHERE duration IS NOT NULL AND avg_rating IS NOT NULL),
r AS (SELECT min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM p),
s AS (SELECT id, (x - x0) / coalesce(nullif(x1 - x0, 0), 1) AS sx, (y - y0) / coalesce(nullif(y1 - y0, 0), 1) AS sy
      FROM p, r),
q AS (SELECT probe_id, (px - x0) / coalesce(nullif(x1 - x0, 0), 1) AS px, (py - y0) / coalesce(nullif(y1 - y0, 0), 1) AS py
      FROM (VALUES (1, 100.0, 7.0), (2, 150.0, 5.0)) t(probe_id, px, py), r),
d AS (SELECT q.probe_id, s.id, sqrt(pow(s.sx - q.px, 2) + pow(s.sy - q.py, 2)) AS distance FROM s, q)
SELECT probe_id, id, distance, CAST(row_number() OVER (PARTITION BY probe_id ORDER BY distance, id) AS INTEGER) AS rank
FROM d WHERE distance <= 0.05
"""

TOP_AUTHORS_BOOKS_SQL = """
WITH g AS (SELECT movie_id, min(genre) AS genre FROM film_genres GROUP BY movie_id),
b AS (SELECT f.id, f.title AS name, f.production_company AS author, f.avg_rating AS rating,
             f.total_votes AS reviews, g.genre
      FROM films f LEFT JOIN g ON g.movie_id = f.id
      WHERE f.avg_rating IS NOT NULL AND f.production_company IS NOT NULL),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, rating, reviews, genre ORDER BY id) AS rn
                     FROM b) WHERE rn = 1),
s AS (SELECT *, CAST(CAST(rating AS DECIMAL(20,1)) * 1000 + reviews AS DECIMAL(20,1)) AS score FROM d),
a AS (SELECT author, CAST(sum(score) AS DECIMAL(20,1)) AS author_score FROM s GROUP BY author
      ORDER BY author_score DESC, author LIMIT 5),
r AS (SELECT a.author, a.author_score, s.id, substr(s.name, 1, 25) AS short_name, s.score,
             row_number() OVER (PARTITION BY a.author ORDER BY s.score DESC, s.id) AS book_rank
      FROM s JOIN a ON a.author = s.author)
SELECT author, author_score, id, short_name, score, CAST(book_rank AS INTEGER) AS book_rank FROM r WHERE book_rank <= 5
"""
