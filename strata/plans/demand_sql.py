"""DuckDB statement of the daily demand table."""

DEMAND_DAYS_SQL = """
WITH tx AS (SELECT DISTINCT tid, kind, tdate FROM transactions),
l AS (SELECT DISTINCT * FROM transaction_lines),
d AS (SELECT l.*, tx.tdate FROM l JOIN tx ON tx.tid = l.tid AND tx.kind = l.kind),
g AS (SELECT tdate, count_if(kind = 'sale') AS sale_lines,
             avg(CASE WHEN kind = 'rental' THEN duration END) AS avg_duration,
             CASE WHEN count_if(kind = 'rental' AND rentaltype IS NOT NULL) > 0 THEN
               count_if(kind = 'rental' AND rentaltype = 'W') / count_if(kind = 'rental' AND rentaltype IS NOT NULL)
             END AS weekly_share,
             count_if(kind = 'rental') AS cnt
      FROM d GROUP BY tdate)
SELECT tdate AS dteday,
  CAST(CASE WHEN month(tdate) IN (3, 4, 5) THEN 1 WHEN month(tdate) IN (6, 7, 8) THEN 2
            WHEN month(tdate) IN (9, 10, 11) THEN 3 ELSE 4 END AS INTEGER) AS season,
  CAST(year(tdate) - 2023 AS INTEGER) AS yr, CAST(month(tdate) AS INTEGER) AS mnth,
  CAST(dayofweek(tdate) AS INTEGER) AS weekday,
  CAST(CASE WHEN dayofweek(tdate) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS INTEGER) AS workingday,
  sale_lines, avg_duration, weekly_share, cnt
FROM g WHERE cnt > 0
"""
