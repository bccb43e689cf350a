"""DuckDB statements that state what the weather queries return."""

from strata.plans.weather import DIRECTIONS, NUMERIC

_CLEAN_COLS = ", ".join(
    f"CASE WHEN isnan({c}) OR lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"
    for c in NUMERIC)

_W = f"""
WITH w AS (SELECT obs_date, location, {_CLEAN_COLS}, {", ".join(DIRECTIONS)}, raintoday, raintomorrow
           FROM (SELECT DISTINCT * FROM weather_obs))
"""

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in
                         ["obs_date", "location", *NUMERIC, *DIRECTIONS, "raintoday", "raintomorrow"])

_INPUTS = _W + f""",
inp AS (
  SELECT obs_date, location,
    CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'Summer' WHEN month(obs_date) IN (3, 4, 5) THEN 'Autumn'
         WHEN month(obs_date) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season,
    {", ".join(NUMERIC)}, {", ".join(DIRECTIONS)}, raintoday AS rainyesterday, raintomorrow AS raintoday
  FROM w WHERE location IN ('Coolabri', 'Marrindale', 'Tarwick Bay') AND {_NOT_NULL}),
scored AS (SELECT CAST(raintoday = 'Yes' AS INTEGER) AS label, humidity3pm / 100 AS score FROM inp)
"""

RAINFALL_INPUTS_SQL = _INPUTS + "SELECT * FROM inp"

RAIN_SHARE_BY_LOCATION_SQL = _W + """
SELECT location, raintomorrow, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM w WHERE raintomorrow IS NOT NULL GROUP BY location, raintomorrow
"""

_LONG = _W + f""",
long AS (UNPIVOT (SELECT {", ".join(NUMERIC)} FROM w) ON {", ".join(NUMERIC)}
         INTO NAME column_name VALUE value)
"""

WEATHER_DESCRIBE_SQL = _W + ", names AS (SELECT unnest([" + ", ".join(f"'{c}'" for c in NUMERIC) + \
    "]) AS column_name), long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM w" for c in NUMERIC) + """)
SELECT n.column_name, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM names n LEFT JOIN long l ON l.column_name = n.column_name GROUP BY n.column_name
"""

WEATHER_CORRELATION_SQL = _W + ", pairs AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS rows, regr_sxy({b}, {a}) AS sxy, "
    f"regr_sxx({b}, {a}) AS sxx, regr_syy({b}, {a}) AS syy FROM w"
    for a in NUMERIC for b in NUMERIC) + """)
SELECT col_a, col_b, CAST(rows AS BIGINT) AS rows,
       CASE WHEN rows >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM pairs
"""

_FIT = "obs_date <= DATE '2015-12-31'"

MINMAX_SCALE_SQL = _W + f""",
s AS (SELECT min(maxtemp) a1, max(maxtemp) b1, min(humidity3pm) a2, max(humidity3pm) b2,
             min(pressure3pm) a3, max(pressure3pm) b3 FROM w WHERE {_FIT})
SELECT obs_date, location,
  CASE WHEN maxtemp IS NULL THEN NULL WHEN b1 = a1 THEN 0.0 ELSE (maxtemp - a1) / (b1 - a1) END AS maxtemp,
  CASE WHEN humidity3pm IS NULL THEN NULL WHEN b2 = a2 THEN 0.0 ELSE (humidity3pm - a2) / (b2 - a2) END AS humidity3pm,
  CASE WHEN pressure3pm IS NULL THEN NULL WHEN b3 = a3 THEN 0.0 ELSE (pressure3pm - a3) / (b3 - a3) END AS pressure3pm
FROM w, s
"""

STANDARD_SCALE_SQL = _W + f""",
s AS (SELECT avg(maxtemp) a1, stddev_pop(maxtemp) b1, avg(humidity3pm) a2, stddev_pop(humidity3pm) b2,
             avg(pressure3pm) a3, stddev_pop(pressure3pm) b3 FROM w WHERE {_FIT})
SELECT obs_date, location,
  CASE WHEN maxtemp IS NULL THEN NULL WHEN b1 = 0 THEN 0.0 ELSE (maxtemp - a1) / b1 END AS maxtemp,
  CASE WHEN humidity3pm IS NULL THEN NULL WHEN b2 = 0 THEN 0.0 ELSE (humidity3pm - a2) / b2 END AS humidity3pm,
  CASE WHEN pressure3pm IS NULL THEN NULL WHEN b3 = 0 THEN 0.0 ELSE (pressure3pm - a3) / b3 END AS pressure3pm
FROM w, s
"""

ONE_HOT_FITTED_SQL = _W + f""",
lv AS (SELECT coalesce(list(DISTINCT windgustdir ORDER BY windgustdir) FILTER (WHERE windgustdir IS NOT NULL),
                       []::VARCHAR[]) AS levels FROM w WHERE {_FIT})
SELECT obs_date, location, levels,
       list_transform(levels, lambda x: CASE WHEN x = windgustdir THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS onehot
FROM w, lv
"""

IMPUTE_MEAN_SQL = _W + """
SELECT obs_date, location, coalesce(pressure3pm, (SELECT avg(pressure3pm) FROM w)) AS pressure3pm FROM w
"""

BOX_STATS_SQL = _W + """,
q AS (SELECT location, quantile_cont(maxtemp, 0.25) AS q1, quantile_cont(maxtemp, 0.5) AS median,
             quantile_cont(maxtemp, 0.75) AS q3 FROM w WHERE maxtemp IS NOT NULL GROUP BY location)
SELECT q.location, q1, median, q3,
  min(maxtemp) FILTER (WHERE maxtemp >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(maxtemp) FILTER (WHERE maxtemp <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE maxtemp < q1 - 1.5 * (q3 - q1) OR maxtemp > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN w ON w.location = q.location AND w.maxtemp IS NOT NULL
GROUP BY q.location, q1, median, q3
"""

RAIN_CONFUSION_MATRIX_SQL = _INPUTS + """
SELECT a.actual, p.predicted, count(s.label) AS rows
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN scored s ON s.label = a.actual AND CAST(s.score > 0.5 AS INTEGER) = p.predicted
GROUP BY a.actual, p.predicted
"""

RAIN_CLASSIFICATION_REPORT_SQL = _INPUTS + """,
c AS (SELECT count_if(label = 0 AND score <= 0.5) c00, count_if(label = 0 AND score > 0.5) c01,
             count_if(label = 1 AND score <= 0.5) c10, count_if(label = 1 AND score > 0.5) c11 FROM scored),
m AS (SELECT *,
  coalesce(CASE WHEN c00 + c10 > 0 THEN c00 / (c00 + c10) END, 0.0) AS p0,
  coalesce(CASE WHEN c01 + c11 > 0 THEN c11 / (c01 + c11) END, 0.0) AS p1,
  coalesce(CASE WHEN c00 + c01 > 0 THEN c00 / (c00 + c01) END, 0.0) AS r0,
  coalesce(CASE WHEN c10 + c11 > 0 THEN c11 / (c10 + c11) END, 0.0) AS r1,
  c00 + c01 AS s0, c10 + c11 AS s1 FROM c),
f AS (SELECT *, coalesce(CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) END, 0.0) AS f0,
                coalesce(CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) END, 0.0) AS f1,
                s0 + s1 AS n FROM m)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce(CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n END, 0.0),
  coalesce(CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n END, 0.0),
  coalesce(CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n END, 0.0), n FROM f
UNION ALL SELECT 'accuracy', coalesce(CASE WHEN n > 0 THEN (c00 + c11) / n END, 0.0),
  coalesce(CASE WHEN n > 0 THEN (c00 + c11) / n END, 0.0),
  coalesce(CASE WHEN n > 0 THEN (c00 + c11) / n END, 0.0), n FROM f
"""

RAIN_ROC_CURVE_SQL = _INPUTS + """,
t AS (SELECT count_if(label = 1) AS P, count_if(label = 0) AS N FROM scored),
per AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored
        WHERE score IS NOT NULL GROUP BY score)
SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT score, CASE WHEN N > 0 THEN sum(neg) OVER (ORDER BY score DESC) / N END,
       CASE WHEN P > 0 THEN sum(pos) OVER (ORDER BY score DESC) / P END
FROM per, t
"""

RAIN_ROC_AUC_SQL = _INPUTS + """,
per AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scored
        WHERE score IS NOT NULL GROUP BY score),
b AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM per)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
FROM b
"""

RAIN_THRESHOLD_SWEEP_SQL = _INPUTS + """,
cuts AS (SELECT unnest([0.5, 0.51, 0.52, 0.53, 0.54, 0.55, 0.56, 0.57, 0.58, 0.59]::DOUBLE[]) AS cutoff)
SELECT cutoff,
  CASE WHEN count(label) > 0 THEN count_if(CAST(score > cutoff AS INTEGER) = label) / count(label) END AS accuracy,
  CASE WHEN count_if(label = 1) > 0 THEN count_if(label = 1 AND score > cutoff) / count_if(label = 1) END
    AS sensitivity,
  CASE WHEN count_if(label = 0) > 0 THEN count_if(label = 0 AND NOT score > cutoff) / count_if(label = 0) END
    AS specificity
FROM cuts LEFT JOIN scored ON true GROUP BY cutoff
"""

_MEASURES = ("mintemp", "maxtemp", "rainfall", "evaporation", "sunshine", "windgustspeed", "windspeed9am", "windspeed3pm", "humidity9am",
             "humidity3pm", "pressure9am", "pressure3pm", "cloud9am", "cloud3pm", "temp9am", "temp3pm")
_TEXTS = ("windgustdir", "winddir9am", "winddir3pm", "raintoday", "raintomorrow")
STATION_FIRST_READINGS_SQL = f"""
SELECT location, {', '.join(f"arg_min({c}, obs_date) FILTER (NOT isnan({c})) AS {c}" for c in _MEASURES)},
       {', '.join(f"arg_min({c}, obs_date) FILTER ({c} IS NOT NULL) AS {c}" for c in _TEXTS)}
FROM weather_obs GROUP BY location
"""
