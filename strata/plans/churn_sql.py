"""DuckDB statements that state what the churn preparation queries return."""

from strata.plans.churn import MONTHS

SUBSCRIBER_COLUMNS = (
    ["mobile_number", "circle_id"]
    + [f"{c}_{m}" for m in MONTHS for c in (
        "arpu", "total_rech_num", "total_rech_amt", "total_rech_data", "max_rech_data", "av_rech_amt_data",
        "total_ic_mou", "total_og_mou", "vol_2g_mb", "vol_3g_mb", "date_of_last_rech", "date_of_last_rech_data")]
    + ["aon", "sep_vbc_3g"])

_TEXT = {f"date_of_last_rech_{m}" for m in MONTHS} | {f"date_of_last_rech_data_{m}" for m in MONTHS}

DROP_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name FROM subscribers HAVING count(DISTINCT {c}) = 1" for c in SUBSCRIBER_COLUMNS)


def _missing(c: str) -> str:
    if c in _TEXT or c in ("mobile_number", "circle_id", "aon") or "rech_num" in c or "rech_amt_" in c \
            and "av_" not in c:
        return f"{c} IS NULL"
    return f"({c} IS NULL OR isnan({c}) OR lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({_missing(c)}) AS nulls, "
    f"100.0 * count_if({_missing(c)}) / count(*) AS null_pct, "
    f"count_if({_missing(c)}) / count(*) > 0.5 AS flagged FROM subscribers" for c in SUBSCRIBER_COLUMNS)

_RULED_COLS = []
for _m in MONTHS:
    _t = (f"CASE WHEN date_of_last_rech_data_{_m} IS NULL AND total_rech_data_{_m} IS NULL THEN 0.0 "
          f"ELSE total_rech_data_{_m} END")
    _RULED_COLS.append(f"{_t} AS total_rech_data_{_m}")
    _RULED_COLS.append(f"CASE WHEN date_of_last_rech_data_{_m} IS NULL AND total_rech_data_{_m} IS NULL THEN 0.0 "
                       f"ELSE max_rech_data_{_m} END AS max_rech_data_{_m}")
    _RULED_COLS.append(f"CASE WHEN ({_t}) = 0 AND av_rech_amt_data_{_m} IS NULL THEN 0.0 "
                       f"ELSE av_rech_amt_data_{_m} END AS av_rech_amt_data_{_m}")

_RULED = f"""
WITH d AS (SELECT DISTINCT * FROM subscribers),
r AS (SELECT * REPLACE ({", ".join(_RULED_COLS)}) FROM d),
s AS (SELECT *, ((av_rech_amt_data_6 * total_rech_data_6 + total_rech_amt_6)
               + (av_rech_amt_data_7 * total_rech_data_7 + total_rech_amt_7)) / 2 AS avg_spend FROM r),
c AS (SELECT * FROM s WHERE avg_spend >= (SELECT quantile_cont(avg_spend, 0.7) FROM s)),
lab AS (SELECT *, CASE WHEN coalesce(total_ic_mou_9, 0) + coalesce(total_og_mou_9, 0) + coalesce(vol_2g_mb_9, 0)
                          + coalesce(vol_3g_mb_9, 0) = 0 THEN 1 ELSE 0 END AS churn,
               round_even(aon / 30, 0) AS tenure FROM c)
"""

IMPUTE_BY_RULE_SQL = _RULED + "SELECT mobile_number, " + ", ".join(
    f"CAST({c}_{m} AS DOUBLE) AS {c}_{m}" for m in MONTHS
    for c in ("total_rech_data", "max_rech_data", "av_rech_amt_data")) + " FROM r"

HIGH_VALUE_COHORT_SQL = _RULED + "SELECT mobile_number, avg_spend FROM c"

LABEL_INACTIVITY_SQL = _RULED + "SELECT mobile_number, CAST(churn AS INTEGER) AS churn FROM lab"

CHURN_BY_TENURE_BAND_SQL = _RULED + """
SELECT CASE WHEN tenure > 0 AND tenure <= 6 THEN '0-6 Months' WHEN tenure > 6 AND tenure <= 12 THEN '6-12 Months'
            WHEN tenure > 12 AND tenure <= 24 THEN '1-2 Yrs' WHEN tenure > 24 AND tenure <= 60 THEN '2-5 Yrs'
            WHEN tenure > 60 THEN '5 Yrs and above' END AS tenure_range,
       count(*) AS subscribers, CAST(sum(churn) AS BIGINT) AS churners, sum(churn) / count(*) AS churn_rate
FROM lab GROUP BY 1
"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT arpu_6 AS x FROM (SELECT DISTINCT * FROM subscribers) WHERE arpu_6 IS NOT NULL),
s AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n, (max(x) - min(x)) / 20 AS w FROM v),
b AS (SELECT least(CAST(floor((x - mn) / w) AS INTEGER) + 1, 20) AS bin FROM v, s),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT g.bin, mn + (g.bin - 1) * w AS lo, CASE WHEN g.bin = 20 THEN mx ELSE mn + g.bin * w END AS hi,
       count(b.bin) AS rows, count(b.bin) / (n * w) AS density
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, mn, mx, w, n
"""

_MONTH = """
SELECT mobile_number, {m} AS month, arpu_{m} AS arpu, total_rech_num_{m} AS total_rech_num, total_rech_amt_{m} AS total_rech_amt,
       total_rech_data_{m} AS total_rech_data, max_rech_data_{m} AS max_rech_data, av_rech_amt_data_{m} AS av_rech_amt_data,
       total_ic_mou_{m} AS total_ic_mou, total_og_mou_{m} AS total_og_mou, vol_2g_mb_{m} AS vol_2g_mb, vol_3g_mb_{m} AS vol_3g_mb,
       try_strptime(date_of_last_rech_{m}, '%m/%d/%Y')::DATE AS date_of_last_rech,
       try_strptime(date_of_last_rech_data_{m}, '%m/%d/%Y')::DATE AS date_of_last_rech_data
FROM (SELECT DISTINCT * FROM subscribers)
"""
SUBSCRIBER_MONTHS_SQL = "UNION ALL".join(_MONTH.format(m=m) for m in (6, 7, 8, 9))
