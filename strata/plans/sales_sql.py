"""DuckDB statements that state what the sales queries return."""

CUSTOMER_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT customerid, date_trunc('month', tdate)::DATE AS month FROM transactions WHERE customerid IS NOT NULL),
firsts AS (SELECT customerid, min(month) AS first_month FROM seen GROUP BY customerid),
sizes AS (SELECT first_month, count(*) AS customers FROM firsts GROUP BY first_month),
grid AS (
  SELECT first_month, customers, unnest(range(0, date_diff('month', first_month, (SELECT max(month) FROM seen)) + 1)) AS months_later FROM sizes),
active AS (
  SELECT first_month, date_diff('month', first_month, month) AS months_later, count(*) AS n
  FROM seen JOIN firsts USING (customerid) GROUP BY ALL)
SELECT first_month, months_later::INT AS months_later, customers, coalesce(n, 0) AS active_customers, coalesce(n, 0) / customers AS retention
FROM grid LEFT JOIN active USING (first_month, months_later)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT tid, productid FROM transaction_lines WHERE kind = 'sale' AND noofitems > 0),
held AS (SELECT productid, count(*) AS n FROM items GROUP BY productid),
pairs AS (
  SELECT a.productid, b.productid AS also_bought, count(*) AS baskets_together
  FROM items a JOIN items b ON a.tid = b.tid AND a.productid <> b.productid GROUP BY ALL HAVING count(*) >= 5)
SELECT p.productid, also_bought, baskets_together, baskets_together / x.n AS confidence,
       (baskets_together / x.n) / (y.n / (SELECT count(DISTINCT tid) FROM items)) AS lift
FROM pairs p JOIN held x ON x.productid = p.productid JOIN held y ON y.productid = also_bought
"""

# Looks up each line's price on its day one by one.
RESTATED_REVENUE_SQL = """
WITH tx AS (SELECT DISTINCT tid, kind, tdate FROM transactions),
cat AS (SELECT DISTINCT * FROM catalog),
lines AS (
  SELECT l.productid, CASE WHEN kind = 'sale' THEN 'Sales' ELSE 'Rental' END AS producttype, tdate,
         CASE WHEN kind = 'sale' THEN 'S' ELSE rentaltype END AS pricekind,
         CASE WHEN kind = 'sale' THEN noofitems ELSE duration END AS quantity
  FROM (SELECT DISTINCT * FROM transaction_lines) l JOIN tx USING (tid, kind)),
prices AS (
  SELECT productid, producttype, updated_at, 'S' AS pricekind, productprice AS price FROM cat WHERE producttype = 'Sales'
  UNION ALL SELECT productid, producttype, updated_at, 'D', productpricedaily FROM cat WHERE producttype = 'Rental'
  UNION ALL SELECT productid, producttype, updated_at, 'W', productpriceweekly FROM cat WHERE producttype = 'Rental'),
firsts AS (SELECT productid, producttype, pricekind, arg_min_null(price, updated_at) AS first_price FROM prices GROUP BY ALL),
both_prices AS (
  SELECT l.productid, l.producttype, quantity, first_price, coalesce(p.price, first_price) AS price
  FROM (SELECT l.*, first_price FROM lines l JOIN firsts USING (productid, producttype, pricekind)
        WHERE first_price IS NOT NULL AND quantity IS NOT NULL) l
  ASOF LEFT JOIN (SELECT *, updated_at::DATE AS day
                  FROM prices WHERE price IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY productid, producttype, pricekind, updated_at::DATE ORDER BY updated_at DESC) = 1) p
  ON l.productid = p.productid AND l.producttype = p.producttype AND l.pricekind = p.pricekind AND l.tdate >= p.day)
SELECT productid, producttype, count(*) AS line_count, sum(first_price * quantity)::DECIMAL(18,2) AS first_revenue,
       sum(price * quantity)::DECIMAL(18,2) AS restated_revenue, sum((price - first_price) * quantity)::DECIMAL(18,2) AS difference
FROM both_prices GROUP BY ALL
"""
