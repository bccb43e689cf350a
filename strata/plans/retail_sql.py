"""DuckDB statements that state what the retail queries return.

Each constant is a self-contained query over the raw tables registered as
views under their own names; tests run it beside the Spark job and compare.
Surrogate keys are numbered in natural-key order, as the jobs number them.
"""

_BASE = r"""
WITH tx AS (SELECT DISTINCT * FROM transactions),
lines AS (SELECT DISTINCT * FROM transaction_lines),
firstcat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY productid, producttype ORDER BY updated_at) AS rn
    FROM (SELECT DISTINCT * FROM catalog)) WHERE rn = 1),
priced AS (
  SELECT
    CAST(CASE WHEN l.kind = 'sale' THEN l.noofitems ELSE 0 END AS BIGINT) AS unitsold,
    CAST(CAST(CASE WHEN l.kind = 'sale' THEN c.productprice
                   WHEN l.rentaltype = 'D' THEN c.productpricedaily
                   WHEN l.rentaltype = 'W' THEN c.productpriceweekly END AS DECIMAL(18,2))
         * CAST(CASE WHEN l.kind = 'sale' THEN l.noofitems ELSE l.duration END AS DECIMAL(10,0))
         AS DECIMAL(18,2)) AS revenuegenerated,
    CASE WHEN l.kind = 'sale' THEN 'Sales' WHEN l.rentaltype = 'D' THEN 'RentalDaily'
         ELSE 'RentalWeekly' END AS revenuetype,
    l.tid, l.productid, t.customerid, t.storeid, t.tdate AS fulldate,
    CASE WHEN l.kind = 'sale' THEN 'Sales' ELSE 'Rental' END AS producttype
  FROM lines l
  JOIN tx t ON t.tid = l.tid AND t.kind = l.kind
  JOIN firstcat c ON c.productid = l.productid
                 AND c.producttype = CASE WHEN l.kind = 'sale' THEN 'Sales' ELSE 'Rental' END
  WHERE (l.kind = 'sale' AND c.productprice IS NOT NULL)
     OR (l.kind <> 'sale' AND ((l.rentaltype = 'D' AND c.productpricedaily IS NOT NULL)
                            OR (l.rentaltype = 'W' AND c.productpriceweekly IS NOT NULL)))),
cust AS (
  SELECT row_number() OVER (ORDER BY customerid) AS customerkey, customerid, customername, customerzip
  FROM (SELECT DISTINCT customerid, customername,
               regexp_replace(customerzip, '^\s+|\s+$', '', 'g') AS customerzip FROM shoppers)),
store AS (
  SELECT row_number() OVER (ORDER BY storeid) AS storekey, storeid, storezip, regionid, regionname
  FROM (SELECT DISTINCT storeid, storezip, regionid, regionname FROM outlets)),
prod AS (
  SELECT row_number() OVER (ORDER BY productid, producttype) AS productkey,
         productid, productname, producttype, vendorid, vendorname, categoryid, categoryname,
         CAST(CASE WHEN producttype = 'Sales' THEN productprice END AS DECIMAL(9,2)) AS productsalesprice,
         CAST(CASE WHEN producttype = 'Rental' THEN productpricedaily END AS DECIMAL(9,2)) AS productdailyrentalprice,
         CAST(CASE WHEN producttype = 'Rental' THEN productpriceweekly END AS DECIMAL(9,2)) AS productweeklyrentalprice
  FROM firstcat),
category AS (
  SELECT row_number() OVER (ORDER BY categoryid) AS product_cat_key, categoryid, categoryname
  FROM (SELECT categoryid, min(categoryname) AS categoryname FROM catalog GROUP BY categoryid)),
keyed AS (
  SELECT p.revenuegenerated, p.unitsold AS unitssold, p.tid, p.revenuetype,
         pr.productkey, c.customerkey, s.storekey,
         CAST(strftime(p.fulldate, '%Y%m%d') AS INTEGER) AS calendarkey,
         c.customerzip, s.storezip, pr.categoryid, pr.categoryname
  FROM priced p
  JOIN cust c ON c.customerid = p.customerid
  JOIN store s ON s.storeid = p.storeid
  JOIN prod pr ON pr.productid = p.productid AND pr.producttype = p.producttype)
"""

EXTRACT_RETAIL_LINES_SQL = _BASE + """
SELECT unitsold, revenuegenerated, revenuetype, tid, productid, customerid, storeid, fulldate FROM priced
"""

CUSTOMER_DIMENSION_SQL = _BASE + "SELECT * FROM cust"

STORE_DIMENSION_SQL = _BASE + "SELECT * FROM store"

PRODUCT_DIMENSION_SQL = _BASE + "SELECT * FROM prod"

CATEGORY_DIMENSION_SQL = _BASE + "SELECT * FROM category"

CALENDAR_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS calendarkey, CAST(d AS DATE) AS fulldate,
       strftime(d, '%m%Y') AS monthyear, CAST(year(d) AS INTEGER) AS year
FROM (SELECT unnest(generate_series(min(tdate), max(tdate), INTERVAL 1 DAY)) AS d FROM transactions)
"""

REVENUE_FACT_SQL = _BASE + """
SELECT revenuegenerated, unitssold, tid, revenuetype, productkey, customerkey, storekey, calendarkey
FROM keyed
"""

REVENUE_BY_CATEGORY_SQL = _BASE + """
SELECT k.calendarkey, k.customerkey, k.storekey, c.product_cat_key,
       CAST(sum(k.unitssold) AS BIGINT) AS totalunitsold,
       CAST(sum(k.revenuegenerated) AS DECIMAL(18,2)) AS totalrevenuegenerated
FROM keyed k JOIN category c ON c.categoryid = k.categoryid
GROUP BY ALL
"""

DAILY_STORE_SNAPSHOT_SQL = _BASE + """
SELECT calendarkey, storekey,
  CAST(sum(unitssold) AS BIGINT) AS totalunitsold,
  CAST(sum(revenuegenerated) AS DECIMAL(18,2)) AS totalrevenuegenerated,
  CAST(count(DISTINCT (tid, revenuetype = 'Sales')) AS BIGINT) AS totalnumberoftransaction,
  avg(CAST(revenuegenerated AS DOUBLE)) AS averagerevenuegenerated,
  CAST(coalesce(sum(CASE WHEN categoryname = 'Footwear' THEN revenuegenerated END), 0) AS DECIMAL(18,2))
    AS totalcategoryrevenue,
  CAST(count(DISTINCT CASE WHEN revenuegenerated > 100 THEN (tid, revenuetype = 'Sales') END) AS BIGINT)
    AS numberofhvtransaction,
  CAST(coalesce(sum(CASE WHEN substr(customerzip, 1, 2) = substr(storezip, 1, 2)
                         THEN revenuegenerated END), 0) AS DECIMAL(18,2)) AS totallocalrevenue
FROM keyed GROUP BY calendarkey, storekey
"""

KEY_INTEGRITY_REPORT_SQL = """
WITH sh AS (SELECT DISTINCT * FROM shoppers), o AS (SELECT DISTINCT * FROM outlets),
c AS (SELECT DISTINCT * FROM catalog), t AS (SELECT DISTINCT * FROM transactions),
l AS (SELECT DISTINCT * FROM transaction_lines)
SELECT 'shoppers' AS source_table, 'pk_null' AS "check", (SELECT count(*) FROM sh WHERE customerid IS NULL) AS violations
UNION ALL SELECT 'shoppers', 'pk_repeat', (SELECT count(*) FROM (SELECT customerid FROM sh WHERE customerid IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'outlets', 'pk_null', (SELECT count(*) FROM o WHERE storeid IS NULL)
UNION ALL SELECT 'outlets', 'pk_repeat', (SELECT count(*) FROM (SELECT storeid FROM o WHERE storeid IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'catalog', 'pk_null', (SELECT count(*) FROM c WHERE productid IS NULL OR producttype IS NULL)
UNION ALL SELECT 'catalog', 'pk_repeat', (SELECT count(*) FROM (SELECT productid, producttype FROM c WHERE productid IS NOT NULL AND producttype IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2))
UNION ALL SELECT 'transactions', 'pk_null', (SELECT count(*) FROM t WHERE tid IS NULL OR kind IS NULL)
UNION ALL SELECT 'transactions', 'pk_repeat', (SELECT count(*) FROM (SELECT tid, kind FROM t WHERE tid IS NOT NULL AND kind IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2))
UNION ALL SELECT 'transactions', 'fk_customer', (SELECT count(*) FROM t WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM shoppers WHERE customerid IS NOT NULL))
UNION ALL SELECT 'transactions', 'fk_store', (SELECT count(*) FROM t WHERE storeid IS NOT NULL AND storeid NOT IN (SELECT storeid FROM outlets WHERE storeid IS NOT NULL))
UNION ALL SELECT 'transaction_lines', 'fk_transaction', (SELECT count(*) FROM l WHERE tid IS NOT NULL AND kind IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transactions x WHERE x.tid = l.tid AND x.kind = l.kind))
UNION ALL SELECT 'transaction_lines', 'fk_product', (SELECT count(*) FROM l WHERE productid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog x WHERE x.productid = l.productid AND x.producttype = CASE WHEN l.kind = 'sale' THEN 'Sales' ELSE 'Rental' END))
"""
