"""DuckDB statement of the versions that the product history holds, without their keys."""

PRODUCT_VERSIONS_SQL = """
WITH attributes AS (
  SELECT DISTINCT productid, producttype, updated_at, productname, vendorid, vendorname, categoryid, categoryname,
         CASE WHEN producttype = 'Sales' THEN productprice END AS productsalesprice,
         CASE WHEN producttype = 'Rental' THEN productpricedaily END AS productdailyrentalprice,
         CASE WHEN producttype = 'Rental' THEN productpriceweekly END AS productweeklyrentalprice
  FROM catalog),
starts AS (
  SELECT * FROM attributes
  WINDOW w AS (PARTITION BY productid, producttype ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR
    (productname, vendorid, vendorname, categoryid, categoryname, productsalesprice, productdailyrentalprice, productweeklyrentalprice)
    IS DISTINCT FROM
    lag((productname, vendorid, vendorname, categoryid, categoryname, productsalesprice, productdailyrentalprice, productweeklyrentalprice)) OVER w)
SELECT productid, producttype, (row_number() OVER w)::INT AS version, productname, vendorid, vendorname, categoryid, categoryname,
       productsalesprice, productdailyrentalprice, productweeklyrentalprice, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY productid, producttype ORDER BY updated_at)
"""
