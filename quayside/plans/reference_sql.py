"""Reference SQL (DuckDB dialect) for jobs whose result can be stated exactly.

Each constant computes, straight from the landed tables registered as views under
their own names, what the job of the same name returns. Tests run them in DuckDB
and compare with the Spark jobs. Where a job keeps "any" of several tied rows, the
SQL breaks ties exactly as the library does: latest date first, then every other
column ascending with NULLs first.
"""

from __future__ import annotations

# Conformed orders of both stores, the latest version per order key, with flags.
_ORDERS = """
ord_raw AS (
  SELECT OrderID, CustomerID, OrderDate, ShipDate, Status, TotalAmount, PaymentMethod,
         ShippingAddress, InsertDate, ModifiedDate, 'store-a' AS datasource FROM a_orders
  UNION ALL
  SELECT OrdID, CustID, OrdDate, ShipDt, OrdStatus, GrandTotal, PayMode, ShipAddr, CreateDt,
         UpdateDt, 'store-b' FROM b_order_log),
ord_keyed AS (SELECT *, concat_ws('-', OrderID, datasource) AS order_key FROM ord_raw),
ord AS (
  SELECT * EXCLUDE (rn), concat_ws('-', CustomerID, datasource) AS FK_CustomerKey,
         (OrderID IS NULL OR trim(OrderID, ' ') = '' OR CustomerID IS NULL
          OR trim(CustomerID, ' ') = '' OR OrderDate IS NULL) AS is_quarantined
  FROM (SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY
          ModifiedDate DESC NULLS LAST, OrderID NULLS FIRST, CustomerID NULLS FIRST,
          OrderDate NULLS FIRST, ShipDate NULLS FIRST, Status NULLS FIRST,
          TotalAmount NULLS FIRST, PaymentMethod NULLS FIRST, ShippingAddress NULLS FIRST,
          InsertDate NULLS FIRST, datasource NULLS FIRST) AS rn
        FROM ord_keyed) WHERE rn = 1)"""

# Conformed order lines of both stores (never deduplicated), with flags.
_LINES = """
line_raw AS (
  SELECT OrderItemID, OrderID, ProductID, Quantity, UnitPrice, LineTotal, InsertDate,
         'store-a' AS datasource FROM a_order_items
  UNION ALL
  SELECT DetailID, OrdID, ProdID, Qty, Price, Amount, CreateDt, 'store-b' FROM b_order_details),
line AS (
  SELECT *, concat_ws('-', OrderItemID, datasource) AS order_item_key,
         concat_ws('-', OrderID, datasource) AS FK_OrderKey,
         concat_ws('-', ProductID, datasource) AS FK_ProductKey,
         (OrderItemID IS NULL OR trim(OrderItemID, ' ') = '' OR OrderID IS NULL
          OR trim(OrderID, ' ') = '' OR ProductID IS NULL OR trim(ProductID, ' ') = ''
          OR Quantity IS NULL OR Quantity <= 0) AS is_quarantined
  FROM line_raw)"""

# The order-line fact with calendar attributes of the order date.
_FACT = """
fact AS (
  SELECT l.order_item_key, o.order_key, o.FK_CustomerKey, l.FK_ProductKey, l.Quantity,
         l.LineTotal, o.TotalAmount AS OrderTotalAmount, o.PaymentMethod, o.datasource,
         o.OrderDate
  FROM line l JOIN ord o ON l.FK_OrderKey = o.order_key
  WHERE NOT l.is_quarantined AND NOT o.is_quarantined),
cal_fact AS (
  SELECT *, year(OrderDate) AS year, month(OrderDate) AS month_number,
         strftime(OrderDate, '%B') AS month_name, quarter(OrderDate) AS quarter,
         dayofweek(OrderDate) IN (0, 6) AS is_weekend
  FROM fact WHERE OrderDate BETWEEN DATE '2023-01-01' AND DATE '2026-12-31')"""


def _title(col: str) -> str:
    """Spark's initcap(trim(col)) in DuckDB: lower-case, then capitalize after spaces."""
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(lower(trim({col}, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END")


# Current, clean products as the product dimension holds them.
_PRODUCTS = f"""
prod_raw AS (
  SELECT ProductID, ProductName, Category, SubCategory, Price, StockQty, Supplier,
         CreatedDate, ModifiedDate, 'store-a' AS datasource FROM a_products
  UNION ALL
  SELECT ProdID, ProdName, Cat, SubCat, ListPrice, AvailableQty, VendorName, CreateDt,
         UpdateDt, 'store-b' FROM b_product_catalog),
prod_std AS (
  SELECT ProductID, {_title('ProductName')} AS ProductName, {_title('Category')} AS Category,
         {_title('SubCategory')} AS SubCategory, Price, StockQty, Supplier, CreatedDate,
         ModifiedDate, datasource, concat_ws('-', ProductID, datasource) AS product_key
  FROM prod_raw),
dim_product AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY
          ModifiedDate DESC NULLS LAST, ProductID NULLS FIRST, ProductName NULLS FIRST,
          Category NULLS FIRST, SubCategory NULLS FIRST, Price NULLS FIRST,
          StockQty NULLS FIRST, Supplier NULLS FIRST, CreatedDate NULLS FIRST,
          datasource NULLS FIRST) AS rn FROM prod_std)
  WHERE rn = 1 AND NOT (ProductID IS NULL OR trim(ProductID, ' ') = '' OR ProductName IS NULL
        OR trim(ProductName, ' ') = '' OR Price IS NULL OR Price <= 0))"""

# Current, clean customers as the customer dimension holds them.
_CUSTOMERS = f"""
cust_raw AS (
  SELECT CustomerID, FirstName, LastName, Email, Phone, Address, City, State, ZipCode,
         CreatedDate, ModifiedDate, 'store-a' AS datasource FROM a_customers
  UNION ALL
  SELECT CustID, FName, LName, EmailAddr, PhoneNum, Street, Town, Region, PostalCode,
         CreateDt, UpdateDt, 'store-b' FROM b_customer_info),
cust_std AS (
  SELECT CustomerID, {_title('FirstName')} AS FirstName, {_title('LastName')} AS LastName,
         Email, Phone, Address, {_title('City')} AS City, State, ZipCode, CreatedDate,
         ModifiedDate, datasource, concat_ws('-', CustomerID, datasource) AS customer_key
  FROM cust_raw),
dim_customer AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY
          ModifiedDate DESC NULLS LAST, CustomerID NULLS FIRST, FirstName NULLS FIRST,
          LastName NULLS FIRST, Email NULLS FIRST, Phone NULLS FIRST, Address NULLS FIRST,
          City NULLS FIRST, State NULLS FIRST, ZipCode NULLS FIRST, CreatedDate NULLS FIRST,
          datasource NULLS FIRST) AS rn FROM cust_std)
  WHERE rn = 1 AND NOT (CustomerID IS NULL OR trim(CustomerID, ' ') = '' OR Email IS NULL
        OR trim(Email, ' ') = '' OR FirstName IS NULL OR trim(FirstName, ' ') = ''))"""

_GOLD = f"WITH {_ORDERS},{_LINES},{_FACT}"

MONTHLY_REVENUE_SQL = _GOLD + """
SELECT year, month_name, count(DISTINCT order_key) AS total_orders,
       round(sum(LineTotal), 2) AS total_revenue
FROM cal_fact GROUP BY year, month_number, month_name ORDER BY year, month_number"""

TOP_PRODUCTS_SQL = _GOLD + "," + _PRODUCTS + """
SELECT p.ProductName, p.Category, sum(f.Quantity) AS qty_sold,
       round(sum(f.LineTotal), 2) AS revenue
FROM fact f JOIN dim_product p ON f.FK_ProductKey = p.product_key
GROUP BY p.ProductName, p.Category
ORDER BY revenue DESC, p.ProductName, p.Category LIMIT 10"""

CUSTOMER_LIFETIME_VALUE_SQL = _GOLD + "," + _CUSTOMERS + """
SELECT c.customer_key, c.FirstName || ' ' || c.LastName AS name, c.State,
       count(DISTINCT f.order_key) AS orders, round(sum(f.LineTotal), 2) AS clv
FROM fact f JOIN dim_customer c ON f.FK_CustomerKey = c.customer_key
GROUP BY c.customer_key, c.FirstName, c.LastName, c.State
ORDER BY clv DESC, c.customer_key LIMIT 20"""

CATEGORY_QUARTERLY_REVENUE_SQL = _GOLD + "," + _PRODUCTS + """
SELECT p.Category, f.year, 'FQ' || f.quarter AS fiscal_quarter,
       round(sum(f.LineTotal), 2) AS revenue
FROM cal_fact f JOIN dim_product p ON f.FK_ProductKey = p.product_key
GROUP BY p.Category, f.year, f.quarter ORDER BY f.year, fiscal_quarter, p.Category"""

# The line-weighted average is rounded as Spark does: to 6 places, then to 2, half up,
# computed in integer cents so no binary fraction is involved.
PAYMENT_METHOD_ANALYSIS_SQL = _GOLD + """
, pm AS (
  SELECT PaymentMethod, count(DISTINCT order_key) AS orders,
         CAST(round(sum(OrderTotalAmount) * 100) AS HUGEINT) AS cents, count(*) AS n
  FROM fact GROUP BY PaymentMethod)
SELECT PaymentMethod, orders,
       CAST(((((cents * 10000 * 2 + n) // (2 * n)) * 2 + 10000) // 20000) / 100.0
            AS DECIMAL(13,2)) AS avg_order_value
FROM pm ORDER BY orders DESC, PaymentMethod"""

STORE_COMPARISON_SQL = _GOLD + """
SELECT datasource, year, round(sum(LineTotal), 2) AS revenue
FROM cal_fact GROUP BY datasource, year ORDER BY year, datasource"""

WEEKEND_VS_WEEKDAY_SQL = _GOLD + """
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(DISTINCT order_key) AS orders, round(sum(LineTotal), 2) AS revenue
FROM cal_fact GROUP BY 1"""

MONTHLY_REVENUE_FROM_SOURCES_SQL = MONTHLY_REVENUE_SQL

ORDER_TOTAL_RECONCILIATION_SQL = _GOLD + """
SELECT order_key, max(OrderTotalAmount) AS TotalAmount, sum(LineTotal) AS lines_total,
       max(OrderTotalAmount) - sum(LineTotal) AS difference
FROM fact GROUP BY order_key"""

EXTRACT_FULL_SQL = "SELECT *, 'store-a' AS datasource FROM a_order_items"

WATERMARK_LOOKUP_SQL = """
WITH specs(datasource, tablename) AS (VALUES
  ('store-a', 'dbo.customers'), ('store-a', 'dbo.products'), ('store-a', 'dbo.orders'),
  ('store-a', 'dbo.order_items'), ('store-b', 'dbo.customer_info'),
  ('store-b', 'dbo.product_catalog'), ('store-b', 'dbo.order_log'),
  ('store-b', 'dbo.order_details')),
latest AS (SELECT data_source, tablename, max(loaddate) AS loaddate FROM load_log
           GROUP BY data_source, tablename)
SELECT s.datasource, s.tablename,
       coalesce(CAST(l.loaddate AT TIME ZONE 'UTC' AS DATE), DATE '1900-01-01')
         AS last_fetched_date
FROM specs s LEFT JOIN latest l ON s.datasource = l.data_source AND s.tablename = l.tablename"""

EXTRACT_INCREMENTAL_SQL = """
WITH since AS (
  SELECT coalesce(CAST(max(loaddate) AT TIME ZONE 'UTC' AS DATE), DATE '1900-01-01') AS d
  FROM load_log WHERE data_source = 'store-b' AND tablename = 'dbo.order_log')
SELECT b.*, 'store-b' AS datasource FROM b_order_log b, since WHERE b.UpdateDt >= since.d"""

LOAD_HISTORY_SQL = "SELECT * FROM load_log ORDER BY loaddate DESC"

CDM_RENAME_SQL = """
SELECT CustID AS CustomerID, FName AS FirstName, LName AS LastName, EmailAddr AS Email,
       PhoneNum AS Phone, Street AS Address, Town AS City, Region AS State,
       PostalCode AS ZipCode, CreateDt AS CreatedDate, UpdateDt AS ModifiedDate
FROM b_customer_info"""

SURROGATE_KEY_SQL = """
SELECT OrderID, 'store-a' AS datasource, concat_ws('-', OrderID, 'store-a') AS order_key
FROM a_orders
UNION ALL
SELECT OrdID, 'store-b', concat_ws('-', OrdID, 'store-b') FROM b_order_log"""

DROP_COLUMNS_SQL = """
SELECT CustomerID, FirstName, LastName, Address, City, State, ZipCode, CreatedDate,
       ModifiedDate FROM a_customers"""

UNION_SOURCES_SQL = """
SELECT *, 'store-a' AS datasource FROM a_customers
UNION ALL
SELECT CustID, FName, LName, EmailAddr, PhoneNum, Street, Town, Region, PostalCode, CreateDt,
       UpdateDt, 'store-b' FROM b_customer_info"""

QUARANTINE_REQUIRED_SQL = """
SELECT *, (ReviewID IS NULL OR trim(ReviewID, ' ') = '' OR ProductID IS NULL
           OR trim(ProductID, ' ') = '' OR CustomerID IS NULL OR trim(CustomerID, ' ') = ''
           OR Rating IS NULL OR trim(Rating, ' ') = '') AS is_quarantined
FROM review_landing"""

QUARANTINE_RULES_SQL = """
SELECT *, (ProductID IS NULL OR trim(ProductID, ' ') = '' OR ProductName IS NULL
           OR trim(ProductName, ' ') = '' OR Price IS NULL OR Price <= 0) AS is_quarantined
FROM a_products"""

DUPLICATE_ITEM_LINES_SQL = """
WITH lines AS (
  SELECT *, 'store-a' AS datasource FROM a_order_items
  UNION ALL
  SELECT DetailID, OrdID, ProdID, Qty, Price, DiscountPct / 100, Amount, CreateDt, 'store-b'
  FROM b_order_details),
whole AS (SELECT *, count(*) AS n FROM lines GROUP BY ALL)
SELECT datasource, OrderItemID, sum(n) AS copies, count(*) AS distinct_rows
FROM whole GROUP BY datasource, OrderItemID HAVING sum(n) > 1"""

ORPHAN_FOREIGN_KEYS_SQL = f"""
WITH {_ORDERS},{_LINES},
products AS (SELECT concat_ws('-', ProductID, 'store-a') AS k FROM a_products
             UNION ALL SELECT concat_ws('-', ProdID, 'store-b') FROM b_product_catalog),
customers AS (SELECT concat_ws('-', CustomerID, 'store-a') AS k FROM a_customers
              UNION ALL SELECT concat_ws('-', CustID, 'store-b') FROM b_customer_info)
SELECT 'item_order' AS check_name, count(*) AS orphan_rows,
       count(DISTINCT FK_OrderKey) AS orphan_keys
FROM line WHERE FK_OrderKey NOT IN (SELECT order_key FROM ord)
UNION ALL
SELECT 'item_product', count(*), count(DISTINCT FK_ProductKey) FROM line
WHERE FK_ProductKey NOT IN (SELECT k FROM products)
UNION ALL
SELECT 'order_customer', count(*), count(DISTINCT FK_CustomerKey) FROM ord
WHERE FK_CustomerKey NOT IN (SELECT k FROM customers)"""


# ---- two runs of silver: run 1 over rows dated up to 2025-01-01, run 2 from it on ----
def _latest(std: str, key: str, order_cols: str, where: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY ModifiedDate DESC NULLS LAST, {order_cols}) AS rn FROM {std} "
            f"WHERE {where}) WHERE rn = 1")


_CUST_ORDER = ("CustomerID NULLS FIRST, FirstName NULLS FIRST, LastName NULLS FIRST, "
               "Email NULLS FIRST, Phone NULLS FIRST, Address NULLS FIRST, City NULLS FIRST, "
               "State NULLS FIRST, ZipCode NULLS FIRST, CreatedDate NULLS FIRST, "
               "datasource NULLS FIRST")
_CUST_TRACKED = ["FirstName", "LastName", "Email", "Phone", "Address", "City", "State",
                 "ZipCode"]
_CUST_FLAG = ("(CustomerID IS NULL OR trim(CustomerID, ' ') = '' OR Email IS NULL "
              "OR trim(Email, ' ') = '' OR FirstName IS NULL OR trim(FirstName, ' ') = '')")


def _changed(cols: list[str]) -> str:
    return " OR ".join(f"coalesce(o.{c} <> n.{c}, false)" for c in cols)


# Silver customers after two runs, one row per stored version with its flags.
_TWO_RUN_CUSTOMERS = _CUSTOMERS.split("dim_customer AS")[0] + f"""
run1 AS ({_latest('cust_std', 'customer_key', _CUST_ORDER, "ModifiedDate <= DATE '2025-01-01'")}),
run2 AS ({_latest('cust_std', 'customer_key', _CUST_ORDER, "ModifiedDate >= DATE '2025-01-01'")}),
changed AS (SELECT n.customer_key FROM run2 n JOIN run1 o USING (customer_key)
            WHERE {_changed(_CUST_TRACKED)}),
silver_customers AS (
  SELECT customer_key, {_CUST_FLAG} AS is_quarantined,
         customer_key NOT IN (SELECT customer_key FROM changed) AS is_current FROM run1
  UNION ALL
  SELECT customer_key, {_CUST_FLAG}, true FROM run2
  WHERE customer_key NOT IN (SELECT customer_key FROM run1)
     OR customer_key IN (SELECT customer_key FROM changed))"""

QUARANTINE_COUNTS_SQL = "WITH " + _TWO_RUN_CUSTOMERS + """
SELECT is_quarantined, count(*) AS cnt FROM silver_customers GROUP BY 1 ORDER BY 1"""

SCD2_VERSION_COUNTS_SQL = "WITH " + _TWO_RUN_CUSTOMERS + """
SELECT is_current, count(*) AS cnt FROM silver_customers GROUP BY 1 ORDER BY 1"""

_PROD_ORDER = ("ProductID NULLS FIRST, ProductName NULLS FIRST, Category NULLS FIRST, "
               "SubCategory NULLS FIRST, Price NULLS FIRST, StockQty NULLS FIRST, "
               "Supplier NULLS FIRST, CreatedDate NULLS FIRST, datasource NULLS FIRST")
_PROD_TRACKED = ["ProductName", "Category", "SubCategory", "Price", "StockQty", "Supplier"]

TABLE_ROW_COUNTS_SQL = "WITH " + _TWO_RUN_CUSTOMERS + "," + \
    _PRODUCTS.split("dim_product AS")[0] + f"""
p1 AS ({_latest('prod_std', 'product_key', _PROD_ORDER, "ModifiedDate <= DATE '2025-01-01'")}),
p2 AS ({_latest('prod_std', 'product_key', _PROD_ORDER, "ModifiedDate >= DATE '2025-01-01'")}),
p_changed AS (SELECT n.product_key FROM p2 n JOIN p1 o USING (product_key)
              WHERE {_changed(_PROD_TRACKED)}),
item_rows AS (
  SELECT concat_ws('-', OrderItemID, 'store-a') AS k, InsertDate AS d FROM a_order_items
  UNION ALL SELECT concat_ws('-', DetailID, 'store-b'), CreateDt FROM b_order_details),
items1 AS (SELECT * FROM item_rows WHERE d <= DATE '2025-01-01'),
order_keys AS (
  SELECT concat_ws('-', OrderID, 'store-a') AS k FROM a_orders
  UNION ALL SELECT concat_ws('-', OrdID, 'store-b') FROM b_order_log)
SELECT 'customers' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'products', (SELECT count(*) FROM p1)
  + (SELECT count(*) FROM p2 WHERE product_key NOT IN (SELECT product_key FROM p1))
  + (SELECT count(*) FROM p_changed)
UNION ALL SELECT 'orders', (SELECT count(DISTINCT k) FROM order_keys)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM items1)
  + (SELECT count(*) FROM item_rows WHERE d >= DATE '2025-01-01'
     AND k NOT IN (SELECT k FROM items1))
UNION ALL SELECT 'product_categories',
  (SELECT count(*) FROM a_product_categories) + (SELECT count(*) FROM b_product_categories)
UNION ALL SELECT 'product_reviews', (SELECT count(DISTINCT ReviewID) FROM review_landing
                                     WHERE ReviewID <> '')
  + (SELECT CASE WHEN count(*) > 0 THEN 2 ELSE 0 END FROM review_landing
     WHERE ReviewID IS NULL OR ReviewID = '')"""


# ---- first-load gold tables ------------------------------------------------------------
FACT_ORDERS_SQL = f"""
WITH {_ORDERS},
line_full AS (
  SELECT OrderItemID, OrderID, ProductID, Quantity, UnitPrice,
         CAST(Discount AS DECIMAL(10,6)) AS Discount, LineTotal, 'store-a' AS datasource
  FROM a_order_items
  UNION ALL
  SELECT DetailID, OrdID, ProdID, Qty, Price, CAST(DiscountPct * 0.01 AS DECIMAL(10,6)), Amount,
         'store-b' FROM b_order_details)
SELECT concat_ws('-', l.OrderItemID, l.datasource) AS order_item_key, o.order_key,
       o.FK_CustomerKey, concat_ws('-', l.ProductID, l.datasource) AS FK_ProductKey,
       CAST(strftime(o.OrderDate, '%Y%m%d') AS INTEGER) AS FK_DateKey, l.Quantity, l.UnitPrice,
       l.Discount, l.LineTotal, o.TotalAmount AS OrderTotalAmount, o.PaymentMethod,
       o.Status AS OrderStatus, o.datasource, TIMESTAMP '2026-01-01 03:00:00' AS refreshed_at
FROM line_full l JOIN ord o ON concat_ws('-', l.OrderID, l.datasource) = o.order_key
WHERE NOT o.is_quarantined
  AND NOT (l.OrderItemID IS NULL OR trim(l.OrderItemID, ' ') = '' OR l.OrderID IS NULL
           OR trim(l.OrderID, ' ') = '' OR l.ProductID IS NULL OR trim(l.ProductID, ' ') = ''
           OR l.Quantity IS NULL OR l.Quantity <= 0)"""

DIM_CUSTOMER_SQL = "WITH " + _CUSTOMERS + """
SELECT customer_key, CustomerID AS src_customer_id, FirstName, LastName, Email, Phone, Address,
       City, State, ZipCode, datasource FROM dim_customer"""

DIM_PRODUCT_SQL = "WITH " + _PRODUCTS + """
SELECT product_key, ProductID AS src_product_id, ProductName, Category, SubCategory, Price,
       StockQty, Supplier, datasource FROM dim_product"""

_CATEGORIES = """
cat AS (
  SELECT CategoryID, CategoryName, ParentCategory, 'store-a' AS datasource
  FROM a_product_categories
  UNION ALL SELECT CatID, CatName, ParentCat, 'store-b' FROM b_product_categories),
silver_categories AS (
  SELECT *, concat_ws('-', CategoryID, datasource) AS category_key,
         (CategoryID IS NULL OR trim(CategoryID, ' ') = '' OR CategoryName IS NULL
          OR trim(CategoryName, ' ') = '') AS is_quarantined FROM cat)"""

SILVER_PRODUCT_CATEGORIES_SQL = "WITH " + _CATEGORIES + " SELECT * FROM silver_categories"

DIM_PRODUCT_CATEGORY_SQL = "WITH " + _CATEGORIES + """
SELECT category_key, CategoryID AS src_category_id, CategoryName, ParentCategory, datasource
FROM silver_categories WHERE NOT is_quarantined"""

PUBLISH_GOLD_SQL = "WITH " + _ORDERS + "," + _LINES + "," + _FACT.split(",\ncal_fact")[0] + \
    "," + _CUSTOMERS + "," + _PRODUCTS + "," + _CATEGORIES + """
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS row_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_product_category', (SELECT count(*) FROM silver_categories
                                          WHERE NOT is_quarantined)
UNION ALL SELECT 'dim_date', 1461
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact)"""

EXPECTATION_REPORT_SQL = "WITH " + _ORDERS + "," + _LINES + "," + \
    _FACT.split(",\ncal_fact")[0] + "," + _CUSTOMERS + "," + _PRODUCTS + "," + _CATEGORIES + """
SELECT 'dim_customer' AS table_name, 'valid_key' AS rule_name, 'drop' AS action,
       (SELECT count(*) FROM dim_customer) AS input_rows, 0 AS violations
UNION ALL SELECT 'dim_customer', 'valid_email', 'drop', (SELECT count(*) FROM dim_customer),
       (SELECT count(*) FROM dim_customer WHERE Email IS NULL)
UNION ALL SELECT 'dim_product', 'valid_key', 'drop', (SELECT count(*) FROM dim_product), 0
UNION ALL SELECT 'dim_product', 'positive_price', 'drop', (SELECT count(*) FROM dim_product),
       (SELECT count(*) FROM dim_product WHERE NOT coalesce(Price > 0, false))
UNION ALL SELECT 'dim_product_category', 'valid_key', 'drop',
       (SELECT count(*) FROM silver_categories WHERE NOT is_quarantined), 0
UNION ALL SELECT 'fact_orders', 'valid_order', 'drop', (SELECT count(*) FROM fact), 0
UNION ALL SELECT 'fact_orders', 'valid_customer', 'drop', (SELECT count(*) FROM fact), 0
UNION ALL SELECT 'fact_orders', 'positive_amount', 'warn', (SELECT count(*) FROM fact),
       (SELECT count(*) FROM fact WHERE NOT coalesce(LineTotal > 0, false))"""

# ---- two-run customer history in detail -------------------------------------------------
_TWO_RUN_CUSTOMER_ROWS = _CUSTOMERS.split("dim_customer AS")[0] + f"""
run1 AS ({_latest('cust_std', 'customer_key', _CUST_ORDER, "ModifiedDate <= DATE '2025-01-01'")}),
run2 AS ({_latest('cust_std', 'customer_key', _CUST_ORDER, "ModifiedDate >= DATE '2025-01-01'")}),
changed AS (SELECT n.customer_key FROM run2 n JOIN run1 o USING (customer_key)
            WHERE {_changed(_CUST_TRACKED)}),
history AS (
  SELECT *, {_CUST_FLAG} AS is_quarantined,
         customer_key NOT IN (SELECT customer_key FROM changed) AS is_current,
         TIMESTAMP '2025-01-01 02:00:00' AS inserted_date,
         CASE WHEN customer_key IN (SELECT customer_key FROM changed)
              THEN TIMESTAMP '2026-01-01 02:00:00' ELSE TIMESTAMP '2025-01-01 02:00:00' END
           AS modified_date
  FROM run1
  UNION ALL
  SELECT *, {_CUST_FLAG}, true, TIMESTAMP '2026-01-01 02:00:00', TIMESTAMP '2026-01-01 02:00:00'
  FROM run2 WHERE customer_key NOT IN (SELECT customer_key FROM run1)
     OR customer_key IN (SELECT customer_key FROM changed))"""

SCD2_KEY_HISTORY_SQL = "WITH " + _TWO_RUN_CUSTOMER_ROWS + """
SELECT customer_key, City, is_current, inserted_date, modified_date FROM history
WHERE starts_with(customer_key, 'A-CU-000000000') ORDER BY customer_key, inserted_date"""

CUSTOMER_VERSION_AS_OF_SQL = "WITH " + _TWO_RUN_CUSTOMER_ROWS + """
SELECT customer_key, FirstName, LastName, Email, Phone, Address, City, State, ZipCode,
       is_quarantined, inserted_date FROM history
WHERE inserted_date <= TIMESTAMP '2026-01-01 01:00:00'
  AND (is_current OR modified_date > TIMESTAMP '2026-01-01 01:00:00')"""


# ---- two-run silver contents -------------------------------------------------------------
SILVER_CUSTOMERS_SQL = "WITH " + _TWO_RUN_CUSTOMER_ROWS + """
SELECT CustomerID, FirstName, LastName, Email, Phone, Address, City, State, ZipCode,
       CreatedDate AS src_created_date, ModifiedDate AS src_modified_date, datasource,
       customer_key, is_quarantined, inserted_date, modified_date, is_current FROM history"""

_PROD_FLAG = ("(ProductID IS NULL OR trim(ProductID, ' ') = '' OR ProductName IS NULL "
              "OR trim(ProductName, ' ') = '' OR Price IS NULL OR Price <= 0)")

SILVER_PRODUCTS_SQL = "WITH " + _PRODUCTS.split("dim_product AS")[0] + f"""
p1 AS ({_latest('prod_std', 'product_key', _PROD_ORDER, "ModifiedDate <= DATE '2025-01-01'")}),
p2 AS ({_latest('prod_std', 'product_key', _PROD_ORDER, "ModifiedDate >= DATE '2025-01-01'")}),
p_changed AS (SELECT n.product_key FROM p2 n JOIN p1 o USING (product_key)
              WHERE {_changed(_PROD_TRACKED)}),
history AS (
  SELECT *, product_key NOT IN (SELECT product_key FROM p_changed) AS is_current,
         TIMESTAMP '2025-01-01 02:00:00' AS inserted_date,
         CASE WHEN product_key IN (SELECT product_key FROM p_changed)
              THEN TIMESTAMP '2026-01-01 02:00:00' ELSE TIMESTAMP '2025-01-01 02:00:00' END
           AS modified_date FROM p1
  UNION ALL
  SELECT *, true, TIMESTAMP '2026-01-01 02:00:00', TIMESTAMP '2026-01-01 02:00:00' FROM p2
  WHERE product_key NOT IN (SELECT product_key FROM p1)
     OR product_key IN (SELECT product_key FROM p_changed))
SELECT ProductID, ProductName, Category, SubCategory, Price, StockQty, Supplier,
       CreatedDate AS src_created_date, ModifiedDate AS src_modified_date, datasource,
       product_key, {_PROD_FLAG} AS is_quarantined, inserted_date, modified_date, is_current
FROM history"""

_ORD_TIE = ("OrderID NULLS FIRST, CustomerID NULLS FIRST, OrderDate NULLS FIRST, "
            "ShipDate NULLS FIRST, Status NULLS FIRST, TotalAmount NULLS FIRST, "
            "PaymentMethod NULLS FIRST, ShippingAddress NULLS FIRST, InsertDate NULLS FIRST, "
            "datasource NULLS FIRST")

SILVER_ORDERS_SQL = "WITH " + _ORDERS + f"""
, o1 AS ({_latest('ord_keyed', 'order_key', _ORD_TIE, "ModifiedDate <= DATE '2025-01-01'")}),
o2 AS ({_latest('ord_keyed', 'order_key', _ORD_TIE, "ModifiedDate >= DATE '2025-01-01'")}),
silver AS (
  SELECT *, TIMESTAMP '2025-01-01 02:00:00' AS ts FROM o1
  UNION ALL
  SELECT *, TIMESTAMP '2026-01-01 02:00:00' FROM o2
  WHERE order_key NOT IN (SELECT order_key FROM o1))
SELECT OrderID, CustomerID, OrderDate, ShipDate, Status, TotalAmount, PaymentMethod,
       ShippingAddress, InsertDate AS src_insert_date, ModifiedDate AS src_modified_date,
       datasource, order_key, concat_ws('-', CustomerID, datasource) AS FK_CustomerKey,
       (OrderID IS NULL OR trim(OrderID, ' ') = '' OR CustomerID IS NULL
        OR trim(CustomerID, ' ') = '' OR OrderDate IS NULL) AS is_quarantined,
       ts AS inserted_date, ts AS modified_date, true AS is_current
FROM silver"""

SILVER_ORDER_ITEMS_SQL = """
WITH rows AS (
  SELECT OrderItemID, OrderID, ProductID, Quantity, UnitPrice,
         CAST(Discount AS DECIMAL(10,6)) AS Discount, LineTotal, InsertDate,
         'store-a' AS datasource FROM a_order_items
  UNION ALL
  SELECT DetailID, OrdID, ProdID, Qty, Price, CAST(DiscountPct * 0.01 AS DECIMAL(10,6)), Amount,
         CreateDt, 'store-b' FROM b_order_details),
keyed AS (SELECT *, concat_ws('-', OrderItemID, datasource) AS order_item_key FROM rows),
r1 AS (SELECT *, TIMESTAMP '2025-01-01 02:00:00' AS ts FROM keyed
       WHERE InsertDate <= DATE '2025-01-01'),
silver AS (
  SELECT * FROM r1
  UNION ALL
  SELECT *, TIMESTAMP '2026-01-01 02:00:00' FROM keyed
  WHERE InsertDate >= DATE '2025-01-01' AND order_item_key NOT IN (SELECT order_item_key FROM r1))
SELECT OrderItemID, OrderID, ProductID, Quantity, UnitPrice, Discount, LineTotal,
       InsertDate AS src_insert_date, datasource, order_item_key,
       concat_ws('-', OrderID, datasource) AS FK_OrderKey,
       concat_ws('-', ProductID, datasource) AS FK_ProductKey,
       (OrderItemID IS NULL OR trim(OrderItemID, ' ') = '' OR OrderID IS NULL
        OR trim(OrderID, ' ') = '' OR ProductID IS NULL OR trim(ProductID, ' ') = ''
        OR Quantity IS NULL OR Quantity <= 0) AS is_quarantined,
       ts AS inserted_date, ts AS modified_date, true AS is_current
FROM silver"""

# ---- ingestion counts ----------------------------------------------------------------------
_WATERMARKS = """
latest AS (
  SELECT data_source, tablename,
         CAST(max(loaddate) AT TIME ZONE 'UTC' AS DATE) AS since
  FROM load_log GROUP BY ALL)"""


def _copied(ds: str, table: str, source: str, column: str | None) -> str:
    if column is None:
        return f"SELECT '{ds}' AS data_source, '{table}' AS tablename, count(*) AS n, '' AS wm " \
               f"FROM {source}"
    return (f"SELECT '{ds}' AS data_source, '{table}' AS tablename, count(*) AS n, "
            f"'{column}' AS wm FROM {source} "
            f"WHERE {column} >= coalesce((SELECT since FROM latest WHERE data_source = '{ds}' "
            f"AND tablename = '{table}'), DATE '1900-01-01')")


INGEST_BY_CONFIG_SQL = "WITH " + _WATERMARKS + ", copied AS (" + " UNION ALL ".join([
    _copied("store-a", "dbo.customers", "a_customers", "ModifiedDate"),
    _copied("store-a", "dbo.products", "a_products", "ModifiedDate"),
    _copied("store-a", "dbo.orders", "a_orders", "ModifiedDate"),
    _copied("store-a", "dbo.order_items", "a_order_items", "InsertDate"),
    _copied("store-a", "dbo.product_categories", "a_product_categories", None),
    _copied("store-b", "dbo.customer_info", "b_customer_info", "UpdateDt"),
    _copied("store-b", "dbo.product_catalog", "b_product_catalog", "UpdateDt"),
    _copied("store-b", "dbo.order_log", "b_order_log", "UpdateDt"),
    _copied("store-b", "dbo.order_details", "b_order_details", "CreateDt"),
    _copied("store-b", "dbo.product_categories", "b_product_categories", None),
]) + """)
SELECT (SELECT max(id) FROM load_log) + row_number() OVER (ORDER BY data_source, tablename)
         AS id, data_source, tablename, CAST(n AS INTEGER) AS numberofrowscopied,
       wm AS watermarkcolumnname, TIMESTAMPTZ '2026-01-01 02:00:00+00' AS loaddate
FROM copied"""

ARCHIVE_SNAPSHOT_SQL = """
SELECT *, 'store-a' AS datasource, DATE '2026-01-01' AS archive_date FROM a_customers
WHERE ModifiedDate >= DATE '2025-12-15'"""

# ---- monitoring ---------------------------------------------------------------------------
LATE_ARRIVING_LINES_SQL = f"""
WITH {_ORDERS},
lines AS (
  SELECT DISTINCT *, 'store-a' AS datasource FROM a_order_items
  UNION ALL
  SELECT DISTINCT DetailID, OrdID, ProdID, Qty, Price, DiscountPct, Amount, CreateDt, 'store-b'
  FROM b_order_details)
SELECT l.datasource, l.OrderItemID, l.OrderID, o.OrderDate, l.InsertDate,
       CAST(l.InsertDate - o.OrderDate AS INTEGER) AS lag_days
FROM lines l JOIN ord o ON l.datasource = o.datasource AND l.OrderID = o.OrderID
WHERE l.InsertDate - o.OrderDate > 7"""

TOP_PRODUCTS_APPROX_SQL = _GOLD + """
, counts AS (SELECT datasource, FK_ProductKey AS product_key, count(*) AS lines FROM fact
             GROUP BY ALL)
SELECT datasource, product_key, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY datasource ORDER BY lines DESC, product_key) AS r
  FROM counts) WHERE r <= 10 ORDER BY datasource, lines DESC, product_key"""

CATEGORY_TREE_SQL = """
WITH RECURSIVE cat AS (
  SELECT CategoryID AS id, CategoryName AS name, ParentCategory AS parent,
         'store-a' AS ds FROM a_product_categories
  UNION ALL SELECT CatID, CatName, ParentCat, 'store-b' FROM b_product_categories),
walk(start_id, ds, cur_id, parent, depth, path, seen) AS (
  SELECT id, ds, id, parent, 0, name, [id] FROM cat
  UNION ALL
  SELECT w.start_id, w.ds, c.id, c.parent, w.depth + 1, c.name || ' > ' || w.path,
         list_append(w.seen, c.id)
  FROM walk w JOIN cat c ON c.ds = w.ds AND c.id = w.parent
  WHERE NOT list_contains(w.seen, c.id)),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, start_id ORDER BY depth DESC)
                 AS r FROM walk) WHERE r = 1),
ends AS (
  SELECT l.*, p.id IS NOT NULL AS parent_found,
         coalesce(list_contains(l.seen, l.parent), false) AS cyclic
  FROM last l LEFT JOIN cat p ON p.ds = l.ds AND p.id = l.parent)
SELECT concat_ws('-', start_id, ds) AS category_key,
       CASE WHEN cyclic THEN NULL ELSE concat_ws('-', cur_id, ds) END AS root_key,
       CASE WHEN cyclic THEN NULL ELSE depth END AS depth,
       CASE WHEN cyclic THEN NULL ELSE path END AS path,
       cyclic OR (parent IS NOT NULL AND NOT parent_found) AS broken
FROM ends"""


# ---- single operators -------------------------------------------------------------------------
FOREIGN_KEYS_SQL = """
SELECT OrderItemID, OrderID, ProductID, 'store-a' AS datasource,
       concat_ws('-', OrderID, 'store-a') AS FK_OrderKey,
       concat_ws('-', ProductID, 'store-a') AS FK_ProductKey FROM a_order_items
UNION ALL
SELECT DetailID, OrdID, ProdID, 'store-b', concat_ws('-', OrdID, 'store-b'),
       concat_ws('-', ProdID, 'store-b') FROM b_order_details"""

NORMALIZE_DISCOUNT_SQL = """
SELECT DetailID AS OrderItemID, DiscountPct,
       CAST(DiscountPct * 0.01 AS DECIMAL(10,6)) AS Discount FROM b_order_details"""

CAST_COLUMNS_SQL = r"""
SELECT nullif(ReviewID, '') AS ReviewID, nullif(ProductID, '') AS ProductID,
       nullif(CustomerID, '') AS CustomerID,
       CASE WHEN regexp_matches(Rating, '^\s*[+-]?[0-9]+\s*$')
            THEN try_cast(regexp_replace(Rating, '^\s+|\s+$', '', 'g') AS INTEGER) END
         AS Rating,
       nullif(ReviewText, '') AS ReviewText,
       CASE WHEN regexp_matches(ReviewDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_cast(ReviewDate AS DATE) END AS ReviewDate,
       nullif(datasource, '') AS datasource
FROM review_landing"""

AUDIT_COLUMNS_SQL = """
SELECT *, TIMESTAMP '2026-01-01 02:00:00' AS inserted_date,
       TIMESTAMP '2026-01-01 02:00:00' AS modified_date, true AS is_current FROM a_customers"""

BRONZE_ROUNDTRIP_SQL = "SELECT *, 'store-a' AS datasource FROM a_customers"

TABLE_OVERWRITE_SQL = SILVER_PRODUCT_CATEGORIES_SQL

CURRENT_CLEAN_ROWS_SQL = "WITH " + _TWO_RUN_CUSTOMER_ROWS + """
SELECT customer_key, CustomerID AS src_customer_id, FirstName, LastName, Email, Phone, Address,
       City, State, ZipCode, datasource FROM history
WHERE is_current AND NOT is_quarantined"""

_RULE_INPUTS = "WITH " + _ORDERS + "," + _LINES + "," + _FACT.split(",\ncal_fact")[0] + "," + \
    _CUSTOMERS + "," + _PRODUCTS + "," + _CATEGORIES

EXPECT_OR_DROP_SQL = _RULE_INPUTS + """
, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE Email IS NOT NULL) AS kept,
               count(*) FILTER (WHERE Email IS NULL) AS bad FROM dim_customer),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE coalesce(Price > 0, false)) AS kept,
             count(*) FILTER (WHERE NOT coalesce(Price > 0, false)) AS bad FROM dim_product),
k AS (SELECT count(*) AS n FROM silver_categories WHERE NOT is_quarantined),
f AS (SELECT count(*) AS n FROM fact)
SELECT 'dim_customer' AS table_name, 'valid_key' AS rule_name, n AS input_rows, 0 AS violations,
       kept AS kept_rows FROM c
UNION ALL SELECT 'dim_customer', 'valid_email', n, bad, kept FROM c
UNION ALL SELECT 'dim_product', 'valid_key', n, 0, kept FROM p
UNION ALL SELECT 'dim_product', 'positive_price', n, bad, kept FROM p
UNION ALL SELECT 'dim_product_category', 'valid_key', n, 0, n FROM k
UNION ALL SELECT 'fact_orders', 'valid_order', n, 0, n FROM f
UNION ALL SELECT 'fact_orders', 'valid_customer', n, 0, n FROM f"""

EXPECT_WARN_SQL = _RULE_INPUTS + """
SELECT 'fact_orders' AS table_name, 'positive_amount' AS rule_name, count(*) AS input_rows,
       count(*) FILTER (WHERE NOT coalesce(LineTotal > 0, false)) AS violations,
       count(*) AS kept_rows FROM fact"""


# A refresh restarted after stopping between bronze and silver ends as an
# uninterrupted two-day refresh does.
REFRESH_RERUN_AFTER_FAILURE_SQL = TABLE_ROW_COUNTS_SQL

# ---- reviews --------------------------------------------------------------------------------
_REVIEWS = r"""
rv_typed AS (
  SELECT nullif(ReviewID, '') AS ReviewID, nullif(ProductID, '') AS ProductID,
         nullif(CustomerID, '') AS CustomerID,
         CASE WHEN regexp_matches(Rating, '^\s*[+-]?[0-9]+\s*$')
              THEN try_cast(regexp_replace(Rating, '^\s+|\s+$', '', 'g') AS INTEGER) END
           AS Rating,
         nullif(ReviewText, '') AS ReviewText,
         CASE WHEN regexp_matches(ReviewDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(ReviewDate AS DATE) END AS ReviewDate,
         nullif(datasource, '') AS datasource
  FROM review_landing),
rv_flagged AS (
  SELECT *, (ReviewID IS NULL OR trim(ReviewID, ' ') = '' OR ProductID IS NULL
             OR trim(ProductID, ' ') = '' OR CustomerID IS NULL OR trim(CustomerID, ' ') = ''
             OR Rating IS NULL OR NOT coalesce(Rating BETWEEN 1 AND 5, false)) AS is_quarantined
  FROM rv_typed),
silver_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ReviewID ORDER BY ReviewDate DESC NULLS LAST,
             ProductID NULLS FIRST, CustomerID NULLS FIRST, Rating NULLS FIRST,
             ReviewText NULLS FIRST, datasource NULLS FIRST, is_quarantined NULLS FIRST) AS rn
    FROM rv_flagged) WHERE rn = 1)"""

SILVER_PRODUCT_REVIEWS_SQL = "WITH " + _REVIEWS + """
SELECT *, TIMESTAMP '2026-01-01 02:00:00' AS inserted_date,
       TIMESTAMP '2026-01-01 02:00:00' AS modified_date, true AS is_current
FROM silver_reviews"""

PRODUCT_RATING_SUMMARY_SQL = "WITH " + _REVIEWS + """
SELECT datasource, ProductID, count(*) AS reviews, avg(Rating) AS avg_rating,
       min(Rating) AS min_rating, max(Rating) AS max_rating, max(ReviewDate) AS last_review
FROM silver_reviews WHERE NOT is_quarantined GROUP BY datasource, ProductID"""

# ---- quarantine per table and store (first load) ---------------------------------------------
QUARANTINE_SUMMARY_SQL = "WITH " + _ORDERS + "," + _LINES + "," + _REVIEWS + "," + \
    _CATEGORIES + "," + _CUSTOMERS.split("dim_customer AS")[0] + \
    _PRODUCTS.split("dim_product AS")[0] + f"""
cust1 AS ({_latest('cust_std', 'customer_key', _CUST_ORDER, 'true')}),
prod1 AS ({_latest('prod_std', 'product_key', _PROD_ORDER, 'true')})
SELECT 'customers' AS table_name, datasource, count(*) AS total_rows,
       count(*) FILTER (WHERE {_CUST_FLAG}) AS quarantined_rows FROM cust1 GROUP BY datasource
UNION ALL SELECT 'products', datasource, count(*), count(*) FILTER (WHERE {_PROD_FLAG})
  FROM prod1 GROUP BY datasource
UNION ALL SELECT 'orders', datasource, count(*), count(*) FILTER (WHERE is_quarantined)
  FROM ord GROUP BY datasource
UNION ALL SELECT 'order_items', datasource, count(*), count(*) FILTER (WHERE is_quarantined)
  FROM line GROUP BY datasource
UNION ALL SELECT 'product_categories', datasource, count(*),
  count(*) FILTER (WHERE is_quarantined) FROM silver_categories GROUP BY datasource
UNION ALL SELECT 'product_reviews', datasource, count(*), count(*) FILTER (WHERE is_quarantined)
  FROM silver_reviews GROUP BY datasource"""


LOAD_LOG_APPEND_SQL = """
WITH latest AS (
  SELECT data_source, tablename, CAST(max(loaddate) AT TIME ZONE 'UTC' AS DATE) AS since
  FROM load_log GROUP BY ALL),
copied AS (
  SELECT 'store-a' AS data_source, 'dbo.orders' AS tablename, count(*) AS n,
         'ModifiedDate' AS wm FROM a_orders
  WHERE ModifiedDate >= coalesce((SELECT since FROM latest WHERE data_source = 'store-a'
                                  AND tablename = 'dbo.orders'), DATE '1900-01-01')
  UNION ALL
  SELECT 'store-b', 'dbo.order_details', count(*), 'CreateDt' FROM b_order_details
  WHERE CreateDt >= coalesce((SELECT since FROM latest WHERE data_source = 'store-b'
                              AND tablename = 'dbo.order_details'), DATE '1900-01-01'))
SELECT * FROM load_log
UNION ALL
SELECT (SELECT max(id) FROM load_log) + row_number() OVER (ORDER BY data_source, tablename),
       data_source, tablename, CAST(n AS INTEGER), wm, TIMESTAMPTZ '2026-01-01 02:00:00+00'
FROM copied"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _GOLD + """,
bought AS (SELECT DISTINCT order_key, FK_ProductKey AS product FROM fact),
pair AS (SELECT a.product AS product_key, b.product AS other_product_key,
                count(*) AS shared_orders
         FROM bought a JOIN bought b ON a.order_key = b.order_key AND a.product <> b.product
         GROUP BY a.product, b.product)
SELECT product_key, row_number() OVER (PARTITION BY product_key
         ORDER BY shared_orders DESC, other_product_key) AS rank,
       other_product_key, shared_orders
FROM pair QUALIFY rank <= 10"""

_CUSTOMER_ROWS = """
customer_row AS (
  SELECT concat_ws('-', CustomerID, 'store-a') AS customer_key, 'store-a' AS datasource, Email,
         State, ModifiedDate FROM a_customers
  UNION ALL
  SELECT concat_ws('-', CustID, 'store-b'), 'store-b', EmailAddr, Region, UpdateDt
  FROM b_customer_info)"""

REVENUE_BY_STATE_WHEN_ORDERED_SQL = _GOLD + "," + _CUSTOMER_ROWS + """,
placed AS (SELECT order_key, FK_CustomerKey, OrderDate, sum(LineTotal) AS amount
           FROM fact GROUP BY ALL),
lived AS (
  SELECT p.order_key, c.State FROM placed p JOIN customer_row c
    ON p.FK_CustomerKey = c.customer_key
  QUALIFY row_number() OVER (PARTITION BY p.order_key ORDER BY
    CASE WHEN c.ModifiedDate <= p.OrderDate THEN 0 ELSE 1 END,
    CASE WHEN c.ModifiedDate <= p.OrderDate THEN c.ModifiedDate END DESC,
    c.ModifiedDate NULLS LAST, c.State NULLS LAST) = 1)
SELECT year(p.OrderDate) AS year, l.State AS state, count(*) AS total_orders,
       sum(p.amount) AS total_revenue
FROM placed p LEFT JOIN lived l ON p.order_key = l.order_key GROUP BY ALL"""

CROSS_STORE_CUSTOMERS_SQL = "WITH " + _CUSTOMER_ROWS + """,
used AS (SELECT DISTINCT datasource, customer_key, lower(trim(Email, ' ')) AS address
         FROM customer_row WHERE trim(Email, ' ') <> '')
SELECT a.customer_key AS store_a_key, b.customer_key AS store_b_key, count(*) AS shared_emails
FROM used a JOIN used b ON a.address = b.address
WHERE a.datasource = 'store-a' AND b.datasource = 'store-b'
GROUP BY ALL"""
