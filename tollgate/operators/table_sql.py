"""Reference SQL (DuckDB dialect) for jobs that write tables and read them back."""

ORDERS_ROUND_TRIP_SQL = "SELECT * FROM shop_orders"

TRIPS_ROUND_TRIP_SQL = "SELECT * FROM trips"

ROUTE_FILES_SQL = """
WITH f AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landing_lines)
SELECT file_path,
       CASE WHEN starts_with(name, 'CUST_MSTR_') THEN 'CUST_MSTR'
            WHEN starts_with(name, 'master_child_export-') THEN 'master_child'
            WHEN name = 'H_ECOM_ORDER.csv' THEN 'H_ECOM_Orders' END AS target
FROM f
WHERE starts_with(name, 'CUST_MSTR_') OR starts_with(name, 'master_child_export-') OR name = 'H_ECOM_ORDER.csv'
"""

