"""Reference SQL for the jobs over landed files. It splits lines at every comma, so it needs files without quoted commas,
except in trip files, where quoted cells are never valid."""

FILES = """files AS (
  SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name, line_number, line, modified_at FROM landing_lines),
routed AS (
  SELECT *, CASE WHEN starts_with(name, 'CUST_MSTR_') THEN 'CUST_MSTR'
                 WHEN starts_with(name, 'master_child_export-') THEN 'master_child'
                 WHEN name = 'H_ECOM_ORDER.csv' THEN 'H_ECOM_Orders' END AS target,
         replace(split_part(name, CASE WHEN starts_with(name, 'CUST_MSTR_') THEN '_' ELSE '-' END, -1), '.csv', '') AS date_text
  FROM files),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{8}') THEN try_strptime(date_text, '%Y%m%d')::DATE END AS file_date,
         string_split(line, ',') AS cells
  FROM routed WHERE target IS NOT NULL)"""

VALIDATE_LANDING_FILES_SQL = f"""WITH {FILES},
heads AS (SELECT file_path, line AS header, len(cells) AS width FROM dated WHERE line_number = 1)
SELECT d.file_path, target, count(*) FILTER (WHERE line_number > 1 AND trim(line) <> '') AS row_count,
       CASE WHEN target <> 'H_ECOM_Orders' AND any_value(file_date) IS NULL THEN 'date'
            WHEN any_value(header) IS DISTINCT FROM CASE target
              WHEN 'CUST_MSTR' THEN 'CustomerID,CustomerName,Email,Phone,City,Country,Status'
              WHEN 'master_child' THEN 'MasterID,ChildID,ChildName,Quantity,UnitPrice'
              ELSE 'OrderID,CustomerID,OrderDate,ShipDate,Status,Amount,Currency' END THEN 'header'
            WHEN bool_or(line_number > 1 AND trim(line) <> '' AND len(cells) <> width) THEN 'width' END AS problem
FROM dated d LEFT JOIN heads h ON h.file_path = d.file_path GROUP BY d.file_path, target
"""

CUSTOMERS = f"""{FILES},
customers AS (
  SELECT DISTINCT ON (cells[1], file_date) cells[1] AS id, file_date, [nullif(c, '') FOR c IN cells[2:7]] AS details
  FROM dated WHERE target = 'CUST_MSTR' AND file_date IS NOT NULL AND line_number > 1 AND cells[1] <> ''
  ORDER BY cells[1], file_date, modified_at DESC, file_path DESC, line_number DESC)"""

CUSTOMER_HISTORY_SQL = f"""WITH {CUSTOMERS},
changes AS (
  SELECT *, row_number() OVER w = 1 OR details IS DISTINCT FROM lag(details) OVER w AS new
  FROM customers WINDOW w AS (PARTITION BY id ORDER BY file_date))
SELECT id, details[1], details[2], details[3], details[4], details[5], details[6], file_date::VARCHAR AS valid_from,
       (lead(file_date) OVER (PARTITION BY id ORDER BY file_date))::VARCHAR AS valid_to
FROM changes WHERE new
"""

ORDERS_WITH_CUSTOMER_AS_OF_SQL = f"""WITH {CUSTOMERS},
orders AS (
  SELECT row_number() OVER () AS n, [nullif(c, '') FOR c IN cells] AS o,
         CASE WHEN regexp_full_match(cells[3], '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
              THEN try_cast(cells[3] AS TIMESTAMP)::DATE END AS day
  FROM dated WHERE target = 'H_ECOM_Orders' AND line_number > 1 AND trim(line) <> ''),
found AS (
  SELECT n, arg_max(details, file_date) AS details, max(file_date) AS file_date
  FROM orders JOIN customers ON id = o[2] AND file_date <= day GROUP BY n)
SELECT o[1], o[2], o[3], o[4], o[5], o[6], o[7], details[1], details[2], details[3], details[4], details[5], details[6],
       file_date::VARCHAR
FROM orders LEFT JOIN found USING (n)
"""

LOAD_TRIP_FILES_SQL = """
WITH split AS (
  SELECT file_path, line_number, line, string_split(regexp_replace(line, '"[^"]*"', '?', 'g'), ',') AS cells
  FROM landing_lines WHERE file_path LIKE '%/trips/%' AND line_number > 1 AND trim(line) <> ''),
checked AS (
  SELECT *, [k.name FOR k IN [
      {'i': 1, 'name': 'VendorID', 'kind': 'INT'}, {'i': 2, 'name': 'tpep_pickup_datetime', 'kind': 'TIME'},
      {'i': 3, 'name': 'tpep_dropoff_datetime', 'kind': 'TIME'}, {'i': 4, 'name': 'passenger_count', 'kind': 'INT'},
      {'i': 5, 'name': 'trip_distance', 'kind': 'DOUBLE'}, {'i': 6, 'name': 'RatecodeID', 'kind': 'INT'},
      {'i': 8, 'name': 'PULocationID', 'kind': 'INT'}, {'i': 9, 'name': 'DOLocationID', 'kind': 'INT'},
      {'i': 10, 'name': 'payment_type', 'kind': 'INT'}, {'i': 11, 'name': 'fare_amount', 'kind': 'DOUBLE'},
      {'i': 12, 'name': 'extra', 'kind': 'DOUBLE'}, {'i': 13, 'name': 'mta_tax', 'kind': 'DOUBLE'},
      {'i': 14, 'name': 'tip_amount', 'kind': 'DOUBLE'}, {'i': 15, 'name': 'tolls_amount', 'kind': 'DOUBLE'},
      {'i': 16, 'name': 'improvement_surcharge', 'kind': 'DOUBLE'}, {'i': 17, 'name': 'total_amount', 'kind': 'DOUBLE'}]
    IF cells[k.i] <> '' AND NOT CASE k.kind
      WHEN 'INT' THEN regexp_full_match(cells[k.i], '[+-]?[0-9]+') AND try_cast(cells[k.i] AS INT) IS NOT NULL
      WHEN 'TIME' THEN regexp_full_match(cells[k.i], '[0-9-]{10} [0-9:]{8}') AND try_cast(cells[k.i] AS TIMESTAMP) IS NOT NULL
      ELSE regexp_full_match(cells[k.i], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') END] AS bad
  FROM split)
SELECT file_path, line_number, line, len(cells)::INT AS cell_count, bad AS bad_columns FROM checked
WHERE len(cells) <> 17 OR len(bad) > 0
"""
