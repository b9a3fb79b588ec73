"""DuckDB reference queries for the order jobs. Tests compare each job's output with its query."""

_ORDER_VALUE = "CASE WHEN isfinite(rate) THEN quantity * rate END"
_FINITE_RATE = "CASE WHEN isfinite(rate) THEN rate END"
_ORDER_DAY = """
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
          AND order_date NOT LIKE '0000%'
         THEN try_strptime(order_date, '%Y/%m/%d')::DATE END
"""
_DISCOUNT = """
    CAST(CASE product WHEN 'Mouse' THEN 0.05 WHEN 'Keyboard' THEN 0.10
         WHEN 'Webcam' THEN 0.075 WHEN 'Headset' THEN 0.10 ELSE 0 END AS DOUBLE)
"""
_ORDER_COLUMNS = "order_id, customer_name, product, order_date, quantity, rate, tags"
_IS_COMPLETE = (
    "customer_name IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL"
)
_DISTINCT_PRODUCT_VENDORS = (
    "(SELECT DISTINCT product, vendor FROM product_vendor WHERE vendor IS NOT NULL)"
)

_CSV_LINE_PATTERN = ",".join(['("[^"]*"|[^",][^,]*|)'] * 7)
_VALID_LINES = f"""(
    WITH matched AS (
        SELECT *, regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS m
        FROM order_file_lines
        WHERE line_no <> 1 AND regexp_full_match(line_text, '{_CSV_LINE_PATTERN}')
    ), unquoted AS (
        SELECT *, [CASE WHEN field LIKE '"%' THEN trim(field, '"') ELSE field END
                   FOR field IN [m.a, m.b, m.c, m.d, m.e, m.f, m.g]] AS f
        FROM matched
    )
    SELECT line_id, delivered_at, TRY_CAST(f[1] AS BIGINT) AS order_id, f[2] AS customer_name,
           f[3] AS product, f[4] AS order_date, TRY_CAST(f[5] AS INT) AS quantity,
           TRY_CAST(f[6] AS DOUBLE) AS rate, f[7] AS tags
    FROM unquoted
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND order_id IS NOT NULL
      AND regexp_full_match(f[5], '[+-]?[0-9]+') AND quantity IS NOT NULL
      AND regexp_full_match(f[6], '[+-]?[0-9]+([.][0-9]+)?') AND isfinite(rate)
)"""
_LATEST_LINES = f"""(
    SELECT {_ORDER_COLUMNS} FROM {_VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC, line_id DESC) = 1
)"""

ORDER_TOTALS = f"""
    SELECT count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
           sum({_ORDER_VALUE}) AS total_value, sum(quantity) / count(*) AS avg_quantity
    FROM sales_orders
"""

ENHANCED_SALES_VIEW = f"SELECT *, {_ORDER_VALUE} AS total_price FROM sales_orders"

ORDERS_IN_DATE_RANGE = f"""
    SELECT *, {_ORDER_VALUE} AS order_value FROM sales_orders
    WHERE {_ORDER_DAY} BETWEEN DATE '2019-11-01' AND DATE '2019-11-10'
"""

ORDER_NET_VALUES = f"""
    SELECT order_id, product, {_DISCOUNT} AS discount, {_ORDER_VALUE} * (1 - discount) AS net_value
    FROM sales_orders
"""

ORDERS_SORTED_FIRST_FIVE = """
    SELECT (row_number() OVER (
               ORDER BY customer_name NULLS LAST, product NULLS LAST, quantity DESC NULLS LAST
           ))::INT AS row_no,
           customer_name, product, quantity
    FROM sales_orders
    QUALIFY row_no <= 5
"""

CUSTOMER_PRODUCT_REPORT = f"""
    SELECT customer_name, product, sum(quantity)::BIGINT AS total_quantity,
           avg({_FINITE_RATE}) AS avg_rate, min({_FINITE_RATE}) AS min_rate, max({_FINITE_RATE}) AS max_rate
    FROM sales_orders GROUP BY ALL
"""

CUSTOMER_PRODUCT_FIRST_FIVE = f"""
    SELECT (row_number() OVER (
               ORDER BY customer_name NULLS LAST, total_quantity DESC NULLS LAST, product NULLS LAST
           ))::INT AS row_no, *
    FROM ({CUSTOMER_PRODUCT_REPORT})
    QUALIFY row_no <= 5
"""

CUSTOMER_QUANTITY_AND_RATE = f"""
    SELECT customer_name, sum(quantity)::BIGINT AS total_quantity, avg({_FINITE_RATE}) AS avg_rate
    FROM sales_orders GROUP BY ALL
"""

CUSTOMER_FAVOURITE_PRODUCT = f"""
    SELECT customer_name, product, sum(quantity)::BIGINT AS product_quantity,
           (sum(sum(quantity)) OVER (PARTITION BY customer_name))::BIGINT AS customer_quantity
    FROM sales_orders WHERE {_IS_COMPLETE}
    GROUP BY customer_name, product
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY sum(quantity) DESC, product) = 1
"""

CUSTOMER_RUNNING_VALUE = f"""
    SELECT customer_name, order_day, sum(value) AS day_value,
           sum(sum(value)) OVER (PARTITION BY customer_name ORDER BY order_day) AS running_value
    FROM (SELECT customer_name, {_ORDER_DAY} AS order_day, {_ORDER_VALUE} AS value FROM sales_orders)
    WHERE order_day IS NOT NULL AND value IS NOT NULL
    GROUP BY customer_name, order_day
"""

PRODUCT_VENDOR_QUANTITIES = """
    SELECT product, vendor, sum(quantity)::BIGINT AS total_quantity
    FROM sales_orders JOIN product_vendor USING (product) GROUP BY ALL
"""

VENDOR_ITEM_COUNTS = """
    SELECT vendor, sum(quantity)::BIGINT AS item_count
    FROM sales_orders JOIN product_vendor USING (product) GROUP BY ALL
"""

VENDOR_PRODUCT_COUNTS = (
    "SELECT vendor, count(*) AS product_count FROM product_vendor GROUP BY ALL"
)

VENDOR_MONTHLY_NET_VALUE = f"""
    SELECT vendor, date_trunc('month', {_ORDER_DAY})::DATE AS order_month, count(*) AS order_count,
           sum({_ORDER_VALUE}) AS gross_value, sum({_ORDER_VALUE} * (1 - {_DISCOUNT})) AS net_value
    FROM sales_orders JOIN {_DISTINCT_PRODUCT_VENDORS} USING (product)
    WHERE {_ORDER_DAY} IS NOT NULL AND {_ORDER_VALUE} IS NOT NULL
    GROUP BY ALL
"""

VENDOR_TOP_CUSTOMERS = f"""
    SELECT vendor,
           (row_number() OVER (
               PARTITION BY vendor ORDER BY sum(quantity) DESC, customer_name
           ))::INT AS customer_rank,
           customer_name, sum(quantity)::BIGINT AS item_count
    FROM sales_orders JOIN {_DISTINCT_PRODUCT_VENDORS} USING (product)
    WHERE {_IS_COMPLETE}
    GROUP BY vendor, customer_name
    QUALIFY customer_rank <= 3
"""

CUSTOMER_TAGS = """
    SELECT customer_name, unnest(string_split(rtrim(tags, ':'), ':')) AS tag
    FROM sales_orders WHERE NOT regexp_full_match(tags, ':+')
"""

TAG_ORDER_SUMMARY = f"""
    SELECT tag, count(*) AS order_count, count(DISTINCT customer_name) AS customer_count,
           sum({_ORDER_VALUE}) AS total_value
    FROM (SELECT *, unnest(list_distinct(string_split(tags, ':'))) AS tag FROM sales_orders)
    WHERE tag <> '' GROUP BY ALL
"""

ORDER_QUALITY_REPORT = f"""
    WITH facts AS (
        SELECT *, count(order_id) OVER (PARTITION BY order_id) AS uses,
               (SELECT count(*) FROM product_vendor v WHERE v.product = o.product) AS listings
        FROM sales_orders o
    ), counts AS (
        SELECT count(*) AS total_rows,
               count(*) FILTER (order_id IS NULL) AS null_id,
               count(*) FILTER (uses > 1) AS repeated_id,
               count(*) FILTER (customer_name IS NULL OR customer_name = '') AS no_customer,
               count(*) FILTER ({_ORDER_DAY} IS NULL) AS bad_date,
               count(*) FILTER ({_ORDER_VALUE} IS NULL) AS no_value,
               count(*) FILTER (listings = 0) AS no_vendor,
               count(*) FILTER (listings > 1) AS several_vendor_rows
        FROM facts
    )
    SELECT check_name, failing_rows, total_rows
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failing_rows)
"""

MOUSE_ORDERS_CSV_EXPORT = """
    SELECT customer_name, product, quantity, rate
    FROM sales_orders WHERE product = 'Mouse' AND quantity > 3
"""

PRODUCT_LIST_TEXT_EXPORT = r"""
    SELECT regexp_replace(product, '[\r\n]', ' ', 'g') AS product_line,
           count(*) OVER () AS product_count
    FROM product_vendor WHERE product IS NOT NULL
"""

DAILY_PRODUCT_TOTALS = f"""
    SELECT {_ORDER_DAY} AS order_day, product, count(*) AS order_count,
           sum(quantity)::BIGINT AS total_quantity, sum({_ORDER_VALUE}) AS total_value
    FROM sales_orders WHERE order_day IS NOT NULL GROUP BY ALL
"""

ORDER_FILE_REPORT = f"""
    SELECT product, count(*) AS order_count, sum(quantity * rate) AS total_value,
           total_value / order_count AS avg_value
    FROM {_VALID_LINES} GROUP BY product
"""

ORDER_FILE_LOAD = f"""
    SELECT line_id, order_id IS NOT NULL AS is_valid, {_ORDER_COLUMNS}
    FROM order_file_lines LEFT JOIN {_VALID_LINES} USING (line_id)
    WHERE line_no <> 1
"""

ORDER_FILE_UPSERT = f"""
    WITH delivered AS {_LATEST_LINES}
    SELECT *, 'kept' AS row_origin FROM sales_orders ANTI JOIN delivered USING (order_id)
    UNION ALL
    SELECT *, 'updated' FROM delivered SEMI JOIN sales_orders USING (order_id)
    UNION ALL
    SELECT *, 'inserted' FROM delivered ANTI JOIN sales_orders USING (order_id)
"""

CUSTOMER_SUMMARY_UPSERT_STREAM = f"""
    SELECT customer_name, count(*) AS order_count, sum(quantity * rate) AS total_value
    FROM {_LATEST_LINES} GROUP BY ALL
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN bool_or(new.{name} IS DISTINCT FROM old.{name}) THEN '{name}' END"
    for name in _ORDER_COLUMNS.split(", ")[1:]
)

ORDER_CORRECTIONS = f"""
    WITH versions AS MATERIALIZED (
        SELECT *, quantity * rate AS value,
               row_number() OVER (PARTITION BY order_id ORDER BY delivered_at, line_id) AS version
        FROM {_VALID_LINES}
        UNION ALL BY NAME SELECT *, {_ORDER_VALUE} AS value, 0 AS version FROM sales_orders
    )
    SELECT new.order_id, new.line_id, make_timestamp(epoch_us(new.delivered_at)) AS delivered_at,
           old.line_id AS corrected_line_id, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields,
           min(new.value) - coalesce(sum(old.value), 0) AS value_change
    FROM versions new
    JOIN versions old ON old.order_id = new.order_id AND old.version = new.version - 1
    GROUP BY 1, 2, 3, 4 HAVING changed_fields <> ''
"""

ORDER_STREAM_ENRICHMENT = f"""
    SELECT line_id, vendor, order_id, customer_name, product,
           quantity * rate * (1 - {_DISCOUNT}) AS net_value
    FROM {_VALID_LINES} LEFT JOIN {_DISTINCT_PRODUCT_VENDORS} USING (product)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH bought AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY product) AS buyers
        FROM (
            SELECT DISTINCT customer_name, product FROM sales_orders
            WHERE {_IS_COMPLETE} AND quantity > 0
        )
    )
    SELECT a.product,
           (row_number() OVER (PARTITION BY a.product ORDER BY count(*) DESC, b.product))::INT
               AS partner_rank,
           b.product AS partner_product, count(*) AS shared_buyers,
           count(*) / a.buyers AS buyer_share
    FROM bought a JOIN bought b ON a.customer_name = b.customer_name AND a.product <> b.product
    GROUP BY a.product, b.product, a.buyers QUALIFY partner_rank <= 5
"""
