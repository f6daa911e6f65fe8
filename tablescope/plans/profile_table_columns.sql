-- Profile of every column of shop_orders: counts, distinct values and the typed block of its category.
SELECT 'order_id' AS column_name,
       1 AS ordinal_position,
       'bigint' AS data_type,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT order_id) AS distinct_count,
       count(*) - count(order_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(order_id)) / count(*) END AS null_percentage,
       min(order_id::DOUBLE) AS min_value,
       max(order_id::DOUBLE) AS max_value,
       avg(order_id::DOUBLE) AS mean_value,
       stddev_samp(order_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_orders
UNION ALL
SELECT 'customer_id' AS column_name,
       2 AS ordinal_position,
       'bigint' AS data_type,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT customer_id) AS distinct_count,
       count(*) - count(customer_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(customer_id)) / count(*) END AS null_percentage,
       min(customer_id::DOUBLE) AS min_value,
       max(customer_id::DOUBLE) AS max_value,
       avg(customer_id::DOUBLE) AS mean_value,
       stddev_samp(customer_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_orders
UNION ALL
SELECT 'order_date' AS column_name,
       3 AS ordinal_position,
       'timestamp_ntz' AS data_type,
       'datetime' AS category,
       count(*) AS total_rows,
       count(DISTINCT order_date) AS distinct_count,
       count(*) - count(order_date) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(order_date)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       min(order_date::TIMESTAMP) AS min_date,
       max(order_date::TIMESTAMP) AS max_date,
       date_diff('day', min(order_date::TIMESTAMP)::DATE, max(order_date::TIMESTAMP)::DATE)::INTEGER AS date_range_days,
       coalesce(bool_or(order_date::TIMESTAMP <> date_trunc('day', order_date::TIMESTAMP)), false) AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_orders
UNION ALL
SELECT 'status' AS column_name,
       4 AS ordinal_position,
       'string' AS data_type,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT status) AS distinct_count,
       count(*) - count(status) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(status)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(status))::INTEGER AS min_length,
       max(length(status))::INTEGER AS max_length,
       avg(length(status))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT status AS v, count(*) AS n FROM shop_orders WHERE status IS NOT NULL GROUP BY status ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_orders
UNION ALL
SELECT 'total_amount' AS column_name,
       5 AS ordinal_position,
       'decimal(10,2)' AS data_type,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT total_amount) AS distinct_count,
       count(*) - count(total_amount) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(total_amount)) / count(*) END AS null_percentage,
       min(total_amount::DOUBLE) AS min_value,
       max(total_amount::DOUBLE) AS max_value,
       avg(total_amount::DOUBLE) AS mean_value,
       stddev_samp(total_amount::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_orders
UNION ALL
SELECT 'currency' AS column_name,
       6 AS ordinal_position,
       'string' AS data_type,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT currency) AS distinct_count,
       count(*) - count(currency) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(currency)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(currency))::INTEGER AS min_length,
       max(length(currency))::INTEGER AS max_length,
       avg(length(currency))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT currency AS v, count(*) AS n FROM shop_orders WHERE currency IS NOT NULL GROUP BY currency ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_orders
UNION ALL
SELECT 'shipping_address_id' AS column_name,
       7 AS ordinal_position,
       'bigint' AS data_type,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT shipping_address_id) AS distinct_count,
       count(*) - count(shipping_address_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(shipping_address_id)) / count(*) END AS null_percentage,
       min(shipping_address_id::DOUBLE) AS min_value,
       max(shipping_address_id::DOUBLE) AS max_value,
       avg(shipping_address_id::DOUBLE) AS mean_value,
       stddev_samp(shipping_address_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_orders
UNION ALL
SELECT 'coupon_code' AS column_name,
       8 AS ordinal_position,
       'string' AS data_type,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT coupon_code) AS distinct_count,
       count(*) - count(coupon_code) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(coupon_code)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(coupon_code))::INTEGER AS min_length,
       max(length(coupon_code))::INTEGER AS max_length,
       avg(length(coupon_code))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT coupon_code AS v, count(*) AS n FROM shop_orders WHERE coupon_code IS NOT NULL GROUP BY coupon_code ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_orders
UNION ALL
SELECT 'notes' AS column_name,
       9 AS ordinal_position,
       'string' AS data_type,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT notes) AS distinct_count,
       count(*) - count(notes) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(notes)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(notes))::INTEGER AS min_length,
       max(length(notes))::INTEGER AS max_length,
       avg(length(notes))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT notes AS v, count(*) AS n FROM shop_orders WHERE notes IS NOT NULL GROUP BY notes ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_orders
