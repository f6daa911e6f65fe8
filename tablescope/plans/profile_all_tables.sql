-- Profile of every column of the six shop tables: counts, distinct values and typed blocks.
SELECT 'shop_customers' AS table_name,
       'customer_id' AS column_name,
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
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'email' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT email) AS distinct_count,
       count(*) - count(email) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(email)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(email))::INTEGER AS min_length,
       max(length(email))::INTEGER AS max_length,
       avg(length(email))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT email AS v, count(*) AS n FROM shop_customers WHERE email IS NOT NULL GROUP BY email ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'first_name' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT first_name) AS distinct_count,
       count(*) - count(first_name) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(first_name)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(first_name))::INTEGER AS min_length,
       max(length(first_name))::INTEGER AS max_length,
       avg(length(first_name))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT first_name AS v, count(*) AS n FROM shop_customers WHERE first_name IS NOT NULL GROUP BY first_name ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'last_name' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT last_name) AS distinct_count,
       count(*) - count(last_name) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(last_name)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(last_name))::INTEGER AS min_length,
       max(length(last_name))::INTEGER AS max_length,
       avg(length(last_name))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT last_name AS v, count(*) AS n FROM shop_customers WHERE last_name IS NOT NULL GROUP BY last_name ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'phone' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT phone) AS distinct_count,
       count(*) - count(phone) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(phone)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(phone))::INTEGER AS min_length,
       max(length(phone))::INTEGER AS max_length,
       avg(length(phone))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT phone AS v, count(*) AS n FROM shop_customers WHERE phone IS NOT NULL GROUP BY phone ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'created_at' AS column_name,
       'datetime' AS category,
       count(*) AS total_rows,
       count(DISTINCT created_at) AS distinct_count,
       count(*) - count(created_at) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(created_at)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       min(created_at::TIMESTAMP) AS min_date,
       max(created_at::TIMESTAMP) AS max_date,
       date_diff('day', min(created_at::TIMESTAMP)::DATE, max(created_at::TIMESTAMP)::DATE)::INTEGER AS date_range_days,
       coalesce(bool_or(created_at::TIMESTAMP <> date_trunc('day', created_at::TIMESTAMP)), false) AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'birth_date' AS column_name,
       'datetime' AS category,
       count(*) AS total_rows,
       count(DISTINCT birth_date) AS distinct_count,
       count(*) - count(birth_date) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(birth_date)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       min(birth_date::TIMESTAMP) AS min_date,
       max(birth_date::TIMESTAMP) AS max_date,
       date_diff('day', min(birth_date::TIMESTAMP)::DATE, max(birth_date::TIMESTAMP)::DATE)::INTEGER AS date_range_days,
       false AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'loyalty_tier' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT loyalty_tier) AS distinct_count,
       count(*) - count(loyalty_tier) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(loyalty_tier)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(loyalty_tier))::INTEGER AS min_length,
       max(length(loyalty_tier))::INTEGER AS max_length,
       avg(length(loyalty_tier))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT loyalty_tier AS v, count(*) AS n FROM shop_customers WHERE loyalty_tier IS NOT NULL GROUP BY loyalty_tier ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'country' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT country) AS distinct_count,
       count(*) - count(country) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(country)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(country))::INTEGER AS min_length,
       max(length(country))::INTEGER AS max_length,
       avg(length(country))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT country AS v, count(*) AS n FROM shop_customers WHERE country IS NOT NULL GROUP BY country ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'is_active' AS column_name,
       'other' AS category,
       count(*) AS total_rows,
       count(DISTINCT is_active) AS distinct_count,
       count(*) - count(is_active) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(is_active)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name,
       'credit_limit' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT credit_limit) AS distinct_count,
       count(*) - count(credit_limit) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(credit_limit)) / count(*) END AS null_percentage,
       min(credit_limit::DOUBLE) AS min_value,
       max(credit_limit::DOUBLE) AS max_value,
       avg(credit_limit::DOUBLE) AS mean_value,
       stddev_samp(credit_limit::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shop_customers
UNION ALL
SELECT 'products' AS table_name,
       'product_id' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT product_id) AS distinct_count,
       count(*) - count(product_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(product_id)) / count(*) END AS null_percentage,
       min(product_id::DOUBLE) AS min_value,
       max(product_id::DOUBLE) AS max_value,
       avg(product_id::DOUBLE) AS mean_value,
       stddev_samp(product_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'sku' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT sku) AS distinct_count,
       count(*) - count(sku) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(sku)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(sku))::INTEGER AS min_length,
       max(length(sku))::INTEGER AS max_length,
       avg(length(sku))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT sku AS v, count(*) AS n FROM products WHERE sku IS NOT NULL GROUP BY sku ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'name' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT name) AS distinct_count,
       count(*) - count(name) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(name)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(name))::INTEGER AS min_length,
       max(length(name))::INTEGER AS max_length,
       avg(length(name))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT name AS v, count(*) AS n FROM products WHERE name IS NOT NULL GROUP BY name ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'category' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT category) AS distinct_count,
       count(*) - count(category) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(category)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(category))::INTEGER AS min_length,
       max(length(category))::INTEGER AS max_length,
       avg(length(category))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT category AS v, count(*) AS n FROM products WHERE category IS NOT NULL GROUP BY category ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'category_code' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT category_code) AS distinct_count,
       count(*) - count(category_code) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(category_code)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(category_code))::INTEGER AS min_length,
       max(length(category_code))::INTEGER AS max_length,
       avg(length(category_code))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT category_code AS v, count(*) AS n FROM products WHERE category_code IS NOT NULL GROUP BY category_code ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'price' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT price) AS distinct_count,
       count(*) - count(price) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(price)) / count(*) END AS null_percentage,
       min(price::DOUBLE) AS min_value,
       max(price::DOUBLE) AS max_value,
       avg(price::DOUBLE) AS mean_value,
       stddev_samp(price::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'stock_quantity' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT stock_quantity) AS distinct_count,
       count(*) - count(stock_quantity) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(stock_quantity)) / count(*) END AS null_percentage,
       min(stock_quantity::DOUBLE) AS min_value,
       max(stock_quantity::DOUBLE) AS max_value,
       avg(stock_quantity::DOUBLE) AS mean_value,
       stddev_samp(stock_quantity::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'weight_kg' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT CASE WHEN weight_kg = 0 THEN 0.0 ELSE weight_kg END) AS distinct_count,
       count(*) - count(weight_kg) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(weight_kg)) / count(*) END AS null_percentage,
       min(weight_kg::DOUBLE) AS min_value,
       max(weight_kg::DOUBLE) AS max_value,
       avg(weight_kg::DOUBLE) AS mean_value,
       stddev_samp(weight_kg::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'tags' AS column_name,
       'other' AS category,
       count(*) AS total_rows,
       count(DISTINCT tags) AS distinct_count,
       count(*) - count(tags) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(tags)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'dimensions' AS column_name,
       'other' AS category,
       count(*) AS total_rows,
       count(DISTINCT dimensions) AS distinct_count,
       count(*) - count(dimensions) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(dimensions)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'thumbnail' AS column_name,
       'other' AS category,
       count(*) AS total_rows,
       count(DISTINCT thumbnail) AS distinct_count,
       count(*) - count(thumbnail) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(thumbnail)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'created_at' AS column_name,
       'datetime' AS category,
       count(*) AS total_rows,
       count(DISTINCT created_at) AS distinct_count,
       count(*) - count(created_at) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(created_at)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       min(created_at::TIMESTAMP) AS min_date,
       max(created_at::TIMESTAMP) AS max_date,
       date_diff('day', min(created_at::TIMESTAMP)::DATE, max(created_at::TIMESTAMP)::DATE)::INTEGER AS date_range_days,
       coalesce(bool_or(created_at::TIMESTAMP <> date_trunc('day', created_at::TIMESTAMP)), false) AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'products' AS table_name,
       'discontinued_on' AS column_name,
       'datetime' AS category,
       count(*) AS total_rows,
       count(DISTINCT discontinued_on) AS distinct_count,
       count(*) - count(discontinued_on) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(discontinued_on)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       min(discontinued_on::TIMESTAMP) AS min_date,
       max(discontinued_on::TIMESTAMP) AS max_date,
       date_diff('day', min(discontinued_on::TIMESTAMP)::DATE, max(discontinued_on::TIMESTAMP)::DATE)::INTEGER AS date_range_days,
       false AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM products
UNION ALL
SELECT 'shop_orders' AS table_name,
       'order_id' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'customer_id' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'order_date' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'status' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'total_amount' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'currency' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'shipping_address_id' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'coupon_code' AS column_name,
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
SELECT 'shop_orders' AS table_name,
       'notes' AS column_name,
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
UNION ALL
SELECT 'order_items' AS table_name,
       'order_item_id' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT order_item_id) AS distinct_count,
       count(*) - count(order_item_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(order_item_id)) / count(*) END AS null_percentage,
       min(order_item_id::DOUBLE) AS min_value,
       max(order_item_id::DOUBLE) AS max_value,
       avg(order_item_id::DOUBLE) AS mean_value,
       stddev_samp(order_item_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name,
       'order_id' AS column_name,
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
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name,
       'product_id' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT product_id) AS distinct_count,
       count(*) - count(product_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(product_id)) / count(*) END AS null_percentage,
       min(product_id::DOUBLE) AS min_value,
       max(product_id::DOUBLE) AS max_value,
       avg(product_id::DOUBLE) AS mean_value,
       stddev_samp(product_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name,
       'quantity' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT quantity) AS distinct_count,
       count(*) - count(quantity) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(quantity)) / count(*) END AS null_percentage,
       min(quantity::DOUBLE) AS min_value,
       max(quantity::DOUBLE) AS max_value,
       avg(quantity::DOUBLE) AS mean_value,
       stddev_samp(quantity::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name,
       'unit_price' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT unit_price) AS distinct_count,
       count(*) - count(unit_price) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(unit_price)) / count(*) END AS null_percentage,
       min(unit_price::DOUBLE) AS min_value,
       max(unit_price::DOUBLE) AS max_value,
       avg(unit_price::DOUBLE) AS mean_value,
       stddev_samp(unit_price::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name,
       'discount' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT CASE WHEN discount = 0 THEN 0.0 ELSE discount END) AS distinct_count,
       count(*) - count(discount) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(discount)) / count(*) END AS null_percentage,
       min(discount::DOUBLE) AS min_value,
       max(discount::DOUBLE) AS max_value,
       avg(discount::DOUBLE) AS mean_value,
       stddev_samp(discount::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM order_items
UNION ALL
SELECT 'shipping_addresses' AS table_name,
       'address_id' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT address_id) AS distinct_count,
       count(*) - count(address_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(address_id)) / count(*) END AS null_percentage,
       min(address_id::DOUBLE) AS min_value,
       max(address_id::DOUBLE) AS max_value,
       avg(address_id::DOUBLE) AS mean_value,
       stddev_samp(address_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shipping_addresses
UNION ALL
SELECT 'shipping_addresses' AS table_name,
       'customer_id' AS column_name,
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
FROM shipping_addresses
UNION ALL
SELECT 'shipping_addresses' AS table_name,
       'street' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT street) AS distinct_count,
       count(*) - count(street) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(street)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(street))::INTEGER AS min_length,
       max(length(street))::INTEGER AS max_length,
       avg(length(street))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT street AS v, count(*) AS n FROM shipping_addresses WHERE street IS NOT NULL GROUP BY street ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shipping_addresses
UNION ALL
SELECT 'shipping_addresses' AS table_name,
       'city' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT city) AS distinct_count,
       count(*) - count(city) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(city)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(city))::INTEGER AS min_length,
       max(length(city))::INTEGER AS max_length,
       avg(length(city))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT city AS v, count(*) AS n FROM shipping_addresses WHERE city IS NOT NULL GROUP BY city ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shipping_addresses
UNION ALL
SELECT 'shipping_addresses' AS table_name,
       'postal_code' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT postal_code) AS distinct_count,
       count(*) - count(postal_code) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(postal_code)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(postal_code))::INTEGER AS min_length,
       max(length(postal_code))::INTEGER AS max_length,
       avg(length(postal_code))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT postal_code AS v, count(*) AS n FROM shipping_addresses WHERE postal_code IS NOT NULL GROUP BY postal_code ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shipping_addresses
UNION ALL
SELECT 'shipping_addresses' AS table_name,
       'country' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT country) AS distinct_count,
       count(*) - count(country) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(country)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(country))::INTEGER AS min_length,
       max(length(country))::INTEGER AS max_length,
       avg(length(country))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT country AS v, count(*) AS n FROM shipping_addresses WHERE country IS NOT NULL GROUP BY country ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM shipping_addresses
UNION ALL
SELECT 'shipping_addresses' AS table_name,
       'is_default' AS column_name,
       'other' AS category,
       count(*) AS total_rows,
       count(DISTINCT is_default) AS distinct_count,
       count(*) - count(is_default) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(is_default)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM shipping_addresses
UNION ALL
SELECT 'product_reviews' AS table_name,
       'review_id' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT review_id) AS distinct_count,
       count(*) - count(review_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(review_id)) / count(*) END AS null_percentage,
       min(review_id::DOUBLE) AS min_value,
       max(review_id::DOUBLE) AS max_value,
       avg(review_id::DOUBLE) AS mean_value,
       stddev_samp(review_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name,
       'product_id' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT product_id) AS distinct_count,
       count(*) - count(product_id) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(product_id)) / count(*) END AS null_percentage,
       min(product_id::DOUBLE) AS min_value,
       max(product_id::DOUBLE) AS max_value,
       avg(product_id::DOUBLE) AS mean_value,
       stddev_samp(product_id::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name,
       'customer_id' AS column_name,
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
FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name,
       'rating' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT rating) AS distinct_count,
       count(*) - count(rating) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(rating)) / count(*) END AS null_percentage,
       min(rating::DOUBLE) AS min_value,
       max(rating::DOUBLE) AS max_value,
       avg(rating::DOUBLE) AS mean_value,
       stddev_samp(rating::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name,
       'title' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT title) AS distinct_count,
       count(*) - count(title) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(title)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(title))::INTEGER AS min_length,
       max(length(title))::INTEGER AS max_length,
       avg(length(title))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT title AS v, count(*) AS n FROM product_reviews WHERE title IS NOT NULL GROUP BY title ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name,
       'review_text' AS column_name,
       'string' AS category,
       count(*) AS total_rows,
       count(DISTINCT review_text) AS distinct_count,
       count(*) - count(review_text) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(review_text)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       min(length(review_text))::INTEGER AS min_length,
       max(length(review_text))::INTEGER AS max_length,
       avg(length(review_text))::DOUBLE AS avg_length,
       coalesce((SELECT list({'value': v, 'frequency': n} ORDER BY n DESC, v) FROM (SELECT review_text AS v, count(*) AS n FROM product_reviews WHERE review_text IS NOT NULL GROUP BY review_text ORDER BY n DESC, v LIMIT 10)), []) AS top_values
FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name,
       'created_at' AS column_name,
       'datetime' AS category,
       count(*) AS total_rows,
       count(DISTINCT created_at) AS distinct_count,
       count(*) - count(created_at) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(created_at)) / count(*) END AS null_percentage,
       NULL::DOUBLE AS min_value,
       NULL::DOUBLE AS max_value,
       NULL::DOUBLE AS mean_value,
       NULL::DOUBLE AS std_dev,
       min(created_at::TIMESTAMP) AS min_date,
       max(created_at::TIMESTAMP) AS max_date,
       date_diff('day', min(created_at::TIMESTAMP)::DATE, max(created_at::TIMESTAMP)::DATE)::INTEGER AS date_range_days,
       coalesce(bool_or(created_at::TIMESTAMP <> date_trunc('day', created_at::TIMESTAMP)), false) AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name,
       'helpful_votes' AS column_name,
       'numeric' AS category,
       count(*) AS total_rows,
       count(DISTINCT helpful_votes) AS distinct_count,
       count(*) - count(helpful_votes) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) - count(helpful_votes)) / count(*) END AS null_percentage,
       min(helpful_votes::DOUBLE) AS min_value,
       max(helpful_votes::DOUBLE) AS max_value,
       avg(helpful_votes::DOUBLE) AS mean_value,
       stddev_samp(helpful_votes::DOUBLE) AS std_dev,
       NULL::TIMESTAMP AS min_date,
       NULL::TIMESTAMP AS max_date,
       NULL::INTEGER AS date_range_days,
       NULL::BOOLEAN AS has_time_component,
       NULL::INTEGER AS min_length,
       NULL::INTEGER AS max_length,
       NULL::DOUBLE AS avg_length,
       NULL::STRUCT(value VARCHAR, frequency BIGINT)[] AS top_values
FROM product_reviews
