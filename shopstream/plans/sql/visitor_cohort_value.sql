WITH s AS (
    SELECT website_session_id, user_id, created_at, lower(trim(device_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS device,
           CASE WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand'
                WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NOT NULL THEN 'paid_other'
                WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel
    FROM website_sessions WHERE created_at IS NOT NULL
),
v AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month, channel
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS place FROM s)
    WHERE place = 1
),
r AS (SELECT order_id, SUM(refund_amount_usd) AS refund FROM order_item_refunds GROUP BY 1),
o AS (
    SELECT user_id, created_at, price_usd - COALESCE(refund, 0) AS net
    FROM web_orders LEFT JOIN r ON r.order_id = web_orders.order_id
),
last AS (SELECT date_trunc('month', MAX(created_at))::DATE AS month FROM (SELECT created_at FROM s UNION ALL SELECT created_at FROM o)),
g AS (
    SELECT cohort_month, channel, COUNT(*) AS visitors,
           UNNEST(range(0, date_diff('month', cohort_month, (SELECT month FROM last)) + 1))::INT AS month_number
    FROM v GROUP BY 1, 2
),
a AS (
    SELECT cohort_month, v.channel, date_diff('month', cohort_month, s.created_at) AS month_number, COUNT(DISTINCT s.user_id) AS active
    FROM v JOIN s ON s.user_id = v.user_id GROUP BY 1, 2, 3
),
b AS (
    SELECT cohort_month, channel, greatest(date_diff('month', cohort_month, created_at), 0) AS month_number, COUNT(*) AS n, SUM(net) AS net
    FROM v JOIN o ON o.user_id = v.user_id GROUP BY 1, 2, 3
),
x AS (
    SELECT cohort_month, channel, month_number, visitors, COALESCE(active, 0) AS active_visitors, COALESCE(n, 0) AS orders,
           COALESCE(net, 0)::DECIMAL(20,2) AS net_revenue_usd,
           (100 * SUM(COALESCE(net, 0)) OVER (PARTITION BY cohort_month, channel ORDER BY month_number))::HUGEINT AS cents
    FROM g LEFT JOIN a USING (cohort_month, channel, month_number) LEFT JOIN b USING (cohort_month, channel, month_number)
)
SELECT cohort_month, channel, month_number, visitors, active_visitors, orders, net_revenue_usd,
       (((2 * cents + visitors) // (2 * visitors))::DECIMAL(22,0) / 100)::DECIMAL(20,2) AS value_per_visitor
FROM x
