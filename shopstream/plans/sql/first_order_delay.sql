WITH s AS (
    SELECT website_session_id, user_id, created_at,
           CASE WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand'
                WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NOT NULL THEN 'paid_other'
                WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel
    FROM website_sessions WHERE created_at IS NOT NULL
),
v AS (SELECT * FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1),
o AS (SELECT user_id, MIN(created_at) AS ordered_at FROM web_orders GROUP BY 1),
latest AS (SELECT MAX(created_at) AS until FROM (SELECT created_at FROM s UNION ALL SELECT created_at FROM web_orders)),
d AS (
    SELECT channel, ordered_at, (epoch_us(COALESCE(ordered_at, until)) - epoch_us(created_at)) // 86400000000 AS days
    FROM v LEFT JOIN o USING (user_id), latest WHERE ordered_at IS NULL OR ordered_at >= created_at
),
g AS (SELECT channel, UNNEST(range(0, MAX(days) + 1))::INT AS day_number FROM d GROUP BY 1),
r AS (
    SELECT g.channel, day_number, COUNT(*) AS at_risk, COUNT(ordered_at) FILTER (WHERE days = day_number) AS first_orders
    FROM g JOIN d ON d.channel = g.channel AND days >= day_number GROUP BY 1, 2
)
SELECT *, 1 - PRODUCT(1 - first_orders / at_risk) OVER (PARTITION BY channel ORDER BY day_number) AS ordered_share FROM r
