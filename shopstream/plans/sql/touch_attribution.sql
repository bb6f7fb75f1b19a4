WITH s AS (
    SELECT website_session_id, user_id, created_at, CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel FROM website_sessions
), firsts AS (
    SELECT user_id, channel AS first_channel FROM (
        SELECT user_id, channel, row_number() OVER (
            PARTITION BY user_id ORDER BY created_at ASC NULLS LAST, website_session_id) AS rn
        FROM s) WHERE rn = 1
), placed AS (
    SELECT o.order_id, s.channel AS last_channel, f.first_channel
    FROM web_orders o JOIN s ON s.website_session_id = o.website_session_id
    JOIN firsts f ON f.user_id = s.user_id
), credits AS (
    SELECT first_channel AS channel, 1 AS ft, 0 AS lt FROM placed
    UNION ALL SELECT last_channel, 0, 1 FROM placed
)
SELECT channel, CAST(SUM(ft) AS BIGINT) AS first_touch_orders, CAST(SUM(lt) AS BIGINT) AS last_touch_orders
FROM credits GROUP BY channel
