WITH c AS (
    SELECT website_session_id AS id, COUNT(DISTINCT website_pageview_id) AS views
    FROM website_pageviews
    WHERE COALESCE(NULLIF(ltrim(rtrim(lower(split_part(pageview_url, '?', 1)), '/' || ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '/') = '/thank-you'
    GROUP BY 1
),
o AS (
    SELECT website_session_id AS id, COUNT(*) AS n, SUM(price_usd) FILTER (WHERE place > 1) AS repeated
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY website_session_id ORDER BY created_at, order_id) AS place FROM web_orders)
    WHERE website_session_id IS NOT NULL
    GROUP BY 1
)
SELECT id AS website_session_id, id IN (SELECT website_session_id FROM website_sessions) AS known_session,
       COALESCE(views, 0) AS confirmation_views, COALESCE(n, 0) AS orders,
       COALESCE(repeated, 0)::DECIMAL(20,2) AS repeated_revenue_usd
FROM c FULL JOIN o USING (id)
WHERE n IS NULL OR views IS NULL OR n > 1
