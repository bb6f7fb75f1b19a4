WITH v AS (
    SELECT website_session_id, website_pageview_id AS id, p.created_at, user_id, COALESCE(NULLIF(ltrim(rtrim(lower(split_part(pageview_url, '?', 1)), '/' || ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '/') AS page
    FROM website_pageviews p JOIN website_sessions s USING (website_session_id)
),
c AS (
    SELECT user_id, created_at AS carted_at, website_session_id FROM v WHERE page = '/cart' AND created_at IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
),
g AS (SELECT COALESCE(NULLIF(ltrim(rtrim(lower(split_part(page_url, '?', 1)), '/' || ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '/') AS page, MIN(product_id) AS product_id FROM products GROUP BY 1)
SELECT c.*,
       CASE WHEN EXISTS (FROM v WHERE v.website_session_id = c.website_session_id AND page IN ('/billing', '/billing-2')) THEN 'billing'
            WHEN EXISTS (FROM v WHERE v.website_session_id = c.website_session_id AND page = '/shipping') THEN 'shipping'
            ELSE 'cart' END AS furthest_step,
       l.product_id
FROM c LEFT JOIN (SELECT website_session_id, arg_max(product_id, id) AS product_id FROM v JOIN g USING (page) GROUP BY 1) l USING (website_session_id)
WHERE NOT EXISTS (FROM web_orders o WHERE o.user_id = c.user_id AND o.created_at >= c.carted_at)
