WITH f AS (
    SELECT website_session_id, COALESCE(NULLIF(ltrim(rtrim(lower(split_part(pageview_url, '?', 1)), '/' || ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '/') AS page, MIN(website_pageview_id) AS first_id
    FROM website_pageviews GROUP BY 1, 2
),
r AS (
    SELECT website_session_id, string_agg(page, ' > ' ORDER BY first_id) AS path, COUNT(*)::INT AS pages
    FROM f GROUP BY 1
),
o AS (SELECT website_session_id, COUNT(*) AS n, SUM(price_usd) AS revenue FROM web_orders GROUP BY 1)
SELECT path, pages, COUNT(*) AS sessions, COALESCE(SUM(n), 0)::BIGINT AS orders,
       COALESCE(SUM(revenue), 0)::DECIMAL(20,2) AS revenue_usd
FROM r LEFT JOIN o ON o.website_session_id = r.website_session_id
GROUP BY path, pages
