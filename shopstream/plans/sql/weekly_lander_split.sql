WITH first_view AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv FROM website_pageviews GROUP BY 1
), urls AS (
    SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
), s AS (
    SELECT website_session_id, created_at, CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel FROM website_sessions WHERE created_at IS NOT NULL
), landed AS (
    SELECT s.website_session_id, s.created_at, s.channel, u.pageview_url AS landing_page
    FROM s JOIN first_view f ON f.website_session_id = s.website_session_id
    JOIN urls u ON u.website_pageview_id = f.first_pv
    WHERE s.channel IN ('paid_nonbrand', 'paid_brand', 'paid_other')
), g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(strftime(created_at, '%U') AS INTEGER) AS week_num,
           greatest(CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER), make_date(year(created_at), 1, 1)) AS start_of_week,
           channel, landing_page, COUNT(DISTINCT website_session_id) AS sessions
    FROM landed GROUP BY ALL
)
SELECT year, week_num, start_of_week, channel, landing_page, sessions,
       ((20000 * sessions + SUM(sessions) OVER w) // (2 * SUM(sessions) OVER w)) / 100.0 AS share_pct
FROM g WINDOW w AS (PARTITION BY year, week_num, channel)
