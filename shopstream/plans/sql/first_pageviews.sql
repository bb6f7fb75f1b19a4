WITH inrange AS (
    SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url
    FROM website_pageviews
    WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
), firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pageview_id
    FROM inrange GROUP BY website_session_id
)
SELECT f.website_session_id, f.first_pageview_id, v.pageview_url AS landing_page,
       v.created_at AS landing_at
FROM firsts f JOIN inrange v ON v.website_pageview_id = f.first_pageview_id
