WITH firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv
    FROM website_pageviews
    WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
    GROUP BY website_session_id
)
SELECT v.pageview_url AS entry_page, COUNT(DISTINCT f.website_session_id) AS entry_volume
FROM firsts f
JOIN (SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews) v
  ON v.website_pageview_id = f.first_pv
GROUP BY v.pageview_url
