WITH v AS (SELECT DISTINCT * FROM website_pageviews),
s AS (SELECT website_session_id, MIN(website_pageview_id) AS f, COUNT(*) AS n FROM v GROUP BY 1)
SELECT CAST(v.created_at AS DATE) AS landing_date, v.pageview_url AS landing_page,
       COUNT(*) AS sessions, COUNT(*) FILTER (WHERE s.n = 1) AS bounced_sessions
FROM s JOIN v ON v.website_pageview_id = s.f
WHERE v.created_at IS NOT NULL
GROUP BY 1, 2
