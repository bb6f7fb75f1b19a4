WITH flags AS (
    SELECT v.website_session_id,
           MAX(CASE WHEN v.pageview_url = '/products' THEN 1 ELSE 0 END) AS p1,
           MAX(CASE WHEN v.pageview_url = '/the-velvet-otter' THEN 1 ELSE 0 END) AS p2,
           MAX(CASE WHEN v.pageview_url = '/cart' THEN 1 ELSE 0 END) AS p3,
           MAX(CASE WHEN v.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS p4,
           MAX(CASE WHEN v.pageview_url = '/billing' THEN 1 ELSE 0 END) AS p5,
           MAX(CASE WHEN v.pageview_url = '/thank-you' THEN 1 ELSE 0 END) AS p6
    FROM website_pageviews v
    JOIN website_sessions s ON s.website_session_id = v.website_session_id
    WHERE v.created_at BETWEEN TIMESTAMP '2012-08-05 00:00:00' AND TIMESTAMP '2012-09-05 00:00:00'
      AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    GROUP BY v.website_session_id
), counts AS (
    SELECT COUNT(*) AS total,
           COUNT(*) FILTER (WHERE p1 = 1) AS n1, COUNT(*) FILTER (WHERE p2 = 1) AS n2,
           COUNT(*) FILTER (WHERE p3 = 1) AS n3, COUNT(*) FILTER (WHERE p4 = 1) AS n4,
           COUNT(*) FILTER (WHERE p5 = 1) AS n5, COUNT(*) FILTER (WHERE p6 = 1) AS n6
    FROM flags
), steps AS (
    SELECT 1 AS step_order, '/products' AS step_url, n1 AS sessions_reached, total AS prev FROM counts
    UNION ALL
    SELECT 2 AS step_order, '/the-velvet-otter' AS step_url, n2 AS sessions_reached, n1 AS prev FROM counts
    UNION ALL
    SELECT 3 AS step_order, '/cart' AS step_url, n3 AS sessions_reached, n2 AS prev FROM counts
    UNION ALL
    SELECT 4 AS step_order, '/shipping' AS step_url, n4 AS sessions_reached, n3 AS prev FROM counts
    UNION ALL
    SELECT 5 AS step_order, '/billing' AS step_url, n5 AS sessions_reached, n4 AS prev FROM counts
    UNION ALL
    SELECT 6 AS step_order, '/thank-you' AS step_url, n6 AS sessions_reached, n5 AS prev FROM counts
)
SELECT a.step_order, a.step_url, a.sessions_reached, a.prev - a.sessions_reached AS sessions_lost,
       CASE WHEN a.prev = 0 THEN NULL
            ELSE ((20000 * a.sessions_reached + a.prev) // (2 * a.prev)) / 100.0 END AS clickthrough_pct,
       (SELECT COUNT(*) FROM steps b
        WHERE (a.prev = 0 AND b.prev = 0 AND b.step_order < a.step_order)
           OR (a.prev = 0 AND b.prev <> 0)
           OR (a.prev <> 0 AND b.prev <> 0 AND
               (b.sessions_reached * a.prev < a.sessions_reached * b.prev
                OR (b.sessions_reached * a.prev = a.sessions_reached * b.prev
                    AND b.step_order < a.step_order)))) + 1 AS bottleneck_rank
FROM steps a
