WITH s AS (
    SELECT website_session_id, CAST(dayofweek(created_at) + 1 AS INTEGER) AS weekday,
           CAST(hour(created_at) AS INTEGER) AS hour, CAST(created_at AS DATE) AS day
    FROM website_sessions WHERE created_at IS NOT NULL
), days AS (
    SELECT weekday, COUNT(DISTINCT day) AS n_days FROM s GROUP BY weekday
), g AS (
    SELECT s.weekday, s.hour, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
    FROM s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT g.weekday, g.hour, g.sessions, g.orders, CASE WHEN d.n_days = 0 THEN NULL ELSE ((200 * g.sessions + d.n_days) // (2 * d.n_days)) / 100.0 END AS avg_daily_sessions
FROM g JOIN days d ON d.weekday = g.weekday
