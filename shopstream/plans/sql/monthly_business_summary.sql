WITH g AS (
    SELECT CAST(date_trunc('month', s.created_at) AS DATE) AS month,
           COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders,
           CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(20,2)) AS revenue_usd
    FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
    WHERE s.created_at IS NOT NULL
    GROUP BY 1
)
SELECT month, sessions, orders, revenue_usd, CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * orders + sessions) // (2 * sessions)) / 100.0 END AS conversion_rate_pct,
       CASE WHEN orders = 0 THEN NULL ELSE CAST(((2 * CAST(round(revenue_usd * 100) AS HUGEINT) + orders) // (2 * orders)) / 100.0 AS DECIMAL(20,2)) END AS revenue_per_order,
       CASE WHEN sessions = 0 THEN NULL ELSE CAST(((2 * CAST(round(revenue_usd * 100) AS HUGEINT) + sessions) // (2 * sessions)) / 100.0 AS DECIMAL(20,2)) END AS revenue_per_session
FROM g
