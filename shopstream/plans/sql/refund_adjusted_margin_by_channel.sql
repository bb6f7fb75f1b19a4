WITH s AS (
    SELECT website_session_id, CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel FROM website_sessions
), r AS (
    SELECT order_id, SUM(refund_amount_usd) AS refund_usd FROM order_item_refunds GROUP BY 1
), g AS (
    SELECT s.channel, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders,
           COUNT(r.order_id) AS refunded_orders,
           CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(20,2)) AS revenue_usd,
           CAST(COALESCE(SUM(o.price_usd - o.cogs_usd), 0) AS DECIMAL(20,2)) AS margin_usd,
           CAST(COALESCE(SUM(r.refund_usd), 0) AS DECIMAL(20,2)) AS refund_usd
    FROM s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
    LEFT JOIN r ON r.order_id = o.order_id
    GROUP BY 1
), n AS (
    SELECT *, CAST(margin_usd - refund_usd AS DECIMAL(20,2)) AS net_margin_usd FROM g
)
SELECT channel, sessions, orders, refunded_orders, revenue_usd, margin_usd, refund_usd, net_margin_usd,
       CASE WHEN sessions = 0 THEN NULL ELSE CAST((CASE WHEN net_margin_usd < 0 THEN -1 ELSE 1 END) * ((2 * CAST(round(abs(net_margin_usd) * 100) AS HUGEINT) + sessions) // (2 * sessions)) / 100.0 AS DECIMAL(20,2)) END AS net_margin_per_session,
       CASE WHEN orders = 0 THEN NULL ELSE ((20000 * refunded_orders + orders) // (2 * orders)) / 10000.0 END AS refunded_order_rate
FROM n
