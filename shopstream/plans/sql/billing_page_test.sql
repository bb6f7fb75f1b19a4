WITH launch AS (
    SELECT MIN(website_pageview_id) AS b FROM website_pageviews WHERE pageview_url = '/billing-2'
), seen AS (
    SELECT DISTINCT v.pageview_url AS billing_page, v.website_session_id
    FROM website_pageviews v, launch
    WHERE v.website_pageview_id > launch.b
      AND v.created_at < TIMESTAMP '2012-11-10 00:00:00'
      AND v.pageview_url IN ('/billing', '/billing-2')
)
SELECT s.billing_page,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       ((20000 * COUNT(DISTINCT o.order_id) + COUNT(DISTINCT s.website_session_id))
        // (2 * COUNT(DISTINCT s.website_session_id))) / 10000.0 AS order_rate
FROM seen s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY s.billing_page
