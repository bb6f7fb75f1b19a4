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
)
SELECT s.device_type, COUNT(DISTINCT f.website_session_id) AS total_sessions,
       COUNT(DISTINCT CASE WHEN p1 = 1 THEN f.website_session_id END) AS to_products,
       COUNT(DISTINCT CASE WHEN p2 = 1 THEN f.website_session_id END) AS to_product_page,
       COUNT(DISTINCT CASE WHEN p3 = 1 THEN f.website_session_id END) AS to_cart,
       COUNT(DISTINCT CASE WHEN p4 = 1 THEN f.website_session_id END) AS to_shipping,
       COUNT(DISTINCT CASE WHEN p5 = 1 THEN f.website_session_id END) AS to_billing,
       COUNT(DISTINCT CASE WHEN p6 = 1 THEN f.website_session_id END) AS to_thank_you
FROM flags f JOIN website_sessions s ON s.website_session_id = f.website_session_id
GROUP BY s.device_type
