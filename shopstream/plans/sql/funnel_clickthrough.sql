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
)
SELECT total AS total_sessions,
       CASE WHEN total = 0 THEN NULL ELSE ((20000 * n1 + total) // (2 * total)) / 100.0 END AS to_products_pct,
       CASE WHEN n1 = 0 THEN NULL ELSE ((20000 * n2 + n1) // (2 * n1)) / 100.0 END AS to_product_page_pct,
       CASE WHEN n2 = 0 THEN NULL ELSE ((20000 * n3 + n2) // (2 * n2)) / 100.0 END AS to_cart_pct,
       CASE WHEN n3 = 0 THEN NULL ELSE ((20000 * n4 + n3) // (2 * n3)) / 100.0 END AS to_shipping_pct,
       CASE WHEN n4 = 0 THEN NULL ELSE ((20000 * n5 + n4) // (2 * n4)) / 100.0 END AS to_billing_pct,
       CASE WHEN n5 = 0 THEN NULL ELSE ((20000 * n6 + n5) // (2 * n5)) / 100.0 END AS to_thank_you_pct
FROM counts
