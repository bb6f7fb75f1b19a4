SELECT v.website_session_id,
       MAX(CASE WHEN v.pageview_url = '/products' THEN 1 ELSE 0 END) AS made_to_products,
       MAX(CASE WHEN v.pageview_url = '/the-velvet-otter' THEN 1 ELSE 0 END) AS made_to_product_page,
       MAX(CASE WHEN v.pageview_url = '/cart' THEN 1 ELSE 0 END) AS made_to_cart,
       MAX(CASE WHEN v.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS made_to_shipping,
       MAX(CASE WHEN v.pageview_url = '/billing' THEN 1 ELSE 0 END) AS made_to_billing,
       MAX(CASE WHEN v.pageview_url = '/thank-you' THEN 1 ELSE 0 END) AS made_to_thank_you
FROM website_pageviews v
JOIN website_sessions s ON s.website_session_id = v.website_session_id
WHERE v.created_at BETWEEN TIMESTAMP '2012-08-05 00:00:00' AND TIMESTAMP '2012-09-05 00:00:00'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
GROUP BY v.website_session_id
