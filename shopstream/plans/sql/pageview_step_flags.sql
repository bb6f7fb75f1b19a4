SELECT DISTINCT v.website_pageview_id, v.website_session_id, v.pageview_url,
       CASE WHEN v.pageview_url = '/products' THEN 1 ELSE 0 END AS products_flag,
       CASE WHEN v.pageview_url = '/the-velvet-otter' THEN 1 ELSE 0 END AS product_page_flag,
       CASE WHEN v.pageview_url = '/cart' THEN 1 ELSE 0 END AS cart_flag,
       CASE WHEN v.pageview_url = '/shipping' THEN 1 ELSE 0 END AS shipping_flag,
       CASE WHEN v.pageview_url = '/billing' THEN 1 ELSE 0 END AS billing_flag,
       CASE WHEN v.pageview_url = '/thank-you' THEN 1 ELSE 0 END AS thank_you_flag
FROM website_pageviews v
WHERE v.created_at BETWEEN TIMESTAMP '2012-08-05 00:00:00' AND TIMESTAMP '2012-09-05 00:00:00'
  AND v.website_session_id IN (
      SELECT website_session_id FROM website_sessions
      WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand')
