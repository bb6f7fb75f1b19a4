WITH chosen AS (
    SELECT website_session_id FROM website_sessions
    WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
      AND created_at BETWEEN TIMESTAMP '2012-08-05 00:00:00' AND TIMESTAMP '2012-09-05 00:00:00'
), firsts AS (
    SELECT website_session_id, MIN(website_pageview_id) AS first_pv FROM website_pageviews GROUP BY 1
), t0 AS (
    SELECT c.website_session_id, f.first_pv AS m
    FROM chosen c JOIN firsts f ON f.website_session_id = c.website_session_id
    WHERE (SELECT MIN(pageview_url) FROM website_pageviews v WHERE v.website_pageview_id = f.first_pv) = '/lander-1'
), t1 AS (
    SELECT t.website_session_id, MIN(v.website_pageview_id) AS m
    FROM t0 t JOIN website_pageviews v
      ON v.website_session_id = t.website_session_id AND v.pageview_url = '/products' AND v.website_pageview_id > t.m
    GROUP BY 1
), t2 AS (
    SELECT t.website_session_id, MIN(v.website_pageview_id) AS m
    FROM t1 t JOIN website_pageviews v
      ON v.website_session_id = t.website_session_id AND v.pageview_url = '/the-velvet-otter' AND v.website_pageview_id > t.m
    GROUP BY 1
), t3 AS (
    SELECT t.website_session_id, MIN(v.website_pageview_id) AS m
    FROM t2 t JOIN website_pageviews v
      ON v.website_session_id = t.website_session_id AND v.pageview_url = '/cart' AND v.website_pageview_id > t.m
    GROUP BY 1
), t4 AS (
    SELECT t.website_session_id, MIN(v.website_pageview_id) AS m
    FROM t3 t JOIN website_pageviews v
      ON v.website_session_id = t.website_session_id AND v.pageview_url = '/shipping' AND v.website_pageview_id > t.m
    GROUP BY 1
), t5 AS (
    SELECT t.website_session_id, MIN(v.website_pageview_id) AS m
    FROM t4 t JOIN website_pageviews v
      ON v.website_session_id = t.website_session_id AND v.pageview_url = '/billing' AND v.website_pageview_id > t.m
    GROUP BY 1
), t6 AS (
    SELECT t.website_session_id, MIN(v.website_pageview_id) AS m
    FROM t5 t JOIN website_pageviews v
      ON v.website_session_id = t.website_session_id AND v.pageview_url = '/thank-you' AND v.website_pageview_id > t.m
    GROUP BY 1
)
SELECT (SELECT COUNT(*) FROM t0) AS total_sessions,
       (SELECT COUNT(*) FROM t1) AS to_products,
       (SELECT COUNT(*) FROM t2) AS to_product_page,
       (SELECT COUNT(*) FROM t3) AS to_cart,
       (SELECT COUNT(*) FROM t4) AS to_shipping,
       (SELECT COUNT(*) FROM t5) AS to_billing,
       (SELECT COUNT(*) FROM t6) AS to_thank_you
