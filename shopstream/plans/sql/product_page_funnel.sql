WITH firsts AS (
    SELECT p.product_id, p.page_url, v.website_session_id, MIN(v.website_pageview_id) AS f
    FROM products p JOIN website_pageviews v ON v.pageview_url = p.page_url
    GROUP BY 1, 2, 3
), g AS (
    SELECT p.product_id, p.page_url,
           COUNT(DISTINCT f.website_session_id) AS sessions,
           COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM website_pageviews c
                 WHERE c.website_session_id = f.website_session_id AND c.pageview_url = '/cart'
                   AND c.website_pageview_id > f.f) THEN f.website_session_id END) AS to_cart,
           COUNT(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM website_pageviews c
                 WHERE c.website_session_id = f.website_session_id AND c.pageview_url = '/thank-you'
                   AND c.website_pageview_id > f.f) THEN f.website_session_id END) AS to_thank_you
    FROM products p LEFT JOIN firsts f ON f.product_id = p.product_id
    GROUP BY 1, 2
)
SELECT product_id, page_url, sessions, to_cart, to_thank_you,
       CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * to_cart + sessions) // (2 * sessions)) / 10000.0 END AS cart_rate, CASE WHEN sessions = 0 THEN NULL ELSE ((20000 * to_thank_you + sessions) // (2 * sessions)) / 10000.0 END AS order_rate
FROM g
