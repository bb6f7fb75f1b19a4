WITH timed AS (
    SELECT DISTINCT website_session_id, website_pageview_id, created_at
    FROM website_pageviews WHERE created_at IS NOT NULL
), d AS (
    SELECT website_session_id,
           (epoch_us(MAX(created_at)) - epoch_us(MIN(created_at))) / 1e6 AS duration_s
    FROM timed GROUP BY 1 HAVING COUNT(DISTINCT website_pageview_id) >= 2
), c AS (
    SELECT CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel, d.duration_s
    FROM website_sessions s JOIN d ON d.website_session_id = s.website_session_id
), r AS (
    SELECT channel, duration_s, row_number() OVER (PARTITION BY channel ORDER BY duration_s) AS rn,
           COUNT(*) OVER (PARTITION BY channel) AS n
    FROM c
)
SELECT channel, MAX(n) AS sessions,
       MAX(CASE WHEN rn = (n * 50 + 99) // 100 THEN duration_s END) AS p50_s,
       MAX(CASE WHEN rn = (n * 90 + 99) // 100 THEN duration_s END) AS p90_s,
       MAX(CASE WHEN rn = (n * 99 + 99) // 100 THEN duration_s END) AS p99_s
FROM r GROUP BY channel
