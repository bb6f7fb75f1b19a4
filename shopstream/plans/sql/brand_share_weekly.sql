WITH s AS (
    SELECT website_session_id, created_at, CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel FROM website_sessions WHERE created_at IS NOT NULL
), g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(strftime(created_at, '%U') AS INTEGER) AS week_num, MIN(CAST(created_at AS DATE)) AS start_of_week,
           COUNT(*) FILTER (WHERE channel = 'paid_nonbrand') AS paid_nonbrand,
           COUNT(*) FILTER (WHERE channel = 'paid_brand') AS paid_brand,
           COUNT(*) FILTER (WHERE channel = 'organic_search') AS organic_search,
           COUNT(*) FILTER (WHERE channel = 'direct_type_in') AS direct_type_in
    FROM s GROUP BY 1, 2
)
SELECT *, CASE WHEN paid_nonbrand = 0 THEN NULL ELSE ((20000 * (paid_brand + organic_search + direct_type_in) + paid_nonbrand) // (2 * paid_nonbrand)) / 100.0 END AS free_to_nonbrand_pct FROM g
