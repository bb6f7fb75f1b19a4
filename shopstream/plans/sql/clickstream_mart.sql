WITH v AS (SELECT DISTINCT * FROM website_pageviews),
s AS (
    SELECT website_session_id, user_id, created_at, lower(trim(device_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS device,
           CASE WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand'
                WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NOT NULL THEN 'paid_other'
                WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel
    FROM website_sessions
),
t AS (
    SELECT website_session_id, created_at,
           LEAD(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at) AS later
    FROM (SELECT DISTINCT website_session_id, created_at FROM v WHERE created_at IS NOT NULL)
)
SELECT v.website_pageview_id, v.website_session_id, v.created_at,
       COALESCE(NULLIF(ltrim(rtrim(lower(split_part(v.pageview_url, '?', 1)), '/' || ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ''), '/') AS page,
       s.channel, s.device,
       ROW_NUMBER() OVER (PARTITION BY v.website_session_id ORDER BY v.website_pageview_id) AS view_number,
       v.website_pageview_id = MAX(v.website_pageview_id) OVER (PARTITION BY v.website_session_id) AS is_exit,
       date_diff('microsecond', v.created_at, t.later) / 1e6::DOUBLE AS seconds_on_page
FROM v
LEFT JOIN s ON s.website_session_id = v.website_session_id
LEFT JOIN t ON t.website_session_id = v.website_session_id AND t.created_at = v.created_at
