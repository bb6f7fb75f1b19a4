WITH s AS (
    SELECT COUNT(*) AS total,
           COUNT(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
           COUNT(*) FILTER (WHERE (utm_source IS NOT NULL
                                   AND utm_source <> lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))))
                               OR (utm_campaign IS NOT NULL
                                   AND utm_campaign <> lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))))
             AS noncanonical_utm,
           COUNT(*) FILTER (WHERE device_type IS NULL OR device_type NOT IN ('desktop', 'mobile')) AS unknown_device
    FROM website_sessions
), p AS (
    SELECT COUNT(*) AS total,
           COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews)) AS repeated_rows,
           COUNT(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
           COUNT(*) FILTER (WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions))
             AS orphan_session,
           COUNT(*) FILTER (WHERE pageview_url LIKE '%?%' OR regexp_matches(pageview_url, '\s')
                               OR pageview_url <> lower(pageview_url)
                               OR (pageview_url LIKE '%/' AND length(pageview_url) > 1)) AS noncanonical_url
    FROM website_pageviews
), o AS (
    SELECT COUNT(*) AS total,
           COUNT(*) FILTER (WHERE website_session_id IS NULL) AS null_session,
           COUNT(*) FILTER (WHERE website_session_id IS NOT NULL
                              AND website_session_id NOT IN (SELECT website_session_id FROM website_sessions))
             AS orphan_session
    FROM web_orders
)
SELECT 'website_sessions' AS table_name, 'null_created_at' AS check_name, null_created_at AS failing_rows, total AS total_rows FROM s
UNION ALL SELECT 'website_sessions', 'noncanonical_utm', noncanonical_utm, total FROM s
UNION ALL SELECT 'website_sessions', 'unknown_device', unknown_device, total FROM s
UNION ALL SELECT 'website_pageviews', 'repeated_rows', repeated_rows, total FROM p
UNION ALL SELECT 'website_pageviews', 'null_created_at', null_created_at, total FROM p
UNION ALL SELECT 'website_pageviews', 'orphan_session', orphan_session, total FROM p
UNION ALL SELECT 'website_pageviews', 'noncanonical_url', noncanonical_url, total FROM p
UNION ALL SELECT 'web_orders', 'null_session', null_session, total FROM o
UNION ALL SELECT 'web_orders', 'orphan_session', orphan_session, total FROM o
