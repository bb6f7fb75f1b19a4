SELECT website_session_id,
       lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS utm_source_norm,
       lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS utm_campaign_norm,
       lower(trim(device_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS device_norm,
       CASE WHEN lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand' WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand' WHEN utm_source IS NOT NULL THEN 'paid_other' WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel
FROM website_sessions
