SELECT MIN(CAST(created_at AS DATE)) AS start_of_week,
       CAST(strftime(created_at, '%U') AS INTEGER) AS week_num,
       COUNT(DISTINCT CASE WHEN device_type = 'desktop' THEN website_session_id END) AS desktop_sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END) AS mobile_sessions,
       COUNT(DISTINCT website_session_id) AS total_sessions
FROM website_sessions
WHERE created_at > TIMESTAMP '2012-04-15 00:00:00' AND created_at < TIMESTAMP '2012-06-09 00:00:00'
  AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
GROUP BY year(created_at), CAST(strftime(created_at, '%U') AS INTEGER)
