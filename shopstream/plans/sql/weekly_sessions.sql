SELECT MIN(CAST(created_at AS DATE)) AS start_of_week,
       CAST(strftime(created_at, '%U') AS INTEGER) AS week_num,
       COUNT(website_session_id) AS num_sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-05-10 00:00:00'
  AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
GROUP BY year(created_at), CAST(strftime(created_at, '%U') AS INTEGER)
