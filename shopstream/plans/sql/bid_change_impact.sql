WITH counted AS (
    SELECT c.bid_change_id,
           COUNT(s.website_session_id) FILTER (
               WHERE s.created_at >= c.changed_at - INTERVAL 21 DAY AND s.created_at < c.changed_at
           ) AS sessions_before,
           COUNT(s.website_session_id) FILTER (
               WHERE s.created_at >= c.changed_at AND s.created_at < c.changed_at + INTERVAL 21 DAY
           ) AS sessions_after
    FROM channel_bid_changes c
    LEFT JOIN website_sessions s
      ON s.utm_source = c.utm_source AND s.utm_campaign = c.utm_campaign
     AND (c.device_type IS NULL OR s.device_type = c.device_type)
    GROUP BY c.bid_change_id
)
SELECT c.bid_change_id, c.changed_at, c.direction, n.sessions_before, n.sessions_after,
       n.sessions_after - n.sessions_before AS change_abs,
       CASE WHEN n.sessions_before = 0 THEN NULL
            ELSE sign(n.sessions_after - n.sessions_before)
                 * ((20000 * abs(n.sessions_after - n.sessions_before) + n.sessions_before)
                    // (2 * n.sessions_before)) / 100.0 END AS change_pct
FROM channel_bid_changes c JOIN counted n ON n.bid_change_id = c.bid_change_id
