WITH s AS (
    SELECT website_session_id, user_id, created_at, lower(trim(device_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS device,
           CASE WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'nonbrand' THEN 'paid_nonbrand'
                WHEN lower(trim(utm_campaign, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NOT NULL THEN 'paid_other'
                WHEN http_referer IS NOT NULL THEN 'organic_search' ELSE 'direct_type_in' END AS channel
    FROM website_sessions WHERE created_at IS NOT NULL
),
o AS (SELECT website_session_id, COUNT(*) AS n FROM web_orders GROUP BY 1),
c AS (
    SELECT date_trunc('month', created_at)::DATE AS month, channel, device, COUNT(*) AS s, COALESCE(SUM(n), 0)::BIGINT AS o
    FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id GROUP BY 1, 2, 3
),
a AS (SELECT month, SUM(s)::BIGINT AS s, SUM(o)::BIGINT AS o FROM c GROUP BY 1),
m AS (
    SELECT a.month, a.s AS s1, a.o AS o1, b.s AS s0, b.o AS o0
    FROM a JOIN a b ON b.month + INTERVAL 1 MONTH = a.month
),
k AS (SELECT DISTINCT m.*, c.channel, c.device FROM m JOIN c ON c.month = m.month OR c.month + INTERVAL 1 MONTH = m.month),
r AS (
    SELECT k.*, COALESCE(n.s, 0) AS sessions, COALESCE(p.s, 0) AS previous_sessions,
           COALESCE(n.o, 0) AS orders, COALESCE(p.o, 0) AS previous_orders,
           COALESCE(n.o / n.s, p.o / p.s) AS rate, COALESCE(p.o / p.s, n.o / n.s) AS previous_rate
    FROM k
    LEFT JOIN c n ON n.month = k.month AND n.channel = k.channel AND n.device IS NOT DISTINCT FROM k.device
    LEFT JOIN c p ON p.month + INTERVAL 1 MONTH = k.month AND p.channel = k.channel AND p.device IS NOT DISTINCT FROM k.device
)
SELECT month, channel, device, sessions, previous_sessions, orders, previous_orders,
       round(100 * (sessions / s1 - previous_sessions / s0) * ((rate + previous_rate) / 2 - (o1 / s1 + o0 / s0) / 2), 6) AS mix_effect,
       round(100 * (rate - previous_rate) * (sessions / s1 + previous_sessions / s0) / 2, 6) AS rate_effect
FROM r
