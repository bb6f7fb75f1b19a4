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
    SELECT created_at::DATE AS day, channel, device, COUNT(*) AS sessions, COALESCE(SUM(n), 0)::BIGINT AS orders
    FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id GROUP BY 1, 2, 3
),
g AS (
    SELECT d.day, p.channel, p.device, m.metric,
           COALESCE(CASE m.metric WHEN 'sessions' THEN c.sessions ELSE c.orders END, 0) AS value
    FROM (SELECT UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day FROM c) d
    CROSS JOIN (SELECT DISTINCT channel, device FROM c) p
    CROSS JOIN (VALUES ('sessions'), ('orders')) m(metric)
    LEFT JOIN c ON c.day = d.day AND c.channel = p.channel AND c.device IS NOT DISTINCT FROM p.device
),
e AS (
    SELECT g.day, g.channel, g.device, g.metric, g.value, list(h.value) AS usual
    FROM g LEFT JOIN g h ON h.channel = g.channel AND h.device IS NOT DISTINCT FROM g.device AND h.metric = g.metric
         AND h.day < g.day AND h.day >= g.day - 56 AND (g.day - h.day) % 7 = 0
    GROUP BY ALL
),
x AS (SELECT *, CASE WHEN len(usual) = 8 AND usual[1] IS NOT NULL THEN list_median(usual)::DOUBLE END AS expected FROM e),
y AS (
    SELECT *, CASE WHEN expected IS NOT NULL THEN
        greatest(6 * list_median(list_transform(usual, lambda v: abs(v - expected))), 3 * sqrt(expected), 3) END AS threshold
    FROM x
)
SELECT day, channel, device, metric, value, expected, threshold,
       CASE WHEN value < expected - threshold THEN 'drop' WHEN value > expected + threshold THEN 'spike' END AS alert
FROM y
