SELECT DISTINCT v.website_pageview_id, v.created_at, v.website_session_id, v.pageview_url
FROM website_pageviews v
WHERE v.website_pageview_id > (
    SELECT MIN(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/billing-2'
)
