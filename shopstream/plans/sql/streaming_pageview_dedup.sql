SELECT DISTINCT * FROM website_pageviews
