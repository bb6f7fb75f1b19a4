"""Clickstream and order analytics for an online shop, built on Spark DataFrames.

The package turns three raw tables -- visits (``website_sessions``), page loads
(``website_pageviews``) and orders (``web_orders``), plus order items, refunds,
the product catalogue and ad bid changes -- into marketing and website reports:
traffic-source rankings, conversion by channel and device, weekly trends,
entry, exit and bounce reports, conversion funnels and A/B test readouts.

Layout:

* ``sources``    -- declared table schemas and readers.
* ``functions``  -- column expressions: Sunday-first weeks, exact rates,
  channel grouping, time periods.
* ``operators``  -- DataFrame-to-DataFrame building blocks and reports.
* ``plans``      -- reports bound to their standard parameters, batch runs,
  ingest jobs and reference SQL used to check them.
* ``streaming``  -- Structured Streaming monitors over the same feeds.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
