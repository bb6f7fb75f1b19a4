"""Standard parameters of the shop's analyses.

The cut-off dates are those of the original marketing and website analyses;
each report documents which clock (session start or view time) it filters.
"""

from __future__ import annotations

from shopstream.functions.channels import PAID_NONBRAND, Segment
from shopstream.functions.time import Period

SEGMENT: Segment = PAID_NONBRAND

# Traffic-source analyses: cut-offs on session start time.
TRAFFIC_SOURCES_PERIOD = Period.before("2012-04-12")
SESSION_CONVERSION_PERIOD = Period.before("2012-04-14")
WEEKLY_SESSIONS_PERIOD = Period.before("2012-05-10")
CONVERSION_BY_DEVICE_PERIOD = Period.before("2012-05-11")
WEEKLY_BY_DEVICE_PERIOD = Period.open("2012-04-15", "2012-06-09")
DEVICES = ("desktop", "mobile")

# Website-performance analyses.
TOP_PAGES_PERIOD = Period.before("2012-06-09")          # view time
ENTRY_PAGES_PERIOD = Period.before("2012-06-12")        # view time
BOUNCE_RATE_PERIOD = Period.before("2012-06-14")        # session start
HOME_PAGES = ("/home",)
LANDING_CONTROL, LANDING_VARIANT = "/home", "/lander-1"
LANDING_TEST_PERIOD = Period.before("2014-07-28")       # session start
LANDINGS_PERIOD = Period.closed("2012-06-01", "2012-08-31")  # session start
FUNNEL_PERIOD = Period.closed("2012-08-05", "2012-09-05")    # view time
BILLING_CONTROL, BILLING_VARIANT = "/billing", "/billing-2"
BILLING_TEST_PERIOD = Period.before("2012-11-10")       # view time

# Funnel steps as (column stem, exact URL), in order.
FUNNEL_STEPS = (
    ("products", "/products"),
    ("product_page", "/the-velvet-otter"),
    ("cart", "/cart"),
    ("shipping", "/shipping"),
    ("billing", "/billing"),
    ("thank_you", "/thank-you"),
)
ORDERED_FUNNEL_ENTRY = "/lander-1"

# Break-even conversion percent of paid traffic.
TARGET_CONVERSION_PCT = 4
# Days on each side of a bid change.
BID_CHANGE_WINDOW_DAYS = 21
# Cut between training and scored sessions of the propensity model.
PROPENSITY_CUTOFF = "2014-09-01"
