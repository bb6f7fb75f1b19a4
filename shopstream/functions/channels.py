"""Traffic segments and marketing channel groups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a value when it is normalised.
SPACE = " \t\n\r\f\u000b"


def normalized(col: Column | str) -> Column:
    """``col`` with surrounding white space removed and lower-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(SPACE)))


def channel_group(
    source: Column | str = "utm_source",
    campaign: Column | str = "utm_campaign",
    referer: Column | str = "http_referer",
) -> Column:
    """Marketing channel of a session from its ad tags and referrer.

    Source and campaign are compared trimmed and lower-cased:
    ``paid_nonbrand`` (a source with campaign ``nonbrand``), ``paid_brand``
    (campaign ``brand``), ``paid_other`` (any other source), then for untagged
    traffic ``organic_search`` (a referrer) or ``direct_type_in`` (none).
    """
    src = normalized(source)
    camp = normalized(campaign)
    ref = F.col(referer) if isinstance(referer, str) else referer
    return (
        F.when(src.isNotNull() & (camp == "nonbrand"), "paid_nonbrand")
        .when(camp == "brand", "paid_brand")
        .when(src.isNotNull(), "paid_other")
        .when(ref.isNotNull(), "organic_search")
        .otherwise("direct_type_in")
    )


@dataclass(frozen=True)
class Segment:
    """Sessions whose ad source and campaign equal given values exactly.

    Comparison is exact and case-sensitive, as the values are stored: a
    ``GSearch`` or ``gsearch `` spelling is outside ``Segment("gsearch", ...)``.
    Use :func:`normalized` first for case-insensitive reporting.
    A ``None`` field matches any value.
    """

    utm_source: str | None = None
    utm_campaign: str | None = None

    def contains(self) -> Column:
        cond = F.lit(True)
        if self.utm_source is not None:
            cond = cond & (F.col("utm_source") == self.utm_source)
        if self.utm_campaign is not None:
            cond = cond & (F.col("utm_campaign") == self.utm_campaign)
        return cond


# Paid search, non-brand campaigns: the shop's main paid channel.
PAID_NONBRAND = Segment("gsearch", "nonbrand")
ALL_TRAFFIC = Segment()
