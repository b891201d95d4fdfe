"""Business constants and rules. Strings are always matched exactly, including case and whitespace."""

from decimal import Decimal
from typing import NamedTuple

# Order and order line statuses.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
FAILED_STATUSES = (CANCELLED, RETURNED)

# Default labels for a missing discount code, traffic source, and medium or campaign.
NO_DISCOUNT = "NO_CODE"
DIRECT_SOURCE = "organic/direct"
NO_TAG = "none"

# Event types reported by the email platform.
SENT = "sent"
OPEN = "open"
CLICK = "click"
BOUNCE = "bounce"
UNSUBSCRIBE = "unsubscribe"

# Standard VAT rate of each country that the shop is registered in.
VAT_RATES = {
    "France": Decimal("0.2"),
    "Belgique": Decimal("0.21"),
    "Suisse": Decimal("0.081"),
}


class SegmentRule(NamedTuple):
    """Score thresholds for an RFM segment. A buyer is assigned by the first rule whose minimums they both meet."""

    name: str
    min_recency_score: int
    min_frequency_score: int


# Segment names used in the CRM export.
FOUR_SEGMENT_RULES = (
    SegmentRule("Champions / Loyal Customers", 3, 3),
    SegmentRule("New Customers / Potential", 3, 1),
    SegmentRule("At Risk / Can't Lose Them", 1, 3),
    SegmentRule("Lost / Hibernating", 1, 1),
)

# Segment names used by the marketing team; recent low-frequency buyers are split into two segments.
FIVE_SEGMENT_RULES = (
    SegmentRule("Champions", 3, 3),
    SegmentRule("Potentiels", 3, 2),
    SegmentRule("Nouveaux Acheteurs", 3, 1),
    SegmentRule("À risque de churn", 1, 3),
    SegmentRule("Clients Dormants", 1, 1),
)
