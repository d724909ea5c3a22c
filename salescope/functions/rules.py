"""Labelling rules for customers and products.

Every rule is an ordered list of conditions: the first that holds wins, and a
null input falls through to the last label (a missing cost is 'Low Cost', a
missing birthdate 'Senior'). Thresholds are parameters; the defaults below
are the business thresholds of the standard reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(branches: list[tuple[Column, str]], default: str) -> Column:
    """First true branch wins; a null condition falls through to the next."""
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


@dataclass(frozen=True)
class SpendRule:
    """Customer spend tier: at least ``high`` or at least ``mid`` revenue."""

    high: int = 5000
    mid: int = 1000
    labels: tuple[str, str, str] = ("High Value", "Mid Value", "Low Value")

    def label(self, revenue) -> Column:
        r = _col(revenue)
        return classify([(r >= self.high, self.labels[0]), (r >= self.mid, self.labels[1])], self.labels[2])


# Labels of the spender report and of its legacy form (which wrote 'Mid spender').
SPENDER_LABELS = ("High Spender", "Mid Spender", "Low Spender")
LEGACY_SPENDER_LABELS = ("High Spender", "Mid spender", "Low Spender")


@dataclass(frozen=True)
class EngagementRule:
    """Customer engagement from active lifespan in months and distinct orders.

    Champion: lifespan >= champion_months and orders >= champion_orders.
    Loyal: lifespan >= loyal_months and orders >= loyal_orders.
    At Risk: lifespan >= loyal_months. Otherwise New. Recency plays no part.
    """

    champion_months: int = 12
    champion_orders: int = 10
    loyal_months: int = 6
    loyal_orders: int = 5

    def label(self, months, orders) -> Column:
        m, o = _col(months), _col(orders)
        return classify(
            [
                ((m >= self.champion_months) & (o >= self.champion_orders), "Champion"),
                ((m >= self.loyal_months) & (o >= self.loyal_orders), "Loyal"),
                (m >= self.loyal_months, "At Risk"),
            ],
            "New",
        )


@dataclass(frozen=True)
class CostRule:
    """Product cost tier."""

    high: int = 500
    mid: int = 100

    def label(self, cost) -> Column:
        c = _col(cost)
        return classify([(c >= self.high, "High Cost"), (c >= self.mid, "Mid Cost")], "Low Cost")


@dataclass(frozen=True)
class ProductRevenueRule:
    """Product revenue tier."""

    high: int = 50000
    mid: int = 10000

    def label(self, revenue) -> Column:
        r = _col(revenue)
        return classify([(r >= self.high, "High Performer"), (r >= self.mid, "Mid Performer")], "Low Performer")


def customer_category(spend_label, engagement_label) -> Column:
    """Combine spend and engagement tiers.

    High Value and Champion is 'Star'; Mid Value and Loyal or Champion is
    'Growth'; High Value and At Risk is 'Retention'; anything else 'Others'.
    """
    s, e = _col(spend_label), _col(engagement_label)
    return classify(
        [
            ((s == "High Value") & (e == "Champion"), "Star"),
            ((s == "Mid Value") & e.isin("Loyal", "Champion"), "Growth"),
            ((s == "High Value") & (e == "At Risk"), "Retention"),
        ],
        "Others",
    )


@dataclass(frozen=True)
class AgeRule:
    """Age group: below ``young`` is Young, below ``middle`` Middle-aged."""

    young: int = 30
    middle: int = 55

    def label(self, age) -> Column:
        a = _col(age)
        return classify([(a < self.young, "Young"), (a < self.middle, "Middle-aged")], "Senior")


def versus_average_label(value, reference) -> Column:
    """'Above Average', 'Below Average', or 'Average' (also for nulls)."""
    v, r = _col(value), _col(reference)
    return classify([(v > r, "Above Average"), (v < r, "Below Average")], "Average")


@dataclass(frozen=True)
class TierRule:
    """Customer tier of the performance report: VIP by rank, New by orders."""

    vip_rank: int = 10
    new_orders: int = 3
    regular_label: str = "Regular"

    def label(self, rank, orders) -> Column:
        return classify([(_col(rank) <= self.vip_rank, "VIP"), (_col(orders) <= self.new_orders, "New")], self.regular_label)


@dataclass(frozen=True)
class SegmentationRules:
    """All thresholds of the segmentation and performance reports."""

    spend: SpendRule = SpendRule()
    engagement: EngagementRule = EngagementRule()
    cost: CostRule = CostRule()
    product_revenue: ProductRevenueRule = ProductRevenueRule()
    age: AgeRule = AgeRule()
    tier: TierRule = TierRule()


DEFAULT_RULES = SegmentationRules()
