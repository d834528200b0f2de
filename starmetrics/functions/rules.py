"""Banding and segmentation rules used by the reports.

Each rule is a small frozen dataclass holding thresholds and labels. The
defaults are the business rules of the sales reports; callers can pass their
own thresholds (for example to tune segments to another currency) without
touching the operators. The first matching band wins, and a NULL input matches
no band, so it takes the last label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmetrics.functions.columns import ColumnOrName, _col

# Cost bands of a product, cheapest first.
COST_LABELS = ("Below 100", "100-500", "500-1000", "Above 1000")
# Customer segments by tenure and spend.
CUSTOMER_LABELS = ("VIP", "REGULAR", "NEW")
# Age groups of a customer, youngest first (the odd "Under 20-29" spelling is
# the established label of the report).
AGE_LABELS = ("Under 20", "Under 20-29", "Under 30-39", "Under 40-49", "50 and Above")
# Product performance segments, best first.
PRODUCT_LABELS = ("High-Performer", "Mid-Range", "Low-Performer")


@dataclass(frozen=True)
class CostRule:
    """``cost < low``; ``low <= cost <= mid``; ``mid < cost <= high``; else the top band."""

    low: int = 100
    mid: int = 500
    high: int = 1000
    labels: tuple[str, str, str, str] = COST_LABELS

    def band(self, cost: ColumnOrName) -> Column:
        c = _col(cost)
        return (
            F.when(c < self.low, self.labels[0])
            .when(c.between(self.low, self.mid), self.labels[1])
            .when((c > self.mid) & (c <= self.high), self.labels[2])
            .otherwise(self.labels[3])
        )


@dataclass(frozen=True)
class CustomerRule:
    """VIP: tenure of at least ``min_months`` and spend above ``vip_spend``;
    REGULAR: the same tenure and spend up to ``vip_spend``; else NEW."""

    min_months: int = 12
    vip_spend: int = 5000
    labels: tuple[str, str, str] = CUSTOMER_LABELS

    def segment(self, life_span: ColumnOrName, spend: ColumnOrName) -> Column:
        span, s = _col(life_span), _col(spend)
        tenured = span >= self.min_months
        return (
            F.when(tenured & (s > self.vip_spend), self.labels[0])
            .when(tenured & (s <= self.vip_spend), self.labels[1])
            .otherwise(self.labels[2])
        )


@dataclass(frozen=True)
class AgeRule:
    """Decade bands below ``bounds[-1]``; everything else, NULL included, is the last label."""

    bounds: tuple[int, int, int, int] = (20, 30, 40, 50)
    labels: tuple[str, str, str, str, str] = AGE_LABELS

    def band(self, age: ColumnOrName) -> Column:
        a = _col(age)
        b = self.bounds
        return (
            F.when(a < b[0], self.labels[0])
            .when(a.between(b[0], b[1] - 1), self.labels[1])
            .when(a.between(b[1], b[2] - 1), self.labels[2])
            .when(a.between(b[2], b[3] - 1), self.labels[3])
            .otherwise(self.labels[4])
        )

    def order(self) -> list[str]:
        return list(self.labels)


@dataclass(frozen=True)
class ProductRule:
    """High: sales above ``high``; Mid: at least ``mid``; else Low."""

    high: int = 50000
    mid: int = 10000
    labels: tuple[str, str, str] = PRODUCT_LABELS

    def segment(self, sales: ColumnOrName) -> Column:
        s = _col(sales)
        return F.when(s > self.high, self.labels[0]).when(s >= self.mid, self.labels[1]).otherwise(self.labels[2])


@dataclass(frozen=True)
class Rules:
    """The four rules together, as one parameter of the report operators."""

    cost: CostRule = CostRule()
    customer: CustomerRule = CustomerRule()
    age: AgeRule = AgeRule()
    product: ProductRule = ProductRule()


DEFAULT_RULES = Rules()
