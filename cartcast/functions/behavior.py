"""The four behaviour codes, and the flags, counts and interest weights derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cartcast.settings import BehaviorWeights

VIEW, FAV, CART, BUY = 1, 2, 3, 4
BEHAVIOR_CODES = {"view": VIEW, "fav": FAV, "cart": CART, "buy": BUY}


def has_code(*codes: int) -> Column:
    return expr(f"behavior_type IN ({', '.join(map(str, codes))})")


def has_known_code() -> Column:
    return has_code(*BEHAVIOR_CODES.values())


def behavior_flags() -> list[Column]:
    """Return the 0/1 indicator columns ``is_view`` through ``is_buy``. All four are 0 for an unknown code."""
    return [
        expr(f"int(behavior_type = {code}) AS is_{name}")
        for name, code in BEHAVIOR_CODES.items()
    ]


def behavior_counts() -> list[Column]:
    """Return the count aggregates ``view_cnt`` through ``buy_cnt``."""
    return [
        expr(f"count_if(behavior_type = {code}) AS {name}_cnt")
        for name, code in BEHAVIOR_CODES.items()
    ]


def event_weight(weights: BehaviorWeights) -> Column:
    """Return the interest weight of an event, or 0 for an unknown code."""
    cases = " ".join(
        f"WHEN {code} THEN {getattr(weights, name)}D"
        for name, code in BEHAVIOR_CODES.items()
    )
    return expr(f"CASE behavior_type {cases} ELSE 0D END")


def interest_score(weights: BehaviorWeights) -> Column:
    """Return the total event weight of a user-item pair.

    It is computed from the counts because a distributed sum of doubles has non-deterministic rounding errors.
    """
    return expr(
        " + ".join(f"{name}_cnt * {getattr(weights, name)}D" for name in BEHAVIOR_CODES)
    )


def cart_ratio() -> Column:
    """Return the cart-to-view ratio, smoothed to avoid division by zero for pairs with no views."""
    return expr("cart_cnt / (view_cnt + 1)")
