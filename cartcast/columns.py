"""Column names shared across modules."""

PAIR_KEY = ["user_id", "item_id"]
PAIR_WINDOW_KEY = ["label_day", *PAIR_KEY]

EVENT_COLUMNS = [*PAIR_KEY, "behavior_type", "event_time", "event_date"]

COUNT_COLUMNS = ["view_cnt", "fav_cnt", "cart_cnt", "buy_cnt"]
LAST_DAY_COUNT_COLUMNS = ["last_day_view_cnt", "last_day_cart_cnt", "last_day_buy_cnt"]

# Model inputs, in feature vector order.
FEATURE_COLUMNS = [
    *COUNT_COLUMNS,
    "script_b_score",
    *LAST_DAY_COUNT_COLUMNS,
    "cart_ratio",
    "hours_to_pred",
]

# Key, metadata and feature columns for a user-item pair, in the order they are stored.
FEATURE_TABLE_COLUMNS = [
    *PAIR_WINDOW_KEY,
    *COUNT_COLUMNS,
    "last_time",
    "item_category",
    "script_b_score",
    *LAST_DAY_COUNT_COLUMNS,
    "cart_ratio",
    "hours_to_pred",
]
