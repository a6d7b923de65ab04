"""DuckDB SQL for the expected item table after all catalogue lines have been processed."""

from cartcast.plans.common_sql import ITEMS

LATEST_LINES = f"""
WITH {ITEMS}
SELECT item_id, line_no, item_category FROM items"""
