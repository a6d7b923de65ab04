"""Streaming upsert of catalogue lines into the item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartcast.operators.catalog import latest_line_per_item
from cartcast.sources.locations import PathName, resolve_output_dir
from cartcast.sources.partitioned import MergeOnReadTable
from cartcast.sources.stages import Stage
from cartcast.sources.tables import stream_table
from cartcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    n_buckets: int = 32,
) -> DataFrame:
    """Upsert each item's category, keeping the row with the highest ``line_no`` regardless of arrival order.

    Each micro-batch writes only its own items, partitioned into hash buckets that are compacted independently.
    ``n_buckets`` is fixed when the table is created.
    """
    output = resolve_output_dir(spark, output_dir)
    lines_df = stream_table(spark, data_dir, "item_catalog", pace.files_per_batch)
    layout = Stage(output / "layout.json").run_once(lambda: {"n_buckets": n_buckets})

    def get_latest_items(df: DataFrame) -> DataFrame:
        return latest_line_per_item(df, expr("max(line_no) AS line_no")).selectExpr(
            "item_id",
            "line_no",
            "item_category",
            f"int(pmod(xxhash64(item_id), {layout['n_buckets']})) AS bucket",
        )

    table = MergeOnReadTable(
        output / "items", get_latest_items(lines_df).schema, "bucket", get_latest_items
    )
    run_stream(
        lines_df,
        output,
        lambda batch_df, batch_id: table.add(get_latest_items(batch_df), batch_id),
        pace,
    )
    return table.read().drop("bucket")
