"""Plain partitioned Parquet tables that jobs update in place. Each table expects one writer at a time."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartcast.operators.lookup import Sizes, pack_partitions_by, rows_per_task
from cartcast.runtime import map_concurrently, create_local_df
from cartcast.sources.locations import Metrics, Location
from cartcast.sources.stages import Stage

# Number of loads in a partition that triggers compaction into a single load.
COMPACTION_THRESHOLD = 32

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task writes more partitions than this only if they are small, and then sorts only the remaining rows.
_MAX_CONCURRENT_WRITERS = 16


def partition_values(directory: Location, column: str) -> set[str]:
    """Return the values of ``column`` that have a partition subdirectory."""
    prefix = f"{column}="
    return {
        name.removeprefix(prefix)
        for name in directory.children()
        if name.startswith(prefix)
    }


class PartitionedTable:
    """A Parquet table partitioned by the date or integer column ``partition_by``.

    ``incoming`` optionally gives the number of rows to be written to each partition.
    """

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        partition_by: str,
        incoming: Sizes | None = None,
    ) -> None:
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.incoming = incoming or {}

    def partition(self, value: object) -> Location:
        return self.location / f"{self.partition_by}={value}"

    def partitions(self) -> set[str]:
        return partition_values(self.location, self.partition_by)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition values in ``df`` as strings, because Spark's date range exceeds Python's."""
        return {
            value
            for (value,) in df.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, all other partitions are pruned before file listing."""
        if partitions is None:
            return self._read_folders([self.location] if self.location.exists() else [])
        return self._read_folders(
            [self.partition(value) for value in self._stored(partitions)]
        )

    def _stored(self, partitions: Iterable[object] | None) -> list[str]:
        return sorted(
            self.partitions()
            if partitions is None
            else self.partitions() & set(map(str, partitions))
        )

    def _read_folders(self, dirs: Sequence[Location]) -> DataFrame:
        if not dirs:
            return create_local_df(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*(directory.path for directory in dirs)).select(
            *self.schema.names
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition to avoid small files, splitting skewed partitions across tasks.

        Row counts are preferred: Spark splits by compressed size, which can give a task many millions of narrow rows.
        """
        df = df.select(*self.schema.names)
        if sum(self.incoming.values()) > rows_per_task(df.sparkSession):
            return pack_partitions_by(df, self.partition_by, self.incoming)
        return df.hint("rebalance", self.partition_by)

    def _write(
        self, df: DataFrame, overwrite_mode: str, *subpartition_columns: str
    ) -> None:
        """Write ``df`` with concurrent file writers, so tasks need not buffer and sort all their rows first."""
        if df.sparkSession.conf.get(CONCURRENT_WRITERS_SETTING, None) is None:
            df.sparkSession.conf.set(
                CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS
            )
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(
            self.location.path,
            mode="overwrite",
            partitionBy=[self.partition_by, *subpartition_columns],
        )


class UpdatableTable(PartitionedTable):
    """A table that is updated by overwriting whole partitions."""

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(self._clustered(df), "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
        self._write(self._clustered(df), "dynamic")


class AppendOnlyTable(PartitionedTable):
    """A table that appends rows without rewriting existing files."""

    def expecting(self, row_counts: Sizes) -> AppendOnlyTable:
        """Return a handle to the same table that sizes write tasks using the given per-partition row counts."""
        return AppendOnlyTable(
            self.location, self.schema, self.partition_by, row_counts
        )

    def put(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as load ``load_id`` without deduplication. Retrying the write overwrites its rows.

        Each load has its own subdirectories, because a plain append would also commit any files that a
        killed run left in the table's temporary directory.
        """
        self._write(
            self._clustered(df).withColumn("load_id", lit(load_id)),
            "dynamic",
            "load_id",
        )

    def replace_all(self, df: DataFrame, load_id: str) -> None:
        """Overwrite the whole table with ``df`` as a single load."""
        self._write(
            self._clustered(df).withColumn("load_id", lit(load_id)), "static", "load_id"
        )

    def loads(self, partitions: Iterable[object] | None = None) -> dict[str, list[str]]:
        """Map each load id to the partitions it wrote to, optionally restricted to ``partitions``."""
        partitions_by_load = defaultdict(list)
        for value in self._stored(partitions):
            for load_id in sorted(partition_values(self.partition(value), "load_id")):
                partitions_by_load[load_id].append(value)
        return dict(partitions_by_load)

    def read_loads(
        self, load_ids: Iterable[str], partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the rows written by the given loads, optionally restricted to ``partitions``."""
        loads = self.loads(partitions)
        dirs = [
            self.partition(value) / f"load_id={load_id}"
            for load_id in load_ids
            for value in loads[load_id]
        ]
        return self._read_folders(dirs)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate on ``keys`` and append only new keys, so replays and retries are idempotent.

        Rows with the same key must share a partition. The anti-join scans only the partitions in ``df`` and
        its range of the first key column, which skips files from older loads when ids increase monotonically.
        """
        new_df = df.dropDuplicates(list(keys))
        row_counts = {}
        if self.location.exists():
            row_counts, in_range = self._reach(df, keys[0])
            new_df = new_df.join(
                self.read(row_counts).filter(in_range).select(*keys),
                list(keys),
                "left_anti",
            )
        self.expecting(row_counts).put(new_df, f"load-{uuid.uuid4().hex}")

    def _reach(self, df: DataFrame, column: str) -> tuple[Sizes, Column]:
        """Compute per-partition row counts and a min/max range predicate on ``column`` in one pass over ``df``."""
        stats_df = df.groupBy(col(self.partition_by).cast("string").alias("value")).agg(
            F.count("*").alias("n_rows"),
            F.min(column).alias("lowest"),
            F.max(column).alias("highest"),
        )
        summary_df = stats_df.selectExpr(
            "sort_array(collect_list(struct(value, n_rows)))",
            "min(lowest)",
            "max(highest)",
        )
        ((row_counts, min_value, max_value),) = summary_df.collect()
        return dict(row_counts), col(column).between(min_value, max_value)


class MergeOnReadTable:
    """A table that appends each micro-batch as a delta and merges the deltas on read with ``merge_func``.

    Write volume depends on batch size rather than table size. ``merge_func`` must preserve the schema and return the
    same result whether or not some rows have already been merged, as sum and max aggregations do.
    """

    def __init__(
        self,
        location: Location,
        schema: str | StructType,
        partition_by: str,
        merge_func: Callable[[DataFrame], DataFrame],
        compaction_threshold: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.parts = AppendOnlyTable(location, schema, partition_by)
        self._fold = merge_func
        self._compact_at = compaction_threshold
        self._journal = Location(location.spark, f"{location.path}_compaction")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. A replay overwrites the batch's rows, giving exactly-once semantics."""
        self.compact(batch_id)
        self.parts.put(df, f"batch-{batch_id}")

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        return self._fold(self.parts.read(partitions)).select(*self.parts.schema.names)

    def parts_before(self, batch_id: int, partitions: Collection[object]) -> DataFrame:
        """Read unmerged rows from before the current batch, so a replay sees the same state as the first attempt."""
        self.compact(batch_id)
        return self.parts.read_loads(
            self.parts.loads(partitions).keys() - {f"batch-{batch_id}"}, partitions
        )

    def reset(self, partition: object, df: DataFrame) -> None:
        """Overwrite a partition with ``df`` as its base load."""
        df = (
            df.select(*self.parts.schema.names)
            .drop(self.parts.partition_by)
            .withColumn("load_id", lit("base"))
        )
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.parts.partition(partition).path,
            mode="overwrite",
            partitionBy="load_id",
        )

    def compact(self, batch_id: int) -> None:
        """Compact partitions that have reached the compaction threshold, before a batch is written.

        Merged rows are first staged outside the table, so replaying an interrupted batch can complete the commit.
        """
        staging_table = UpdatableTable(
            self._journal / "staged", self.parts.schema, self.parts.partition_by
        )

        def stage_compaction() -> Metrics:
            load_counts = Counter(
                value for values in self.parts.loads().values() for value in values
            )
            to_compact = sorted(
                value
                for value, count in load_counts.items()
                if count >= self._compact_at
            )
            if to_compact:
                staging_table.overwrite(self.read(to_compact))
            return {"partitions": to_compact}

        def commit_compaction() -> None:
            partitions = Stage(
                self._journal / "staged.json", {"batch_id": batch_id}
            ).run_once(stage_compaction)["partitions"]
            map_concurrently(
                staging_table.location.spark,
                lambda value: self.reset(value, staging_table.read([value])),
                partitions,
            )

        Stage(self._journal / "swapped.json", {"batch_id": batch_id}).run_once(
            commit_compaction
        )


def write_partitioned(df: DataFrame, target: Location, partition_by: str) -> DataFrame:
    """Overwrite the partitioned table at ``target`` with ``df`` and read it back."""
    table = UpdatableTable(target, df.schema, partition_by)
    table.overwrite(df)
    return table.read()
