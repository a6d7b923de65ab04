"""Table fingerprints for detecting changes between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, shiftright, xxhash64

from cartcast.sources.locations import Metrics, Location
from cartcast.sources.stages import Stage

# Row hashes are summed in chunks of this many bits to avoid overflow on large tables.
_HASH_CHUNK_BITS = 16


def file_fingerprint(df: DataFrame) -> Metrics:
    """Return ``n_rows`` and a ``digest`` that changes whenever a table file is written. Reads no data columns."""
    return _compute_fingerprint(
        df.select("_metadata.file_size", "_metadata.file_modification_time")
    )


def content_fingerprint(df: DataFrame, marker: Location) -> Metrics:
    """Return ``n_rows`` and a ``digest`` of the row contents, independent of row order and file layout.

    The result is cached in ``marker`` and recomputed only when the ``file_fingerprint`` changes.
    """
    return Stage(marker, file_fingerprint(df)).run_once(
        lambda: _compute_fingerprint(df)
    )


def _compute_fingerprint(df: DataFrame) -> Metrics:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hashes_df = df.select(xxhash64(*df.columns, *map(isnull, df.columns)).alias("hash"))
    chunks = (
        shiftright("hash", shift).bitwiseAND(2**_HASH_CHUNK_BITS - 1)
        for shift in range(0, 64, _HASH_CHUNK_BITS)
    )
    ((n_rows, *digest),) = hashes_df.agg(count("*"), *map(F.sum, chunks)).collect()
    return {"n_rows": n_rows, "digest": digest}
