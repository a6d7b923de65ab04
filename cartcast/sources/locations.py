"""Helpers for Hadoop file system paths and small JSON metadata files."""

from __future__ import annotations

import json
import logging
import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

PathName = str | os.PathLike
Metrics = dict[str, Any]

_REPORT_FILENAME = "report.json"


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through Hadoop, supporting local paths, HDFS and object stores."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: object) -> Location:
        return Location(self.spark, posixpath.join(self.path, str(name)))

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def matches_anything(self) -> bool:
        file_system, pattern = self._resolve()
        return bool(file_system.globStatus(pattern))

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self) -> Iterator[str]:
        """Yield the names of this directory's immediate children, or nothing if it does not exist."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            yield from (
                status.getPath().getName() for status in file_system.listStatus(path)
            )

    def first_file(self) -> Location | None:
        """Return this file, or the first data file found recursively in this directory, or None."""
        if self.is_file():
            return self
        candidates = (
            (self / name).first_file()
            for name in self.children()
            if not name.startswith(("_", "."))
        )
        return next(filter(None, candidates), None)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def write_bytes(self, content: bytes) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, content: Metrics) -> None:
        self.write_bytes(json.dumps(content, indent=2, default=str).encode())

    def read_json(self) -> Metrics | None:
        """Return the parsed JSON, or None if the file is missing or malformed, e.g. after an interrupted write."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def resolve_input_path(spark: SparkSession, path: PathName) -> Location:
    """Resolve a file, directory or glob pattern, raising ``FileNotFoundError`` if nothing matches."""
    location = Location(spark, os.fspath(path))
    if not location.matches_anything():
        raise FileNotFoundError(f"input not found: {location.path}")
    return location


def resolve_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Only a local session, whose tasks all see one disk, falls back to a temporary folder.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="cartcast-")
    if current_dir is None:
        context.setCheckpointDir(path)
    return Location(spark, path)


def resolve_output_dir(
    spark: SparkSession, output_dir: PathName | None = None
) -> Location:
    """Resolve ``output_dir``, defaulting to a unique subdirectory of the checkpoint directory."""
    if output_dir is not None:
        return Location(spark, os.fspath(output_dir))
    return resolve_checkpoint_dir(spark) / f"cartcast-{uuid.uuid4().hex}"


def write_report(output_dir: Location, **figures: Any) -> None:
    """Log a job's metrics and write them to ``report.json`` in its output directory."""
    (output_dir / _REPORT_FILENAME).write_json(figures)
    logger.info(
        "%s: %s",
        output_dir.path,
        ", ".join(f"{name}={value}" for name, value in figures.items()),
    )


def invalidate_report(output_dir: Location) -> None:
    """Clear the report before overwriting the output, so a partial run is never mistaken for a complete one."""
    (output_dir / _REPORT_FILENAME).write_json({})


def read_report(output_dir: Location) -> Metrics | None:
    return (output_dir / _REPORT_FILENAME).read_json()
