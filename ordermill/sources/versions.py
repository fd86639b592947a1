"""Versioned output directories with atomic commits.

Spark's overwrite mode deletes the old output before it writes the new. Instead, each run writes to its own
subdirectory and then commits it with a small numbered marker file. Readers resolve the latest marker, so they never
see the output of a failed or unfinished run. Nothing is ever deleted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ordermill.errors import ConcurrentUpdateError, InvalidInputError
from ordermill.sources.filesystem import HadoopPath


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class Version:
    """One run's output directory. `notes` is metadata that is committed with it and inherited by the next version."""

    number: int
    root: str
    name: str
    notes: dict[str, Any]

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"


class VersionedFolder:
    """A directory of numbered versions that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._markers = HadoopPath(spark, f"{self.root}/_versions")

    def current(self) -> Version | None:
        version_no = self._newest_number()
        if version_no == 0:
            return None
        marker = json.loads(self._marker(version_no).read_text())
        return Version(version_no, self.root, marker["name"], marker["notes"])

    def require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise InvalidInputError(f"nothing has been published in {self.root}")
        return version

    def notes(self) -> dict[str, Any]:
        version = self.current()
        return version.notes if version else {}

    @contextmanager
    def next_version(self) -> Iterator[Version]:
        """Yield a staged version to write to, and commit it if the block exits without an error."""
        previous = self.current()
        version_no, notes = (
            (previous.number + 1, previous.notes) if previous else (1, {})
        )
        staged = Version(
            version_no, self.root, f"v{version_no:06d}-{uuid.uuid4().hex[:8]}", notes
        )
        yield staged
        self.publish(staged)

    def publish(self, version: Version) -> None:
        if not self._marker(version.number).create_once(
            json.dumps({"name": version.name, "notes": version.notes})
        ):
            raise ConcurrentUpdateError(
                f"another run has published version {version.number} of {self.root}"
            )

    def publish_table(self, df: DataFrame, **notes: Any) -> None:
        """Write the DataFrame as Parquet and commit it as a new version."""
        with self.next_version() as staged:
            df.write.parquet(staged.path)
            staged.notes.update(notes)

    def read_table(self, schema: StructType, subdir: str = "") -> DataFrame:
        """Read a Parquet table from the current version, or return an empty DataFrame if none is committed."""
        version = self.current()
        if version is None:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{version.path}/{subdir}")

    def _marker(self, version_no: int) -> HadoopPath:
        return self._markers.child(f"{version_no:06d}.json")

    def _newest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids listing every marker."""
        latest, step = 0, 1
        while step:
            if self._marker(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
