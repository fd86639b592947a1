"""List and read folders of input files on the executors.

Spark's built-in file sources skip empty files and names that start with '_' or '.'. This reader includes every file.
"""

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.schemas import BINARY, INTEGER, LONG, TEXT, TIMESTAMP, build_schema
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.scratch import materialise
from ordermill.sources.tables import stream_table
from ordermill.validation import require

# `path` is relative to the folder. `size` is null for subfolders and deleted files.
_LISTING_SCHEMA = build_schema(path=TEXT, modified_at=TIMESTAMP, size=LONG)
_CHANGES_SCHEMA = build_schema(
    path=TEXT, modified_at=TIMESTAMP, size=LONG, poll_no=INTEGER
)
_CONTENTS_SCHEMA = build_schema(
    path=TEXT, modified_at=TIMESTAMP, poll_no=INTEGER, content=BINARY
)

_BYTES_PER_BATCH = 16 << 20


@dataclass(frozen=True)
class InputFolder:
    """A source that reads the files in a folder, including its subfolders if `recursive` is set.

    suffix: only files with this suffix are opened; other files get empty content.
    present: transforms rows of `path`, `modified_at`, `poll_no` and `content` into the caller's output schema.
    """

    spark: SparkSession
    location: str
    suffix: str
    present: Callable[[DataFrame], DataFrame]
    recursive: bool = False

    def load(self) -> DataFrame:
        """Load all files currently in the folder."""
        return self._read(self._listing().withColumn("poll_no", lit(0)))

    def poll(self, changelog_path: str) -> DataFrame:
        """Append the folder's changes to the changelog, and return a stream of all changes recorded there.

        A file is emitted when it is new or its modification time or size changes, and with null `content` when deleted.
        """
        HadoopPath(self.spark, changelog_path).make_folder()
        changelog_df = self.spark.read.schema(_CHANGES_SCHEMA).parquet(changelog_path)
        file_state = when(isnotnull("size"), struct("modified_at", "size"))
        previous_df = changelog_df.groupBy("path").agg(
            max_by(file_state, "poll_no").alias("before")
        )
        joined_df = (
            self._listing()
            .select("path", file_state.alias("now"))
            .join(previous_df, "path", "full")
        )
        poll_no = (
            changelog_df.agg(coalesce(F.max("poll_no"), lit(0)) + 1)
            .scalar()
            .alias("poll_no")
        )
        has_changed = ~col("now").eqNullSafe(col("before"))
        changes_df = materialise(
            joined_df.where(has_changed).select("path", "now.*", poll_no)
        )
        if not changes_df.isEmpty():
            changes_df.write.parquet(changelog_path, mode="append")
        return self._read(stream_table(self.spark, changelog_path, _CHANGES_SCHEMA))

    def _listing(self) -> DataFrame:
        """List the top level in a single task and then, if `recursive` is set, the subfolders in parallel."""
        folder = HadoopPath(self.spark, self.location)
        require(folder.is_folder(), f"{self.location} is not a folder")
        uri = folder.arrow_address()
        schema = to_arrow_schema(_LISTING_SCHEMA)
        recursive = self.recursive

        def list_entries(subfolder: str) -> pa.RecordBatch:
            filesystem, root = fs.FileSystem.from_uri(uri)
            file_infos = filesystem.get_file_info(
                fs.FileSelector(
                    posixpath.join(root, subfolder), recursive=bool(subfolder)
                )
            )
            paths = [posixpath.relpath(info.path, root) for info in file_infos]
            sizes = [info.size if info.is_file else None for info in file_infos]
            return pa.record_batch(
                [paths, [info.mtime for info in file_infos], sizes], schema
            )

        def expand_subfolders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.cast(schema)
                yield from map(
                    list_entries,
                    batch["path"].filter(batch["size"].is_null()).to_pylist(),
                )

        listing_df = self.spark.range(0, 1, 1, 1).mapInArrow(
            lambda batches: (list_entries("") for _ in batches), _LISTING_SCHEMA
        )
        if recursive:
            listing_df = self._spread(listing_df).mapInArrow(
                expand_subfolders, _LISTING_SCHEMA
            )
        return listing_df.where(isnotnull("size"))

    def _read(self, changes_df: DataFrame) -> DataFrame:
        uri = HadoopPath(self.spark, self.location).arrow_address()
        suffix = self.suffix

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                offset, contents, buffered_bytes = 0, [], 0
                for path, size in zip(
                    batch["path"].to_pylist(), batch["size"].to_pylist()
                ):
                    contents.append(
                        None
                        if size is None
                        else _read_content(
                            filesystem, posixpath.join(root, path), suffix
                        )
                    )
                    buffered_bytes += size or 0
                    if buffered_bytes >= _BYTES_PER_BATCH or offset + len(
                        contents
                    ) == len(batch):
                        metadata_batch = batch.slice(
                            offset, len(contents)
                        ).drop_columns("size")
                        yield metadata_batch.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        offset = offset + len(contents)
                        contents = []
                        buffered_bytes = 0

        return self.present(
            self._spread(changes_df).mapInArrow(read_files, _CONTENTS_SCHEMA)
        )

    def _spread(self, entries_df: DataFrame) -> DataFrame:
        """Repartition by full path to avoid skew, since one subfolder may hold most of the files."""
        return entries_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )


def _read_content(filesystem: fs.FileSystem, path: str, suffix: str) -> bytes | None:
    """Read a file that matches the suffix, returning None if it was deleted after being listed."""
    if not path.endswith(suffix):
        return b""
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None
