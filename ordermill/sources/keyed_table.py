"""A copy-on-write Parquet table whose upserts replace all rows of a key together."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.concurrency import run_concurrently
from ordermill.operators.hot_keys import get_block_id, join_summary
from ordermill.sources.filesystem import HadoopPath
from ordermill.sources.scratch import materialise, scratch_scope
from ordermill.sources.versions import Version, VersionedFolder, empty_table
from ordermill.validation import require, require_integer

DEFAULT_BUCKETS = 8
# Target bucket size, used to choose the bucket count when a table is adopted or compacted.
BUCKET_BYTES = 1 << 30
# Approximate number of rows that a task can sort in memory and write as one file.
TASK_ROWS = 250_000
# Below this many rows per bucket, an extra shuffle costs less than the small files written without it.
FEW_ROWS = 32_768

# The number of the next planned update that replaces or deletes a row's key; null if there is none.
REPLACED_IN_COLUMN = "replaced_in"

_BUCKET_COLUMN = "key_bucket"
# File names are relative to the table root: <version>/<step>/key_bucket=<n>/<file>.
# Rows pending replacement by a planned update are stored in key_bucket=until_<update>, regardless of their bucket.
# The repaired rows of an adopted table are stored in key_bucket=any.
_NAME_PARTS = 4
_PARTITION_HASH = "murmur3"


class Incoming(NamedTuple):
    """Rows to write. Set `arranged` to skip the shuffle when each partition already covers only a few buckets."""

    rows: DataFrame
    arranged: bool = False

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Incoming":
        return Incoming(func(self.rows), self.arranged)


class PlannedUpdate(NamedTuple):
    """One of several updates known in advance. Its `rows` include `REPLACED_IN_COLUMN`, referencing a later update."""

    number: int
    rows: Incoming
    removed: DataFrame
    notes: Mapping[str, Any]


class KeyedTable:
    """A table stored as a list of Parquet files that contain only current rows, so a read is a plain scan.

    Files are hash-bucketed by the key, which is never null. An update scans the key column of the affected buckets,
    writes the new rows, and rewrites only the files that contained one of its keys. A file that is not bucketed yet
    is treated as part of every bucket.

    version_by: columns that determine which version of a key is newer. They are also kept in deleted keys' tombstones.
    sort_by: the sort order within each file, which lets Parquet skip row groups for filters on these columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        version_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)
        self.schema = schema
        self.key = key
        self.version_by = version_by
        self.sort_by = sort_by

    def adopt(self, path: str) -> None:
        """Initialise the table from an existing Parquet table, reading missing columns as null.

        The source is never modified. It is read in place until the first update, which copies it once into a number of
        buckets based on its size. Calling `repair` before then copies it without bucketing.
        """
        source_path = HadoopPath(self.spark, path)
        require(source_path.exists(), f"there is no table at {path}")
        with self.versions.next_version() as draft:
            require(draft.number == 1, f"{self.versions.root} already holds a table")
            draft.notes["adopted"] = str(source_path)
            draft.notes["buckets"] = self._enough_buckets(draft.notes)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, empty if it was never written. Later updates do not affect the result."""
        return self._stored(self.versions.notes()).select(*self.schema.names)

    def row_count(self) -> int:
        notes = self.versions.notes()
        return notes["row_count"] if "row_count" in notes else self.read().count()

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the given keys, scanning only their buckets."""
        notes = self.versions.notes()
        return self._named(
            self._stored(notes, self._buckets_of(keys_df, notes)).select(
                *self.schema.names
            ),
            keys_df,
        )

    def last_added(self) -> DataFrame:
        """Return the rows added by the latest update, scanning only their files."""
        version = self.versions.require_current()
        added_files = [
            name
            for name in version.notes.get("files", ())
            if name.startswith(f"{version.name}/added/")
        ]
        return self._scan(added_files).select(*self.schema.names)

    def not_outdated(self, versions_df: DataFrame) -> DataFrame:
        """Drop the input versions (one per key) that are older than the key's latest stored version or tombstone."""
        notes = self.versions.notes()
        columns = [self.key, *self.version_by]
        buckets = self._buckets_of(versions_df, notes)
        tombstones_df = self._scan(
            _filter_files_by_bucket(notes.get("removals", ()), buckets)
        )
        known_df = (
            self._stored(notes, buckets)
            .select(*columns)
            .unionByName(tombstones_df.select(*columns))
            .dropna()
            .distinct()
        )
        version = struct(*self.version_by)
        latest_df = (
            self._named(known_df, versions_df)
            .groupBy(self.key)
            .agg(F.max(version).alias("known"))
        )
        joined_df = versions_df.join(latest_df, self.key, "left")
        return joined_df.filter(isnull("known") | (version >= col("known"))).drop(
            "known"
        )

    def partitions_for(self, row_count: int) -> int | None:
        """Return a hash partition count that aligns `row_count` rows with the buckets, or None if not worthwhile.

        Buckets use the same hash as `repartition`, so repartitioning by key into a multiple of the bucket count maps
        each partition to a single bucket, and the rows can be marked as `arranged`.
        """
        notes = self.versions.notes()
        buckets = notes.get("buckets", DEFAULT_BUCKETS)
        if row_count < buckets * FEW_ROWS or not _uses_partition_hash(notes):
            return None
        num_tasks = max(
            -(-row_count // TASK_ROWS), self.spark.sparkContext.defaultParallelism
        )
        return -(-num_tasks // buckets) * buckets

    def replace(
        self,
        rows: DataFrame | Incoming,
        removed: DataFrame | None = None,
        *,
        others: Incoming | None = None,
        notes: Mapping[str, Any] | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> dict[str, Any]:
        """Upsert every key in `rows` and delete the keys in `removed`, in a single commit.

        If given, `others` replaces all remaining stored rows. `notes` and the `metrics` aggregates, evaluated over
        `rows`, are committed as version metadata. Return that metadata merged with the metadata of earlier updates.
        """
        incoming = rows if isinstance(rows, Incoming) else Incoming(rows)
        with scratch_scope(self.spark), self._next_version() as draft:
            added_files, tombstone_files, retained_files = run_concurrently(
                self.spark,
                lambda: self._write(incoming.transform(self._typed), draft, "added"),
                lambda: [] if removed is None else self._write_removals(removed, draft),
                lambda: (
                    []
                    if others is None
                    else self._write(others.transform(self._typed), draft, "kept")
                ),
            )
            aggregates = {"rows_added": count("*"), **(metrics or {})}
            metrics_row, (retained_files, retained_count) = run_concurrently(
                self.spark,
                self._scan(added_files)
                .agg(*[expr.alias(name) for name, expr in aggregates.items()])
                .first,
                lambda: (
                    self._without(added_files + tombstone_files, draft)
                    if others is None
                    else (retained_files, self._scan(retained_files).count())
                ),
            )
            draft.notes.pop("adopted", None)
            draft.notes.update(
                notes or {},
                **metrics_row.asDict(),
                row_count=retained_count + metrics_row.rows_added,
            )
            draft.notes["files"] = retained_files + added_files
            if self.version_by:
                draft.notes["removals"] = [
                    *draft.notes.get("removals", ()),
                    *tombstone_files,
                ]
        return draft.notes

    def replace_in_turns(
        self,
        updates: Iterable[PlannedUpdate],
        update_keys_df: DataFrame,
        others: Incoming | None = None,
    ) -> None:
        """Commit updates sequentially, as `replace` would, but rewrite each stored row at most once.

        `update_keys_df` has one row per key and update that replaces or deletes it, with the update number in
        `REPLACED_IN_COLUMN`. The first update moves rows pending replacement into separate files, which later updates
        simply drop from the file list.
        If given, `others` replaces the stored rows and must already include `REPLACED_IN_COLUMN`.
        """
        for index, update in enumerate(updates):
            with scratch_scope(self.spark), self._next_version() as draft:
                split_stored_rows = partial(
                    self._set_apart, update_keys_df, others, update.number, draft
                )
                added_files, tombstone_files, retained_files = run_concurrently(
                    self.spark,
                    partial(
                        self._write,
                        _repartition_pending_rows(update.rows).transform(
                            self._with_turn
                        ),
                        draft,
                        "added",
                    ),
                    partial(self._write_removals, update.removed, draft),
                    (
                        split_stored_rows
                        if index == 0
                        else partial(draft.notes.get, "files")
                    ),
                )
                for stale_key in ("adopted", "row_count", "rows_added"):
                    draft.notes.pop(stale_key, None)
                draft.notes.update(update.notes)
                draft.notes["files"] = [
                    name
                    for name in retained_files
                    if _parse_update_no(name) != update.number
                ] + added_files
                if self.version_by:
                    draft.notes["removals"] = [
                        *draft.notes.get("removals", ()),
                        *tombstone_files,
                    ]

    def repair(self, repair_func: Callable[[DataFrame], DataFrame]) -> None:
        """Apply a row-level correction in a single commit. The correction must not change keys.

        Only files containing a row flagged as `changed` are rewritten. An adopted table is copied in full, but not
        shuffled into buckets: that is deferred to the first `replace` or `compact` that has to rewrite its rows.
        """
        with self._next_version() as draft:
            corrected_df, stale_files = repair_func(self._stored(draft.notes)), set()
            if draft.notes.pop("adopted", None):
                repaired_files = self._write_without_buckets(
                    self._typed(corrected_df), draft, "repaired"
                )
            else:
                stale_files = {
                    row.in_file
                    for row in corrected_df.filter("changed")
                    .select("in_file")
                    .distinct()
                    .collect()
                }
                repaired_files = self._rewrite(
                    stale_files, repair_func, draft, "repaired"
                )
            draft.notes["files"] = [
                name for name in draft.notes.get("files", ()) if name not in stale_files
            ] + repaired_files

    def compact(self, buckets: int | None = None) -> str:
        """Compact the table into a few files in one folder that any Parquet reader can read, and return its path.

        Unless `buckets` is given, the bucket count grows with the table, so that small updates and lookups stay cheap.
        """
        with self.versions.next_version() as draft:
            if buckets is None:
                buckets = self._enough_buckets(draft.notes)
            require_integer("buckets", buckets, 1)
            files = draft.notes.get("files", ())
            has_same_bucketing = buckets == draft.notes.get(
                "buckets", DEFAULT_BUCKETS
            ) and _uses_partition_hash(draft.notes)
            if (
                files
                and has_same_bucketing
                and None not in map(_parse_bucket_id, files)
            ):
                tasks_per_bucket = self.row_count() // (buckets * TASK_ROWS) + 1
                write_rows = partial(
                    self._rewrite, files, lambda rows: rows.coalesce(tasks_per_bucket)
                )
            else:
                write_rows = partial(self._write, Incoming(self.read()))
            draft.notes.update(buckets=buckets, bucket_hash=_PARTITION_HASH)
            tombstones_df = self._scan(draft.notes.get("removals", ()))
            draft.notes["files"], draft.notes["removals"] = run_concurrently(
                self.spark,
                lambda: write_rows(draft, "rows"),
                lambda: self._write_removals(
                    tombstones_df.select(self.key, *self.version_by).distinct(), draft
                ),
            )
            draft.notes.pop("adopted", None)
        return f"{draft.path}/rows"

    def _set_apart(
        self,
        update_keys_df: DataFrame,
        others: Incoming | None,
        first_update_no: int,
        draft: Version,
    ) -> list[str]:
        """Split the stored rows so that each update replaces all of a file's rows or none, and return the files.

        Files already split this way, such as after an interrupted run, are verified by their keys and reused.
        """
        notes, retained_files = draft.notes, []
        if others is None:
            join_keys = [self.key, "in_file", "in_block"]
            next_updates_df = update_keys_df.groupBy(self.key).agg(
                F.min(REPLACED_IN_COLUMN).alias(REPLACED_IN_COLUMN)
            )

            def get_next_updates(rows: DataFrame) -> DataFrame:
                return (
                    rows.select(*join_keys)
                    .distinct()
                    .join(next_updates_df, self.key, "left")
                )

            rows = self._stored(notes, self._buckets_of(update_keys_df, notes))
            if "adopted" not in notes:
                file_updates = (
                    get_next_updates(rows)
                    .select("in_file", REPLACED_IN_COLUMN)
                    .distinct()
                    .collect()
                )
                stale_files = {
                    name
                    for name, update_no in file_updates
                    if update_no != _parse_update_no(name)
                }
                rows, retained_files = self._scan(stale_files), [
                    name for name in notes.get("files", ()) if name not in stale_files
                ]
            others = Incoming(rows.join(get_next_updates(rows), join_keys, "left"))
        is_retained = ~col(REPLACED_IN_COLUMN).eqNullSafe(first_update_no)
        return retained_files + self._write(
            others.transform(lambda rows: self._with_turn(rows.filter(is_retained))),
            draft,
            "kept",
        )

    @contextmanager
    def _next_version(self) -> Iterator[Version]:
        with self.versions.next_version() as draft:
            if _uses_partition_hash(draft.notes):
                draft.notes["bucket_hash"] = _PARTITION_HASH
            yield draft

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema)

    def _with_turn(self, rows: DataFrame) -> DataFrame:
        return rows.to(
            StructType([*self.schema, StructField(REPLACED_IN_COLUMN, LongType())])
        )

    def _without(self, key_files: list[str], draft: Version) -> tuple[list[str], int]:
        """Remove stored rows whose keys occur in `key_files`, and return the remaining files and row count."""
        notes = draft.notes
        keys_df = self._scan(key_files)
        if "adopted" not in notes and not notes.get("files"):
            return [], 0
        candidates_df = self._stored(notes, set(map(_parse_bucket_id, key_files)))
        # Include the file and block in the join key, so that a hot key is spread over as many tasks as it has blocks.
        join_keys = [self.key, "in_file", "in_block"]
        deletes_df = materialise(
            self._named(candidates_df.groupBy(*join_keys).count(), keys_df)
        )
        deletes_per_file = dict(
            deletes_df.groupBy("in_file").agg(F.sum("count")).collect()
        )
        retained_files = [
            name for name in notes.get("files", ()) if name not in deletes_per_file
        ]
        if deletes_per_file or "adopted" in notes:
            affected_df = (
                candidates_df if "adopted" in notes else self._scan(deletes_per_file)
            )
            retained_files += self._write(
                Incoming(
                    self._typed(affected_df.join(deletes_df, join_keys, "left_anti"))
                ),
                draft,
                "kept",
            )
        return retained_files, (
            notes["row_count"] - sum(deletes_per_file.values())
            if "row_count" in notes
            else self._scan(retained_files).count()
        )

    def _write(self, incoming: Incoming, draft: Version, step: str) -> list[str]:
        """Write rows partitioned by bucket or pending update, and return their files. Spark splits large buckets."""
        rows = incoming.rows
        path = f"{draft.path}/{step}"
        bucket = self._bucket(draft.notes)
        if (
            REPLACED_IN_COLUMN in rows.columns
            and REPLACED_IN_COLUMN not in self.schema.names
        ):
            bucket = coalesce(
                concat(lit("until_"), col(REPLACED_IN_COLUMN).cast("string")),
                bucket.cast("string"),
            )
        columns = [name for name in rows.columns if name in self.schema.names]
        bucketed_df = rows.select(*columns, bucket.alias(_BUCKET_COLUMN))
        if not incoming.arranged:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        sort_columns = [name for name in (*self.sort_by, self.key) if name in columns]
        bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *sort_columns).write.parquet(
            path, partitionBy=_BUCKET_COLUMN
        )
        return self._files_in(path)

    def _write_without_buckets(
        self, rows: DataFrame, draft: Version, step: str
    ) -> list[str]:
        """Write rows without shuffling or sorting them, and return their files."""
        path = f"{draft.path}/{step}/{_BUCKET_COLUMN}=any"
        rows.write.parquet(path)
        file_names = self._files_in(path)
        return [] if self._scan(file_names).isEmpty() else file_names

    def _write_removals(self, removed: DataFrame, draft: Version) -> list[str]:
        return self._write(
            Incoming(removed.select(self.key, *self.version_by)), draft, "removed"
        )

    def _rewrite(
        self,
        file_names: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        draft: Version,
        step: str,
    ) -> list[str]:
        """Rewrite files through `transform` and return the new files. Rows stay in their bucket, without a shuffle."""
        path, files_by_folder = f"{draft.path}/{step}", {}
        for name in sorted(file_names):
            files_by_folder.setdefault(name.split("/")[-2], []).append(name)

        def rewrite_folder(folder: str) -> None:
            rows = self._typed(transform(self._scan(files_by_folder[folder])))
            rows.sortWithinPartitions(*self.sort_by, self.key).write.parquet(
                f"{path}/{folder}"
            )

        run_concurrently(
            self.spark, *[partial(rewrite_folder, folder) for folder in files_by_folder]
        )
        return self._files_in(path) if files_by_folder else []

    def _files_in(self, path: str) -> list[str]:
        file_uris = (
            self.spark.read.schema(self.schema)
            .parquet(path, recursiveFileLookup=True)
            .inputFiles()
        )
        return sorted("/".join(uri.split("/")[-_NAME_PARTS:]) for uri in file_uris)

    def _stored(
        self, notes: Mapping[str, Any], buckets: Collection[int] | None = None
    ) -> DataFrame:
        if "adopted" in notes:
            return self._with_places([notes["adopted"]])
        return self._scan(_filter_files_by_bucket(notes.get("files", ()), buckets))

    def _scan(self, file_names: Iterable[str]) -> DataFrame:
        return self._with_places(self._paths(file_names))

    def _paths(self, file_names: Iterable[str]) -> list[str]:
        return [f"{self.versions.root}/{name}" for name in file_names]

    def _with_places(self, paths: list[str]) -> DataFrame:
        """Read the given paths, adding each row's source file and block ID."""
        if not paths:
            return empty_table(self.spark, self.schema).withColumns(
                {"in_file": lit(""), "in_block": lit(0)}
            )
        in_file = substring_index("_metadata.file_path", "/", -_NAME_PARTS).alias(
            "in_file"
        )
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return rows.select(
            "*", in_file, get_block_id("_metadata.row_index").alias("in_block")
        )

    def _named(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return join_summary(
            rows, keys_df.select(self.key).distinct(), [self.key], "left_semi"
        )

    def _bucket(self, notes: Mapping[str, Any]) -> Column:
        key_hash = (
            F.hash(self.key) if _uses_partition_hash(notes) else xxhash64(self.key)
        )
        return pmod(key_hash, lit(notes.get("buckets", DEFAULT_BUCKETS))).cast("int")

    def _enough_buckets(self, notes: Mapping[str, Any]) -> int:
        """Return the current bucket count, or a larger one if the table's size needs it. Files are listed, not read."""
        paths = (
            [notes["adopted"]]
            if "adopted" in notes
            else self._paths(notes.get("files", ()))
        )
        total_bytes = 0
        if paths:
            files_df = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
            total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
        return max(
            notes.get("buckets", DEFAULT_BUCKETS), -(-total_bytes // BUCKET_BYTES)
        )

    def _buckets_of(self, keys_df: DataFrame, notes: Mapping[str, Any]) -> set[int]:
        if not notes.get("files") and not notes.get("removals"):
            return set()
        return {
            row[0] for row in keys_df.select(self._bucket(notes)).distinct().collect()
        }


def _uses_partition_hash(notes: Mapping[str, Any]) -> bool:
    """Return False for legacy tables with no recorded bucket hash, which use xxhash64 until they are compacted."""
    return notes.get("bucket_hash") == _PARTITION_HASH or not (
        notes.get("files") or notes.get("removals")
    )


def _repartition_pending_rows(incoming: Incoming) -> Incoming:
    """Repartition pending rows by the update that replaces them, to avoid one small file per task and update."""
    if not incoming.arranged:
        return incoming
    pending_df = incoming.rows.filter(isnotnull(REPLACED_IN_COLUMN)).hint(
        "rebalance", REPLACED_IN_COLUMN
    )
    return incoming.transform(
        lambda rows: rows.filter(isnull(REPLACED_IN_COLUMN)).unionByName(pending_df)
    )


def _parse_bucket_id(name: str) -> int | None:
    """Return a file's bucket ID, or None if it is unbucketed (pending replacement, or repaired adopted rows)."""
    match = re.search(rf"/{_BUCKET_COLUMN}=(\d+)/", name)
    return int(match[1]) if match else None


def _parse_update_no(name: str) -> int | None:
    match = re.search(rf"/{_BUCKET_COLUMN}=until_(-?\d+)/", name)
    return int(match[1]) if match else None


def _filter_files_by_bucket(
    file_names: Iterable[str], buckets: Collection[int] | None
) -> list[str]:
    bucket_ids = {None, *(buckets or ())}
    return [
        name
        for name in file_names
        if buckets is None or _parse_bucket_id(name) in bucket_ids
    ]
