"""Parquet tables with atomic overwrites and appends that are safe for concurrent readers.

Plain Parquet writes are not atomic: an overwrite deletes the old files before the new ones exist,
and an interrupted append leaves partial output. Here each write goes to its own commit folder,

    <table>/commit=0000000007.replace.<tag>/[<partition column>=<value>/]part-*.parquet

and becomes visible only once Spark writes the `_SUCCESS` marker. Files are never overwritten or
deleted. The tag identifies the step that wrote the commit, so a restarted job can skip completed steps.
A table supports one writer at a time and any number of readers.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from depositcast.operators.skew import broadcast_if_small
from depositcast.schemas import STRING, build_struct, require_schema
from depositcast.sources.files import make_folder, glob_paths, move_folder
from depositcast.sources.small import create_empty_df

_APPEND = "append"
_REPLACE = "replace"
_STAGED_TAG_PREFIX = "staged-"
_MAX_KEYS_IN_FILTER = 500
_COMMIT_NAME_PATTERN = re.compile(r"commit=(\d+)\.(append|replace)\.([\w-]+)")


class Commit(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    mode: str
    tag: str
    path: str


class PendingAppend:
    """Rows written ahead of an append to `table`, in a new folder on the same file system.

    The append moves these files into its commit, so they are committed atomically with its own rows.
    """

    def __init__(self, table: "VersionedTable", path: str):
        self.table = table
        self.path = path

    def write(self, df: DataFrame, exclude_condition: Column) -> DataFrame:
        """Write `df` in one pass. Rows matching `exclude_condition` are left out of the append, and
        are read back from storage and returned."""
        spark = self.table.spark
        schema = self.table.schema
        require_schema(df.schema, schema, self.table.path)
        flagged_df = df.select(
            *schema.names, exclude_condition.eqNullSafe(True).alias("aside")
        )
        flagged_df.write.partitionBy("aside", *self.table.partition_by).parquet(
            self.path
        )
        excluded_paths = glob_paths(spark, f"{self.path}/aside=true")
        return (
            spark.read.schema(schema).parquet(*excluded_paths)
            if excluded_paths
            else create_empty_df(spark, schema)
        )

    def move_to(self, folder: str) -> None:
        """Move the files of the non-excluded rows, if any, to a new folder."""
        for included_path in glob_paths(self.table.spark, f"{self.path}/aside=false"):
            move_folder(self.table.spark, included_path, folder)


class VersionedTable:
    """A table whose readers see only completed commits.

    With `partition_by`, each value of the first partition column is a shard, and `replace` overwrites
    only the shards present in its input. An unpartitioned table can be seeded with `initial` rows,
    which are served until the first write, so a job can adopt an existing table without modifying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        initial: DataFrame | None = None,
    ):
        if partition_by and initial is not None:
            raise ValueError("a table with shards cannot start from initial rows")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._initial = initial

    def read(
        self, shards: Collection | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to some shards or a narrower schema.

        A table with no commits and no `initial` rows is empty.
        """
        if self._is_initial():
            return self._initial
        folders_by_shard = self._live_folders()
        selected_shards = (
            folders_by_shard.keys()
            if shards is None
            else folders_by_shard.keys() & {str(key) for key in shards}
        )
        folders = [
            folder
            for shard in sorted(selected_shards)
            for folder in folders_by_shard[shard]
        ]
        return self._scan(folders, schema or self.schema).drop("commit")

    def read_tagged(self, *tags: str) -> DataFrame:
        """Read the rows of the latest commit for each of the given tags."""
        latest_path_by_tag = {
            commit.tag: commit.path for commit in self.commits() if commit.tag in tags
        }
        return self._scan(list(latest_path_by_tag.values()), self.schema).drop("commit")

    def append(
        self, df: DataFrame, tag: str = "run", pending: PendingAppend | None = None
    ) -> DataFrame:
        """Atomically append `df` and any rows in `pending`, and return the committed rows."""
        if self._is_initial():
            self._write(self._initial, _REPLACE, "initial")
        return self._write(df, _APPEND, tag, (), pending)

    def replace(
        self, df: DataFrame, tag: str = "run", shards: Collection = ()
    ) -> DataFrame:
        """Overwrite the table, or only the shards in `df` if partitioned, and return the committed rows.

        The listed `shards` are overwritten even if `df` has no rows for them.
        """
        return self._write(df, _REPLACE, tag, shards)

    def compact(self, shards: Collection | None = None) -> None:
        """Rewrite the table, or the given shards, to merge small appends into fewer files."""
        df = self.read(shards, self.schema)
        self.replace(df.hint("rebalance", *self.partition_by), "compact")

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return _parse_commits(
            [posixpath.dirname(path) for path in self._list("commit=*/_SUCCESS")]
        )

    def tags(self) -> list[str]:
        """Return the tags of the completed commits, oldest first."""
        return [commit.tag for commit in self.commits()]

    def has(self, tag: str) -> bool:
        """Return whether a completed commit has the given tag."""
        return bool(self._list(f"commit=*.{tag}/_SUCCESS"))

    def shards(self) -> set[str]:
        """Return the committed values of the first partition column, as strings."""
        return set(self._live_folders())

    def superseded(self) -> list[str]:
        """Return the folders whose rows were replaced by a later commit.

        A retention policy may delete their Parquet files once no reader needs them. The `_SUCCESS`
        markers must be kept, as they record which steps have completed.
        """
        live_folders = {
            folder for folders in self._live_folders().values() for folder in folders
        }
        return [
            folder
            for _, _, folder in self._written_folders()
            if folder not in live_folders
        ]

    def _written_folders(self) -> list[tuple[Commit, str, str]]:
        """Return (commit, shard, folder) for all committed data, oldest first. An unpartitioned
        table has a single shard, ''."""
        commits_by_path = {commit.path: commit for commit in self.commits()}
        if not self.partition_by:
            return [(commit, "", path) for path, commit in commits_by_path.items()]
        folders = map(posixpath.split, self._list(f"commit=*/{self.partition_by[0]}=*"))
        return sorted(
            (commits_by_path[parent], name.partition("=")[2], f"{parent}/{name}")
            for parent, name in folders
            if parent in commits_by_path
        )

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each shard to the folders of its latest overwrite and all subsequent appends."""
        folders_by_shard: dict[str, list[str]] = {}
        for commit, shard, folder in self._written_folders():
            if commit.mode == _REPLACE:
                folders_by_shard[shard] = []
            folders_by_shard.setdefault(shard, []).append(folder)
        return folders_by_shard

    def _is_initial(self) -> bool:
        return self._initial is not None and not self.commits()

    def _write(
        self,
        df: DataFrame,
        mode: str,
        tag: str,
        shards: Collection = (),
        pending: PendingAppend | None = None,
    ) -> DataFrame:
        require_schema(df.schema, self.schema, self.path)
        # Never reuse an incomplete commit's number, so its partial output cannot mix with new files.
        all_commits = _parse_commits(self._list("commit=*"))
        commit_name = f"commit={all_commits[-1].number + 1 if all_commits else 0:010d}.{mode}.{tag}"
        if not _COMMIT_NAME_PATTERN.fullmatch(commit_name):
            raise ValueError(
                f"a tag holds only letters, digits, '_' and '-', unlike {tag!r}"
            )
        folder = f"{self.path}/{commit_name}"
        if pending is not None:
            pending.move_to(folder)
        for shard in shards:
            make_folder(self.spark, f"{folder}/{self.partition_by[0]}={shard}")
        writer = (
            df.select(self.schema.names)
            .write.mode("append")
            .partitionBy(*self.partition_by)
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return self._scan([folder], self.schema).drop("commit")

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders, including each row's commit name as a `commit` column."""
        read_schema = build_struct(schema, commit=STRING)
        if not folders:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*folders).select(read_schema.names)

    def _list(self, pattern: str) -> list[str]:
        return glob_paths(self.spark, f"{self.path}/{pattern}")


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, and reads return the latest row for each key. Once
    `max_layers` commits have accumulated, they are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        max_layers: int = 32,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, initial=initial)
        self.key = key
        self.max_layers = max_layers

    def read(
        self, shards: Collection | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the latest row for each key. `shards` is ignored because the table is unpartitioned."""
        return self._newest(schema or self.schema, lambda df: df)

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the latest row for each key in `lookup_df`, which should be materialized.

        Small key sets are pushed down as a scan filter, and larger ones are broadcast if they fit.
        Both avoid shuffling the rest of this table.
        """
        keys_df = lookup_df.select(self.key).dropna()
        key_values = [key for (key,) in keys_df.head(_MAX_KEYS_IN_FILTER + 1)]
        if len(key_values) <= _MAX_KEYS_IN_FILTER:
            return self._newest(
                self.schema, lambda df: df.filter(col(self.key).isin(key_values))
            )
        keys_df = broadcast_if_small(keys_df)
        return self._newest(self.schema, lambda df: df.join(keys_df, self.key, "semi"))

    def upsert(self, df: DataFrame, tag: str = "run") -> None:
        """Insert or update rows by key. `df` must have at most one row per key."""
        if len(self._layers()) >= self.max_layers:
            self.compact()
        self.append(df, tag)

    def _layers(self) -> list[str]:
        return self._live_folders().get("", [])

    def _newest(
        self, schema: StructType, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self._is_initial():
            return filter_fn(self._initial.select(schema.names))
        layers = self._layers()
        df = filter_fn(self._scan(layers, schema))
        if len(layers) <= 1:
            return df.select(schema.names)
        latest_row = max_by(struct(*schema.names), "commit").alias("newest")
        return df.groupBy(self.key).agg(latest_row).select("newest.*")


class StagedTable(VersionedTable):
    """A table where commits tagged via `new_staged_tag` stay hidden until `gate` commits the same tag.

    A single commit to the `gate` table therefore publishes changes to several tables atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, gate: VersionedTable
    ):
        super().__init__(spark, path, schema)
        self.gate = gate

    def commits(self) -> list[Commit]:
        """Return the commits that are both completed and published, oldest first."""
        completed_commits = super().commits()
        return [
            c
            for c in completed_commits
            if not c.tag.startswith(_STAGED_TAG_PREFIX) or self.gate.has(c.tag)
        ]

    def folder_of(self, tag: str) -> str:
        """Return the folder of the commit with the given tag, whether or not it is published."""
        return {commit.tag: commit.path for commit in super().commits()}[tag]


def new_staged_tag(step: str) -> str:
    """Generate a unique tag for the staged writes of one attempt at a step."""
    return f"{_STAGED_TAG_PREFIX}{uuid.uuid4().hex}-{step}"


def _parse_commits(paths: Sequence[str]) -> list[Commit]:
    matches = (
        (_COMMIT_NAME_PATTERN.fullmatch(posixpath.basename(path)), path)
        for path in paths
    )
    return sorted(
        Commit(int(match[1]), match[2], match[3], path)
        for match, path in matches
        if match
    )
