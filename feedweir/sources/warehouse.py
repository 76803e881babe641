"""Named Parquet tables with atomic multi-table commits.

A job writes its changes to new directories, then commits a small JSON manifest listing the current
directories of every table. Readers use the latest manifest, so a job that fails midway leaves the previous
snapshot intact. Data is never overwritten or deleted in place. Only one process may write at a time.
"""

from __future__ import annotations

import json
import re
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from feedweir.functions.sql import Sql, quoted
from feedweir.registry import Registry, TableSpec
from feedweir.schemas import ID_COLUMNS, PARTITION_COLUMNS, REGISTRY, SCHEMAS
from feedweir.sources.buckets import read_bucketed, write_bucketed
from feedweir.sources.files import Folder, ManagedFolder
from feedweir.sources.scratch import new_scratch_path

# Partition filter: a predicate on the partition value as a string, such as "2024-03-01".
type Partitions = Callable[[str], bool]

_INDEX_FOLDER = "_releases"

# Name of the derived partition column when a table is partitioned by an expression.
_PARTITION_COLUMN = "part"


def every_partition(value: str) -> bool:
    return True


def partitions_for(values: Iterable[object]) -> Partitions:
    """Return a partition filter that matches the given dates or numbers."""
    return frozenset(map(str, values)).__contains__


@dataclass(frozen=True)
class _TableFiles:
    """A table's manifest entry. Its data consists of the seed, if still `seeded`, plus the written `folders`.

    `partitioned_by` is the partition expression used by the latest write.
    """

    seeded: bool = True
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    buckets: dict | None = None
    partitioned_by: Sql | None = None

    def folders_of(self, partitions: Partitions) -> list[str]:
        return [
            folder for folder in self.folders if partitions(folder.rpartition("=")[2])
        ]


class Warehouse:
    """A store of versioned tables under `root`.

    Tables are initialized from the read-only `seed_dir`: a directory of `<name>.parquet` inputs or another
    warehouse. The seed location is saved in the manifest and can be omitted after the first commit. A table
    starts empty if it is missing from the seed or listed in `start_empty`. If `registry` is omitted, it is
    loaded from the registry table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        registry: Registry | None = None,
        start_empty: Collection[str] = (),
    ):
        self.spark = spark
        self._root = Folder(spark, root)
        self._seed = Folder(spark, seed_dir) if seed_dir else None
        self._start_empty = start_empty
        self._given_registry = registry
        self._publishing = threading.Lock()
        self.refresh()
        if self._seed and not self._seed.has(""):
            raise FileNotFoundError(f"the seed folder {self._seed.path} does not exist")
        self._origin = (
            Warehouse(spark, self._seed.path)
            if self._seed and self._seed.has(_INDEX_FOLDER)
            else None
        )

    @classmethod
    def copy_of(
        cls, spark: SparkSession, seed_dir: str, start_empty: Collection[str] = ()
    ) -> Warehouse:
        """Create a warehouse in the shared checkpoint directory, seeded from the tables in `seed_dir`."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            seed_dir,
            start_empty=start_empty,
        )

    @property
    def root(self) -> str:
        return self._root.url

    @property
    def data_dir(self) -> str:
        """The directory to seed a copy from: this warehouse's seed, if any, until the first commit, otherwise `root`."""
        return self._seed.path if self._seed and not self._number else self.root

    @cached_property
    def registry(self) -> Registry:
        return self._given_registry or Registry.from_table(self.read(REGISTRY))

    def refresh(self) -> None:
        """Load the latest manifest, which may have been committed by another process."""
        manifest_names = [
            name for name in self._root.names(_INDEX_FOLDER) if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._root.read_text(f"{_INDEX_FOLDER}/{manifest_names[-1]}"))
            if manifest_names
            else {}
        )
        self._number = manifest.get("number", 0)
        self._marks = manifest.get("marks", {})
        self._tables = {
            name: _TableFiles(**files)
            for name, files in manifest.get("tables", {}).items()
        }
        if self._seed is None and manifest.get("seed"):
            self._seed = Folder(self.spark, manifest["seed"])

    def exists(self, name: str) -> bool:
        return name in self._tables or self._is_seeded(name)

    def was_written(self, name: str) -> bool:
        return name in self._tables

    def seed_path(self, name: str) -> str | None:
        """Return the path of the table's seed file or directory, or None if there is none."""
        file_name = f"{name}.parquet"
        is_seeded = (
            self._seed and name not in self._start_empty and self._seed.has(file_name)
        )
        return f"{self._seed.path}/{file_name}" if is_seeded else None

    def mark(self, name: str) -> object:
        """Return the latest committed value of a metadata key, such as a stream's last batch ID."""
        return self._marks.get(name)

    def read(
        self,
        name: str,
        schema: str | None = None,
        partitions: Partitions = every_partition,
    ) -> DataFrame:
        """Read the current snapshot of a table. `schema` is required only for inputs with no known schema.

        `partitions` prunes the written partitions. Seed data is unpartitioned and is read in full.
        """
        files = self._files(name)
        table_schema = self._schema(name, schema)
        if files.buckets:
            return read_bucketed(
                self.spark,
                f"{self.root}/{name}/{files.folders[0]}",
                table_schema,
                **files.buckets,
            )
        dfs = (
            [self._read_seed(name, table_schema)]
            if files.seeded and self._is_seeded(name)
            else []
        )
        if folders := files.folders_of(partitions):
            dfs.append(self._read_folders(name, folders, table_schema))
        return reduce(DataFrame.unionByName, dfs) if dfs else self.empty(name, schema)

    def partitioned_by(self, name: str) -> Sql | None:
        return self._files(name).partitioned_by or PARTITION_COLUMNS.get(name)

    def touched(
        self, spec: TableSpec, changes: DataFrame, name: str | None = None
    ) -> Partitions:
        """Return a filter for the partitions affected by `changes`, in the `spec` table or table `name` with the same key.

        Matches all partitions if `spec` is bucketed or the table's partitioning differs, so the next merge applies the layout.
        """
        if spec.buckets or self.partitioned_by(name or spec.name) != spec.partition:
            return every_partition
        return partitions_for(
            changes.selectExpr(f"collect_set({spec.partition})").first()[0]
        )

    def empty(self, name: str, schema: str | None = None) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._no_rows(self._schema(name, schema))

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return the current snapshot of every feed's target table, keyed by table name."""
        return {name: self.read(name) for name in self.registry.tables}

    def owner_keys(self, name: str | None = None) -> DataFrame:
        """Return the owner table's key column, optionally aliased as `name`."""
        key = self.registry.owner_key
        return self.read(self.registry.owner.name).selectExpr(
            f"{quoted(key)} AS {quoted(name or key)}"
        )

    def last_id(self, name: str) -> int:
        """Return the table's ID high-water mark, from which new IDs continue, or 0 if there is none.

        Every write records it in the manifest, so only seed data needs to be scanned.
        """
        max_id = self._last_written_id(name)
        if self._files(name).seeded and self._is_seeded(name):
            return max(max_id, _max_id(name, self._read_seed(name, self._schema(name))))
        return max_id

    def stream(self, name: str, schema: str | None = None, **options: str) -> DataFrame:
        """Read a seed table as a file stream. Files added later are processed as new micro-batches."""
        path = self.seed_path(name)
        if path is None:
            raise FileNotFoundError(f"there is no {name}.parquet to stream")
        # The file stream source requires a directory or a glob. Use a glob so that a single file also works.
        pattern = (
            re.sub(r"([*?\[\]{}\\])", r"\\\1", path.removesuffix("parquet"))
            + "{parquet}"
        )
        return (
            self.spark.readStream.schema(self._schema(name, schema))
            .options(**options)
            .parquet(pattern)
        )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage writes and commit them atomically if the block exits without an error.

        Multiple releases may be open concurrently, as long as they write to different tables.
        """
        snapshot, release = self._tables, Release(self)
        yield release
        with self._publishing:
            if conflicts := [
                name
                for name in release.tables
                if self._tables.get(name) != snapshot.get(name)
            ]:
                raise RuntimeError(
                    f"another release has changed {', '.join(conflicts)} meanwhile"
                )
            version = self._number + 1
            tables = self._tables | release.tables
            marks = self._marks | release.marks
            manifest = {
                "number": version,
                "seed": self._seed and self._seed.url,
                "tables": tables,
                "marks": marks,
            }
            self._root.create_text(
                f"{_INDEX_FOLDER}/{version:010}.json",
                json.dumps(manifest, default=asdict),
            )
            self._number, self._tables, self._marks = version, tables, marks

    def superseded_folders(self) -> list[str]:
        """List directories the current manifest does not reference. They are safe to delete while no job is running."""
        unreferenced = []
        for name, files in self._tables.items():
            referenced = set(files.folders)
            partially_referenced = {
                folder.split("/")[0] for folder in referenced
            } - referenced
            for folder in self._root.names(name):
                entries = (
                    self._root.names(f"{name}/{folder}")
                    if folder in partially_referenced
                    else None
                )
                candidates = (
                    [f"{folder}/{entry}" for entry in entries if "=" in entry]
                    if entries
                    else [folder]
                )
                unreferenced += [
                    f"{self.root}/{name}/{path}"
                    for path in candidates
                    if path not in referenced
                ]
        return unreferenced

    def _files(self, name: str) -> _TableFiles:
        return self._tables.get(name, _TableFiles())

    def _last_written_id(self, name: str) -> int:
        recorded_id = self.mark(_last_id_key(name))
        folders = self._files(name).folders
        if recorded_id is None and folders:
            return _max_id(name, self._read_folders(name, folders, self._schema(name)))
        return recorded_id or 0

    def _is_seeded(self, name: str) -> bool:
        if self._origin:
            return name not in self._start_empty and self._origin.exists(name)
        return self.seed_path(name) is not None

    def _read_seed(self, name: str, schema: StructType) -> DataFrame:
        if self._origin:
            return self._origin.read(name, schema.toDDL())
        return self.spark.read.schema(schema).parquet(self.seed_path(name))

    def _schema(self, name: str, schema_ddl: str | None = None) -> StructType:
        stored_schema = self._files(name).schema
        if stored_schema and name not in SCHEMAS:
            return StructType.fromJson(stored_schema)
        return StructType.fromDDL(
            schema_ddl or SCHEMAS.get(name) or self.registry.tables[name].schema
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in schema
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _new_folder(self, name: str) -> ManagedFolder:
        return ManagedFolder(
            self.spark, f"{self.root}/{name}", f"release={self._number + 1:010}_"
        )

    def _read_folders(
        self, name: str, folders: list[str], schema: StructType
    ) -> DataFrame:
        """Read directories grouped by partition column and union them, since Spark cannot mix layouts in one read."""
        base_path = f"{self.root}/{name}"
        paths_by_layout = defaultdict(list)
        for folder in folders:
            paths_by_layout[folder.partition("/")[2].partition("=")[0]].append(
                f"{base_path}/{folder}"
            )
        dfs = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for paths in paths_by_layout.values()
        )
        return reduce(DataFrame.unionByName, (df.to(schema.toNullable()) for df in dfs))


def _last_id_key(name: str) -> str:
    return f"last {ID_COLUMNS[name]}"


def _max_id(name: str, df: DataFrame) -> int:
    return df.selectExpr(f"coalesce(max({ID_COLUMNS[name]}), 0)").first()[0]


class Release:
    """One job's staged writes, which may come from multiple threads. Each returns a DataFrame backed by its output."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._noting = threading.Lock()
        self.tables: dict[str, _TableFiles] = {}
        self.marks: dict[str, object] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Partitions = every_partition,
        partition_by: Sql | None = None,
    ) -> DataFrame:
        """Overwrite the data that `Warehouse.read` returns for `partitions` with `df`. Defaults to the whole table."""
        retained_folders = self._warehouse._files(name).folders_of(
            lambda value: not partitions(value)
        )
        folders, written_df = self._write(name, df, partition_by)
        self.tables[name] = _TableFiles(
            False,
            retained_folders + folders,
            written_df.schema.jsonValue(),
            partitioned_by=partition_by,
        )
        return written_df

    def replace_keyed(
        self,
        spec: TableSpec,
        df: DataFrame,
        partitions: Partitions = every_partition,
        name: str | None = None,
    ) -> DataFrame:
        """Like `replace`, using the layout of `spec`. Writes to the `spec` table, or table `name` with the same key."""
        name = name or spec.name
        if not spec.buckets:
            return self.replace(name, df, partitions, spec.partition)
        folder = self._warehouse._new_folder(name)
        bucket_spec = {"count": spec.buckets, "key": list(spec.key)}
        write_bucketed(df, folder.path, **bucket_spec)
        self.tables[name] = _TableFiles(
            False, [folder.name], df.schema.jsonValue(), bucket_spec
        )
        return read_bucketed(
            self._warehouse.spark, folder.path, df.schema, **bucket_spec
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sql | None = None
    ) -> DataFrame:
        """Append `df` without rewriting existing data. An empty DataFrame leaves no directory behind."""
        folders, written_df = self._write(name, df, partition_by, may_be_empty=True)
        with self._noting:
            files = self.tables.get(name) or self._warehouse._files(name)
            schema = written_df.schema.jsonValue()
            self.tables[name] = _TableFiles(
                files.seeded,
                files.folders + folders,
                schema,
                partitioned_by=partition_by,
            )
        return written_df

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sql | None,
        may_be_empty: bool = False,
    ) -> tuple[list[str], DataFrame]:
        if name in SCHEMAS:
            df = df.to(StructType.fromDDL(SCHEMAS[name]))
        schema = df.schema
        partition_by = partition_by or PARTITION_COLUMNS.get(name)
        if partition_by and partition_by not in schema.names:
            df = df.withColumn(_PARTITION_COLUMN, expr(partition_by))
            partition_by = _PARTITION_COLUMN
        folder = self._warehouse._new_folder(name)
        df.write.parquet(folder.path, partitionBy=partition_by)

        written_df = self._warehouse._read_folders(name, [folder.name], schema)
        if partition_by:
            folders = [
                f"{folder.name}/{entry}" for entry in folder.names() if "=" in entry
            ]
        else:
            folders = [] if may_be_empty and written_df.isEmpty() else [folder.name]
        if not folders:
            folder.remove()
            return [], self._warehouse._no_rows(schema)
        if name in ID_COLUMNS:
            self._note_last_id(name, written_df)
        return folders, written_df

    def _note_last_id(self, name: str, written_df: DataFrame) -> None:
        max_id = max(self._warehouse._last_written_id(name), _max_id(name, written_df))
        with self._noting:
            self.marks[_last_id_key(name)] = max(
                max_id, self.marks.get(_last_id_key(name), 0)
            )
