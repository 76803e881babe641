"""Table metadata for each feed: columns, primary key, foreign keys, aliases and load order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField, StructType, TimestampType, VarcharType

from feedweir.functions.sql import Sql, quoted

FLAG = "flag"
COMPANY_TABLE = "company_master"
MAX_FEEDS = 1_000

# Key columns that identify a reporting period. Most changes affect the latest periods.
PERIOD_COLUMNS = ("year", "year_end", "yrc", "date_end")
DEFAULT_PARTITIONS = 16

# Internal columns added during a merge. Tables cannot use these names because they would collide.
RESERVED_COLUMNS = frozenset(
    """after batch batch_id before cell cells completed_at deleted feed_name final locked parked part present
    received_at release requested_date row_seq salt slice supplied table_name""".split()
)


class UnknownName(ValueError):
    """Raised when a requested feed, feed group or table is not in the registry."""


@dataclass(frozen=True)
class ColumnSpec:
    """A column of a stored table. `max_length` is the maximum string length in code points."""

    name: str
    data_type: str
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A key column that references the primary key of the `parent` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """Metadata for a feed and its keyed target table. A feed without columns is expected but not stored.

    The table is split into `partitions` directories, and a merge reads and rewrites only the affected ones. Rows are
    hash-partitioned by the key column `partition_by`, falling back to the key's period columns, then the full key.
    If `buckets` is set, the table is instead bucketed by key into that many buckets, so a merge shuffles only the
    changes.
    """

    feed_name: str
    key: tuple[str, ...]
    columns: tuple[ColumnSpec, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    load_rank: int = 0
    feed_group: str = "eod"
    buckets: int | None = None
    partition_by: str | None = None
    partitions: int = DEFAULT_PARTITIONS

    @property
    def name(self) -> str:
        return self.feed_name.lower()

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def non_key(self) -> list[str]:
        """The non-key columns that an upsert can overwrite, including the flag."""
        return [name for name in self.column_names if name not in self.key]

    @property
    def partition_columns(self) -> list[str]:
        period_columns = [name for name in self.key if name in PERIOD_COLUMNS]
        return (
            [self.partition_by]
            if self.partition_by
            else period_columns or list(self.key)
        )

    @property
    def partition(self) -> Sql:
        """The SQL expression for a row's partition. Hashing bounds the partition count regardless of cardinality."""
        cast_exprs = (
            f"CAST({quoted(name)} AS {self.type_of(name)})"
            for name in self.partition_columns
        )
        return f"pmod(xxhash64({', '.join(cast_exprs)}), {self.partitions})"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(column.name)} {column.data_type}" for column in self.columns
        )

    def position(self, name: str) -> int:
        return self.column_names.index(name)

    def type_of(self, name: str) -> str:
        return self.columns[self.position(name)].data_type


class Registry:
    """All expected feeds in load order.

    One parent table is designated the *owner*. A row whose owner is missing is quarantined until the owner arrives;
    any other foreign key violation fails the entire payload.
    """

    def __init__(self, feeds: Iterable[TableSpec], owner: str = COMPANY_TABLE):
        self.feeds = tuple(sorted(feeds, key=lambda spec: spec.load_rank))
        self.tables = {spec.name: spec for spec in self.feeds if spec.columns}
        self.owner = self.table(owner)
        for spec in self.tables.values():
            self._check(spec)

    @classmethod
    def from_table(cls, registry_df: DataFrame, owner: str = COMPANY_TABLE) -> Registry:
        return cls(read_feeds(registry_df), owner)

    @property
    def owner_key(self) -> str:
        return self.owner.key[0]

    @property
    def parents(self) -> list[TableSpec]:
        """The owner table and every other table referenced by a stored table's foreign key."""
        parent_names = {
            fk.parent for spec in self.tables.values() for fk in spec.foreign_keys
        }
        return [
            spec
            for spec in self.tables.values()
            if spec.name in parent_names or spec is self.owner
        ]

    @property
    def children(self) -> list[TableSpec]:
        """The stored tables whose rows are quarantined while their owner is missing."""
        return [spec for spec in self.tables.values() if self.owner_link(spec)]

    @property
    def key_checked(self) -> list[TableSpec]:
        """The stored tables that need referential integrity checks: parents and tables with strict foreign keys."""
        return [*self.parents, *filter(self.strict_links, self.tables.values())]

    def table(self, name: str) -> TableSpec:
        """Look up a stored table by name, raising `UnknownName` if it is not found."""
        if name not in self.tables:
            raise UnknownName(f"the registry has no stored table named {name}")
        return self.tables[name]

    def named(self, feeds: Iterable[str]) -> list[str]:
        """Validate feed names against the registry and return them in lowercase."""
        names = [feed.lower() for feed in feeds]
        if unknown := set(names) - {spec.name for spec in self.feeds}:
            raise UnknownName(
                f"the registry has no feed named {', '.join(sorted(unknown))}"
            )
        return names

    def group(self, feed_group: str) -> list[str]:
        """Return the names of the feeds in `feed_group`, which share a schedule."""
        feeds = [spec.name for spec in self.feeds if spec.feed_group == feed_group]
        if not feeds:
            raise UnknownName(f"no feed is in the group {feed_group}")
        return feeds

    def only(self, table: str) -> Registry:
        """Return a registry limited to `table`, its parents and the owner, to keep query plans small."""
        required_tables = {
            table,
            self.owner.name,
            *(fk.parent for fk in self.tables[table].foreign_keys),
        }
        return Registry(
            (self.tables[name] for name in required_tables), self.owner.name
        )

    def owner_link(self, spec: TableSpec) -> ForeignKey | None:
        return next(
            (fk for fk in spec.foreign_keys if fk.parent == self.owner.name), None
        )

    def strict_links(self, spec: TableSpec) -> list[ForeignKey]:
        """Return the foreign keys whose violation fails the payload instead of quarantining the row."""
        return [fk for fk in spec.foreign_keys if fk != self.owner_link(spec)]

    def _check(self, spec: TableSpec) -> None:
        missing = {*spec.key, FLAG} - set(spec.column_names)
        if missing:
            raise ValueError(f"{spec.name} lacks the columns {sorted(missing)}")
        if reserved := RESERVED_COLUMNS.intersection(spec.column_names):
            raise ValueError(
                f"{spec.name} has the reserved columns {sorted(reserved)}; rename them with aliases"
            )
        if spec.partitions < 1 or not set(spec.partition_columns) <= set(spec.key):
            raise ValueError(
                f"{spec.name} must have at least one partition, and be partitioned by a key column"
            )
        for fk in spec.foreign_keys:
            parent = self.tables.get(fk.parent)
            if fk.column not in spec.key:
                raise ValueError(
                    f"{spec.name}.{fk.column} is a foreign key, so it must be part of the key"
                )
            if parent is None or parent.foreign_keys or len(parent.key) != 1:
                raise ValueError(
                    f"{fk.parent} must be a stored table with a one-column key and no parents"
                )
            if parent.load_rank >= spec.load_rank:
                raise ValueError(f"{fk.parent} must load before its child {spec.name}")


def read_feeds(registry_df: DataFrame) -> list[TableSpec]:
    """Collect the registry table to the driver. It has one configuration row per feed, regardless of data volume."""
    rows = registry_df.take(MAX_FEEDS + 1)
    if len(rows) > MAX_FEEDS:
        raise ValueError(f"the registry lists more than {MAX_FEEDS} feeds")
    return [_spec_from_row(row) for row in rows]


def with_declared_columns(
    feeds: Iterable[TableSpec], ddl_by_feed: Mapping[str, str]
) -> list[TableSpec]:
    """Set each feed's columns from its DDL schema string, if given, such as `fincode bigint, flag varchar(1)`."""

    def to_column_spec(struct_field: StructField) -> ColumnSpec:
        name = struct_field.name.lower()
        data_type = struct_field.dataType
        if isinstance(data_type, VarcharType):
            return ColumnSpec(name, "string", data_type.length)
        return ColumnSpec(
            name,
            (
                "timestamp_ntz"
                if data_type == TimestampType()
                else data_type.simpleString()
            ),
        )

    columns = {
        name.lower(): tuple(map(to_column_spec, StructType.fromDDL(ddl)))
        for name, ddl in ddl_by_feed.items()
    }
    feeds = [
        replace(spec, columns=columns.pop(spec.name, spec.columns)) for spec in feeds
    ]
    if columns:
        raise UnknownName(
            f"the registry has no feed named {', '.join(sorted(columns))}"
        )
    return feeds


def registry_row(spec: TableSpec) -> dict:
    """Serialize a feed's spec to a registry table row."""
    return {
        "feed_name": spec.feed_name,
        "load_rank": spec.load_rank,
        "feed_group": spec.feed_group,
        "key_columns": spec.key,
        "parents": [
            {"column_name": fk.column, "parent_table": fk.parent}
            for fk in spec.foreign_keys
        ],
        "aliases": [
            {"alias_name": alias, "column_name": column}
            for alias, column in spec.aliases.items()
        ],
        "table_columns": [
            {
                "column_name": column.name,
                "column_type": column.data_type,
                "max_length": column.max_length,
            }
            for column in spec.columns
        ],
        "buckets": spec.buckets,
        "partition_by": spec.partition_by,
        "partitions": spec.partitions,
    }


def _spec_from_row(row: Row) -> TableSpec:
    layout = {
        name: row.asDict().get(name)
        for name in ("buckets", "partition_by", "partitions")
    }
    return TableSpec(
        feed_name=row.feed_name,
        key=tuple(row.key_columns),
        columns=tuple(
            ColumnSpec(c.column_name, c.column_type, c.max_length)
            for c in row.table_columns or ()
        ),
        foreign_keys=tuple(
            ForeignKey(p.column_name, p.parent_table) for p in row.parents or ()
        ),
        aliases={alias.alias_name: alias.column_name for alias in row.aliases or ()},
        load_rank=row.load_rank,
        feed_group=row.feed_group,
        **{name: value for name, value in layout.items() if value is not None},
    )
