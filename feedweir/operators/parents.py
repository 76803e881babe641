"""Foreign key validation against the current state of the stored tables.

A *link* is a struct of `parent_table` and `parent_key`, which lets a single join cover all parent tables.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, inline, struct

from feedweir.functions.sql import Sql, quoted, text_literal
from feedweir.functions.text import DELETE_FLAG, UPSERT_FLAGS
from feedweir.operators.joins import lookup, union_all, with_match_flag
from feedweir.operators.staging import cell_expr, per_table_expr
from feedweir.registry import ForeignKey, Registry, TableSpec
from feedweir.sources.scratch import pin

LINK_COLUMNS = ("parent_table", "parent_key")

StoredTables = Mapping[str, DataFrame]


def _common_key_type(registry: Registry) -> str:
    """Return the data type shared by all parent keys, or string if they differ."""
    key_types = {spec.type_of(spec.key[0]) for spec in registry.parents}
    return key_types.pop() if len(key_types) == 1 else "string"


def _link_expr(registry: Registry, parent_table: str, key: Sql) -> Sql:
    return f"struct({text_literal(parent_table)} AS parent_table, CAST({key} AS {_common_key_type(registry)}) AS parent_key)"


def _link_array_expr(
    registry: Registry, keys: Iterable[ForeignKey], column_expr: Callable[[str], Sql]
) -> Sql:
    links = ", ".join(
        _link_expr(registry, key.parent, column_expr(key.column)) for key in keys
    )
    return f"CAST(array({links}) AS array<struct<parent_table: string, parent_key: {_common_key_type(registry)}>>)"


def owner_link(registry: Registry, key: Sql) -> Sql:
    """Build the link to the owner row with the given key."""
    return _link_expr(registry, registry.owner.name, key)


def with_foreign_key_links(staged_df: DataFrame, registry: Registry) -> DataFrame:
    """Add the columns needed to validate the foreign keys of staged rows.

    * `row_key`: the full primary key, as an array of strings,
    * `itself`: the link to this row, if its table is a parent,
    * `owner`: the owner link, for children of the owner table; the row is quarantined if it is unmatched,
    * `strict`: the links that fail the payload if unmatched.
    """
    specs = registry.tables.values()

    def row_key_expr(spec: TableSpec) -> Sql:
        return f"array({', '.join(f'CAST({cell_expr(spec, name)} AS string)' for name in spec.key)})"

    def owner_link_expr(spec: TableSpec) -> Sql:
        return owner_link(registry, cell_expr(spec, registry.owner_link(spec).column))

    def strict_links_expr(spec: TableSpec) -> Sql:
        return _link_array_expr(
            registry, registry.strict_links(spec), lambda name: cell_expr(spec, name)
        )

    link_exprs = {
        "row_key": per_table_expr(specs, row_key_expr),
        "itself": per_table_expr(
            registry.parents,
            lambda spec: _link_expr(registry, spec.name, cell_expr(spec, spec.key[0])),
        ),
        "owner": per_table_expr(
            registry.children,
            owner_link_expr,
            f"if(false, {owner_link(registry, 'NULL')}, NULL)",
        ),
        "strict": per_table_expr(
            filter(registry.strict_links, specs),
            strict_links_expr,
            _link_array_expr(registry, (), str),
        ),
    }
    return staged_df.withColumns(
        {name: expr(link) for name, link in link_exprs.items()}
    )


def get_stored_parent_links(tables: StoredTables, registry: Registry) -> DataFrame:
    """Return one link per stored parent row."""
    return union_all(
        tables[spec.name].selectExpr(
            f"{_link_expr(registry, spec.name, quoted(spec.key[0]))} AS link"
        )
        for spec in registry.parents
    ).select("link.*")


def get_stored_child_links(tables: StoredTables, registry: Registry) -> DataFrame:
    """Return `table_name`, `row_key` and the link for each foreign key of each stored row."""

    def get_table_links(spec: TableSpec) -> DataFrame:
        return tables[spec.name].selectExpr(
            f"{text_literal(spec.name)} AS table_name",
            f"array({', '.join(f'CAST({quoted(name)} AS string)' for name in spec.key)}) AS row_key",
            f"inline({_link_array_expr(registry, spec.foreign_keys, quoted)})",
        )

    link_dfs = [
        get_table_links(spec) for spec in registry.tables.values() if spec.foreign_keys
    ]
    return union_all(link_dfs or [get_table_links(registry.owner).limit(0)])


class ParentStates:
    """Lookup of which parents exist and which have children, as needed to validate payloads for `target_tables`.

    It does not depend on the payloads themselves, so it can be built concurrently with payload validation.
    """

    def __init__(
        self, tables: StoredTables, registry: Registry, target_tables: Collection[str]
    ):
        self.checked = [
            spec.name for spec in registry.key_checked if spec.name in target_tables
        ]
        if not self.checked:
            return
        states_df = get_stored_parent_links(tables, registry).selectExpr(
            *LINK_COLUMNS, "true AS is_stored", "false AS has_children"
        )
        if deletable_tables := [
            spec.name for spec in registry.parents if spec.name in target_tables
        ]:
            children_df = get_stored_child_links(tables, registry).filter(
                col("parent_table").isin(deletable_tables)
            )
            grouped = states_df.union(
                children_df.selectExpr(*LINK_COLUMNS, "false", "true")
            ).groupBy(*LINK_COLUMNS)
            states_df = pin(
                grouped.agg(
                    *(
                        bool_or(name).alias(name)
                        for name in ("is_stored", "has_children")
                    )
                )
            )
        self._states = states_df
        self._count = states_df.count()

    def breaches(self, linked_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the violating links: deleted parents that have children, and missing parents of upserts to be merged."""
        links_to_check = f"""
            CASE WHEN sent_flag = '{DELETE_FLAG}' AND itself IS NOT NULL THEN array(itself)
                 WHEN sent_flag IN {UPSERT_FLAGS} THEN strict END"""
        links_df = linked_df.selectExpr(
            *keep_cols, "owner", "sent_flag", f"inline({links_to_check})"
        ).filter("parent_key IS NOT NULL")
        joined_df = lookup(links_df, self._states, LINK_COLUMNS, "left", self._count)
        violations_df = joined_df.filter(
            f"if(sent_flag = '{DELETE_FLAG}', has_children, is_stored IS NOT TRUE)"
        )
        owners_df = self._states.filter("is_stored").select(
            struct(*LINK_COLUMNS).alias("owner")
        )
        flagged_df = with_match_flag(violations_df, owners_df, "has_owner", self._count)
        return flagged_df.filter("has_owner OR owner IS NULL").select(
            *keep_cols, *LINK_COLUMNS
        )


def find_missing_parents(
    linked_df: DataFrame, tables: StoredTables, registry: Registry, *keep_cols: str
) -> DataFrame:
    """Return one row per upsert and strict link with no matching stored parent, including the row's `owner_key`.

    Rows that will be quarantined are excluded because they never reach the merge.
    """
    links_df = linked_df.filter(f"sent_flag IN {UPSERT_FLAGS}").selectExpr(
        *keep_cols,
        "owner IS NOT NULL AS needs_owner",
        "owner.parent_key AS owner_key",
        "inline(strict)",
    )
    parents_df = get_stored_parent_links(tables, registry)
    parent_count = parents_df.count()
    unmatched_df = lookup(
        links_df.filter("parent_key IS NOT NULL"),
        parents_df,
        LINK_COLUMNS,
        "left_anti",
        parent_count,
    )
    owners_df = parents_df.filter(col("parent_table") == registry.owner.name)
    owners_df = owners_df.selectExpr("parent_key AS owner_key", "true AS has_owner")
    violations_df = lookup(
        unmatched_df, owners_df, ["owner_key"], "left", parent_count
    ).filter("has_owner OR NOT needs_owner")
    return violations_df.select(*keep_cols, "owner_key", *LINK_COLUMNS)


def find_restricted_deletes(
    linked_df: DataFrame, tables: StoredTables, registry: Registry, payload_id_col: str
) -> DataFrame:
    """Return one row per payload, deleted parent and `child_table` still referencing it, with a `child_rows` count."""
    deletes_df = linked_df.filter(
        f"sent_flag = '{DELETE_FLAG}' AND itself.parent_key IS NOT NULL"
    )
    deletes_df = pin(deletes_df.select(payload_id_col, "itself.*").distinct())
    child_counts_df = (
        get_stored_child_links(tables, registry)
        .groupBy(*LINK_COLUMNS, expr("table_name AS child_table"))
        .agg(count("*").alias("child_rows"))
        .join(
            deletes_df.select(*LINK_COLUMNS).distinct(), list(LINK_COLUMNS), "left_semi"
        )
        .groupBy(*LINK_COLUMNS)
        .agg(
            expr("collect_list(struct(child_table, child_rows)) AS one_per_child_table")
        )
    )
    restricted_df = lookup(
        deletes_df, child_counts_df, LINK_COLUMNS, "inner", deletes_df.count()
    )
    return restricted_df.select(
        payload_id_col, *LINK_COLUMNS, inline("one_per_child_table")
    )
