"""Track when parent rows exist and when they have children, across a sequence of load cycles.

Cycles are numbered from 1; cycle 0 represents the stored tables. A cycle is a day or a timetable window, so
the cycle count is bounded by the calendar rather than data volume, and a key's full history fits in a small array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from feedweir.functions.sql import Sql
from feedweir.operators.joins import estimate_size_bytes, fits_broadcast, lookup
from feedweir.operators.merge import IS_CHANGE, FLAG_PRECEDENCE, IS_UPSERT
from feedweir.operators.parents import LINK_COLUMNS
from feedweir.registry import Registry
from feedweir.sources.scratch import pin

_EXISTS_AFTER = f"max_by({IS_UPSERT}, struct(batch, {FLAG_PRECEDENCE}))"


@dataclass(frozen=True)
class Timeline:
    """Boolean state transitions per link. `flips` lists the ascending cycles at whose end the state toggles, first to true."""

    links: DataFrame
    most_bytes: int

    @classmethod
    def of(cls, links: DataFrame) -> Timeline:
        """Create a timeline from links that already have a `flips` column."""
        return cls(links, estimate_size_bytes(links))

    @classmethod
    def always(cls, links: DataFrame) -> Timeline:
        """Create a timeline that is always true for `links` and false for all others."""
        return cls.of(links.selectExpr(*LINK_COLUMNS, "array(0) AS flips"))

    @classmethod
    def from_states(cls, states: DataFrame) -> Timeline:
        """Create a timeline from at most one row per link and `cycle`, where `holds` is the state from that cycle on."""
        transitions = "filter(states, (state, i) -> state.holds <> coalesce(get(states, i - 1).holds, false)).cycle AS flips"
        sorted_states = states.groupBy(*LINK_COLUMNS).agg(
            expr("sort_array(collect_list(struct(cycle, holds))) AS states")
        )
        return cls.of(pin(sorted_states.selectExpr(*LINK_COLUMNS, transitions)))

    def attach(self, rows: DataFrame, link: Sql, output_column: str) -> DataFrame:
        """Look up the transitions for each row's `link` and add them as `output_column`."""
        keyed = rows.selectExpr(
            "*", *(f"{link}.{column} AS {column}" for column in LINK_COLUMNS)
        )
        if not fits_broadcast(self.links, most_bytes=self.most_bytes):
            # Materialize the rows so that skewed key detection does not recompute them from JSON.
            keyed = pin(keyed)
        return lookup(
            keyed,
            self.links.withColumnRenamed("flips", output_column),
            LINK_COLUMNS,
            table_bytes=self.most_bytes,
        ).drop(*LINK_COLUMNS)


def is_true_at_cycle(transitions: Sql, cycle: Sql) -> Sql:
    """Check whether the state is true at the end of `cycle`, i.e. it has toggled an odd number of times."""
    return f"coalesce(bit_get(array_size(filter({transitions}, flip -> flip <= {cycle})), 0) = 1, false)"


def build_parent_timeline(
    stored_parents: DataFrame, parent_changes: DataFrame
) -> Timeline:
    """Build the parent existence timeline from stored links and merged changes, which need `itself` and `cycle`."""
    changed_states = (
        parent_changes.filter(IS_CHANGE)
        .select("itself.*", "cycle", "batch", "flag")
        .groupBy(*LINK_COLUMNS, "cycle")
        .agg(expr(f"{_EXISTS_AFTER} AS holds"))
    )
    return Timeline.from_states(
        changed_states.unionByName(
            stored_parents.selectExpr(*LINK_COLUMNS, "0 AS cycle", "true AS holds")
        )
    )


def build_child_timeline(
    stored_children: DataFrame,
    child_changes: DataFrame,
    links: DataFrame,
    link_count: int,
) -> Timeline:
    """Build a timeline of when each parent in `links` has children, from stored children and merged changes."""
    child_key = [*LINK_COLUMNS, "table_name", "row_key"]
    changes_per_link = child_changes.filter(IS_CHANGE).selectExpr(
        "inline(array_compact(array_append(strict, owner)))",
        "table_name",
        "row_key",
        "cycle",
        "batch",
        "flag",
    )
    changed_states = (
        lookup(changes_per_link, links, LINK_COLUMNS, "left_semi", link_count)
        .groupBy(*child_key, "cycle")
        .agg(expr(f"CAST({_EXISTS_AFTER} AS int) AS present"))
    )
    states = changed_states.unionByName(
        stored_children.selectExpr(*child_key, "0 AS cycle", "1 AS present")
    )
    count_delta = f"present - lag(present, 1, 0) OVER (PARTITION BY {', '.join(child_key)} ORDER BY cycle) AS growth"
    cycle_deltas = (
        states.selectExpr(*LINK_COLUMNS, "cycle", count_delta)
        .groupBy(*LINK_COLUMNS, "cycle")
        .agg(F.sum("growth").alias("growth"))
    )
    has_children = f"sum(growth) OVER (PARTITION BY {', '.join(LINK_COLUMNS)} ORDER BY cycle) > 0 AS holds"
    return Timeline.from_states(
        cycle_deltas.selectExpr(*LINK_COLUMNS, "cycle", has_children)
    )


def with_strict_parent_transitions(
    linked_rows: DataFrame, parent_timeline: Timeline, registry: Registry
) -> DataFrame:
    """Add `strict_flips`: the parent's transitions for each of the row's `strict` links."""
    max_links = max(
        len(registry.strict_links(spec)) for spec in registry.tables.values()
    )
    temp_columns = [f"strict_flips_{index}" for index in range(max_links)]
    for index, name in enumerate(temp_columns):
        linked_rows = parent_timeline.attach(linked_rows, f"get(strict, {index})", name)
    transitions = f"slice(CAST(array({', '.join(temp_columns)}) AS array<array<int>>), 1, size(strict))"
    return linked_rows.withColumn("strict_flips", expr(transitions)).drop(*temp_columns)


def is_missing_strict_parent(cycle: Sql) -> Sql:
    """Check whether the row is an upsert missing a strict parent in `cycle`. Requires `with_strict_parent_transitions`."""
    return f"coalesce({IS_UPSERT} AND exists(strict_flips, flips -> NOT {is_true_at_cycle('flips', cycle)}), false)"


def missing_strict_parents_expr(cycle: Sql) -> Sql:
    """Select the row's strict links whose parent is missing in `cycle`. Requires `with_strict_parent_transitions`."""
    return f"filter(strict, (link, place) -> NOT {is_true_at_cycle('get(strict_flips, place)', cycle)})"


def park_orphans(linked_rows: DataFrame, parent_timeline: Timeline) -> DataFrame:
    """Add `parked`, true if the row references an owner that does not exist in the row's `cycle`."""
    with_transitions = parent_timeline.attach(linked_rows, "owner", "owner_flips")
    is_orphan = f"owner IS NOT NULL AND NOT {is_true_at_cycle('owner_flips', 'cycle')}"
    return with_transitions.withColumn("parked", expr(is_orphan)).drop("owner_flips")
