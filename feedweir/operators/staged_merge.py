"""Merge staged rows into a stored table, choosing the query plan by column count."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from feedweir.operators import history, wide
from feedweir.operators.joins import estimate_max_group_size
from feedweir.operators.merge import SplitTable, merge_changes
from feedweir.operators.staging import keyed_rows, typed_rows
from feedweir.registry import TableSpec

# Above this many columns Spark disables whole-stage codegen, and per-column plans become slow.
WIDE_COLUMNS = 100


class StagedMerge:
    """Merges one table's staged changes. They must have `batch` and `row_seq`; `change_rows` is an upper bound on their count."""

    def __init__(
        self, stored: DataFrame, staged: DataFrame, spec: TableSpec, change_rows: int
    ):
        self.spec = spec
        self._stored = stored
        self._change_rows = change_rows
        self._is_wide = len(spec.columns) > WIDE_COLUMNS
        self._changes = (keyed_rows if self._is_wide else typed_rows)(
            staged, spec, "batch", "row_seq", "supplied"
        )

    def table(self) -> DataFrame:
        """Return the table with the changes applied."""
        if self._is_wide:
            return self.table_from(self.effects())
        split = SplitTable(self._stored, self._changes, self.spec, self._change_rows)
        return split.rejoin(merge_changes(split.touched, self._changes, self.spec))

    def effects(self) -> DataFrame:
        """Return, per key and `batch`, whether it was actually `upserted`, its row count delta (`growth`) and the inputs to `table_from`."""
        max_batches = estimate_max_group_size(
            self._changes, self.spec.key, self._change_rows
        )
        if self._is_wide:
            return wide.effects(
                self._traced.touched, self._changes, self.spec, max_batches
            )
        trace = history.trace_changes(
            self._traced.touched, self._changes, self.spec, max_batches
        )
        return history.effects(trace, self.spec)

    def table_from(self, effects: DataFrame) -> DataFrame:
        """Build the merged table from `effects` that the caller already computed for row counts."""
        final_rows = wide.final_rows if self._is_wide else history.final_rows
        return self._traced.rejoin(final_rows(effects, self.spec))

    @cached_property
    def _traced(self) -> SplitTable:
        """Split the table so that only rows with changes are traced, since tracing costs far more than joining."""
        return SplitTable(
            self._stored, self._changes, self.spec, self._change_rows, exact=True
        )
