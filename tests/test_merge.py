"""Tests for merge semantics, using a generic table unrelated to the company feeds."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedweir import ColumnSpec, ForeignKey, Registry, TableSpec
from feedweir.operators import staged_merge
from feedweir.operators.merge import SplitTable, merge_changes
from feedweir.operators.staging import pack_cells
from tests.support import assert_same_rows

ID = ColumnSpec("item id", "int")
FLAG = ColumnSpec("flag", "string", 1)
STOCK_SPEC = TableSpec(
    "Stock",
    ("item id",),
    (ID, ColumnSpec("order", "int"), ColumnSpec("note", "string"), FLAG),
)
CHANGES_SCHEMA = f"batch int, row_seq int, {STOCK_SPEC.schema}, supplied array<boolean>"
SUPPLIED_WITHOUT_NOTE = [True, True, False, True]

# Each case holds: whether the key already exists as (1, "old", "A"), the batch's (flag, order) rows, the
# expected row after the merge, and whether it counts as upserted. The batch does not supply the note column.
CASES = {
    "a new key gets nulls where nothing is supplied": (
        False,
        [("A", 2)],
        (2, None, "A"),
        True,
    ),
    "other columns keep their value": (True, [("A", 2)], (2, "old", "A"), True),
    "a supplied null overwrites": (True, [("A", None)], (None, "old", "A"), True),
    "an identical upsert changes nothing": (True, [("A", 1)], (1, "old", "A"), False),
    "the flag alone is a change": (True, [("O", 1)], (1, "old", "O"), True),
    "O beats a later A": (True, [("O", 2), ("A", 3)], (2, "old", "O"), True),
    "the later of two equal flags wins": (
        True,
        [("A", 2), ("A", 3)],
        (3, "old", "A"),
        True,
    ),
    "a delete runs before an earlier upsert": (
        True,
        [("A", 1), ("D", 9)],
        (1, None, "A"),
        True,
    ),
    "a delete removes": (True, [("D", 1), ("D", 1)], None, False),
    "deleting an absent key does nothing": (False, [("D", 1)], None, False),
    "unknown flags do nothing": (True, [("X", 2), (None, 2)], (1, "old", "A"), False),
}


@pytest.mark.parametrize("wide_from", [0, 100])
def test_single_batch_merge(spark, monkeypatch, wide_from):
    cases = list(enumerate(CASES.values()))
    target_df = spark.createDataFrame(
        [(key, 1, "old", "A") for key, case in cases if case[0]], STOCK_SPEC.schema
    )
    rows = [
        (1, row_seq, key, order, "new", flag, SUPPLIED_WITHOUT_NOTE)
        for key, case in cases
        for row_seq, (flag, order) in enumerate(case[1])
    ]
    changes_df = spark.createDataFrame(
        [*rows, (1, 9, None, 5, None, "A", SUPPLIED_WITHOUT_NOTE)], CHANGES_SCHEMA
    )
    expected = [(key, *case[2]) for key, case in cases if case[2]]

    assert_same_rows(merge_changes(target_df, changes_df, STOCK_SPEC), expected)
    merged_split = SplitTable(
        merge_changes(target_df, changes_df, STOCK_SPEC),
        changes_df,
        STOCK_SPEC,
        change_rows=99,
    )
    assert_same_rows(
        merged_split.rejoin(
            merge_changes(merged_split.touched, changes_df, STOCK_SPEC)
        ),
        expected,
    )

    monkeypatch.setattr(staged_merge, "WIDE_COLUMNS", wide_from)
    source_df = changes_df.dropna(subset=list(STOCK_SPEC.key)).withColumn(
        "note", lit(None)
    )
    staged_df = source_df.withColumns(
        {"table_name": lit("stock"), "cells": pack_cells(STOCK_SPEC)}
    )
    merge = staged_merge.StagedMerge(target_df, staged_df, STOCK_SPEC, change_rows=99)
    assert_same_rows(merge.table_from(merge.effects()), expected)
    effects_df = merge.effects().filter("batch = 1")
    assert_same_rows(
        effects_df.filter("upserted").select("item id"),
        [(key,) for key, case in cases if case[3]],
    )
    assert (
        effects_df.agg(F.sum("growth")).first()[0] == len(expected) - target_df.count()
    )


_ROW_STRATEGY = st.tuples(
    *map(st.sampled_from, (range(6), [None, 1, 2], [None, "n"], "AODX"))
)
_BATCH_STRATEGY = st.tuples(
    st.booleans(), st.booleans(), st.lists(_ROW_STRATEGY, min_size=1, max_size=8)
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(_BATCH_STRATEGY, min_size=8, max_size=20))
def test_multi_batch_merge_matches_sequential_merges(spark, batches):
    table = {0: (7, "old", None), 1: (None, "old", "O")}
    target_df = spark.createDataFrame(
        [(key, *row) for key, row in table.items()], STOCK_SPEC.schema
    )
    changes = []
    for batch_id, (has_order, has_note, rows) in enumerate(batches):
        changes += [
            (batch_id, seq, *row, [True, has_order, has_note, True])
            for seq, row in enumerate(rows)
        ]
        table = {
            key: row
            for key, row in table.items()
            if (key, "D") not in {(r[0], r[3]) for r in rows}
        }
        for key, order, note, flag in (
            row for upsert_flag in "AO" for row in rows if row[3] == upsert_flag
        ):
            old_order, old_note, _ = table.get(key, (None, None, None))
            table[key] = (
                order if has_order else old_order,
                note if has_note else old_note,
                flag,
            )

    reordered_df = spark.createDataFrame(changes[::-1] * 2, CHANGES_SCHEMA)
    assert_same_rows(
        merge_changes(target_df, reordered_df, STOCK_SPEC),
        [(key, *row) for key, row in table.items()],
    )


@pytest.mark.parametrize(
    ("child", "complaint"),
    [
        (TableSpec("Part", ("item id",), (ID,), load_rank=1), "lacks the columns"),
        (
            TableSpec(
                "Part",
                ("item id",),
                (ID, ColumnSpec("batch", "int"), FLAG),
                load_rank=1,
            ),
            "reserved",
        ),
        (
            TableSpec(
                "Part",
                ("item id",),
                (ID, FLAG),
                (ForeignKey("flag", "stock"),),
                load_rank=1,
            ),
            "part of the key",
        ),
        (
            TableSpec(
                "Part",
                ("item id",),
                (ID, FLAG),
                (ForeignKey("item id", "bin"),),
                load_rank=1,
            ),
            "stored table",
        ),
        (
            TableSpec(
                "Part",
                ("item id",),
                (ID, FLAG),
                (ForeignKey("item id", "stock"),),
                load_rank=-1,
            ),
            "load before",
        ),
    ],
)
def test_registry_rejects_invalid_table_specs(child, complaint):
    with pytest.raises(ValueError, match=complaint):
        Registry([STOCK_SPEC, child], owner="stock")
