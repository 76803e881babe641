"""Quarantine queue for rows with a missing owner: enqueueing, replay and inspection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sha2,
    when,
)

from feedweir.functions.binding import complex_lit, let, with_columns_evaluated_once
from feedweir.functions.coerce import (
    STRING_TYPE,
    TIMESTAMP_TYPE,
    coerce,
    dispatch_by_type,
)
from feedweir.functions.dates import timestamp_ntz_lit
from feedweir.functions.json import (
    RECORD_TYPE,
    get_field_ignore_case,
    parse_json_strict,
    with_numbers_quoted,
)
from feedweir.functions.sql import Sql, quoted, text_literal
from feedweir.operators.fields import column_names, data_types, table_columns
from feedweir.operators.joins import get_earliest_per_key, lookup, with_match_flag
from feedweir.operators.merge import IS_CHANGE, key_is_complete
from feedweir.operators.ordered import with_row_number
from feedweir.operators.parents import owner_link, with_foreign_key_links
from feedweir.operators.payloads import with_table_name
from feedweir.operators.staging import per_table_expr, stage_single_records
from feedweir.operators.timeline import (
    Timeline,
    missing_strict_parents_expr,
    is_true_at_cycle,
    is_missing_strict_parent,
    with_strict_parent_transitions,
)
from feedweir.registry import FLAG, Registry, TableSpec
from feedweir.settings import MAX_RETRIES
from feedweir.sources.scratch import pin

# The unique key of a queue entry.
IDENTITY_COLUMNS = ("feed_name", "requested_date", "payload_hash")
IS_UNRESOLVED: Sql = "resolved IS NOT TRUE"

_PARSED_RECORD = parse_json_strict(with_numbers_quoted("row_payload"), RECORD_TYPE)


def is_exhausted(max_retries: int = MAX_RETRIES) -> Column:
    return expr(f"coalesce(retry_count, 0) >= {max_retries}")


def is_candidate(max_retries: int = MAX_RETRIES) -> Column:
    """Check whether the entry is unresolved and has retries left."""
    return expr(f"{IS_UNRESOLVED} AND coalesce(retry_count, 0) < {max_retries}")


def with_retry_defaults(queue: DataFrame) -> DataFrame:
    """Default entries that predate retry tracking to unresolved with zero retries."""
    return queue.fillna({"retry_count": 0, "resolved": False})


def migrate(queue: DataFrame) -> DataFrame:
    """Backfill legacy entries with retry defaults and a hash of their stored payload."""
    return with_retry_defaults(queue).withColumn(
        "payload_hash", coalesce("payload_hash", sha2("row_payload", 256))
    )


def with_duplicate_flag(queue: DataFrame) -> DataFrame:
    """Add `clashes`, which is true if another entry has the same identity."""
    duplicate_keys_df = (
        queue.groupBy(*IDENTITY_COLUMNS).count().filter("count > 1").drop("count")
    )
    return with_match_flag(queue, pin(duplicate_keys_df), "clashes")


def _typed_field_expr(record: Sql, name: Sql, data_type: str) -> Sql:
    return let(
        "text",
        f"CAST({get_field_ignore_case(record, name)} AS string)",
        coerce("text", data_type),
    )


def with_payload_key(queue: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the key columns of `spec`, extracted case-insensitively from each entry's JSON; null if missing or invalid."""
    key_exprs = {
        name: _typed_field_expr("record", text_literal(name), spec.type_of(name))
        for name in spec.key
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(queue, record=_PARSED_RECORD), **key_exprs
    ).drop("record")


def stage_entries(queue: DataFrame, registry: Registry) -> DataFrame:
    """Stage each entry as a single-row payload.

    Adds the staging columns, including flags and links, and `fits`, which is true if the entry targets a child table,
    has a complete key and violates no constraint. `owner` is extracted even when `fits` is false.
    """
    owner_field = per_table_expr(
        registry.children,
        lambda spec: text_literal(registry.owner_link(spec).column),
        text_literal(registry.owner_key),
    )
    staged_df = with_columns_evaluated_once(
        stage_single_records(
            with_columns_evaluated_once(
                with_table_name(queue, registry), record=_PARSED_RECORD
            ),
            registry,
        ),
        fits=per_table_expr(
            registry.children, lambda spec: "array_size(violations) <=> 0", "false"
        ),
        owner_key=_typed_field_expr(
            "record", owner_field, registry.owner.type_of(registry.owner_key)
        ),
    )
    linked_df = with_foreign_key_links(staged_df, registry).withColumn(
        "owner", expr(owner_link(registry, "owner_key"))
    )
    return linked_df.drop("record", "owner_key")


def _row_json_expr(registry: Registry, flag: Sql) -> Sql:
    """Serialize all columns of a staged row to a JSON object, including nulls. Equal values produce identical JSON."""

    def cast_to_variant(data_type: str) -> Sql:
        value = (
            "text"
            if data_type in (STRING_TYPE, TIMESTAMP_TYPE)
            else f"TRY_CAST(text AS {data_type})"
        )
        # Adding zero normalizes -0.0 to 0.0.
        return (
            f"CAST({value} + 0D AS variant)"
            if data_type == "double"
            else f"CAST({value} AS variant)"
        )

    field_value = f"""
        CASE WHEN target.name = '{FLAG}' THEN CAST({flag} AS variant)
             WHEN text IS NOT NULL THEN {dispatch_by_type('target', data_types(registry), cast_to_variant)} END"""
    field_values = (
        f"zip_with(cells, {table_columns(registry)}, (text, target) -> {field_value})"
    )
    return f"to_json(map_from_arrays({column_names(registry)}, {field_values}))"


def with_row_payload(staged_df: DataFrame, registry: Registry) -> DataFrame:
    """Add the `row_payload` and `payload_hash` used to enqueue a staged row."""
    serialized_df = with_columns_evaluated_once(
        staged_df, row_payload=_row_json_expr(registry, FLAG)
    )
    return serialized_df.withColumn("payload_hash", sha2("row_payload", 256))


def get_queued_identities(entries_df: DataFrame, registry: Registry) -> DataFrame:
    """Return the distinct identities in the output of `stage_entries`, including resolved entries.

    Other writers hash differently, so each entry is listed under both its stored hash and one recomputed from its values.
    """
    recomputed_hash = sha2(expr(_row_json_expr(registry, "sent_flag")), 256)
    hashes = explode(array("payload_hash", recomputed_hash)).alias("payload_hash")
    return (
        entries_df.select("feed_name", "requested_date", hashes)
        .filter("payload_hash IS NOT NULL")
        .distinct()
    )


def deduplicate_by_identity(parked: DataFrame, *order: str) -> DataFrame:
    """Deduplicate quarantined rows by feed, date and payload hash, keeping the first by `order`."""
    return get_earliest_per_key(parked, IDENTITY_COLUMNS, *order)


def exclude_already_queued(
    parked: DataFrame, queued_identities_df: DataFrame
) -> DataFrame:
    """Filter deduplicated quarantined rows to those not in the output of `get_queued_identities`."""
    return parked.join(queued_identities_df, list(IDENTITY_COLUMNS), "left_anti")


def to_queue_entries(parked: DataFrame, registry: Registry, now: datetime) -> DataFrame:
    """Build new queue entries from quarantined rows that already have an identity, `row_payload` and `reject_id`."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    return parked.withColumns(
        {
            "reason": lit(f"Missing {registry.owner_key} in {registry.owner.name}"),
            "created_at": timestamp_ntz_lit(now),
            "retry_count": lit(0),
            "resolved": lit(False),
            "resolved_at": null_timestamp,
            "last_retry_at": null_timestamp,
            "charged_for": lit(None).cast("array<string>"),
        }
    )


def compute_replay_passes(
    candidates: DataFrame,
    parent_timeline: Timeline,
    registry: Registry,
    last_pass: int = 1,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Retry staged candidates once per cycle from `first_pass` until they resolve, run out of retries or reach `last_pass`.

    Adds `passes`, the number of attempts; `settled_in`, the cycle of the last attempt; and its `outcome`:
    resolved, pending (the owner is still missing) or failed (the entry is invalid, for example because of an
    `absent_parent`). Each unsuccessful attempt increments `retry_count`. Attempts depend only on
    the timeline, so all cycles are computed at once.
    """
    with_owner_df = parent_timeline.attach(
        with_retry_defaults(candidates), "owner", "owner_flips"
    )
    final_pass = f"CAST(least(first_pass + {max_retries - 1}L - retry_count, {last_pass}) AS int)"
    can_merge = f"fits AND {is_true_at_cycle('owner_flips', 'pass')} AND NOT {is_missing_strict_parent('pass')}"
    first_mergeable_pass = (
        f"array_min(filter(sequence(first_pass, final_pass, 1), pass -> {can_merge}))"
    )
    outcome = f"""
        CASE WHEN passes = 0 THEN 'skipped'
             WHEN resolved_in IS NOT NULL THEN 'resolved'
             WHEN owner.parent_key IS NOT NULL AND NOT {is_true_at_cycle('owner_flips', 'settled_in')} THEN 'pending'
             ELSE 'failed' END"""
    return (
        with_strict_parent_transitions(with_owner_df, parent_timeline, registry)
        .selectExpr("*", f"{final_pass} AS final_pass")
        .selectExpr(
            "*",
            f"if(first_pass <= final_pass, {first_mergeable_pass}, NULL) AS resolved_in",
        )
        .selectExpr("*", "coalesce(resolved_in, final_pass) AS settled_in")
        .selectExpr("*", "greatest(settled_in - first_pass + 1, 0) AS passes")
        .selectExpr(
            "*",
            f"{outcome} AS outcome",
            f"get({missing_strict_parents_expr('settled_in')}, 0) AS absent_parent",
        )
        .withColumn(
            "retry_count",
            expr("retry_count + passes - CAST(resolved_in IS NOT NULL AS int)"),
        )
        .drop("owner_flips", "strict_flips", "final_pass", "resolved_in")
    )


def with_retry_windows(passes_df: DataFrame, windows: Sequence[str]) -> DataFrame:
    """Append to `charged_for` each window in which the entry consumed a retry. `windows` has one item per cycle."""
    retries_used = expr("passes - CAST(outcome = 'resolved' AS int)")
    retry_windows = F.slice(
        complex_lit(list(windows), "array<string>"), col("first_pass"), retries_used
    )
    return passes_df.withColumn(
        "charged_for", concat(coalesce("charged_for", array()), retry_windows)
    )


def reset_window_retries(queue: DataFrame, window: str) -> DataFrame:
    """Roll back the retries that unresolved entries consumed in `window`, and flag those entries as `tried_before`.

    Another replay in the same window then replaces the earlier one, even if that used an entry's last retry.
    """
    retried_in_window = expr(
        f"({IS_UNRESOLVED} AND array_contains(charged_for, {text_literal(window)})) IS TRUE"
    )
    return queue.withColumns(
        {
            "tried_before": retried_in_window,
            "retry_count": col("retry_count") - retried_in_window.cast("int"),
            "charged_for": when(
                retried_in_window, array_remove("charged_for", window)
            ).otherwise(col("charged_for")),
        }
    )


def apply_replay_passes(
    queue: DataFrame,
    passes_df: DataFrame,
    replay_filter: Column,
    now: datetime,
    max_retries: int,
) -> DataFrame:
    """Apply the results of `compute_replay_passes` to the queue and add `outcome`.

    `passes_df` covers the candidates matching `replay_filter` and any new entries. Non-matching entries are unchanged.
    """
    is_resolved = expr("outcome = 'resolved'")
    retried_df = passes_df.withColumns(
        {
            "resolved": is_resolved,
            "resolved_at": when(is_resolved, timestamp_ntz_lit(now)).otherwise(
                col("resolved_at")
            ),
            "last_retry_at": timestamp_ntz_lit(now),
        }
    )
    ineligible_df = with_retry_defaults(
        queue.filter(replay_filter & ~is_candidate(max_retries))
    )
    skipped_df = ineligible_df.unionByName(queue.filter(~replay_filter)).withColumn(
        "outcome", lit("skipped")
    )
    return retried_df.select(*skipped_df.columns).unionByName(skipped_df)


def is_newly_exhausted(max_retries: int = MAX_RETRIES) -> Column:
    """Check whether the entry just used its last retry with its owner still missing."""
    return expr(f"outcome = 'pending' AND retry_count = {max_retries}")


def get_released_changes(passes_df: DataFrame) -> DataFrame:
    """Return resolved entries as changes, each in its own batch ordered after the deliveries of its cycle.

    Changes apply oldest date first; within a date, existing entries precede those quarantined by this load.
    """
    step_expr = "step" if "step" in passes_df.columns else "CAST(NULL AS bigint)"
    batch_expr = f"struct(settled_in AS cycle, requested_date, {step_expr} AS step, created_at, reject_id)"
    resolved_df = passes_df.filter("outcome = 'resolved'")
    return resolved_df.withColumns(
        {"cycle": col("settled_in"), "batch": expr(batch_expr), "row_seq": expr("0L")}
    )


def delivery_batch() -> Column:
    """Build the `batch` sort key for the delivery at `step`, comparable with those from `get_released_changes`."""
    return expr(
        "struct(cycle, CAST(NULL AS date) AS requested_date, step,"
        " CAST(NULL AS timestamp_ntz) AS created_at, CAST(NULL AS bigint) AS reject_id)"
    )


def summarize_replay(passes_df: DataFrame, now: datetime) -> DataFrame:
    """Count retried entries and their outcomes per lowercased feed name."""
    return passes_df.groupBy(expr("lower(feed_name) AS feed_name")).agg(
        count("*").alias("retried"),
        expr("count_if(outcome = 'resolved') AS resolved"),
        expr("count_if(outcome = 'pending') AS still_pending"),
        expr("count_if(outcome = 'failed') AS failed"),
        timestamp_ntz_lit(now).alias("replayed_at"),
    )


def get_pending_entries(
    queue: DataFrame, today: date, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return all unresolved entries with their retry count and age in days."""
    return with_retry_defaults(queue.filter(IS_UNRESOLVED)).select(
        "reject_id",
        "feed_name",
        "reason",
        "retry_count",
        is_exhausted(max_retries).alias("exhausted"),
        datediff(lit(today), expr("CAST(created_at AS date)")).alias("age_days"),
    )


def rank_missing_owners(
    entries_df: DataFrame, owner_keys_df: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Rank missing owners by the number of entries that reference them."""
    (key_col,) = owner_keys_df.columns
    missing_owners_df = (
        entries_df.filter(isnotnull(key_col))
        .groupBy(key_col)
        .agg(
            count("*").alias("waiting_rows"),
            count_if(is_exhausted(max_retries)).alias("exhausted_rows"),
            expr("count(DISTINCT lower(feed_name)) AS feeds"),
            F.min("requested_date").alias("first_date"),
            F.max("requested_date").alias("last_date"),
        )
        .join(owner_keys_df, key_col, "left_anti")
    )
    return with_row_number(
        missing_owners_df, "position", desc("waiting_rows"), key_col
    ).select(key_col, "position", *missing_owners_df.columns[1:])


def newer_changes(
    entries_df: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the typed entries whose key has later-dated changes that a replay would overwrite.

    Changes are pre-aggregated by key and date, so each entry joins to one small array instead of every change.
    """
    daily_changes_df = (
        changes.filter(f"{IS_CHANGE} AND {key_is_complete(spec)}")
        .groupBy(*spec.key, "requested_date")
        .agg(count("*").alias("changes"), F.max("batch").alias("last_batch"))
        .join(entries_df.select(*spec.key).distinct(), list(spec.key), "left_semi")
        .groupBy(*spec.key)
        .agg(
            expr(
                "collect_list(struct(requested_date AS day, changes, last_batch)) AS days"
            )
        )
    )
    newer_df = lookup(entries_df, pin(daily_changes_df), spec.key, "inner").selectExpr(
        "reject_id",
        *map(quoted, spec.key),
        "filter(days, it -> it.day > requested_date) AS newer",
    )
    return newer_df.filter("size(newer) > 0").selectExpr(
        "reject_id",
        *map(quoted, spec.key),
        "aggregate(newer, 0L, (total, it) -> total + it.changes) AS newer_changes",
        "array_max(newer.day) AS newest_date",
        "array_max(newer.last_batch) AS last_batch_id",
    )
