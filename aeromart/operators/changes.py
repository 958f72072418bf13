"""Change data capture (CDC) operators.

A change feed has one row per row image. ``start_lsn`` (the transaction's log sequence number),
``seq_val`` (the position within the transaction) and ``op_code`` identify and order a change. Rows
may be duplicated or out of order. An offsets table stores the ``last_lsn`` read from each
``source_table``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    inline,
    lit,
    struct,
    when,
)

from aeromart.functions.columns import is_true
from aeromart.functions.dates import timestamp_literal
from aeromart.operators.joins import lookup, union_all
from aeromart.operators.merge import update_where
from aeromart.operators.ordering import deduplicate_latest, with_window_columns
from aeromart.operators.sieve import split_match_candidates

DELETE = 1
INSERT = 2
UPDATE_BEFORE = 3
UPDATE_AFTER = 4
# Operations that modify a table. A before image only records the values prior to an update.
OPERATION_NAMES = {DELETE: "DELETE", INSERT: "INSERT", UPDATE_AFTER: "UPDATE_AFTER"}
LOG_POSITION_COLUMNS = ("start_lsn", "seq_val", "op_code")
RETENTION = timedelta(minutes=10080)


def is_operation(*op_codes: int) -> Column:
    """Return a predicate matching changes with any of the given operation codes."""
    return col("op_code").isin(*op_codes)


def effective_changes(changes: DataFrame) -> DataFrame:
    """Filter to deletes, inserts and update after images."""
    return changes.filter(is_operation(*OPERATION_NAMES))


def after_images(changes: DataFrame) -> DataFrame:
    """Filter to upserts: inserts and update after images."""
    return changes.filter(is_operation(INSERT, UPDATE_AFTER))


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest effective change for each key."""
    return deduplicate_latest(effective_changes(changes), keys, LOG_POSITION_COLUMNS)


def capture_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots into change records. Keys must be unique and non-null."""
    values = struct(*[name for name in after.columns if name not in keys])
    joined = before.select(*keys, values.alias("old")).join(
        after.select(*keys, values.alias("new")), list(keys), "full"
    )
    old, new = col("old"), col("new")

    def build_image(op_code: int, row: Column) -> Column:
        return struct(lit(op_code).alias("op_code"), row.alias("image"))

    images = (
        when(new.isNull(), array(build_image(DELETE, old)))
        .when(old.isNull(), array(build_image(INSERT, new)))
        .otherwise(
            array(build_image(UPDATE_BEFORE, old), build_image(UPDATE_AFTER, new))
        )
    )
    changed = joined.filter(~old.eqNullSafe(new)).select(*keys, inline(images))
    return changed.select(*keys, "op_code", "image.*")


def filter_lsn_range(
    changes: DataFrame, from_lsn: Column | int, to_lsn: Column | int
) -> DataFrame:
    """Return the distinct effective changes in an inclusive LSN range, adding ``op_name``."""
    op_names = create_map(
        *[lit(item) for pair in OPERATION_NAMES.items() for item in pair]
    )
    in_range = effective_changes(changes).filter(
        col("start_lsn").between(from_lsn, to_lsn)
    )
    return in_range.distinct().withColumn("op_name", op_names[col("op_code")])


def net_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest change, with its ``net_op`` and ``changes`` count over the feed.

    A key that was inserted and later deleted has no net change.
    """
    value_cols = [
        name for name in changes.columns if name not in (*keys, *LOG_POSITION_COLUMNS)
    ]
    summaries = (
        effective_changes(changes)
        .distinct()
        .groupBy(*keys)
        .agg(
            count("*").alias("changes"),
            F.min(struct(*LOG_POSITION_COLUMNS)).alias("first"),
            F.max(struct(*LOG_POSITION_COLUMNS, *value_cols)).alias("last"),
        )
    )
    existed_before = col("first.op_code") != INSERT
    exists_after = col("last.op_code") != DELETE
    net_op = (
        when(existed_before & exists_after, "UPDATE")
        .when(exists_after, "INSERT")
        .otherwise("DELETE")
    )
    changed = summaries.filter(existed_before | exists_after)
    return changed.select(*keys, net_op.alias("net_op"), "changes", "last.*")


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge a change feed into the target, recording each row's latest LSN in ``last_lsn``.

    Inserts and updates are both upserts, and deleting a missing row is a no-op, so applying a feed
    is idempotent. Successive feeds must be applied in log order.
    """
    if "last_lsn" not in target.columns:
        target = target.withColumn("last_lsn", lit(None).cast("bigint"))
    columns = [name for name in target.columns if name != "last_lsn"]
    latest = latest_changes(changes.select(*columns, *LOG_POSITION_COLUMNS), keys)
    upserts = after_images(latest).select(*columns, col("start_lsn").alias("last_lsn"))
    return _unchanged_rows(target, latest, keys).unionByName(upserts)


def current_source_rows(
    snapshot: DataFrame, latest: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``latest_changes`` output to a snapshot. Columns missing from either side are null."""
    unchanged = _unchanged_rows(snapshot, latest, keys)
    return unchanged.unionByName(after_images(latest), allowMissingColumns=True)


def _unchanged_rows(df: DataFrame, latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no change in ``latest``. Only candidate matches go through the anti join."""
    candidates, unmatched = split_match_candidates(df, latest, keys)
    return unmatched.unionByName(
        lookup(candidates, latest.select(*keys), keys, "left_anti")
    )


def unapplied_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest changes that ``apply_changes`` has not yet merged into the target."""
    target_lsns = target.select(*keys, struct("last_lsn").alias("_held"))
    applied_lsn = col("_held.last_lsn")
    change_lsn = col("start_lsn")
    needs_delete = col("_held").isNotNull() & ~is_true(applied_lsn > change_lsn)
    is_pending = when(is_operation(DELETE), needs_delete).otherwise(
        ~is_true(applied_lsn >= change_lsn)
    )
    return (
        lookup(latest_changes(changes, keys), target_lsns, keys)
        .filter(is_pending)
        .drop("_held")
    )


def version_history(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of committed row versions from a snapshot and later changes.

    ``version_no`` starts at 1. A version is valid from ``from_lsn`` (null for the snapshot row) to
    ``to_lsn`` (null while current). For closed versions, ``ended_by`` is DELETE or CHANGE.
    """
    columns = snapshot.columns
    commits = latest_changes(
        changes.select(*columns, *LOG_POSITION_COLUMNS), [*keys, "start_lsn"]
    ).select(
        *columns,
        col("start_lsn").alias("from_lsn"),
        is_operation(DELETE).alias("deleted"),
    )
    initial_rows = snapshot.withColumns(
        {"from_lsn": lit(None).cast("bigint"), "deleted": lit(False)}
    )
    # Most rows never change and have a single version, so exclude them from the sort.
    changed_keys = commits.select(*keys).distinct()
    unchanged = lookup(initial_rows, changed_keys, keys, "left_anti")
    events = union_all([lookup(initial_rows, changed_keys, keys, "left_semi"), commits])
    sequenced = with_window_columns(
        events,
        keys,
        ["from_lsn"],
        running={"version_no": (~col("deleted")).cast("int")},
        following={"next": struct("from_lsn", "deleted")},
    )
    versions = sequenced.filter(~col("deleted")).unionByName(
        unchanged.withColumn("version_no", lit(1)), allowMissingColumns=True
    )
    ended_by = when(col("next.deleted"), "DELETE").when(
        col("next").isNotNull(), "CHANGE"
    )
    return versions.select(
        *keys,
        col("version_no").cast("int"),
        "from_lsn",
        col("next.from_lsn").alias("to_lsn"),
        ended_by.alias("ended_by"),
        *[name for name in columns if name not in keys],
    )


def column_changes(
    changes: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compare paired before and after images, returning one row per update and changed column.

    ``filled`` marks a change from null, and ``cleared`` a change to null.
    """

    def get_image(op_code: int) -> Column:
        return F.max(when(is_operation(op_code), struct(*cols)))

    updates = (
        changes.filter(is_operation(UPDATE_BEFORE, UPDATE_AFTER))
        .groupBy("start_lsn", "seq_val", *keys)
        .agg(
            get_image(UPDATE_BEFORE).alias("old"), get_image(UPDATE_AFTER).alias("new")
        )
        .filter(col("old").isNotNull() & col("new").isNotNull())
    )

    def compare_column(name: str) -> Column:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        return struct(
            lit(name).alias("column_name"),
            (~old.eqNullSafe(new)).alias("differs"),
            old.isNull().alias("filled"),
            new.isNull().alias("cleared"),
        )

    compared = updates.select(*keys, inline(array(*map(compare_column, cols))))
    return compared.filter("differs").drop("differs")


def _is_retained(changes: DataFrame, retention: timedelta | None) -> Column:
    if retention is None:
        return lit(True)
    cutoff = changes.agg(F.max("committed_at") - lit(retention)).scalar()
    return col("committed_at") >= cutoff


def expire_changes(changes: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Keep only changes committed within ``retention`` of the latest commit."""
    return changes.filter(_is_retained(changes, retention))


def split_by_offset(
    changes: DataFrame, offsets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split effective changes into those read (up to their source table's offset) and unread."""
    with_offsets = lookup(
        effective_changes(changes),
        offsets.select("source_table", "last_lsn"),
        ["source_table"],
    )
    is_read = is_true(col("start_lsn") <= col("last_lsn"))
    return with_offsets.filter(is_read).drop("last_lsn"), with_offsets.filter(
        ~is_read
    ).drop("last_lsn")


def plan_read_ranges(changes: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add each source table's next read range, ``from_lsn`` to ``to_lsn``, to the offsets.

    A read starts at the stored offset, or at the table's oldest change if there is none, and runs
    to the end of the feed. ``pulled`` is false if that range is empty or undefined.
    """
    oldest_lsns = changes.groupBy("source_table").agg(
        F.min("start_lsn").alias("oldest_lsn")
    )
    ranges = lookup(offsets, oldest_lsns, ["source_table"]).withColumns(
        {
            "from_lsn": coalesce("last_lsn", "oldest_lsn"),
            "to_lsn": changes.agg(F.max("start_lsn")).scalar(),
        }
    )
    is_valid_range = is_true(col("from_lsn") <= col("to_lsn"))
    return ranges.withColumn("pulled", is_valid_range).drop("oldest_lsn")


def pull_changes(changes: DataFrame, read_plan: DataFrame) -> DataFrame:
    """Read the changes in all planned LSN ranges in a single pass over the feed."""
    ranges = read_plan.filter("pulled").select("source_table", "from_lsn", "to_lsn")
    # The global lower bound is pushed down to the scan, which then skips history already read.
    recent = changes.filter(col("start_lsn") >= ranges.agg(F.min("from_lsn")).scalar())
    with_ranges = lookup(recent, ranges, ["source_table"], "inner")
    return filter_lsn_range(with_ranges, col("from_lsn"), col("to_lsn")).drop(
        "from_lsn", "to_lsn"
    )


def advance_offsets(
    read_plan: DataFrame, batch: DataFrame, run_at: datetime
) -> DataFrame:
    """Advance the read plan's offsets past the batch and add its row counts per operation."""
    operations = {"deletes": DELETE, "inserts": INSERT, "updates": UPDATE_AFTER}
    counts = batch.groupBy("source_table").agg(
        *[count_if(is_operation(code)).alias(name) for name, code in operations.items()]
    )
    with_counts = lookup(read_plan, counts, ["source_table"]).fillna(
        0, list(operations)
    )
    offset_updates = {
        "last_lsn": col("to_lsn"),
        "last_run_at": timestamp_literal(run_at),
        "last_row_count": sum(map(col, operations)),
    }
    return update_where(with_counts, col("pulled"), offset_updates)


def detect_change_gaps(
    changes: DataFrame, offsets: DataFrame, retention: timedelta | None = RETENTION
) -> DataFrame:
    """Classify each offset relative to the feed as UNSET, AHEAD, EXPIRED or OK.

    Unread changes count as ``pending_changes`` within the retention period and ``lost_changes``
    after it. ``needs_reload`` flags source tables that can no longer catch up incrementally. If
    ``retention`` is None, every change still in the feed counts as retained.
    """
    offsets = offsets.select("source_table", "last_lsn")
    last_lsn = col("last_lsn")
    is_retained = col("retained")
    positions = changes.select(
        "source_table",
        *LOG_POSITION_COLUMNS,
        _is_retained(changes, retention).alias("retained"),
    ).distinct()
    is_unread = is_operation(*OPERATION_NAMES) & ~is_true(col("start_lsn") <= last_lsn)
    backlog = (
        lookup(positions, offsets, ["source_table"], "inner")
        .groupBy("source_table")
        .agg(
            F.min(when(is_retained, col("start_lsn"))).alias("oldest_lsn"),
            count_if(is_unread & is_retained).alias("pending_changes"),
            count_if(is_unread & ~is_retained).alias("lost_changes"),
        )
    )
    offset_stats = (
        lookup(offsets, backlog, ["source_table"])
        .fillna(0, ["pending_changes", "lost_changes"])
        .withColumn("newest_lsn", changes.agg(F.max("start_lsn")).scalar())
    )
    has_lost_changes = col("lost_changes") > 0
    status = (
        when(last_lsn.isNull(), "UNSET")
        .when(last_lsn > col("newest_lsn"), "AHEAD")
        .when((last_lsn < col("oldest_lsn")) | has_lost_changes, "EXPIRED")
        .otherwise("OK")
    )
    return offset_stats.withColumn("gap_status", status).select(
        "source_table",
        "last_lsn",
        "oldest_lsn",
        "newest_lsn",
        "gap_status",
        "pending_changes",
        "lost_changes",
        (col("gap_status").isin("AHEAD", "EXPIRED") | has_lost_changes).alias(
            "needs_reload"
        ),
    )
