from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from aeromart.operators import changes as cdc
from tests.support import to_multiset, collect_multiset, make_df

KEYS = st.integers(0, 5)
VALUES = st.sampled_from(["a", "A", "", None])
SNAPSHOTS = st.dictionaries(KEYS, VALUES)
# CDC events keyed by log position: (start_lsn, seq_val, op_code).
FEEDS = st.dictionaries(
    st.tuples(st.integers(1, 6), st.integers(1, 2), st.integers(1, 5)),
    st.tuples(KEYS, VALUES),
    min_size=8,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def table(spark, snapshot):
    return make_df(spark, "id int, v string", snapshot.items())


def make_cdc_df(spark, feed):
    rows = [(*position, *row) for position, row in feed.items()]
    return make_df(
        spark,
        "start_lsn bigint, seq_val bigint, op_code int, id int, v string",
        rows * 2,
    )


def replayed(snapshot, feed, until=99):
    state = dict(snapshot)
    for (lsn, _, op_code), (key, value) in sorted(feed.items()):
        if lsn <= until and op_code == cdc.DELETE:
            state.pop(key, None)
        elif lsn <= until and op_code in (cdc.INSERT, cdc.UPDATE_AFTER):
            state[key] = value
    return to_multiset(state.items())


@HYPOTHESIS_SETTINGS
@given(before=SNAPSHOTS, after=SNAPSHOTS)
def test_applying_captured_changes_reproduces_target_snapshot(spark, before, after):
    changes = cdc.capture_changes(table(spark, before), table(spark, after), ["id"])
    feed = changes.withColumns({"start_lsn": lit(1), "seq_val": col("id")})
    result = cdc.apply_changes(table(spark, before), feed, ["id"])
    assert collect_multiset(result, "id", "v") == to_multiset(after.items())


@HYPOTHESIS_SETTINGS
@given(snapshot=SNAPSHOTS, feed=FEEDS, split_lsn=st.integers(1, 6))
def test_overlapping_batches_match_sequential_replay(spark, snapshot, feed, split_lsn):
    changes = make_cdc_df(spark, feed)
    state = table(spark, snapshot)
    for lsn_range in ((1, split_lsn), (split_lsn, 6)):
        state = cdc.apply_changes(
            state, cdc.filter_lsn_range(changes, *lsn_range), ["id"]
        )
    assert collect_multiset(state, "id", "v") == replayed(snapshot, feed)


@HYPOTHESIS_SETTINGS
@given(snapshot=SNAPSHOTS, feed=FEEDS)
def test_version_history_reconstructs_snapshot_at_every_lsn(spark, snapshot, feed):
    history = cdc.version_history(
        table(spark, snapshot), make_cdc_df(spark, feed), ["id"]
    ).collect()
    for lsn in range(7):
        active_rows = [
            row for row in history if (row.from_lsn or 0) <= lsn < (row.to_lsn or 99)
        ]
        assert to_multiset((row.id, row.v) for row in active_rows) == replayed(
            snapshot, feed, until=lsn
        )
