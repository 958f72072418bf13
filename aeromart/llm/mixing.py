"""Mixing sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks. For a source with share ``w``, block
``j`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot
is assigned the released block with the earliest deadline (Baruah et al., "Proportionate Progress",
1996). After any number of slots, each source is less than one block away from its target share.

With integer weights, the schedule's period is their sum. Only one period is computed, and each
document's slot is derived from its rank within its source.

The text column is not read. Each row is a separate document, even if its id is null or duplicated.
Null sources and sources missing from the plan are pooled under the ``None`` weight, or excluded if
there is no such weight. Empty input gives an empty mix. Other columns, whatever their names, are
ignored or passed through by ``mix_sources``.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from aeromart.llm.rows import fetch_rows, with_row_number, tag_rows_by_hash
from aeromart.sources.readers import create_local_dataframe
from aeromart.sources.scratch import materialize

# Limits the size of the broadcast tables: one row per slot of a period, and one per source.
MAX_PERIOD = 1_000_000
# Approximate maximum period of a capped plan. Affects document order, but not selection.
WEIGHT_RESOLUTION = 10_000


@dataclass(frozen=True)
class MixPlan:
    """Integer ``weights`` by source, for a mix of ``slots`` blocks of ``block_docs`` documents.

    A source is read up to ``epochs`` times. Once it is exhausted, its remaining slots stay empty and
    the other sources keep their proportions. ``quota`` optionally caps the documents taken from each
    source, and applies to each pooled source individually.
    """

    weights: Mapping[str | None, int]
    slots: int
    block_docs: int = 1
    epochs: int = 1
    seed: int = 0
    quota: int | None = None

    def __post_init__(self) -> None:
        if min(self.block_docs, self.epochs, *self.weights.values()) < 1:
            raise ValueError(
                "Weights, block_docs and epochs must be positive integers."
            )
        if self.quota is not None and self.quota < 1:
            raise ValueError("The quota must be a positive integer.")
        if sum(self.weights.values()) > MAX_PERIOD:
            raise ValueError(
                f"Scale the weights so that they add up to {MAX_PERIOD} at most."
            )


class ScheduleEntry(NamedTuple):
    """A scheduled block: ``lane`` is the source index, ``turn`` its block index in the period."""

    lane: int
    turn: int
    release: int
    deadline: int
    slot: int


def plan_capped_mix(
    docs: DataFrame,
    max_ratio: float = 2.0,
    block_docs: int = 1,
    min_share: float = 0.001,
) -> MixPlan:
    """Plan a single-epoch mix that caps each source at ``max_ratio`` times the mean source size.

    The cap is rounded up to whole blocks, and null counts as one source. Sources with less than
    ``min_share`` of the documents are pooled into one lane, which bounds the schedule size without
    affecting which documents are selected.
    """
    source_counts = materialize(docs.groupBy("source").count(), "sources")
    num_docs, num_sources = source_counts.agg(F.sum("count"), F.count("*")).first()
    if not num_sources:
        return MixPlan({}, 0, block_docs)
    quota = math.ceil(max_ratio * num_docs / num_sources / block_docs) * block_docs
    meets_min_share = col("count") >= min_share * num_docs
    lanes = source_counts.groupBy(when(meets_min_share, col("source")).alias("source"))
    lane_sizes = lanes.agg(F.sum(least("count", lit(quota)))).collect()
    lane_sizes.sort(key=lambda row: (row.source is None, row.source))
    block_counts = {source: -(-size // block_docs) for source, size in lane_sizes}
    num_periods = -(-sum(block_counts.values()) // WEIGHT_RESOLUTION)
    # Round up so that every block gets a slot. The quota keeps the extra slots empty.
    weights = {
        source: -(-count // num_periods) for source, count in block_counts.items()
    }
    return MixPlan(
        weights, num_periods * sum(weights.values()), block_docs, quota=quota
    )


def schedule_period(weights: Sequence[int]) -> list[ScheduleEntry]:
    """Compute one period of the earliest-deadline-first schedule. Ties go to the earlier source."""
    period = sum(weights)
    blocks_by_release = defaultdict(list)
    for lane, weight in enumerate(weights):
        for block_idx in range(weight):
            release = block_idx * period // weight
            deadline = -(-(block_idx + 1) * period // weight)
            blocks_by_release[release].append((deadline, lane, block_idx, release))
    ready_queue: list[tuple[int, int, int, int]] = []
    schedule = []
    for slot in range(period):
        for block in blocks_by_release.pop(slot, ()):
            heapq.heappush(ready_queue, block)
        deadline, lane, block_idx, release = heapq.heappop(ready_queue)
        schedule.append(ScheduleEntry(lane, block_idx, release, deadline, slot))
    return schedule


def schedule_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each document's position in the mix, with an extra row for each repetition.

    Columns: ``doc_id``, ``source``, ``target_weight``, ``epoch``, the source's ``block`` with its
    ``release``, ``deadline`` and ``slot``, the document's ``position`` in reading order, and
    ``selected``, which is false beyond the source's quota or the end of the mix.
    """
    weights = list(plan.weights.values())
    period = sum(plan.weights.values())
    schedule = create_local_dataframe(
        docs.sparkSession,
        map(ScheduleEntry._asdict, schedule_period(weights)),
        dict.fromkeys(ScheduleEntry._fields, "long"),
    )
    blocks = (
        _assign_draw_numbers(docs, plan)
        .withColumn("block", expr(f"draw DIV {plan.block_docs}"))
        .withColumn("turn", col("block") % col("weight"))
    )
    period_start = expr("block DIV weight") * period
    slot = period_start + col("slot")
    return (
        blocks.join(broadcast(schedule), ["lane", "turn"], "left")
        .select(
            "doc_id",
            "source",
            coalesce(try_divide("weight", lit(period)), lit(0.0)).alias(
                "target_weight"
            ),
            "epoch",
            "block",
            *[
                (period_start + col(name)).alias(name)
                for name in ("release", "deadline", "slot")
            ],
            (slot * plan.block_docs + col("draw") % plan.block_docs).alias("position"),
            coalesce(~col("surplus") & (slot < plan.slots), lit(False)).alias(
                "selected"
            ),
        )
        .filter(col("selected") | (col("epoch") == 0))
    )


def mix_sources(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the selected documents in reading order, with all their columns."""
    tagged = tag_rows_by_hash(docs, "source")
    return fetch_rows(
        tagged, schedule_mix(tagged, plan).filter("selected"), ["position"]
    )


def _assign_draw_numbers(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per document and epoch, with a zero-based ``draw`` index within its lane.

    Documents over their source's quota are flagged as ``surplus`` and numbered after all others.
    """
    lanes = [
        {"source": source, "lane": lane, "weight": weight}
        for lane, (source, weight) in enumerate(plan.weights.items())
    ]
    schema = {"source": "string", "lane": "long", "weight": "long"}
    lane_lookup = broadcast(create_local_dataframe(docs.sparkSession, lanes, schema))
    default_lane = next(
        (lane for lane in lanes if lane["source"] is None), {"lane": -1}
    )
    doc_lanes = docs.select("doc_id", "source").join(lane_lookup, "source", "left")
    doc_lanes = doc_lanes.fillna(
        {name: value for name, value in default_lane.items() if value is not None}
    )
    random_order = [xxhash64(lit(plan.seed), "doc_id"), "doc_id", "source"]
    over_quota = col("rank") >= plan.quota if plan.quota else lit(False)
    if plan.quota and None in plan.weights:
        # The pooled lane spans several sources, so apply per-source quotas before ranking by lane.
        flagged = with_row_number(
            doc_lanes, ["source"], random_order, "rank"
        ).withColumn("surplus", over_quota)
        ranked = with_row_number(
            flagged.drop("rank"), ["lane"], ["surplus", *random_order], "rank"
        )
    else:
        ranked = with_row_number(doc_lanes, ["lane"], random_order, "rank").withColumn(
            "surplus", over_quota
        )
    lane_sizes = ranked.groupBy("lane").agg(count_if(~col("surplus")).alias("count"))
    effective_epoch = when(col("surplus"), plan.epochs - 1).otherwise(col("epoch"))
    return (
        ranked.join(broadcast(lane_sizes), "lane")
        .withColumn("epoch", explode(sequence(lit(0), lit(plan.epochs - 1))))
        .withColumn("draw", effective_epoch * col("count") + col("rank"))
    )
