"""Partition documents into evenly sized shards, co-locating linked ones with balanced label propagation.

Linked documents start evenly distributed. Each pass uses a join to find the shards of every document's
neighbours and proposes a move to the shard that holds the most of them. Moves are accepted in order of gain,
subject to shard capacity (following Ugander and Backstrom, 2013). Unlinked documents don't affect the edge
cut, so they are assigned last to balance the shard sizes.

Quotas are computed from totals per hash bucket of documents (the ``lot`` column). The number of buckets depends
on the number of shards, not on the size of the corpus.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from tollhouse.llm.corpus import hash_bucket, documents
from tollhouse.operators.ranking import number_rows
from tollhouse.sources.scratch import materialize

BUCKETS_PER_SHARD = 1024
# Moves that reduce the edge cut by at least this much rank equally when capacity is limited.
MAX_GAIN = 8
MOVE_BUCKET_KEY = ["source", "target", "gain", "crowd", "lot"]


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 8,
    slack: float = 0.01,
    max_passes: int = 10,
) -> DataFrame:
    """Assign documents (``doc_id``, ``size``) to shards with few cross-shard ``links`` (``doc_id``, ``other_id``).

    No move fills a shard beyond ``1 + slack`` times the mean size, so larger connected components are split.
    Returns ``doc_id``, ``size``, ``shard`` and ``slot``, the zero-based row number within the shard, ordered by
    id. A null size is treated as 0. Links are undirected; duplicate links, self-links and links to unknown or
    null ids are ignored. Rows with a null id are dropped, rows are deduplicated by id, other columns are
    ignored, and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sizes = docs.select(
        "doc_id", coalesce(col("size").cast("long"), lit(0)).alias("size")
    )
    edges = materialize(_symmetrize_links(links))
    degrees = edges.groupBy("doc_id").agg(count("*").alias("degree"))
    nodes = materialize(
        documents(sizes, content="size").join(degrees, "doc_id", "left")
    )
    capacity = math.ceil(
        (nodes.agg(F.sum("size")).first()[0] or 0) / shards * (1 + slack)
    )

    assignments, loads = _assign_to_least_loaded(
        nodes.filter("degree > 0"), [0] * shards
    )
    assignments = materialize(assignments)
    idle_passes = 0
    for pass_index in range(max_passes):
        candidates = materialize(_candidate_shards(assignments, edges))
        if candidates.isEmpty():
            break
        moves = _propose_moves(
            candidates, shards, follow_smaller_ids=pass_index % 2 == 0
        )
        buckets = (
            moves.groupBy(MOVE_BUCKET_KEY).agg(F.sum("size").alias("size")).collect()
        )
        accepted, loads = select_feasible_moves(buckets, loads, capacity)
        idle_passes = 0 if accepted else idle_passes + 1
        if idle_passes == 2:
            break
        if accepted:
            assignments = materialize(_apply_moves(assignments, moves, accepted))

    unlinked, _ = _assign_to_least_loaded(nodes.filter("degree IS NULL"), loads)
    numbered = number_rows(
        assignments.unionByName(unlinked).drop("degree"), ["shard"], ["doc_id"], "slot"
    )
    return numbered.withColumn("slot", col("slot") - 1)


def group_links(docs: DataFrame, key: str) -> DataFrame:
    """Link each document to the smallest id with the same non-null ``key``, giving n - 1 links for a group of n."""
    groups = docs.groupBy(key).agg(
        F.min("doc_id").alias("other_id"), count("*").alias("members")
    )
    representatives = materialize(groups.filter("members > 1").drop("members"))
    return (
        docs.select("doc_id", key)
        .join(representatives, key)
        .filter("doc_id != other_id")
        .drop(key)
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write the assigned documents to a new directory as Parquet, partitioned by shard and sorted by slot.

    Existing ``shard`` and ``slot`` columns in ``docs`` are replaced.
    """
    sharded = (
        documents(docs)
        .drop("shard", "slot")
        .join(assignments.select("doc_id", "shard", "slot"), "doc_id")
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def select_feasible_moves(
    buckets: Sequence[Row], loads: Sequence[int], capacity: int
) -> tuple[list[Row], list[int]]:
    """Return the accepted move buckets (source, target, gain, crowd, size) and the resulting shard loads.

    A shard's quota is its free capacity plus its outgoing moves. All moves are therefore accepted at first, and an
    overloaded shard reverts its lowest-priority incoming moves, which may in turn overload their source shards.
    Ties in gain go to the smaller ``crowd`` (log2 of the minimum neighbour degree in the target shard), so that
    a very large group doesn't split small ones.
    """
    limits, loads = [max(load, capacity) for load in loads], list(loads)
    incoming = defaultdict(list)
    for bucket in sorted(
        buckets, key=lambda bucket: (-bucket.gain, bucket.crowd, bucket.size, bucket)
    ):
        incoming[bucket.target].append(bucket)
        loads[bucket.source] -= bucket.size
        loads[bucket.target] += bucket.size
    pending_shards = sorted(incoming)
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard]:
            bucket = incoming[shard].pop()
            loads[shard] -= bucket.size
            loads[bucket.source] += bucket.size
            pending_shards.append(bucket.source)
    return [bucket for accepted in incoming.values() for bucket in accepted], loads


def _symmetrize_links(links: DataFrame) -> DataFrame:
    edges = links.select("doc_id", "other_id").filter("doc_id != other_id")
    reverse_edge = struct(
        col("other_id").alias("doc_id"), col("doc_id").alias("other_id")
    )
    return edges.select(
        inline(array(struct("doc_id", "other_id"), reverse_edge))
    ).distinct()


def _assign_to_least_loaded(
    nodes: DataFrame, loads: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Assign hash buckets of documents, largest first, to the least loaded shard, starting from the given loads."""
    bucketed = nodes.withColumn(
        "lot", hash_bucket(BUCKETS_PER_SHARD * len(loads), "doc_id")
    )
    buckets = sorted(
        bucketed.groupBy("lot").agg(F.sum("size")).collect(),
        key=lambda bucket: (-bucket[1], bucket[0]),
    )
    loads, targets = list(loads), []
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for _, size in buckets:
        shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
        targets.append(shard)
    plan = pa.table(
        {
            "lot": pa.array([key for key, _ in buckets], pa.int64()),
            "shard": pa.array(targets, pa.int32()),
        }
    )
    return (
        bucketed.join(broadcast(nodes.sparkSession.createDataFrame(plan)), "lot").drop(
            "lot"
        ),
        loads,
    )


def _candidate_shards(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shards with more of each document's neighbours than its current one; ``gain`` is the difference."""
    neighbours = edges.join(
        assignments.selectExpr("doc_id AS other_id", "shard AS target", "degree"),
        "other_id",
    )
    neighbour_stats = neighbours.groupBy("doc_id", "target").agg(
        count("*").alias("links"),
        floor(log2(F.min("degree"))).alias("crowd"),
        F.min("other_id").alias("least_id"),
        F.max("other_id").alias("greatest_id"),
    )
    options = neighbour_stats.join(
        assignments.withColumnRenamed("shard", "source"), "doc_id"
    )
    local_links = F.max(when(col("target") == col("source"), col("links")).otherwise(0))
    return options.withColumn(
        "gain", col("links") - local_links.over(Window.partitionBy("doc_id"))
    ).filter("gain > 0")


def _propose_moves(
    candidates: DataFrame, shards: int, follow_smaller_ids: bool
) -> DataFrame:
    """Return each document's best move. A pass follows only smaller or only greater ids to prevent oscillation."""
    eligible = candidates.filter(
        "least_id < doc_id" if follow_smaller_ids else "greatest_id > doc_id"
    )
    sort_key = struct(-col("gain"), "least_id")
    best_moves = eligible.groupBy("doc_id", "size", "source").agg(
        min_by("target", sort_key).alias("target"),
        min_by("crowd", sort_key).alias("crowd"),
        least(F.max("gain"), lit(MAX_GAIN)).alias("gain"),
    )
    return best_moves.withColumn(
        "lot", hash_bucket(math.ceil(BUCKETS_PER_SHARD / shards), "doc_id", "source")
    )


def _apply_moves(
    assignments: DataFrame, moves: DataFrame, accepted: Sequence[Row]
) -> DataFrame:
    buckets = assignments.sparkSession.createDataFrame(
        pa.table({name: [row[name] for row in accepted] for name in MOVE_BUCKET_KEY})
    )
    updates = moves.join(broadcast(buckets), MOVE_BUCKET_KEY).select("doc_id", "target")
    return (
        assignments.join(updates, "doc_id", "left")
        .withColumn("shard", coalesce("target", "shard"))
        .drop("target")
    )
