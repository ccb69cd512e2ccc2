"""Cluster near-duplicate documents with a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each distinct shingle set is sketched as a MinHash signature. A tree node samples ``1 / threshold`` signature
positions on average and, for each position, routes every member to a child keyed by its token there. A pair at
the threshold therefore shares one child on average, while less similar pairs separate quickly. Nodes are split
until they are small and then compared exhaustively, and independent trees raise recall to its target. Every
edge is verified against the full shingle sets.

Only connected components are needed, so a cluster of n near-duplicates need not cost O(n^2). Each set is first
linked to its best candidate, which connects most of a cluster. The exhaustive search then skips pairs and whole
nodes that are already in one component, and merges a cluster's nodes from different trees to compare them once.
The remaining cost is the cluster size times the number of texts that fall just short of joining it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tollhouse.functions import sum_if
from tollhouse.llm import shingle_sets
from tollhouse.llm.components import connected_components
from tollhouse.llm.corpus import (
    limit_arrow_batch_size,
    hash_bucket,
    documents,
    prepare_join_lookup,
)
from tollhouse.llm.id_joins import join_by_id
from tollhouse.llm.shingle_sets import SIGNATURE_LENGTH
from tollhouse.operators.frames import union_all
from tollhouse.sources.scratch import materialize

# Number of tree levels expanded between shuffles.
LEVELS = 4
# A node that needs further splitting becomes the root of this many subtrees, so recall doesn't degrade with depth.
SUBTREES = 2
# A node larger than this fraction of its parent is so homogeneous that splitting it again would add comparisons.
STALLED_SHARE = 0.45
# A set adds one unit of weight to its node per this many shingles, which bounds the amount of text in a tile.
SHINGLES_PER_WEIGHT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle, after ASCII lowercasing.
        threshold: Minimum Jaccard similarity for two sets to match.
        recall: Probability of finding a pair exactly at the threshold, regardless of tree depth. Recall is much
            higher for pairs in shallow nodes and for more similar pairs.
        leaf_size: Nodes up to this size are compared exhaustively.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 128

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.leaf_size) >= 1
        ):
            raise ValueError(
                "the threshold must be from 0.5 to 1, the recall below 1, and sizes positive"
            )

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        survival_prob = 1.0
        for _ in range(100):
            survival_prob = 1 - (1 - self._survival(survival_prob)) ** SUBTREES
        miss_prob = 1 - self._survival(survival_prob)
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob > 0
            else 1
        )

    @property
    def min_agreement(self) -> int:
        """The number of matching signature tokens a candidate pair needs. The false negative rate is below 1e-6."""
        p = self.threshold
        binomial_pmf = [
            math.comb(SIGNATURE_LENGTH, n) * p**n * (1 - p) ** (SIGNATURE_LENGTH - n)
            for n in range(SIGNATURE_LENGTH + 1)
        ]
        return sum(
            cumulative_prob < 1e-6 for cumulative_prob in accumulate(binomial_pmf)
        )

    def _survival(self, detection_prob: float) -> float:
        """Return the probability that a pair at the threshold shares a path of ``LEVELS`` steps and is then found."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        for _ in range(LEVELS):
            hit_prob = self.threshold * detection_prob
            detection_prob = 1 - (1 - hit_prob) ** min_branches * (
                1 - extra_branch_prob * hit_prob
            )
        return detection_prob


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and a ``kept`` flag marking the first of each cluster.

    The component id is the smallest document id in the connected component. A text shorter than a shingle counts
    as one shingle. Null, empty or blank text has no shingles and never matches, even with identical text. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input produces
    empty output.
    """
    texts = documents(docs.select(col("doc_id").cast("long"), "text"))
    sketch_fn = partial(shingle_sets.sketch, config.shingle_words)
    with limit_arrow_batch_size(docs.sparkSession, megabytes=4):
        sketches = materialize(
            texts.mapInArrow(
                sketch_fn, "doc_id long, n_shingles long, digest binary, tokens binary"
            )
        )
        components = _connected_components(sketches, texts, config)
    labelled = sketches.select("doc_id", "n_shingles", "digest").join(
        components, "digest", "left"
    )
    component = coalesce("component", "doc_id")
    is_representative = component == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def _connected_components(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``digest``. Each distinct set is represented by its smallest document id."""
    grouped = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "tokens"
    )
    sets = materialize(grouped.agg(F.min("doc_id").alias("doc_id")))
    members = _shared_nodes(sets, config)
    labels = sets.select(
        "doc_id", "digest", "n_shingles", col("doc_id").alias("component")
    )
    labels = _merge_components(
        labels,
        _verify_candidates(_best_candidate_pairs(members, sets, config), texts, config),
    )
    labels = _merge_components(
        labels,
        _verify_candidates(
            _remaining_tiles(members, sets, labels, config), texts, config
        ),
    )
    return labels.select("digest", "component")


def _grow_trees(
    members: DataFrame, num_trees: int, config: SimilarityConfig
) -> DataFrame:
    """Route the members of each ``node`` through ``num_trees`` independent trees of depth ``LEVELS``."""
    paths = members.withColumn("fork", explode(sequence(lit(1), lit(num_trees))))
    paths = paths.withColumn("node", xxhash64("node", "fork"))
    for _ in range(LEVELS):
        num_branches = floor(
            1 / config.threshold + hash_bucket(1024, "node") / 1024
        ).cast("int")
        token = substring(
            "tokens",
            2 * hash_bucket(SIGNATURE_LENGTH, "node", "fork").cast("int") + 1,
            2,
        )
        paths = paths.withColumn("fork", explode(sequence(lit(1), num_branches)))
        paths = paths.withColumn("node", xxhash64("node", "fork", token))
    return paths.drop("fork", "tokens")


def _shared_nodes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the first levels of all trees and drop singleton nodes, which are the vast majority."""
    roots = sets.select("doc_id", "tokens", lit(0).alias("node"))
    members = _grow_trees(roots, config.trees, config)
    shared_nodes = materialize(
        members.groupBy("node").agg(F.count("*").alias("members")).filter("members > 1")
    )
    return materialize(members.join(shared_nodes, "node"))


def _compare_within_tiles(
    members: DataFrame, compare_fn: Callable, schema: str
) -> DataFrame:
    return (
        members.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(compare_fn, schema)
    )


def _best_candidate_pairs(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each set with its most similar earlier candidate from any tree, returning a two-row tile per pair."""
    bucket = hash_bucket(ceil(col("members") / config.leaf_size), "node", "doc_id")
    with_signatures = members.join(sets.select("doc_id", "tokens"), "doc_id")
    bucketed = with_signatures.select(
        xxhash64("node", bucket).alias("tile"), "doc_id", "tokens"
    )
    find_candidates = partial(shingle_sets.likeliest_partners, config.min_agreement)
    candidates = _compare_within_tiles(
        bucketed, find_candidates, "doc_id long, partner long, agreement long"
    )
    pairs = candidates.groupBy("doc_id").agg(
        min_by("partner", struct(-col("agreement"), "partner")).alias("partner")
    )
    tiles = pairs.select(
        col("doc_id").alias("tile"), explode(array("doc_id", "partner")).alias("doc_id")
    )
    return tiles.withColumn("component", col("doc_id"))


def _remaining_tiles(
    members: DataFrame, sets: DataFrame, labels: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split multi-component nodes down to leaves, and keep the members that could connect two components."""
    signatures = sets.select("doc_id", "tokens")
    leaf_size = config.leaf_size
    tiles = []
    weighted_labels = labels.select(
        "doc_id",
        "component",
        ceil(col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight"),
    )
    members = members.select("node", "doc_id", lit(math.inf).alias("parent_size"))
    for depth in count():
        merged, unmerged = _merge_nodes_by_core(
            _filter_mixed_nodes(members.join(weighted_labels, "doc_id"), leaf_size),
            depth,
            config,
        )
        tiles += [
            _build_tiles(merged, leaf_size),
            _build_tiles(unmerged.filter("is_leaf"), leaf_size),
        ]
        non_leaf_members = unmerged.filter("NOT is_leaf").select(
            "node", "doc_id", col("size").alias("parent_size")
        )
        if non_leaf_members.isEmpty():
            break
        members = _grow_trees(
            non_leaf_members.join(signatures, "doc_id"), SUBTREES, config
        )
    filter_candidates = partial(shingle_sets.possibly_linked, config.min_agreement)
    return _compare_within_tiles(
        union_all(tiles).join(signatures, "doc_id"),
        filter_candidates,
        "tile long, doc_id long, component long",
    )


def _filter_mixed_nodes(members: DataFrame, leaf_size: int) -> DataFrame:
    """Keep the members of nodes that span multiple components.

    ``core`` is a node's largest component by weight, and ``outsiders`` is the total weight of its other components.
    """
    members = materialize(members)
    component_weights = members.groupBy("node", "component").agg(
        F.sum("weight").alias("weight")
    )
    node_stats = component_weights.groupBy("node").agg(
        min_by("component", struct(-col("weight"), "component")).alias("core"),
        F.sum("weight").alias("size"),
        (F.sum("weight") - F.max("weight")).alias("outsiders"),
    )
    is_leaf = (col("outsiders") <= leaf_size) | (
        col("size") > STALLED_SHARE * col("parent_size")
    )
    return materialize(
        members.join(
            prepare_join_lookup(node_stats.filter("outsiders > 0")), "node"
        ).withColumn("is_leaf", is_leaf)
    )


def _merge_nodes_by_core(
    members: DataFrame, depth: int, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Merge nodes with the same core component into one leaf, unless doing so would shuffle more rows.

    Returns the members of the merged leaves and the members of all unmerged nodes.
    """
    tiles_per_member = ceil(col("outsiders") / config.leaf_size)
    replication_factor = when(col("is_leaf"), tiles_per_member).otherwise(
        SUBTREES / config.threshold**LEVELS
    )
    keyed = members.withColumn(
        "pool", xxhash64("core", col("size") > config.leaf_size, lit(depth))
    )
    grouped = keyed.groupBy("pool", "core", "doc_id", "component", "weight")
    pool_members = materialize(grouped.agg(F.sum(replication_factor).alias("copies")))
    pool_stats = pool_members.groupBy("pool").agg(
        F.sum("weight").alias("size"),
        sum_if("weight", col("component") != col("core")).alias("outsiders"),
        F.sum(col("weight") * col("copies")).alias("cost_apart"),
    )
    pools_to_merge = prepare_join_lookup(
        pool_stats.filter(col("size") * tiles_per_member <= col("cost_apart")).drop(
            "cost_apart"
        )
    )
    return pool_members.join(pools_to_merge, "pool").withColumnRenamed(
        "pool", "node"
    ), keyed.join(pools_to_merge, "pool", "left_anti")


def _build_tiles(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Split each leaf into blocks and pair every non-core block with every other block. A small leaf is one tile."""
    non_core_blocks = ceil(col("outsiders") / leaf_size)
    core_blocks = ceil((col("size") - col("outsiders")) / leaf_size)

    def when_non_core(non_core_value: Column, core_value: Column) -> Column:
        return when(col("component") != col("core"), non_core_value).otherwise(
            core_value
        )

    block = when_non_core(
        hash_bucket(non_core_blocks, "doc_id"),
        non_core_blocks + hash_bucket(core_blocks, "doc_id"),
    )
    other_blocks = sequence(
        lit(0), when_non_core(non_core_blocks + core_blocks, non_core_blocks) - 1
    )
    block_pairs = leaves.select(
        "node",
        "doc_id",
        "component",
        block.alias("block"),
        explode(other_blocks).alias("other"),
    )
    tile = xxhash64("node", least("block", "other"), greatest("block", "other"))
    return block_pairs.filter("block != other").select(
        tile.alias("tile"), "doc_id", "component"
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    threshold = Fraction(config.threshold).limit_denominator()
    compare_fn = partial(shingle_sets.confirmed_links, config.shingle_words, threshold)
    return _compare_within_tiles(
        join_by_id(texts, tiles), compare_fn, "doc_id long, other_id long"
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated labels."""
    merged = labels.join(
        connected_components(edges).toDF("component", "merged"), "component", "left"
    )
    return materialize(
        merged.withColumn("component", coalesce("merged", "component")).drop("merged")
    )
