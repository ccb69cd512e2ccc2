"""Detect benchmark contamination with SimHash over item-sized sliding windows, using only DataFrame functions.

Features are the benchmark's word shingles, weighted by inverse item frequency. Documents are scanned once to
find the positions of those features, and each item-sized window gets a 64-bit SimHash (Charikar, 2002).
Fingerprints are split into blocks for multi-index hashing: two fingerprints within the Hamming radius must nearly
match in at least one block, so a join on blocks finds all such pairs (Norouzi, Punjani and Fleet, 2012). These
candidates are then verified by exact weighted Jaccard similarity.

A shingle that appears in no item does not contribute to the SimHash, and gets the maximum feature weight in the
exact similarity. Two kinds of window can therefore be pruned without losing recall: those with too few features
to reach the threshold, and those that don't start on a feature, since the window starting at the next feature is
at least as similar.

A single edited word changes several consecutive shingles, and a partial quote is penalized for both the missing
text and the text that replaces it. A window therefore also matches if its shingles cover enough of the item's
words. These containment matches are found exactly, by joining on the item's rarer shingles. Items shorter than
one shingle are matched in full.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftleft,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tollhouse.llm.corpus import documents, evaluate_once, prepare_join_lookup
from tollhouse.sources.scratch import materialize

FINGERPRINT_BITS = 64
WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    Attributes:
        shingle_words: Words per shingle. Words are case-insensitive runs of letters and digits.
        threshold: Minimum weighted Jaccard similarity of the two shingle multisets or, for containment matches,
            the minimum fraction of both the item's and the window's words covered by shared shingles. Each item
            word takes the minimum weight of its shingles, which downweights templates shared by many items.
        radius: Maximum Hamming distance between fingerprints. At a similarity of 0.8 the distance is about
            7 +/- 2.5 bits.
        blocks: Number of blocks per fingerprint. Each is searched within ``radius // blocks`` bits.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and self.radius >= 0
            and 4 <= self.blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "the threshold must be above 0 and up to 1, sizes positive, and blocks from 4 to 64"
            )

    def largest_window(self, num_features: Column) -> Column:
        """Return the maximum window size, in shingles, that can reach the threshold with ``num_features`` features."""
        return floor(num_features / self.threshold + 1e-9).cast("int")

    def words_in(self, num_shingles: Column | int) -> Column | int:
        return num_shingles + self.shingle_words - 1

    def is_enough(self, covered: Column, total: Column | int) -> Column:
        return covered / total >= self.threshold


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents, keeping the best window per document and item.

    Returns ``doc_id``, ``item_id``, and the window's ``first_word`` (zero-based), ``n_words`` and ``similarity``.
    ``similarity`` is the Jaccard similarity, which is below the threshold for containment-only matches. Ties go
    to the earliest window.

    Items shorter than one shingle must appear in full, texts without words never match, and any part of a window
    past the end of its text counts as a mismatch. In both inputs, rows with null IDs are dropped, rows are
    deduplicated by ID, and extra columns are ignored. The result is empty if either input is empty.
    """
    item_texts = documents(benchmark.select("item_id", "text"), "item_id")
    item_shingles = materialize(_shingles(item_texts, "item_id", config.shingle_words))
    size_stats = (
        item_shingles.groupBy("item_id")
        .count()
        .agg(count("*"), F.min("count"), F.max("count"))
        .first()
    )
    item_count, min_size, max_size = (value or 1 for value in size_stats)

    idf_weight = F.length(F.bin(floor(item_count / count_distinct("item_id"))))
    weights = prepare_join_lookup(
        item_shingles.groupBy("shingle").agg(idf_weight.alias("weight"))
    )
    items = materialize(
        item_shingles.join(weights, "shingle")
        .groupBy("item_id")
        .agg(
            count("*").cast("int").alias("size"),
            _simhash(F.sum).alias("item_fingerprint"),
            sort_array(collect_list(struct("position", "shingle", "weight"))).alias(
                "item_features"
            ),
            F.sum("weight").alias("item_weight"),
        )
        .withColumns(
            {
                "item_shingles": col("item_features.shingle"),
                "word_weights": _word_weights(config),
            }
        )
    )

    docs = documents(docs)
    features = _shingles(docs, "doc_id", config.shingle_words).join(weights, "shingle")
    occurrences = materialize(_dense_passages(features, min_size, max_size, config))
    passages = materialize(
        occurrences.select("stretch", "features").dropDuplicates(["stretch"])
    )
    dense_passages = passages.filter(
        config.largest_window(F.size("features")) >= min_size
    )
    simhash_candidates = join_within_hamming_radius(
        _window_fingerprints(dense_passages, min_size, max_size, config), items, config
    ).drop("fingerprint")
    containment_matches = _containment_matches(
        passages, items, max_size, config
    ).withColumn("contains", lit(True))
    candidates = simhash_candidates.withColumn("contains", lit(False)).unionByName(
        containment_matches
    )
    candidate_features = candidates.join(passages, "stretch").join(
        items.drop("size"), "item_id"
    )
    similarity = _weighted_jaccard(unknown_weight=item_count.bit_length()).alias(
        "similarity"
    )
    scored = candidate_features.select(
        "stretch", "start", "size", "item_id", "contains", similarity
    )
    verified = scored.filter(col("contains") | (col("similarity") >= config.threshold))

    matches = occurrences.join(materialize(_best_windows(verified)), "stretch")
    first_word = col("origin") + col("start")
    leaks = matches.groupBy("doc_id", "item_id").agg(
        min_by(first_word, struct(-col("similarity"), first_word))
        .cast("long")
        .alias("first_word"),
        config.words_in(F.max("size")).cast("long").alias("n_words"),
        F.max("similarity").alias("similarity"),
    )
    return reduce(
        DataFrame.union,
        _find_short_item_leaks(docs, item_texts, config.shingle_words),
        leaks,
    )


def flag_documents(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, match count ``n_items`` and highest ``similarity`` (0 if none)."""
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = (
        documents(docs)
        .select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join windows to items of the same size whose fingerprints are within Hamming distance ``config.radius``."""
    bit_offsets = [
        FINGERPRINT_BITS * block // config.blocks for block in range(config.blocks + 1)
    ]

    def explode_block_keys(
        df: DataFrame, fingerprint_col: str, max_distance: int
    ) -> DataFrame:
        """Emit one row per fingerprint block and value within Hamming distance ``max_distance`` of that block."""
        join_keys = []
        for block, (low, high) in enumerate(pairwise(bit_offsets)):
            flip_masks = [
                mask
                for mask in range(1 << high - low)
                if mask.bit_count() <= max_distance
            ]
            block_expr = f"{block << 16} + (shiftrightunsigned({fingerprint_col}, {low}) & {(1 << high - low) - 1})"
            join_keys.append(
                expr(
                    f"transform(array({', '.join(map(str, flip_masks))}), flip -> ({block_expr}) ^ flip)"
                )
            )
        return df.withColumn("block", explode(concat(*join_keys)))

    fingerprints = items.select("item_id", "size", "item_fingerprint")
    index = prepare_join_lookup(
        explode_block_keys(
            fingerprints, "item_fingerprint", config.radius // config.blocks
        )
    )
    candidates = explode_block_keys(windows, "fingerprint", 0).join(
        index, ["size", "block"]
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    return (
        candidates.filter(distance <= config.radius)
        .select(*windows.columns, "item_id")
        .distinct()
    )


def _find_short_item_leaks(
    docs: DataFrame, items: DataFrame, shingle_words: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of leaks per item length below ``shingle_words``, matching each item as a single shingle."""
    short_items = items.withColumn("length", F.size(_tokenize())).filter(
        col("length").between(1, shingle_words - 1)
    )
    for (length,) in short_items.select("length").distinct().collect():
        lookup = prepare_join_lookup(
            _shingles(
                short_items.filter(col("length") == length), "item_id", length
            ).drop("position")
        )
        matches = _shingles(docs, "doc_id", length).join(lookup, "shingle")
        yield matches.groupBy("doc_id", "item_id").agg(
            F.min("position"), lit(length), lit(1.0)
        )


def _tokenize() -> Column:
    # Uppercasing also normalizes letters with no single-character uppercase form, such as the German sharp s.
    return regexp_extract_all(upper("text"), lit(WORD_PATTERN), 0)


def _shingles(texts: DataFrame, id_col: str, shingle_words: int) -> DataFrame:
    tokenized = texts.select(id_col, _tokenize().alias("words"))
    num_shingles = greatest(F.size("words") - shingle_words + 1, lit(0))
    shingles = arrays_zip(
        *[F.slice("words", 1 + shift, num_shingles) for shift in range(shingle_words)]
    )
    exploded = tokenized.select(id_col, posexplode(shingles).alias("position", "words"))
    return exploded.select(id_col, "position", xxhash64("words").alias("shingle"))


def _simhash(sum_func: Callable[[Column], Column]) -> Column:
    """Compute a SimHash by weighted majority per bit. ``sum_func`` sums a column over the shingles being hashed."""
    total_weight = sum_func(col("weight"))
    bits = [
        (2 * sum_func(expr(f"weight * getbit(shingle, {bit})")) > total_weight).cast(
            "long"
        )
        for bit in range(FINGERPRINT_BITS)
    ]
    return reduce(
        lambda acc, x: acc.bitwiseOR(x),
        [shiftleft(value, bit) for bit, value in enumerate(bits)],
    )


def _dense_passages(
    features: DataFrame, min_size: int, max_size: int, config: MatchConfig
) -> DataFrame:
    """Extract feature-dense passages, each as an array of ``features`` with offsets relative to its ``origin``.

    The ``stretch`` column is a content hash, so duplicate passages share a key and their windows are searched
    only once. Long passages are split into chunks that overlap by the maximum window size.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    gap = col("position") - lag("position").over(doc_window) - 1
    max_gap = (
        math.ceil((1 - config.threshold) * config.words_in(max_size))
        + config.shingle_words
        - 1
    )
    is_passage_start = coalesce(gap > max_gap, lit(True))
    segmented = features.withColumn("opening", when(is_passage_start, col("position")))
    segmented = segmented.withColumn("opening", F.max("opening").over(doc_window))

    chunk_start = col("position") - (col("position") - col("opening")) % max_size
    chunked = segmented.withColumn(
        "origin", explode(array(chunk_start, chunk_start - max_size))
    ).filter("origin >= opening")
    feature = struct(
        (col("position") - col("origin")).alias("offset"), "shingle", "weight"
    )
    passages = chunked.groupBy("doc_id", "origin").agg(
        sort_array(collect_list(feature)).alias("features")
    )
    covered_words = _covered_word_count(col("features.offset"), config.shingle_words)
    eligible_passages = passages.filter(
        config.is_enough(covered_words, config.words_in(min_size))
    )
    return eligible_passages.withColumn(
        "stretch", unhex(sha2(col("features").cast("string"), 256))
    )


def _features_in_window(size: Column | int) -> Column:
    return F.filter(
        "features",
        lambda feature: (feature["offset"] - col("start")).between(0, size - 1),
    )


def _window_fingerprints(
    passages: DataFrame, min_size: int, max_size: int, config: MatchConfig
) -> DataFrame:
    """Compute the SimHash per window ``start`` and ``size``. Running sums cover all sizes of a start in one pass."""
    starts = passages.withColumn("start", explode("features.offset")).filter(
        col("start") < max_size
    )
    window_features = starts.select(
        "stretch", "start", inline(_features_in_window(max_size))
    )
    running_window = Window.partitionBy("stretch", "start").orderBy("offset")
    next_offset = lead("offset").over(running_window) - col("start")
    prefix_fingerprints = window_features.select(
        "stretch",
        "start",
        _simhash(lambda weights: F.sum(weights).over(running_window)).alias(
            "fingerprint"
        ),
        greatest(col("offset") - col("start") + 1, lit(min_size)).alias("least"),
        least(
            next_offset,
            config.largest_window(row_number().over(running_window)),
            lit(max_size),
        ).alias("most"),
    )
    windows = prefix_fingerprints.filter("least <= most").withColumn(
        "size", explode(sequence("least", "most"))
    )
    return windows.drop("least", "most")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _covered_word_positions(starts: Column, shingle_words: int) -> Column:
    """Return the distinct word positions covered by the shingles that begin at ``starts``."""
    return array_distinct(
        flatten(
            transform(starts, lambda start: sequence(start, start + shingle_words - 1))
        )
    )


def _covered_word_count(starts: Column, shingle_words: int) -> Column:
    return F.size(_covered_word_positions(starts, shingle_words))


def _word_weights(config: MatchConfig) -> Column:
    """Weight each word of an item by the minimum weight of the shingles that cover it."""

    def min_shingle_weight(position: Column) -> Column:
        first_shingle = greatest(position - config.shingle_words + 1, lit(1))
        return array_min(
            F.slice("item_features", first_shingle, position - first_shingle + 1)[
                "weight"
            ]
        )

    return transform(sequence(lit(1), config.words_in(col("size"))), min_shingle_weight)


def _containment_matches(
    passages: DataFrame, items: DataFrame, max_size: int, config: MatchConfig
) -> DataFrame:
    """Find same-size (window, item) pairs whose shared shingles meet the word coverage threshold on both sides.

    A word's weight never exceeds that of a shingle covering it. In any match, the item words weighted at or below
    the highest-weight shared shingle must therefore reach the threshold, so only shingles that satisfy this are
    used as join keys. This stops template shingles from joining a passage to every item with that template.
    """
    shingle_words = config.shingle_words
    weights = col("word_weights")
    item_shingles = col("item_shingles")

    def is_join_key(feature: Column) -> Column:
        return config.is_enough(
            _array_sum(F.filter(weights, lambda weight: weight <= feature["weight"])),
            _array_sum(weights),
        )

    def covers_item(shingles: Column) -> Column:
        starts = F.filter(
            sequence(lit(0), col("size") - 1),
            lambda i: array_contains(shingles, item_shingles[i]),
        )
        return config.is_enough(
            _array_sum(
                transform(
                    _covered_word_positions(starts, shingle_words), lambda i: weights[i]
                )
            ),
            _array_sum(weights),
        )

    def covers_window_and_item(window_features: Column) -> Column:
        shared_features = F.filter(
            window_features,
            lambda feature: array_contains(item_shingles, feature["shingle"]),
        )
        covers_window = config.is_enough(
            _covered_word_count(shared_features["offset"], shingle_words),
            config.words_in(col("size")),
        )
        return covers_window & evaluate_once(window_features["shingle"], covers_item)

    join_keys = array_distinct(F.filter("item_features", is_join_key)["shingle"])
    index = prepare_join_lookup(
        items.select("item_id", explode(join_keys).alias("shingle"))
    )
    passage_shingles = passages.select(
        "stretch", explode(array_distinct("features.shingle")).alias("shingle")
    )
    pairs = (
        passage_shingles.join(index, "shingle").select("stretch", "item_id").distinct()
    )
    candidates = (
        pairs.join(passages, "stretch")
        .join(items, "item_id")
        .filter(evaluate_once(col("features.shingle"), covers_item))
    )
    starts = candidates.withColumn("start", explode("features.offset")).filter(
        col("start") < max_size
    )
    return starts.filter(
        evaluate_once(_features_in_window(col("size")), covers_window_and_item)
    ).select("stretch", "start", "size", "item_id")


def _best_windows(verified: DataFrame) -> DataFrame:
    """Keep the best window per passage and item, so joining back yields one row per passage occurrence and item."""
    return verified.groupBy("stretch", "item_id", "size").agg(
        min_by("start", struct(-col("similarity"), "start")).alias("start"),
        F.max("similarity").alias("similarity"),
    )


def _weighted_jaccard(unknown_weight: int) -> Column:
    """Compute the weighted Jaccard similarity of a window and an item: intersection weight over union weight."""

    def weighted_sum(
        features: Column, multiplicity: Callable[[Column], Column | int]
    ) -> Column:
        return aggregate(
            features,
            lit(0).cast("long"),
            lambda acc, x: acc + x["weight"] * multiplicity(x),
        )

    def count_occurrences(shingles: Column, feature: Column) -> Column:
        return F.size(shingles) - F.size(array_remove(shingles, feature["shingle"]))

    def compute_similarity(window_features: Column) -> Column:
        item_shingles = col("item_shingles")
        unique_features = array_distinct(
            transform(window_features, lambda feature: feature.dropFields("offset"))
        )
        shared_weight = weighted_sum(
            unique_features,
            lambda x: least(
                count_occurrences(window_features["shingle"], x),
                count_occurrences(item_shingles, x),
            ),
        )
        window_weight = weighted_sum(window_features, lambda _: 1) + unknown_weight * (
            col("size") - F.size(window_features)
        )
        return shared_weight / (window_weight + col("item_weight") - shared_weight)

    return evaluate_once(_features_in_window(col("size")), compute_similarity)
