"""Deduplicate runs of consecutive lines across a corpus by winnowing, using only DataFrame functions.

Every window of ``min_lines`` lines selects its minimum line hash as a fingerprint, so two copies of a run
that long are guaranteed to share one (Schleimer, Wilkerson and Aiken, 2003). Positions are joined on shared
fingerprints and expanded in both directions to full windows. Identical windows are grouped under one match
key, so the row count is linear rather than quadratic in the number of copies. Overlapping matches together
cover the whole repeated run.

Runs shorter than a window are all hashed and counted directly. Word count and document frequency distinguish
boilerplate and copied paragraphs from coincidental repeats.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tollhouse.llm.corpus import documents, evaluate_once
from tollhouse.llm.id_joins import join_by_id
from tollhouse.sources.scratch import materialize

WHITESPACE_CHARS = " \t\v\f\r"
# Lines without two consecutive letters, such as braces, bullets and list numbers, often repeat without being copied.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 8, min_documents: int = 10
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus, ignoring coincidental repeats.

    A duplicate run of at least ``min_lines`` lines is always removed. A shorter one, down to a single line, is
    removed if it has at least ``min_words`` words, or if it appears in at least ``min_documents`` documents and
    contains two consecutive letters.

    Occurrences are ordered by document id and then line number, and are detected on the original input. Lines
    are trimmed before comparison. Blank lines neither count towards nor interrupt a run, and are removed only
    inside a duplicate window. A block that repeats back to back keeps its first copy.

    Returns every document with all its columns and the cleaned ``text``, plus ``n_lines``, ``n_removed`` and
    ``removed_lines`` (zero-based), which overwrite existing columns of those names. Null text stays null, and
    both null and empty text have zero lines. Rows with a null id are dropped, rows are deduplicated by id, and
    empty input produces empty output.
    """
    if min(min_lines, min_words, min_documents) < 1:
        raise ValueError("min_lines, min_words and min_documents must be at least 1")
    docs = documents(docs)
    hashed = materialize(_hashed_lines(docs, min_words))
    fingerprints = materialize(_fingerprints(hashed, min_lines))
    shared_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = materialize(
        _expand_to_windows(
            fingerprints.join(shared_fingerprints, "fingerprint"), min_lines
        )
    )
    duplicates = _duplicate_windows(matches)
    if min_lines > 1:
        duplicates = duplicates.union(
            _duplicate_short_runs(
                _short_runs(hashed, min_lines), min_words, min_documents
            )
        )

    joined = join_by_id(
        docs.select("doc_id", struct("*").alias("doc")),
        _collect_run_lines(duplicates),
        keep_all=True,
    )
    text = col("doc.text")
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    cleaned = (
        col("doc")
        .withField(
            "text",
            when(size(removed_lines) > 0, _remove_lines(text, removed_lines)).otherwise(
                text
            ),
        )
        .withField(
            "n_lines",
            when(text != "", size(split(text, "\n"))).otherwise(0).cast("long"),
        )
        .withField("n_removed", size(removed_lines).cast("long"))
        .withField("removed_lines", removed_lines)
    )
    return joined.select(cleaned.alias("doc")).select("doc.*")


def _hashed_lines(docs: DataFrame, word_count_cap: int) -> DataFrame:
    """Hash each document's non-blank lines into a ``lines`` array, with word counts capped at ``word_count_cap``."""

    def build_line_struct(content: Column, line_number: Column) -> Column:
        line = struct(
            xxhash64(content).alias("hash"),
            line_number.alias("number"),
            size(split(content, r"\s+", word_count_cap)).alias("words"),
            content.rlike(WORD_PATTERN).alias("has_wording"),
        )
        return when(content != "", line)

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    return docs.select(
        "doc_id",
        array_compact(transform(trimmed_lines, build_line_struct)).alias("lines"),
    )


def _fingerprints(hashed: DataFrame, window_size: int) -> DataFrame:
    """Return one row per line selected as a window minimum. ``around`` holds the lines of all windows containing it."""

    def winnow(lines: Column) -> Column:
        def find_min_position(start: Column) -> Column:
            hashes = F.slice(lines, start, window_size)["hash"]
            return start + array_position(hashes, array_min(hashes)).cast("int") - 1

        def build_fingerprint(position: Column) -> Column:
            context_start = greatest(position - window_size + 1, lit(1))
            context = F.slice(
                lines, context_start, position + window_size - context_start
            )
            return struct(
                element_at(lines, position)["hash"].alias("fingerprint"),
                context.alias("around"),
            )

        return transform(
            array_distinct(
                transform(_window_starts(lines, window_size), find_min_position)
            ),
            build_fingerprint,
        )

    lines = transform("lines", lambda line: line.dropFields("words", "has_wording"))
    return hashed.select("doc_id", inline(evaluate_once(lines, winnow)))


def _window_starts(lines: Column, window_size: int) -> Column:
    return when(
        size(lines) >= window_size, sequence(lit(1), size(lines) - window_size + 1)
    )


def _expand_to_windows(fingerprints: DataFrame, window_size: int) -> DataFrame:
    """Expand each fingerprint into every full window that contains its line."""
    windows = fingerprints.withColumn(
        "start", explode(_window_starts(col("around"), window_size))
    )
    lines = F.slice("around", col("start"), window_size)
    return windows.select(
        xxhash64("fingerprint", lines["hash"]).alias("match"),
        "doc_id",
        lines[0]["number"].alias("first_line"),
        lines[window_size - 1]["number"].alias("last_line"),
    )


def _short_runs(hashed: DataFrame, window_size: int) -> DataFrame:
    """Return every run of fewer than ``window_size`` lines."""

    def get_runs_of_length(length: int) -> DataFrame:
        def build_run_struct(start: Column) -> Column:
            lines = [element_at("lines", start + offset) for offset in range(length)]
            return struct(
                xxhash64(*[line["hash"] for line in lines]).alias("match"),
                lines[0]["number"].alias("first_line"),
                lines[-1]["number"].alias("last_line"),
                sum(line["words"] for line in lines).alias("words"),
                array_max(array(*[line["has_wording"] for line in lines])).alias(
                    "has_wording"
                ),
            )

        return hashed.select(
            "doc_id",
            inline(transform(_window_starts(col("lines"), length), build_run_struct)),
        )

    return reduce(DataFrame.union, map(get_runs_of_length, range(1, window_size)))


def _duplicate_windows(matches: DataFrame) -> DataFrame:
    """Return the windows that duplicate an earlier occurrence."""
    match_stats = matches.groupBy("match").agg(
        F.min(_position()).alias("earliest"), count("*").alias("positions")
    )
    return _drop_first_occurrences(matches, match_stats.filter("positions > 1"))


def _duplicate_short_runs(
    runs: DataFrame, min_words: int, min_documents: int
) -> DataFrame:
    """Return the runs that duplicate an earlier occurrence and meet the word count or document frequency threshold."""
    has_min_words = col("words") >= min_words
    runs = runs.filter(has_min_words | col("has_wording"))
    per_doc_stats = runs.groupBy("match", "words", "doc_id").agg(
        F.min("first_line").alias("first_line"), count("*").alias("positions")
    )
    match_stats = per_doc_stats.groupBy("match", "words").agg(
        F.min(_position()).alias("earliest"),
        F.sum("positions").alias("positions"),
        count("*").alias("documents"),
    )
    return _drop_first_occurrences(
        runs,
        match_stats.filter("positions > 1").filter(
            has_min_words | (col("documents") >= min_documents)
        ),
    )


def _position() -> Column:
    return struct("doc_id", "first_line")


def _drop_first_occurrences(runs: DataFrame, repeated_matches: DataFrame) -> DataFrame:
    occurrences = runs.join(
        materialize(repeated_matches.select("match", "earliest")), "match"
    )
    return occurrences.filter(_position() > col("earliest")).select(
        "doc_id", "first_line", "last_line"
    )


def _collect_run_lines(runs: DataFrame) -> DataFrame:
    """Collect the sorted, distinct line numbers covered by each document's runs."""
    lines = runs.select(
        "doc_id", explode(sequence("first_line", "last_line")).alias("line")
    )
    return lines.groupBy("doc_id").agg(
        sort_array(collect_set("line")).alias("removed_lines")
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return evaluate_once(split(text, "\n"), join_remaining_lines)
