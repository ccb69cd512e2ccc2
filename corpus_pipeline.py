"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Rows with a null id are dropped, rows are
deduplicated by id, and every stage accepts an empty table.

``run`` returns the packing manifest. When run as a script, the pipeline writes the sequences themselves.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tollhouse.llm import decontamination, language_id, line_runs, near_duplicates, runs
from tollhouse.llm.corpus import documents, without
from tollhouse.llm.queries import END_ID, packing_manifest, read_table
from tollhouse.session import start_session
from tollhouse.sources.files import Location
from tollhouse.sources.scratch import materialize
from tollhouse.sources.tables import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the corpus labels."""
    docs = documents(docs)
    predictions = language_id.identify_languages(
        _nest_source_row(docs), language_id.train_classifier(docs)
    )
    return predictions.filter("NOT rejected").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans (keeping the first), update ``n_chars``, and drop documents left blank as a result."""
    deduped = line_runs.remove_repeated_runs(_nest_source_row(docs))
    row = col("row").withField("text", col("text"))
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        deduped.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity of at least 0.8)."""
    clusters = near_duplicates.find_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=5, threshold=0.8)
    )
    return without(documents(docs), clusters.filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return without(
        documents(docs),
        decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def prepare_corpus(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> list[Table]:
    """Write each filtering stage's output, then the padded ``sequences``. Completed tables are not recomputed."""
    out_location = Location(spark, out_dir)
    stage_tables = runs.store_stages(
        STAGES[:-1], sf_dir, out_location, side_tables=["benchmark"]
    )
    return [
        *stage_tables,
        runs.store_sequences(
            stage_tables[-1], out_location / "sequences", tokenizer_file, end_id, pad_id
        ),
    ]


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences. Run it again to resume."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="the folder for each stage's table")
    parser.add_argument("--tokenizer", required=True, help="a tokenizers file")
    parser.add_argument(
        "--end-id", type=int, default=END_ID, help="the id that follows each document"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    args = parser.parse_args()
    for table in prepare_corpus(
        start_session(), args.data, args.out, args.tokenizer, args.end_id, args.pad_id
    ):
        print(f"{table.read().count():>15,} rows in {table.location.path}")


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all columns in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
