"""Checkpointed runs of a corpus pipeline that resume after the last completed stage on restart.

Each stage's output is a ``Table`` that stores a fingerprint of its inputs in the same commit as its rows. A stage
reruns only if that fingerprint changes, which also reruns all downstream stages. Nothing is overwritten or deleted.
"""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tollhouse.llm.packing import assemble_sequences, pack_documents
from tollhouse.sources.extract import Extract
from tollhouse.sources.files import Location
from tollhouse.sources.tables import Table

# Takes a Spark session, the documents output by the previous stage, and the input data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def store_stages(
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: Location,
    side_tables: Iterable[str] = (),
) -> list[Table]:
    """Run the stages on the ``documents`` table, saving each result in ``output_dir`` under its stage's name.

    ``side_tables`` lists the other tables in ``data_dir`` that the stages read. Adding, modifying or removing any
    input file triggers a full rerun. Changes to a stage's code are not detected, so they require a new stage name
    or output directory.
    """
    input_paths = [
        Extract(output_dir.spark, data_dir).location(name).path
        for name in ("documents", *side_tables)
    ]
    docs = output_dir.spark.read.parquet(input_paths[0])
    source_fingerprint = _files_digest(output_dir.spark, input_paths)
    tables = []
    for name, stage in stages:
        table = _refresh_if_stale(
            Table(output_dir / name),
            source_fingerprint,
            partial(stage, output_dir.spark, docs, data_dir),
        )
        docs = table.read()
        source_fingerprint = _table_fingerprint(table)
        tables.append(table)
    return tables


def store_sequences(
    docs: Table,
    location: Location,
    tokenizer_file: str,
    end_id: int,
    pad_id: int,
    capacity: int = 2048,
) -> Table:
    """Save the documents as padded training sequences, rebuilding if the input, tokenizer or parameters changed."""

    def build_sequences() -> DataFrame:
        return assemble_sequences(
            pack_documents(docs.read(), tokenizer_file, end_id, capacity),
            pad_id,
            capacity,
        )

    tokenizer_hash = hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()
    return _refresh_if_stale(
        Table(location),
        f"{_table_fingerprint(docs)} {tokenizer_hash} {end_id} {pad_id} {capacity}",
        build_sequences,
    )


def _refresh_if_stale(
    table: Table, source_fingerprint: str, compute_fn: Callable[[], DataFrame]
) -> Table:
    if table.get_property("source") != source_fingerprint:
        table.replace(compute_fn(), source=source_fingerprint)
    return table


def _table_fingerprint(table: Table) -> str:
    return " ".join(write.id for write in table.version().writes)


def _files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
