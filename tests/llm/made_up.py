"""Small corpora. Every text here is made up for the tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Texts = Mapping[int, str | None]

# Two pairs of closely related synthetic languages.
SYLLABLES = {
    "en": ["th", "er", "ing", "an", "wh", "ly", "ed", "on"],
    "nl": ["ij", "er", "ing", "an", "oe", "sch", "en", "aa"],
    "fr": ["eau", "é", "on", "que", "ou", "re", "ai", "la"],
    "es": ["ción", "ñ", "os", "que", "ado", "re", "ue", "la"],
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    " one\n",
    "Élan élan",
    "élan élan",
    "no break here \x1c \x85 x",
    "nul\x00 nul\x00\x00 nul",
    "😀 𝒜 漢字",
    "12345 !!!",
    "again " * 200,
    "x" * 5000,
]


class Writer(random.Random):
    """Random text generator, deterministic for a given seed."""

    def words(self, count: int, language: str = "en") -> list[str]:
        return [
            "".join(self.choices(SYLLABLES[language], k=self.randint(2, 5)))
            for _ in range(count)
        ]

    def text(self, count: int, language: str = "en") -> str:
        return " ".join(self.words(count, language))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for i in self.sample(range(len(words)), num_edits):
            words[i] = self.text(1)
        return " ".join(words)


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Key the texts by random ids, including negative ids and ids that exceed 32 bits."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-len(texts), 4 * len(texts)), len(texts))
    return {
        doc_id << 33 if doc_id % 7 == 0 else doc_id: text
        for doc_id, text in zip(ids, texts, strict=True)
    }


def make_corpus_df(
    spark: SparkSession, texts: Texts, **extra_columns: list
) -> DataFrame:
    base_columns = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to a tuple of column values, or a scalar for one column. Assert that ids are unique."""
    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    values_by_id = {
        row["doc_id"]: (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
