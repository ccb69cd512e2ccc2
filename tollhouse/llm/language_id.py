"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting of linear SVMs over character n-grams. The SVM for two closely related languages
is trained on only those two, so its weights focus on the features that distinguish them. Each SVM is fitted in
its own task on a bounded sample. Inference uses the full text and requires no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, when

from tollhouse.llm.arrays import pack, unpack
from tollhouse.llm.corpus import hash_bucket, documents
from tollhouse.llm.letter_grams import (
    NUM_FEATURES,
    OneVsOneClassifier,
    features,
    fit_linear_svm,
)
from tollhouse.operators.ranking import row_number
from tollhouse.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "finnic": ["et", "fi"],
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "malayic": ["id", "ms"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
}

# The languages in the positive and negative classes of one binary SVM.
ClassPair = tuple[Sequence[str], Sequence[str]]


@dataclass(frozen=True)
class LanguageClassifier:
    """A family classifier plus one language classifier per family, keyed by the family's first language."""

    family: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def classify(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        languages, scores, has_letters = map(
            np.concatenate, zip(*map(self._choose, features(texts)), strict=True)
        )
        rejected = ~has_letters | ((scores < min_score) & bool(self.within))
        columns = [pa.array(languages, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    def _choose(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        languages = np.full(len(vectors), UNDETERMINED, object)
        scores = np.zeros(len(vectors))
        has_letters = vectors.any(axis=1)
        if self.within:
            families, family_confidence = self.family.choose(vectors)
            for family in set(families):
                family_mask = has_letters & (families == family)
                languages[family_mask], confidence = self.within[family].choose(
                    vectors[family_mask]
                )
                scores[family_mask] = confidence * family_confidence[family_mask]
        return languages, scores, has_letters


def train_classifier(
    labelled_docs: DataFrame,
    rows_per_language: int = 1000,
    families: Mapping[str, Iterable[str]] = FAMILIES,
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` columns of a bounded sample of the documents.

    Up to ``rows_per_language`` documents are sampled per label by hashing their IDs. Rows with no label or no
    letters are ignored. If no rows remain, the classifier has no languages. One SVM is trained per pair of
    families and per pair of languages within a family, so large label sets should be grouped with ``families``.
    """
    sample = materialize(_sample_training_set(labelled_docs, rows_per_language))
    family_by_language = {
        language: ("family", name)
        for name, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for (language,) in sorted(sample.select("lang").distinct().collect()):
        languages_by_family[family_by_language.get(language, language)].append(language)

    class_sets = [
        list(languages_by_family.values()),
        *[
            [[language] for language in family]
            for family in languages_by_family.values()
        ],
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    svm_weights = iter(
        _fit_svms(sample, class_pairs, rows_per_language) if class_pairs else []
    )
    family_classifier, *language_classifiers = [
        OneVsOneClassifier(
            names=tuple(languages[0] for languages in classes),
            machines=np.reshape(
                list(islice(svm_weights, math.comb(len(classes), 2))),
                (-1, NUM_FEATURES + 1),
            ),
        )
        for classes in class_sets
    ]
    return LanguageClassifier(
        family_classifier,
        dict(zip(family_classifier.names, language_classifiers, strict=True)),
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row, replacing columns with the same names.

    Only ``text`` is used, so rows with null or duplicate IDs are kept. Null texts and texts without letters are
    labelled ``und`` with score 0 and rejected. Texts scoring below ``min_score`` are also rejected, which requires
    a near tie in both stages. A classifier with no languages predicts ``und`` but does not reject texts that
    contain letters. Exact ties are broken alphabetically by language.
    """

    @arrow_udf("lang string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        return classifier.classify(texts, min_score)

    # Mark the UDF nondeterministic, or a filter on its output would be pushed down and classify every text again.
    predictions = docs.select(
        struct("*").alias("doc"), classify.asNondeterministic()("text").alias("verdict")
    )
    doc = col("doc").withField("lang_pred", col("verdict.lang"))
    doc = doc.withField("score", col("verdict.score")).withField(
        "rejected", col("verdict.rejected")
    )
    return predictions.select(doc.alias("doc")).select("doc.*")


def _sample_training_set(labelled_docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample documents per language and return their ``features``, ``lang`` and ``rank`` within that language."""
    docs = documents(labelled_docs.select("doc_id", "text", "lang")).filter(
        "lang IS NOT NULL"
    )
    language_counts = docs.groupBy("lang").count()
    bucketed = docs.join(broadcast(language_counts), "lang").withColumn(
        "draw", hash_bucket(col("count"), "doc_id")
    )
    candidates = bucketed.filter(
        when(col("draw") < 2 * rows_per_language, col("text").rlike(r"\p{L}"))
    )

    @arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        chunks = [
            pack(
                batch.astype(np.float16).ravel(),
                NUM_FEATURES * np.arange(len(batch) + 1),
            )
            for batch in features(texts)
        ]
        return pa.concat_arrays(chunks)

    featurized = candidates.select(
        "doc_id", "lang", "draw", extract_packed_features("text").alias("features")
    )
    ranked = featurized.withColumn("rank", row_number(["lang"], ["draw", "doc_id"]))
    return ranked.filter(col("rank") <= rows_per_language)


def _fit_svms(
    sample: DataFrame, class_pairs: Sequence[ClassPair], rows_per_class: int
) -> list[np.ndarray]:
    assignments = [
        {
            "contest": pair_id,
            "side": label,
            "lang": language,
            "quota": math.ceil(rows_per_class / len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair, strict=True)
        for language in languages
    ]

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        weights = fit_linear_svm(
            unpack(rows["features"], np.float16)[0].reshape(-1, NUM_FEATURES),
            rows["side"].to_numpy(),
        )
        return pa.table({"contest": rows["contest"][:1], "weights": [weights]})

    training_rows = sample.join(
        broadcast(
            sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
        ),
        "lang",
    )
    fitted = (
        training_rows.filter("rank <= quota")
        .groupBy("contest")
        .applyInArrow(fit, "contest long, weights array<float>")
    )
    return list(fitted.toArrow().sort_by("contest")["weights"].to_numpy())
