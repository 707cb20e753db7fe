"""Document-level language identification with a byte-level convolutional network, trained on labelled documents.

Training uses a bounded sample. Prediction is a single pass over every byte of the corpus, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm import byte_network
from brackish.llm.adam import Parameters
from brackish.llm.arrays import from_binary_column
from brackish.llm.frames import repartition_small_corpus, unique_column_name
from brackish.scratch import materialize_measured

UNDETERMINED = "und"
SAMPLE_ROWS = 16_000
EXCERPT_BYTES = 512
STEPS_PER_LANGUAGE = 150


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each class."""

    languages: tuple[str, ...]
    parameters: Parameters

    def _verdict(self) -> Column:
        languages = pa.array([*self.languages, UNDETERMINED])
        parameters = self.parameters

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            probabilities = byte_network.text_probabilities(
                parameters, *from_binary_column(texts, np.uint8)
            )
            scores = np.minimum(probabilities.max(axis=1), 1)
            class_ids = np.where(
                scores > 0, probabilities.argmax(axis=1), len(languages) - 1
            )
            return pa.StructArray.from_arrays(
                [languages.take(class_ids), pa.array(scores)], ["lang_pred", "score"]
            )

        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        # Mark the UDF nondeterministic so Spark doesn't evaluate it once for a filter and again for the projection.
        return predict_language.asNondeterministic()(
            F.when(_has_letter(), F.col("text"))
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and its probability `score`, both computed from `text` alone.

        Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages. Ties
        go to the language that sorts first. All rows are preserved, including duplicates, as are any extra columns.
        """
        pred_col = unique_column_name(docs, "verdict")
        scored = repartition_small_corpus(docs).withColumn(pred_col, self._verdict())
        return scored.withColumns(
            {name: F.col(pred_col)[name] for name in ("lang_pred", "score")}
        ).drop(pred_col)

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows, unchanged, that are classified as a known language with probability >= `min_score`."""
        pred_col = unique_column_name(docs, "verdict")
        is_recognised = (F.col(pred_col)["lang_pred"] != UNDETERMINED) & (
            F.col(pred_col)["score"] >= min_score
        )
        return (
            repartition_small_corpus(docs)
            .withColumn(pred_col, self._verdict())
            .filter(is_recognised)
            .drop(pred_col)
        )


def train_identifier(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> LanguageIdentifier:
    """Train on the `(doc_id, text, lang)` rows that have a language label and contain at least one letter.

    Takes a hash-based stratified sample of at most `sample_rows` rows, with an equal quota per language. Each row
    contributes an excerpt of `EXCERPT_BYTES` from a random offset, so the sample size in bytes is bounded too.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts, metrics = materialize_measured(
        labelled.groupBy("lang").count(), "languages", languages=F.count("*")
    )
    sample_hash = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**52))
    n_offsets = F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0)) + 1
    excerpt = F.substring(
        F.col("text").cast("binary"),
        (sample_hash % n_offsets + 1).cast("int"),
        EXCERPT_BYTES,
    )
    sample = (
        labelled.join(lang_counts, "lang")
        .select(
            "lang",
            (sample_hash / 2**52 * F.col("count")).alias("turn"),
            excerpt.alias("excerpt"),
        )
        .filter(F.col("turn") * metrics["languages"] < sample_rows)
        .orderBy("turn", "lang", "excerpt")
        .limit(sample_rows)
        .collect()
    )
    if not sample:
        return LanguageIdentifier((), {})
    languages, class_ids = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    data, offsets = from_binary_column(
        pa.array([bytes(row.excerpt) for row in sample]), np.uint8
    )
    parameters = byte_network.train(
        data, offsets, class_ids, STEPS_PER_LANGUAGE * len(languages), seed
    )
    return LanguageIdentifier(tuple(languages), parameters)
