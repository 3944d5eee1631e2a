"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The main features are lexicon term densities. The lexicons are learned from the labels, so the model works for any
language and any definition of "toxic": a term is included if texts containing it are toxic far more often than
expected by chance. Training features use out-of-fold lexicons to prevent target leakage from terms that a text itself
contributed. One fold is held out from tree training and used to calibrate the trees' output into a probability.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    log,
    make_valid_utf8,
    pmod,
    shiftleft,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from headway import fs, sizing
from headway.functions.columns import indicator
from headway.functions.numbers import sum_columns
from headway.llm.batches import Columns, derive_columns
from headway.llm.toxicity_features import STEM_MARKER, Lexicons, Tokens
from headway.operators.joins import lookup_join
from headway.operators.reshape import local_table
from headway.scratch import materialize

GBT_PARAMS = {
    "maxIter": 16,
    "maxDepth": 3,
    "maxBins": 256,
    "minInstancesPerNode": 2,
    "stepSize": 0.3,
    "seed": 42,
}
# Minimum log-likelihood ratio against the baseline toxic rate for a term to enter each learned lexicon.
EVIDENCE_THRESHOLDS = {"possible": 6.0, "likely": 12.0, "sure": 24.0}
# A term must raise the odds that a text is toxic by at least this factor.
MIN_ODDS_RATIO = 6.0

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 1
_LEARNED_LEXICON_NAMES = [
    f"{level}_{kind}" for kind in ("words", "stems") for level in EVIDENCE_THRESHOLDS
]
_MAX_LEXICONS = 63
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicons, a GBT classifier and its calibration. Falls back to `base_rate` unless trained on both classes."""

    lexicons: Lexicons
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        sample_rows: int = 20_000,
        lexicon_terms: int = 10_000,
        word_lists: Mapping[str, Iterable[str]] | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Train on at most `sample_rows` distinct, untruncated texts, learning at most `lexicon_terms` terms.

        Sampling and fold assignment use text hashes, so the result is independent of row order. Duplicates and
        near-duplicates with the same label count once. `word_lists` adds named custom lexicons, in lowercase. Rows
        whose label is neither 0 nor 1 are ignored, and null texts are treated as empty. Labels come from a column
        of `docs`, or from the `labels` table joined by id; see `sample_training_rows`.
        """
        word_lists = word_lists or {}
        if (
            sample_rows < 1
            or lexicon_terms < 0
            or len(_LEARNED_LEXICON_NAMES) + len(word_lists) > _MAX_LEXICONS
        ):
            raise ValueError(
                f"a model needs a positive sample and at most {_MAX_LEXICONS} lexicons"
            )
        sample = _assign_folds(
            sample_training_rows(docs, labels, sample_rows, id_col, text_col, label_col)
        )
        is_train = col("fold") != _CALIBRATION_FOLD
        base_rate, num_classes = sample.agg(
            avg("label"), count_distinct(when(is_train, col("label")))
        ).first()
        if num_classes < 2:
            return cls(_build_lexicons([], word_lists), base_rate or 0.0)

        lexicons = _build_lexicons(
            _learn_terms(sample, lexicon_terms).collect(), word_lists
        )
        features = _extract_features(
            sample, lexicons, ["draw", "fold", "label"], col("text"), col("fold")
        )
        # MLlib sampling depends on partitioning and row order. The sample is only a few MB, so use one sorted partition.
        dataset = _with_vectors(
            materialize(features, "features")
            .coalesce(1)
            .sortWithinPartitions("draw", "label")
        )
        trees = GBTClassifier(featuresCol="vector", **GBT_PARAMS).fit(
            dataset.filter(is_train)
        )

        # Add the endpoints (0, 0) and (1, 1) so the calibration curve is defined even if the fold lacks a class.
        endpoints = local_table(
            docs.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "belief double, label double"
        )
        holdout = (
            _with_probabilities(dataset.filter(~is_train), trees)
            .select(*endpoints.columns)
            .union(endpoints)
            .coalesce(1)
        )
        calibration = IsotonicRegression(
            featuresCol="belief", predictionCol="score"
        ).fit(holdout)
        return cls(lexicons, base_rate, trees, calibration)

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances by name, or an empty dict if the model has no trees."""
        return (
            dict(
                zip(
                    self.lexicons.feature_names, self.trees.featureImportances.toArray()
                )
            )
            if self.trees
            else {}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        if self.trees:
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
        lexicon_data = {
            **vars(self.lexicons),
            "members": self.lexicons.members[:, 0].tolist(),
        }
        metadata = {
            "lexicons": lexicon_data,
            "base_rate": self.base_rate,
            "has_trees": bool(self.trees),
        }
        fs.write_text(spark, f"{folder}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by `save`."""
        metadata = json.loads(fs.read_text(spark, f"{folder}/model.json"))
        names, terms, bitmasks = metadata["lexicons"].values()
        lexicons = Lexicons(names, terms, np.array(bitmasks, np.int64).reshape(-1, 1))
        if not metadata["has_trees"]:
            return cls(lexicons, metadata["base_rate"])
        models = GBTClassificationModel.load(
            f"{folder}/trees"
        ), IsotonicRegressionModel.load(f"{folder}/calibration")
        return cls(lexicons, metadata["base_rate"], *models)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the `keep` columns plus each text's toxicity `score` (0 to 1), `predicted` label and `features`.

    `predicted` is 1 if `score >= threshold`, else 0. Feature names are in `model.lexicons.feature_names`. A score
    depends only on its text. Null texts are treated as empty, and long texts are not truncated. A model without
    trees assigns its base rate to every text. No shuffle is performed: duplicate rows are preserved, and empty input
    produces empty output. An output overwrites any `keep` column with the same name.
    """
    keep_cols = [
        name for name in keep if name not in ("score", "predicted", "features")
    ]
    # Alias the passthrough columns to avoid name collisions with the columns MLlib adds.
    aliases = [f"_{i}" for i in range(len(keep_cols))]
    texts = docs.select(*keep_cols, text_col).toDF(*aliases, "text")
    features = _extract_features(
        texts, model.lexicons, aliases, col("text"), edition=lit(0)
    )
    if model.trees:
        scored = model.calibration.transform(
            _with_probabilities(_with_vectors(features), model.trees)
        )
    else:
        scored = features.withColumn("score", lit(model.base_rate))
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(*aliases, "score", predicted, "features").toDF(
        *keep_cols, "score", "predicted", "features"
    )


def sample_training_rows(
    docs: DataFrame,
    labels: DataFrame | None,
    sample_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Return `text`, `draw` (its hash) and `label` for the `sample_rows` distinct labelled texts with the lowest hashes.

    If `labels` is None, the label is read from `docs`. Otherwise only ids and hashes are joined to `labels`,
    regardless of its size, and texts are fetched for the sampled rows afterwards. Null ids match no label. A text
    with both labels is returned with each, and the result may contain duplicates.
    """
    text = _sanitize_text(col(text_col))
    label = col(label_col).cast("double").alias("label")
    text_and_hash = (text.alias("text"), xxhash64(text).alias("draw"))
    has_valid_label = col("label").isin(0, 1)
    if labels is None:
        return _take_lowest_hashes(
            docs.select(*text_and_hash, label).filter(has_valid_label), sample_rows
        )

    texts = docs.select(col(id_col).alias("id"), *text_and_hash)
    id_labels = labels.select(col(id_col).alias("id"), label)
    candidates = lookup_join(
        materialize(texts.drop("text"), "text-hashes"),
        id_labels.filter(has_valid_label),
        ["id"],
        "inner",
    )
    deduplicated = (
        candidates.groupBy("draw", "label")
        .agg(F.min("id").alias("id"))
        .orderBy("draw", "label")
    )
    sampled_ids = _take_lowest_hashes(
        materialize(deduplicated.limit(2 * sample_rows), "drawn-ids"), sample_rows
    )
    return lookup_join(texts, sampled_ids, ["id", "draw"], "inner").drop("id")


def _take_lowest_hashes(df: DataFrame, num_hashes: int) -> DataFrame:
    max_hash = (
        df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(num_hashes)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.filter(col("draw") <= lit(max_hash))


def _sanitize_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _assign_folds(df: DataFrame) -> DataFrame:
    """Deduplicate the sample by shingle MinHash and label, then materialize its `draw`, `text`, `label` and `fold`."""
    tokenized = df.withColumn("words", split("text", r"\s+"))
    shingles = expr(
        "transform(sequence(1, greatest(size(words) - 4, 1)), at -> xxhash64(slice(words, at, 5)))"
    )
    minhash_groups = tokenized.withColumn("family", array_min(shingles)).groupBy(
        "family", "label"
    )
    deduplicated = minhash_groups.agg(F.min(struct("draw", "text")).alias("first"))
    fold = (1 + pmod(xxhash64("family"), lit(_NUM_FOLDS))).cast("int")
    return sizing.spread(
        materialize(
            deduplicated.select("first.*", "label", fold.alias("fold")),
            "toxicity-sample",
        )
    )


def _learn_terms(sample: DataFrame, max_terms: int) -> DataFrame:
    """Return the top `max_terms` terms by log-likelihood ratio, with a lexicon bitmask per held-out fold (0 = none)."""
    text_terms = derive_columns(
        sample,
        ["fold", "label"],
        col("text"),
        lambda texts: [Tokens(texts).terms()],
        {"terms": "array<string>"},
    )
    counts = text_terms.select(explode("terms").alias("term"), "fold", "label").groupBy(
        "term", "fold"
    )
    counts = materialize(
        counts.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")),
        "term-counts",
    )
    # Long texts contain more terms, so the prior is the toxic fraction of term occurrences rather than of texts.
    prior = counts.agg((F.sum("toxic") + 1) / (F.sum("texts") + 2)).first()[0] or 0.5

    def compute_llr(held_out_fold: int) -> Column:
        toxic, total = (
            F.sum(when(col("fold") != held_out_fold, col(name)))
            for name in ("toxic", "texts")
        )
        class_stats = ((toxic, prior), (total - toxic, 1 - prior))
        llr = sum_columns(
            coalesce(count * log(count / (total * rate)), lit(0.0))
            for count, rate in class_stats
        )
        return when(
            toxic * (1 - prior) >= MIN_ODDS_RATIO * (total - toxic) * prior, llr
        ).otherwise(0.0)

    def to_bitmask(llr: Column) -> Column:
        mask = sum_columns(
            indicator(llr >= min_llr) * (1 << bit)
            for bit, min_llr in enumerate(EVIDENCE_THRESHOLDS.values())
        )
        return when(
            col("term").endswith(STEM_MARKER), shiftleft(mask, len(EVIDENCE_THRESHOLDS))
        ).otherwise(mask)

    llr_by_fold = array(*map(compute_llr, range(_NUM_FOLDS + 1))).alias("evidence")
    scored = (
        counts.filter("term != ''")
        .groupBy("term")
        .agg(llr_by_fold)
        .withColumn("best", array_max("evidence"))
    )
    top_terms = (
        scored.filter(col("best") >= min(EVIDENCE_THRESHOLDS.values()))
        .orderBy(desc("best"), "term")
        .limit(max_terms)
    )
    return top_terms.select("term", transform("evidence", to_bitmask))


def _build_lexicons(
    learned_terms: Iterable[tuple[str, list[int]]],
    word_lists: Mapping[str, Iterable[str]],
) -> Lexicons:
    term_masks = {
        term: np.array(bitmasks, np.int64) for term, bitmasks in learned_terms
    }
    for bit, words in enumerate(word_lists.values(), start=len(_LEARNED_LEXICON_NAMES)):
        for word in words:
            term_masks[word] = (
                term_masks.get(word, np.zeros(_NUM_FOLDS + 1, np.int64)) | 1 << bit
            )
    membership = np.array(list(term_masks.values()), np.int64).reshape(
        -1, _NUM_FOLDS + 1
    )
    return Lexicons(
        [*_LEARNED_LEXICON_NAMES, *word_lists], list(term_masks), membership
    )


def _extract_features(
    df: DataFrame,
    lexicons: Lexicons,
    keep: Sequence[str],
    text: Column,
    edition: Column,
) -> DataFrame:
    def featurize_batch(inputs: pa.StructArray) -> Columns:
        texts, editions = inputs.flatten()
        features = Tokens(texts).features(lexicons, editions.to_numpy())
        return [
            pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(
                pa.list_(pa.float64())
            )
        ]

    inputs = struct(_sanitize_text(text).alias("text"), edition.alias("edition"))
    return derive_columns(
        df, keep, inputs, featurize_batch, {"features": "array<double>"}, _SLICE_BYTES
    )


def _with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector(col("features")))


def _with_probabilities(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("belief")
    )
