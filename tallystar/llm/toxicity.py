"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration.

The features combine a fixed list of insults with word and stem lexicons learned from the labels,
so the model adapts to the corpus's languages and its definition of toxicity.
"""

from collections.abc import Iterator, Sequence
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
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tallystar.llm.batches import (
    count_distinct_pairs,
    list_array,
    run_bounds,
    text_batch_slices,
    combine_chunks,
)
from tallystar.llm.frames import bounded_sample, quoted_col, pack_rows, unpack_rows
from tallystar.llm.toxicity_features import (
    FEATURES,
    TERM_WIDTHS,
    Lexicon,
    Words,
    dense_features,
)
from tallystar.session import add_package_to_worker_path
from tallystar.sources.scratch import Workspace

THRESHOLD = 0.5

_FOLDS = 5
_CALIBRATION_FOLD = 0
_BATCH_BYTES = 2 << 20
# A text contributes one vote per distinct word containing the term. Votes are capped so that a
# single text cannot add a term to the lexicon.
_VOTES_PER_TEXT = 5
_MIN_TOXIC_VOTES = _VOTES_PER_TEXT + 1
_CONFIDENCE_SIGMAS = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score` (probability that the full text is toxic) and `predicted` (1 if >= 0.5).

        Scores depend only on the text, and null is scored as an empty string. All rows and columns
        are preserved, but existing columns with these two names are replaced. Requires no shuffle.
        """
        score = col("score")
        output_columns = {"score": score, "predicted": (score >= THRESHOLD).cast("int")}
        return unpack_rows(self._scored(docs, text_column), output_columns)

    def keep_clean(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows predicted to be non-toxic, unchanged."""
        return (
            self._scored(docs, text_column)
            .filter(col("score") < THRESHOLD)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, text_column: str) -> DataFrame:
        features = _extract_features(
            docs.sparkSession, _sanitize_text(text_column), lit(0), [self.lexicon]
        )
        features_df = pack_rows(docs, features.alias("features"))
        return self.calibration.transform(_with_tree_score(self.trees, features_df))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most `max_training_rows` labelled documents, sampled by id hash.

    Texts are split into five folds. Features use out-of-fold lexicons, so the trees learn how the
    lexicons perform on unseen text. Four folds train the trees and one is used for calibration.

    Labels other than 0 and 1, null ids and ids with no matching document are ignored. Identical
    texts are deduplicated and treated as toxic if any label is 1. With no labels, all scores are 0.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    texts = docs.select(
        quoted_col(id_column).alias("doc"), _sanitize_text(text_column).alias("text")
    )
    doc_labels = labels.select(
        quoted_col(id_column).alias("doc"),
        quoted_col(label_column).cast("double").alias("label"),
    )
    with Workspace(spark) as workspace:
        sample = workspace.materialize(
            _labelled_sample(texts, doc_labels, max_training_rows)
        )
        *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, max_terms)
        features = _extract_features(
            spark, col("text"), col("fold"), out_of_fold_lexicons
        )
        features_df = workspace.materialize(
            sample.select("fold", "label", "digest", features.alias("features"))
            .repartition(1)
            .sortWithinPartitions("digest")
        )
        gbt_model = _fit_trees(
            features_df.filter(col("fold") != _CALIBRATION_FOLD), trees
        )
        return ToxicityModel(lexicon, gbt_model, _calibrate(gbt_model, features_df))


def _sanitize_text(text_column: str) -> Column:
    return make_valid_utf8(coalesce(quoted_col(text_column), lit("")))


def _labelled_sample(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc")
        .agg(F.max("label").alias("label"))
    )
    hashed_texts = texts.withColumn("digest", xxhash64("text"))
    matched_labels = valid_labels.join(texts.select("doc").distinct(), "doc")
    sampled = hashed_texts.join(
        broadcast(bounded_sample(matched_labels, limit, "doc")), "doc"
    )
    deduped = sampled.groupBy("doc", "label").agg(
        F.min(struct("digest", "text")).alias("one")
    )
    return (
        deduped.groupBy("one.digest")
        .agg(F.max("label").alias("label"), F.min("one.text").alias("text"))
        .withColumn("fold", pmod("digest", lit(_FOLDS)).cast("int"))
        .sortWithinPartitions("fold", "label")
    )


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""
    grouped = sample.select("text", expr("int(2 * fold + label)").alias("group"))
    groups = range(2 * _FOLDS)
    sizes = dict(grouped.groupBy("group").count().collect())
    sizes = np.array([sizes.get(group, 0) for group in groups]).reshape(_FOLDS, 2)
    base_rate = (sizes[:, 1].sum() + 1) / (sizes.sum() + 2)
    counts = grouped.mapInArrow(
        _count_term_votes, "width int, term string, group int, votes long"
    )
    group_votes = [expr(f"sum(if(group = {group}, votes, 0))") for group in groups]
    toxic = expr("sum(group % 2 * votes)")
    total = F.sum("votes")
    terms = (
        counts.groupBy("width", "term")
        .agg(
            array(*group_votes).alias("votes"),
            toxic.alias("toxic"),
            total.alias("seen"),
        )
        .filter(f"toxic >= {_MIN_TOXIC_VOTES} AND toxic / seen > {base_rate}")
        .orderBy(
            desc(expr(f"toxic / (seen + {_CONFIDENCE_SIGMAS**2})")), "width", "term"
        )
        .limit(max_terms)
        .toArrow()
    )
    fold_votes = (
        combine_chunks(terms["votes"]).flatten().to_numpy().reshape(-1, _FOLDS, 2)
    )
    all_votes = fold_votes.sum(axis=1)
    lexicon_votes = [
        *(all_votes - fold_votes[:, fold] for fold in range(_FOLDS)),
        all_votes,
    ]
    return [
        _build_lexicon(terms, _term_strengths(*votes.T, base_rate))
        for votes in lexicon_votes
    ]


def _count_term_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial vote counts per term for each (fold, label) group."""
    for batch in batches:
        for group, texts in _iter_group_batches(batch["group"], batch["text"]):
            words = Words(texts)
            rows, word_ids, _ = count_distinct_pairs(words.rows, words.numbers)
            for width in TERM_WIDTHS:
                terms = words.terms(width).dictionary_encode()
                _, term_ids, counts = count_distinct_pairs(
                    rows, terms.indices.to_numpy()[word_ids]
                )
                votes = np.bincount(
                    term_ids, np.minimum(counts, _VOTES_PER_TEXT)
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "width": np.full(len(votes), width, np.int32),
                        "term": terms.dictionary,
                        "group": np.full(len(votes), group, np.int32),
                        "votes": votes,
                    }
                )


def _iter_group_batches(
    groups: pa.Array, texts: pa.Array
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (group id, texts) in input order, in size-bounded batches that never span groups."""
    group_ids = groups.to_numpy()
    bounds = run_bounds(group_ids).tolist()
    for start, end in zip(bounds, bounds[1:]):
        for batch_slice in text_batch_slices(texts[start:end], _BATCH_BYTES):
            yield int(group_ids[start]), texts[start:end][batch_slice]


def _term_strengths(
    clean: np.ndarray, toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score terms by how far the Wilson lower bound of their toxic rate exceeds the base rate."""
    z = _CONFIDENCE_SIGMAS
    n = np.maximum(clean + toxic, 1)
    lower_bound = (toxic + z**2 / 2 - z * np.sqrt(toxic * clean / n + z**2 / 4)) / (
        n + z**2
    )
    return (
        (toxic >= _MIN_TOXIC_VOTES)
        * np.maximum(lower_bound - base_rate, 0)
        / (1 - base_rate)
    )


def _build_lexicon(term_stats: pa.Table, strengths: np.ndarray) -> Lexicon:
    widths = term_stats["width"].to_numpy()
    masks = {width: (widths == width) & (strengths > 0) for width in TERM_WIDTHS}
    terms = combine_chunks(term_stats["term"])
    return Lexicon(
        {width: (terms.filter(mask), strengths[mask]) for width, mask in masks.items()}
    )


def _extract_features(
    spark: SparkSession,
    text: Column,
    lexicon_index: Column,
    lexicons: Sequence[Lexicon],
) -> Column:
    """Compute the feature vector of `text` using the lexicon at `lexicon_index`."""
    broadcast_lexicons = spark.sparkContext.broadcast(lexicons)

    @arrow_udf("array<double>")
    def featurize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lexicon_indices, batch_texts in batches:
            for index, texts in _iter_group_batches(lexicon_indices, batch_texts):
                values = dense_features(texts, broadcast_lexicons.value[index]).ravel()
                yield list_array(values, np.arange(len(texts) + 1) * len(FEATURES))

    return array_to_vector(featurize(lexicon_index, text))


def _fit_trees(train_df: DataFrame, trees: int) -> GBTClassificationModel:
    """Fit the GBT classifier, adding a non-toxic empty text so the training set is never empty."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(FEATURES)))
    empty_text = train_df.sparkSession.range(1, numPartitions=1).select(
        lit(0.0), zero_vector
    )
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=3, maxBins=128, checkpointInterval=-1, seed=0
    )
    return gbt.fit(train_df.select("label", "features").union(empty_text).coalesce(1))


def _with_tree_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn(
        "tree_score", vector_to_array(col("probability"))[1]
    )


def _calibrate(
    trees: GBTClassificationModel, features_df: DataFrame
) -> IsotonicRegressionModel:
    """Fit isotonic regression on the fold held out from tree training.

    A small fold may be missing a class, so each class's mean score over the sample is added as an
    extra point. If the sample is empty, a single non-toxic point is used.
    """
    scored = _with_tree_score(trees, features_df)
    holdout = scored.filter(col("fold") == _CALIBRATION_FOLD).select(
        "label", "tree_score"
    )
    points = holdout.union(scored.groupBy("label").agg(avg("tree_score")))
    if features_df.isEmpty():
        points = features_df.sparkSession.sql("SELECT 0D AS label, 0D AS tree_score")
    return IsotonicRegression(featuresCol="tree_score", predictionCol="score").fit(
        points
    )
