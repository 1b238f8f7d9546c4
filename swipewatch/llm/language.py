"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The SVM for two closely
related languages is trained on that pair alone, so it focuses on the few n-grams that distinguish them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.functions.draws import random_uniform
from swipewatch.functions.literals import map_values
from swipewatch.llm.batches import as_bytes, to_arrays, to_matrix
from swipewatch.rules import SEED
from swipewatch.sources.tables import create_local_dataframe
from swipewatch.sources.workspace import materialise_to_parquet

UNDETERMINED = "und"
# Language families by ISO 639-1 code. An unlisted label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}
# More distinct labels than this indicates bad data. The limit also bounds the model and training sample sizes.
MAX_LANGUAGES = 256

BUCKET_BITS = 12
_NUM_FEATURES = 2**BUCKET_BITS + 1
_NGRAM_BYTES = 3
# An odd constant near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
_TEXTS_PER_BLOCK = 256
_TOLERANCE = 0.05


@dataclass(frozen=True)
class LanguageSettings:
    """SVM training settings. `max_examples` roughly caps the distinct texts per class; `cost` is the penalty C."""

    max_examples: int = 1_000
    cost: float = 10.0
    epochs: int = 50
    seed: int = SEED


class OneVsOneClassifier(NamedTuple):
    """One linear SVM per pair of `classes`, in ``combinations`` order. A positive margin favours the first class."""

    classes: Sequence[str]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and a confidence based on its minimum margin, which also breaks ties."""
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        first, second = np.triu_indices(len(self.classes), 1)
        margins[:, first, second] = features @ self.machines.T
        margins[:, second, first] = -margins[:, first, second]
        confidences = (1 + np.tanh(2 * margins.min(axis=2))) / 2
        predicted = ((margins > 0).sum(axis=2) + confidences / 2).argmax(axis=1)
        return (
            np.array(self.classes, object)[predicted],
            confidences[np.arange(len(features)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``family``, ``lang`` and a confidence ``score`` in [0, 1] for text of any length.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties are broken alphabetically.
        """

        @F.arrow_udf("family string, lang string, score double")
        def predict_language(texts: pa.Array, has_letters: pa.Array) -> pa.Array:
            labels = np.full((2, len(texts)), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            valid_rows = np.flatnonzero(
                has_letters.to_numpy(zero_copy_only=False) & bool(self.languages)
            )
            for start in range(0, len(valid_rows), _TEXTS_PER_BLOCK):
                rows = valid_rows[start : start + _TEXTS_PER_BLOCK]
                labels[0, rows], labels[1, rows], scores[rows] = self._decide(
                    ngram_features(texts.take(rows))
                )
            columns = [
                *(pa.array(column, pa.string()) for column in labels),
                pa.array(scores),
            ]
            return pa.StructArray.from_arrays(columns, ["family", "lang", "score"])

        return predict_language(text, text.rlike(r"\p{L}").eqNullSafe(True))

    def _decide(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        families, scores = self.families.decide(features)
        languages = families.copy()
        for family in set(families):
            family_mask = families == family
            languages[family_mask], confidences = self.languages[family].decide(
                features[family_mask]
            )
            scores[family_mask] *= confidences
        return families, languages, scores


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square-rooted relative frequencies of each text's hashed byte 1- to 3-grams, plus a bias term."""
    features = np.ones((len(texts), _NUM_FEATURES), np.float32)
    for row, text in zip(features, as_bytes(texts), strict=True):
        unigrams = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
        ngrams, counts = unigrams, 0
        for size in range(1, _NGRAM_BYTES + 1):
            counts += np.bincount(
                ngrams * _HASH_MULTIPLIER >> 32 - BUCKET_BITS, minlength=2**BUCKET_BITS
            )
            ngrams = ngrams[:-1] << 8 | unigrams[size:]
        row[:-1] = np.sqrt(counts / counts.sum())
    return features


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of `docs`, training the pairwise SVMs in parallel.

    Rows with a null label or no letters are ignored, as are other columns, and texts are deduplicated.
    Empty input yields a model with no languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    examples = _sample_training_examples(docs, settings)
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    members = defaultdict(list)
    for (lang,) in sorted(examples.select("lang").distinct().collect()):
        members[family_by_lang.get(lang, lang)].append(lang)
    family_names = sorted(members)

    family_pairs = [
        (tuple(members[a]), tuple(members[b])) for a, b in combinations(family_names, 2)
    ]
    lang_pairs = {
        family: [((a,), (b,)) for a, b in combinations(members[family], 2)]
        for family in family_names
    }
    weights = _train_pairwise_svms(
        examples,
        family_pairs + [pair for pairs in lang_pairs.values() for pair in pairs],
        settings,
    )

    def build_classifier(
        classes: Sequence[str], pairs: Sequence[tuple]
    ) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            classes,
            np.array([weights[pair] for pair in pairs], np.float32).reshape(
                -1, _NUM_FEATURES
            ),
        )

    return LanguageModel(
        build_classifier(family_names, family_pairs),
        {
            family: build_classifier(members[family], lang_pairs[family])
            for family in family_names
        },
    )


def _sample_training_examples(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample each language's distinct texts by lowest hash, returning ``lang``, 1-based ``rank`` and ``features``."""

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_arrays(ngram_features(texts))

    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = valid_docs.select(
        "lang",
        "text",
        random_uniform("language sample", F.col("text"), settings.seed).alias("draw"),
    )
    draws = materialise_to_parquet(texts.select("lang", "draw").distinct())
    lang_counts = dict(
        draws.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    # Prefilter so that each language's window partition only ranks draws low enough to plausibly be sampled.
    thresholds = {
        lang: 2 * settings.max_examples / count for lang, count in lang_counts.items()
    }
    candidates = (
        draws.filter(F.col("draw") < map_values(F.col("lang"), thresholds))
        if thresholds
        else draws
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = candidates.withColumn("rank", rank).filter(
        F.col("rank") <= settings.max_examples
    )
    sample = texts.join(F.broadcast(sampled_keys), ["lang", "draw"]).distinct()
    return materialise_to_parquet(
        sample.select("lang", "rank", extract_features(F.col("text")).alias("features"))
    )


def _train_pairwise_svms(
    examples: DataFrame, pairs: Sequence[tuple], settings: LanguageSettings
) -> dict[tuple, np.ndarray]:
    """Fit SVM weights for each pair of language groups. A group's example quota is split evenly among its languages."""

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
        weights = fit_linear_svm(
            to_matrix(rows["features"]), rows["side"].to_numpy(), settings
        )
        return pa.table({"duel": rows["duel"][:1], "weights": to_arrays(weights[None])})

    assignments = [
        (pair_id, lang, label, -(-settings.max_examples // len(langs)))
        for pair_id, pair in enumerate(pairs)
        for label, langs in zip((1, -1), pair, strict=True)
        for lang in langs
    ]
    schema = StructType.fromDDL("duel int, lang string, side int, quota int")
    labelled = examples.join(
        F.broadcast(create_local_dataframe(examples.sparkSession, assignments, schema)),
        "lang",
    )
    examples_by_pair = labelled.filter(F.col("rank") <= F.col("quota")).groupBy("duel")
    trained = (
        examples_by_pair.applyInArrow(train, "duel int, weights array<float>")
        .toArrow()
        .sort_by("duel")
    )
    return dict(zip(pairs, to_matrix(trained["weights"]), strict=True))


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Fit hinge-loss linear SVM weights for labels 1 and -1 by dual coordinate descent (Hsieh et al., 2008)."""
    signed = features * labels[:, None].astype(features.dtype)
    sq_norms = np.einsum("rf,rf->r", signed, signed).tolist()
    duals = [0.0] * len(signed)
    weights = np.zeros(signed.shape[1], features.dtype)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        max_update = 0.0
        for row in rng.permutation(len(signed)):
            dual = min(
                max(
                    duals[row] + (1 - float(signed[row] @ weights)) / sq_norms[row], 0.0
                ),
                settings.cost,
            )
            if dual != duals[row]:
                weights += (dual - duals[row]) * signed[row]
                max_update, duals[row] = (
                    max(max_update, abs(dual - duals[row]) * sq_norms[row]),
                    dual,
                )
        if max_update < _TOLERANCE:
            break
    return weights
