"""Allow or block URLs using rules, falling back to a lexical classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Neither rule matching
nor scoring requires a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.draws import random_uniform
from swipewatch.functions.literals import first_match
from swipewatch.llm.expressions import let, lower_ascii
from swipewatch.sources.workspace import output_dir, materialise_to_parquet

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.5
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching a lowercase `host`, including its subdomains, and a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/news/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlSettings:
    """Training settings. Up to `max_examples` distinct labelled URLs are sampled by hash. `penalty` is the L2 weight."""

    max_examples: int = 20_000
    buckets: int = 2**16
    penalty: float = 1e-4
    iterations: int = 30


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is none."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a (``rule``, ``verdict``) struct for the longest matching rule, or null. Block rules win ties."""
    cases = [
        (
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return first_match(cases, no_match) if cases else no_match


def labels_from_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``verdict`` for pages that match a rule, as weak labels when no labelled data exists."""
    verdict = match_rule(F.col("host"), F.col("path"), rules)["verdict"]
    return (
        _with_url_parts(pages.select("url"))
        .select("url", verdict.alias("verdict"))
        .filter(F.col("verdict").isNotNull())
    )


def training_sample(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` distinct labelled URLs as ``host``, ``path`` and ``label`` (1 means block)."""
    examples = _with_url_parts(
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select("url", "verdict")
    )
    examples = examples.select(
        "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    sample_key = random_uniform("url sample", F.struct(*examples.columns))
    # Bottom-k sampling. Prefilter so that only about twice the required rows reach the final limit task.
    fraction = (2 * max_examples + 100) / max(
        1, examples.agg(F.approx_count_distinct(sample_key)).first()[0]
    )
    return (
        examples.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key)
        .limit(max_examples)
    )


def fit_url_model(
    labelled: DataFrame, settings: UrlSettings = UrlSettings()
) -> PipelineModel | None:
    """Fit the classifier on ``url`` and ``verdict``. Return None if no row is labelled allow or block.

    Duplicate rows count once, null URLs are treated as empty, and other columns are ignored. If all rows have
    the same verdict, the model always predicts it.
    """
    sample = training_sample(labelled, settings.max_examples)
    examples = materialise_to_parquet(
        sample.select("label", _ngrams(F.col("host"), F.col("path")).alias("ngrams"))
    )
    if examples.isEmpty():
        return None
    stages = [
        HashingTF(
            inputCol="ngrams",
            outputCol="present",
            numFeatures=settings.buckets,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            regParam=settings.penalty,
            maxIter=settings.iterations,
            standardization=False,
        ),
    ]
    spark = examples.sparkSession
    lr_model = Pipeline(stages=stages).fit(examples).stages[-1]
    # Save and reload to drop the training summary, which references the session and can break task serialisation.
    path = output_dir(spark, None, "url-model")
    lr_model.write().session(spark).save(path)
    return PipelineModel([*stages[:-1], lr_model.read().session(spark).load(path)])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: PipelineModel | None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Classify each ``url`` in `pages`, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    Existing columns with those names are replaced and all others are preserved. If no rule matches, ``rule`` is null
    and the URL is blocked when its probability is at least `threshold`. Without a model the probability is 0. URLs
    are never truncated, and a null URL has an empty host and path. Duplicate rows are preserved, and empty input
    gives empty output.
    """
    parsed = _with_url_parts(pages.select(F.struct("*").alias("page"), "url"))
    if model is None:
        scored = parsed.withColumn("block_probability", F.lit(0.0))
    else:
        scored = model.transform(
            parsed.withColumn("ngrams", _ngrams(F.col("host"), F.col("path")))
        )
        scored = scored.withColumn(
            "block_probability", F.zeroifnull(F.get(vector_to_array("probability"), 1))
        )
    rule_match = match_rule(F.col("host"), F.col("path"), rules)
    prediction = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule_match["rule"],
        "verdict": F.coalesce(rule_match["verdict"], prediction),
        "block_probability": F.col("block_probability"),
    }
    passthrough_columns = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in new_columns
    }
    return scored.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | new_columns).items()
        )
    )


def _with_url_parts(pages: DataFrame) -> DataFrame:
    return pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )


def _ngrams(host: Column, path: Column) -> Column:
    """Extract character n-grams with boundary markers, prefixed to keep host and path features distinct."""

    def extract_prefixed_ngrams(prefix: str, padded: Column) -> Column:
        ngram_arrays = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
            for size in NGRAM_SIZES
        )
        return F.transform(
            F.concat(*ngram_arrays), lambda ngram: F.concat(F.lit(prefix), ngram)
        )

    def extract_features(prefix: str, part: Column) -> Column:
        return let(
            F.concat(F.lit("^"), part, F.lit("$")),
            lambda padded: extract_prefixed_ngrams(prefix, padded),
        )

    return F.concat(extract_features("h", host), extract_features("p", path))
