"""Corpus pipeline: filter, deduplicate, decontaminate and redact raw documents, then pack them into training sequences.

Each stage is checkpointed to Parquet and read back by the next, so losing an executor only reruns tasks from one stage.
All stages process texts without truncation and return empty output for empty input. All but the last pass
extra columns through unchanged, regardless of their names or null values.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import recipes
from swipewatch.llm.decontamination import drop_contaminated
from swipewatch.llm.packing import pack_chunks
from swipewatch.llm.secret_scan import redact
from swipewatch.llm.simhash import drop_near_duplicates
from swipewatch.sources import files
from swipewatch.sources.reports import claim_output_dir
from swipewatch.sources.workspace import output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text. Duplicate rows and null ids get no special handling. A score of exactly 0.5
    passes, so all documents are kept when there are no labels.
    """
    return recipes.train_quality_classifier(
        docs, recipes.read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows with null or empty text, or a null id, are kept. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(
        docs, recipes.read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping every row.

    Null and empty texts are unchanged, and overlapping secrets share a placeholder. ``n_chars`` is recomputed.
    """
    redacted = redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk, with its token ids, a position in a training sequence.

    Every row is packed, and null or empty text yields only the end token. Ties in length are broken by id.
    """
    packed = pack_chunks(recipes.build_checksummed_chunks(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in the data directory `sf_dir` and return the final stage's output.

    Each stage is checkpointed under its name in `out_dir`. Rerunning with the same directory skips completed stages,
    or raises `ValueError` if the input files have changed.
    """
    run_dir = output_dir(spark, out_dir, "corpus")
    inputs = {
        name: recipes.read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    claim_output_dir(
        spark,
        run_dir,
        "corpus_pipeline",
        {name: files.fingerprint(df) for name, df in inputs.items()},
    )
    docs = inputs["documents"]
    for name, stage in STAGES:
        if not files.is_write_complete(spark, f"{run_dir}/{name}"):
            staging_dir = f"{run_dir}/drafts/{uuid.uuid4().hex}"
            files.overwrite_output(stage(spark, docs, sf_dir), staging_dir)
            files.publish(spark, staging_dir, f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
