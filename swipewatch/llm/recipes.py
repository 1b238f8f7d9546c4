"""Table access, holdout splits and tokenizer settings shared by the standalone jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.packing import chunk_documents
from swipewatch.llm.quality import QualityModel, fit_quality_model
from swipewatch.llm.tokenization import Vocabulary
from swipewatch.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Return a predicate for the third of documents whose quality labels are held out for evaluation."""
    return _in_fold(1, 3)


def is_language_holdout() -> Column:
    """Return a predicate for the fifth of documents whose language labels are held out for evaluation."""
    return _in_fold(0, 5)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the holdout labels."""
    return fit_quality_model(docs, labels.filter(~is_quality_holdout()))


def build_checksummed_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks ready for packing, each with a CRC-32 checksum of its ``ids``."""
    chunks = chunk_documents(
        docs, Vocabulary.load(VOCABULARY_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
