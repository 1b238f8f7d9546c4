"""Benchmark decontamination of training documents, based on word n-gram overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.expressions import let
from swipewatch.llm.inverted_index import InvertedIndex, extract_words
from swipewatch.operators.lookups import broadcast_if_small, lookup_join
from swipewatch.sources import files
from swipewatch.sources.workspace import output_dir, materialise_to_parquet

WINDOW_WORDS = 10


def measure_contamination(
    index: InvertedIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark.

    Each item (``item_id``, ``text``) is split into n-grams of `ngram_size` words; a shorter item is used whole.
    A document word is a hit if it falls within any n-gram match; `slop` also allows proximity matches.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (contiguous hits, as
    ``start`` and exclusive ``end``), the sorted matching ``item_ids``, and ``contaminated``.

    In both inputs, texts are never truncated, null and empty texts have no words, duplicate rows count once,
    and extra columns are ignored. An item with a null id produces hits but is omitted from ``item_ids``. An
    empty benchmark produces no hits, and an empty index returns no rows.
    """
    ngrams, matches = _find_window_matches(index, benchmark, ngram_size, slop)
    matches = materialise_to_parquet(matches)
    matched_phrases = matches.select("doc_id", "phrase_id").distinct()
    items = lookup_join(
        matched_phrases,
        ngrams.select("phrase_id", "item_id"),
        "phrase_id",
        "doc_id",
        "inner",
    )
    items = items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    report = (
        index.document_lengths()
        .join(_merge_hit_spans(matches), "doc_id", "left")
        .join(items, "doc_id", "left")
    )
    return report.select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that `measure_contamination` would flag, preserving all columns. Rows with a null id are kept."""
    index_path = output_dir(docs.sparkSession, None, "postings")
    _, matches = _find_window_matches(
        InvertedIndex.build(docs, index_path), benchmark, ngram_size, slop
    )
    contaminated_ids = materialise_to_parquet(matches.select("doc_id").distinct())
    # Delete the index, which is as large as the corpus and no longer needed.
    files.delete_temp_dir(docs.sparkSession, index_path)
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


def _find_window_matches(
    index: InvertedIndex, benchmark: DataFrame, ngram_size: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return each benchmark item's n-grams and their matches in the index. Shared n-grams are searched once."""

    def build_ngrams(words):
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (ngram_size - 1), F.lit(1))
        )
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: F.slice(words, start, ngram_size)),
        )

    ngrams = benchmark.select(
        "item_id",
        F.explode(let(extract_words(F.col("text")), build_ngrams)).alias("words"),
    )
    # Materialise immediately, because recomputation could assign different ids.
    phrases = materialise_to_parquet(
        ngrams.select("words")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    ngrams_with_ids = lookup_join(
        ngrams.distinct(), phrases, "words", "item_id", "inner"
    )
    return ngrams_with_ids, index.search(phrases, slop)


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent matches into ``spans``, and count their words as ``n_hit``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    with_span_ids = matches.withColumn("opens", is_new_span).withColumn(
        "span", F.sum("opens").over(doc_window)
    )
    spans = with_span_ids.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
