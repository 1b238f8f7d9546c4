"""A positional inverted index in Parquet, with exact phrase and proximity search using only DataFrame operations.

The index is partitioned by document: each file holds the postings for a subset of documents, clustered by term.
Building it therefore needs no shuffle, and the posting lists of very frequent terms do not cause data skew.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipewatch.llm.expressions import lower_ascii
from swipewatch.operators.lookups import lookup_join, bloom_prefilter
from swipewatch.sources import files
from swipewatch.sources.reports import claim_output_dir
from swipewatch.sources.workspace import output_dir, materialise_to_parquet

# Matches a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

POSTINGS_SCHEMA = "term_key int, term string, doc_id long, position int"


def extract_words(text: Column) -> Column:
    """Split text into index terms, lowercasing A-Z only. Null text yields an empty array."""
    return F.transform(_extract_raw_words(text), lower_ascii)


def _extract_raw_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class InvertedIndex:
    """A positional index with one posting per word occurrence in each document.

    ``term_key`` is a hash of the term, which is faster to sort and join on than the string. It is only used to
    find candidates; matches are verified against the term itself.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "InvertedIndex":
        """Index ``doc_id`` and ``text`` into the new directory `path`, by default under the shared directory.

        Null or empty text produces one posting with a null term, so the document still appears in the index. Rows
        with a null id are dropped. Rows with the same id are indexed as one document containing all their words.
        """
        path = output_dir(docs.sparkSession, path, "postings")
        words = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"),
            F.posexplode_outer(_extract_raw_words(F.col("text"))).alias(
                "position", "word"
            ),
        )
        terms = words.withColumn("term", lower_ascii(F.col("word")))
        postings = terms.select(
            F.hash("term").alias("term_key"), "term", "doc_id", "position"
        )
        postings.sortWithinPartitions("term_key").write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        """Load an existing index from `path`."""
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    @classmethod
    def kept_in(cls, index_dir: str, docs: DataFrame) -> "InvertedIndex":
        """Load the index of the file-backed table `docs` from `index_dir`, building it if no complete index exists.

        Raises `ValueError` if the directory was used for different input files, to avoid querying a stale index.
        """
        spark = docs.sparkSession
        path = f"{index_dir}/postings"
        claim_output_dir(
            spark, index_dir, "inverted_index", {"documents": files.fingerprint(docs)}
        )
        if not files.exists(spark, path):
            staging_path = f"{index_dir}/drafts/{uuid.uuid4().hex}"
            cls.build(docs, staging_path)
            files.publish(spark, staging_path, path)
        return cls.open(spark, path)

    def document_lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        return self.postings.groupBy("doc_id").agg(
            F.zeroifnull(F.max("position") + 1).cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, which must have a unique ``phrase_id`` and a ``words`` array.

        Each word after the first may be up to `slop` positions before or after its expected position.
        Returns ``phrase_id``, ``doc_id``, ``start`` (the zero-based position of the first word) and ``end`` (one past
        the last matching position). Empty phrases never match.

        The posting lists of each phrase's two rarest terms are aligned by term offset and intersected first.
        Only the remaining candidates are looked up in the long posting lists of the more frequent terms.
        """
        terms = materialise_to_parquet(self._by_rarity(phrases, slop))
        candidates = materialise_to_parquet(self._candidates(terms))
        expected = lookup_join(candidates, terms, "phrase_id", "doc_id", "inner")
        expected = expected.withColumn("position", F.col("start") + F.col("shift"))
        postings = bloom_prefilter(
            bloom_prefilter(self.postings, candidates, "doc_id"), terms, "term_key"
        ).drop("term_key")
        matched_terms = expected.join(postings, ["doc_id", "position", "term"])
        match_counts = matched_terms.groupBy(
            "phrase_id", "doc_id", "start", "n_words"
        ).agg(
            F.count_distinct("offset").alias("n_found"),
            (F.max("position") + 1).alias("end"),
        )
        return match_counts.filter(F.col("n_found") == F.col("n_words")).select(
            "phrase_id", "doc_id", "start", "end"
        )

    def _by_rarity(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Rank each phrase's terms by ``rarity`` (1 is rarest), returning one row per term and allowed ``shift``."""
        terms = phrases.select(
            "phrase_id", "words", F.posexplode("words").alias("offset", "term")
        )
        terms = terms.withColumns(
            {"n_words": F.size("words"), "term_key": F.hash("term")}
        ).drop("words")
        frequencies = materialise_to_parquet(
            bloom_prefilter(self.postings, terms, "term_key")
            .groupBy("term_key")
            .count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        term_slop = F.when(F.col("offset") == 0, 0).otherwise(slop)
        return (
            lookup_join(terms, frequencies, "term_key", "phrase_id")
            .withColumn("rarity", F.row_number().over(rarity_window))
            .withColumn(
                "shift",
                F.explode(
                    F.sequence(F.col("offset") - term_slop, F.col("offset") + term_slop)
                ),
            )
            .drop("count")
        )

    def _candidates(self, terms: DataFrame) -> DataFrame:
        """Find candidate start positions where the hashes of a phrase's two rarest terms both match."""
        rarest = terms.filter(F.col("rarity") == 1).select(
            "phrase_id", "term_key", "shift"
        )
        second_rarest = terms.filter(F.col("rarity") == F.least("n_words", F.lit(2)))
        next_term = second_rarest.select(
            "phrase_id",
            F.col("term_key").alias("next_key"),
            F.col("shift").alias("next_shift"),
        )
        pairs = materialise_to_parquet(rarest.join(next_term, "phrase_id"))

        postings = self.postings.filter(F.col("position").isNotNull()).drop("term")
        start = F.col("position") - F.col("shift")
        expected = lookup_join(
            bloom_prefilter(postings, rarest, "term_key"),
            pairs,
            "term_key",
            "doc_id",
            "inner",
        ).select(
            "phrase_id",
            "doc_id",
            start.alias("start"),
            (start + F.col("next_shift")).alias("position"),
            F.col("next_key").alias("term_key"),
        )
        matched = expected.join(
            bloom_prefilter(postings, second_rarest, "term_key"),
            ["doc_id", "position", "term_key"],
            "left_semi",
        )
        return (
            matched.filter(F.col("start") >= 0)
            .select("phrase_id", "doc_id", "start")
            .distinct()
        )
