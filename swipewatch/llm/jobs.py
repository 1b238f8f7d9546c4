"""Corpus jobs. Each applies one operator to a full table in a data directory and returns the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import quality, recipes, secret_scan, simhash, url_filter, warc
from swipewatch.llm.archive import ContentArchive
from swipewatch.llm.decontamination import WINDOW_WORDS, measure_contamination
from swipewatch.llm.inverted_index import InvertedIndex
from swipewatch.llm.language import LanguageSettings, fit_language_model
from swipewatch.llm.packing import assemble_sequences, pack_chunks
from swipewatch.llm.recipes import read_corpus_table
from swipewatch.llm.simhash import SimHashSettings
from swipewatch.llm.token_ledger import TokenLedger, build_upserts
from swipewatch.llm.tokenization import Vocabulary
from swipewatch.llm.url_filter import ALLOW, BLOCK, Rule
from swipewatch.llm.vector_search import top_k
from swipewatch.sources import files
from swipewatch.sources.workspace import output_dir

# Default URL rules: verdict, host and path prefix.
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Count the words in each document that are covered by a word n-gram from a benchmark item.

    ``items_sha256`` is a checksum of the matched item ids. Set `index_dir` to persist the index, so later benchmarks
    can be checked against the same documents without rescanning their text.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    index = (
        InvertedIndex.kept_in(index_dir, docs)
        if index_dir
        else InvertedIndex.build(docs)
    )
    contamination = measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), window, slop
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_columns = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    sequences_dir: str | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise all documents and pack their chunks into 4,096-token sequences, minimising padding.

    Returns the layout. Token ids are only shuffled if `sequences_dir` is set, in which case the sequences are padded
    with `pad_id` and written to that new directory.
    """
    chunks = recipes.build_checksummed_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    if not sequences_dir:
        return pack_chunks(chunks.drop("ids"))
    packed = pack_chunks(chunks)
    assemble_sequences(packed, pad_id).write.parquet(sequences_dir)
    return packed.drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and predict the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = recipes.train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(F.col("text"))
    scored = docs.select(
        "doc_id", recipes.is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, linking: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), linking
    )
    return groups.select(
        "doc_id",
        simhash.as_hex(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, rate: float = secret_scan.FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``base_sha256`` is a checksum of the fixed-pattern spans, which do not depend on the rest of the corpus.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan(
        read_corpus_table(spark, data_dir, "documents"), rate
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Sequence[str]] = URL_RULES,
    labelled_urls: str | None = None,
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to a trained model.

    The model is trained on the Parquet table `labelled_urls` (``url``, ``verdict``), or else on rule-labelled pages.
    """
    pages, rules = read_corpus_table(spark, data_dir, "pages"), [
        Rule(*rule) for rule in rules
    ]
    labelled = (
        spark.read.parquet(labelled_urls)
        if labelled_urls
        else url_filter.labels_from_rules(pages, rules)
    )
    return url_filter.classify_urls(
        pages.select("page_id", "url"), rules, url_filter.fit_url_model(labelled)
    ).drop("url")


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    warc_files: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Store each page as a WARC record in a content-addressed archive and return the metadata read back from it.

    Records come from the ``pages`` table, or from files in `data_dir` matching the glob `warc_files`; records written
    by other tools have no ``page_id``. If `export_dir` is set, the archive is exported as WARC to that new directory.
    """
    if warc_files:
        records = warc.read_warc(spark, f"{data_dir}/{warc_files}")
    else:
        records = warc.build_page_records(read_corpus_table(spark, data_dir, "pages"))
    restored = ContentArchive.create(
        records, output_dir(spark, out_dir, "archive")
    ).records()
    header = F.col("header")
    if export_dir:
        warc.write_warc(restored, export_dir)
    return restored.select(
        warc.extract_page_id(warc.warc_field(header, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        warc.warc_field(header, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.warc_field(header, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def identify_languages(
    spark: SparkSession, data_dir: str, training: LanguageSettings = LanguageSettings()
) -> DataFrame:
    """Train on four fifths of the documents and predict the language and family of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = recipes.is_language_holdout()
    model = fit_language_model(docs.filter(~held_out), training)
    predicted = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.predict(F.col("text")).alias("found"),
    )
    return predicted.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_id: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Upsert the documents into the token ledger in `out_dir` and return its totals by source and language.

    Existing documents are updated. Commits are idempotent per `batch_id`, which defaults to a fingerprint of the
    table's files, so a rewritten table counts as a new batch.
    """
    ledger = TokenLedger(spark, output_dir(spark, out_dir, "token-ledger"))
    vocabulary = Vocabulary.load(recipes.VOCABULARY_FILE, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    ledger.commit(
        batch_id or f"files {files.fingerprint(docs)}", build_upserts(docs, vocabulary)
    )
    return ledger.rollups()


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """For each vector whose id is a multiple of `query_every`, find the top `k` other vectors by inner product.

    Components are first quantised (multiplied by `scale` and floored) so that scores are exact on any machine.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Spark floors NaN to 0. Map it to null instead so the vector is excluded from the search.
    quantised = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    return top_k(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k, skip_own_id=True
    )
