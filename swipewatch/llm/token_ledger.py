"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Each batch of changes produces journal rows that retract its documents' previous counts and add the new ones.
The new totals are the previous totals plus those rows, so existing text never needs to be tokenised again.
"""

import uuid
from collections.abc import Iterator
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.llm.tokenization import ID_BYTES, Vocabulary
from swipewatch.operators.lookups import bloom_prefilter
from swipewatch.sources import files
from swipewatch.sources.tables import create_local_dataframe
from swipewatch.sources.workspace import materialise_to_parquet

GROUP_KEYS = ("source", "lang", "tokenizer_version")
_DOCUMENT_KEYS = ("doc_id", "tokenizer_version")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)
_JOURNAL_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def build_upserts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build upsert records with token counts for `docs` (``doc_id``, ``text``, ``source``, ``lang``).

    Texts are never truncated, and null or empty texts have zero tokens. Other columns are ignored.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in batches:
            n_tokens = pa.array(
                (len(ids) // ID_BYTES for ids in encode(batch["text"])), pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_tokens", n_tokens)

    texts = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    counts = texts.mapInArrow(
        count_tokens, "doc_id long, source string, lang string, n_tokens long"
    )
    return counts.withColumns(
        {"tokenizer_version": F.lit(vocabulary.version), "deleted": F.lit(False)}
    )


def build_deletes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build delete records that remove every ``doc_id`` in `docs` from this vocabulary's totals."""
    column_types = {"source": "string", "lang": "string", "n_tokens": "long"}
    null_columns = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    )
    deletes = docs.select(F.col("doc_id").cast("long"), *null_columns)
    return deletes.withColumns(
        {"tokenizer_version": F.lit(vocabulary.version), "deleted": F.lit(True)}
    )


class TokenLedger:
    """Single-writer store for the journal and totals under one root directory.

    Each batch writes to a new directory and becomes visible only once a small numbered commit file references it.
    An interrupted batch is therefore invisible and safe to retry. The commit file also records the batch's id
    range, so later batches skip journals that don't overlap their own range. A crawl with only new ids
    reads no journals, regardless of the size of the history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply `changes` from `build_upserts` and `build_deletes`, or return False if `batch_id` is already committed.

        A change holds a document's full current state, so repeating it or deleting an unknown document is a no-op.
        If a batch has several changes for one document, a delete takes precedence, then the highest token count.
        Changes with a null ``doc_id`` are ignored. A null source or language forms its own group. An empty batch
        leaves the totals unchanged.
        """
        commits = self._commits()
        if any(commit["batch_id"] == batch_id for commit in commits):
            return False
        batch_dir = f"batches/{uuid.uuid4().hex}"
        states = materialise_to_parquet(_deduplicate_changes(changes))
        id_range = list(states.agg(F.min("doc_id"), F.max("doc_id")).first())
        new_commit = {"batch_id": batch_id, "folder": batch_dir, "ids": id_range}
        history = self._read(
            "journal",
            _JOURNAL_SCHEMA,
            [commit for commit in commits if _ranges_overlap(commit["ids"], id_range)],
        )
        _deltas(states, history).write.parquet(f"{self.root}/{batch_dir}/journal")
        deltas = self._read("journal", _JOURNAL_SCHEMA, [new_commit])
        totals = _sum_deltas(
            self._read("totals", _TOTALS_SCHEMA, commits[-1:]).unionByName(
                deltas.drop("doc_id")
            ),
            *GROUP_KEYS,
        )
        totals.write.parquet(f"{self.root}/{batch_dir}/totals")
        if files.read_json(self.spark, self._commit_path(len(commits))):
            raise RuntimeError(
                f"another writer has committed to {self.root}; send batch {batch_id} again"
            )
        files.write_json(self.spark, self._commit_path(len(commits)), new_commit)
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each source, language and tokenizer version that has documents."""
        return self._read("totals", _TOTALS_SCHEMA, self._commits()[-1:])

    def rollups(self) -> DataFrame:
        """Return the totals with per-source, per-language and overall rollups, distinguished by ``level``.

        Counts are never summed across tokenizer versions.
        """
        levels = {
            "source_lang": GROUP_KEYS,
            "source": GROUP_KEYS[::2],
            "lang": GROUP_KEYS[1:],
            "all": GROUP_KEYS[2:],
        }
        level = F.get(
            F.lit(list(levels)), 2 * F.grouping("source") + F.grouping("lang")
        )
        sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
        aggregated = (
            self.totals()
            .groupingSets(list(levels.values()), *GROUP_KEYS)
            .agg(level.alias("level"), *sums)
        )
        return aggregated.select("level", *GROUP_KEYS, "n_docs", "n_tokens")

    def journal(self) -> DataFrame:
        """Return all committed deltas. A document's deltas sum to its current counts."""
        return self._read("journal", _JOURNAL_SCHEMA, self._commits())

    def _read(
        self, table: str, schema: str, commits: list[dict[str, Any]]
    ) -> DataFrame:
        if not commits:
            return create_local_dataframe(self.spark, [], StructType.fromDDL(schema))
        paths = (f"{self.root}/{commit['folder']}/{table}" for commit in commits)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commits(self) -> list[dict[str, Any]]:
        commits = []
        for number in count():
            commit = files.read_json(self.spark, self._commit_path(number))
            if commit is None:
                return commits
            commits.append(commit)

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:08}.json"


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep one change per document and tokenizer version, preferring deletes, then the highest token count."""
    state = F.struct(
        F.col("deleted").eqNullSafe(True).alias("deleted"), "n_tokens", "source", "lang"
    )
    valid_changes = changes.withColumn("doc_id", F.col("doc_id").cast("long")).filter(
        F.col("doc_id").isNotNull()
    )
    return (
        valid_changes.groupBy(*_DOCUMENT_KEYS)
        .agg(F.max(state).alias("state"))
        .select(*_DOCUMENT_KEYS, "state.*")
    )


def _ranges_overlap(left: list[int | None], right: list[int | None]) -> bool:
    """Return whether two inclusive [min, max] id ranges overlap. An empty batch has None for both bounds."""
    return None not in (*left, *right) and left[0] <= right[1] and right[0] <= left[1]


def _deltas(states: DataFrame, history: DataFrame) -> DataFrame:
    """Compute signed deltas from `history` to `states`. A Bloom filter keeps most unrelated history out of the shuffle."""
    additions = states.filter(~F.col("deleted")).select(
        "doc_id",
        *GROUP_KEYS,
        F.lit(1).cast("long").alias("n_docs"),
        F.zeroifnull("n_tokens").alias("n_tokens"),
    )
    previous_deltas = bloom_prefilter(history, states, "doc_id").join(
        states, list(_DOCUMENT_KEYS), "left_semi"
    )
    retractions = previous_deltas.withColumns(
        {"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")}
    )
    return _sum_deltas(additions.unionByName(retractions), "doc_id", *GROUP_KEYS)


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum `deltas` by `keys` and drop groups that net to zero."""
    sums = deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))
