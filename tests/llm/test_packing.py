"""Test encoding against the reference tokenizer, best fill against brute force, and lossless sequence packing."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipewatch.llm.packing import (
    assemble_sequences,
    find_best_fill,
    chunk_documents,
    minimum_slack_layout,
    pack_chunks,
)
from swipewatch.llm.recipes import VOCABULARY_FILE
from swipewatch.llm.tokenization import Vocabulary
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    table,
    with_extra_columns,
)

FRAGMENTS = [
    *"aJsΣİß'.,!?09-é漢😀 \n\x1c\x85\xa0\u030c\u0301\0",
    "'re",
    "The",
    "UPPER",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
many_examples = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.mark.parametrize("file_name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(file_name, monkeypatch):
    monkeypatch.setattr("swipewatch.llm.tokenization.SLICE_BYTES", 50)
    vocabulary = Vocabulary.load(file_name)
    encode = vocabulary.encoder()
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @many_examples
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
            | st.text()
            | st.none()
        )
    )
    @example([f"{char} a{char} {char}a É{char}b" for char in map(chr, range(0x400))])
    def assert_matches_tokenizer(texts):
        ids = [
            np.frombuffer(encoded, "<u4").tolist()
            for encoded in encode(pa.array(texts, pa.string()))
        ]
        assert ids == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@many_examples
@given(st.lists(st.integers(1, 25), max_size=9), st.integers(0, 70))
def test_best_fill_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_best_fill(sorted(set(lengths)), Counter(lengths), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_packs_tighter_than_first_fit_decreasing():
    sequence_ids, offsets = minimum_slack_layout([5, 4, 4, 3, 2, 2], 10)
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 1, 0, 0, 1],
        [0, 0, 4, 5, 8, 8],
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *["same text"] * 100,
    ]
    texts += [generate_text(seed, seed % 40) for seed in range(200)]
    docs_df = with_extra_columns(make_documents(spark, texts), "ids", "start", "length")
    packed_df = pack_chunks(
        with_extra_columns(
            chunk_documents(docs_df, vocabulary, 2, 64), "offset", "sequence_id", "note"
        ),
        64,
        500,
    )
    assert packed_df.columns[-3:] == ["note", "sequence_id", "offset"]

    restored = defaultdict(dict)
    sequences = assemble_sequences(packed_df, 7, 64).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset and chunk.start not in restored[chunk.doc_id]
            restored[chunk.doc_id][chunk.start], offset = (
                ids[offset : offset + chunk.length],
                offset + chunk.length,
            )
        assert offset == sequence.n_tokens and ids[offset:] == [7] * (64 - offset)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in enumerate(texts):
        ids = [
            token for _, chunk in sorted(restored[doc_id].items()) for token in chunk
        ]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 64 * len(sequences)


def test_layout_is_invariant_to_partitioning_and_keeps_duplicate_or_null_ids(
    spark, vocabulary
):
    rows = [(n, "tied " * (n % 4)) for n in range(40)] + [(1, "tied"), (None, "tied")]
    chunks_df = chunk_documents(
        table(spark, DOCUMENTS_SCHEMA, rows), vocabulary, 2, 8
    ).drop("ids")
    single_partition, multi_partition = (
        Counter(pack_chunks(chunks_df.repartition(num_partitions), 8, 10).collect())
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition and len(
        {(row.sequence_id, row.offset) for row in single_partition}
    ) == len(rows)


def test_packing_handles_empty_input_and_rejects_invalid_chunk_lengths(
    spark, vocabulary
):
    assert pack_chunks(
        chunk_documents(make_documents(spark, []), vocabulary, 2)
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            table(
                spark,
                "doc_id long, start long, length long",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )
