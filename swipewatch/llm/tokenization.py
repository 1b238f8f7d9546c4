"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swipewatch.llm.batches import as_bytes, slices

# Token ids are serialised as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Bytes of text split into words at a time. Processing a slice takes about ten times its size in memory.
SLICE_BYTES = 16 * 2**20

# Pipeline config of a case-insensitive tokenizer that encodes runs of letters, digits and symbols independently.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_BRACKETED_TOKEN = re.compile(r"<\|\w+\|>")
_LETTERS_AND_REST = (
    r"(?s)^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>(?:[!-@\[-`{-~].*)?)$"
)
_ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialised with each task so executors don't need access to the file."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Vocabulary":
        """Load `file_name` from `directory`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a hash of the definition, so editing the file changes the version."""
        return f"{self.name}@{sha256(self.definition.encode()).hexdigest()[:12]}"

    def encoder(self) -> Callable[[pa.Array], Iterator[bytes]]:
        """Return a function that encodes each text as packed ids, without added special tokens, truncation or padding."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(
            _encode_by_word if self._is_word_level() else _encode_whole, tokenizer
        )

    def _is_word_level(self) -> bool:
        config = json.loads(self.definition)
        steps_match = all(
            config[step] == value for step, value in _WORD_LEVEL_STEPS.items()
        )
        return steps_match and all(
            _BRACKETED_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for text in as_bytes(texts):
        yield _pack_ids(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Encode each distinct word once. Matches `_encode_whole`, but is several times faster as most words repeat."""
    separator = pa.scalar(b"", pa.large_binary())
    byte_level_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _ACCENTED
    }

    def encode_distinct(
        strings: pa.Array, encode: Callable[[pa.Array], Iterable[bytes]]
    ) -> pa.Array:
        dict_array = strings.dictionary_encode()
        return pa.array(encode(dict_array.dictionary), pa.large_binary()).take(
            dict_array.indices
        )

    def encode_letter_runs(runs: pa.Array) -> Iterator[bytes]:
        tokenize = tokenizer.model.tokenize
        for run in runs.to_numpy(zero_copy_only=False):
            yield _pack_ids(
                [
                    token.id
                    for token in tokenize(
                        run if run.isascii() else run.translate(byte_level_map)
                    )
                ]
            )

    def encode_words(words: pa.Array) -> pa.Array:
        # A prefix of Latin-1 letters only needs lowercasing before the BPE merges. The rest needs the full pipeline.
        prefixes, suffixes = pc.extract_regex(words, _LETTERS_AND_REST).flatten()
        prefix_ids = encode_distinct(
            pc.utf8_lower(prefixes.fill_null("")), encode_letter_runs
        )
        suffix_ids = encode_distinct(
            pc.coalesce(suffixes, words), partial(_encode_whole, tokenizer)
        )
        return pc.binary_join_element_wise(prefix_ids, suffix_ids, separator)

    def encode_texts(text_slice: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(text_slice.fill_null(""))
        ids = pa.ListArray.from_arrays(
            words.offsets, encode_distinct(words.flatten(), encode_words)
        )
        return pc.binary_join(ids, separator)

    for text_slice in slices(texts, SLICE_BYTES):
        yield from as_bytes(encode_texts(text_slice))
        # Arrow's pool retains freed memory. Release it so an idle worker doesn't hold memory that later JVM stages need.
        pa.default_memory_pool().release_unused()


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
