"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from collections import Counter
from math import log1p
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from swipewatch.llm.batches import as_bytes

_BYTE_CLASSES = {
    "lower_case_share": ascii_lowercase.encode(),
    "upper_case_share": ascii_uppercase.encode(),
    "digit_share": digits.encode(),
    "pause_share": b".,;:",
    "exclamation_share": b"!?",
    "quote_share": b"\"'()-",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": b"\n",
    "beyond_ascii_share": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.float64,
)
_SHORT_WORD_BYTES = 3

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Null and empty texts produce all zeros."""
    return np.array(
        [_compute_statistics(text) for text in as_bytes(texts)], np.float64
    ).reshape(-1, len(STATISTICS))


def _compute_statistics(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_short_words = sum(
        count for word, count in word_counts.items() if len(word) <= _SHORT_WORD_BYTES
    )
    n_repeated_trigrams = len(words[2:]) - len(set(zip(words, words[1:], words[2:])))
    return [
        *(_CLASS_MEMBERS @ byte_counts / max(len(text), 1)),
        log1p(len(words)),
        log1p(len(text) / n_words),
        log1p(len(text) / n_lines),
        n_short_words / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        n_repeated_trigrams / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
