"""Statistics of whole texts that the quality model and the quality rules are built on."""

from __future__ import annotations

import numpy as np

from dockyard.llm.words import Texts, mix, span_hashes

SYMBOLS = b"#*$%&|<>"

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".?",
    "comma": b",;:",
    "shout": b"!",
    "symbol": SYMBOLS,
    "bracket": b"()[]{}\"'_=+/\\@~^`-",
}
CLASS_OF = np.full(256, len(_CLASSES), np.int64)  # the rest: blanks and control characters
for _i, _bytes in enumerate(_CLASSES.values()):
    CLASS_OF[list(_bytes)] = _i
CLASS_OF[128:] = len(_CLASSES) + 1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (*(f"{name}_share" for name in _CLASSES), "other_share", "non_ascii_share")
FEATURES = (
    "log_words", "word_length", "symbol_rate", "dup_line_share", "repeat_share", *SHARES,
    "distinct_share", "line_words", "short_word_share", "long_word_share",
)


def duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it stand more than once, and did it stand earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, again


def basic_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Exact counts per text.

    n_words; word_chars: code points in words; n_symbols: characters of #*$%&|<>;
    n_dup_lines: lines with a word that equal an earlier line of the text;
    n_repeat_words: words in three-word windows that stand twice or more in the text.
    """
    buf, n = texts.buf, len(texts)
    starts, _ = texts.spans
    first, grams = texts.windows(3)
    often, _ = duplicates(mix(grams + texts.text_of_word[first].astype(np.uint64)))
    covered = np.zeros(len(starts) + 3, bool)
    for k in range(3):
        covered[first[often] + k] = True

    feeds = np.flatnonzero(buf == 10)
    filled = np.flatnonzero(np.diff(texts.offsets))
    line_starts = np.union1d(feeds + 1, texts.offsets[filled])
    line_starts = line_starts[line_starts < len(buf)]
    # A line ends before its line feed or at the end of its text.
    line_ends = np.concatenate([line_starts[1:], [len(buf)]])[: len(line_starts)]
    line_ends = line_ends - (buf[line_ends - 1] == 10)
    words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[words > 0], line_ends[words > 0]
    line_text = np.searchsorted(texts.offsets, line_starts, "right") - 1
    _, again = duplicates(mix(span_hashes(buf, line_starts, line_ends) + line_text.astype(np.uint64)))
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    return {
        "n_words": texts.n_words,
        "word_chars": texts.per_text(~texts.blank & ((buf & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(symbol[buf]),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.bincount(texts.text_of_word[covered[: len(starts)]], minlength=n),
        "n_lines": np.bincount(line_text, minlength=n),
    }


def features(texts: Texts, counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of FEATURES per text, from all of its bytes; an empty text has zeros."""
    n = len(texts)
    kinds = int(CLASS_OF.max()) + 1
    text_of_byte = np.repeat(np.arange(n) * kinds, np.diff(texts.offsets))
    classes = np.bincount(text_of_byte + CLASS_OF[texts.buf], minlength=n * kinds).reshape(n, kinds)
    starts, ends = texts.spans
    length = ends - starts
    _, again = duplicates(mix(texts.hashes + texts.text_of_word.astype(np.uint64)))
    words = np.maximum(counts["n_words"], 1)
    of = lambda flags: np.bincount(texts.text_of_word[flags], minlength=n) / words
    lines = np.maximum(counts["n_lines"], 1)
    return np.column_stack([
        np.log1p(counts["n_words"]), np.minimum(counts["word_chars"] / words, 50), counts["n_symbols"] / words,
        counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
        classes / np.maximum(np.diff(texts.offsets), 1)[:, None],
        of(~again), np.log1p(counts["n_words"] / lines), of(length <= 3), of(length >= 13),
    ]).astype(np.float64)
