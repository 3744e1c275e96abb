"""Token ids of whole texts under tokenizers that drop white space.

Such a tokenizer encodes every blank-separated word alone, whatever stands around it, so a
worker encodes each distinct word once and looks the others up by hash.  Words of plain
ASCII letters, digits and signs are first cut and lower-cased as the tokenizer would do
it, for all texts of a slice at once; their pieces go straight to the tokenizer's own model.
All other words (accents, apostrophes, special strings) take the tokenizer's pattern or
the whole tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from dockyard.llm.words import Texts, span_hashes

REMEMBERED = 4_000_000
CHUNK = 2000
PLAIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_letters = np.zeros(256, bool)
_letters[[*range(65, 91), *range(97, 123)]] = True
_KIND = np.full(256, 3, np.uint8)  # a sign
_KIND[_letters] = 1
_KIND[48:58] = 2  # each digit is a piece of its own
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes that keep a word from being cut here: not ASCII, control characters, the apostrophe, and < of special strings.
_ODD = np.ones(256, bool)
_ODD[0x20:0x7F] = False
_ODD[0x09:0x0E] = False
_ODD[[ord("'"), ord("<")]] = True


def byte_letters() -> dict[int, int]:
    """How byte-level models write the 256 bytes: visible Latin-1 characters stay, the others follow from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden) if b != 32}  # pieces hold no blank; it stands between them


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file's path; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def drops_white_space(path: str) -> bool:
    """Whether the file's tokenizer lower-cases, cuts words by the known pattern and closes them with a suffix."""
    if not path.endswith(".json"):
        return False
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    first = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    steps = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
    return (
        first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))
        and first["pattern"].get("Regex") == PLAIN_PATTERN
        and steps == ["NFC", "Replace", "Lowercase"]
        and bool(spec["model"].get("end_of_word_suffix"))
    )


class IdMemory:
    """Token ids of up to about ``most`` distinct units, found by their 64-bit hashes."""

    def __init__(self, most: int = REMEMBERED):
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def entries(self, hashes: np.ndarray, learn: Callable[[np.ndarray], list[np.ndarray]]) -> np.ndarray:
        """The entry of each unit; ``learn`` gives the ids of the units at the positions it gets."""
        keys, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most + (1 << 20):
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inner = place < len(self.keys)
        known[inner] = self.keys[place[inner]] == keys[inner]
        if not known.all():
            self._remember(keys[~known], learn(where[~known]))
            place = np.searchsorted(self.keys, keys)
        return place[inverse]

    def _remember(self, keys: np.ndarray, ids: list[np.ndarray]) -> None:
        new = np.concatenate(ids)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        while self.used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool), np.uint32)])
        self.pool[self.used : self.used + len(new)] = new
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.keys = np.insert(self.keys, at, keys)
        self.used += len(new)

    def before(self, entry: np.ndarray) -> np.ndarray:
        """Number of ids before each unit, and of all of them at the end."""
        return np.append(0, np.cumsum(self.count[entry]))

    def ids(self, entry: np.ndarray) -> np.ndarray:
        """The ids of all units, back to back."""
        total = self.before(entry)
        return self.pool[np.repeat(self.first[entry] - total[:-1], self.count[entry]) + np.arange(total[-1])]


class WordIds:
    """Encodes slices of texts, each distinct word once."""

    def __init__(self, path: str):
        if not drops_white_space(path):
            raise ValueError(f"{path} is not a tokenizer that encodes each word alone")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.full = Tokenizer.from_file(path)
        self.model = Tokenizer.from_str(json.dumps(
            spec | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
        ))
        self.pattern, self.letters = regex.compile(PLAIN_PATTERN), byte_letters()
        suffix, vocabulary = spec["model"]["end_of_word_suffix"], spec["model"]["vocab"]
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.memory = IdMemory()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts back to back, offsets): text i has ids[offsets[i]:offsets[i + 1]]."""
        at, entry = self._units(texts)
        return self.memory.ids(entry), self.memory.before(entry)[np.searchsorted(at, texts.offsets)]

    def count_ids(self, texts: Texts) -> np.ndarray:
        """Number of ids of each text."""
        at, entry = self._units(texts)
        return np.diff(self.memory.before(entry)[np.searchsorted(at, texts.offsets)])

    def _units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Start of each unit (a piece or an odd word) and its remembered entry."""
        buf, (starts, ends) = texts.buf, texts.spans
        if not len(starts):
            return starts, starts
        odd = np.zeros(len(starts), bool)
        odd[np.searchsorted(starts, np.flatnonzero(_ODD[buf]), "right") - 1] = True
        kind = _KIND[buf]
        cut = np.zeros(len(buf), bool)
        cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
        cut &= ~texts.blank
        inside = np.zeros(len(buf) + 1, np.int8)
        inside[starts[odd]] = 1
        inside[ends[odd]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
        cut &= ~inside
        cut[starts] = True
        at = np.flatnonzero(cut)
        word = np.searchsorted(starts, at, "right") - 1
        end = np.minimum(np.append(at[1:], len(buf)), ends[word])
        same_case = np.where(inside, buf, _LOWER[buf])

        def learn(where: np.ndarray) -> list[np.ndarray]:
            data = same_case.tobytes()
            units = [data[a:b] for a, b in zip(at[where].tolist(), end[where].tolist(), strict=True)]
            return self._learn(units, odd[word[where]])

        return at, self.memory.entries(span_hashes(same_case, at, end), learn)

    def _learn(self, units: list[bytes], odd: np.ndarray) -> list[np.ndarray]:
        pieces: list[list[str] | None] = [None if o else [u.decode("ascii")] for u, o in zip(units, odd.tolist(), strict=True)]
        for i in np.flatnonzero(odd).tolist():
            text = units[i].decode()
            # Composed Latin letters: lower-casing and the pattern are the tokenizer's only other steps.
            if text.isprintable() and max(text) < "ɐ" and "<|" not in text:
                found = self.pattern.findall("".join(map(str.lower, text)))
                pieces[i] = [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in found]
        ids: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(units)
        others = [i for i, x in enumerate(pieces) if x is None]
        plain = [i for i, x in enumerate(pieces) if x is not None]
        for at in range(0, len(plain), CHUNK):
            part = plain[at : at + CHUNK]
            joined = " ".join([p for i in part for p in pieces[i]])
            found = np.array(self.model.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            closed = np.append(0, np.flatnonzero(self.closes[found]) + 1)
            cuts = np.cumsum([0, *(len(pieces[i]) for i in part)])
            if len(closed) != cuts[-1] + 1:  # a piece without a closing id can't be told from the next
                others += part
                continue
            cuts = closed[cuts].tolist()
            for i, a, b in zip(part, cuts[:-1], cuts[1:], strict=True):
                ids[i] = found[a:b]
        for at in range(0, len(others), CHUNK):
            part = others[at : at + CHUNK]
            found = self.full.encode_batch_fast([units[i].decode() for i in part], add_special_tokens=False)
            for i, e in zip(part, found, strict=True):
                ids[i] = np.array(e.ids, np.uint32)
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One per Python worker, kept over its tasks."""
    return WordIds(path)
