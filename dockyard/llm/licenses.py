"""Licence notices in texts, found by MinHash bands and verified by their shingles.

Notices and texts are compared as five-word shingles of lower-cased letters and digits.
Texts are looked at through overlapping windows about twice as long as a notice, so every
notice lies whole in some window.  A window whose smallest hash equals the notice's under
any of the hash functions (each is a band of one row) becomes a candidate.  A notice of
which 80 % of the shingles stand in the window has a similarity of over a third with
it and is missed by all 24 bands about once in 50,000 times.  The share of the notice's shingles that the
window really holds then decides.  A notice of fewer than five words is one shingle and looked up as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockyard.llm.words import Texts, text_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 24

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:"
)
_GNU = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License"
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."

# Notices under which texts are published and clauses that tell licences apart, by SPDX identifier.
# Those of one family differ in more than a fifth of their shingles.
NOTICES = {
    "0BSD": "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS",
    "AGPL-3.0": _GNU.format("Affero General Public License", "3"),
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Artistic-1.0": "The intent of this document is to state the conditions under which a Package may be copied, such that the "
    "Copyright Holder maintains some semblance of artistic control",
    "BSD": _BSD,
    "BSD-2-Clause": "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE",
    "BSD-3-Clause": f"{_BSD} Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    "BSD-3-Clause (names)": "nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC-BY-4.0": _CC.format("Attribution"),
    "CC-BY-4.0 (short)": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0 (work)": _CC.format("Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _CC.format("Attribution-NonCommercial-ShareAlike"),
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-4.0 (work)": _CC.format("Attribution-ShareAlike"),
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
    "to this software to the public domain worldwide.",
    "CC0-1.0 (waiver)": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0 (text)": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "GFDL": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
    "GPL-2.0": _GNU.format("General Public License", "2"),
    "GPL-2.0 (only)": "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 (program)": _GNU.format("General Public License", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General Public License", "3"),
    "LGPL-3.0 (text)": "incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the "
    "additional permissions listed below",
    "MIT": "Released under the MIT License.",
    "MIT (licensed)": "Licensed under the MIT License.",
    "MIT (permission)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software.",
}
# Parts of longer notices, reported only where none of these is found.
PARTS = {"BSD": {"BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause (names)"}, "BSD-3-Clause (names)": {"BSD-3-Clause"}}

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = 32
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)


def shingles(texts: Texts, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every shingle of the texts; signs count as blanks."""
    plain = Texts(_PLAIN[texts.buf], texts.offsets)
    first, hashes = plain.windows(words)
    return plain.text_of_word[first], hashes


def _multipliers() -> np.ndarray:
    return np.random.default_rng(5).integers(1 << 62, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Notices:
    """The notices' shingles and smallest hashes, by the size of window they need."""

    def __init__(self, notices: dict[str, str]):
        self.names = sorted(notices)
        (_, _, texts), = text_slices(pa.array([notices[n] for n in self.names]))
        text, hashes = shingles(texts)
        self.sets = [np.unique(hashes[text == i]) for i in range(len(self.names))]
        self.short: dict[int, list[tuple[int, np.uint64]]] = {}
        for words in range(1, SHINGLE_WORDS):
            text, hashes = shingles(texts, words)
            for i in np.flatnonzero(np.bincount(text, minlength=len(self.names)) == 1).tolist():
                self.short.setdefault(words, []).append((i, hashes[text == i][0]))
        known = {i for found in self.short.values() for i, _ in found}
        if empty := [n for i, n in enumerate(self.names) if not len(self.sets[i]) and i not in known]:
            raise ValueError(f"notices without words: {empty}")
        self.steps: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if len(own):
                self.steps.setdefault(len(own), []).append(i)
        self.by = _multipliers()
        self.least = np.array([[(own * m).min() if len(own) else 0 for own in self.sets] for m in self.by], np.uint64)

    def find(self, texts: Texts, containment: float) -> list[tuple[int, int, float]]:
        """(text, notice, share of its shingles in one window) of every notice found."""
        found: dict[tuple[int, int], float] = {}
        for words, members in self.short.items():
            text, hashes = shingles(texts, words)
            for i, own in members:
                found |= {(t, i): 1.0 for t in text[hashes == own].tolist()}
        text, hashes = shingles(texts)
        # A band can only be met where the notice's smallest shingle stands, so the others need no windows.
        present = np.unique(hashes[np.isin(hashes, np.concatenate(self.sets))])
        candidates = set()
        for m, least in zip(self.by, self.least, strict=True) if len(present) else ():
            values, met = hashes * m, np.isin(least, present * m)
            for step, members in self.steps.items():
                if not met[members].any():
                    continue
                # Blocks of ``step`` shingles; a window is two of them, so that windows overlap by half.
                blocks = np.minimum.reduceat(values, np.arange(0, len(values), step))
                windows = np.minimum(blocks, np.append(blocks[1:], blocks[-1]))
                for i in members:
                    candidates.update((i, step, w) for w in np.flatnonzero(windows == least[i]).tolist())
        for i, step, window in candidates:
            # Words put into a notice make it longer than a block, so it may reach out of the window on either side.
            part = slice(max(0, window - 1) * step, (window + 3) * step)
            held = np.isin(hashes[part], self.sets[i])
            for t in np.unique(text[part][held]).tolist():
                share = len(np.unique(hashes[part][held & (text[part] == t)])) / len(self.sets[i])
                if share >= containment:
                    found[t, i] = max(share, found.get((t, i), 0))
        held = {(t, self.names[i]) for t, i in found}
        return sorted(
            (t, i, share) for (t, i), share in found.items()
            if not any((t, name) in held for name in PARTS.get(self.names[i], ()))
        )


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, *, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, license, containment), one row for each licence notice that a document holds.

    Null and empty texts hold none; a notice that stands several times is reported once with
    its best match; repeated rows are each reported.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        for batch in batches:
            for at, _, texts in text_slices(batch.column("text")):
                rows = known.find(texts, containment)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([at + t for t, _, _ in rows], pa.int64())),
                     pa.array([known.names[i] for _, i, _ in rows], pa.string()),
                     pa.array([share for _, _, share in rows], pa.float64())],
                    ["doc_id", "license", "containment"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, containment double")
