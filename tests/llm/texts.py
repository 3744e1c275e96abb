"""Small documents for the tests: invented words, copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, score double, kept string, n_words string"


def prose(rng: random.Random, n: int) -> str:
    letters = "aeioustrnlmd"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", ".\n", ",", "  "]) for w in words)


def odd_texts() -> list[str | None]:
    """Made-up rows that are easily mishandled."""
    return [None, "", " ", "\n\n \t\n", "one", "two words", "Ünï cödé ß 😀 ١٢", "it's <|endoftext|> a<b 'tis", "x" * 3000,
            "a b " * 2000, "same line here\n" * 9, "\x00\x01 \x1f", "tail\r\nof\x0blines\x0c"]


def corpus(seed: int = 3, n: int = 60) -> list[tuple]:
    """(doc_id, text and columns whose names clash with results): copies, near copies and shared passages."""
    rng = random.Random(seed)
    passage = prose(rng, 70)
    texts: list[str | None] = []
    for i in range(n):
        text = prose(rng, rng.choice([3, 40, 120, 300]))
        if i % 4 == 1:
            text = f"{text} {passage} {prose(rng, 30)}"
        if i % 7 == 2 and texts[-1]:
            text = texts[-1]
        if i % 7 == 3 and texts[-1]:
            words = texts[-1].split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        texts.append(text)
    texts += odd_texts()
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(10 * k + 5, texts[i], "xx", 1.5, "yes", "many") for k, i in enumerate(order)]
