"""Synthetic test texts and a reference implementation of word splitting."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

_COMMON_WORDS = "the of and to in is that for with as".split()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, length: int = 80) -> str:
    """Generate sentences of pseudo-words and English stop words, deterministic for each seed."""
    rng, words = random.Random(seed), []
    for position in range(1, length + 1):
        pseudo_word = "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3)
        )
        word = rng.choice(_COMMON_WORDS) if position % 3 == 1 else pseudo_word
        words.append(word + "." if position % 11 == 0 or position == length else word)
    return " ".join(words)


# Covers delimiting and non-delimiting whitespace, non-ASCII characters, and null or empty text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n Two\twords \r\n",
    "no break and\x1cno\x85split\x00here",
    "ÉCOLE École ΟΔΟΣ İstanbul Straße é ́x 😀😀 漢字かな 1234567 it's",
]
