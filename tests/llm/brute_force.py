"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
from collections import Counter

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str, length: int) -> list[str]:
    words = WORD_PATTERN.findall(text)
    return (
        [
            " ".join(words[i : i + length])
            for i in range(max(len(words) - length + 1, 1))
        ]
        if words
        else []
    )


def simhash(terms: list[str], weights: list[int]) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the weighted terms."""
    hashes = np.array(
        [xxhash.xxh64_intdigest(term, seed=42) for term in terms], np.uint64
    )
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(
        int
    )
    return sum(
        1 << bit
        for bit, weighted_sum in enumerate(np.array(weights, int) @ (2 * bits - 1))
        if weighted_sum > 0
    )


def shingle_fingerprint(text: str | None) -> int:
    terms = shingles((text or "").translate(_LOWER), 3)
    return simhash(terms, [1] * len(terms))


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def connected_components(fingerprints: list[int], radius: int) -> list[frozenset[int]]:
    """Return each fingerprint's connected component as a set of indices."""
    components = [frozenset([i]) for i in range(len(fingerprints))]
    for i, left in enumerate(fingerprints):
        for j, right in enumerate(fingerprints[:i]):
            if hamming_distance(left, right) <= radius and j not in components[i]:
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    return components


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, value: str) -> bool:
    digits = [
        int(character) for character in reversed(value) if character in string.digits
    ]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
