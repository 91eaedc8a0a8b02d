"""Estimate the code length of a string in bits under a uniform random model and a letter bigram model."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from math import log2

_HEX_PATTERN = r"(?=.*[A-Fa-f])(?=.*[0-9])(?:[0-9a-f-]+|[0-9A-F-]+)"
_CHAR_CLASS_SIZES = {
    "[a-z]": 26,
    "[A-Z]": 26,
    "[0-9]": 10,
    "[+/_=-]": 2,
    "[^A-Za-z0-9+/_=-]": 30,
}
_MIN_ALPHABET_SIZE = 10
_PIECE_PATTERN = r"(?s)(?P<word>[A-Z]?[a-z]+|[A-Z]+(?![a-z]))|(?P<number>[0-9]+)|(?P<symbol>[!#-&*+;-@\\^`|~])|."

# Bit costs for a word or number directly following another, a word of one or two letters, a symbol that rarely
# appears among words, and any other character (separators, brackets and non-ASCII letters).
_BOUNDARY_BITS = 4
_STUB_BITS = 2
_SYMBOL_BITS = 10
_OTHER_BITS = 3
# Weight of the unigram prior, in pseudocounts, used to smooth the bigram probabilities.
_SMOOTHING = 8


def random_entropy_bits(string: str) -> float:
    """Return the entropy of a random string with the same length and character classes as `string`."""
    alphabet_size = sum(
        size
        for char_class, size in _CHAR_CLASS_SIZES.items()
        if re.search(char_class, string)
    )
    return len(string) * log2(
        16
        if re.fullmatch(_HEX_PATTERN, string)
        else max(alphabet_size, _MIN_ALPHABET_SIZE)
    )


def count_letter_ngrams(text: str) -> Counter[str]:
    """Count letter unigrams and bigrams over the distinct words in `text`. Each word is prefixed with a space."""
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])", text)
    }
    joined_words = "".join(f" {word}" for word in words)
    return Counter(joined_words) + Counter(map("".join, pairwise(joined_words)))


def bigram_code_bits(string: str, counts: Counter[str]) -> float:
    """Return the code length of `string` under a letter bigram model, given `counts` from `count_letter_ngrams`."""
    n_letters = (
        sum(count for ngram, count in counts.items() if len(ngram) == 1) - counts[" "]
    )

    def letter_bits(previous: str, letter: str) -> float:
        unigram_prob = (counts[letter] + 1) / (n_letters + 26)
        return -log2(
            (counts[previous + letter] + _SMOOTHING * unigram_prob)
            / (counts[previous] + _SMOOTHING)
        )

    bits, prev_is_alnum = 0.0, False
    for token in re.finditer(_PIECE_PATTERN, string):
        if word := token["word"]:
            bits += sum(
                letter_bits(*bigram) for bigram in pairwise(f" {word.lower()}")
            ) + _STUB_BITS * (len(word) < 3)
        elif token["number"]:
            bits += random_entropy_bits(token[0])
        else:
            bits += _SYMBOL_BITS if token["symbol"] else _OTHER_BITS
        is_alnum = token.lastgroup in ("word", "number")
        bits += _BOUNDARY_BITS * (prev_is_alnum and is_alnum)
        prev_is_alnum = is_alnum
    return bits
