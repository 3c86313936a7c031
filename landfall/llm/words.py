"""Vectorized word tokenization and dictionary encoding for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from landfall.llm.arrays import lengths_to_offsets, mix64, utf8_bytes, utf8_strings

# Lookup table by byte value: true for ASCII letters and digits, and for all non-ASCII bytes.
_IS_WORD_BYTE = np.array([value > 0x7F or chr(value).isalnum() for value in range(256)])

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Odd multipliers for two independent polynomial hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text t spans words bounds[t] to bounds[t + 1].

    `ids` index into `vocabulary`; `starts` and `ends` are offsets into the texts' `utf8_bytes`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]


def tokenize_verbatim(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters. Lowercase A-Z only."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    return Words(*_split_words(data, offsets, _IS_WORD_BYTE[data], offsets))


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into runs of Unicode letters, marks and digits, NFKD-normalized and lowercased.

    In scripts that are written without spaces, each character counts as a word.
    """
    data, offsets = utf8_bytes(texts)
    non_ascii = np.flatnonzero(data > 0x7F)
    char_offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = utf8_strings(data[non_ascii], char_offsets).dictionary_encode()
    widths = np.diff(char_offsets)

    def match_characters(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(characters.dictionary, pattern)
        return matches.to_numpy(zero_copy_only=False)[characters.indices.to_numpy()]

    in_word = _IS_WORD_BYTE[data]
    in_word[non_ascii] = np.repeat(match_characters(_WORD_CHARACTER), widths)
    is_unspaced = match_characters(_UNSPACED_SCRIPT_PATTERN)
    unspaced_starts = non_ascii[char_offsets[:-1][is_unspaced]]
    breaks = np.concatenate(
        [offsets, unspaced_starts, unspaced_starts + widths[is_unspaced]]
    )
    vocabulary, *other_fields = _split_words(data, offsets, in_word, breaks)
    return Words(pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD")), *other_fields)


def _split_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, breaks: np.ndarray
) -> tuple:
    """Return the `Words` fields for the runs of `in_word` bytes, split further at `breaks`."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = utf8_strings(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        starts.searchsorted(offsets),
    )


class RollingHasher:
    """Hashes any word n-gram in constant time, using polynomial prefix sums modulo 2**64."""

    def __init__(self, word_hashes: np.ndarray, variant: int = 0):
        base = _HASH_BASES[variant]
        count = len(word_hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(count, base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(count + 1, pow(base, -1, 1 << 64), np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        range_sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(range_sums * self._unshift[starts])
