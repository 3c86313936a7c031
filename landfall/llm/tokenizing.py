"""Tokenization with the `tokenizers` library, cached to avoid re-encoding repeated words.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across a split.
A text can therefore be split wherever that regex is guaranteed to split, and concatenating the ids
of the pieces gives exactly the ids of the text. Most pieces repeat, so their ids are cached.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from landfall.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    utf8_bytes,
    utf8_strings,
)

# The cache has a fixed number of slots, each holding one piece of limited byte and token length.
MEMO_SLOTS = 1 << 20
_KEY_BYTES, _SLOT_IDS = 24, 12

# A word of Latin or basic Cyrillic letters, which the pre-tokenizer regex never splits.
_SINGLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"
# Byte-level BPE alphabet: printable bytes map to themselves, the rest to U+0100 and up.
_UNPRINTABLE = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_TO_UNICODE = dict(enumerate(range(256))) | dict(zip(_UNPRINTABLE, count(0x100)))

# Byte classes as bit flags. A byte is visible if it cannot start a whitespace character; the four
# excluded values are the UTF-8 lead bytes of non-ASCII whitespace.
_LETTER = 1
_NON_LETTER = 2
_BLANK = 4
_VISIBLE = 8
_BYTE_CLASSES = np.array(
    [
        (value < 0x80) * (_LETTER if chr(value).isalpha() else _NON_LETTER)
        + (value in b" \n") * _BLANK
        + (value > 0x20 and value not in (0xC2, 0xE1, 0xE2, 0xE3)) * _VISIBLE
        for value in range(256)
    ],
    np.uint8,
)


class TextEncoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    `tokenizer_json` is a serialized tokenizer; its truncation and padding are disabled. Texts are
    pre-split only if the tokenizer is plain byte-level BPE.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._may_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added_tokens = [token.content for token in added_tokens.values()]
        self._memo = _TokenCache(
            np.min_scalar_type(max([self._tokenizer.get_vocab_size(), *added_tokens]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, offsets = utf8_bytes(texts)
        split_offsets = self._cuts(texts, data, offsets)
        pieces = utf8_strings(data, split_offsets).dictionary_encode()
        keys = _keys(pieces.dictionary)
        cached_ids, lengths = self._memo.recall(keys)
        starts = np.arange(len(keys)) * _SLOT_IDS
        misses = np.flatnonzero(lengths == 0)

        encoded = list(self._ask_tokenizer(pieces.dictionary.take(misses)))
        new_ids = np.fromiter(chain.from_iterable(encoded), cached_ids.dtype)
        lengths[misses] = list(map(len, encoded))
        starts[misses] = cached_ids.size + lengths_to_offsets(lengths[misses])[:-1]
        self._memo.remember(keys[misses], new_ids, lengths[misses])

        indices = pieces.indices.to_numpy().astype(np.intp)
        ids = np.append(cached_ids, new_ids)[
            concat_ranges(starts[indices], lengths[indices])
        ]
        return (
            ids,
            lengths_to_offsets(lengths[indices])[split_offsets.searchsorted(offsets)],
        )

    def _ask_tokenizer(self, pieces: pa.Array) -> Iterator[list[int]]:
        """Yield the token ids of each piece. Single words skip pre-tokenization."""
        is_word = pc.match_substring_regex(pieces, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & ~self._holds_added_token(pieces) & self._may_cut
        tokenize_word = self._tokenizer.model.tokenize
        for piece, is_single_word in zip(
            pieces.to_numpy(zero_copy_only=False), is_word.tolist()
        ):
            if is_single_word:
                byte_level_word = (
                    piece.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
                yield [token.id for token in tokenize_word(byte_level_word)]
            else:
                yield self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        texts, found = texts.fill_null(""), np.zeros(len(texts), bool)
        for token in self._added_tokens:
            found |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return found

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            byte_classes = _BYTE_CLASSES[data]
            current_class = byte_classes[:-1]
            next_class = byte_classes[1:]
            is_word_end = (current_class & _LETTER > 0) & (next_class & _NON_LETTER > 0)
            # The last whitespace before a visible character starts a token; a newline also ends it.
            is_last_space = (current_class & _BLANK > 0) & (next_class & _VISIBLE > 0)
            is_boundary[1:-1] = is_word_end | is_last_space & (data[:-1] == ord("\n"))
            is_boundary[:-2] |= is_last_space
            # Added tokens are matched before pre-tokenization, so texts with one must not be split.
            for row in np.flatnonzero(self._holds_added_token(texts)):
                is_boundary[offsets[row] : offsets[row + 1]] = False
            # Reset each text's last byte, since its lookahead above crossed into the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


def _keys(pieces: pa.Array) -> np.ndarray:
    """Build cache keys as uint64 rows: each piece's leading bytes, then one length byte."""
    data, offsets = utf8_bytes(pieces)
    keys = _padded_rows(data, np.diff(offsets), _KEY_BYTES)
    keys[:, -1] = np.minimum(np.diff(offsets), _KEY_BYTES)
    return keys.view(np.uint64)


def _padded_rows(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Convert consecutive runs of values to rows, truncated or zero-padded to `width`."""
    windows = sliding_window_view(np.pad(values, (0, width)), width)
    return windows[lengths_to_offsets(lengths)[:-1]] * (
        np.arange(width) < lengths[:, None]
    )


class _TokenCache:
    """Direct-mapped cache of token ids by piece. A collision evicts the existing entry."""

    def __init__(self, id_type: np.dtype):
        self._keys = np.zeros((MEMO_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((MEMO_SLOTS, _SLOT_IDS), id_type)
        self._lengths = np.zeros(MEMO_SLOTS, np.uint8)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of ids per key and the number of valid ids in it (0 on a cache miss)."""
        slots = self._slots(keys)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        return self._ids.take(slots, axis=0), self._lengths[slots] * is_hit.astype(
            np.int64
        )

    def remember(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Cache the pieces whose full text fits in a key and whose ids fit in a slot."""
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (lengths <= _SLOT_IDS)
        )
        slots, first_indices = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        selected = cacheable[first_indices]
        self._keys[slots], self._lengths[slots] = keys[selected], lengths[selected]
        self._ids[slots] = _padded_rows(ids, lengths, _SLOT_IDS)[selected]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = reduce(lambda acc, part: mix64(acc + part), keys.T, np.uint64(0))
        return (hashes % np.uint64(len(self._keys))).astype(np.intp)
