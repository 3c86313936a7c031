"""Static range asymmetric numeral system (rANS) codec for blocks of token ids (Duda, 2013).

A block's ids are assigned round-robin to lanes. Each lane is a 64-bit coder state, and all lanes
share one stream of 32-bit words (Giesen, "Interleaved Entropy Coders", 2014), so one vectorized
operation advances them all. Periodic checkpoints store the states and the stream offset, so the
segment after each checkpoint can be decoded and verified independently.

Block layout (all fields little-endian):

    header       magic, frequency table checksum, id count, lane count, ids per segment
    checkpoints  per segment: word offset, CRC-32 of its ids, the state of every lane
    words        the shared stream
    trailer      CRC-32 of all preceding bytes
"""

import struct
import zlib
from functools import cached_property

import numpy as np

LANES = 2048
STEPS_PER_CHECKPOINT = 256

_MAGIC = b"rAN1"
_HEADER, _TRAILER = "<4sIQII", "<I"
_HEADER_SIZE = struct.calcsize(_HEADER)
_TRAILER_SIZE = struct.calcsize(_TRAILER)
# Renormalization keeps each state between 2**31 and 2**63 by writing or reading one word at a time.
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


class FrequencyTable:
    """Token frequencies quantized to 2**bits slots. All blocks of a corpus share one table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        num_slots = int(self.frequencies.sum())
        if num_slots.bit_count() != 1:
            raise ValueError("The frequencies must add up to a power of two")
        self.bits = np.uint64(num_slots.bit_length() - 1)
        self.checksum = zlib.crc32(self.frequencies.astype("<u4"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to `counts`, with at least one for every observed id."""
        num_slots = 16 << len(counts).bit_length()
        is_observed = counts > 0
        probabilities = counts / max(counts.sum(), 1)
        frequencies = is_observed + (
            probabilities * (num_slots - is_observed.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def _checkpoint_type(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<i8"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def encode_block(
    ids: np.ndarray,
    table: FrequencyTable,
    num_lanes: int = LANES,
    steps: int = STEPS_PER_CHECKPOINT,
) -> bytes:
    """Encode token ids as one block, with a checkpoint every `steps` ids per lane."""
    ids = ids.astype("<u4")
    num_lanes = max(1, min(num_lanes, len(ids) // steps))
    segment_size = num_lanes * steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_type(num_lanes))
    states = np.full(num_lanes, _STATE_LOWER_BOUND)
    renorm_shift = np.uint64(63) - table.bits
    words, words_written = [], 0

    # rANS is last-in, first-out, so encode in reverse to let the decoder run forwards.
    for offset in reversed(range(0, len(ids), num_lanes)):
        symbols = ids[offset : offset + num_lanes].astype(np.intp)
        frequencies = table.frequencies[symbols]
        active = states[: len(symbols)]
        if not frequencies.all():
            raise ValueError("An id has no slot in the frequency table")
        overflow = np.flatnonzero(active >> renorm_shift >= frequencies)
        words.append(active[overflow].astype("<u4").tobytes())
        words_written += len(overflow)
        active[overflow] >>= _WORD_BITS
        quotients, remainders = np.divmod(active, frequencies)
        active[:] = (quotients << table.bits) + remainders + table.first_slots[symbols]
        if offset % segment_size == 0:
            checksum = zlib.crc32(ids[offset : offset + segment_size])
            checkpoints[offset // segment_size] = (-words_written, checksum, states)

    checkpoints["word"] += words_written
    header = struct.pack(
        _HEADER, _MAGIC, table.checksum, len(ids), num_lanes, segment_size
    )
    body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
    return body + struct.pack(_TRAILER, zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return a block's token ids in [start, stop), decoding only the segments that contain them.

    Raises ValueError if the block is corrupt or was encoded with a different frequency table.
    """
    body = memoryview(block)[:-_TRAILER_SIZE]
    trailer = block[-_TRAILER_SIZE:]
    if not block.startswith(_MAGIC) or trailer != struct.pack(
        _TRAILER, zlib.crc32(body)
    ):
        raise ValueError("A block of token ids is damaged")
    _, table_checksum, num_ids, num_lanes, segment_size = struct.unpack_from(
        _HEADER, body
    )
    if table_checksum != table.checksum:
        raise ValueError("A block of token ids was coded with another frequency table")
    checkpoints = np.frombuffer(
        body, _checkpoint_type(num_lanes), -(-num_ids // segment_size), _HEADER_SIZE
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_SIZE + checkpoints.nbytes)

    stop = num_ids if stop is None else min(stop, num_ids)
    ids = np.empty(num_ids, "<u4")
    for offset in range(start - start % segment_size, stop, segment_size):
        _decode_from_checkpoint(
            checkpoints[offset // segment_size],
            words,
            table,
            ids[offset : offset + segment_size],
        )
    return ids[start:stop]


def _decode_from_checkpoint(
    checkpoint: np.void, words: np.ndarray, table: FrequencyTable, out: np.ndarray
) -> None:
    states = checkpoint["states"].copy()
    cursor = int(checkpoint["word"])
    slot_mask = np.uint64(len(table.owners) - 1)
    for offset in range(0, len(out), len(states)):
        active = states[: len(out) - offset]
        slots = active & slot_mask
        symbols = table.owners[slots.view(np.int64)].astype(np.intp)
        out[offset : offset + len(active)] = symbols
        slot_offsets = slots - table.first_slots[symbols]
        active[:] = table.frequencies[symbols] * (active >> table.bits) + slot_offsets
        underflow = np.flatnonzero(active < _STATE_LOWER_BOUND)
        active[underflow] = (
            active[underflow] << _WORD_BITS | words[cursor : cursor + len(underflow)]
        )
        cursor += len(underflow)
    if zlib.crc32(out) != checkpoint["checksum"]:
        raise ValueError("Decoded token ids do not match their checksum")
