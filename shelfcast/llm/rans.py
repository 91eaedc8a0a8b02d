"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol `i` of a block belongs to lane `i % lanes`. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words. A block is laid out as follows, in little-endian order:

    header       "RANS", then four u32 fields: symbol count, lane count, steps between checkpoints,
                 and the CRC-32 of the symbols serialized as u32
    checkpoints  the u64 stream position of each checkpoint, followed by the u64 lane states of each checkpoint
    stream       u32 words
    trailer      the CRC-32 of all preceding bytes, as u32
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from shelfcast.llm import ragged

PRECISION = 20

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TRAILER_BYTES = 4
_MIN_STATE = 1 << 31
_MAX_LANES = 1024
_MAX_STEPS = 512


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to integer frequencies that sum to 2^PRECISION, with at least 1 for every observed symbol."""
    is_observed = counts > 0
    free_slots = (1 << PRECISION) - np.count_nonzero(is_observed)
    if free_slots < 0:
        raise ValueError(f"a frequency table holds at most {1 << PRECISION} symbols")
    frequencies = is_observed + (counts * (free_slots / max(counts.sum(), 1))).astype(
        np.int64
    )
    frequencies[np.argmax(counts)] += (1 << PRECISION) - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes independent blocks using a shared frequency table from `quantize`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = ragged.lengths_to_offsets(frequencies)[:-1].astype(
            np.uint64
        )
        self._symbol_of_slot = ragged.segment_ids(frequencies).astype(
            np.min_scalar_type(len(frequencies))
        )

    def encode(self, symbols: np.ndarray) -> bytes:
        if not len(symbols) or not self._frequencies[symbols].all():
            raise ValueError(
                "a block needs at least one symbol, and only symbols of the frequency table"
            )
        lanes = min(_MAX_LANES, -(-len(symbols) // _MAX_STEPS))
        n_checkpoints = -(-len(symbols) // (lanes * _MAX_STEPS))
        steps = -(-len(symbols) // (lanes * n_checkpoints))
        grid = np.resize(symbols, (n_checkpoints * steps, lanes))

        states = np.full(lanes, _MIN_STATE, np.uint64)
        stream_chunks, n_written, checkpoints = [], 0, []
        for step in reversed(range(len(grid))):
            row = grid[step].astype(np.intp)
            frequencies = self._frequencies[row]
            to_flush = np.flatnonzero(states >= frequencies << (63 - PRECISION))
            stream_chunks.append(states[to_flush].astype("<u4"))
            n_written += len(to_flush)
            states[to_flush] >>= 32
            quotients, remainders = np.divmod(states, frequencies)
            states = (quotients << PRECISION) + remainders + self._first_slots[row]
            if step % steps == 0:
                checkpoints.insert(0, (n_written, states.astype("<u8")))

        body = b"".join(
            [
                struct.pack(
                    _HEADER_FORMAT,
                    _MAGIC,
                    len(symbols),
                    lanes,
                    steps,
                    zlib.crc32(symbols.astype("<u4")),
                ),
                np.array(
                    [n_written - n_remaining for n_remaining, _ in checkpoints], "<u8"
                ),
                *(lane_states for _, lane_states in checkpoints),
                *reversed(stream_chunks),
            ]
        )
        return body + _checksum_trailer(body)

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block into u32 symbols. Decoding is vectorized across all checkpoints."""
        body = block[:-_TRAILER_BYTES]
        if not block.startswith(_MAGIC) or block[-_TRAILER_BYTES:] != _checksum_trailer(
            body
        ):
            raise CorruptBlockError("the block's bytes don't match their checksum")
        _, n_symbols, lanes, steps, checksum = struct.unpack_from(_HEADER_FORMAT, body)
        n_checkpoints = -(-n_symbols // (lanes * steps))
        checkpoints = np.frombuffer(
            body, "<u8", n_checkpoints * (1 + lanes), _HEADER_BYTES
        )
        positions = checkpoints[:n_checkpoints].astype(np.int64)
        states = checkpoints[n_checkpoints:].copy()
        stream = np.append(
            np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes),
            np.uint32(0),
        )

        grid = np.empty((n_checkpoints, steps, lanes), "<u4")
        lane_offsets = lanes * np.arange(n_checkpoints + 1)
        for step in range(steps):
            slots = states & ((1 << PRECISION) - 1)
            row = self._symbol_of_slot[slots.view(np.int64)].astype(np.intp)
            grid[:, step] = row.reshape(n_checkpoints, lanes)
            states = (
                self._frequencies[row] * (states >> PRECISION)
                + slots
                - self._first_slots[row]
            )
            to_refill = np.flatnonzero(states < _MIN_STATE)
            n_read = np.diff(np.searchsorted(to_refill, lane_offsets))
            states[to_refill] = states[to_refill] << 32 | stream.take(
                ragged.concat_ranges(positions, n_read), mode="clip"
            )
            positions += n_read

        symbols = grid.ravel()[:n_symbols]
        if zlib.crc32(symbols) != checksum:
            raise CorruptBlockError("the decoded symbols don't match their checksum")
        return symbols


def _checksum_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")
