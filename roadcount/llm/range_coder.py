"""Range asymmetric numeral systems for arrays of token ids.

One frequency table is shared by many blocks. Within a block, neighbouring ids go to
different coders (lanes) that write to one stream, so numpy codes thousands of ids at a
time. Blocks do not depend on each other: each starts from its own checkpoint, which
holds the lanes' states, and carries a checksum of its ids.

A lane's state stays between 2**31 and 2**63. Coding an id of frequency f that begins
at b in the table turns the state x into (x // f) * 2**20 + b + x % f, after the low 32
bits of x were written if the result would grow too large; decoding does the reverse.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 4096
BLOCK_IDS = 1 << 19
BITS = 20
_TOTAL = 1 << BITS
_LOWEST = np.uint64(1 << 31)
_U = np.uint64


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order and their frequencies, at least 1 each, with sum 2**20."""
    counts = np.bincount(ids)  # ids come from a vocabulary, so the greatest is small enough
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    if len(symbols) > _TOTAL // 2:
        raise ValueError(f"more than {_TOTAL // 2} different ids in one table")
    shares = 1 + counts * (_TOTAL - len(symbols)) // max(1, len(ids))
    if len(symbols):
        shares[np.argmax(counts)] += _TOTAL - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_block(places: np.ndarray, freqs: np.ndarray) -> tuple[bytes, bytes]:
    """The checkpoint and the stream for ids given as places in the table."""
    freqs = freqs.astype(np.uint64)
    begins = np.cumsum(freqs) - freqs
    states = np.full(LANES, _LOWEST)
    written = []
    for start in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        step = places[start : start + LANES]
        f, x = freqs[step], states[: len(step)]
        full = x >= f << _U(63 - BITS)
        written.append(x[full].astype("<u4"))
        x = np.where(full, x >> _U(32), x)
        quotient = x // f
        states[: len(step)] = (quotient << _U(BITS)) + begins[step] + (x - quotient * f)
    return states.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(written))


def decode_block(count: int, checkpoint: bytes, stream: bytes, freqs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``count`` places in the table. ``places`` is the table spread out: 2**20 entries."""
    freqs = freqs.astype(np.uint64)
    begins = np.cumsum(freqs) - freqs
    states, words, at = np.frombuffer(checkpoint, "<u8").copy(), np.frombuffer(stream, "<u4"), 0
    found = np.empty(count, np.uint32)
    for start in range(0, count, LANES):
        x = states[: min(LANES, count - start)]
        slot = x & _U(_TOTAL - 1)
        step = places[slot]
        found[start : start + LANES] = step
        x = freqs[step] * (x >> _U(BITS)) + slot - begins[step]
        short = np.flatnonzero(x < _LOWEST)
        x[short] = (x[short] << _U(32)) | words[at : at + len(short)]
        at += len(short)
        states[: len(x)] = x
    if at != len(words) or (states != _LOWEST).any():
        raise ValueError("a block of token ids is damaged")
    return found


def encode(ids: np.ndarray) -> dict:
    """``ids`` as a frequency table and blocks, ready for a row of a file."""
    symbols, freqs = frequency_table(ids)
    places = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
    places[symbols] = np.arange(len(symbols))
    blocks = []
    for start in range(0, len(ids), BLOCK_IDS):
        own = ids[start : start + BLOCK_IDS].astype("<u4")
        checkpoint, stream = encode_block(places[own], freqs)
        blocks.append({"n_ids": len(own), "checkpoint": checkpoint, "stream": stream, "crc32": zlib.crc32(own.tobytes())})
    return {"symbols": symbols.astype("<u4").tobytes(), "freqs": freqs.astype("<u4").tobytes(), "blocks": blocks}


def decode(coded: dict) -> np.ndarray:
    """The ids that ``encode`` was given. Raises ``ValueError`` where a checksum fails."""
    symbols, freqs = np.frombuffer(coded["symbols"], "<u4"), np.frombuffer(coded["freqs"], "<u4")
    places = np.repeat(np.arange(len(symbols), dtype=np.uint32), freqs)
    found = [np.zeros(0, np.uint32)]
    for block in coded["blocks"]:
        ids = symbols[decode_block(block["n_ids"], block["checkpoint"], block["stream"], freqs, places)].astype("<u4")
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids fails its checksum")
        found.append(ids)
    return np.concatenate(found)
