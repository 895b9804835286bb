"""64-bit hashes of words and word runs, computed with numpy one text at a time.

Words are runs of anything but ASCII white space, with A-Z lower-cased and every other
byte kept. ``bytes.lower`` and ``bytes.split`` follow exactly these rules.
"""

from __future__ import annotations

import numpy as np

SLICE_BYTES = 1 << 22
_PERIOD = 1 << 16
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 2**63, _PERIOD, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII characters that are neither letters nor digits.
MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_slice(data: bytes, breaks: np.ndarray, prefix: int | None) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    space = breaks[codes]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(codes))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    counts = ~space[starts[0]:] if prefix is None else ~space[starts[0]:] & (place < prefix)
    terms = _BYTE[codes[starts[0]:]] * _PLACE[place & (_PERIOD - 1)] * counts
    return mix(np.add.reduceat(terms, starts - starts[0]))


def word_hashes(text: str | None, breaks: np.ndarray = SPACE, prefix: int | None = None) -> np.ndarray:
    """One hash per word of the text, in order. NULL and blank texts have none.

    ``breaks`` marks the bytes that part words, and with ``prefix`` only so many bytes of a
    word count.

    Long texts are hashed in slices cut at white space, so memory follows the number of
    words and not the number of characters.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = text.encode("utf-8", "surrogatepass").lower()
    if len(data) <= SLICE_BYTES:
        return _hash_slice(data, breaks, prefix)
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not breaks[data[end]]:
            end += 1
        parts.append(_hash_slice(data[at:end], breaks, prefix))
        at = end
    return np.concatenate(parts)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words, in order of their start."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = mix(total ^ words[k:k + count])
    return total


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``length`` words.

    A text with fewer words has its whole word sequence as its only element; a text
    without words has an empty set.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(length, len(words))))
