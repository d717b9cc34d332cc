"""Keys that any two similar sets share, for sets given as sorted 64-bit hashes.

Two sets whose Jaccard similarity is at least 0.8 differ in at most a ninth of
their summed sizes. So if the hash space is cut into more parts than that, the
two sets agree in at least one whole part. A set's keys are the hashes of its
parts. The number of parts belongs to a band of sizes, and a set gives keys for
its own band and for the one below, where its smaller partners may be.

A part without elements says nothing and gives no key. A set with so many
empty parts that a match might be lost, and every small set, also gives its
first elements as keys: two similar sets share one of these as well.
"""

from __future__ import annotations

import numpy as np

from flightdeck.llm.words import mix

SIMILAR = 80  # per cent
SMALLEST_BAND = 40
BAND_RATIO = 1.25
SPARE_PARTS = 1.08


def similar(common: np.ndarray | int, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of these sizes with `common` shared elements are similar."""
    return 100 * common >= SIMILAR * (left + right - common)


def band_of(size: int) -> int:
    """Band of a set's size; -1 for small sets."""
    band = -1
    while size >= band_start(band + 1):
        band += 1
    return band


def band_start(band: int) -> int:
    return int(np.ceil(SMALLEST_BAND * BAND_RATIO ** band))


def parts_in(band: int) -> int:
    return int(band_start(band + 1) / 4 * SPARE_PARTS) + 3


def _first_elements(elements: np.ndarray, tag: int) -> np.ndarray:
    needed = -(-SIMILAR * len(elements) // 100)
    return mix(elements[:len(elements) - needed + 1] ^ np.uint64(2 * tag + 1))


def set_keys(elements: np.ndarray) -> np.ndarray:
    """The keys of one set; none for an empty set."""
    size = len(elements)
    if not size:
        return elements
    band = band_of(size)
    keys = []
    if size <= SMALLEST_BAND * BAND_RATIO:
        keys.append(_first_elements(elements, 0))
    for own in {band, band - 1} - {-1, -2}:
        parts = parts_in(own)
        part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(elements), begin)
        keys.append(mix(sums + mix(part[begin] + np.uint64(own << 40))))
        differences = size // 4 if own == band else 2 * size // 9
        if parts - differences <= parts - len(begin):
            keys.append(_first_elements(elements, own + 1))
    return np.concatenate(keys)
