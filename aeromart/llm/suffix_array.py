"""Suffix array construction with the DC3 (skew) algorithm, and repeated substring detection.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction", 2006.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from aeromart.llm.batches import concat_ranges

PREFIXES_PER_STEP = 1 << 12


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a positive integer sequence in lexicographic order."""
    size = len(symbols)
    if size < 3:
        return np.array(
            sorted(range(size), key=lambda i: symbols[i:].tolist()), np.int64
        )
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, size + 1) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at the sample positions (1 and 2 mod 3) and label them by rank. A padding
    # triple may end the first half, so that suffix comparisons never cross into the second half.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    distinct, labels = np.unique(
        pairs[sample] * base + text[sample + 2], return_inverse=True
    )
    # The suffixes of the label sequence have the same order as the sample suffixes.
    sample = sample[
        suffix_array(labels + 1) if len(distinct) < len(labels) else np.argsort(labels)
    ]
    sample = sample[sample < size]
    ranks = np.zeros(size + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge in the non-sample suffixes. Shifting any two suffixes by one or two symbols puts both
    # at sample positions, whose ranks are known.
    def sort_key(starts: np.ndarray, shift: int) -> np.ndarray:
        return (text if shift == 1 else pairs)[starts] * (size + 1) + ranks[
            starts + shift
        ]

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(sort_key(non_sample, 1))]
    positions = np.arange(len(non_sample))
    residues = sample % 3
    for shift in (1, 2):
        positions += np.searchsorted(
            sort_key(sample[residues == shift], shift), sort_key(non_sample, shift)
        )
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of ``length`` bytes starts.

    Suffixes with a common prefix are adjacent in the suffix array, so each is compared only with
    the next. Every text ends with a unique separator, so matches cannot cross text boundaries.
    """
    num_texts = len(offsets) - 1
    symbols = np.insert(
        data.astype(np.int64) + 1, offsets[1:], 257 + np.arange(num_texts)
    )
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    byte_positions = np.full(len(symbols), -1)
    byte_positions[
        concat_ranges(offsets[:-1] + np.arange(num_texts), window_counts)
    ] = concat_ranges(offsets[:-1], window_counts)
    sorted_starts = byte_positions[suffix_array(symbols)]
    sorted_starts = sorted_starts[sorted_starts >= 0]
    is_repeat = np.zeros(len(data), bool)
    for batch_start in range(0, len(sorted_starts) - 1, PREFIXES_PER_STEP):
        starts = sorted_starts[batch_start : batch_start + PREFIXES_PER_STEP + 1]
        prefixes = sliding_window_view(data, length)[starts]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeat[starts[1:][matches_next]] = is_repeat[starts[:-1][matches_next]] = (
            True
        )
    return is_repeat
