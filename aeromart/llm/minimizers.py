"""Minimizer-based grouping of text suffixes, so that suffixes with a common prefix share a key.

A *window* is the first ``window_size`` bytes of a suffix. Its *minimizer*, stored as ``anchor``, is
the smallest hash among its ``num_ngrams`` overlapping n-grams, so equal windows have equal
minimizers (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison",
2004). Adjacent windows usually share a minimizer, and such a run is emitted as one text *segment*.
"""

import numpy as np
import pyarrow as pa

from aeromart.llm.batches import (
    HASH_CHUNK_BYTES,
    flatten_to_bytes,
    ngram_hashes,
    to_list_array,
    subdivide_offsets,
)

SEGMENTS_SCHEMA = "array<struct<anchor long, start int, size int, echoes boolean>>"


def split_into_segments(texts: pa.Array, window_size: int, num_ngrams: int) -> pa.Array:
    """Split each text into segments that together contain each of its windows exactly once.

    ``echoes`` is true if the minimizer repeats within the segment, in which case the segment may
    contain duplicate windows.
    """
    data, offsets = flatten_to_bytes(texts)
    run_starts, minimizers, repeats = _find_anchor_runs(data, window_size, num_ngrams)
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    boundaries = subdivide_offsets(
        np.unique(np.concatenate([run_starts, offsets, start_limits])), num_ngrams
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_idx]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    text_idx = text_idx[in_bounds]
    fields = {
        "anchor": minimizers[np.searchsorted(run_starts, starts, side="right") - 1],
        "start": (starts - offsets[text_idx]).astype(np.int32),
        "size": (stops - starts + window_size - 1).astype(np.int32),
        "echoes": np.searchsorted(repeats, stops)
        > np.searchsorted(repeats, starts, side="right"),
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(segments, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def _find_anchor_runs(
    data: np.ndarray, window_size: int, num_ngrams: int
) -> list[np.ndarray]:
    """Find runs of consecutive windows that share a minimizer.

    Return the run start offsets, each run's minimizer, and the offsets of windows whose last n-gram
    repeats the previous window's minimizer.
    """
    batch_results = [[np.empty(0, np.int64)] * 3]
    for start in range(0, len(data) - window_size + 1, HASH_CHUNK_BYTES):
        hashes = ngram_hashes(
            data[start : start + HASH_CHUNK_BYTES + window_size - 1],
            window_size - num_ngrams + 1,
        )
        rolling_min, span = hashes, 1
        while span < num_ngrams:
            step = min(span, num_ngrams - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        run_starts = np.append(
            0, 1 + np.flatnonzero(rolling_min[1:] != rolling_min[:-1])
        )
        repeats = 1 + np.flatnonzero(hashes[num_ngrams:] == rolling_min[:-1])
        batch_results.append(
            [
                start + run_starts,
                rolling_min[run_starts].view(np.int64),
                start + repeats,
            ]
        )
    return [np.concatenate(arrays) for arrays in zip(*batch_results, strict=True)]
