"""Word shingle sets and the prefix-filter signatures used to index them in the Jaccard join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.tasks import list_array

# Minimum document frequencies at which tokens are indexed as pairs and as triples.
CLASS_BOUNDS = (16, 1024)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _extend_hashes(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit hash. The result is order-sensitive."""
    state = (state ^ value) * _MULTIPLIER
    return (state ^ (state >> np.uint64(32))) * _MULTIPLIER


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words yields a
    single shingle of all its words, and a null or blank text yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    hashes = hashes[words.indices.to_numpy()]
    empty_indices = np.flatnonzero(hashes == xxh3_64_intdigest(b""))
    offsets = np.r_[0, np.cumsum(word_lists.value_lengths().to_numpy())]
    offsets = (offsets - np.searchsorted(empty_indices, offsets)).tolist()
    hashes = np.delete(hashes, empty_indices)

    ngram_hashes = [_extend_hashes(np.uint64(0), hashes)]
    for shift in range(1, n_words):
        ngram_hashes.append(_extend_hashes(ngram_hashes[-1][:-1], hashes[shift:]))
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        lookahead = max(min(n_words, end - start) - 1, 0)
        tokens = np.sort(
            ngram_hashes[lookahead][start : end - lookahead].view(np.int64)
        )
        duplicate_indices = np.flatnonzero(tokens[1:] == tokens[:-1])
        sets.append(
            np.delete(tokens, duplicate_indices) if len(duplicate_indices) else tokens
        )
    return sets


def signatures(
    percent: int, sizes: pa.Array, tokens: pa.ListArray, frequencies: pa.ListArray
) -> list[pa.Array]:
    """Compute signatures per set, so that any two sets at least ``percent`` similar share one.

    ``tokens`` holds only tokens shared with other sets, rarest first; ``sizes`` counts all tokens.
    """
    rows = zip(sizes.to_pylist(), tokens, frequencies)
    row_signatures = [
        set_signatures(
            percent, size, shared_tokens.values.to_numpy(), counts.values.to_numpy()
        )
        for size, shared_tokens, counts in rows
    ]
    return [list_array(row_signatures)]


def set_signatures(
    percent: int, size: int, tokens: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Hash the k-token combinations in one set's extended prefix.

    Each token is assigned to class ``k`` = 1, 2 or 3 by frequency, then to a bucket in that class
    by hash. A set that shares no ``k``-token combination from a bucket is missing all but at most
    ``k - 1`` of its tokens. The prefix grows until these mismatches exceed what the threshold allows.

    The bucket count scales with set size to keep the number of combinations linear. A pair is
    matched using the bucketing of its smaller set. If both sets run out of tokens before their
    prefixes are long enough, they fall back to single-token signatures.
    """
    min_match_size = -(-size * percent // 100)
    n_mismatches = len(tokens) - min_match_size + 1
    tokens = tokens.view(np.uint64)
    classes = 1 + np.searchsorted(CLASS_BOUNDS, frequencies, side="right")
    min_bits, max_bits = (
        ((100 - percent) * n // 400).bit_length() for n in (min_match_size, size)
    )
    signature_arrays = [tokens[:0]]
    for bits in range(min_bits, max_bits + 1) if n_mismatches > 0 else ():
        hashed = ((tokens >> np.uint64(16)) % np.uint64(1 << bits)).astype(np.int64)
        buckets = np.where(classes > 1, classes << bits | hashed, 0)
        order = np.argsort(buckets, kind="stable")
        rank_in_bucket = np.arange(len(order)) - np.searchsorted(
            buckets[order], buckets[order]
        )
        mismatch_indices = np.sort(order[rank_in_bucket >= classes[order] - 1])
        if len(mismatch_indices) >= n_mismatches:
            order = order[order <= mismatch_indices[n_mismatches - 1]]
        else:
            signature_arrays.append(_extend_hashes(np.uint64(0), tokens[:n_mismatches]))
        signature_arrays += _hash_combinations(
            tokens[order], buckets[order], classes[order]
        )
    return np.unique(np.concatenate(signature_arrays)).view(np.int64)


def _hash_combinations(
    tokens: np.ndarray, buckets: np.ndarray, classes: np.ndarray
) -> list[np.ndarray]:
    """Hash all k-token combinations within each bucket, where k is the bucket's class."""
    bucket_end = np.searchsorted(buckets, buckets, side="right")
    last_index = np.arange(len(tokens))
    hashes = _extend_hashes(np.uint64(0), tokens)
    results = []
    while len(last_index):
        is_complete = classes[last_index] == len(results) + 1
        results.append(hashes[is_complete])
        last_index = last_index[~is_complete]
        hashes = hashes[~is_complete]
        n_after = bucket_end[last_index] - last_index - 1
        last_index = np.arange(n_after.sum()) + np.repeat(
            bucket_end[last_index] - np.cumsum(n_after), n_after
        )
        hashes = _extend_hashes(np.repeat(hashes, n_after), tokens[last_index])
    return results
