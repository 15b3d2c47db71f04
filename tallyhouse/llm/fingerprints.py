"""Document fingerprints based on polynomial prefix hashes.

Entry ``i`` of a text's prefix array is the sum of ``(code point + 1) * BASE ** position`` over its
first ``i`` code points, modulo each of two primes. Two entries give the hash of any span, so spans
are compared in constant time, and a binary search finds the longest common extension. The collision
probability is about 1 in 2 ** 62; the hash is not secure against adversarial input.

A fingerprint stores the text's length and its prefix hashes at evenly spaced checkpoints, measured
from both ends. It supports the same comparisons at checkpoint granularity.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.tasks import map_columns

CHECKPOINT_BITS = 5

_HASH_BLOCK_SIZE = 2**14
# Two primes below 2 ** 31, each paired with a base that is a primitive root modulo that prime.
_PRIMES = np.array([[2_147_483_647], [2_147_483_629]], np.int64)
_BASES = np.array([[950_706_376], [1_234_567_901]], np.int64)


def with_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace text columns with their fingerprints; ``columns`` maps input to output names.

    A fingerprint covers the full text with at most ``2 ** CHECKPOINT_BITS`` checkpoints from each
    end. Equal texts have equal fingerprints, and null is treated as empty. Rows are independent.
    Other columns pass through unless they share a name with an output column.
    """

    def compute_fingerprints(*texts: pa.Array) -> list[list[str]]:
        hasher = PrefixHasher()
        return [
            [hasher.fingerprint(text or "") for text in column.to_pylist()]
            for column in texts
        ]

    output_schema = ", ".join(f"`{name}` string" for name in columns.values())
    return map_columns(df, list(columns), compute_fingerprints, output_schema)


def with_fingerprint_similarity(
    df: DataFrame, fingerprint: str, other_columns: Mapping[str, str]
) -> DataFrame:
    """Compute :func:`fingerprint_similarity` between ``fingerprint`` and each of ``other_columns``.

    Each score column is added or replaced under its mapped name. A null fingerprint scores null.
    """

    def compute_similarities(reference: pa.Array, *others: pa.Array) -> list:
        column_pairs = (
            zip(reference.to_pylist(), column.to_pylist()) for column in others
        )
        return [
            reference,
            *others,
            *(
                [a and b and fingerprint_similarity(a, b) for a, b in pair]
                for pair in column_pairs
            ),
        ]

    output_fields = [f"`{name}` string" for name in (fingerprint, *other_columns)]
    output_fields += [f"`{name}` double" for name in other_columns.values()]
    return map_columns(
        df,
        [fingerprint, *other_columns],
        compute_similarities,
        ", ".join(output_fields),
    )


def common_extensions(
    pairs: DataFrame, left: str, right: str, starts: str
) -> DataFrame:
    """Replace two text columns and ``starts`` with their longest common ``extensions``.

    ``starts`` lists 0-based ``[left start, right start]`` offsets. Each extension is the number of
    consecutive matching code points from those offsets, or 0 if an offset is null or out of bounds.
    Null texts and lists are treated as empty.
    """

    def compute_extensions(*columns: pa.Array) -> list[list]:
        hasher, results = PrefixHasher(), []
        for a, b, offset_pairs in zip(*(column.to_pylist() for column in columns)):
            a, b = hasher.prefixes(a or ""), hasher.prefixes(b or "")
            results.append(
                [
                    hasher.extension(a, b, *offsets) if offsets else 0
                    for offsets in offset_pairs or ()
                ]
            )
        return [results]

    return map_columns(
        pairs, [left, right, starts], compute_extensions, "extensions array<long>"
    )


def equal_spans(pairs: DataFrame, left: str, right: str, spans: str) -> DataFrame:
    """Replace two text columns and ``spans`` with ``equal``, an array of one boolean per span.

    A span is ``[left start, right start, length]``. Spans that are out of bounds or contain a
    null compare as unequal.
    """

    def compare_spans(*columns: pa.Array) -> list[list]:
        hasher, results = PrefixHasher(), []
        for a, b, row_spans in zip(*(column.to_pylist() for column in columns)):
            a, b = hasher.prefixes(a or ""), hasher.prefixes(b or "")
            results.append(
                [bool(span) and hasher.equal(a, b, *span) for span in row_spans or ()]
            )
        return [results]

    return map_columns(
        pairs, [left, right, spans], compare_spans, "equal array<boolean>"
    )


class PrefixHasher:
    """Builds prefix hash arrays and compares their spans. Arrays use 8 bytes per code point."""

    def __init__(self) -> None:
        self.powers = np.ones((2, 1), np.int64)
        while (n_powers := self.powers.shape[1]) < _HASH_BLOCK_SIZE:
            self.powers = np.hstack(
                [self.powers, self.powers * _modular_power(n_powers) % _PRIMES]
            )

    def prefixes(self, text: str) -> np.ndarray:
        sums = np.zeros((2, len(text) + 1), np.int32)
        for start in range(0, len(text), _HASH_BLOCK_SIZE):
            char_codes = (
                np.frombuffer(
                    text[start : start + _HASH_BLOCK_SIZE].encode("utf-32-le"), "<i4"
                )
                + 1
            )
            block_sums = (
                np.cumsum(
                    self.powers[:, : len(char_codes)] * char_codes % _PRIMES, axis=1
                )
                % _PRIMES
            )
            if start:
                block_sums = (
                    sums[:, start, None] + block_sums * _modular_power(start)
                ) % _PRIMES
            sums[:, start + 1 : start + 1 + len(char_codes)] = block_sums
        return sums

    def equal(
        self, a: np.ndarray, b: np.ndarray, start_a: int, start_b: int, length: int
    ) -> bool:
        if None in (
            start_a,
            start_b,
            length,
        ) or not 0 <= length <= _max_extension_length(a, b, start_a, start_b):
            return False
        hash_a = a[:, [start_a + length]] - a[:, [start_a]]
        hash_b = b[:, [start_b + length]] - b[:, [start_b]]
        return not (
            (hash_a * _modular_power(start_b) - hash_b * _modular_power(start_a))
            % _PRIMES
        ).any()

    def extension(
        self, a: np.ndarray, b: np.ndarray, start_a: int, start_b: int
    ) -> int:
        lengths = (
            ()
            if None in (start_a, start_b)
            else range(1, _max_extension_length(a, b, start_a, start_b) + 1)
        )
        return bisect_left(
            lengths, True, key=lambda n: not self.equal(a, b, start_a, start_b, n)
        )

    def fingerprint(self, text: str) -> str:
        prefixes = self.prefixes(text)
        spacing = _checkpoint_spacing(len(text))
        checkpoints = np.stack([prefixes[:, ::spacing], prefixes[:, ::-spacing]])
        return f"{len(text)}:{b64encode(checkpoints.astype('<i4').tobytes()).decode()}"


def fingerprint_similarity(first: str, second: str) -> float:
    """Return the fraction of the longer text that matches between two fingerprints, from 0 to 1.

    The score counts the longest common prefix and suffix, plus equal spans at equal offsets between
    them. It is 1 only for equal texts. Its resolution is 1/16 of the longer text or finer.
    """
    if first == second:
        return 1.0
    (n_short, short), (n_long, long) = sorted(
        map(_decode_fingerprint, (first, second)), key=lambda decoded: decoded[0]
    )
    spacing = _checkpoint_spacing(n_long)
    short = short[:, :, :: spacing // _checkpoint_spacing(n_short)]
    n_spans = n_short // spacing
    long = long[:, :, : n_spans + 1]

    prefix_diffs = (long[0] - short[0]) % _PRIMES
    shift = _modular_power(n_long - n_short)
    suffix_diffs = (
        long[1, :, :1] - long[1] - (short[1, :, :1] - short[1]) * shift
    ) % _PRIMES
    n_prefix = bisect_left(
        range(1, n_spans + 1), True, key=lambda i: prefix_diffs[:, i].any()
    )
    n_suffix = bisect_left(
        range(1, n_spans - n_prefix + 1), True, key=lambda i: suffix_diffs[:, i].any()
    )
    middle_diffs = prefix_diffs[:, n_prefix : n_spans - n_suffix + 1]
    n_middle = int((middle_diffs[:, 1:] == middle_diffs[:, :-1]).all(0).sum())
    return min((n_prefix + n_middle + n_suffix) * spacing, n_long - 1) / n_long


def _modular_power(exponent: int) -> np.ndarray:
    base_prime_pairs = zip(_BASES.ravel().tolist(), _PRIMES.ravel().tolist())
    return np.array(
        [[pow(base, exponent, prime)] for base, prime in base_prime_pairs], np.int64
    )


def _max_extension_length(
    a: np.ndarray, b: np.ndarray, start_a: int, start_b: int
) -> int:
    return (
        min(a.shape[1] - start_a, b.shape[1] - start_b) - 1
        if min(start_a, start_b) >= 0
        else -1
    )


def _checkpoint_spacing(n_chars: int) -> int:
    return 1 << max(n_chars.bit_length() - CHECKPOINT_BITS, 0)


def _decode_fingerprint(fingerprint: str) -> tuple[int, np.ndarray]:
    """Return the text length and the checkpoints, indexed by direction, prime and position."""
    n_chars, checkpoints = fingerprint.split(":")
    return int(n_chars), np.frombuffer(b64decode(checkpoints), "<i4").astype(
        np.int64
    ).reshape(2, 2, -1)
