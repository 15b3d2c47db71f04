"""Transform text chunk by chunk, caching the result for each distinct chunk."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 24 * 1024 * 1024
_MAX_SEGMENTS = 256


def split_at_white_space(texts: pa.Array) -> pa.ListArray:
    """Split texts into byte chunks on runs of ASCII whitespace. The first and last may be empty."""
    chunk_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    return chunk_lists.view(pa.list_(pa.binary()))


class ChunkCache:
    """Caches the bytes that ``compute`` returns for each chunk.

    Entries are stored in Arrow arrays, which use about a quarter of a dict's memory. Above
    ``capacity`` bytes, chunks outside the latest batch are evicted, which retains frequent ones.
    """

    def __init__(
        self, compute: Callable[[bytes], bytes], capacity: int = MAX_CACHE_BYTES
    ):
        self.compute, self.capacity = compute, capacity
        self.entries = self._computed(pa.array([], pa.binary()))

    def translate(self, chunk_lists: pa.ListArray) -> list[bytes]:
        """Concatenate the results for each list of chunks, in order. Nulls are not allowed."""
        chunks = chunk_lists.values.dictionary_encode()
        results = self._results(chunks.dictionary).take(chunks.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(chunk_lists.offsets, results), b""
        ).to_pylist()

    def _results(self, unique_chunks: pa.Array) -> pa.Array:
        hits = self.entries.filter(pc.is_in(self.entries["chunk"], unique_chunks))
        misses = self._computed(
            unique_chunks.filter(pc.invert(pc.is_in(unique_chunks, hits["chunk"])))
        )
        batch = pa.concat_tables([hits, misses])
        all_entries = pa.concat_tables([self.entries, misses])
        self.entries = all_entries if all_entries.nbytes <= self.capacity else batch
        if self.entries["chunk"].num_chunks > _MAX_SEGMENTS:
            self.entries = self.entries.combine_chunks()
        return (
            batch["result"]
            .take(pc.index_in(unique_chunks, batch["chunk"]))
            .combine_chunks()
        )

    def _computed(self, chunks: pa.Array) -> pa.Table:
        results = [
            self.compute(chunk) for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        return pa.table({"chunk": chunks, "result": pa.array(results, pa.binary())})
