"""Pack tokenized documents into training sequences using bounded-space online best-fit."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.tasks import map_columns, cache_per_worker
from tallyhouse.llm.vocabulary import read_tokenizer_json, build_text_encoder

ID_BYTES = 4
MAX_OPEN_BINS = 1024
TEXT_BYTES_PER_STREAM = 48 * 1024 * 1024
BUCKETS_PER_STREAM = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    max_open_bins: int = MAX_OPEN_BINS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents with :func:`tokenize_into_pieces` and pack with :func:`pack_best_fit`."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, capacity, end_id, id_column, text_column
    )
    return pack_best_fit(
        pieces, capacity, count_streams(docs, text_column), max_open_bins
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only if it exceeds ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32 values). A null or empty text yields only
    ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_text_encoder, read_tokenizer_json(tokenizer_path)
    )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    stride = capacity * ID_BYTES

    def encode_and_split(texts: pa.Array) -> list[list]:
        encoded = (ids + end_bytes for ids in get_encoder()(texts))
        return [
            [
                [ids[i : i + stride] for i in range(0, len(ids), stride)]
                for ids in encoded
            ]
        ]

    texts = docs.select(
        id_column, text_or_empty(text_column).cast("binary").alias("utf8")
    )
    pieces = map_columns(texts, ["utf8"], encode_and_split, "pieces array<binary>")
    return pieces.select(
        id_column, F.posexplode("pieces").alias("piece", "token_ids")
    ).select(
        id_column,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("token_ids") / ID_BYTES).cast("long").alias("length"),
        "token_ids",
    )


def count_streams(docs: DataFrame, text_column: str = "text") -> int:
    """Return the number of streams needed at ``TEXT_BYTES_PER_STREAM`` bytes per stream."""
    n_bytes = docs.select(
        F.sum(F.octet_length(text_or_empty(text_column)) + ID_BYTES)
    ).first()[0]
    return math.ceil((n_bytes or 1) / TEXT_BYTES_PER_STREAM)


def pack_best_fit(
    pieces: DataFrame, capacity: int, n_streams: int, max_open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for pieces of ``length`` 1 to ``capacity``.

    Pieces are repartitioned evenly into ``n_streams`` independent streams, each packed online with
    at most ``max_open_bins`` unfinished sequences. Each stream is processed in hash buckets sorted
    by descending length, so short pieces fill the gaps left by long ones. The order depends only on
    row contents, so task retries produce the same assignments. Pieces in a sequence are contiguous.
    """
    if max_open_bins < 1:
        raise ValueError("at least one bin must be open")
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64("piece")
    sorted_pieces = (
        pieces.select(F.struct("*").alias("piece"))
        .repartition(n_streams)
        .sortWithinPartitions(
            F.pmod(piece_hash, F.lit(BUCKETS_PER_STREAM)),
            F.desc("piece.length"),
            piece_hash,
        )
        .withColumn("stream", F.spark_partition_id())
    )

    # Only the lengths are sent to Python. Each assignment depends on the preceding rows, so the UDF
    # is marked nondeterministic to stop Spark from reordering it or dropping the sort.
    @F.arrow_udf("bin long, offset long")
    def assign_bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bins = OpenBins(capacity, max_open_bins)
        for lengths in batches:
            assignments = list(map(bins.place, lengths.to_pylist()))
            yield pa.array(
                assignments, pa.struct({"bin": pa.int64(), "offset": pa.int64()})
            )

    packed = sorted_pieces.withColumn(
        "place", assign_bins.asNondeterministic()("piece.length")
    )
    sequence_id = F.col("place.bin") * n_streams + F.col("stream")
    return packed.select("piece.*", sequence_id.alias("sequence_id"), "place.offset")


def assemble_sequences(
    packed_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and its ``members`` and their offsets."""
    sorted_members = F.sort_array(
        F.collect_list(F.struct("offset", id_column, "piece", "token_ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_members.alias("members")
    )
    token_ids = F.aggregate(
        "members.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    members = F.transform("members", lambda member: member.dropFields("token_ids"))
    return sequences.withColumns({"token_ids": token_ids, "members": members})


class OpenBins:
    """Best-fit bin packer with at most ``limit`` open bins.

    ``rooms`` is a bitmask in which bit ``n`` is set if an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.rooms = self.n_open = self.n_made = 0
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece of ``length`` to the best-fitting bin and return the bin id and offset."""
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of length {length} cannot be placed in {self.capacity}"
            )
        if fit_mask := self.rooms >> length:
            free_slots = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take(_lowest_bit(self.rooms))
            free_slots, bin_id = self.capacity, self.n_made
            self.n_made += 1
        if free_slots > length:
            self.by_room[free_slots - length].append(bin_id)
            self.rooms |= 1 << (free_slots - length)
            self.n_open += 1
        return bin_id, self.capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self.by_room[free_slots].pop()
        if not self.by_room[free_slots]:
            self.rooms ^= 1 << free_slots
        self.n_open -= 1
        return bin_id


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _build_text_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    return build_text_encoder(
        tokenizer,
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda word: [token.id for token in model.tokenize(word)],
    )
