"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
the pair's concatenated text encodes to those same two tokens. Each prefix of a word therefore has
one possible last token: the suffix token that is compatible with the last token of the preceding
prefix. An Aho-Corasick automaton finds the suffix tokens of each prefix, and backtracking through
the last tokens yields the encoding. This runs in time linear in the word length, without replaying
merges.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.errors import ConfigurationError
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.tasks import BoundedCache, list_array, map_columns, cache_per_worker
from tallyhouse.llm.vocabulary import read_tokenizer_json, build_text_encoder

_PAIR_CACHE_SIZE = 300_000
_DECODED_SCHEMA = "token_ids array<int>, decoded string"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the ``token_ids`` of its full text, matching the tokenizers library.

    No special tokens are added, but those in the text map to their ids. Null or empty text yields
    no tokens. Rows are independent, so ids may be null or duplicated. Other columns are ignored.
    """
    encoder = _broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        id_column, text_or_empty(text_column).cast("binary").alias("utf8")
    )
    return map_columns(
        texts, ["utf8"], lambda utf8: [encoder(utf8)], "token_ids array<int>"
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return each row's id, ``token_ids`` and ``decoded`` text, including special tokens.

    As in the tokenizers library, unknown ids are skipped, and a tokenizer without a decoder joins
    tokens with spaces. Null token ids are also skipped, and a null list decodes to an empty string.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, _build_list_decoder, read_tokenizer_json(tokenizer_path)
    )
    id_lists = encoded.select(id_column, F.col("token_ids").cast("array<int>"))
    return map_columns(
        id_lists, ["token_ids"], lambda ids: (ids, get_decoder()(ids)), _DECODED_SCHEMA
    )


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encoder = _broadcast_encoder(docs.sparkSession, tokenizer_path)
    get_decoder = cache_per_worker(
        docs.sparkSession, _build_list_decoder, read_tokenizer_json(tokenizer_path)
    )

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encoder(texts)
        return ids, get_decoder()(ids)

    texts = docs.select(
        id_column, text_or_empty(text_column).cast("binary").alias("utf8")
    )
    return map_columns(texts, ["utf8"], encode_and_decode, _DECODED_SCHEMA)


class WordEncoder:
    """Encodes individual words using the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.origins: dict[int, tuple[int, int, int]] = {}
        self.fits = BoundedCache(lambda pair: self.compatible(*pair), _PAIR_CACHE_SIZE)

        # The automaton's alphabet has one symbol per base token (a token not produced by a merge).
        base_tokens = [token for token in vocab if len(token.removesuffix(suffix)) == 1]
        symbols = {token: chr(index) for index, token in enumerate(base_tokens, 1)}
        self.inner = {
            token: symbol for token, symbol in symbols.items() if len(token) == 1
        }
        self.final = {
            token[0]: symbols[token] for token in base_tokens if token[1:] == suffix
        }

        # Skip merges whose inputs can never be adjacent, since their tokens are unreachable.
        patterns = {vocab[token]: symbol for token, symbol in symbols.items()}
        for rank, (left, right) in enumerate(merges):
            left, right, merged = vocab[left], vocab[right], vocab[left + right]
            if (
                left in patterns
                and right in patterns
                and self.compatible(left, right, rank)
            ):
                self.origins[merged] = rank, left, right
                patterns[merged] = patterns[left] + patterns[right]
        self.suffixes = ahocorasick.Automaton()
        for token, pattern in patterns.items():
            self.suffixes.add_word(pattern, (token, len(pattern)))
        self.suffixes.make_automaton()

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. A boundary pair would have merged if its
        rank is lower than that of the merge that consumed one of its tokens. Ties go to the left.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origins.get(left, (-1, left, left))
            right_rank, right_head, _ = self.origins.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word, skipping out-of-vocabulary characters."""
        symbols = "".join([self.inner.get(char, "") for char in word[:-1]])
        symbols += self.final.get(word[-1:], "")
        backpointers: list[tuple[int, int] | None] = [None] * len(symbols)
        for end, (token, length) in self.suffixes.iter(symbols):
            if backpointers[end] is None:
                prev_end = end - length
                if prev_end < 0 or self.fits[backpointers[prev_end][0], token]:
                    backpointers[end] = token, prev_end
        ids, position = [], len(symbols) - 1
        while position >= 0:
            token, position = backpointers[position]
            ids.append(token)
        return ids[::-1]


def _broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], pa.Array]:
    definition_json = read_tokenizer_json(tokenizer_path)
    _require_plain_bpe(json.loads(definition_json))
    get_encoder = cache_per_worker(spark, _build_text_encoder, definition_json)
    return lambda texts: list_array(
        [np.frombuffer(ids, "<i4") for ids in get_encoder()(texts)]
    )


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    flags = (
        (*_UNSUPPORTED_FLAGS, "normalized")
        if definition["normalizer"]
        else _UNSUPPORTED_FLAGS
    )
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        flag
        for flag in flags
        if any(token[flag] for token in definition["added_tokens"])
    ]
    if model["type"] != "BPE" or unsupported:
        raise ConfigurationError(
            f"not a plain BPE tokenizer: {', '.join(unsupported) or model['type']}"
        )


def _build_text_encoder(definition_json: str) -> Callable[[pa.Array], list[bytes]]:
    """Build an encoder that runs the file's normalizer and pre-tokenizer, then ``WordEncoder``."""
    definition = json.loads(definition_json)
    tokenizer = Tokenizer.from_str(definition_json)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    encode_word = WordEncoder(definition["model"]).encode
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
    special_token_regex = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode_text(text: str) -> list[int]:
        ids = []
        for part in filter(None, special_token_regex.split(text)):
            if part in special_tokens:
                ids.append(special_tokens[part])
                continue
            part = normalizer.normalize_str(part) if normalizer is not None else part
            for word, _ in (
                pre_tokenizer.pre_tokenize_str(part)
                if pre_tokenizer is not None
                else [(part, 0)]
            ):
                ids += encode_word(word)
        return ids

    return build_text_encoder(tokenizer, encode_text, encode_word)


def _build_list_decoder(definition_json: str) -> Callable[[pa.ListArray], pa.Array]:
    tokenizer = Tokenizer.from_str(definition_json)
    decoder = tokenizer.decoder
    n_ids = max(tokenizer.get_vocab().values()) + 1
    id_to_token = pa.array(
        [tokenizer.id_to_token(token_id) for token_id in range(n_ids)] + [None]
    )
    in_vocab = id_to_token.is_valid().to_numpy(zero_copy_only=False)

    def decode_lists(id_lists: pa.ListArray) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(n_ids).to_numpy().view(np.uint32), n_ids
        )
        valid_mask = in_vocab[ids]
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        offsets -= np.searchsorted(np.flatnonzero(~valid_mask), offsets)
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), id_to_token.take(ids[valid_mask])
        )
        if decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )

    return decode_lists
