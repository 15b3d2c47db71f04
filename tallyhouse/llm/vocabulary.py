"""Tokenizer file loading and text encoding with cached per-word encodings."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.errors import ConfigurationError
from tallyhouse.llm.chunks import ChunkCache, split_at_white_space

Encode = Callable[[str], Sequence[int]]

# Split pattern for end-of-word vocabularies: contractions, letters, single digits, punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that act on each whitespace-delimited chunk independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
# A UTF-8 encoded _PLAIN_WORD letter, followed by the punctuation that ends its chunk.
_TRAILING_PUNCTUATION_PATTERN = (
    r"([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])([.,;:!?]+\s)"
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(tokenizer_dir, name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")


def build_text_encoder(
    tokenizer: Tokenizer, encode_text: Encode, encode_word: Encode
) -> Callable[[pa.Array], list[bytes]]:
    """Build an encoder from UTF-8 texts to little-endian 32-bit token ids, cached per chunk.

    Texts are split into chunks only at boundaries where the tokenizer is known to split, and are
    left whole for unknown tokenizer types. ``encode_text`` handles any chunk. ``encode_word`` takes
    one normalized, pre-tokenized word and handles the common case of a chunk of Latin letters.
    """
    tokenizer_type = _detect_tokenizer_type(json.loads(tokenizer.to_str()))
    translation_table = (
        _build_translation_table(tokenizer) if tokenizer_type == "words" else None
    )

    def encode_chunk(chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        is_plain_word = translation_table and _PLAIN_WORD.fullmatch(text)
        ids = (
            encode_word(text.translate(translation_table))
            if is_plain_word
            else encode_text(text)
        )
        return pack(f"<{len(ids)}I", *ids)

    cache = ChunkCache(encode_chunk)
    return lambda texts: cache.translate(_split_into_chunks(texts, tokenizer_type))


def _split_into_chunks(texts: pa.Array, tokenizer_type: str) -> pa.ListArray:
    if tokenizer_type == "words":
        return split_at_white_space(
            pc.replace_substring_regex(texts, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2")
        )
    chunk_lists = [
        (
            re.split(rb"(?<=[!-~])(?= )", text)
            if tokenizer_type == "leading_spaces"
            else [text]
        )
        for text in texts.to_pylist()
    ]
    return pa.array(chunk_lists, pa.list_(pa.binary()))


def _detect_tokenizer_type(config: dict) -> str:
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    first, *rest = _get_component_steps(config["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    is_splittable = not any(
        step.get("add_prefix_space") for step in (first, *rest)
    ) and all(
        re.fullmatch(r"<\S+>", token["content"])
        and not token["lstrip"]
        and not token["rstrip"]
        for token in config["added_tokens"]
    )
    if is_splittable and all(step["type"] == "ByteLevel" for step in rest):
        if first == _WORD_SPLIT and all(
            step in _WORD_NORMALIZERS for step in normalizers
        ):
            return "words"
        if (
            first.get("type") == "ByteLevel"
            and first.get("use_regex", True)
            and not normalizers
        ):
            return "leading_spaces"
    return "unknown"


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each ``_PLAIN_WORD`` letter to its normalized, pre-tokenized form."""
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    return {
        code_point: tokenizer.pre_tokenizer.pre_tokenize_str(
            normalize(chr(code_point))
        )[0][0]
        for code_point in range(256)
        if _PLAIN_WORD.fullmatch(chr(code_point))
    }


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
