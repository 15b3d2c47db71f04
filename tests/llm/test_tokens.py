"""Test that encoding and decoding match the tokenizers library and that sequence packing is lossless."""

import hashlib
import itertools
import json
import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tallyhouse.errors import ConfigurationError
from tallyhouse.llm import queries
from tallyhouse.llm.bpe import WordEncoder, decode, encode
from tallyhouse.llm.packing import (
    OpenBins,
    pack_best_fit,
    pack_documents,
    assemble_sequences,
)
from tallyhouse.llm.tables import DOCUMENTS, read_corpus
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tallyhouse.sources.tables import create_control_df
from tests.llm.support import to_sorted_tuples, make_documents_df

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def make_malformed_texts():
    """Generate synthetic malformed texts that cover tokenizer edge cases."""
    rng = random.Random(4)
    fragments = [
        "the",
        "The",
        "É",
        "e\u0301",
        "ß",
        "ÿ",
        "İ",
        "ΑΣ",
        "'s",
        "'LL",
        "'",
        "12",
        "½",
        ".",
        ",",
        "!?",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u200b",
        "\x00",
        "😀",
        "漢字",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
    ]
    return [
        None,
        "",
        " \n",
        "a" * 50001,
        "!" * 777,
        "many short words " * 20000,
        *random_texts,
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoding_and_decoding_match_tokenizers_library(spark, name):
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    rows = [*enumerate(make_malformed_texts()), (None, "x"), (None, "x")]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert to_sorted_tuples(
        decode(encode(make_documents_df(spark, rows), path), path).collect()
    ) == to_sorted_tuples(expected)


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=False), st.text("abc", min_size=1, max_size=40))
def test_word_encoder_matches_reference_bpe_for_random_merges(rng, word):
    tokens, merges = list("abc"), []
    for _ in range(25):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = WordEncoder(
        {"vocab": vocab, "merges": merges, "end_of_word_suffix": None}
    )
    assert encoder.encode(word) == [
        token.id for token in models.BPE(vocab, merges).tokenize(word)
    ]


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [-1, 3306, None, 10**6, 3306])]
    token_ids_df = create_control_df(spark, rows, "doc_id long, token_ids array<int>")
    decoded_df = decode(token_ids_df, get_tokenizer_path(queries.TOKENIZER)).select(
        "doc_id", "decoded"
    )
    assert to_sorted_tuples(decoded_df.collect()) == [
        (1, ""),
        (2, ""),
        (3, "hello</w> hello</w>"),
    ]


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Tokenizer(models.BPE(unk_token="?")).to_str())
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ConfigurationError, match="unk_token"):
        encode(make_documents_df(spark, []), str(tmp_path / "other.json"))


def test_sample_corpus_digests_and_packed_pieces_match_reference(spark, small_data):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected_digests = []
    expected_pieces = []
    for row in read_corpus(spark, small_data, DOCUMENTS).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        hashes = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected_digests.append((row.doc_id, len(ids), *hashes))
        ids_with_eos = np.array([*ids, 1], "<u4")
        for piece_index, piece_tokens in enumerate(
            np.split(ids_with_eos, range(4096, len(ids_with_eos), 4096))
        ):
            expected_pieces.append(
                (
                    row.doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert to_sorted_tuples(
        queries.token_digests(spark, small_data).collect()
    ) == to_sorted_tuples(expected_digests)
    packed_rows = queries.packed_pieces(spark, small_data).collect()
    assert to_sorted_tuples(row[:5] for row in packed_rows) == to_sorted_tuples(
        expected_pieces
    )
    assert (
        assert_gapless_and_count(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def assert_gapless_and_count(packed_rows, capacity):
    sequence_lengths = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_documents_round_trip_through_packed_sequences(spark):
    path = get_tokenizer_path(queries.TOKENIZER)
    texts = make_malformed_texts()
    packed_df = pack_documents(
        make_documents_df(spark, enumerate(texts)), path, 64, end_id=1
    )
    tokens_by_piece = {}
    for row in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(row.token_ids, "<u4")
        assert len(ids) == row.length <= 64
        for member, piece_tokens in zip(
            row.members, np.split(ids, [m.offset for m in row.members[1:]])
        ):
            tokens_by_piece[member.doc_id, member.piece] = piece_tokens.tolist()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    by_document = itertools.groupby(sorted(tokens_by_piece), key=lambda key: key[0])
    assert [
        [token for key in keys for token in tokens_by_piece[key]]
        for _, keys in by_document
    ] == expected


def test_packing_handles_duplicate_rows_and_empty_tables(spark):
    path = get_tokenizer_path(queries.TOKENIZER)
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), path, 8, 1
    )
    assert to_sorted_tuples(
        packed_df.select("doc_id", "length").collect()
    ) == to_sorted_tuples([(1, 3), (1, 3), (None, 1)])
    assert assert_gapless_and_count(packed_df.collect(), 8) == 1
    assert pack_documents(make_documents_df(spark, []), path, 8, 1).collect() == []
    assert decode(encode(make_documents_df(spark, []), path), path).collect() == []


def test_multi_stream_packing_is_efficient_and_deterministic(spark):
    skewed_length_expr = "1 + pmod(hash(id), 1 + pmod(hash(-id), 999)) AS length"
    pieces_df = spark.range(30000).selectExpr("id", skewed_length_expr)
    packed_rows = pack_best_fit(pieces_df, 1000, n_streams=3).collect()
    assert (
        assert_gapless_and_count(packed_rows, 1000)
        < 1.003 * sum(row.length for row in packed_rows) / 1000
    )
    assert to_sorted_tuples(
        pack_best_fit(pieces_df, 1000, n_streams=3).collect()
    ) == to_sorted_tuples(packed_rows)


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 4))
def test_selects_best_fit_bin_and_closes_fullest_bin(lengths, max_open_bins):
    bins, free_capacities = OpenBins(20, max_open_bins), []
    for length in lengths:
        free_capacity = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        if free_capacity < 20:
            free_capacities.remove(free_capacity)
        elif len(free_capacities) == max_open_bins and length < 20:
            free_capacities.remove(min(free_capacities))
        free_capacities += [free_capacity - length] if free_capacity > length else []
        assert bins.place(length)[1] == 20 - free_capacity
        assert bins.n_open == len(free_capacities) <= max_open_bins
