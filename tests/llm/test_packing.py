"""Tests for tokenization and packing: each token is packed once, into nearly full sequences."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from findling.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from findling.llm.queries import resolve_vocabulary_path
from findling.llm.tokenizing import Encoder
from tests.llm.samples import documents, generate_text


def get_reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    fragments = [
        *"     \n\t\r\x00\x1c\x85\xa0 　​",
        *"abT'.,-5²ßéЖ“中🙂",
        "'s",
        "'ll",
        "the",
    ]
    fragments += ["ing", "é", "<|endoftext|>", "<|end", "z" * 300]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(8000)]
    texts += [
        f" {chr(code)}a{chr(code)} {chr(code)}{chr(code)} b" for code in range(0x2100)
    ]
    ids, counts = Encoder(path.read_text()).encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, counts.cumsum()[:-1])
    ] == get_reference_token_ids(path, texts)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packing_plan_assigns_each_piece_exactly_once(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for lengths, count in patterns:
        assert 0 < sum(lengths) <= 32
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_fills_shortest_pack_first_and_groups_equal_length_pieces():
    assert shortest_pack_first({7: 2, 6: 2, 3: 3}, 10) == [
        ((7, 3), 1),
        ((7,), 1),
        ((6, 3), 2),
    ]
    assert shortest_pack_first({2: 50}, 10) == [((2,) * 5, 10)]
    with pytest.raises(ValueError):
        shortest_pack_first({11: 1}, 10)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {n: generate_text(n, n % 45) for n in range(300)} | {
        300: None,
        301: generate_text(0, 20_000),
    }
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, texts), resolve_vocabulary_path(), 64), 64
    )
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    pieces = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        for offset, doc_id, start, length in sequence.pieces:
            pieces.append((doc_id, start, ids[offset : offset + length]))
    actual = {doc_id: [] for doc_id in texts}
    for doc_id, start, ids in sorted(pieces):
        assert start == len(actual[doc_id])
        actual[doc_id] += ids
    expected = get_reference_token_ids(
        resolve_vocabulary_path(), [text or "" for text in texts.values()]
    )
    assert list(actual.values()) == [[*ids, 0] for ids in expected]
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert sum(map(len, actual.values())) > 0.99 * 64 * len(sequences)

    repacked_df = pack_pieces(
        tokenize_and_split(documents(spark, texts, 1), resolve_vocabulary_path(), 64),
        64,
    )
    assert sorted(repacked_df.collect()) == sorted(packed_df.collect())


def test_packs_duplicate_rows_and_null_doc_ids(spark):
    pieces_df = tokenize_and_split(
        documents(spark, [(1, "a"), (1, "a"), (None, "a")]), resolve_vocabulary_path()
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "9 AS offset", "'kept' AS rank"))
    actual = sorted(packed_df.select("sequence_id", "offset", "rank").collect())
    assert actual == [(0, 0, "kept"), (0, 2, "kept"), (0, 4, "kept")]


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), resolve_vocabulary_path())
        ).count()
        == 0
    )
