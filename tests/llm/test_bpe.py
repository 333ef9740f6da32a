"""Test the backtracking BPE encoder and the decoder against the tokenizers library and naive pairwise merging."""

import hashlib
import json
import sys
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbwatch.llm import queries
from curbwatch.llm.bpe import Vocabulary, decode_documents, encode_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\x1c\x85  　'.!1²é😀àa",
    "  ",
    "'s",
    "'ll",
    "'S",
    "the",
    "<|endoftext|>",
    "<|",
    "aaaa",
]


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return Vocabulary.read(vocabulary_path)


@pytest.fixture(scope="module")
def tokenizer(vocabulary_path):
    return Tokenizer.from_file(str(vocabulary_path))


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=400)
def test_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    encoded = vocabulary.encoder.encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_ids(tokenizer, text) for text in texts]
    assert vocabulary.decoder.decode(encoded).to_pylist() == texts


def test_character_classes_match_reference(vocabulary, tokenizer):
    """Probe each character's class with a contraction, which stays intact only after a letter or digit."""
    characters = [
        chr(code) for code in range(sys.maxunicode // 5) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "".join(f"{char}'s " for char in characters[i : i + 64])
        for i in range(0, len(characters), 64)
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = vocabulary.encoder.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, a, b in zip(texts, actual, expected, strict=True)
        if a != b
    ] == []


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=14),
    st.text("ab", max_size=30),
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_naive_bpe_for_any_merge_list(candidate_pairs, text):
    tokens, merges = [b"a", b"b"], []
    for left, right in ((a % len(tokens), b % len(tokens)) for a, b in candidate_pairs):
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    ids = ["ab".index(letter) for letter in text]
    for left, right, merged in merges:
        for i in range(len(ids)):
            if ids[i : i + 2] == [left, right]:
                ids[i : i + 2] = [merged]
    encoder = Vocabulary(tokens, merges, {}).encoder
    for n_pieces in (1, 50):
        assert (
            encoder.encode_pieces(pa.array([text] * n_pieces)).to_pylist()
            == [ids] * n_pieces
        )


def test_encodes_long_piece_in_linear_time(vocabulary):
    def time_encoding(n_repeats):
        start_time = time.process_time()
        vocabulary.encoder.encode_pieces(pa.array(["aaabthether" * n_repeats]))
        return time.process_time() - start_time

    assert time_encoding(32_000) < 60 * time_encoding(2_000)


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    actual = decode_documents(
        encode_documents(make_documents_df(spark, EDGE_CASE_ROWS), vocabulary),
        vocabulary,
    )
    assert_same_rows(
        actual,
        [
            (doc_id, encode_ids(tokenizer, text), text or "")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_decodes_empty_invalid_and_truncated_ids(spark, vocabulary, tokenizer):
    truncated_ids = encode_ids(tokenizer, "a😀")[:-1]
    id_lists = [None, [], [64, None, -1, 10**6, 50256], truncated_ids]
    decoded = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "doc_id long, token_ids array<int>"),
        vocabulary,
    )
    expected = ["", "", "a<|endoftext|>", tokenizer.decode(truncated_ids)]
    assert collect_sorted_rows(decoded, "doc_id", "text") == list(enumerate(expected))


def test_token_digests_match_reference_on_sample_data(
    spark, sample_dir, sample_rows, tokenizer
):
    encoded = [
        (doc_id, encode_ids(tokenizer, text), text) for doc_id, text in sample_rows
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_rejects_unsupported_tokenizer(vocabulary_path, tmp_path):
    spec = json.loads(vocabulary_path.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(tmp_path / "lower.json")
