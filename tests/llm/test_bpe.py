import copy
import hashlib
import json
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from loanmart.llm import bpe, queries
from tests.llm.support import (
    collect_ordered_by_id,
    frame,
    get_physical_plan,
    make_documents_df,
)
from tests.support import read_raw_rows, get_sample_dir, to_sorted_tuples

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0 　'.,<|aZ1éß中😀́\x00", "'s", "'ll", " the"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  two spaces,\tthen\r\n\r\n lines.  ",
    "a<|endoftext|>b  <|endoftext|> <|endoftext",
    "Ünïcödé 中文 😀👍🏽 \U000323b0s",
    "a" * 50_001,
    "=-" * 20_000 + " " * 5_000 + "1234567890" * 500,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_TOKENIZER_FILE}"
    )


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=4)
        ).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(library, texts):
    encoded = bpe.Encoder(bpe.load_vocabulary()).encode_batch(
        pa.array(texts, pa.string())
    )
    assert encoded.to_pylist() == encode_with_reference(library, texts)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=30), min_size=1))
def test_merge_order_takes_precedence_over_longest_match(texts):
    # "abc" is in this synthetic vocabulary, but "b c" always merges first.
    merges = [
        ("b", "c"),
        ("a", "a"),
        ("a", "b"),
        ("ab", "c"),
        ("aa", "a"),
        ("aa", "aa"),
    ]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    encoder = bpe.Encoder(bpe.Vocabulary(json.loads(tokenizer.to_str())))
    assert encoder.encode_batch(pa.array(texts)).to_pylist() == encode_with_reference(
        tokenizer, texts
    )


def test_edge_case_texts_round_trip_without_truncation(spark, library):
    round_trip_df = bpe.decode(
        bpe.encode(make_documents_df(spark, EDGE_CASE_TEXTS)), into="decoded"
    )
    assert collect_ordered_by_id(round_trip_df, "token_ids") == encode_with_reference(
        library, EDGE_CASE_TEXTS
    )
    assert collect_ordered_by_id(round_trip_df, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert "Exchange" not in get_physical_plan(round_trip_df)


def test_encode_verified_uses_single_python_eval_node(spark, library):
    verified_df = bpe.encode_verified(make_documents_df(spark, EDGE_CASE_TEXTS)).select(
        "doc_id", "encoding.*"
    )
    assert get_physical_plan(verified_df).count("EvalPython") == 1
    expected = [
        (n, ids, True)
        for n, ids in enumerate(encode_with_reference(library, EDGE_CASE_TEXTS))
    ]
    assert to_sorted_tuples(verified_df) == expected


def test_encode_verified_detects_round_trip_failure(spark, monkeypatch):
    # Corrupt the vocabulary so that the token for "a" decodes to the wrong byte.
    corrupted_vocab = copy.copy(bpe.load_vocabulary())
    corrupted_vocab.spelling = corrupted_vocab.spelling | {64: b"?"}
    monkeypatch.setattr(bpe, "load_vocabulary", lambda _: corrupted_vocab)
    verified_df = bpe.encode_verified(make_documents_df(spark, ["a", "b"]))
    assert collect_ordered_by_id(verified_df, "encoding.round_trips") == [False, True]


def test_decode_matches_reference_for_truncated_characters_and_unknown_ids(
    spark, library
):
    truncated_ids = encode_with_reference(library, ["a😀"])[0][:-1]
    id_lists = [truncated_ids, [64, 99_999, 50_256], [], None, [None, 65, -1]]
    decoded_df = bpe.decode(
        frame(spark, "doc_id long, token_ids array<int>", enumerate(id_lists))
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists[:3]]
    assert collect_ordered_by_id(decoded_df, "text") == [*expected, "", "b"]


def test_encode_preserves_duplicates_and_overwrites_existing_column(spark):
    docs_df = frame(
        spark, "doc_id long, text string, token_ids string", [(None, "a", "old")] * 2
    )
    assert to_sorted_tuples(bpe.encode(docs_df)) == [(None, "a", [64])] * 2
    assert bpe.decode(bpe.encode(docs_df.limit(0))).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_bpe_round_trip_query_hashes_every_document(spark, library):
    docs = read_raw_rows(get_sample_dir("sf0.001"), "documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )
        for doc, ids in zip(
            docs, encode_with_reference(library, [doc["text"] for doc in docs])
        )
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, get_sample_dir("sf0.001"))
    ) == sorted(expected)
