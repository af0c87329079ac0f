"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoding their concatenated bytes yields the same two tokens. Each prefix of a text therefore has a
unique last token, the only one that ends there and is compatible with the preceding last token. An
Aho-Corasick automaton finds the tokens that are suffixes of each prefix, and backtracking recovers
the ids. Runtime is linear in the input length, even for a word of millions of bytes. See Berglund
and van der Merwe, "Formalizing BPE tokenization" (2023).

Encoding and decoding are narrow transformations (no shuffle); only the vocabulary is sent to tasks.
"""

from __future__ import annotations

import json
import math
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from loanmart.llm.common import batch_udf, sanitize_text

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Fast path for the most common kind of word, which always pre-tokenizes to a single piece.
_PLAIN_WORD = re.compile(rb" ?[A-Za-z]+")
# Per-task memory budgets for the word and token-pair caches.
_WORD_CACHE_BYTES = 96 << 20
_PAIR_CACHE_BYTES = 32 << 20
_CACHE_ENTRY_BYTES = 120


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    text: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add or replace the column ``into`` with the token ids of each text, without truncation.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the tokenizers library,
    by default ``byte_bpe_50k.json`` in the directory ``TOKENIZER_DIR``. Special tokens that appear
    literally in a text map to their own ids; none are added. Null or empty text yields an empty
    array. All rows are preserved, including duplicates.
    """
    encoder = Encoder(load_vocabulary(tokenizer_file))
    return docs.withColumn(
        into, batch_udf(encoder.encode_batch, "array<int>")(sanitize_text(text))
    )


def decode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    ids: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Add or replace the column ``into`` with each row's decoded text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped. Invalid UTF-8, such
    as from an array truncated mid-character, is replaced with U+FFFD.
    """
    return docs.withColumn(into, decoded(ids, tokenizer_file))


def decoded(ids: Column | str, tokenizer_file: str | None = None) -> Column:
    """Return ``decode`` as a Column, so UDFs in the same projection can share a Python worker."""
    return batch_udf(_make_batch_decoder(load_vocabulary(tokenizer_file)), "string")(
        ids
    )


def encode_verified(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    text: str = "text",
    into: str = "encoding",
) -> DataFrame:
    """Like ``encode``, but ``into`` is a struct of ``token_ids`` and ``round_trips``.

    ``round_trips`` is true if the ids decode to the input text (null is treated as empty). Encoding
    and decoding run in one Python worker, so neither the ids nor the text are serialized twice.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    encoder = Encoder(vocabulary)
    decode_batch = _make_batch_decoder(vocabulary)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_batch(texts)
        round_trips = pc.equal(decode_batch(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, round_trips], ["token_ids", "round_trips"]
        )

    verify_udf = batch_udf(
        encode_and_verify, "token_ids array<int>, round_trips boolean"
    )
    return docs.withColumn(into, verify_udf(sanitize_text(text)))


def _make_batch_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    token_bytes = vocabulary.spelling
    unknown_id = max(token_bytes) + 1
    lookup = pa.array(
        [token_bytes.get(token, b"") for token in range(unknown_id + 1)],
        pa.large_binary(),
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        tokens = id_lists.flatten().fill_null(unknown_id).to_numpy()
        parts = lookup.take(
            np.where((0 <= tokens) & (tokens < unknown_id), tokens, unknown_id)
        )
        boundaries = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        data, offsets = _concat_with_offsets(parts, boundaries)
        texts = (
            str(data[start:stop], errors="replace") for start, stop in pairwise(offsets)
        )
        return pa.array(list(texts), pa.string())

    return decode_batch


def load_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    return _load_vocabulary(
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )


@cache
def _load_vocabulary(tokenizer_file: str) -> Vocabulary:
    return Vocabulary(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))


class Vocabulary:
    """The tokens and merge rules of a tokenizer definition."""

    def __init__(self, definition: dict):
        _validate_byte_level_bpe(definition)
        ids = definition["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self.spelling = {token: name.encode() for name, token in self.special.items()}
        for name in ids.keys() - self.special.keys():
            self.spelling[ids[name]] = bytes(map(char_to_byte.get, name))

        # Maps each token reachable by merging to (merge rank, left token, right token).
        self._origin = {ids[char]: (-1, None, None) for char in char_to_byte}
        self._merge_rank = {}
        for rank, merge in enumerate(definition["model"]["merges"]):
            head, tail = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[head], ids[tail]
            if (
                pair[0] in self._origin
                and pair[1] in self._origin
                and self.compatible(pair)
            ):
                self._origin[ids[head + tail]] = (rank, *pair)
                self._merge_rank[pair] = rank

        self.suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for name, token in ids.items():
            if token in self._origin:
                self.suffixes.add_word(name, token)
        self.suffixes.make_automaton()
        self.lengths = [
            len(self.spelling.get(n, b"")) for n in range(max(self.spelling) + 1)
        ]

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether encoding the bytes of two tokens never merges across their boundary.

        Merges are undone in reverse rank order. At each step, the two boundary tokens must have no
        merge that would apply before either is consumed. On equal rank, the leftmost merge wins.
        """
        (left, right), rank_limit = pair, math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class Encoder:
    """Encodes the texts of one task, with bounded caches for words and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Only pre-tokenization (splitting into letters, digits, etc.) is delegated to the
        # tokenizers library, because it depends on the Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._breaks = _splittable_byte_pairs(vocabulary.special)
        self._word_ids = _BoundedCache(self._encode_word, _WORD_CACHE_BYTES)
        self._compatible = _BoundedCache(vocabulary.compatible, _PAIR_CACHE_BYTES)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Split the texts at boundaries no token can span, and encode each distinct word once."""
        utf8 = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(utf8), np.uint8)
        text_offsets = np.cumsum([0, *map(len, utf8)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._breaks[data[:-1], data[1:]]
        # These UTF-8 lead bytes may start a whitespace character; never split a whitespace run.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded_words = list(
            map(self._word_ids.__getitem__, words.dictionary.to_pylist())
        )
        packed_ids = pa.array(encoded_words, pa.large_binary()).take(words.indices)
        ids, offsets = _concat_with_offsets(
            packed_ids, np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(
            np.int32(offsets // 4), np.frombuffer(ids, np.int32)
        )

    def _encode_word(self, word: bytes) -> bytes:
        if _PLAIN_WORD.fullmatch(word) and not self._special.search(
            part := word.decode()
        ):
            return array("i", self._encode_piece(part.replace(" ", "Ġ"))).tobytes()
        ids = []
        for index, part in enumerate(self._special.split(word.decode())):
            if index % 2:
                ids.append(self._vocabulary.special[part])
            else:
                for piece, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_piece(piece)
        return array("i", ids).tobytes()

    def _encode_piece(self, piece: str) -> list[int]:
        """Find the last token of every prefix, then backtrack from the end to collect the ids."""
        lengths = self._vocabulary.lengths
        compatible = self._compatible
        last_token = [None] * len(piece)
        for end, token in self._vocabulary.suffixes.iter(piece):
            if last_token[end] is None:
                prev_end = end - lengths[token]
                if prev_end < 0 or compatible[last_token[prev_end], token]:
                    last_token[end] = token

        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= lengths[last_token[end]]
        return ids[::-1]


class _BoundedCache(dict):
    """Memoizes a function, evicting all entries once their estimated size exceeds the limit."""

    def __init__(self, compute: Callable, max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key):
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        self._bytes += _CACHE_ENTRY_BYTES + 4 * len(key)
        result = self[key] = self._compute(key)
        return result


def _concat_with_offsets(
    parts: pa.LargeBinaryArray, indices: np.ndarray
) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated bytes of ``parts`` and the byte offsets of those at ``indices``."""
    _, offsets, data = parts.buffers()
    return memoryview(data), np.frombuffer(offsets, np.int64)[indices]


def _splittable_byte_pairs(special_tokens: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs where text can be split without changing its encoding."""
    whitespace = list(string.whitespace.encode())
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    splittable = np.zeros((256, 256), bool)
    splittable[:, whitespace] = True
    splittable[whitespace, :] = False
    splittable[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
    for token_bytes in map(str.encode, special_tokens):
        splittable[list(token_bytes[:-1]), list(token_bytes[1:])] = False
    return splittable


def _byte_alphabet() -> dict[str, int]:
    """Map each byte-level alphabet character to its byte; printable bytes represent themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            any(map(token.get, token_options)) for token in definition["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers without further options are supported"
        )
