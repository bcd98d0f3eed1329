"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, make_valid_utf8
from tokenizers import Tokenizer

from starloft.llm.words import Words, sizes_to_offsets, iter_text_batches, text_bytes

ID_BYTES = 4

# Each task caches the token ids of the first N distinct words it sees, which include all frequent ones.
_REMEMBERED_WORDS = 120_000
_WORDS_PER_CALL = 200


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return `doc_id` and `ids` per row: the token ids of the full `text`, then `end_id`, as little-endian uint32.

    Null text is treated as empty. No other special tokens are added, and special tokens that appear in the text are
    encoded as ordinary text, so they can't inject a document boundary. The tokenizer file is read only on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(tokenizer_json.value)
        for batch in batches:
            for texts in iter_text_batches(batch):
                yield encoder.encode(texts)
                pa.default_memory_pool().release_unused()

    ids = arrow_udf(encode, "binary")(make_valid_utf8("text"))
    return docs.select(
        "doc_id", concat(ids, lit(end_id.to_bytes(ID_BYTES, "little"))).alias("ids")
    )


class _Encoder:
    """Per-task text encoder. If tokens cannot span a space, each distinct word is encoded once and cached."""

    def __init__(self, tokenizer_json: str):
        # Each task has a single core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _byte_level_token_sizes(json.loads(tokenizer_json))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._token_bytes is None:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
                pa.binary(),
            )
        words = _words_with_leading_spaces(texts)
        # Cached words keep their indices when the dictionary is rebuilt, and new words are appended.
        merged = pa.concat_arrays([self._words, words.vocabulary]).dictionary_encode()
        indices = merged.indices[len(self._words) :]
        new_words = merged.dictionary[len(self._words) :]
        word_ids = pa.concat_arrays([self._word_ids, self._ids_of(new_words)])
        self._words, self._word_ids = (
            merged.dictionary[:_REMEMBERED_WORDS],
            word_ids[:_REMEMBERED_WORDS],
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, word_ids.take(indices).take(words.codes)
            ),
            b"",
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Encoding many words per call is much faster, so keep them concatenated wherever the tokenizer splits anyway.
        data, starts = text_bytes(words)
        is_boundary = ~_safe_split_mask(data)[starts]
        is_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(starts[is_boundary].tolist())
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        offsets = ID_BYTES * np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), starts
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def _byte_level_token_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        model.get("type"),
    ) != ("ByteLevel", True, "BPE"):
        return None
    bpe_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    added_words = [token for token in config["added_tokens"] if not token["special"]]
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or added_words
        or any(bpe_options)
    ):
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a byte-level tokenizer always splits, regardless of context.

    It splits where an ASCII letter is followed by an ASCII non-letter, and where whitespace follows a visible
    character that is either ASCII or a two-byte character from U+00C0 upward.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & is_space[1:] | is_letter[:-1] & ~is_letter[
        1:
    ] & (data[1:] < 0x80)
    return split_mask


def _words_with_leading_spaces(texts: pa.Array) -> Words:
    data, text_starts = text_bytes(texts)
    split_mask = _safe_split_mask(data)
    split_mask[text_starts] = True
    boundaries = np.flatnonzero(split_mask)
    return Words.at(data, text_starts, boundaries[:-1], boundaries[1:])
