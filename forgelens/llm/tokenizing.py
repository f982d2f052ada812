"""Batch tokenization with a `tokenizers` file, encoding each distinct word only once."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside Latin, Greek and Cyrillic, libraries may disagree on which characters are letters.
_OTHER_SCRIPTS = r"[^\x{0}-\x{52f}]"
_SEPARATOR = "\ue000"


class BatchEncoder:
    """Encodes texts to the same IDs as the tokenizer, treating special tokens as ordinary text.

    Plain byte-level BPE never merges across certain boundaries, such as the space after a word, so
    texts are split there and only the distinct words in a batch are encoded. Most go through
    `tiktoken`, which applies the same merges faster. Other tokenizers encode the full texts.
    No special tokens are added.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._fast = (
            _to_tiktoken_encoding(config["model"])
            if _is_plain_byte_level(config)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the end offset of each text."""
        if not self._fast:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words, word_ends = _split_words(texts)
        distinct = words.dictionary_encode()
        needs_fallback = pc.match_substring_regex(distinct.dictionary, _OTHER_SCRIPTS)
        encoded_words = pa.concat_arrays(
            [
                self._encode_joined(
                    distinct.dictionary.filter(pc.invert(needs_fallback))
                ),
                self._encode_each(distinct.dictionary.filter(needs_fallback)),
            ]
        )
        positions = pc.subtract(pc.rank(needs_fallback), 1)
        ids = encoded_words.take(positions.take(distinct.indices))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_ends]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        joined = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        ids = self._fast.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._fast.max_token_value
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids[~is_separator])


def _to_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Convert a BPE model to `tiktoken`. Return None if IDs are missing or not in merge order."""
    # The vocabulary maps each byte to a character: itself if printable, else one from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(enumerate(non_printable, start=256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    alphabet = list(map(chr, [*printable, *byte_decoder]))
    merged = list(map("".join, pairs))
    ids = list(map(model["vocab"].get, alphabet + merged))
    if None in ids or any(
        prev_id >= next_id for prev_id, next_id in pairwise(ids[len(alphabet) :])
    ):
        return None
    tokens = (
        token.translate(byte_decoder).encode("latin-1") for token in alphabet + merged
    )
    return tiktoken.Encoding(
        "words",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=dict(zip(tokens, ids, strict=True)),
        special_tokens={_SEPARATOR: max(ids) + 1},
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed pre-token boundaries, returning the words and each text's end index."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = content[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = np.frombuffer(content, np.uint8)

    is_printable = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Two-byte UTF-8 characters from U+00C0 up are never whitespace.
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    ends_non_space = is_printable.copy()
    ends_non_space[1:] |= is_lead_byte[:-1]
    is_newline = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] |= ends_non_space[:-1] & ((data == ord(" ")) | is_newline)[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (is_printable & ~is_letter)[1:]
    is_boundary[2:-1] |= (
        ends_non_space[:-2] & is_newline[1:-1] & (is_printable | is_lead_byte)[2:]
    )
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), content
    )
    return words, np.searchsorted(splits, bounds[1:])
