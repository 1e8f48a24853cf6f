"""Encode text as token IDs using a Hugging Face ``tokenizers`` vocabulary file."""

import json
import re
import string
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers

from tillwise.llm.batches import from_lists
from tillwise.llm.unit_cache import UnitCache, to_utf8_bytes

# Pre-tokenizer settings that guarantee no token crosses a word boundary.
PRE_TOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}

# Latin letters with an optional leading space, which this pre-tokenizer never splits.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


class TextEncoder:
    """Produces the same IDs as ``tokenizers`` does for each full text, without special tokens.

    A byte-level tokenizer encodes each word (with its leading space) independently, so words are
    cached and the library is called only on cache misses. Other tokenizers receive full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        added_chars = set("".join(token.content for token in added))
        self._by_word = (
            tokenizer.normalizer is None
            and pre_tokenizer is not None
            and PRE_TOKENIZER_CONFIG.items()
            <= json.loads(pre_tokenizer.__getstate__()).items()
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
            and added_chars.isdisjoint(" \n")
        )
        self._is_mark = np.isin(
            np.arange(256), list(map(ord, set(string.punctuation) - added_chars))
        )
        self._cache = UnitCache(self._encode_units)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs, with ``eos_id`` appended to each text, and per-text offsets."""
        data, text_offsets = to_utf8_bytes(texts.to_pylist())
        is_boundary = (
            self._word_edges(data) if self._by_word else np.zeros(len(data), bool)
        )
        ids, id_offsets = from_lists(
            self._cache.encode(data, is_boundary, text_offsets)
        )
        return np.insert(ids, id_offsets[1:], eos_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of pre-tokenizer boundaries whose two sides tokenize independently."""
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_newline = data == ord("\n")
        # Match visible ASCII, or the last byte of a two-byte character at or above U+00C0.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)

        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = is_visible[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
        is_boundary[1:] |= is_letter[:-1] & self._is_mark.take(data[1:])
        is_boundary[2:] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
        return is_boundary

    def _encode_units(self, segments: list[str]) -> list[list[int]]:
        """Encode segments, passing plain words directly to the BPE model for a 2x speedup."""
        tokenizer = self._tokenizer
        tokenize_word = self._tokenizer.model.tokenize
        normalize = normalizers.ByteLevel().normalize_str
        plain_mask = [
            self._by_word and PLAIN_WORD_PATTERN.fullmatch(text) for text in segments
        ]
        words = iter(
            normalize("\0".join(compress(segments, plain_mask))).split(normalize("\0"))
        )
        return [
            (
                [token.id for token in tokenize_word(next(words))]
                if is_plain
                else tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text, is_plain in zip(segments, plain_mask)
        ]
