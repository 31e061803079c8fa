"""Tokenization using the ``tokenizers`` library, with a cache so most words are encoded only once.

A byte-level BPE tokenizer never merges across the boundary where a space or newline precedes a
visible character, or where a letter precedes punctuation. Text can therefore be split there and
the token ids of each segment cached. The output is identical to encoding the whole text with the
library, in a fraction of the time. Other tokenizer types fall back to encoding whole texts.
"""

import json
import os
import string
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from homefeed.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    splitmix64,
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Two-byte characters with these lead bytes are Latin or Cyrillic letters, except U+00D7 and U+00F7.
_LETTER_LEAD_BYTES = b"\xc3\xc4\xc5\xd0\xd1"
_IS_LETTER_LEAD_BYTE = bytes(byte in _LETTER_LEAD_BYTES for byte in range(256))

# A cache key packs a segment's bytes and length into two uint64s. Longer segments are not cached.
_KEY_BYTES = 15
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_CACHE_SLOT_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("place", "u4"), ("count", "u4")]
)
_SLOT_BITS = 22
# An arbitrary large odd number, so that equal changes to head and tail do not cancel in the hash.
_TAIL_HASH_MULTIPLIER = 3**40
_POOL_IDS = 12_000_000
# This batch size keeps the working arrays in the CPU cache.
_BYTES_PER_BATCH = 2**17


def _supports_fast_split(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not model.get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask(byte_values: bytes | set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _bytes_to_unicode() -> np.ndarray:
    """Map each byte to its vocabulary code point: itself if printable, else the next above 255."""
    code_points = np.arange(256, dtype="<u2")
    is_printable = _build_byte_mask(set(map(ord, ByteLevel.alphabet())))
    code_points[~is_printable] = 256 + np.arange(np.count_nonzero(~is_printable))
    return code_points


def _build_letter_mask(text: bytes) -> np.ndarray:
    """Return a mask of the bytes that are part of a Latin or Cyrillic letter."""
    data = np.frombuffer(text, np.uint8)
    is_letter = (data | 32) - ord("a") < 26
    lead_idx = np.flatnonzero(np.frombuffer(text.translate(_IS_LETTER_LEAD_BYTE), bool))
    lead_idx = lead_idx[(data[lead_idx] != 0xC3) | (data[lead_idx + 1] | 32 != 0xB7)]
    is_letter[lead_idx] = is_letter[lead_idx + 1] = True
    return is_letter


class CachingEncoder:
    """A tokenizer built from its JSON definition, with a cache of at most 150 MB."""

    def __init__(self, definition: str):
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._cuts_texts = _supports_fast_split(config)
        # Never split a special token or the whitespace preceding it.
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        ambiguous_bytes = {*_SPACE_LEAD_BYTES, *(token[0] for token in special_tokens)}
        self._is_visible = _build_byte_mask(set(range(ord("!"), 256)) - ambiguous_bytes)
        self._is_punctuation = _build_byte_mask(
            set(string.punctuation.encode()) - set(b"".join(special_tokens))
        )
        self._is_blank = _build_byte_mask(b" \n")
        self._spellings = _bytes_to_unicode()
        self._forget(_POOL_IDS)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if not (self._cuts_texts and texts):
            ids = [self._ask_library(text) for text in texts]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                map(len, ids)
            )
        sizes = np.fromiter(map(len, texts), np.int64)
        ids, counts = zip(
            *(
                self._encode_cut(texts[batch])
                for batch in split_by_weight(sizes, _BYTES_PER_BATCH)
            )
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _ask_library(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _forget(self, pool_size: int) -> None:
        self._slots = np.zeros(2**_SLOT_BITS, f"V{_CACHE_SLOT_DTYPE.itemsize}")
        self._pool, self._used = np.empty(pool_size, np.uint32), 0

    def _encode_cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts into cacheable segments and return their ids and per-text id counts."""
        buffer = b"".join(texts)
        text_offsets = lengths_to_offsets(map(len, texts))
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_letter = _build_letter_mask(buffer)
        non_letter_idx = np.flatnonzero(~is_letter)
        blank_idx = non_letter_idx[
            self._is_blank.take(data[non_letter_idx]) & ~is_boundary[non_letter_idx + 1]
        ]
        blank_idx = blank_idx[self._is_visible.take(data[blank_idx + 1])]
        # A space is attached to the following word, while a newline forms its own segment.
        is_boundary[blank_idx] = is_boundary[
            blank_idx[data[blank_idx] == ord("\n")] + 1
        ] = True
        punct_idx = non_letter_idx[self._is_punctuation.take(data[non_letter_idx])]
        is_boundary[punct_idx[is_letter[punct_idx - 1]]] = True

        bounds = np.flatnonzero(is_boundary)
        pool_offsets, counts = self._find(
            buffer, bounds, np.append(non_letter_idx, len(data))
        )
        id_offsets = lengths_to_offsets(counts)[np.searchsorted(bounds, text_offsets)]
        return self._pool.take(concat_ranges(pool_offsets, counts)), np.diff(id_offsets)

    def _find(
        self, buffer: bytes, bounds: np.ndarray, non_letter_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's pool offset and id count, encoding and adding any cache misses."""
        if self._used + len(buffer) > len(self._pool):
            self._forget(max(_POOL_IDS, len(buffer)))
        starts, lengths = bounds[:-1], np.diff(bounds)
        windows = sliding_uint64(buffer)
        key_lengths = np.minimum(lengths, _KEY_BYTES + 1)
        heads = windows[starts] & _PREFIX_MASKS.take(key_lengths, mode="clip")
        tails = windows[starts + 8] & _PREFIX_MASKS[:8].take(
            key_lengths - 8, mode="clip"
        )
        tails |= key_lengths.view(np.uint64) << 56
        slots = (
            splitmix64(heads + tails * _TAIL_HASH_MULTIPLIER) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots).view(_CACHE_SLOT_DTYPE)

        misses = np.flatnonzero((entries["head"] != heads) | (entries["tail"] != tails))
        segments = np.stack([bounds[misses], bounds[misses + 1]], axis=1)
        word_starts = segments[:, 0] + (heads[misses] & 255 == ord(" "))
        is_word = (
            non_letter_idx[np.searchsorted(non_letter_idx, word_starts)]
            >= segments[:, 1]
        )
        ids, id_offsets = self._encode_pieces(
            buffer, segments[is_word], segments[~is_word]
        )
        misses = np.append(misses[is_word], misses[~is_word])
        entries["head"][misses], entries["tail"][misses] = heads[misses], tails[misses]
        entries["place"][misses], entries["count"][misses] = self._used + id_offsets[
            :-1
        ], np.diff(id_offsets)
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._slots[slots[cacheable]] = entries.view(self._slots.dtype)[cacheable]
        return entries["place"].astype(np.int64), entries["count"].astype(np.int64)

    def _encode_pieces(
        self, buffer: bytes, words: np.ndarray, non_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments given as ``(start, end)`` rows; return ids and offsets, ``words`` first.

        The pre-tokenizer would not split ``words``, so they are passed directly to the BPE model,
        which takes half the time.
        """
        byte_level_text = (
            self._spellings.take(np.frombuffer(buffer, np.uint8))
            .tobytes()
            .decode("utf-16le")
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for start, end in zip(*words.T.tolist()):
            for token in tokenize(byte_level_text[start:end]):
                ids.append(token.id)
            offsets.append(len(ids))
        for start, end in non_words.tolist():
            ids += self._ask_library(buffer[start:end])
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)
