"""Encoding many texts with a byte-level BPE tokenizer, each distinct word once.

Such a tokenizer first splits a text into words and then encodes each word
alone. Texts of ASCII and Latin-1 letters are split here, for a whole block at a
time, by the same rule; words seen before come from a table of fixed size. All
other texts go to the tokenizer as a whole, so the ids are always its own.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from .byte_words import IS_SPACE, span_hashes

_SLOTS = 1 << 20
_WIDTH = 8

_KIND = np.full(256, 3, np.uint8)  # 0 white space, 1 letter, 2 digit, 3 other
_KIND[IS_SPACE] = 0
_KIND[48:58] = 2
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
#: Bytes whose texts the tokenizer splits itself: control characters, apostrophes (contractions), and all but U+00C0 to U+00FF.
_OTHER = np.ones(256, bool)
_OTHER[[*range(9, 14), *range(32, 127), *range(128, 192), 0xC3]] = False
_OTHER[39] = True


def word_starts(data: np.ndarray, offsets: np.ndarray, special: tuple[bytes, ...] = ()) -> np.ndarray:
    """Where the words that the tokenizer encodes start; together they cover all bytes.

    Texts with one of the ``special`` strings, which are tokens of their own, stay whole.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    kind = _KIND[data]
    space = kind == 0
    previous, following = np.roll(kind, 1), np.concatenate([space[1:], [True]])
    # A run of white space leaves its last character to the next word; only a blank joins that word.
    begins = (space & ((previous != 0) | (~following & ~edge[1:]))) | (~space & np.where(
        previous == 0, np.roll(data, 1) != 32, previous != kind))
    other = _OTHER[data]
    other[:-1] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs for times and divided by
    raw = data.tobytes() if special else b""
    for token in special:
        place = raw.find(token)
        while place >= 0:
            other[place] = True
            place = raw.find(token, place + 1)
    if other.any():
        lengths = np.diff(offsets)
        filled = np.flatnonzero(lengths)
        whole = np.add.reduceat(other.astype(np.int64), offsets[filled]) > 0
        begins &= ~np.repeat(whole, lengths[filled])
    return np.flatnonzero(begins | edge[:-1])


class BlockEncoder:
    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.special = tuple(x.content.encode() for x in tokenizer.get_added_tokens_decoder().values())
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.ids = np.zeros((_SLOTS, _WIDTH), np.uint32)
        self.sizes = np.zeros(_SLOTS, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each closed by ``end_id``, and the end of each text in them."""
        starts = word_starts(data, offsets, self.special) if len(data) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes = span_hashes(data, starts, ends)
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != hashes)
        new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        first = missing[first]
        words = [data[s:e].tobytes().decode() for s, e in zip(starts[first].tolist(), ends[first].tolist())]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)] if words else []
        new_sizes = np.fromiter(map(len, found), np.int64, len(found))
        new_ids = np.fromiter((i for x in found for i in x), np.uint32, int(new_sizes.sum()))
        new_at = np.cumsum(new_sizes) - new_sizes

        sizes = self.sizes[slots]
        sizes[missing] = new_sizes[which]
        text_of_word = np.searchsorted(offsets, starts, "right") - 1
        at = np.cumsum(sizes) - sizes + text_of_word
        # Several texts can start at one offset when some are empty; a word belongs to the last of them.
        words_before = np.searchsorted(starts, offsets[1:])
        text_ends = np.append(0, np.cumsum(sizes))[words_before] + np.arange(1, len(offsets))
        out = np.full(int(sizes.sum()) + len(offsets) - 1, end_id, np.uint32)
        known = np.ones(len(starts), bool)
        known[missing] = False
        known = np.flatnonzero(known)
        for i in range(_WIDTH):
            known = known[sizes[known] > i]
            out[at[known] + i] = self.ids[slots[known], i]
        repeats = sizes[missing]
        inside = np.arange(int(repeats.sum())) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        out[np.repeat(at[missing], repeats) + inside] = new_ids[np.repeat(new_at[which], repeats) + inside]

        short = np.flatnonzero(new_sizes <= _WIDTH)
        place, pick = np.unique(slots[first[short]], return_index=True)
        short = short[pick]
        self.keys[place], self.sizes[place] = new[short], new_sizes[short]
        for i in range(_WIDTH):
            has = new_sizes[short] > i
            self.ids[place[has], i] = new_ids[new_at[short[has]] + i]
        return out, text_ends


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> BlockEncoder:
    """The encoder of this process, kept from task to task with the words that it has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
    from tokenizers import Tokenizer

    return BlockEncoder(Tokenizer.from_str(tokenizer_json))
