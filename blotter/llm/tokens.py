"""Token ids of whole texts, with each distinct piece of text tokenized once per task.

A byte-level BPE vocabulary never merges across the start of a word, so a text can be
cut before the white space that leads a word, and the ids of the pieces joined again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from blotter.llm.words import EXACT, IS_SPACE, hash_spans

# Pieces whose ids a worker remembers before it starts afresh (about 30 bytes each).
REMEMBERED = 2_000_000
# Pieces tokenized in one call.
RUN_PIECES = 512

# Bytes that may follow a cut: no white space, no lead byte of a longer white-space character
# and not the first byte of a special token, which ends the text before it.
OPENS_WORD = ~IS_SPACE
OPENS_WORD[[*range(0x20), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level BPE in ``TOKENIZER_DIR``.

    The driver reads it and tasks get its text, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = self.tokenizer.get_added_tokens_decoder()
        tokens = self.tokenizer.get_vocab()
        # Bytes of text that each id stands for: one per character of its token, if that isn't special.
        self.token_bytes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        for token, number in tokens.items():
            self.token_bytes[number] = len(token.encode() if number in special else token)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def text_ids(self, text: bytes) -> np.ndarray:
        # The batch call is the one that leaves out the offsets of tokens, which take much of the time.
        (found,) = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(found.ids, dtype=np.uint32)

    def tokenize(self, pieces: list[memoryview]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that can follow each other in a text, and the number of ids of each.

        They are tokenized as one text; the bytes behind each id tell where a piece ends.
        """
        ids = self.text_ids(b"".join(pieces))
        after, ends = np.cumsum(self.token_bytes[ids]), np.cumsum([len(p) for p in pieces])
        if len(ids) and after[-1] == ends[-1]:
            last = np.searchsorted(after, ends)
            if np.array_equal(after[last], ends):
                return ids, np.diff(last, prepend=-1)
        # Bytes that are no UTF-8 were replaced by longer characters.
        made = [self.text_ids(bytes(p)) for p in pieces]
        return np.concatenate(made), np.array([len(m) for m in made], dtype=np.int64)

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember the ids of pieces not met before, given in ascending order of their hashes."""
        view = memoryview(np.ascontiguousarray(data))
        pieces = [view[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        # Only a piece that opens with white space and a word can follow any other.
        follows = ((data[starts] == 0x20) | (data[starts] == 0x0A)) & (ends - starts > 1)
        follows &= OPENS_WORD[data[np.minimum(starts + 1, len(data) - 1)]]
        follows[::RUN_PIECES] = False
        runs = np.append(np.flatnonzero(~follows), len(pieces)).tolist()
        made = [self.tokenize(pieces[a:b]) for a, b in zip(runs[:-1], runs[1:])]
        sizes = np.concatenate([m[1] for m in made])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, len(self.pool) + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, at, sizes)
        self.pool = np.concatenate([self.pool, *(m[0] for m in made)])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each followed by ``end_id``, and each row's offsets in them."""
        cut = np.zeros(len(data), dtype=bool)
        cut[:-1] = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & OPENS_WORD[data[1:]]
        inner = offsets[offsets < len(data)]
        cut[inner[inner > 0] - 1] = False
        cut[inner] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        # In ascending order, neighbours are found near each other among the known pieces.
        codes, pieces = pd.factorize(hash_spans(data, starts, ends, EXACT), sort=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, pieces)
        new = np.ones(len(pieces), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != pieces[inside]
        if new.any():
            example = np.zeros(len(pieces), dtype=np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            self.learn(pieces[new], data, starts[example[new]], ends[example[new]])
            at = np.searchsorted(self.known, pieces)
        place = at[codes]
        sizes = self.size[place]
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(after) else 0
        ids = self.pool[np.repeat(self.first[place] - after + sizes, sizes) + np.arange(total)]
        bounds = np.concatenate([[0], after])[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder, kept between tasks."""
    return TextEncoder(vocabulary)
