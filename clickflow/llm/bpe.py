"""Byte-level BPE: encode texts by the ranks of a public vocabulary, and decode them again.

A text is cut by the vocabulary's split pattern. Each piece is encoded by
backtracking: an automaton finds the longest token at every byte, and a token
is accepted after another only if merging the two tokens' bytes by rank gives
back exactly these two. A sequence in which all neighbours agree is the one
that merging by rank produces, and each byte is given up at most once, so the
time grows linearly with the piece.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode's white space. No match of the split pattern runs from one of these chunks into the next, so the
# tokens of a chunk depend on nothing else and can be remembered. A word is cut from ASCII marks after it, as
# it then needs to be encoded only once.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(rf" ?(?:[^\W\d_]++(?=[!-/:-@\[-`{{-~])|[^{WHITE}]+)|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

# Chunks whose tokens a worker remembers, and the longest chunk worth remembering.
REMEMBERED_CHUNKS = 200_000
REMEMBERED_LENGTH = 64
# Pairs of neighbours for which a worker remembers what fits.
REMEMBERED_PAIRS = 200_000


class BytePairEncoder:
    """Encodes and decodes by a ``.tiktoken`` file: one base64 token and its rank a line."""

    def __init__(self, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, map(bytes.strip, lines)))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(split_pattern)
        # The automaton takes text, so each byte stands as the character with its number.
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.reach = max(map(len, self.ranks))
        self.fitting = lru_cache(REMEMBERED_PAIRS)(self._fitting)
        self.last_merge = lru_cache(None)(self._last_merge)
        self.shorter = lru_cache(None)(self._shorter)
        self.encode_chunk = lru_cache(REMEMBERED_CHUNKS)(self._encode_chunk)

    def _last_merge(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts that merging by rank joins last to make this token of two bytes or more."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:], strict=False)]
            i = found.index(min(found))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _agree(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens by rank keeps them apart.

        The merges next to the seam are undone, newest first. If at some moment
        the parts that met at the seam could have merged before what was merged
        there, they would have.
        """
        ranks, never = self.ranks, len(self.ranks)
        before = never
        while ranks.get(left + right, never) >= before:
            newest_left = ranks[left] if len(left) > 1 else -1
            newest_right = ranks[right] if len(right) > 1 else -1
            if newest_left > newest_right:
                before, left = newest_left, self.last_merge(left)[1]
            elif newest_right >= 0:
                before, right = newest_right + 1, self.last_merge(right)[0]  # among equals, the left one merged first
            else:
                return True
        return False

    def _shorter(self, token: bytes) -> bytes | None:
        """The longest token that is a proper prefix of this one."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _fitting(self, left: bytes, token: bytes | None) -> bytes | None:
        """The longest token that begins this one, the whole included, and can stand after ``left``."""
        while token and not self._agree(left, token):
            token = self.shorter(token)
        return token

    def _backtrack(self, piece: bytes) -> list[bytes]:
        text, closed, fitting = piece.decode("latin-1"), set(), self.fitting

        def longest(at: int) -> bytes:
            # Every byte is a token, so the first match begins right here. No match looks further than the longest token.
            return next(self.automaton.iter_long(text[at : at + self.reach]))[1]

        found = [longest(0)]
        at = len(found[0])
        while at < len(piece):
            token = fitting(found[-1], longest(at))
            while token is None or at + len(token) in closed:
                if token is None:
                    closed.add(at)
                    token = found.pop()
                    at -= len(token)
                token = self.shorter(token)
                if found:
                    token = fitting(found[-1], token)
            found.append(token)
            at += len(token)
        return found

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in [chunk] if chunk.removeprefix(" ").isalpha() else self.pieces.findall(chunk):
            data = piece.encode()
            whole = self.ranks.get(data)
            ids += (whole,) if whole is not None else map(self.ranks.__getitem__, self._backtrack(data))
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        chunks = CHUNKS.findall(text)
        if max(map(len, chunks), default=0) <= REMEMBERED_LENGTH:
            return list(chain.from_iterable(map(self.encode_chunk, chunks)))
        found = (self.encode_chunk(c) if len(c) <= REMEMBERED_LENGTH else self._encode_chunk(c) for c in chunks)
        return list(chain.from_iterable(found))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def encoder(ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """One encoder a process and vocabulary."""
    return BytePairEncoder(ranks_path, split_pattern)


def encode(text: Column, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of each text. Special tokens' strings are ordinary text; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(ranks_path, split_pattern)
        for texts in batches:
            found = [np.array(bpe.encode(t.as_py() or ""), "i4") for t in texts]
            offsets = np.cumsum([0, *map(len, found)], dtype="i4")
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, "i4"), *found]))

    # Not deterministic for the planner only: columns derived from the ids must not encode again.
    return ids.asNondeterministic()(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that each list of token ids stands for. A null list counts as empty."""

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(ranks_path)
        for lists in batches:
            yield pa.array([bpe.decode(x.as_py() or []) for x in lists], pa.binary())

    return data(ids)


def round_trip(text: Column, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Encode each text and decode its ids again: a struct of the token count and two SHA-256 digests.

    ``ids_sha256`` is that of the decimal ids joined by commas, ``decoded_sha256`` that of the decoded
    bytes. Ids and bytes exist for one text at a time and never leave the task. A null text counts as empty.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(ranks_path, split_pattern)
        for texts in batches:
            rows = []
            for text in texts:
                ids = bpe.encode(text.as_py() or "")
                joined = ",".join(map(str, ids)).encode()
                rows.append((len(ids), sha256(joined).hexdigest(), sha256(bpe.decode(ids)).hexdigest()))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests.asNondeterministic()(text)
