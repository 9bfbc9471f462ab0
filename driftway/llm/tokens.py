"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

A text is cut by the tokenizer's split pattern, and each piece is encoded on its own.  A piece's
tokens are the only sequence in which every two neighbours would also come out of encoding just
those two, so a piece is encoded from left to right with the longest matching token, stepping back
to shorter ones where neighbours don't agree.  That takes time in proportion to the piece, however
long it is.
"""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.llm.texts import per_value

#: How a text is cut into pieces before byte pairs are merged: words, numbers, English endings after an
#: apostrophe, other signs, and white space but for the last character before a word.  The most frequent
#: pieces come first; no other order cuts a text differently as long as endings precede other signs.
SPLIT_PATTERN = r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Remembered pieces and neighbours per Python worker; past it they are worked out again.
REMEMBERED = 250_000


class Neighbours(dict):
    """Whether two tokens may stand next to each other, worked out once for every pair that occurs.

    A pair's key is the left id times 2**32 plus the right id.
    """

    def __init__(self, ranks: dict[bytes, int], tokens: np.ndarray):
        super().__init__()
        self.ranks, self.tokens = ranks, tokens

    def __missing__(self, pair: int) -> bool:
        """Merges the bytes of both, lowest rank first, and looks if just these two tokens are left."""
        left, right = self.tokens[pair >> 32], self.tokens[pair & 0xFFFFFFFF]
        parts, never = [bytes([b]) for b in left + right], math.inf
        while len(parts) > 1:
            merges = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            if (lowest := min(merges)) == never:
                break
            at = merges.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = agree = parts == [left, right]
        return agree


class BytePairs(dict):
    """A byte-level vocabulary; as a mapping, the packed ids of the text pieces seen so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = np.full(max(ranks.values()) + 1, None, object)
        self.tokens[list(ranks.values())] = list(ranks)
        self.neighbours = Neighbours(ranks, self.tokens)
        self.prefixes = ahocorasick.Automaton()
        for token in ranks:
            self.prefixes.add_word(token.decode("latin-1"), True)
        self.longest = max(map(len, ranks))

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of one piece of text."""
        ranks, neighbours, latin = self.ranks, self.neighbours, piece.decode("latin-1")
        if piece in ranks:
            return [ranks[piece]]
        done: list[int] = []
        sizes: list[int] = []
        dead: set[int] = set()
        at, size = 0, self.prefixes.longest_prefix(latin[:self.longest])
        while True:
            token = ranks.get(piece[at:at + size])
            if token is not None and at + size not in dead and (not done or neighbours[done[-1] << 32 | token]):
                done.append(token)
                sizes.append(size)
                at += size
                if at == len(piece):
                    return done
                size = self.prefixes.longest_prefix(latin[at:at + self.longest])
            elif size > 1:
                size -= 1
            else:
                dead.add(at)
                done.pop()
                size = sizes.pop()
                at -= size

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= self.longest:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None, pattern: regex.Pattern) -> bytes:
        return b"".join(map(self.__getitem__, pattern.findall(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids or b"", "<u4")].tolist())


def broadcast_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Token bytes and ranks of a rank file (base64 token, rank per line), sent to every executor.

    The default is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return spark.sparkContext.broadcast(ranks)


@lru_cache(maxsize=1)
def loaded_pairs(ranks: Broadcast) -> BytePairs:
    """The vocabulary's tables, built once in each Python worker."""
    return BytePairs(ranks.value)


def encode_texts(documents: DataFrame, ranks: Broadcast, text_column: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``documents`` with the binary column ``ids``: token ids as little-endian unsigned 32-bit integers.

    Null texts have no ids, like empty ones.  Special tokens in a text are ordinary text.
    """
    encode = per_value(lambda text: loaded_pairs(ranks).encode(text, regex.compile(pattern)), pa.binary())
    return documents.withColumn("ids", encode(text_column))


def decode_ids(encoded: DataFrame, ranks: Broadcast, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the binary column ``decoded``: the bytes that the ids stand for."""
    decode = per_value(lambda ids: loaded_pairs(ranks).decode(ids), pa.binary())
    return encoded.withColumn("decoded", decode(ids_column))


def encode_and_decode(documents: DataFrame, ranks: Broadcast, id_column: str = "doc_id", text_column: str = "text",
                      pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, ids, decoded) for every row: its text's packed token ids, and the bytes that those stand for.

    Each text is encoded once, to check that nothing is lost.  Null texts have no ids, like empty ones.
    """
    def both(text: str | None) -> dict:
        pairs = loaded_pairs(ranks)
        ids = pairs.encode(text, regex.compile(pattern))
        return {"ids": ids, "decoded": pairs.decode(ids)}

    tokens = per_value(both, pa.struct([("ids", pa.binary()), ("decoded", pa.binary())]))(text_column)
    return documents.select(F.col(id_column).alias("id"), tokens.alias("tokens")).select("id", "tokens.*")


def token_count(ids_column: str = "ids") -> Column:
    """Number of ids in a column of packed ids."""
    return (F.octet_length(ids_column) / 4).cast("long")
