"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

Merging pairs one by one gives a text exactly one valid piece sequence, and a sequence is valid
when every two neighbours would come out again if their joint text were merged alone. So the
encoder tries the longest piece at each position (all matches come from one Aho-Corasick pass),
keeps it if it is compatible with the piece before, and steps back otherwise. Positions from which
no continuation exists are remembered in a bitfield and never tried again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose pieces a worker remembers; those not met again for half as many new ones go.
REMEMBERED_WORDS = 400_000

# No piece holds a space after another character, so a text can be cut before such spaces.
_BREAK = re.compile(f"(?<=[^{SPACE}]){SPACE}")


class PieceEncoder(dict):
    """Ids of texts as little-endian int32 bytes; those of words seen before are remembered.

    The keys are words without the space before them.
    """

    def __init__(self, model_file: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.library.get_piece_size())
        self.bytes = {
            int(self.library.id_to_piece(i)[3:5], 16): i for i in ids if self.library.is_byte(i)
        }
        self.pieces = {
            self.library.id_to_piece(i): i for i in ids
            if not (self.library.is_byte(i) or self.library.is_control(i)
                    or self.library.is_unknown(i) or self.library.is_unused(i))
        }
        self.score = {piece: self.library.get_score(i) for piece, i in self.pieces.items()}
        characters = {c for piece in self.pieces for c in piece}
        if (len(self.bytes) != 256 or not characters <= self.pieces.keys()
                or any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)):
            raise ValueError(
                f"{model_file}: only merge-type models with byte fallback, whole characters as "
                "pieces and spaces at the start of pieces are supported"
            )
        self.matches = ahocorasick.Automaton()
        for piece in self.pieces:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.known = re.compile("[" + "".join(map(re.escape, sorted(characters))) + "]+|.", re.DOTALL)
        self.fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair again and again."""
        parts, score, never = list(text), self.score.get, float("-inf")
        scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], never)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], never)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """True if merging the joint text of two neighbours gives these two again."""
        pair = left, right
        if pair not in self.fits:
            if len(self.fits) >= REMEMBERED_WORDS:
                self.fits.clear()
            self.fits[pair] = self.merge(left + right) == [p for p in pair if p]
        return self.fits[pair]

    def backtrack(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all known.

        Mostly the longest matches, one after another, are the answer already.
        """
        longest = [piece for _, piece in self.matches.iter_long(text)]
        if all(map(self.compatible, ["", *longest], longest)) and "".join(longest) == text:
            return longest
        choices: list[list[str]] = [[] for _ in text]
        for end, piece in self.matches.iter(text):
            choices[end - len(piece) + 1].append(piece)  # shorter ones come first
        found: list[tuple[str, int]] = []
        at, failed, left = 0, 0, ""
        k = len(choices[0]) - 1
        while at < len(text):
            while k >= 0:
                piece = choices[at][k]
                if not failed >> (at + len(piece)) & 1 and self.compatible(left, piece):
                    break
                k -= 1
            if k >= 0:
                found.append((piece, k))
                at, left = at + len(piece), piece
                k = len(choices[at]) - 1 if at < len(text) else 0
            else:
                failed |= 1 << at
                piece, k = found.pop()
                at -= len(piece)
                left = found[-1][0] if found else ""
                k -= 1
        return [piece for piece, _ in found]

    def part(self, part: str) -> bytes:
        """Ids of a part of a normalised text."""
        ids: list[int] = []
        for run in self.known.findall(part):
            if run[0] in self.pieces:
                ids += map(self.pieces.__getitem__, self.backtrack(run))
            else:
                ids += map(self.bytes.__getitem__, run.encode("utf-8", "replace"))
        return np.array(ids, "<i4").tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word) or self.part(SPACE + word)
        if len(self) >= REMEMBERED_WORDS // 2:
            # Words still in use come back from here.
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; an empty text has none."""
        text = self.library.normalize(text)
        first, *words = _BREAK.split(text) if SPACE * 2 in text else text.split(SPACE)
        return self.part(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model, built once per worker process."""
    return PieceEncoder(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Ids of each whole text (array of int), without begin or end ids; a null text has none.

    ``model_file`` is a path that every executor can open.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model_file)
        for texts in batches:
            packed = [encoder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            yield pa.ListArray.from_arrays(
                pa.array(ends.astype("i4")), pa.array(np.frombuffer(b"".join(packed), "<i4"))
            )

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each id array; null counts as empty."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = piece_encoder(model_file).library
        for lists in batches:
            yield pa.array([library.decode(x.values.to_pylist() if x.is_valid else []) for x in lists],
                           pa.string())

    return decode(ids)


def tokenize_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its ``ids`` and their ``decoded`` text."""
    encoded = docs.select(F.struct("*").alias("doc"), encode_pieces(F.col(text), model_file).alias("ids"))
    return encoded.select("doc", "ids", decode_pieces(F.col("ids"), model_file).alias("decoded"))
