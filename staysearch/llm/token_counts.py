"""Token counts of texts under a unigram vocabulary, without building the tokens.

Aho-Corasick lists every vocabulary piece that ends at a character; a
Viterbi pass over the characters carries only the best score and the number
of pieces that reached it.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Stands for a space in the vocabulary's pieces.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a Python worker remembers; it starts anew when they are more.
REMEMBERED_WORDS = 500_000
_NORMAL = 1
#: Scores from here down mark pieces that only merging may form; a best path never takes them.
_NEVER = -1e8


@lru_cache(maxsize=2)
def read_pieces(model: bytes) -> tuple[tuple[str, float], ...]:
    """The ordinary pieces and scores of a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    return tuple((p.piece, p.score) for p in proto.pieces if p.type == _NORMAL and p.score > _NEVER)


class PieceCounter(dict):
    """Counts the pieces of a word's best path; remembers words it has seen.

    Of two paths with the same score to a character the one whose last piece
    starts earlier wins.  A character that is no piece of its own may stand as
    unknown, and counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]) -> None:
        super().__init__()
        if crossing := [p for p, _ in pieces if SPACE in p[1:]]:
            raise ValueError(f"pieces that reach past a space can't be counted word by word: {crossing[:3]}")
        self.trie = ahocorasick.Automaton()
        for piece, score in pieces:
            self.trie.add_word(piece, (len(piece), score))
        self.trie.make_automaton()
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = n = self.count(SPACE + word)
        return n

    def count(self, text: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        if len(self.trie):
            for end, piece in self.trie.iter(text):
                ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, found in enumerate(ending, 1):
            best, n, alone = float("-inf"), 0, False
            for length, score in sorted(found, reverse=True):  # the earliest start first
                alone |= length == 1
                if (total := scores[end - length] + score) > best:
                    best, n = total, counts[end - length] + 1
            if not alone and (total := scores[end - 1] + self.unknown) > best:
                best, n = total, counts[end - 1] + len(text[end - 1].encode())
            scores.append(best)
            counts.append(n)
        return counts[-1]


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> PieceCounter:
    return PieceCounter(read_pieces(model))


def count_pieces(text: str | None, counter: PieceCounter) -> int:
    """Pieces of a whole text.  Every space starts a word, as no piece reaches past one."""
    return sum(map(counter.__getitem__, text.replace(SPACE, " ").split(" "))) if text else 0


def token_count(text: Column, model: bytes) -> Column:
    """Number of pieces of each text's best path; a null or empty text has none.

    ``model`` is the content of a SentencePiece model file whose text rules
    leave characters as they are and put a space before the text.  Scores are
    added exactly, so ties are true ties however long the text is.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = piece_counter(model)
        return pa.array([count_pieces(t.as_py(), counter) for t in texts], pa.int64())

    return count(text)
