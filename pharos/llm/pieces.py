"""Encoding and decoding with a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once. At each position it reports every piece that ends
there, through its output links, and each relaxes the best score of that position (Viterbi).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from pharos.llm.encoding import tokenizer_path
from pharos.sources.tables import read_table

SPACE = "▁"
#: Words that a process remembers; beyond it, it starts anew.
REMEMBERED = 600_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6


class PieceModel:
    """A unigram or merge (BPE) model without text normalisation; ids equal those of the SentencePiece library.

    A unigram model scores pieces, and the best sum wins. A merge model ranks them by the order of merging, so a
    piece may follow another only if merging the text of both would stop at these two; one way remains then.
    """

    def __init__(self, data: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(data)
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or model.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and merge models that leave texts as they are can be used")
        self.merges = model.trainer_spec.model_type == 2
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.pieces = [p.piece for p in model.pieces]
        self.kinds = [p.type for p in model.pieces]
        if _USER in self.kinds:
            raise ValueError("models with user-defined pieces can't be used")
        self.unknown = self.kinds.index(_UNKNOWN)
        self.bytes = [i for i, k in enumerate(self.kinds) if k == _BYTE]
        self.score = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        self.letters = {p for p in self.score if len(p) == 1}
        # Spaces start pieces but never follow a letter in one, so words can be encoded apart.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.score)
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(model.pieces):
            if p.type == _NORMAL:
                self.automaton.add_word(p.piece, (len(p.piece), i, p.score))
        self.automaton.make_automaton()
        # The bytes that each piece stands for.
        self.spelled = [bytes([int(p[3:5], 16)]) if k == _BYTE else p.replace(SPACE, " ").encode() if k == _NORMAL else
                        " \u2047 ".encode() if k == _UNKNOWN else b"" for p, k in zip(self.pieces, self.kinds)]
        self.known: dict[str, bytes] = {}
        self.joined: dict[tuple[int, int], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges, the best-ranked first and of equals the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if (best := max(ranks)) == -np.inf:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``before`` and ``piece`` as they are; ``before`` is -1 at the start."""
        key = (before, piece)
        if key not in self.joined:
            if len(self.joined) > 4 * REMEMBERED:
                self.joined.clear()
            parts = [self.pieces[i] for i in key if i >= 0]
            self.joined[key] = self._merged("".join(parts)) == parts
        return self.joined[key]

    def _best(self, text: str) -> list[int]:
        """Pieces of ``text``, all of whose letters are in the model."""
        score, last, start = [0.0] + [-np.inf] * len(text), [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (length, piece, worth) in self.automaton.iter(text):
            begin = end + 1 - length
            total = score[begin] + (0.0 if self.merges else worth)
            if total > score[end + 1] and (not self.merges or self._may_follow(last[begin], piece)):
                score[end + 1], last[end + 1], start[end + 1] = total, piece, begin
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at = start[at]
        return out[::-1]

    def _word(self, word: str) -> bytes:
        out, at = [], 0
        for i, letter in enumerate(word):
            if letter not in self.letters:  # such letters are never part of a piece
                out += self._best(word[at:i])
                out += [self.bytes[b] for b in letter.encode("utf-8", "replace")] if self.bytes else [self.unknown]
                at = i + 1
        return np.array(out + self._best(word[at:]), "<i4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of ``text``; null and empty texts have none."""
        if not text:
            return np.zeros(0, np.int32)
        text = self.prefix + text.replace(" ", SPACE)
        words = _WORD.findall(text) if self.by_word else [text]
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.known[words[i]] = self.known.get(words[i]) or self._word(words[i])
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model of this process, which keeps its words from task to task."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _round_trip(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = piece_model(path)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            ids = [model.encode(t) for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids])),
                pa.array([model.decode(i) for i in ids], pa.string())], ["doc_id", "piece_ids", "text"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, piece_ids`` and the ``text`` decoded from them, for each row of ``docs``; null becomes empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _round_trip(batches, model), "doc_id long, piece_ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    return encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
