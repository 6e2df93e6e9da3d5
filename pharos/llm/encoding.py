"""Token ids of whole texts with public tokenizer files; words that neighbouring texts share are encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: Characters of the texts whose words are looked at together, and tokens that are put in place at once.
TOGETHER, PLACED = 16_000_000, 2_000_000
#: Words that one call of the tokenizer gets; it slows down on longer lines.
GROUP = 200
#: White space whose split depends on what surrounds it: all but a space, one or two line feeds, or a line feed and a space.
_OTHER = r"\t\v\f\r\x1c-\x1f\x85\pZ"
_RUN = rf"[{_OTHER}][\n{_OTHER}]|\n[\n{_OTHER}](?:[\n{_OTHER}]|$)|\n[\t\v\f\r\x1c-\x1f\x85\xa0]|[\x01\x02]"
#: Stand for a line feed and for the start of the text; each begins a word.
_LINE, _START = "\x01", "\x02"
#: What stands for a space in a SentencePiece model.
SPACE = "▁"
#: A word as tokenizers split it: Latin letters that neither lower case nor composition turns into several characters,
#: then ASCII punctuation but the apostrophe.
_PARTS = rf"^(?P<head>[{_LINE}]?[A-Za-zÀ-ÖØ-öø-įı-ʯ]+)(?P<tail>[!-&(-/:-@\[-`{{-~]*)$"
#: Texts on which encoding by word must agree with encoding whole texts before it is used.
_PROBES = ("It's a test, isn't it. So, 12 345. -- (yes).\nNew line\n ends\there", " Äpfel 'quoted' naïve x² 漢字 かな. A\n\nb\n",
           "One$$$ two.\nThree (four)\nFIVE!! six_7 ...\n.eight", "\n", "", " ")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Sequences:
    """Many sequences of ids in one array."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids, lengths.astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def take(self, order: np.ndarray) -> np.ndarray:
        """The ids of the sequences in ``order``, one after the other."""
        lengths = self.lengths[order]
        shift = self.starts[order] - (np.cumsum(lengths) - lengths)
        return self.ids[np.arange(lengths.sum()) + np.repeat(shift, lengths)]


def _sequences(parts: list[Sequences]) -> Sequences:
    return Sequences(np.concatenate([np.zeros(0, np.uint32), *(p.ids for p in parts)]),
                     np.concatenate([np.zeros(0, np.int64), *(p.lengths for p in parts)]))


class ByWord:
    """Encodes texts; results equal those of the tokenizer on whole texts.

    Splitting before a space that no white space follows changes nothing for tokenizers that never join
    words, so each distinct word of many texts is encoded once. Other tokenizers get whole texts.
    """

    #: Texts that are encoded as a whole: by a pattern, and by what they contain.
    odd = _RUN
    added: list[str] = []
    by_word = True

    def _ids(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def _words(self, words: pa.Array) -> Sequences:
        """Ids of each word with what stands before it, which is a space unless the word begins with a mark."""
        raise NotImplementedError

    def _agrees(self) -> bool:
        return all(self._ids(p).tobytes() == self._by_word([p])[0] for p in _PROBES if not re.search(r"^\s| $|^$|  ", p))

    def _by_word(self, texts: list[str]) -> list[bytes]:
        lines = pc.replace_substring(pa.array([_START + t for t in texts], pa.string()), "\n", " " + _LINE)
        split = pc.split_pattern(lines, " ")
        words = split.flatten().dictionary_encode()
        known, order, ends = self._words(words.dictionary), words.indices.to_numpy(), split.offsets.to_numpy()
        tokens = np.concatenate([[0], np.cumsum(known.lengths[order])])[ends]
        out, at = [], 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(tokens, tokens[at] + PLACED, "right")) - 1)
            raw = known.take(order[ends[at]:ends[to]]).astype("<u4", copy=False).tobytes()
            places = (4 * (tokens[at:to + 1] - tokens[at])).tolist()
            out += [raw[a:b] for a, b in zip(places, places[1:])]
            at = to
        return out

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is the empty text."""
        sizes, at = np.cumsum([0, *(len(t or "") for t in texts)]), 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + TOGETHER, "right")) - 1)
            some = [t or "" for t in texts[at:to]]
            runs = pc.match_substring_regex(pa.array(some, pa.string()), self.odd).to_pylist()
            plain = [self.by_word and not run and not any(a in t for a in self.added) for t, run in zip(some, runs)]
            joined = iter(self._by_word([t for t, p in zip(some, plain) if p]))
            for text, p in zip(some, plain):
                yield next(joined) if p else self._ids(text).tobytes()
            at = to


class WordEncoder(ByWord):
    """Encodes with a ``tokenizers`` file, without adding special tokens.

    Their strings in a text become special tokens, or ordinary ones if ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer, self.plain = Tokenizer.from_file(path), plain
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark_id, self.mark = next(((i, t.content) for i, t in added.items() if t.special), (None, None))
        self.added = [t.content for t in added.values()]
        tokens, ids = zip(*self.tokenizer.get_vocab().items())
        self.opens, self.closes = (np.zeros(max(ids) + 1, bool) for _ in range(2))
        self.opens[list(ids)] = [t[0] in "ĠĊ" for t in tokens]
        self.closes[list(ids)] = [t.endswith("</w>") for t in tokens]
        self.by_word = self.mark is not None and self._agrees()

    def _ids(self, text: str) -> np.ndarray:
        self.tokenizer.encode_special_tokens = self.plain
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _line(self, text: str) -> np.ndarray:
        """Ids of a line of words; the special token between them is always taken as one."""
        self.tokenizer.encode_special_tokens = False
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _apart(self, words: list[str]) -> Sequences:
        """Ids of each word, from lines with a special token between words, which the tokenizer joins to none."""
        out = []
        for at in range(0, len(words), GROUP):
            ids = self._line(self.mark.join(words[at:at + GROUP]))
            marks = ids == self.mark_id
            ends = np.append(np.flatnonzero(marks), len(ids))
            out.append(Sequences(ids[~marks], np.diff(ends, prepend=-1) - 1))
        return _sequences(out)

    def _in_line(self, words: list[str]) -> Sequences:
        """Ids of words of letters, from lines of words; the tokens show where a word begins or ends.

        Each word has the space or line feed before it.
        """
        out = []
        for at in range(0, len(words), GROUP):
            some = words[at:at + GROUP]
            ids = self._line("".join(some))
            ends = np.append(np.flatnonzero(self.opens[ids])[1:], len(ids))
            if len(ends) != len(some):
                ends = np.flatnonzero(self.closes[ids]) + 1
            out.append(Sequences(ids, np.diff(ends, prepend=0)) if len(ends) == len(some) else self._apart(some))
        return _sequences(out)

    def _words(self, words: pa.Array) -> Sequences:
        """Ids of each word with what stands before it. Words that differ in their punctuation share the ids of their letters."""
        parts = pc.extract_regex(words, _PARTS)
        plain = parts.is_valid().to_numpy(zero_copy_only=False)
        heads, tails = (parts.filter(parts.is_valid()).field(i).dictionary_encode() for i in range(2))
        before = lambda w: "\n" + w[1:] if w[:1] == _LINE else w[1:] if w[:1] == _START else " " + w
        found = [self._in_line([before(w) for w in heads.dictionary.to_pylist()]), self._apart(tails.dictionary.to_pylist()),
                 self._apart([before(w) for w in words.filter(pa.array(~plain)).to_pylist()])]
        pool = _sequences(found)
        # A plain word is its letters and its punctuation; any other is one sequence of its own.
        n_heads, n_tails = len(heads.dictionary), len(tails.dictionary)
        first = np.empty(len(words), np.int64)
        second = np.full(len(words), len(pool.lengths))
        first[plain], second[plain] = heads.indices, tails.indices.to_numpy() + n_heads
        first[~plain] = np.arange(len(words) - plain.sum()) + n_heads + n_tails
        pool = Sequences(pool.ids, np.append(pool.lengths, 0))
        return Sequences(pool.take(np.stack([first, second], 1).ravel()), pool.lengths[first] + pool.lengths[second])


class PieceEncoder(ByWord):
    """Encodes with a SentencePiece model that puts a space before each text."""

    odd = _RUN + r"|^[ \n]| $|^$"

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.opens = np.array([p[:1] == SPACE or p == "<0x0A>" for p in self.pieces])
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.pieces) and self._agrees()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), "<u4")

    def _words(self, words: pa.Array) -> Sequences:
        order = [w[1:] if w[:1] == _START else w for w in words.to_pylist()]
        after_line = np.array([w[:1] == _LINE for w in order], bool)
        places, out = [np.flatnonzero(~after_line), np.flatnonzero(after_line)], []
        for place, before in zip(places, " \n"):
            for at in range(0, len(place), GROUP):
                some = [before + order[i].removeprefix(_LINE) for i in place[at:at + GROUP]]
                ids = self._ids("".join(some).removeprefix(" "))[before == "\n":]  # a space is put before a line feed too
                ends = np.append(np.flatnonzero(self.opens[ids])[1:], len(ids))
                if len(ends) != len(some):
                    each = [self._ids(w.removeprefix(" "))[before == "\n":] for w in some]
                    ids, ends = np.concatenate(each), np.cumsum([len(e) for e in each])
                out.append(Sequences(ids, np.diff(ends, prepend=0)))
        pool = _sequences(out)
        back = np.empty(len(order), np.int64)
        back[np.concatenate(places)] = np.arange(len(order))
        return Sequences(pool.take(back), pool.lengths[back])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process."""
    return WordEncoder(path)
