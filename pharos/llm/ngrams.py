"""Hashed features of words: the word itself and its character n-grams, in arrays for many words at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from pharos.llm.words import hash_words, windows

#: Lengths of the character n-grams; a mark stands before and after each word.
CHARS = (3, 4, 5)
#: Words whose values a process remembers; beyond it, it starts anew.
REMEMBERED = 150_000


def subword_features(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all ``words`` (UTF-8), the word each belongs to, and one over each word's number of features.

    A word has one feature for itself and one for each run of 3 to 5 bytes of it between two marks.
    """
    marked = [b"<" + w + b">" for w in words]
    lengths = np.array([len(m) for m in marked], np.int64)
    letters = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(words)), lengths)
    features, owners = [hash_words(marked)], [np.arange(len(words))]
    for n in CHARS:
        grams = windows(letters, n)
        inside = owner[:len(grams)] == owner[n - 1:n - 1 + len(grams)]
        features.append(grams[inside])
        owners.append(owner[:len(grams)][inside])
    owners = np.concatenate(owners)
    return (np.concatenate(features) % np.uint64(buckets)).astype(np.int64), owners, 1 / np.bincount(owners, minlength=len(words))


def word_values(words: list[bytes], worth: np.ndarray) -> np.ndarray:
    """For each word the average of ``worth`` over its features."""
    features, owners, share = subword_features(words, len(worth))
    return np.bincount(owners, worth[features], len(words)) * share


class WordValues:
    """Remembers a number for each word, worked out for many new words at once."""

    def __init__(self, work_out: Callable[[list[bytes]], np.ndarray]):
        self.work_out = work_out
        self.known: dict[bytes, float] = {}

    def __call__(self, texts: Iterable[list[bytes]]) -> list[np.ndarray]:
        texts = list(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*texts) - self.known.keys())
        if new:
            self.known.update(zip(new, self.work_out(new).tolist()))
        return [np.fromiter(map(self.known.__getitem__, words), np.float64, len(words)) for words in texts]
