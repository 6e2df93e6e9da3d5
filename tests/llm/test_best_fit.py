"""Best-fit packing against plain sequential best fit and the tokenizer; all texts are made up for the tests."""

import collections
from bisect import bisect_left, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from pharos.llm import best_fit, encoding


def one_by_one(lengths, capacity):
    """Number of sequences when each document, the longest first, takes the narrowest gap that holds it."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        opened += at == len(gaps)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return opened


def test_successors_are_the_narrowest_free_gaps():
    rng = np.random.default_rng(5)
    for _ in range(200):
        documents, gaps = (np.sort(rng.integers(1, 30, rng.integers(0, 12)))[::-1] for _ in range(2))
        free, want = list(range(len(gaps))), []
        for length in documents:
            fits = [g for g in free if gaps[g] >= length]
            want.append(max(fits) if fits else -1)
            free = [g for g in free if g != want[-1]]
        assert best_fit.successors(documents, gaps).tolist() == want


@pytest.mark.parametrize("high", [6, 40, 101])
def test_as_few_sequences_as_sequential_best_fit(high):
    rng = np.random.default_rng(high)
    for n in (0, 1, 2000):
        lengths = rng.integers(1, high, n)
        sequence, offset, filled = best_fit.best_fit(lengths, 100)
        assert filled.max(initial=0) <= 100 and filled.sum() == lengths.sum()
        for s in range(len(filled)):
            own = np.flatnonzero(sequence == s)
            own = own[np.argsort(offset[own])]
            assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
        assert len(filled) <= one_by_one(lengths.tolist(), 100) * 1.01 + 1


def test_documents_stay_whole_across_tasks(spark):
    texts = [None, "", "  ", "a b", "word " * 150, "many more words stand here. " * 90, "é 漢字 <|endoftext|>"] * 12
    rows = [(i // 2 if i else None, t, "x", 1) for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, filled string, piece int").repartition(7)
    path = encoding.tokenizer_path("word_bpe_49k.json")
    whole, capacity = Tokenizer.from_file(path), 64
    want = collections.Counter()
    for i, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID]
        want.update((i, n, at, np.array(ids[at:at + capacity], "<u4").tobytes()) for n, at in enumerate(range(0, len(ids), capacity)))
    out = best_fit.pack_whole(docs, path, capacity).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in out) == want
    sequences = collections.defaultdict(list)
    for r in out:
        assert r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert sum(2 * sum(n for _, n in parts) <= capacity for parts in sequences.values()) <= 1
    assert best_fit.pack_whole(docs.limit(0), path).count() == 0
