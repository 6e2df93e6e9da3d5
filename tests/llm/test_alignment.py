"""Alignment of two tokenizers against comparing all tokens of a text; all texts are made up for the tests."""

import collections
import hashlib
import random

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pharos.llm import alignment, encoding
from pharos.llm.storage import saved

WORDS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plainly(texts):
    """The results for each text from byte ranges of all its tokens."""
    words, pieces = Tokenizer.from_file(encoding.tokenizer_path(WORDS)), sentencepiece.SentencePieceProcessor(model_file=encoding.tokenizer_path(PIECES))
    words.encode_special_tokens = True
    spelled = alignment.byte_level_spelling(words.get_vocab())
    found, counts = [], collections.Counter()
    for text in texts:
        a = [(i, spelled[i]) for i in words.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or any(b"".join(s for _, s in side) != b" " + text.encode() for side in (a, b)):
            a = b = []
        ranges = []
        for side in (a, b):
            at, own = 0, []
            for i, s in side:
                own.append((i, at, at + len(s)))
                at += len(s)
            ranges.append(own)
        links = [(i, j) for i, p, q in ranges[0] for j, r, s in ranges[1] if p < s and r < q]
        ends = sorted({q for *_, q in ranges[0]} & {q for *_, q in ranges[1]})
        groups = [[[str(i) for i, p, q in side if start <= p and q <= end] for side in ranges] for start, end in zip([0, *ends], ends)]
        found.append((len(a), len(b), groups, links))
        counts.update(set(links))
    best = collections.Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for n_a, n_b, groups, links in found:
        line = ";".join("|".join(map(",".join, g)) for g in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links),
               hashlib.sha256(line.encode()).hexdigest() if n_a else "")


@pytest.mark.parametrize("chunk", [300, 10_000_000])
def test_equals_comparing_all_tokens(spark, chunk, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    rng = random.Random(2)
    words = ["the", "of", "unlikely", "naïve", "漢字", "x²", "don't", "A1", "--", "Überzeugung", "12,345", "\U0001f600"]
    texts = [None, "", " ", "a", "a▁b", "<|endoftext|> here </s>", "  two  spaces ", "\n\nlines\n", "tab\there", "same words here", "same words here"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ". ", "  ", ""]) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    rows = [(i // 2 if i else None, t, "x", 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, chunk int").repartition(3)
    paths = [encoding.tokenizer_path(n) for n in (WORDS, PIECES)]
    out = alignment.align_tokenizers(docs, *paths).collect()
    assert collections.Counter(map(tuple, out)) == collections.Counter((r[0], *w) for r, w in zip(rows, plainly(texts)))
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_large_rows_are_not_gathered(spark):
    """Rows of 8 MB each go to row groups of a few rows, so that a task holds no more of them."""
    numbers = F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: F.xxhash64(i, "id"))
    back = saved(spark.range(0, 12, 1, 1).select("id", numbers.alias("numbers")), "large-rows", large_rows=True)
    file = pq.ParquetFile(back.inputFiles()[0].removeprefix("file://"))
    assert max(file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)) <= 6
    assert back.agg(F.sum(F.size("numbers"))).first()[0] == 12_000_000
