"""Operators on documents against plain Python; all texts are made up for the tests."""

import collections
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pharos.llm import (encoding, exact_dedup, graph, near_dedup, packing, pieces, quality_embeddings, quality_rules,
                        repeated_spans, token_store)

SCHEMA = "doc_id long, text string, best string, digest int"
LONG = "All of it is said once more. " * 3000


def invented(n, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = invented(120)
    near = base.split(" ")
    near[60] = "changed"
    return [(1, base), (2, " ".join(near)), (3, base), (4, None), (5, ""), (6, "  \n"), (7, "two words"), (8, "Two  words"),
            (9, LONG), (10, invented(90, 2)), (10, invented(90, 2)), (None, base), (12, "x́ 漢字 <|endoftext|>  a   b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "b", 1) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none, rows):
    out = exact_dedup.mark_exact_duplicates(docs).collect()
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    assert len(out) == len(rows)
    for r in out:
        own = groups[r.text or ""]
        assert (r.keep_id, r.group_size, r.best) == (max(own), len(own), "b")
    assert sum(r.kept for r in out) == len(groups)
    assert exact_dedup.mark_exact_duplicates(none).count() == 0


def test_exact_duplicates_sql(spark, smallest):
    import duckdb
    table = os.path.join(smallest, "documents.parquet")
    sql = exact_dedup.EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM '{table}'")
    assert sorted(map(tuple, exact_dedup.exact_duplicates(spark, smallest).collect())) == sorted(duckdb.sql(sql).fetchall())


def test_near_duplicates(docs, none):
    out = collections.defaultdict(set)
    for r in near_dedup.mark_near_duplicates(docs).collect():
        out[r.doc_id].add((r.n_shingles, r.component_id, r.kept))
    assert out[1] == {(116, 1, True)} and out[2] == {(116, 1, False)} and out[3] == {(116, 1, False)}
    assert out[4] == {(0, 4, True)} and out[5] == {(0, 5, True)} and out[6] == {(0, 6, True)}
    assert out[7] == {(1, 7, True)} and out[8] == {(1, 7, False)}
    assert near_dedup.mark_near_duplicates(none).count() == 0


def test_corpus_drops_near_duplicates_from_80_percent(spark):
    words = invented(304, 60).split(" ")
    changed = [w if i % 50 != 25 or i > 290 else "changed" for i, w in enumerate(words)]  # 270 of 330 shingles in common
    texts = [" ".join(words), " ".join(changed), invented(300, 61)]
    a, b = (set(near_dedup.shingle_set(t).tolist()) for t in texts[:2])
    assert 0.81 < len(a & b) / len(a | b) < 0.83
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(spark, frame, "").collect()} == {0, 2}
    assert all(r.kept for r in near_dedup.mark_near_duplicates(frame).collect())


def test_linked_pairs_against_all_pairs():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 60, 700))
    sets = [np.unique(np.concatenate([base[rng.random(len(base)) > p], rng.integers(0, 1 << 60, int(600 * p))]))
            for p in rng.choice([0.01, 0.05, 0.1, 0.3], 40)]
    want = [(a, b) for a in range(40) for b in range(a + 1, 40)
            if 100 * (c := len(np.intersect1d(sets[a], sets[b]))) >= 85 * (len(sets[a]) + len(sets[b]) - c)]

    def parts(pairs):
        group = list(range(40))
        for a, b in pairs:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i in range(40) if group[i] == g) for g in group}

    assert want and parts(near_dedup.linked_pairs(sets)) == parts(want)


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(1, 30)] + [(100, 90), (95, 90), (7, 7)]
    out = dict(map(tuple, graph.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert out == {i: 1 for i in range(2, 31)} | {100: 90, 95: 90}


def test_repeated_spans(spark, none):
    passage = "The first sentence is here now. A second one follows it at once. Then comes a third with more words. " * 1 + \
        "And the fourth ends what is said in all of these places. So the fifth is last."
    texts = {1: invented(40, 5) + " " + passage + " " + invented(30, 6), 2: invented(50, 7) + " " + passage + " " + invented(20, 8),
             3: invented(60, 9), 4: None, 5: "", 6: "Yes. No. Yes."}
    frame = spark.createDataFrame([(i, t, "b") for i, t in texts.items()], "doc_id long, text string, repeats string")
    out = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(frame).collect()}
    assert {i: r.text for i, r in out.items() if i != 2} == {i: t for i, t in texts.items() if i != 2}
    assert passage not in out[2].text and "fourth" not in out[2].text and out[2].repeats == "b"
    assert invented(50, 7) in out[2].text and invented(20, 8) in out[2].text
    assert repeated_spans.remove_repeated_spans(none).count() == 0


def test_repeated_spans_of_any_form(spark):
    """Long sentences, capitals and scripts without spaces; the cut ends at the word where the texts part."""
    rng = random.Random(11)
    plain = invented(52, 12).replace(".", "").replace(",", "")
    passages = [plain, plain[::-1].upper(), "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(60))]
    first = [f"{invented(40, 20 + i)} {p} {invented(40, 30 + i)}" for i, p in enumerate(passages)]
    around = [(invented(45, 40 + i) + " begin ", "end " + invented(35, 50 + i)) for i in range(3)]
    second = [f"{a}{p} {b}" for p, (a, b) in zip(passages, around)]
    # The last text has a passage of each of two others, side by side.
    both = f"{around[0][0]}{passages[0]} {passages[1]} last"
    frame = spark.createDataFrame(list(enumerate([*first, *second, both])), "doc_id long, text string")
    out = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(frame).collect()}
    assert [out[i].text for i in range(3)] == first
    assert [out[i + 3].text for i in range(3)] == [a + b for a, b in around]
    assert out[6].text == "last"  # its beginning is in an earlier text too


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_word_equals_whole_texts(name, rows):
    path = encoding.tokenizer_path(name)
    whole = Tokenizer.from_file(path)
    texts = [t for _, t in rows] + ["a. b, ,. .", " leading", "trailing ", "a\n  b \n c", "é, É. 1, a1.", "İ. ŉ, ﬁ\n\nx\n\n\ny", "a\n\n", "\n",
                                    "a\x01b \x02", "a\tb\u2003c\xa0 d", "One\ntwo$$$\n.three\n four's <a> naïve\n1"]
    rng = random.Random(8)
    texts += ["".join(rng.choice("ab.,'1é \n\n  \t\r\xa0A$_") for _ in range(40)) for _ in range(400)]
    got = encoding.WordEncoder(path).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 1000).astype(np.uint32)
    data = token_store.to_planes(ids, 64)
    assert (token_store.from_planes(data) == ids).all() and (token_store.from_planes(data, 100, 333) == ids[100:333]).all()
    assert len(token_store.from_planes(token_store.to_planes(ids[:0]))) == 0


def test_token_store(spark, docs, none, rows, tmp_path):
    path = encoding.tokenizer_path("byte_bpe_50k.json")
    token_store.write_tokens(docs, str(tmp_path / "some"), path)
    out = sorted(token_store.read_tokens(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    encoder, texts, start = encoding.WordEncoder(path), dict(rows), 0
    for r in out:
        assert (r.start, bytes(r.ids)) == (start, next(encoder.encode([texts[r.doc_id]])) + b"\2\0\0\0")
        start += r.n_tokens
    token_store.write_tokens(none, str(tmp_path / "none"), path)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_packing(docs, none, rows):
    path = encoding.tokenizer_path("word_bpe_49k.json")
    encoder, texts = encoding.WordEncoder(path), dict(rows)
    sequences, whole = collections.defaultdict(list), collections.Counter()
    for r in packing.pack_documents(docs, path, 256).collect():
        ids = next(encoder.encode([texts[r.doc_id]])) + b"\2\0\0\0"
        assert bytes(r.ids) == ids[4 * r.start:4 * (r.start + r.length)] and r.doc_tokens == len(ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id] += r.length
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert whole[4] == whole[5] == 1 and packing.pack_documents(none, path).count() == 0


def test_fullest_subset_is_best():
    rng = random.Random(4)
    for _ in range(200):
        counts = collections.Counter(rng.randint(1, 40) for _ in range(7))
        sums = {0}
        rest = counts - collections.Counter([max(counts)])
        for length in rest.elements():
            sums |= {s + length for s in sums}
        used = packing.fullest_subset(dict(counts), sorted(counts), 60)
        assert all(n <= counts[k] for k, n in used.items())
        assert sum(k * n for k, n in used.items()) == max(s for s in (x + max(counts) for x in sums) if s <= 60)


def test_pieces_equal_the_library(docs, none, rows):
    path = encoding.tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = collections.defaultdict(set)
    for i, t in rows:
        texts[i].add(t or "")
    for r in pieces.encode_pieces(docs, path).collect():
        assert r.text in texts[r.doc_id] and r.piece_ids == library.encode(r.text)
    assert pieces.encode_pieces(none, path).count() == 0


def labelled(n):
    good = [invented(80, 100 + i) for i in range(n)]
    return good + [" ".join(w.upper() + "!!" for w in t.split(" ")) for t in good], [1] * n + [0] * n


def test_quality_embeddings_on_unseen_texts(spark, none):
    texts, labels = labelled(40)
    model = quality_embeddings.train([quality_embeddings.text_features(t) for t in texts[5:75]], labels[5:75])
    frame = spark.createDataFrame(list(enumerate(texts[:5] + texts[75:] + [None, ""])), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality_embeddings.score_quality(frame, model).collect()}
    assert all(scores[i] > 0.5 for i in range(5)) and all(scores[i] < 0.5 for i in range(5, 10)) and 0 <= scores[10] == scores[11] <= 1
    assert quality_embeddings.score_quality(none, model).count() == 0


def test_quality_rules(spark, none):
    texts, labels = labelled(40)
    model = quality_rules.train([quality_rules.learning_features(t) for t in texts[5:75]], labels[5:75], [i % 10 for i in range(70)])
    again = "one two three four " * 20
    frame = spark.createDataFrame(list(enumerate(texts[:5] + texts[75:] + [None, "", again, "a#b\na#b\n\n é"])), "doc_id long, text string")
    out = {r.doc_id: r for r in quality_rules.judge_documents(frame, model).collect()}
    assert [out[i].kept for i in range(14)] == [True] * 5 + [False] * 9
    assert (out[12].n_words, out[12].n_repeat_words, out[12].base_failed) == (80, 80, True)
    assert (out[13].n_words, out[13].word_chars, out[13].n_symbols, out[13].n_dup_lines) == (3, 7, 2, 1)
    assert quality_rules.judge_documents(none, model).count() == 0


def test_pieces_by_word_equal_whole_texts(rows):
    path = encoding.tokenizer_path("piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=path), encoding.PieceEncoder(path)
    assert encoder.by_word
    rng = random.Random(9)
    texts = [t or "" for _, t in rows] + ["a▁b ▁ c", "x ", " y", "a\nb", "\na", "one\n\ntwo three", "a\x00b c"]
    texts += ["".join(rng.choice("ab.,'1é漢 \n\n  \t\r\xa0A$_") for _ in range(40)) for _ in range(400)]
    assert [np.frombuffer(g, "<u4").tolist() for g in encoder.encode(texts)] == [library.encode(t) for t in texts]
