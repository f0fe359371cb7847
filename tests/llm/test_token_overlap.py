import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lineworks.llm import token_overlap
from lineworks.llm.queries import overlapping_tokens
from lineworks.llm.token_overlap import Overlap, align_tokenizers, default_pieces, merge_cuts
from lineworks.llm.tokens import character_bytes, default_tokenizer


def test_pieces_start_where_a_plain_merge_is_after_as_many_steps():
    pick = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(pick.integers(0, 40, pick.integers(1, 30))) for _ in "ab")
        merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        steps = int(pick.integers(1, 9))
        cut_a, cut_b = merge_cuts(a, b, steps)
        want = [sum(side == 0 for _, side in merged[:k]) for k in [*range(0, len(merged), steps), len(merged)]]
        assert cut_a.tolist() == want
        assert (cut_a + cut_b).tolist() == [*range(0, len(merged), steps), len(merged)]


def test_links_do_not_depend_on_the_size_of_pieces():
    pick = np.random.default_rng(2)
    for _ in range(200):
        a, b = (np.unique(np.append(pick.integers(1, 50, pick.integers(0, 30)), 50)) for _ in "ab")
        spans_a, spans_b = (list(zip([0, *x[:-1]], x, strict=True)) for x in (a, b))
        want = {(i, j) for i, x in enumerate(spans_a) for j, y in enumerate(spans_b) if x[0] < y[1] and y[0] < x[1]}
        for steps in (1, 4, 1000):
            overlap = Overlap(a, b)
            got = [pair for links in overlap.links(steps) for pair in zip(*(x.tolist() for x in links), strict=True)]
            assert sorted(got) == sorted(want)
            assert set(a[overlap.ends_a]) == set(b[overlap.ends_b]) == set(a) & set(b)


def plain_alignment(texts: dict) -> dict:
    """The figures of each text, token by token."""
    byte_level, pieces = Tokenizer.from_file(default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=default_pieces())
    byte_level.encode_special_tokens = True
    letters = character_bytes()
    links, groups, sizes = {}, {}, {}
    for key, text in texts.items():
        ids_a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = pieces.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in byte_level.id_to_token(k)) for k in ids_a]
        spelled_b = [bytes([int(p[3:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, ids_b)]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            ids_a, ids_b, spelled_a, spelled_b = [], [], [], []
        owner_a, owner_b = ([k for k, x in enumerate(s) for _ in x] for s in (spelled_a, spelled_b))
        links[key] = [(ids_a[i], ids_b[j]) for i, j in sorted(set(zip(owner_a, owner_b, strict=True)))]
        sizes[key] = len(ids_a), len(ids_b)
        ends = sorted(set(np.cumsum([len(x) for x in spelled_a]).tolist()) & set(np.cumsum([len(x) for x in spelled_b]).tolist()))
        parts, start = [], 0
        for end in ends:
            sides = [",".join(str(ids[k]) for k in sorted(set(owner[int(start) : int(end)]))) for ids, owner in ((ids_a, owner_a), (ids_b, owner_b))]
            parts.append("|".join(sides))
            start = end
        groups[key] = ";".join(parts)
    count = Counter(pair for found in links.values() for pair in found)
    best: Counter = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {
        key: (*sizes[key], groups[key].count(";") + bool(groups[key]), len(found), sum(count[p] == best[p[1]] for p in found), sum(count[p] for p in found), groups[key])
        for key, found in links.items()
    }


ODD = ["", None, " ", "a", "<|endoftext|> is text", "<s>x</s>", "▁ a lower one eighth block", "tabs\tand\r\nlines\n\n", "naïve 漢字 🙂👩‍👩‍👧 \u0000 end", "x" * 3000, "the same text", "the same text", "  two  spaces  "]


@pytest.mark.parametrize("chunk_tokens", [10, 1 << 22])
def test_odd_texts_token_by_token(spark, monkeypatch, chunk_tokens):
    monkeypatch.setattr(token_overlap, "CHUNK_TOKENS", chunk_tokens)
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string").selectExpr("doc_id", "text", "1 as n_a", "2 as chunk")
    got = {r[0]: tuple(r[1:]) for r in align_tokenizers(rows).collect()}
    assert got == plain_alignment(dict(enumerate(ODD)))
    assert align_tokenizers(rows.limit(0)).collect() == []


def test_whole_table(spark, data_dir):
    texts = dict(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    want = {k: (*v[:-1], hashlib.sha256(v[-1].encode()).hexdigest() if v[-1] else "") for k, v in plain_alignment(texts).items()}
    assert {r[0]: tuple(r[1:]) for r in overlapping_tokens(spark, f"{data_dir}/sf0.001").collect()} == want
