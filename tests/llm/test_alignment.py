"""Aligned tokens equal those found text by text with both libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from termtally.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def _expected(rows):
    bpe = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    # Characters that stand for the bytes of a byte-level token: printable Latin-1 ones
    # stand for themselves, the others for the characters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of_char = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    docs = []
    for doc_id, text in rows:
        spaced, a, b = " " + (text or ""), [], []
        if text:
            a = [(i, bytes(of_char[c] for c in bpe.id_to_token(i))) for i in bpe.encode(spaced, add_special_tokens=False).ids]
            b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                  else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
            if {b"".join(t for _, t in side) for side in (a, b)} != {spaced.encode()}:
                a = b = []
        groups, end_a, end_b, left, right = [], 0, 0, iter(a), iter(b)
        while end_a < len(spaced.encode()) and a:
            group = [], []
            while not group[0] or end_a != end_b:
                side = 0 if end_a <= end_b else 1
                i, token = next((left, right)[side])
                group[side].append(i)
                end_a, end_b = (end_a + len(token), end_b) if side == 0 else (end_a, end_b + len(token))
            groups.append(group)
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        docs.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    n = Counter(pair for d in docs for pair in d[4])
    best = Counter()
    for (x, _), count in n.items():
        best[x] = max(best[x], count)
    return sorted((i, a, b, g, links.total(), sum(m for p, m in links.items() if n[p] == best[p[0]]),
                   sum(m * n[p] for p, m in links.items()), digest) for i, a, b, g, links, digest in docs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_both_libraries(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = sorted(map(tuple, alignment.align_documents(spark, f"{data_root}/{folder}").collect()))
    assert got == _expected(rows)


def test_odd_texts_in_many_small_shares(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUNS", 1)
    texts = ["", None, " ", "a", "a", "▁ x", "<|endoftext|> <s>", "中文 \U0001f600́\r\n\t x", "ab" * 5_000,
             "café " * 200, "ﬁn ①", "\x00\x85"]
    rows = [(i // 2, text) for i, text in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    with open(os.path.join(FOLDER, alignment.MODEL_FILE), "rb") as file:
        documents, pairs = alignment.aligned_pairs(
            docs, alignment.read_ranks(os.path.join(FOLDER, alignment.RANKS_FILE)), file.read())
    assert sorted(map(tuple, documents.collect())) == _expected(rows)
    assert pairs.where("best").select("a").distinct().count() == pairs.select("a").distinct().count()
    none = alignment.aligned_pairs(docs.limit(0), {bytes([i]): i for i in range(256)},
                                   open(os.path.join(FOLDER, alignment.MODEL_FILE), "rb").read())
    assert [df.count() for df in none] == [0, 0]
