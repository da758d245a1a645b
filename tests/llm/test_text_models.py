"""Tokenizers, language profiles, language model and toxicity."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from termtally.llm import bpe, language, token_counts, toxicity

ODD_TEXTS = [
    None, "", " ", "  a b  c \n d ", "it's we'll 'twas ''s 'S 'red \n'st", "a" * 3000, "ab" * 500 + "  ",
    "日本語 テキスト", "\x00\x1c \x85 x　y", "🎉 🎉", "<|endoftext|> <s> x", "▁ ▁a b", "'", "the cat sat on the mat. " * 20,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "taken") for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[3:5])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_agrees_with_tiktoken_and_decodes(odd_docs, tokenizer_dir):
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir, bpe.RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.with_decoded(bpe.with_token_ids(odd_docs, ranks), ranks).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()
    both = bpe.with_round_trip(odd_docs, ranks)
    assert all(row.decoded == (row.text or "").encode() for row in both.collect())
    assert both.where("false").count() == 0


def test_long_pre_tokens_take_few_steps(tokenizer_dir, monkeypatch):
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir, bpe.RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, steps, pop = bpe.Encoder(ranks), [], bpe.RankQueue.pop
    monkeypatch.setattr(bpe.RankQueue, "pop", lambda queue: steps.append(1) or pop(queue))
    for part in ("st", "the", "in"):
        text = part * 10_000
        ids = encoder.encode(pa.array([text], pa.large_string()))[0]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert len(steps) < 1_000


def test_rank_queue_gives_lowest_rank_first():
    queue = bpe.RankQueue()
    queue.push(np.array([70_000, 5, 5, 64]), np.array([1, 9, 2, 3]))
    queue.push(np.array([5]), np.array([2]))
    found = []
    while (next_ := queue.pop()) is not None:
        found.append((next_[0], next_[1].tolist()))
    assert found == [(5, [2, 9]), (64, [3]), (70_000, [1])]


def test_token_counts_agree_with_sentencepiece(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = token_counts.with_token_count(odd_docs, path)
    assert counted.columns == ["doc_id", "text", "n_tokens"]
    for row in counted.collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text


def test_language_of_held_out_texts(spark):
    words = {"en": "the of and to in is that it was for", "de": "der die und in den von zu das mit sich",
             "fr": "de la le et les des en un du une"}
    texts = {lang: [" ".join(np.random.default_rng(i).choice(w.split(), 40)) for i in range(20)]
             for lang, w in words.items()}
    rows = [(lang, text) for lang, of in texts.items() for text in of[:10]] + [(None, "x y"), ("en", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    held = [(i, lang, text) for lang, of in texts.items() for i, text in enumerate(of[10:])]
    held += [(90, language.UNDETERMINED, t) for t in (None, "", "123 !?", "🎉")]
    docs = spark.createDataFrame(held, "doc_id long, lang string, text string")
    found = language.with_language(docs, profiles).collect()
    assert all(row.language == row.lang and 0 <= row.language_score <= 1 for row in found)
    assert {r.language for r in language.with_language(docs, {}).collect()} == {language.UNDETERMINED}


def test_toxicity_of_held_out_texts(spark):
    # Made-up texts; "grumbol" stands for an insult.
    random = np.random.default_rng(2)
    plain = lambda: " ".join(random.choice("the river runs past old mills and quiet fields".split(), 30))
    rows = [(i, plain() + (" you Grumbol! grumbols " if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id < 120").union(spark.sql("SELECT 500L, NULL"))
    model = toxicity.fit(docs, labels)
    scored = toxicity.with_toxicity(docs, model).where("doc_id >= 120").collect()
    assert all((row.toxicity >= 0.5) == (row.toxic == 1) for row in scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12")], "doc_id long, text string")
    assert len({row.toxicity for row in toxicity.with_toxicity(odd, model).collect()}) == 1
    unlearned = toxicity.fit(docs, labels.where("toxic = 0"))
    assert toxicity.with_toxicity(docs, unlearned).where("toxicity >= 0.5").count() == 0
