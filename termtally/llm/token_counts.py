"""Token counts of texts under a SentencePiece model.

Texts reach the tokenizer in batches balanced by bytes, and only lengths leave
it.  No piece of the model reaches over a space between two other characters,
so long texts are cut there: each chunk costs the tokenizer little, whatever
the length of its text, and a repeated chunk is counted once in a worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.words import add_columns

MODEL_FILE = "piece_bpe_32k.model"
#: Chunks whose counts a worker remembers at most; then it starts anew.
REMEMBERED = 500_000

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_RARE_SPACE = re.compile(r"[^\S \n]")


def safe_chunks(text: str) -> list[str]:
    """Cut a text at single spaces between other characters and leave them out."""
    plain = not ("  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
                 or _RARE_SPACE.search(text))
    return text.split(" ") if plain else _SAFE_CUT.split(text)


class Counter:
    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, int] = {}
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        tokens = lambda text: self.model.encode(text, num_threads=1)
        self.cuts = (not any("▁" in piece.lstrip("▁") for piece in pieces)
                     and tokens("a b") == tokens("a") + tokens("b"))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin, end or other added ones."""
        cut = [safe_chunks(text) if self.cuts and "▁" not in text else [text] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*cut) - self.known.keys())
        self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return [sum(map(self.known.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> Counter:
    return Counter(model)


def with_token_count(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with column n_tokens; null and empty texts have 0.  A column
    n_tokens in ``docs`` is replaced."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    return add_columns(docs, "n_tokens long", lambda column: [_counter(model.value).count(column.to_pylist())])


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens and
    over_limit (more than ``limit`` tokens)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return with_token_count(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
