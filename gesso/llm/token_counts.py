"""Token counts of whole texts by a whole-token shortcut.

Most words of a text are single tokens of the vocabulary. Which vocabulary
strings encode alone as exactly one token is proved beforehand with the
tokenizer itself; those pieces count as one without any merging, and only the
other pieces go through the tokenizer's merges.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gesso.llm.common import Memory, prepare, remembered
from gesso.llm.tokens import WordSplitter, read_vocabulary, words_of


def whole_tokens(spec: str) -> frozenset[str]:
    """Vocabulary strings, as the splitter gives them, that encode alone as one token.

    Each candidate is encoded by the tokenizer and kept only if one id comes
    out and splitting gives the candidate itself, so a hit needs no merge.
    """
    tokenizer, splitter = Tokenizer.from_str(spec), WordSplitter(spec)
    end = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    back = {letter: byte for byte, letter in enumerate(splitter.letters)}
    words = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token.endswith(end) and len(token) > len(end):
            try:
                words.append(bytes(back[x] for x in token[:len(token) - len(end)]).decode())
            except (KeyError, UnicodeDecodeError):
                continue  # a part of a character is no piece of its own
    found = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(word for word, x in zip(words, found, strict=True)
                     if len(x.ids) == 1 and splitter.pieces(word) == [word])


class TokenCounter:
    """Counts tokens of texts exactly as the library does."""

    def __init__(self, spec: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splitter, self.whole = WordSplitter(spec), whole
        self.merged = Memory(self._merge)
        self.by_word = Memory(self._word)

    def _merge(self, piece: str) -> int:
        return len(self.tokenizer.model.tokenize(self.splitter.spelled(piece)))

    def _word(self, word: str) -> int:
        pieces = self.splitter.pieces(word)
        if pieces is None:
            return self._encoded(word)
        return sum(1 if piece in self.whole else self.merged[piece] for piece in pieces)

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.splitter.pattern is None:
            return self._encoded(text)
        return sum(map(self.by_word.__getitem__, words_of(text)))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, without added special tokens.

    ``vocabulary`` is the path of a tokenizers JSON file. A null or empty text
    has none; a column that already has the name ``into`` is replaced. Texts
    never leave their partition.
    """
    prepare(docs.sparkSession)
    spec = read_vocabulary(vocabulary)
    whole = whole_tokens(spec) if WordSplitter(spec).pattern else frozenset()
    key = f"counts-{uuid.uuid4().hex}"

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = remembered(key, lambda: TokenCounter(spec, whole))
        return pa.array(np.fromiter(map(counter.count, texts.to_pylist()), np.int64, len(texts)))

    return docs.withColumn(into, counted(F.col(text)))


def count_tokens_job(spark: SparkSession, source_dir: str, vocabulary: str | None = None,
                     limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return (count_tokens(docs, vocabulary)
            .select("doc_id",
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
