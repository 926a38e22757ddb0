"""Count the tokens of documents under a unigram model of a tokenizer's pieces.

Each word is cut into the most probable sequence of pieces. Distinct words, sorted, are
a trie in depth-first order: what a word shares with the one before it keeps its forward
scores, so every prefix is scored once, and the end of each word stores its token count.
"""

from __future__ import annotations

import math
import os
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopflow.llm import texts

PIECES = "piece_bpe_32k.model"
WORD_START = "▁"
#: Words whose counts a task remembers.
KNOWN_WORDS = 1_000_000


@cache
def piece_scores(path: str) -> dict[str, float]:
    """Log probability of each piece: the vocabulary is ordered by frequency, which follows Zipf's law."""
    model = SentencePieceProcessor(model_file=path)
    kept = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (n + 1) for n in range(len(kept))))
    return {model.id_to_piece(i): -math.log(n + 1) - total for n, i in enumerate(kept)}


class WordCounter:
    """Token counts of words, remembered from call to call."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.known = scores, {}
        self.longest = max(map(len, scores), default=1)
        #: A byte of a character that no piece has.
        self.byte = min(scores.values(), default=0.0) - 1

    def learn(self, words: set[str]) -> None:
        """Count the words that are not known yet."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        get, before = self.scores.get, ""
        best, count = [0.0], [0]
        for word in sorted(words.difference(self.known)):
            text = WORD_START + word
            shared = len(commonprefix((before, text)))
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode(errors="surrogatepass"))
                score, n = best[end - 1] + size * self.byte, count[end - 1] + size
                for start in range(max(0, end - self.longest), end):
                    piece = get(text[start:end])
                    if piece is not None and best[start] + piece > score:
                        score, n = best[start] + piece, count[start] + 1
                best.append(score)
                count.append(n)
            self.known[word], before = count[-1], text


def token_counts(docs: DataFrame, pieces: str, text: str = "text") -> DataFrame:
    """Every row of docs, unchanged, with a struct column counted (n_words, n_tokens).

    Words are runs of characters other than white space. Empty, blank and NULL texts have
    none; characters outside the vocabulary count a token for each of their bytes. A
    column of docs that is already called counted is replaced.
    """
    out = docs.drop("counted").withColumn("counted", F.lit(None).cast("struct<n_words:long,n_tokens:long>"))

    def work(batches):
        counter = WordCounter(piece_scores(pieces))
        for batch in batches:
            at, found = batch.schema.get_field_index("counted"), []
            for first in range(0, batch.num_rows, 500):
                contents = [(t or "").split() for t in batch.column(text).slice(first, 500).to_pylist()]
                counter.learn({w for words in contents for w in words})
                found += [{"n_words": len(w), "n_tokens": sum(map(counter.known.__getitem__, w))} for w in contents]
            yield batch.set_column(at, batch.schema.field(at), pa.array(found, batch.column(at).type))

    return out.mapInArrow(work, out.schema)


def token_count_report(spark: SparkSession, location: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = texts.table(spark, location, "documents").select("doc_id", "text")
    counted = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return counted.select("doc_id", F.col("counted.n_words").alias("n_words"), F.col("counted.n_tokens").alias("n_tokens"))
