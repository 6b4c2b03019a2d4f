"""Resampling documents towards a target distribution by hashed word n-grams.

The corpus and the target texts are each described by how often n-grams fall into hash buckets.  A
bucket's gain is the logarithm of its frequency in the target by that in the corpus, a
document's weight is the mean gain of its n-grams, and a draw with Gumbel noise added to the weights takes
documents with probabilities in proportion to their exponentials, without replacement.

Words are found in UTF-8 bytes: a table of 256 bytes puts A-Z into lower case and blanks out
separators, so that ``bytes.split`` yields the words.  An n-gram's checksum extends that of the n-gram without its last word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.ordering import numbered
from tidewatch.llm.stored import stored

#: For each byte: A-Z in lower case, other letters, digits and all bytes beyond ASCII as they are, the rest as blanks.
TABLE = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

#: Bytes of a text that are split into words together; bounds the memory that a long text takes.
PART_BYTES = 1_000_000


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about PART_BYTES."""
    start, length = 0, PART_BYTES
    while start < len(text):
        part = text[start:start + length].translate(TABLE)
        if start + length < len(text):
            end = part.rfind(b" ")
            if end < 0:  # a word longer than the part
                length *= 2
                continue
            part = part[:end]
        yield part.split()
        start, length = start + len(part), PART_BYTES


def ngram_codes(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """Checksums of all runs of up to ``longest`` words joined by blanks: (words in a run, checksums), in parts."""
    last: dict[int, list[int]] = {n: [] for n in range(1, longest + 1)}  # checksum of the run that ends with the word before
    for words in word_lists(text):
        if not words:
            continue
        codes = list(map(crc32, words))
        yield 1, codes
        for n in range(2, longest + 1):
            shorter = last[n - 1] + codes[:-1]
            last[n - 1] = codes[-1:]
            codes = [crc32(b" " + word, code) for word, code in zip(words[len(words) - len(shorter):], shorter)]
            if codes:
                yield n, codes


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; sums are made by Spark, one row a bucket is collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    for _, codes in ngram_codes(text.as_py(), longest):
                        found = Counter(codes)
                        own = np.fromiter(found, np.int64, len(found)) % buckets
                        np.add.at(totals, own, np.fromiter(found.values(), np.int64, len(found)))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket int, n long")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed frequency in the target by that in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of the document's n-grams rounded down (0 without any)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = features = total = 0
                for n, codes in ngram_codes(text.as_py() or b"", longest):
                    words += len(codes) if n == 1 else 0
                    features += len(codes)
                    total += int(gains[np.array(codes) % len(gains)].sum())
                rows.append((words, features, total // features if features else 0))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long"
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value that follows from ``seed`` and the key, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document's weight and score for the distribution of ``target``, and its rank if it is drawn.

    Returns doc_id, n_features, weight, score and rank.  ``percent`` of the documents with
    ``least_words`` words or more are drawn, those with the highest scores, ties to the smaller doc_id; ``rank``
    is null for the others.  A null text counts as empty: no features and weight 0.  Rows that repeat a
    doc_id are weighed and drawn each on their own.  Without target texts all gains come from the corpus alone.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(document_weights(documents, gains, longest).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    ).withColumn("eligible", F.col("n_words") >= least_words))
    drawn = scored.where("eligible").count() * percent // 100
    ranked = numbered(scored, F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"))
    rank = F.when(F.col("number") <= drawn, F.col("number"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
