"""Toxicity of texts by gradient-boosted trees over a few dense features, with calibrated scores.

Labelled texts give a lexicon: words and beginnings of words that toxic texts hold far more often
than others.  A text's features are how densely it uses the lexicon, how often near a word
that addresses the reader, and its rates of capitals, punctuation and disguised spellings.  Trees judge the
features, and isotonic regression on texts that the trees haven't seen turns their output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

#: About so many texts with each label are learned from, all if there are fewer.
SAMPLE_TEXTS = 5_000

#: Share of them that the scores are calibrated with; the trees learn from the others.
CALIBRATION_SHARE = 0.3

#: Score from which a text counts as toxic.
THRESHOLD = 0.3

#: Letters of the word beginnings in the lexicon, besides whole words.
BEGINNINGS = (5, 7)

#: Lowest logarithm of the odds ratio of a telling entry and of a strong one, and the standard errors that it must lie above zero.
TELLING, STRONG, CERTAINTY = 1.5, 3.0, 3.0

#: Words that address the reader, in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset((
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
    "ti", "tus", "usted", "ustedes", "vosotros", "vuestro",
    "tuo", "tua", "voi", "você", "vocês", "seu", "sua",
))

#: Words on either side within which an entry counts as near such a word.
NEARBY = 5

#: Characters of a text that are looked at together, and words whose weights are remembered; both bound memory.
PART_CHARACTERS, REMEMBERED = 1_000_000, 200_000

FEATURES = (
    "strong", "telling", "weight", "strong_words", "near_second_person", "second_person",
    "capitals", "exclamations", "punctuation", "disguised", "length",
)

_WORD = re.compile(r"[^\W\d_]+")

_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_SUBSTITUTE = np.isin(np.arange(256), list(b"0123456789@$*!|"))


def text_parts(text: str) -> Iterator[str]:
    """A text in parts of about PART_CHARACTERS that end at white space."""
    start = 0
    while start < len(text):
        space = re.compile(r"\s").search(text, start + PART_CHARACTERS)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def entries(word: str) -> tuple[str, ...]:
    """What the lexicon may hold of a word: itself, and its beginnings, marked by a star."""
    return (word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n])


class Weights(dict):
    """The highest weight of a word's entries in the lexicon, 0 if it has none; looked up once and then remembered."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = max(self.lexicon.get(entry, 0.0) for entry in entries(word))
        return found


def disguised_spellings(data: np.ndarray) -> int:
    """Places in UTF-8 bytes where a digit or symbol stands between letters, or an ASCII letter three times in a row."""
    before, here, after = data[:-2], data[1:-1], data[2:]
    substituted = _SUBSTITUTE[here] & _LETTER[before] & _LETTER[after]
    repeated = (before == here) & (here == after) & _LETTER[here] & (here < 128)
    return int(substituted.sum() + repeated.sum())


def text_features(text: str, weights: Weights) -> list[float]:
    """The FEATURES of a whole text; all are 0 for one without words or other characters."""
    words = strong = telling = near = second = disguised = 0
    weight = 0.0
    characters = np.zeros(256, np.int64)
    for part in text_parts(text):
        data = np.frombuffer(part.encode("utf-8", "replace"), np.uint8)
        characters += np.bincount(data, minlength=256)
        disguised += disguised_spellings(data)
        found = _WORD.findall(part.lower())
        own = np.fromiter(map(weights.__getitem__, found), float, len(found))
        address = np.flatnonzero(np.fromiter(map(SECOND_PERSON.__contains__, found), bool, len(found)))
        hits = np.flatnonzero(own >= TELLING)
        if len(address) and len(hits):
            near += int((np.searchsorted(address, hits + NEARBY, "right") > np.searchsorted(address, hits - NEARBY)).sum())
        words += len(found)
        strong += int((own >= STRONG).sum())
        telling += len(hits)
        second += len(address)
        weight += float(own.sum())
    n = max(words, 1)
    letters = characters[65:91].sum() + characters[97:123].sum()
    exclamations = characters[33] + characters[63]
    punctuation = characters[33:48].sum() + characters[58:65].sum() + characters[91:97].sum() + characters[123:127].sum()
    return [
        strong / n, telling / n, weight / n, math.log1p(strong), near / n, second / n,
        float(characters[65:91].sum() / max(letters, 1)), float(exclamations / n), float(punctuation / n), disguised / n,
        math.log1p(words),
    ]


def with_features(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``texts`` with the vector ``features`` instead of ``text``; a null text counts as empty."""
    others = [c for c in texts.columns if c != "text"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = Weights(lexicon)
        for batch in batches:
            found = [text_features(text or "", weights) for text in batch["text"]]
            yield batch[others].assign(features=found)

    kinds = ", ".join(f"{name} {kind}" for name, kind in texts.select(*others).dtypes)
    return texts.mapInPandas(describe, f"{kinds}, features array<double>").withColumn("features", array_to_vector("features"))


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Entries that toxic texts in ``sample`` (text, toxic) hold more often than others, with the logarithm of their odds ratio.

    Texts are counted, not uses, and an entry needs enough texts to be told from chance.
    """
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                found = Counter()
                for text in texts:
                    words = {word for part in text_parts(text) for word in _WORD.findall(part.lower())}
                    found.update({entry for word in words for entry in entries(word)})
                yield pd.DataFrame({"entry": list(found), "toxic": toxic, "n": list(found.values())})

    toxic, clean = (F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)) for label in (1, 0))
    counted = sample.mapInPandas(count, "entry string, toxic int, n long").groupBy("entry").agg(toxic.alias("t"), clean.alias("c"))
    odds = F.log((F.col("t") + 0.5) / (sizes.get(1, 0) + 1.0)) - F.log((F.col("c") + 0.5) / (sizes.get(0, 0) + 1.0))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    telling = counted.select("entry", odds.alias("weight"), error.alias("error")).where(
        (F.col("weight") >= TELLING) & (F.col("weight") >= CERTAINTY * F.col("error"))
    )
    return {row["entry"]: row["weight"] for row in telling.collect()}


def learning_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts to learn from: text, toxic, weight.

    About SAMPLE_TEXTS different texts of each label are drawn by their hash, all if there are fewer, and weighted by how
    many they stand for.  Only numbers are shuffled; the drawn ids, whose number is bounded, are sent to where the texts are.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    hashed = documents.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    different = stored(hashed.join(known, "doc_id").groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id")))
    sizes = {row["toxic"]: row["count"] for row in different.groupBy("toxic").count().collect()}
    toxic, clean = (F.lit(min(1.0, SAMPLE_TEXTS / sizes.get(label, 1))) for label in (1, 0))
    share = F.when(F.col("toxic") == 1, toxic).otherwise(clean)
    draw = F.shiftrightunsigned("hash", 11) / F.lit(float(2**53))
    drawn = different.where(draw < share).select("doc_id", "toxic", (1 / share).alias("weight"))
    return documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic", "weight")


def score_texts(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """``texts`` with ``score``, the probability of being toxic, instead of ``text``.

    ``sample`` has text, toxic (0 or 1) and weight, and is small enough for a model to be fitted to it.  With labels of one kind only,
    every score is that label; without any it is 0.  Null and empty texts have features too (all zero) and get the score that they lead to.
    """
    part = F.shiftrightunsigned(F.xxhash64(F.lit("calibration"), "text"), 11) / F.lit(float(2**53))
    sample = stored(sample.withColumn("calibrates", part < CALIBRATION_SHARE).repartition("text"))
    kinds = {(row["toxic"], row["calibrates"]) for row in sample.select("toxic", "calibrates").distinct().collect()}
    if len({toxic for toxic, _ in kinds}) < 2:
        return texts.drop("text").withColumn("score", F.lit(float(max((toxic for toxic, _ in kinds), default=0))))
    lexicon = learn_lexicon(sample)
    described = stored(with_features(sample, lexicon))
    training = held = described
    if len(kinds) == 4:  # else there are too few texts to hold any back
        training, held = described.where("NOT calibrates"), described.where("calibrates")
    trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(training)

    def judged(described: DataFrame) -> DataFrame:
        found = trees.transform(described)
        return found.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", weightCol="weight", predictionCol="score").fit(judged(held))
    return calibration.transform(judged(with_features(texts, lexicon))).drop("raw")


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of them: doc_id, held_out, score, predicted.

    Documents whose CRC-32 of the doc_id leaves remainder 2 by 4 are held out from learning, so
    their scores measure accuracy.  A null doc_id is held out.  Labels other than 0 and 1 are left out.
    ``predicted`` is 1 from a score of THRESHOLD on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    judged = documents.select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(judged, learning_sample(judged.where(~F.col("held_out")), labels)).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
