"""Language identification by piece probabilities, summed over all segmentations of the text.

A fixed public vocabulary gives the pieces.  Each language has a probability for every
piece, learned by expectation maximisation from the words of a bounded sample of labelled
documents.  A forward pass over a word sums the probabilities of all its
segmentations into pieces; a text's likelihood is the product over its words.
The pass runs over all distinct words of a group of texts at once.
"""

from __future__ import annotations

import os
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.words import LOWER, SEPARATOR, find_words, string_bytes

#: Prediction for a text that is null or has no letters.
UNDETERMINED = "und"

#: About so many labelled documents of each language are read to learn it.
SAMPLE_DOCUMENTS = 500

#: The most frequent words of each language's sample that the probabilities are fitted to.
SAMPLE_WORDS = 10_000

#: Bytes of text whose words are scored together.
GROUP_BYTES = 1_000_000

#: Words times languages that take part in one forward pass, and the bytes of a word after which the next part counts as a word.
PASS_SUMS, PART_BYTES = 20_000, 32

#: Chance of a byte that no piece covers, in every language.
STRAY_BYTE = 1e-8

WORD_START = "▁".encode()

_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str | None = None) -> list[str]:
    """The text pieces of a sentencepiece model; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def _code(piece: bytes, first: bool) -> int:
    code = int(first)
    for byte in piece:
        code = (code * int(_BASE) + byte + 1) % 2**64
    return code


class PieceModel:
    """Piece probabilities of several languages, and the likelihood of words under them."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        numbers: dict[int, int] = {}
        beginnings: set[int] = set()
        for piece in pieces:
            data = piece.encode()
            first = data.startswith(WORD_START)
            data = data.removeprefix(WORD_START)
            numbers.setdefault(_code(data, first), len(numbers))
            beginnings.update(_code(data[:n], first) for n in range(len(data) + 1))
        # Codes of all beginnings of pieces, and the piece that is complete there, if any.
        self.beginnings = np.array(sorted(beginnings), np.uint64)
        self.none = len(numbers)
        self.complete = np.array([numbers.get(int(code), self.none) for code in self.beginnings], np.int64)
        # One column for each piece, and a last one for "no piece".
        self.chances = np.full((len(languages), self.none + 1), 1.0 / max(1, self.none))
        self.chances[:, -1] = 0.0

    @property
    def pass_words(self) -> int:
        """Words in one forward pass, fewer the more languages there are."""
        return max(1, PASS_SUMS // max(1, len(self.languages)))

    def _steps(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Pieces in the words: (start, end, words, their pieces), by start; start -1 is the mark before the word."""
        for start in range(-1, words.shape[1]):
            rows = np.flatnonzero(lengths > start)
            codes = np.full(len(rows), int(start < 0), np.uint64)
            end = max(start, 0)
            while len(rows):
                if end > start:
                    at = np.minimum(np.searchsorted(self.beginnings, codes), len(self.beginnings) - 1)
                    goes_on = self.beginnings[at] == codes
                    rows, codes, pieces = rows[goes_on], codes[goes_on], self.complete[at[goes_on]]
                    whole = pieces != self.none
                    if whole.any():
                        yield start, end, rows[whole], pieces[whole]
                longer = lengths[rows] > end
                rows, codes = rows[longer], codes[longer]
                if len(rows):
                    codes = codes * _BASE + words[rows, end] + np.uint64(1)
                end += 1

    def forward(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sums over all segmentations of each prefix, by end position + 1, word and language."""
        sums = np.zeros((words.shape[1] + 2, len(words), len(self.languages)))
        sums[0] = 1.0
        chances = np.ascontiguousarray(self.chances.T)
        done = 0  # positions before this have passed on their stray byte
        for start, end, rows, pieces in self._steps(words, lengths):
            while done < start + 2:
                sums[done + 1] += sums[done] * STRAY_BYTE
                done += 1
            sums[end + 1, rows] += sums[start + 1, rows] * chances[pieces]
        for done in range(done, len(sums) - 1):
            sums[done + 1] += sums[done] * STRAY_BYTE
        return sums

    def log_likelihoods(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each word and language, the logarithm of the summed probability of all segmentations."""
        found = np.zeros((len(starts), len(self.languages)))
        order = np.argsort(lengths, kind="stable")
        for at in range(0, len(order), self.pass_words):
            chosen = order[at:at + self.pass_words]
            own = lengths[chosen]
            words = _matrix(data, starts[chosen], own)
            sums = self.forward(words, own)
            found[chosen] = np.log(sums[own + 1, np.arange(len(own))])
        return found

    def fit(self, words: dict[str, Counter], rounds: int = 3, smoothing: float = 0.1) -> None:
        """Expectation maximisation over each language's words, all segmentations weighted by their probability."""
        for k, language in enumerate(self.languages):
            texts = sorted(words[language], key=len)
            for _ in range(rounds):
                expected = np.full(self.none + 1, smoothing)
                for at in range(0, len(texts), self.pass_words):
                    part = texts[at:at + self.pass_words]
                    lengths = np.array([len(w) for w in part])
                    data = np.frombuffer(b"".join(part), np.uint8)
                    block = _matrix(data, np.cumsum(lengths) - lengths, lengths)
                    expected += self.expected_pieces(block, lengths, np.array([words[language][w] for w in part], float), k)
                expected[-1] = 0.0
                self.chances[k] = expected / expected.sum()

    def expected_pieces(self, words: np.ndarray, lengths: np.ndarray, counts: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is expected in the words, each segmentation weighted by its probability."""
        before = self.forward(words, lengths)[:, :, language]
        every = np.arange(len(words))
        after = np.zeros_like(before)
        after[lengths + 1, every] = counts / before[lengths + 1, every]
        expected = np.zeros(self.none + 1)
        done = words.shape[1] + 1  # positions from here on are complete
        for start, end, rows, pieces in reversed(list(self._steps(words, lengths))):
            while done > start + 1:
                done -= 1
                after[done] += after[done + 1] * STRAY_BYTE
            share = self.chances[language, pieces] * after[end + 1, rows]
            expected += np.bincount(pieces, share * before[start + 1, rows], len(expected))
            after[start + 1, rows] += share
        return expected

    def predict(self, texts: pa.Array) -> pd.DataFrame:
        """The most likely language of each text and its posterior probability, all being equally likely beforehand."""
        data, offsets = string_bytes(texts)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        totals = np.zeros((len(texts), len(self.languages)))
        row = 0
        while row < len(texts) and self.languages:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
            for begin in range(offsets[row], max(offsets[end], offsets[row] + 1), GROUP_BYTES):
                part = LOWER[data[begin:min(begin + GROUP_BYTES, offsets[end])]]
                own = np.maximum(offsets[row:end] - begin, 0)
                starts, lengths = _word_parts(part, own)
                if len(starts):
                    _, codes = find_words(part, starts)
                    _, at, same = np.unique(codes, return_index=True, return_inverse=True)
                    scores = self.log_likelihoods(part, starts[at], lengths[at])
                    texts_of = row + np.searchsorted(own, starts, "right") - 1
                    for k in range(len(self.languages)):
                        totals[:, k] += np.bincount(texts_of, scores[same, k], len(texts))
            row = end
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        best = totals.argmax(axis=1)
        share = 1.0 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(self.languages, object)[best]
        return pd.DataFrame({
            "lang_pred": np.where(lettered, names, UNDETERMINED), "score": np.where(lettered, share, 0.0)
        })


def _matrix(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Words as rows of bytes; what follows a short word is never looked at."""
    at = starts[:, None] + np.arange(int(lengths.max()))
    return data[np.minimum(at, len(data) - 1)].astype(np.uint64)


def _word_parts(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the words, longer ones cut into parts of PART_BYTES."""
    starts, _ = find_words(data, text_starts)
    if not len(starts):
        return starts, starts
    stops = np.append(starts[1:], len(data))
    blank = np.cumsum(SEPARATOR[data], dtype=np.int32)
    lengths = stops - starts - (blank[stops - 1] - blank[starts])
    parts = -(-lengths // PART_BYTES)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return (np.repeat(starts, parts) + number * PART_BYTES,
            np.minimum(np.repeat(lengths, parts) - number * PART_BYTES, PART_BYTES))


def learn_languages(labelled: DataFrame, vocabulary: list[str] | None = None) -> PieceModel:
    """A model of every language in ``labelled`` (text, lang), from a sample of bounded size.

    Rows without text or language are left out.  For each language about SAMPLE_DOCUMENTS
    different texts are taken by their hash, all of them if there are fewer, each once, and
    the SAMPLE_WORDS most frequent of their words are brought to the driver, long words in parts as in prediction.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    different = known.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    model = PieceModel(vocabulary or read_vocabulary(), languages)
    if not languages:
        return model
    share = F.element_at(F.create_map(*[
        F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))
    ]), F.col("lang"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))

    # Only A-Z change their case, and long words are cut between bytes, as in prediction.
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = known.where(draw < share).distinct().select("lang", F.explode(F.split(lower, r"[\t-\r ]+")).alias("word")).where("word <> ''")
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("n")).select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.octet_length("word") - 1) / PART_BYTES).cast("int")),
        lambda part: F.substring(F.col("word").cast("binary"), part * PART_BYTES + 1, F.lit(PART_BYTES)),
    )).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    frequent = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("_rank", F.row_number().over(order))
    found: dict[str, Counter] = {lang: Counter() for lang in languages}
    for row in frequent.where(F.col("_rank") <= SAMPLE_WORDS).collect():
        found[row["lang"]][bytes(row["word"])] = row["n"]
    model.fit(found)
    return model


def language_of(text: Column, model: PieceModel) -> Column:
    """Struct of lang_pred and score (0 to 1) for a text; ``und`` and 0 if it is null or has no letters."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = shared.value.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(found["lang_pred"], pa.string()), pa.array(found["score"])], ["lang_pred", "score"])

    # Marked so that the optimiser doesn't repeat the function for every use of its result.
    return predict.asNondeterministic()(text)


def held_out_languages(documents: DataFrame) -> DataFrame:
    """Every document's predicted language, learned from two thirds of them.

    Documents whose CRC-32 of the doc_id leaves remainder 1 by 3 are held out from learning,
    so the predictions for them measure accuracy.  A null doc_id is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    judged = documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(judged.where(~F.col("held_out")))
    return judged.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents in some language; a null ``lang`` is filled with the prediction.

    Rejected are documents whose text is null or has no letters.
    """
    model = learn_languages(documents)
    rows = documents.select(F.struct(*documents.columns).alias("row"), language_of(F.col("text"), model)["lang_pred"].alias("found"))
    known = rows.where(F.col("found") != UNDETERMINED)
    return known.select(*[
        F.coalesce("row.lang", "found").alias(c) if c.lower() == "lang" else F.col("row")[c].alias(c) for c in documents.columns
    ])
