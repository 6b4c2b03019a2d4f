"""Removal of word sequences that occurred before, in the same or an earlier document.

A repeated sequence of ``length`` words holds a whole block of half that length, counted from
the start of the document where it was first.  These fixed blocks are the index, and every
window of a block's length in any document probes it.  Around the hits, whole windows of
``length`` words are compared; those that follow each other make up the maximal repeats.

Documents are dealt into groups of a few megabytes.  A group sends each code once, however
often it has it, and packed with others of the same bucket; the answer names the codes
that occur elsewhere, and the group finds their places in its texts again.  So a passage that
very many documents share costs one code for each group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.packing import pack, run_starts, unpack
from tidewatch.llm.words import mix, word_codes

#: Bytes of text in a group of documents, and bytes of text whose codes share a bucket, on average.
GROUP_BYTES, BUCKET_BYTES = 4_000_000, 8_000_000

_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def window_codes(codes: np.ndarray, length: int, step: np.uint64 = _STEPS[0]) -> np.ndarray:
    """A code for the window of ``length`` words that starts at each word; the last ones lack words and mean nothing."""
    windows = codes.copy()
    for k in range(1, min(length, len(codes))):
        windows[:-k] = windows[:-k] * step + codes[k:]
    return mix(windows)


def _group_words(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A group's rows by doc_id, the codes of all their words, and the bounds of each row's words."""
    group = group.set_column(group.schema.get_field_index("text"), "text", group["text"].cast(pa.large_string()))
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    codes, bounds, done = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, own, found in word_codes(pa.concat_arrays(group["text"].chunks)):
        codes.append(found)
        bounds.append(own[1:] + done)
        done += len(found)
    return group, np.concatenate(codes), np.concatenate(bounds)


def _window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index, row and position in the row of every whole window of a group."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(bounds[:-1], counts) + position, np.repeat(np.arange(len(counts)), counts), position


def _buckets(codes: np.ndarray, buckets: int) -> np.ndarray:
    return (codes >> np.uint64(34)) % np.uint64(buckets)


def _short(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and last 32 bits of a code: enough for the index, as a chance hit only costs a comparison."""
    return _buckets(codes, buckets) << np.uint64(32) | codes & np.uint64(0xFFFFFFFF)


def _answer(packed: pa.Table, codes: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> pa.Table:
    """The chosen codes, packed for the groups that sent them."""
    starts = run_starts(rows[chosen])
    senders = packed["place"].to_numpy()[rows[chosen][starts]]
    return pa.table({"place": pa.array(senders, pa.int64()), "codes": pack(codes[chosen], starts)})


def remove_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """Every document without the words of repeated windows: doc_id, n_words, n_removed, kept.

    A window is ``length`` (an even number) consecutive words of one document.  It is a repeat if the same
    words also start earlier: in a document with a smaller doc_id, or before it in its own.
    Repeats are judged on the texts as they are, not on what is left of them.  ``kept`` has
    the remaining words with one space between them.  Null texts have no words.  Rows without
    doc_id come last; of rows with equal doc_ids, any one may count as the earlier.
    """
    block = length // 2
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = size // GROUP_BYTES + 1, size // BUCKET_BYTES + 1
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("place")
    )

    def probe(group: pa.Table) -> pa.Table:
        """Codes of all windows of a block's length, by bucket and by whether they are blocks and occur twice."""
        _, codes, bounds = _group_words(group)
        at, _, position = _window_starts(bounds, block)
        found, which, times = np.unique(_short(window_codes(codes, block)[at], buckets), return_inverse=True, return_counts=True)
        indexed = np.zeros(len(found), bool)
        indexed[which[position % block == 0]] = True
        kinds = found >> np.uint64(32) << np.uint64(2) | indexed.astype(np.uint64) << np.uint64(1) | (times > 1).astype(np.uint64)
        order = np.argsort(kinds, kind="stable")
        starts = run_starts(kinds[order])
        kind = kinds[order][starts].astype(np.int64)
        return pa.table({
            "bucket": kind >> 2, "indexed": kind & 2 > 0, "twice": kind & 1 > 0,
            "place": np.full(len(starts), group["place"][0].as_py()), "codes": pack(found[order].astype(np.uint32), starts),
        })

    def look_up(packed: pa.Table) -> pa.Table:
        """Codes of indexed blocks that occur more than once, for every group that has them."""
        codes, rows = unpack(packed["codes"], np.uint32)
        found, which = np.unique(codes, return_inverse=True)
        times = np.bincount(which, 1 + packed["twice"].to_numpy()[rows], len(found))
        indexed = np.bincount(which, packed["indexed"].to_numpy()[rows], len(found))
        hit = (times > 1) & (indexed > 0)
        whole = codes.astype(np.uint64) | np.uint64(packed["bucket"][0].as_py()) << np.uint64(32)
        return _answer(packed, whole, rows, hit[which])

    def extend(group: pa.Table, hits: pa.Table) -> pa.Table:
        """Codes of the whole windows around hits, each with the first document of the group that has it."""
        group, codes, bounds = _group_words(group)
        at, _, _ = _window_starts(bounds, block)
        hit = np.zeros(len(codes) + 1, np.int64)
        hit[at + 1] = np.isin(_short(window_codes(codes, block)[at], buckets), unpack(hits["codes"], np.uint64)[0])
        before = np.cumsum(hit)
        at, owners, _ = _window_starts(bounds, length)
        near = before[at + length - block + 1] > before[at]
        at, owners = at[near], owners[near]
        one, two = (window_codes(codes, length, step)[at] for step in _STEPS)
        first = np.sort(np.unique(one, return_index=True)[1])
        first = first[np.argsort(_buckets(one[first], buckets), kind="stable")]
        bucket = _buckets(one[first], buckets).astype(np.int64)
        starts = run_starts(bucket)
        ids = group["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return pa.table({
            "bucket": bucket[starts], "place": np.full(len(starts), group["place"][0].as_py() if len(group) else 0),
            "codes": pack(one[first], starts), "checks": pack(two[first].astype(np.uint32), starts),
            "owners": pack(ids[owners[first]], starts),
        })

    def compare(packed: pa.Table) -> pa.Table:
        """Codes of windows that an earlier document of another group has, for every group that repeats them."""
        codes, rows = unpack(packed["codes"], np.uint64)
        checks, owners = unpack(packed["checks"], np.uint32)[0], unpack(packed["owners"], np.int64)[0]
        order = np.lexsort((packed["place"].to_numpy()[rows], owners, checks, codes))
        same = (codes[order][1:] == codes[order][:-1]) & (checks[order][1:] == checks[order][:-1])
        later = np.zeros(len(codes), bool)
        later[order[1:][same]] = True
        return _answer(packed, codes, rows, later)

    def keep(group: pa.Table, repeats: pa.Table) -> pa.Table:
        group, codes, bounds = _group_words(group)
        at, _, _ = _window_starts(bounds, length)
        windows = window_codes(codes, length)[at]
        repeated = np.ones(len(at), bool)
        repeated[np.unique(windows, return_index=True)[1]] = False
        repeated |= np.isin(windows, unpack(repeats["codes"], np.uint64)[0])
        edges = np.zeros(len(codes) + 1, np.int64)
        edges[at[repeated]] += 1
        edges[at[repeated] + length] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        kept = []
        for text, begin, end in zip(group["text"], bounds[:-1], bounds[1:]):
            words = (text.as_py() or "").encode().split()
            if gone[begin:end].any():
                words = [word for word, out in zip(words, gone[begin:end], strict=True) if not out]
            kept.append(b" ".join(words).decode())
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({
            "doc_id": group["doc_id"], "n_words": np.diff(bounds), "n_removed": removed[bounds[1:]] - removed[bounds[:-1]],
            "kept": pa.array(kept, pa.string()),
        })

    sent = "bucket long, place long, codes binary"
    answer = "place long, codes binary"
    hits = texts.groupBy("place").applyInArrow(probe, "bucket long, indexed boolean, twice boolean, place long, codes binary").groupBy(
        "bucket").applyInArrow(look_up, answer)
    repeats = texts.groupBy("place").cogroup(hits.groupBy("place")).applyInArrow(
        extend, f"{sent}, checks binary, owners binary").groupBy("bucket").applyInArrow(compare, answer)
    return texts.groupBy("place").cogroup(repeats.groupBy("place")).applyInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept string"
    )


def kept_words(documents: DataFrame) -> DataFrame:
    """Number of words and removed words of every document, and the digest of what is kept."""
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
