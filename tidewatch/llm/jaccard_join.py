"""Exact Jaccard similarity join of documents on word shingles, and the groups that its links form.

Jaccard distance is a metric, so pivots can divide the work: each document belongs to the
region of its nearest pivot and is also given to every region whose pivot is hardly further,
because a linked document may be there.  Documents far from every pivot form one more region.
Regions are divided again with pivots of their own until they are small.  Unlike documents are
all about equally far from any pivot, so pivots tell documents apart best where these have
shingles in common.  The join therefore starts from neighbourhoods:

1. Equal shingle sets are joined first and represented by one document.
2. Every set sends its smallest shingle codes, a share large enough that two linked sets must have
   several of them in common.  Documents with too few repeated ones have no links.  Codes travel packed
   by bucket, and only the few that different sets have in common become rows.
3. What is left falls into neighbourhoods connected by repeated codes, the rarest that suffice.  Only these documents' texts are moved,
   one neighbourhood to a task (large ones in blocks, each pair of blocks to a task), and joined by pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.components import component_labels
from tidewatch.llm.packing import pack, run_starts, unpack
from tidewatch.llm.stored import stored
from tidewatch.llm.words import mix, word_codes

#: Further share of a set's codes that is sent, and that linked sets have in common among those sent.
EXTRA_SHARE = 0.05

#: Sent codes that share a bucket, on average.
BUCKET_CODES = 1_000_000

#: Shingles that one block of a neighbourhood holds; a task has two blocks at most.
BLOCK_SHINGLES = 1_000_000

#: Documents that one block of a neighbourhood holds.
BLOCK_DOCUMENTS = 2_000

#: Sets up to which a code counts as rare.
RARE = 24

#: Documents up to which a region is compared pair by pair, and pivots that divide a larger one.
SMALL_REGION, PIVOTS = 16, 8

#: Distance up to which a document belongs to its nearest pivot; one further from all pivots is in a region of its own kind.
HOME_RADIUS = 0.5

#: Rows of the table of common codes that are finished together, and pairs that are counted together; both bound memory.
ROWS_AT_ONCE, HELD_AT_ONCE = 256, 500_000

_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted codes of each text's distinct shingles of ``width`` words.

    A text with fewer words is one shingle; one without words has none.  A-Z count as a-z.
    """
    for _, bounds, codes in word_codes(texts, lower=True):
        runs = codes.copy()
        for k in range(1, width):
            runs[:-k] = runs[:-k] * _STEP + codes[k:]
        runs = mix(runs)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= width:
                yield np.unique(runs[begin:end - width + 1])
            elif end > begin:
                whole = np.uint64(end - begin)
                for code in codes[begin:end]:
                    whole = mix(np.array([whole]) * _STEP + code)[0]
                yield np.array([whole], np.uint64)
            else:
                yield codes[:0]


def _spread(codes: np.ndarray) -> np.uint64:
    """A code for a whole set of codes."""
    return np.bitwise_xor.reduce(mix(codes ^ _STEP))


def _pack_codes(codes: np.ndarray, owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Codes and the sets that have them, packed by bucket.

    A code needs two holders in its bucket to be found repeated.  Further ones are ``known`` to
    repeat and are dealt out evenly, so that no bucket gets all holders of a very common code.
    """
    bucket = (codes >> np.uint64(32) & np.uint64(0xFFFFFFF)) % np.uint64(buckets)
    short = bucket << np.uint64(32) | codes & np.uint64(0xFFFFFFFF)
    order = np.argsort(short, kind="stable")
    short, owners = short[order], owners[order]
    known = np.zeros(len(short), bool)
    known[2:] = short[2:] == short[:-2]
    place = np.where(known, owners % np.uint64(buckets), short >> np.uint64(32)) << np.uint64(1) | known
    order = np.lexsort((owners, place))
    short, owners, place = short[order], owners[order], place[order]
    starts = run_starts(place)
    return pa.RecordBatch.from_arrays([
        pa.array((place[starts] >> np.uint64(1)).view(np.int64)), pa.array(place[starts] & np.uint64(1) > 0),
        pack(short, starts), pack(owners, starts),
    ], names=["bucket", "known", "codes", "owners"])


def _repeated_codes(packed: pa.Table) -> pa.Table:
    """The codes of a bucket that different sets have, one row for each of these sets."""
    codes, rows = unpack(packed["codes"], np.uint64)
    owners, known = unpack(packed["owners"], np.uint64)[0], packed["known"].to_numpy()[rows]
    order = np.lexsort((owners, codes))
    codes, owners, known = codes[order], owners[order], known[order]
    starts = run_starts(codes)
    differ = np.zeros(len(codes), bool)
    differ[1:] = (codes[1:] == codes[:-1]) & (owners[1:] != owners[:-1])
    if len(codes):
        kept = np.repeat(np.logical_or.reduceat(differ, starts), np.diff(np.append(starts, len(codes)))) | known
        codes, owners = codes[kept], owners[kept]
    return pa.table({"set_mix": owners.view(np.int64), "code": codes.view(np.int64)})


def _common(one: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many codes of ``one`` each of the sets has."""
    joined = np.concatenate(sets)
    at = np.minimum(np.searchsorted(one, joined), len(one) - 1)
    found = np.concatenate([[0], np.cumsum(one[at] == joined)])
    ends = np.cumsum([len(s) for s in sets])
    return found[ends] - found[np.concatenate([[0], ends[:-1]])]


def _compare_all(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of sets (positions), from the number of codes that each pair has in common.

    Rare codes are counted for the pairs that have them, frequent ones by a matrix product.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    codes = np.concatenate(sets)
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], np.repeat(np.arange(count), sizes)[order]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    holders = np.diff(np.append(starts, len(codes)))
    common = np.zeros(count * count, np.float32)
    for size in range(2, min(RARE, count) + 1):
        one, other = np.triu_indices(size, 1)
        begins = starts[holders == size]
        for at in range(0, len(begins), HELD_AT_ONCE // len(one) + 1):
            held = owners[begins[at:at + HELD_AT_ONCE // len(one) + 1, None] + np.arange(size)]
            np.add.at(common, (held[:, one] * count + held[:, other]).ravel(), np.float32(1))
    common = common.reshape(count, count)
    frequent = np.flatnonzero(holders > RARE)
    for at in range(0, len(frequent), 1_024):
        part = frequent[at:at + 1_024]
        held = np.zeros((count, len(part)), np.float32)
        for column, code in enumerate(part):
            held[owners[starts[code]:starts[code] + holders[code]], column] = 1.0
        for row in range(0, count, ROWS_AT_ONCE):
            common[row:row + ROWS_AT_ONCE] += held[row:row + ROWS_AT_ONCE] @ held.T
    found = []
    for row in range(0, count, ROWS_AT_ONCE):
        own = common[row:row + ROWS_AT_ONCE]
        union = sizes[row:row + ROWS_AT_ONCE, None] + sizes[None] - own
        left, right = np.nonzero(np.triu(100 * own >= percent * union, row + 1))
        found.append((left + row, right))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _pivot_distances(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Jaccard distance of each set to each of PIVOTS pivots.

    The next pivot is one of the sets that are far from all pivots so far, at places spread evenly by the
    golden ratio, so that large groups are likely to get one and none gets many; once all are near, it is the furthest.
    """
    closest, columns = np.ones(len(sets)), []
    for turn in range(PIVOTS):
        far = np.flatnonzero(closest > HOME_RADIUS)
        pivot = far[int(turn * 0.618034 % 1 * len(far))] if len(far) else closest.argmax()
        common = _common(sets[pivot], sets)
        columns.append(1 - common / (sizes + sizes[pivot] - common))
        closest = np.minimum(closest, columns[-1])
    return np.stack(columns, axis=1)


def link_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets (positions) that link all sets which are linked, found by dividing the sets with pivots.

    Every linked pair is compared in the region of one of its sets: with d the distance to a pivot and
    r the largest distance of linked sets, linked x and y have d(x, q) <= d(x, p) + 2 r for y's nearest
    pivot q and any p, and d(x, q) <= HOME_RADIUS + r if y belongs to q.  If neither has a pivot, both
    are in the region of the far ones.
    """
    reach = 1 - percent / 100 + 1e-9
    sizes = np.array([len(s) for s in sets])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    open_regions = [np.arange(len(sets))]
    while open_regions:
        region = open_regions.pop()
        inside = [sets[i] for i in region]
        divided = []
        if len(region) > SMALL_REGION:
            distance = _pivot_distances(inside, sizes[region])
            closest = distance.min(axis=1)
            near = distance <= np.minimum(closest + 2 * reach, HOME_RADIUS + reach)[:, None]
            divided = [region[near[:, p]] for p in range(PIVOTS)] + [region[closest > HOME_RADIUS]]
        # Dividing must save a good part of the pairs, though border documents are in several regions.
        if divided and sum(len(part) ** 2 for part in divided) < 0.9 * len(region) ** 2:
            open_regions += [part for part in divided if len(part) > 1]
        else:
            left, right = _compare_all(inside, percent)
            found.append((region[left], region[right]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the pairs."""
    reach = ids.copy()
    while True:
        before = reach.copy()
        np.minimum.at(reach, left, before[right])
        np.minimum.at(reach, right, before[left])
        if (reach == before).all():
            return reach


def similar_documents(documents: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """Groups of documents linked by shingle sets: doc_id, n_shingles, component_id.

    Documents are linked if ``percent`` of the union of their sets is common to both.
    ``component_id`` is the smallest doc_id reachable by links, a document's own if it has none.
    Null and empty texts and texts without words have an empty set and no links.  doc_id is unique.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(own), own.sum(dtype=np.uint64), _spread(own)) for own in shingle_sets(batch.column("text"), width)]
            sizes, sums, spreads = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(spreads, np.uint64).view(np.int64)),
            ], names=["doc_id", "n_shingles", "set_sum", "set_mix"])

    same_set = ["n_shingles", "set_sum", "set_mix"]
    sets = stored(texts.mapInArrow(describe, "doc_id long, n_shingles long, set_sum long, set_mix long"))
    represented = stored(sets.groupBy(*same_set).agg(F.min("doc_id").alias("doc_id")))
    share = 1 - percent / 100 + EXTRA_SHARE
    buckets = int(share * (represented.agg(F.sum("n_shingles")).first()[0] or 0)) // BUCKET_CODES + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = {}
            for own in shingle_sets(batch.column("text"), width):
                size = len(own)
                sent = size - -(-percent * size // 100) + 1 + int(EXTRA_SHARE * size)
                heads[_spread(own)] = own[:min(sent, size)].copy()
            codes = np.concatenate([np.zeros(0, np.uint64), *heads.values()])
            owners = np.repeat(np.array(list(heads), np.uint64), [len(head) for head in heads.values()])
            yield _pack_codes(codes, owners, buckets)

    # Codes that one set alone has say nothing.
    common = texts.select("text").mapInArrow(send, "bucket long, known boolean, codes binary, owners binary").groupBy(
        "bucket").applyInArrow(_repeated_codes, "set_mix long, code long").distinct()
    repeated = stored(common.join(represented, "set_mix").select("doc_id", "n_shingles", "code"))
    # Linked sets have at least this many of the sent codes in common.
    shared = 1 + F.floor(EXTRA_SHARE * percent / 100 * F.col("n_shingles"))
    possible = repeated.groupBy("doc_id", "n_shingles").count().where(F.col("count") >= shared)
    members = stored(repeated.join(possible.select("doc_id"), "doc_id", "left_semi"))
    # So one of them is left when each set puts aside all but one of that number, the most frequent
    # first: passages that many documents quote then no longer connect them.
    uses = stored(members.groupBy("code").agg(F.count("*").alias("uses")))
    by_use = Window.partitionBy("doc_id").orderBy(F.desc("uses"), "code")
    telling = stored(members.join(uses, "code").withColumn("rank", F.row_number().over(by_use)).where(F.col("rank") >= shared))
    firsts = stored(telling.groupBy("code").agg(F.min("doc_id").alias("leader")))
    near = telling.select("code", "doc_id").join(firsts, "code").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).where("a <> b")
    places = component_labels(near).select(F.col("id").alias("doc_id"), F.col("component_id").alias("place"))

    sized = stored(places.join(represented.select("doc_id", "n_shingles"), "doc_id"))
    blocks = sized.groupBy("place").agg(F.ceil(
        F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    ).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = sized.join(blocks, "place").select("doc_id", "place", "blocks", own_block.alias("block"))
    # A document meets every block of its neighbourhood in the task of the two blocks.
    tasks = texts.join(placed, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "text", "place", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def join(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["doc_id"].to_numpy()
        found = list(shingle_sets(pa.array(block["text"], pa.large_string()), width))
        left, right = link_sets(found, percent)
        rows = np.union1d(left, right)
        return pd.DataFrame({"a": ids[rows], "b": _roots(ids, left, right)[rows]})

    links = tasks.groupBy("place", "low", "high").applyInPandas(join, "a long, b long")
    components = component_labels(links).withColumnRenamed("id", "doc_id")
    grouped = stored(represented.where("n_shingles > 0").join(components, "doc_id", "left").select(
        *same_set, F.coalesce("component_id", "doc_id").alias("component_id")
    ))
    return sets.select("doc_id", *same_set).join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest doc_id; all columns are kept."""
    groups = similar_documents(documents, percent, width)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
