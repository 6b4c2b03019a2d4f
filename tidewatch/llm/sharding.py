"""Shards of near-equal size that keep equal texts together.

Documents are ordered by their text's checksum, so copies are neighbours.  A prefix sum of sizes
over this order, found from the totals of its ranges, is cut at equal targets, always between two texts.  Groups of
copies that are large against a shard would make that uneven.  There are few of them, so they are
given to shards beforehand, and the cuts leave room for them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.ordering import numbered, running_totals
from tidewatch.llm.stored import stored

#: Bytes added to each document's text for its length prefix in a shard file.
RECORD_OVERHEAD = 8


def text_size(text: Column) -> Column:
    """Bytes that a document takes in a shard: its UTF-8 text (none if null) and its length prefix."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(RECORD_OVERHEAD)


def text_checksum(text: Column) -> Column:
    """Unsigned CRC-32 of the UTF-8 text; 0, the checksum of no bytes, if null."""
    return F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long")

#: Copies of a text count as a large group from this share of a shard's target size on.
LARGE_SHARE = 0.05


@dataclass
class Layout:
    """Which shard a document belongs to, by its text's checksum and, in divided groups, its doc_id."""

    #: Shards of other than large groups, and from which checksum on each takes them, both ascending.
    shards: list[int] = field(default_factory=lambda: [0])
    starts: list[int] = field(default_factory=lambda: [0])
    #: Checksum, first doc_id (None: from the beginning) and shard of each piece of a large group.
    pieces: list[tuple] = field(default_factory=list)

    def place(self, documents: DataFrame, checksum: Column) -> DataFrame:
        """``documents`` with ``shard``, replacing a column of that name; nothing but the layout is sent anywhere."""
        rows = documents.select(F.struct(*documents.columns).alias("row"), checksum.alias("checksum"))
        id_type = documents.schema["doc_id"].dataType.simpleString()
        pieces = documents.sparkSession.createDataFrame(self.pieces, f"checksum long, first {id_type}, shard int")
        large = pieces.groupBy("checksum").agg(F.array_sort(F.collect_list(F.struct("first", "shard"))).alias("pieces"))
        reached = F.filter("pieces", lambda piece: piece["first"].isNull() | (piece["first"] <= F.col("row.doc_id")))
        starts, shards = (F.array(*map(F.lit, values)) for values in (self.starts, self.shards))
        usual = F.element_at(shards, F.greatest(F.size(F.filter(starts, lambda start: start <= F.col("checksum"))), F.lit(1)))
        shard = F.when(F.col("pieces").isNull(), usual).otherwise(F.element_at(reached, -1)["shard"])
        return rows.join(F.broadcast(large), "checksum", "left").select(
            *[F.col("row")[c].alias(c) for c in documents.columns if c.lower() != "shard"], shard.cast("int").alias("shard")
        )


def divide_groups(groups: list[tuple[int, int, int]], shards: int, target: int) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Shards for large groups (checksum, bytes, rows): pieces (checksum, bytes before it, shard), and each shard's free bytes.

    The largest group comes first, to where it leaves the least room.  One that fits nowhere is divided, unless it is a single row.
    """
    free, pieces = [target] * shards, []
    for group, size, rows in sorted(groups, key=lambda g: (-g[1], g[0])):
        start = 0
        while start < size:
            rest = size - start
            fitting = [k for k in range(shards) if free[k] >= rest]
            shard = min(fitting, key=lambda k: free[k]) if fitting else max(range(shards), key=lambda k: free[k])
            taken = rest if fitting or rows == 1 or free[shard] <= 0 else free[shard]
            pieces.append((group, start, shard))
            free[shard] -= taken
            start += taken
    return pieces, [max(0, room) for room in free]


def lay_out(index: DataFrame, shards: int) -> Layout:
    """The layout for documents with doc_id, size and text_crc32; what is collected is bounded by the number of shards."""
    groups = stored(index.groupBy("text_crc32").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    if not total:
        return Layout()
    target = -(-total // shards)
    is_large = F.col("size") > target * LARGE_SHARE
    large = [(r["text_crc32"], r["size"], r["rows"]) for r in groups.where(is_large).collect()]
    pieces, free = divide_groups(large, shards, target)

    # The other groups fill the free bytes in order; each goes to where its middle lies.
    small = running_totals(groups.where(~is_large).select("text_crc32", "size"), "size", "text_crc32")
    scale = (total - sum(size for _, size, _ in large)) / max(1, sum(free))
    ends = [end * scale for end in accumulate(free)][:-1]
    middle = F.col("before") + F.col("size") / 2
    reached = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= middle)) if ends else F.lit(0)
    cuts = sorted((r["first"], r["shard"]) for r in small.groupBy(reached.alias("shard")).agg(F.min("text_crc32").alias("first")).collect())

    # Divided groups need the doc_id with which each piece starts.
    starts: dict[int, list[tuple[int, int]]] = {}
    for group, start, shard in pieces:
        starts.setdefault(group, []).append((start, shard))
    placed = [(group, None, own[0][1]) for group, own in starts.items()]
    divided = {group: own for group, own in starts.items() if len(own) > 1}
    if divided:
        bounds = index.sparkSession.createDataFrame([(g, [s for s, _ in own]) for g, own in divided.items()], "_group long, _starts array<long>")
        rows = running_totals(
            index.join(F.broadcast(bounds), F.col("text_crc32") == F.col("_group")).select("text_crc32", "doc_id", "size", "_starts"),
            "size", "text_crc32", "doc_id",
        )
        offset = rows.groupBy("text_crc32").agg(F.min("before").alias("_offset"))
        piece = F.size(F.filter("_starts", lambda start: start <= F.col("before") - F.col("_offset") + F.col("size") / 2))
        firsts = rows.join(F.broadcast(offset), "text_crc32").groupBy("text_crc32", piece.alias("piece")).agg(F.min("doc_id").alias("first"))
        placed += [(r["text_crc32"], r["first"], divided[r["text_crc32"]][r["piece"] - 1][1]) for r in firsts.where("piece > 1").collect()]
    return Layout([shard for _, shard in cuts] or [0], [first for first, _ in cuts] or [0], placed)


def _sizes(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_size(F.col("text")).alias("size"), text_checksum(F.col("text")).alias("text_crc32"))


def shard_index(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, shard, slot (gapless from 0 in each shard).

    Shards have near-equal sizes.  Equal texts share a shard, unless they are more than still fits into one.  Only these few
    numbers are shuffled, never texts.  A null text counts as empty; an empty table gives an empty result.
    """
    sizes = stored(_sizes(documents))
    placed = lay_out(sizes, shards).place(sizes, F.col("text_crc32"))
    ordered = numbered(placed, F.col("shard"), F.col("text_crc32"), F.col("doc_id"))
    starts = ordered.groupBy(F.col("shard").alias("_shard")).agg(F.min("number").alias("_first"))
    return ordered.join(F.broadcast(starts), F.col("shard") == F.col("_shard")).select(
        *sizes.columns, "shard", (F.col("number") - F.col("_first")).alias("slot")
    )


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """``documents`` with a ``shard`` column (replacing one of that name), in the shards of :func:`shard_index`.

    Every document finds its shard from its own text and doc_id, so texts are not shuffled.
    """
    return lay_out(stored(_sizes(documents)), shards).place(documents, text_checksum(F.col("text")))
