"""Benchmark items in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalised words and units become typed slots.
Windows of five template words are hash-joined with those of the benchmark items.
Matches that continue each other should fill equal slots of the item with equal words,
which tells a question with new values from text that only looks like one: windows
around a slot that is filled with another word than usual are left out.  Capitals tell names, so
texts are also compared in lower case, with slots for numbers and units only: quotes are then found in any letter case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.columns import PUNCTUATION, let
from tidewatch.llm.stored import stored

#: Words in a window, and the plain words (not slots) that it needs at least.
WINDOW, LEAST_PLAIN = 5, 3

#: Share of an item's windows that a document must hold, or else the words of one unbroken quote from it.
LEAST_SHARE, LEAST_QUOTE = 0.8, 20

#: Number of benchmark windows up to which they are sent to every executor (16 bytes and an item id each).
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "lb", "oz", "ml", "l", "s", "min", "h", "kmh", "mph",
    "inches", "feet", "miles", "meters", "metres", "kilometers", "kilometres", "grams", "kilograms", "pounds",
    "liters", "litres", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
    "cents", "dollars", "euros", "percent",
)

#: Slots that stand for numbers, names and units.
NUMBER, UNIT, NAME = "0", "1", "2"


def plain_words(text: Column) -> Column:
    """White-space separated words without punctuation, as one text."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, f"[{PUNCTUATION}]+", ""), r"\s{2,}|[^\S ]", " "))


def measured(words: Column) -> Column:
    """Plain words with typed slots for numbers and for units after a number."""
    numbered = F.regexp_replace(words, r"[^ ]*\p{N}[^ ]*", NUMBER)
    return F.regexp_replace(numbered, rf"(?<=\b{NUMBER} )(?i:{'|'.join(UNITS)})(?= |$)", UNIT)


def template_windows(texts: DataFrame, key: str, least_plain: int | None = None) -> DataFrame:
    """Windows of every text: key, position, code, filler.

    ``filler`` is the hash of the word that fills the window's first position if that is a slot, else null.  Each window has a code with
    slots for names and one in lower case without them; equal ones are given once.  With ``least_plain`` both are given with the
    column ``named``, if they have so many words that are not slots.
    """
    slots = [NUMBER, UNIT, NAME]

    def windows(words: Column, named: Column, lower: Column) -> Column:
        def window(i: Column, templated: Column, names: bool) -> Column:
            inside = [F.get(templated, i + k) for k in range(WINDOW)]
            code, kind = F.xxhash64(*inside), []
            if least_plain is not None:
                plain = sum((F.when(w.isin(slots), 0).otherwise(1) for w in inside), F.lit(0))
                code, kind = F.when(plain >= least_plain, code), [F.lit(names).alias("named")]
            filler = F.when(inside[0].isin(slots), F.xxhash64(F.lower(F.get(words, i))))
            return F.struct(i.alias("position"), code.alias("code"), filler.alias("filler"), *kind)

        def both(i: Column) -> Column:
            one, other = window(i, named, True), window(i, lower, False)
            if least_plain is not None:
                return F.array(one, other)
            has_name = reduce(Column.__or__, [F.get(named, i + k) == NAME for k in range(WINDOW)])
            return F.when(has_name, F.array(one, other)).otherwise(F.array(one))

        last = F.size(words) - WINDOW
        return F.when(last >= 0, F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), both)))

    def names(words: Column) -> Column:
        return F.regexp_replace(words, r"(?<![^ ])\p{Lu}[^ ]*", NAME)

    every = let(plain_words(F.col("text")), lambda plain: let(measured(plain), lambda slotted: let(
        F.split(plain, " "), lambda words: let(F.split(F.lower(names(slotted)), " "), lambda named: let(
            F.split(F.lower(slotted), " "), lambda lower: windows(words, named, lower)
        ))
    )))
    return texts.where("text IS NOT NULL").select(key, F.inline(every)).where("code IS NOT NULL")


def without_conflicts(matches: Column) -> Column:
    """Matched windows (item_position, item_filler, filler, ...) without those that hold a conflicting slot.

    A slot conflicts if the document fills it with another word than it mostly puts for the same
    word of the item; of equally frequent words the one put last counts as usual.
    """
    def pair(match: Column) -> Column:
        return F.struct(match["item_filler"], match["filler"])

    def conflicts(slots: Column) -> Column:
        def tally(own: Column) -> Column:
            places = F.transform(F.filter(slots, lambda s: pair(s) == own), lambda s: s["item_position"])
            return F.struct(F.size(places).alias("n"), F.array_max(places).alias("last"), own.alias("own"))

        def unusual(tallies: Column) -> Column:
            beaten = F.filter(tallies, lambda t: F.exists(tallies, lambda other: (
                (other["own"]["item_filler"] == t["own"]["item_filler"])
                & (F.struct(other["n"], other["last"]) > F.struct(t["n"], t["last"]))
            )))
            return let(F.transform(beaten, lambda t: t["own"]), lambda lost: F.transform(
                F.filter(slots, lambda s: F.array_contains(lost, pair(s))), lambda s: s["item_position"]
            ))

        return let(F.transform(F.array_distinct(F.transform(slots, pair)), tally), unusual)

    slots = F.filter(matches, lambda m: m["item_filler"].isNotNull())
    return let(let(slots, conflicts), lambda places: F.filter(
        matches, lambda m: ~F.exists(places, lambda p: (p - m["item_position"]).between(0, WINDOW - 1))
    ))


def quoted_words(matches: Column) -> Column:
    """Words of the longest quote in matched windows (item_position, previous), none of the item's windows being left out."""

    def extend(quote: Column, match: Column) -> Column:
        step = F.least(match["item_position"] - quote["last"], F.lit(WINDOW))
        words = F.when(match["previous"] == quote["last"], quote["words"] + step).otherwise(WINDOW)
        return F.struct(match["item_position"].alias("last"), words.alias("words"), F.greatest(quote["most"], words).alias("most"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("words"), F.lit(0).alias("most"))
    return F.aggregate(F.array_sort(matches), start, extend, lambda quote: quote["most"])


def find_items(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, share of the item's windows found.

    A document holds an item if it has the share ``least`` of its windows, or quotes LEAST_QUOTE words of it in one piece.
    An item of fewer than five words, or without a window of enough plain words, is too short to be
    told from ordinary text and never found.  Equal items are all reported.  Rows with the same
    doc_id count as one document.
    """
    items = stored(template_windows(benchmark.where("item_id IS NOT NULL").select("item_id", "text"), "item_id", LEAST_PLAIN))
    sizes = items.groupBy("item_id", "named").agg(F.countDistinct("position").alias("windows"))
    sought = items.select(
        "item_id", "named", "code", F.col("position").alias("item_position"), F.col("filler").alias("item_filler"),
        F.lag("position").over(Window.partitionBy("item_id", "named").orderBy("position")).alias("previous"),
    )
    if sought.count() <= BROADCAST_WINDOWS:
        sought = F.broadcast(sought)
    hits = template_windows(documents.select("doc_id", "text"), "doc_id").join(sought, "code")
    # Matches at the same distance between document and item continue each other.
    runs = hits.groupBy("doc_id", "item_id", "named", (F.col("position") - F.col("item_position")).alias("shift")).agg(
        F.collect_set(F.struct("item_position", "previous", "item_filler", "filler")).alias("matches")
    ).select("doc_id", "item_id", "named", without_conflicts(F.col("matches")).alias("matches"))
    found = runs.groupBy("doc_id", "item_id", "named").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("matches.item_position")))).alias("found"),
        F.max(quoted_words(F.col("matches"))).alias("quoted"),
    )
    share = F.col("found") / F.col("windows")
    return found.join(sizes, ["item_id", "named"]).where((share >= least) | (F.col("quoted") >= LEAST_QUOTE)).groupBy(
        "doc_id", "item_id").agg(F.max(share).alias("share"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document: doc_id, contaminated, the number of benchmark items it holds and the one held most fully."""
    found = find_items(documents, benchmark).groupBy("doc_id").agg(
        F.count("*").alias("items"), F.max(F.struct("share", (-F.col("item_id")).alias("item"))).alias("most")
    )
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        (-F.col("most.item")).alias("item_id"), "most.share",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; a document without doc_id is kept."""
    held = find_items(documents, benchmark).select("doc_id").distinct()
    return documents.join(held, "doc_id", "left_anti").select(*documents.columns)
