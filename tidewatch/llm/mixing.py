"""Sampling documents so that their tokens meet target shares of source, language and topic.

Iterative proportional fitting ("raking"): tokens are summed per combination of
source, language and topic, and the sums are scaled to one marginal's targets
after the other until all hold.  The ratio of fitted to present tokens is each
combination's sampling rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

#: Stands for all values of a column that its given targets do not list, and for null.
REST = "(rest)"

#: Topics by a pattern in the text, tried in this order; a text with none of them is prose.
TOPIC_PATTERNS = {
    "legal": r"[Ll]icen[cs]e|[Cc]opyright|[Ww]arrant",
    "contact": r"[\w.]@[\w-]+\.\w",
    "tables": r"\S \| \S",
}

#: The columns whose token shares are set.
DIMENSIONS = ("source", "lang", "topic")

#: Share of all tokens that is sampled, unless another is asked for.
KEPT_SHARE = 0.9

#: Combinations of source, language and topic up to which their rates are sent to every executor.
BROADCAST_COMBINATIONS = 100_000


def topic_of(text: Column) -> Column:
    """The first topic whose pattern occurs in the text, else ``prose`` (also for null)."""
    topic = F.lit("prose")
    for name, pattern in reversed(TOPIC_PATTERNS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def _goals(cells: DataFrame, column: str, given: dict[str, float] | None, evenness: float) -> DataFrame | None:
    """Target shares (``goal``) of a column's values that have tokens, summing to one; None if all targets are zero.

    What ``given`` shares leave over goes to the rest.  Without them, each value's present
    share is evened out: raised to the power 1 - ``evenness``.
    """
    sums = cells.groupBy(column).agg(F.sum("tokens").alias("tokens"))
    if given is None:
        weight = F.pow(F.col("tokens").cast("double"), F.lit(1.0 - evenness))
    else:
        wanted = given | {REST: max(0.0, 1 - sum(given.values()))}
        weight = F.element_at(F.create_map(*[F.lit(x) for v, s in wanted.items() for x in (v, float(s))]), F.col(column))
    weights = stored(sums.select(column, weight.alias("weight")))
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select(column, (F.col("weight") / total).alias("goal")) if total else None


def rake(cells: DataFrame, goals: dict[str, DataFrame], tolerance: float = 1e-4, max_sweeps: int = 60) -> DataFrame:
    """``cells`` (target columns and ``tokens``, all above zero) with ``ratio``: fitted shares by tokens.

    A cell's ratio is the product of one factor for each of its values.  Every step sums the cells by one
    column and corrects its factors.  Stops when no marginal is further than the share ``tolerance`` of
    its target from it; targets that contradict each other (a value found only together
    with another) end at ``max_sweeps`` with the last fit.
    """
    factors: dict[str, DataFrame] = {}

    def scaled(columns: list[str]) -> DataFrame:
        fitted = cells.withColumn("ratio", F.lit(1.0))
        for column in columns:
            fitted = fitted.join(factors[column].select(column, "factor"), column).withColumn(
                "ratio", F.col("ratio") * F.col("factor")
            ).drop("factor")
        return fitted

    for _ in range(max_sweeps if goals else 0):
        off = []
        for column, goal in goals.items():
            sums = scaled([c for c in factors if c != column]).groupBy(column).agg(F.sum(F.col("tokens") * F.col("ratio")).alias("total"))
            factor = F.when(F.col("total") > 0, F.col("goal") / F.col("total")).otherwise(0.0)
            fresh = sums.join(goal, column).select(column, "goal", "total", factor.alias("factor"))
            if column in factors:
                fresh = fresh.join(factors[column].select(column, F.col("factor").alias("before")), column)
            else:
                fresh = fresh.withColumn("before", F.lit(None).cast("double"))
            factors[column] = stored(fresh)
            off.append(factors[column].select(
                F.coalesce(F.abs(F.col("total") * F.col("before") - F.col("goal")) - tolerance * F.col("goal"), F.lit(1.0)).alias("off")
            ))
        if (reduce(DataFrame.union, off).agg(F.max("off")).first()[0] or 0.0) <= 0:
            break
    return scaled(list(factors))


def _rate(fitted: DataFrame, keep: float | None) -> Column:
    """The sampling rate by a cell's ``ratio``: in proportion to it, but one at most.

    With ``keep``, what cells above one can't give is taken from the others, until that share of all tokens is
    reached.  Each step can only bring more cells to one, so few are needed.
    """
    if keep is None:
        return F.col("ratio") / (fitted.agg(F.max("ratio")).first()[0] or 1.0)
    wanted = keep * (fitted.agg(F.sum("tokens")).first()[0] or 0)
    scale, whole = 0.0, -1
    while True:
        full = F.col("ratio") * scale >= 1
        sums = fitted.agg(
            F.coalesce(F.sum(F.when(full, F.col("tokens"))), F.lit(0)).alias("whole"),
            F.coalesce(F.sum(F.when(~full, F.col("tokens") * F.col("ratio"))), F.lit(0.0)).alias("others"),
        ).first()
        if sums["whole"] == whole or sums["others"] <= 0:
            return F.when(full, 1.0).otherwise(F.col("ratio") * scale)
        whole, scale = sums["whole"], max(scale, (wanted - sums["whole"]) / sums["others"])


def with_sampling_rates(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                        evenness: float = 0.1, keep: float | None = None, seed: int = 17) -> DataFrame:
    """``documents`` with ``topic``, ``tokens``, ``rate`` and ``sampled`` (replacing columns of these names).

    ``targets`` gives token shares for values of source, lang or topic; in a column without
    any, every value keeps its present share, evened out by ``evenness`` (0: as they are, 1: all equal).
    Tokens are runs of characters that are not white space.  ``keep`` is the share of all tokens to be sampled; combinations too
    scarce for their targets then keep all their documents.  Without it all targets are met, with rates as high as
    they allow: the scarcest combination has rate 1, which can leave little of the others.
    ``sampled`` follows from a hash of ``seed`` and doc_id, so a rerun takes the same
    documents and documents with the same doc_id share their draw.  Documents without
    tokens have the rate of their combination, or 1 if it has no tokens at all.
    """
    text = F.col("text")
    counted = documents.withColumns({
        "topic": topic_of(text),
        "tokens": F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long"),
    })
    given = {c: (targets or {}).get(c) for c in DIMENSIONS}
    listed = {f"_{c}": F.coalesce(c, F.lit(REST)) if given[c] is None else
              F.when(F.col(c).isin(REST, *given[c]), F.col(c)).otherwise(REST) for c in DIMENSIONS}
    cells = stored(counted.groupBy(*[value.alias(c) for c, value in listed.items()]).agg(F.sum("tokens").alias("tokens")))
    present = cells.where("tokens > 0")
    goals = {f"_{c}": _goals(present, f"_{c}", given[c], evenness) for c in DIMENSIONS}
    fitted = stored(rake(present, {c: goal for c, goal in goals.items() if goal is not None}))
    rates = stored(fitted.select(*listed, _rate(fitted, keep).alias("rate")).union(
        cells.where("tokens = 0").select(*listed, F.lit(1.0).alias("rate"))
    ))
    if rates.count() <= BROADCAST_COMBINATIONS:
        rates = F.broadcast(rates)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(2**53))
    return (
        counted.drop("rate", "sampled").withColumns(listed).join(rates, list(listed))
        .withColumn("sampled", draw < F.col("rate")).drop(*listed)
    )


def sampling_rates(documents: DataFrame, keep: float = KEPT_SHARE) -> DataFrame:
    """Every document's sampling rate for slightly evened-out shares, and whether it is sampled."""
    rated = with_sampling_rates(documents.select("doc_id", "text", "source", "lang"), keep=keep)
    return rated.select("doc_id", "source", "lang", "topic", "tokens", "rate", "sampled")


def mix_documents(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEPT_SHARE) -> DataFrame:
    """The sampled documents, with the columns of ``documents``."""
    key = documents.withColumn("_row", F.struct(*documents.columns))
    rated = with_sampling_rates(key.select("_row", "doc_id", "text", "source", "lang"), targets, keep=keep)
    return rated.where("sampled").select("_row.*")
