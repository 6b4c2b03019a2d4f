"""Allow and block rules for page URLs, found through hashes of host-suffix and path-prefix expressions.

Every URL is expanded into the host-suffix and path-prefix combinations that a
rule could have.  Their digests meet the rules' digests in an equi-join on a short
hash prefix; the full digest confirms a match and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

#: Hexadecimal digits of a digest on which expressions and rules are joined (four bytes).
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL_PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The text from the end of the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of these names).

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains if the
    URL's path starts with the rule's path.  The rule with the longest host and path
    together wins, then the longer host, then ``block``.  ``rule`` is the winner's host
    and path, null if no rule fits; ``verdict`` is then ``default``.  A null URL, or one
    without ``://``, has an empty host and path.

    Each distinct URL is expanded once, so pages that repeat a URL cost one row.  The
    expansion takes only the shapes (labels in the host, length of the path) that some
    rule has, a list bounded by the lengths of hosts and paths.
    """
    named = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    ).where("rule_host IS NOT NULL")
    shapes = named.select(_labels(F.col("rule_host")).alias("n"), F.char_length("rule_path").alias("m")).distinct()
    known = F.array(*[F.struct(F.lit(s["n"]).alias("labels"), F.lit(s["m"]).alias("length")) for s in shapes.collect()]).cast(
        "array<struct<labels:int,length:int>>"  # an empty list has no type of its own
    )

    def digest(host: Column, path: Column) -> Column:
        return F.sha2(F.concat(host, path), 256)

    address = F.coalesce("url", F.lit(""))
    urls = pages.select(address.alias("_url")).distinct().select(
        "_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path")
    )
    fitting = F.filter(known, lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["length"] <= F.char_length("path")))
    expressions = urls.select("_url", "host", "path", F.explode(fitting).alias("shape")).select(
        "_url",
        digest(F.expr("substring_index(host, '.', -shape.labels)"), F.expr("substring(path, 1, shape.length)")).alias("digest"),
    )
    rule_digests = named.withColumn("rule_digest", digest(F.col("rule_host"), F.col("rule_path")))
    short = lambda digests: F.substring(digests, 1, PREFIX_DIGITS)
    matches = expressions.join(
        rule_digests,
        (short(F.col("digest")) == short(F.col("rule_digest"))) & (F.col("digest") == F.col("rule_digest")),
    )
    strength = F.struct(
        F.char_length(F.concat("rule_host", "rule_path")).alias("length"),
        F.char_length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("verdict").alias("verdict"),
    )
    # Stored, so that both sides of the next join are shuffled and a frequent URL's pages can be split.
    winners = stored(matches.groupBy("_url").agg(F.max(strength).alias("_winner")))
    return (
        pages.drop("host", "path", "rule", "verdict")
        .withColumn("_url", address)
        .join(winners, "_url", "left")
        .withColumns({
            "host": url_host(F.col("url")),
            "path": url_path(F.col("url")),
            "rule": F.col("_winner.rule"),
            "verdict": F.coalesce(F.col("_winner.verdict"), F.lit(default)),
        })
        .drop("_url", "_winner")
    )
