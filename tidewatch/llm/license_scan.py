"""Licence notices in documents, found by the Dice coefficient of word bigrams with known notices.

A notice is found wherever it stands in a text.  Only texts with one of a notice's telling
bigrams are compared with it: so many that a passage without any can't reach the coefficient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import PUNCTUATION, let

#: Least Dice coefficient of a found notice.
LEAST_DICE = 0.8

#: Common licence notices by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
)


def normalised(text: Column) -> Column:
    """Lower-cased text with white space and punctuation as single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), rf"[\s{PUNCTUATION}]+", " "))


def bigrams(text: Column, words_too: bool = False) -> Column:
    """Pairs of neighbouring words of a text as hashes, in order, then perhaps its words; a single word counts as a pair."""

    def pairs(words: Column) -> Column:
        last = F.size(words) - 1
        both = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i)))
        return F.concat(both, F.transform(words, lambda word: F.xxhash64(word))) if words_too else both

    return let(F.split(normalised(text), " "), pairs)


def lines(text: Column) -> Column:
    """Positions of the first and last bigram of each line and paragraph with two words or more."""
    line, paragraph = "\uFDD0", "\uFDD1"  # never characters of a text
    marked = F.regexp_replace(F.regexp_replace(text, r"\n\s*\n", f" {paragraph} "), r"\n", f" {line} ")
    ended = F.regexp_replace(F.regexp_replace(normalised(marked), f" (?=[{line}{paragraph}])", ""), f"^[{line}{paragraph} ]+", "")

    def spans(words: Column, marks: str) -> Column:
        last = F.size(words) - 1
        ends = F.filter(F.transform(words, lambda word, i: F.when(word.rlike(f"[{marks}]") | (i == last), i)), lambda i: i.isNotNull())
        return let(ends, lambda ends: F.transform(ends, lambda end, k: F.struct(
            (F.coalesce(F.get(ends, k - 1), F.lit(-1)) + 1).alias("start"), (end - 1).alias("end")
        )))

    every = let(F.split(ended, " "), lambda words: F.array_union(spans(words, line + paragraph), spans(words, paragraph)))
    return F.filter(every, lambda span: span["start"] <= span["end"])


def _places(found: Column, spans: Column, notice: Column, least: float) -> Column:
    """Passages of ``found`` that reach ``least`` with the notice: dice, license, start, end.

    Passages are as long as the notice or longer; shorter ones are whole lines or paragraphs (``spans``).
    The best passages start and end with a bigram of the notice and have none just outside, so only these are compared.
    """
    own = notice["notice"]
    size = F.size(own)
    fewest, most = F.ceil(size * (least / (2 - least))), F.floor(size * (2 * (2 - least) / least)).cast("int")

    def edges(inside: Column, step: int) -> Column:
        return F.filter(F.transform(inside, lambda here, i: F.when(
            here & ~F.coalesce(F.get(inside, i + step), F.lit(False)), i
        )), lambda i: i.isNotNull())

    def passage(start: Column, end: Column, length: Column) -> Column:
        first = F.greatest(F.least(start, F.size(found) - length), F.lit(0))
        return let(F.array_distinct(F.slice(found, first + 1, F.greatest(end - first + 1, length))), lambda part: F.struct(
            (2.0 * F.size(F.array_intersect(part, own)) / (F.size(part) + size)).alias("dice"),
            notice["license"].alias("license"), start.alias("start"), end.alias("end"),
        ))

    def passages(starts: Column, ends: Column) -> Column:
        # Ends are two bigrams apart or more, so no further ones are near enough.
        return F.flatten(F.transform(starts, lambda start, k: F.transform(
            F.filter(F.slice(ends, k + 1, F.floor(most / 2).cast("int") + 1), lambda end: (
                (end - start + 1 >= fewest) & ((end - start < most) | (end == F.get(ends, k)))
            )), lambda end: passage(start, end, size)
        )))

    inside = F.transform(found, lambda code: F.array_contains(own, code))
    every = let(inside, lambda inside: let(edges(inside, -1), lambda starts: let(edges(inside, 1), lambda ends: passages(starts, ends))))
    short = F.filter(spans, lambda span: (span["end"] - span["start"] + 1).between(fewest, size - 1))
    whole = F.transform(short, lambda span: passage(span["start"], span["end"], span["end"] - span["start"] + 1))
    return F.filter(F.concat(every, whole), lambda place: place["dice"] >= least)


def _best_at_their_place(places: Column) -> Column:
    """The places whose middle is in no better one of another licence; of equally good ones the last in alphabetical order is better."""

    def beaten(place: Column) -> Column:
        middle = (place["start"] + place["end"]) / 2
        return F.exists(places, lambda other: (
            (other["license"] != place["license"]) & middle.between(other["start"], other["end"])
            & (F.struct(other["dice"], other["license"]) > F.struct(place["dice"], place["license"]))
        ))

    return F.filter(places, lambda place: ~beaten(place))


def find_notices(documents: DataFrame, notices: DataFrame | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Every document with the licences whose notices it holds, also within a line: doc_id, license, dice.

    ``notices`` has license and text; by default NOTICES.  A document has a row for each licence of
    which a passage reaches ``least``, with the highest coefficient, and a row with null
    ``license`` and ``dice`` if there is none.  Where notices of several licences resemble the same passage,
    the most similar one counts, and of equally similar ones the last in
    alphabetical order.  Null and empty texts have no licence; rows with the same doc_id share
    their result.
    """
    spark = documents.sparkSession
    notices = notices or spark.createDataFrame(NOTICES, "license string, text string")
    usable = notices.where("license IS NOT NULL AND text IS NOT NULL")
    single = usable.where(~normalised(F.col("text")).contains(" ")).limit(1).count() > 0
    # A passage can lack this share of a notice's bigrams at most, so it has one of any that are more.
    # Long words are rarer than short ones.
    pairs = let(F.split(normalised(F.col("text")), " "), lambda words: F.transform(
        bigrams(F.col("text")), lambda code, i: F.struct(
            (-F.char_length(F.get(words, i)) - F.coalesce(F.char_length(F.get(words, i + 1)), F.lit(0))).alias("length"), code.alias("code")
        )
    ))
    known = usable.select("license", F.array_distinct(bigrams(F.col("text"))).alias("notice"), F.array_sort(pairs).alias("pairs")).select(
        "license", "notice", F.slice(
            F.array_distinct("pairs.code"), 1, F.floor(F.size("notice") * (2 - 2 * least) / (2 - least) + 1e-9).cast("int") + 1
        ).alias("telling"),
    )
    listed = known.agg(
        F.collect_list(F.struct("license", "notice", "telling")).alias("known"), F.flatten(F.collect_set("telling")).alias("telling")
    )
    # The list of notices is one row, whose size does not depend on the documents.
    coded = documents.where("text IS NOT NULL").select("doc_id", "text", bigrams(F.col("text"), words_too=single).alias("found"))
    likely = coded.join(F.broadcast(listed), F.arrays_overlap("found", "telling"))
    places = let(lines(F.col("text")), lambda spans: F.flatten(F.transform(
        F.filter("known", lambda n: F.arrays_overlap("found", n["telling"])), lambda n: _places(F.col("found"), spans, n, least)
    )))
    best = likely.select("doc_id", F.explode(let(places, _best_at_their_place)).alias("place")).groupBy(
        "doc_id", "place.license"
    ).agg(F.max("place.dice").alias("dice"))
    return documents.select("doc_id").join(best, "doc_id", "left").select("doc_id", "license", "dice")
