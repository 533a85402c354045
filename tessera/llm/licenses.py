"""Licence notices in documents, by Dice similarity of word pairs.

A notice can stand anywhere: alone, wrapped over lines, or inside a longer line. So the
words of a document are compared with a template from every place where a word pair of the
template stands to every later one within reach. A document that lacks too many of a
template's pairs cannot reach the threshold anywhere and is left out before. Built-in
expressions only.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence names and the notices they are announced with.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template, in lower case."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words[:-1], words[1:], strict=True)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def best_end(hits: Column, ids: Column, pairs: int, threshold: float) -> Column:
    """The most similar stretch that begins with the first of ``hits`` (``at, pair``; the
    latter also as ``ids``) and ends with one of them, for a template of so many pairs; null below ``threshold``."""
    start = hits[0]["at"]
    none = F.struct(F.lit(0).alias("common"), F.lit(0.0).alias("share"), F.lit(0).alias("length"))

    def longer(best: Column, hit: Column) -> Column:
        common = best["seen"] + hit["new"].cast("int")
        length = hit["at"] - start + 1
        share = 2 * common / (length + pairs)
        now = F.struct(common.alias("common"), share.alias("share"), length.alias("length"))
        return F.struct(common.alias("seen"), F.when(share > best["best"]["share"], now).otherwise(best["best"]).alias("best"))

    marked = F.transform(hits, lambda h, i: F.struct(h["at"].alias("at"), (F.array_position(ids, h["pair"]) == i + 1).alias("new")))
    found = F.aggregate(marked, F.struct(F.lit(0).alias("seen"), none.alias("best")), longer, lambda x: x["best"])
    return bound(found, lambda x: F.when(x["share"] >= threshold, x))


def similar_to(name: str, pairs: int, fewest: int, longest: int, threshold: float) -> Callable[[Column], Column]:
    """A function from the places of a template's pairs in a document to the most similar
    stretch from each place. Stretches have ``fewest`` pairs in common at least and are
    ``longest`` pairs long at most."""

    def from_each(own: Column) -> Column:
        def from_one(hit: Column, i: Column) -> Column:
            near = F.filter(F.slice(own, i + 1, F.lit(longest)), lambda h: h["at"] < hit["at"] + longest)

            def best(near: Column) -> Column:
                ids = F.transform(near, lambda h: h["pair"])
                return bound(ids, lambda ids: F.when(F.size(F.array_distinct(ids)) >= fewest, best_end(near, ids, pairs, threshold)))

            return F.struct(hit["at"].alias("start"), bound(near, best).alias("best"))

        found = F.filter(F.transform(own, from_one), lambda x: x["best"].isNotNull())
        return F.transform(
            found,
            lambda x: F.struct(
                (-x["best"]["common"]).alias("common"),
                (-x["best"]["share"]).alias("share"),
                F.lit(name).alias("license"),
                x["start"].alias("start"),
                x["best"]["length"].alias("length"),
            ),
        )

    return from_each


def license_notices(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (``doc_id, text``; other columns are ignored) that are at
    least ``threshold`` similar to a licence notice (twice the distinct word pairs in
    common, as a share of all pairs of both): ``doc_id, license, similarity,
    passage``. Where notices overlap, the one with most pairs in common stands for them (of
    equals, the most similar, then the first by name); a notice that a document repeats gives a
    row for each place. Null and empty texts give no rows, an empty table none at all."""
    templates = [(name, template_pairs(text)) for name, text in TEMPLATES]
    numbers = {pair: k for k, pair in enumerate(dict.fromkeys(p for _, pairs in templates for p in pairs))}
    words = F.filter(F.split("text", "[^A-Za-z0-9]+"), lambda w: w != "")
    following = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.lower(F.concat(a, F.lit(" "), b)))
    known = F.transform("pairs", lambda pair, i: F.when(pair.isin(list(numbers)), F.struct(i.alias("at"), pair.alias("pair"))))
    number = F.create_map(*(F.lit(x) for item in numbers.items() for x in item))
    # Exploding an array of one element keeps its value from being computed for every use.
    hits = (
        docs.where("text IS NOT NULL")
        .select("doc_id", "text", F.explode(F.array(words)).alias("words"))
        .select("doc_id", "text", F.explode(F.array(following)).alias("pairs"))
        .select("doc_id", "text", F.explode(F.array(F.filter(known, lambda x: x.isNotNull()))).alias("hits"))
    )
    stretches = []
    for name, pairs in templates:
        # A stretch with c pairs in common has c pairs at least, so c >= threshold / 2 * (c + all of the template).
        fewest = math.ceil(threshold * len(pairs) / (2 - threshold) - 1e-9)
        longest = math.floor(len(pairs) * (2 - threshold) / threshold + 1e-9)
        own = F.filter("hits", lambda h: h["pair"].isin(pairs))
        numbered = F.transform(own, lambda h: F.struct(h["at"].alias("at"), number[h["pair"]].alias("pair")))

        enough = F.size(F.array_intersect(F.transform("hits", lambda h: h["pair"]), F.array(*map(F.lit, pairs)))) >= fewest
        stretches.append(F.when(enough, bound(numbered, similar_to(name, len(pairs), fewest, longest, threshold))))
    ranked = F.array_sort(F.flatten(F.filter(F.array(*stretches), lambda x: x.isNotNull())))

    def apart(taken: Column, x: Column) -> Column:
        meets = F.exists(taken, lambda t: (x["start"] <= t["start"] + t["length"]) & (t["start"] <= x["start"] + x["length"]))
        return F.when(meets, taken).otherwise(F.concat(taken, F.array(x)))

    kind = "array<struct<common:int,share:double,license:string,start:int,length:int>>"
    chosen = F.aggregate("ranked", F.array().cast(kind), apart)
    tokens = F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+[^A-Za-z0-9]*"), F.lit(0))
    passage = F.regexp_replace(F.array_join(F.slice("tokens", F.col("x.start") + 1, F.col("x.length") + 1), ""), r"\s+$", "")
    return (
        hits.select("doc_id", "text", F.explode(F.array(ranked.cast(kind))).alias("ranked"))
        .where(F.size("ranked") > 0)
        .select("doc_id", F.explode(F.array(tokens)).alias("tokens"), chosen.alias("chosen"))
        .select("doc_id", "tokens", F.explode("chosen").alias("x"))
        .select("doc_id", F.col("x.license").alias("license"), (-F.col("x.share")).alias("similarity"), passage.alias("passage"))
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
