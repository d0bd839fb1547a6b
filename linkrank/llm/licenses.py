"""License scans: which license each file is under, and what says so.

License files as a whole and comment blocks are compared with full license
texts, comment blocks and runs of lines with short notices, by the cosine of
their sparse TF-IDF vectors. Files without a notice of their own inherit from
the license file in the nearest directory above them. Only DataFrame operations
are used.
"""

from __future__ import annotations

import math
import zlib
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.columns import let
from linkrank.sources.storage import materialize

_FREE = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the {1} as published by "
         "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
# Short notices as projects write them into headers and license files.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _FREE.format("program", "GNU General Public License", 3)),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _FREE.format("program", "GNU General Public License", 2)),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0-only"),
    ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", _FREE.format("library", "GNU Lesser General Public License", 3)),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", _FREE.format("library", "GNU Lesser General Public License", 2.1)),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-only"),
    ("AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", _FREE.format("program", "GNU Affero General Public License", 3)),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("proprietary", "All rights reserved."),
)
# License texts say this too, so it counts only where nothing else matches.
RESERVED = "proprietary"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
THRESHOLD = 0.75
# Notices are wrapped over up to so many lines.
WRAPPED = 6
# Comments over several lines: between marks, or a mark on every line.
COMMENT = r"""(?ms)/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|(?:^[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n|\z))++"""
# Term weights are looked up in so many small maps, as a map is searched from its start.
_SLOTS = 256


def full_texts() -> tuple[tuple[str, str], ...]:
    """Whole license texts by name."""
    folder = package_files("linkrank.llm") / "license_texts"
    return tuple(sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")))


def terms(text: Column) -> Column:
    """Distinct lower-case terms: words with their version numbers and inner hyphens."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))
    return F.array_distinct(found)


def _vocabulary(spark: SparkSession, notices) -> list[list[str]]:
    """The terms of each notice."""
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "at int, text string")
    return [row.terms for row in rows.select("at", terms(F.col("text")).alias("terms")).orderBy("at").collect()]


def _weights(files: DataFrame, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Squared inverse document frequency of every notice term over all files, and that of a term in no file."""
    total = files.count()
    squared = lambda n: (math.log((total + 1) / (n + 1)) + 1) ** 2
    counted = (files.select(F.explode(F.filter(terms(F.coalesce("text", F.lit(""))), lambda t: t.isin(vocabulary))).alias("term"))
               .groupBy("term").count().collect())
    found = {row.term: row["count"] for row in counted}
    return {t: squared(found.get(t, 0)) for t in vocabulary}, squared(0)


def own_license(weights: dict[str, float], rarest: float, texts, notices, terms_of: list[list[str]], threshold: float) -> Column:
    """What a file's own text says, as a (rank, cosine, license) struct, or null.

    ``terms_of`` has the terms of the texts, then of the notices. A whole text
    ranks 2, a notice 1, and reserved rights 0.
    """
    slots = [[] for _ in range(_SLOTS)]
    for t, w in weights.items():
        slots[zlib.crc32(t.encode()) % _SLOTS].append(f"{t}:{w!r}")
    squares = F.array(*[F.str_to_map(F.lit(",".join(s)), F.lit(","), F.lit(":")).cast("map<string,double>") for s in slots])
    vocabulary = list(weights)

    def templates(ranked: list[tuple[int, str]], terms_of: list[list[str]]) -> Column:
        squared = [sum(weights[t] for t in own) for own in terms_of]
        return F.array(*[F.struct(
            F.lit(rank).alias("rank"), F.lit(name).alias("license"), F.split(F.lit(" ".join(own)), " ").alias("terms"),
            F.lit(square).alias("square"), F.lit(square * threshold ** 2 * 0.999).alias("least"))
            for (rank, name), own, square in zip(ranked, terms_of, squared)])

    whole = templates([(2, name) for name, _ in texts], terms_of[:len(texts)])
    short = templates([(int(name != RESERVED), name) for name, _ in notices], terms_of[len(texts):])

    def found_in(file: Column, squares: Column, whole: Column, short: Column) -> Column:
        weigh = lambda found: F.aggregate(found, F.lit(0.0), lambda total, t: total + F.get(squares, (F.crc32(t) % _SLOTS).cast("int"))[t])
        shared = lambda u, t: weigh(F.array_intersect(u["known"], t["terms"]))

        def unit(found: Column) -> Column:
            return let(F.filter(found, lambda t: t.isin(vocabulary)), lambda known: F.struct(
                F.size(found).alias("n"), known.alias("known"), weigh(known).alias("weight")))

        def within_reach(u: Column, templates: Column) -> Column:
            # No part of a file shares more with a template than the file does.
            return F.exists(templates, lambda t: (u["weight"] >= t["least"]) & (shared(u, t) >= t["least"]))

        def best(units: Column, templates: Column) -> Column:
            def closest(u: Column) -> Column:
                # Terms that no template has count as the rarest there are.
                length = F.sqrt(u["weight"] + (u["n"] - F.size(u["known"])) * rarest)
                compared = F.transform(F.filter(templates, lambda t: u["weight"] >= t["least"]), lambda t: F.struct(
                    t["rank"].alias("rank"), (shared(u, t) / (length * F.sqrt(t["square"]))).alias("cosine"), t["license"].alias("license")))
                return F.array_max(F.filter(compared, lambda b: b["cosine"] >= threshold))

            # Known terms weigh no more than the rarest, so fewer than this cannot reach the threshold.
            near = F.filter(F.transform(units, unit), lambda u: (F.size(u["known"]) > 0) & (F.size(u["known"]) >= u["n"] * threshold ** 2))
            return F.array_max(F.transform(near, closest))

        blocks = F.transform(F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)), terms)
        itself = F.when(F.col("path").rlike(LICENSE_FILE), F.array(file)).otherwise(F.array().cast("array<array<string>>"))
        runs = let(F.transform(F.split(text, "\n", -1), terms), lambda lines: F.flatten(F.transform(
            F.sequence(F.lit(1), F.lit(WRAPPED)), lambda n: F.transform(
                lines, lambda _, i: F.array_distinct(F.flatten(F.slice(lines, i + 1, n)))))))
        return let(unit(file), lambda u: F.coalesce(
            F.when(within_reach(u, whole), best(F.concat(itself, blocks), whole)),
            F.when(within_reach(u, short), best(F.concat(itself, blocks, runs), short))))

    text = F.coalesce(F.col("text"), F.lit(""))
    # Bound once, so that the plan holds each table once.
    return let(squares, lambda s: let(whole, lambda w: let(short, lambda n: let(terms(text), lambda file: found_in(file, s, w, n)))))


def scan_licenses(files: DataFrame, notices=NOTICES, texts=None, threshold: float = THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """The license of every file.

    ``files`` needs path (with ``/`` between directories) and text; ``keep``
    names columns to pass through, others are ignored. Returns path, license,
    cosine, found (``own`` for a notice in the file, ``inherited`` from the
    license file in the nearest directory above it, null where there is
    neither) and found_in (the file that has the notice). One row per input
    row. A null or empty text has no notice, a file without a path inherits
    nothing. A whole license text (``texts``, by default those of
    ``full_texts()``) goes before short notices, and reserved rights count only
    where a file matches nothing else. Of several notices the closest wins,
    then the last by name.
    """
    texts = full_texts() if texts is None else texts
    notice_terms = _vocabulary(files.sparkSession, (*texts, *notices))
    weights, rarest = _weights(files, sorted({t for own in notice_terms for t in own}))
    own = own_license(weights, rarest, texts, notices, notice_terms, threshold)
    scanned = materialize(files.select(
        *keep, "path", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("_dir"), own.alias("_own")))

    by_dir = (scanned.where(F.col("_own").isNotNull() & F.col("path").rlike(LICENSE_FILE))
              .groupBy(F.col("_dir").alias("_above")).agg(F.max(F.struct("_own.rank", "_own.cosine", "_own.license", "path")).alias("_from")))
    parts = F.split("_dir", "/")
    above = (scanned.where("_own is null and _dir is not null").select("_dir").distinct()
             .select("_dir", F.posexplode(F.concat(F.array(F.lit("")), F.transform(
                 F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))).alias("_depth", "_above")))
    nearest = above.join(by_dir, "_above").groupBy("_dir").agg(F.max_by("_from", "_depth").alias("_from"))
    joined = scanned.join(nearest, "_dir", "left")
    has_own, inherits = F.col("_own").isNotNull(), F.col("_from").isNotNull()
    return joined.select(
        *keep, "path",
        F.coalesce("_own.license", "_from.license").alias("license"),
        F.coalesce("_own.cosine", "_from.cosine").alias("cosine"),
        F.when(has_own, F.lit("own")).when(inherits, F.lit("inherited")).alias("found"),
        F.when(has_own, F.col("path")).otherwise(F.col("_from.path")).alias("found_in"))
