"""Licence notices in texts, found by MinHash over overlapping windows.

Text and templates are cut into overlapping windows of word shingles.  A band is the
smallest hash of a window under one permutation; a text whose bands meet those of a
template is a candidate.  A window that shares 80 % of its shingles with one of a
template's windows meets it in at least one of ``BANDS`` bands with a chance of
1 - 0.2 ** BANDS, over 99 % with the default, and equal windows always meet.  Windows start
at every shingle, so a notice is found wherever it stands in the text.
Candidates are verified by the exact share of the template's shingles that the text holds.
Versions of a licence differ in few words, so the notice of one holds most of the others:
of templates that match the same passage, only the one that explains most of it is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 3
#: Shingles in a window.
WINDOW = 4

#: Short notices of widely used licences, their leading sentences and telling passages from further on.
TEMPLATES = {
    "MIT notice": "Released under the MIT License",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2",
    "GPL": "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "GPL notice": "This work is licensed under the GNU General Public License",
    "AGPL": "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "LGPL": "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "LGPL-2.0": "is free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC0-1.0 notice": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0": "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
    "MIT warranty": "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "ISC warranty": "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness",
    "BSD warranty": "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "Apache-2.0 warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "GPL warranty": "in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose",
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in text order; case and punctuation don't count."""
    words = F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^a-z0-9\x{80}-\x{10FFFF}]+"), lambda w: w != "")
    return _once(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.transform(_starts(w, SHINGLE), lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))


def _starts(values: Column, size: int) -> Column:
    """First positions of the windows of ``size`` values."""
    return F.when(F.size(values) >= size, F.sequence(F.lit(1), F.size(values) - (size - 1), F.lit(1))).otherwise(F.array().cast("array<int>"))


def _bands(runs: Column, band: int) -> Column:
    """Smallest hash of each window under one permutation."""
    mixed = F.transform(runs, lambda x: F.xxhash64(x, F.lit(band)))
    return _once(mixed, lambda m: F.transform(_starts(m, WINDOW), lambda i: F.array_min(F.slice(m, i, WINDOW))))


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", minimum: float = 0.8) -> DataFrame:
    """Pairs of a document and a licence whose notice it holds: the id column, ``license`` and ``containment``.

    ``containment`` is the share of the notice's distinct five-word shingles that occur in
    the text.  A licence is left out if another one matches all that it matches and more, or
    the same with a higher containment.  Templates shorter than a window are sought by their single shingles; those
    of fewer than five words are ignored.  Null, empty and short texts match nothing.
    Rows that repeat an id are reported each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    given = F.explode(F.create_map(*[F.lit(x) for pair in (templates or TEMPLATES).items() for x in pair])).alias("license", "text")
    known = spark.range(1).select(given).select("license", _shingles(F.col("text")).alias("runs")).where(F.size("runs") > 0)
    known = known.select("license", F.array_distinct("runs").alias("runs"), *[_bands(F.col("runs"), b).alias(f"band_{b}") for b in range(BANDS)]).collect()
    short = [r for r in known if len(r["runs"]) < WINDOW]

    def constant(values) -> Column:
        return F.array(*[F.lit(v) for v in sorted(set(values))]).cast("array<bigint>")

    def met(runs: Column) -> Column:
        """Bands that the text shares with any template."""
        bands = [F.array_intersect(_bands(runs, b), constant(x for r in known for x in r[f"band_{b}"])).alias(f"band_{b}") for b in range(BANDS)]
        return F.struct(F.array_intersect(runs, constant(x for r in short for x in r["runs"])).alias("single"), *bands)

    def verified(runs: Column, shared: Column) -> Column:
        found = []
        for r in known:
            candidate = F.arrays_overlap(shared["single"], constant(r["runs"]))
            if r not in short:
                candidate = F.greatest(*[F.arrays_overlap(shared[f"band_{b}"], constant(r[f"band_{b}"])) for b in range(BANDS)])
            held = F.array_intersect(runs, constant(r["runs"]))
            found.append(F.when(candidate, F.struct(F.lit(r["license"]).alias("license"), (F.size(held) / len(r["runs"])).alias("containment"), held.alias("held"))))
        return F.filter(F.array(*found), lambda c: c.isNotNull() & (c["containment"] >= minimum))

    def explained_better(one: Column, other: Column) -> Column:
        more = (F.size(other["held"]) > F.size(one["held"])) | (other["containment"] > one["containment"])
        return more & (F.size(F.array_except(one["held"], other["held"])) == 0)

    def best(found: Column) -> Column:
        return F.filter(found, lambda one: ~F.exists(found, lambda other: explained_better(one, other)))

    notices = _once(_shingles(F.col(text_col)), lambda runs: _once(met(runs), lambda shared: _once(verified(runs, shared), best)))
    return docs.select(F.col(id_col), F.inline(notices)).drop("held")
