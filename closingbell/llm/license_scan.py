"""Find licence notices in texts.

Passages of a text are compared with licence templates by the Dice coefficient
over word bigrams, without case, punctuation and layout. A passage may start
and end at any word, so a notice counts inside a sentence, across lines and
behind comment signs. Two sets of very different size cannot reach the least
coefficient, which bounds the passages; only templates of which a text holds
enough bigrams are looked for. Where notices of several licences fit the same
words, the closest one counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from closingbell.llm.rows import utf8_values

LEAST_DICE = 0.8

#: What Creative Commons licences add to "BY", and to "Attribution".
CC_KINDS = {
    "": "",
    "-SA": "-ShareAlike",
    "-NC": "-NonCommercial",
    "-ND": "-NoDerivatives",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _creative_commons() -> Iterator[tuple[str, str]]:
    for short, long in CC_KINDS.items():
        for version, scope in CC_VERSIONS.items():
            name = f"CC-BY{short}-{version}"
            yield name, f"Licensed under CC BY{short} {version}."
            yield name, f"This work is licensed under a Creative Commons Attribution{long} {version} {scope} License."
        yield (
            f"CC-BY{short}-4.0",
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and"
            f" conditions of this Creative Commons Attribution{long} 4.0 International Public License.",
        )


def _gnu() -> Iterator[tuple[str, str]]:
    for short, long, versions in (
        ("GPL", "GNU General Public License", ("2", "3")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", ("3",)),
    ):
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            yield name, f"This work is licensed under the {long}, version {version}."
            for work in ("program", "library"):
                yield (
                    name,
                    f"This {work} is free software: you can redistribute it and/or modify it under the terms of the"
                    f" {long} as published by the Free Software Foundation, either version {version} of the License, or"
                    " (at your option) any later version.",
                )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

#: The words by which common licences are announced, and passages that stand in their full texts only.
TEMPLATES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
    ),
    (
        "Apache-2.0",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1'
        " through 9 of this document.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    (
        "BSD-2-Clause",
        f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written permission.",
    ),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns'
        " Covered Software.",
    ),
    *_gnu(),
    (
        "GPL-2.0",
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the"
        " GNU General Public License is intended to guarantee your freedom to share and change free software--to make"
        " sure the software is free for all its users.",
    ),
    (
        "GPL-3.0",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ),
    (
        "LGPL-2.1",
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the"
        " GNU General Public Licenses are intended to guarantee your freedom to share and change free software--to make"
        " sure the software is free for all its users. This license, the Lesser General Public License, applies to some"
        " specially designated software packages",
    ),
    (
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the"
        " GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    (
        "AGPL-3.0",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,"
        " specifically designed to ensure cooperation with the community in the case of network server software.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any"
        " purpose, commercial or non-commercial, and by any means.",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this"
        " work.",
    ),
    (
        "CC0-1.0",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"
        " (defined below) upon the creator and subsequent owner(s)",
    ),
    *_creative_commons(),
)

_WORDS = re.compile(r"\w+").findall


def bigrams(text: str) -> list[tuple[str, str]]:
    """The word bigrams of a text in order, without case, punctuation and layout."""
    words = _WORDS(text.lower())
    return list(zip(words, words[1:], strict=False))


class LicenseIndex:
    """Templates by the bigrams they hold."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float) -> None:
        self.names = [name for name, _ in templates]
        self.least = least
        texts = [bigrams(text) for _, text in templates]
        self.sets = [set(text) for text in texts]
        # With sizes a and b, the coefficient is at most 2 * min(a, b) / (a + b).
        self.reach = [int(len(text) * (2 - least) / least) for text in texts]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, own in enumerate(self.sets):
            for bigram in own:
                self.holders.setdefault(bigram, []).append(i)
        self.known = frozenset(self.holders)

    def _enough(self, shared: int, size: int, template: int) -> bool:
        return 2 * shared >= self.least * (size + len(self.sets[template]))

    def passages(self, text: list[tuple[str, str]], places: list[int], template: int) -> Iterator[tuple]:
        """The closest passage from each place on: coefficient, shared bigrams, template, start and end.

        ``places`` are those of the template's bigrams in ``text``, ascending.
        """
        own, reach = self.sets[template], self.reach[template]
        fewest = next(n for n in range(1, len(own) + 1) if self._enough(n, n, template))
        for start, last in zip(places, places[fewest - 1 :], strict=False):
            if last - start >= reach:
                continue
            seen: set[tuple[str, str]] = set()
            shared, best = 0, (0.0, 0, template, start, start)
            for end, bigram in enumerate(text[start : start + reach], start + 1):
                if bigram not in seen:
                    seen.add(bigram)
                    if bigram in own:
                        shared += 1
                        best = max(best, (2 * shared / (len(seen) + len(own)), shared, template, start, end))
            if best[0] >= self.least:
                yield best

    def scan(self, text: str) -> list[tuple[str, float]]:
        """Each licence announced in a text and its best coefficient, by name."""
        words = _WORDS(text.lower())
        held = self.known.intersection(zip(words, words[1:], strict=False))
        shared = Counter(i for bigram in held for i in self.holders[bigram])
        likely = [i for i, n in shared.items() if self._enough(n, n, i)]
        if not likely:
            return []
        pairs = list(zip(words, words[1:], strict=False))
        places = [at for at, bigram in enumerate(pairs) if bigram in held]
        found = [
            passage
            for i in likely
            for passage in self.passages(pairs, [at for at in places if pairs[at] in self.sets[i]], i)
        ]
        taken, best = bytearray(len(pairs)), {}
        for dice, _, template, start, end in sorted(found, reverse=True):
            if 1 not in taken[start:end]:
                taken[start:end] = b"\1" * (end - start)
                best.setdefault(self.names[template], dice)
        return sorted(best.items())


def scan_licenses(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: float = LEAST_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the licences that every whole text announces.

    Returns one row per input row: ``id_col`` and ``licenses``, an array of
    ``license`` and ``dice``, ordered by licence; empty where there is none and
    for null texts. Other columns are not read; an empty table gives no rows.
    Rows are scanned where they are read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates, least)
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64())]))
        for batch in batches:
            found = [index.scan((t or b"").decode("utf-8", "replace")) for t in utf8_values(batch.column(1))]
            rows = [[{"license": name, "dice": dice} for name, dice in f] for f in found]
            yield pa.record_batch([batch.column(0), pa.array(rows, kind)], [id_col, "licenses"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, licenses array<struct<license: string, dice: double>>"
    return docs.select(id_col, text_col).mapInArrow(scan, schema)
