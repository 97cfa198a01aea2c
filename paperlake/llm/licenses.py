"""Licence notices in documents, found by comparing word bigrams with templates.

Text is normalised to lower-case words. A passage matches a template if the Dice
coefficient of their word bigrams reaches the threshold. That bounds the sizes:
a text with too few bigrams cannot match a longer template, which is then not
compared. The other templates are slid over the text.

Notices of related licences differ by a single word. A passage therefore also
needs the same version numbers and the same telling words as the template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.words import small_batches

# Notices by which authors license a text, by SPDX identifier where there is one.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright to this work."],
    "all-rights-reserved": ["All rights reserved."],
}
# GNU licences: identifier, name and version as notices give them.
GNU = [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
for _id, _name, _version in GNU:
    TEMPLATES[_id] = [
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        f" {_name} Public License as published by the Free Software Foundation, either version {_version} of the License,"
        " or (at your option) any later version.",
    ]
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("3.0", "4.0"):
        TEMPLATES[f"CC-{_kind}-{_version}"] = [f"Licensed under CC {_kind} {_version}."]
TEMPLATES["CC-BY-4.0"].append("This work is licensed under a Creative Commons Attribution 4.0 International License.")

# Words that tell related licences apart, beside numbers.
TELLING = {b"affero", b"lesser", b"sa", b"nc", b"nd", b"sharealike", b"noncommercial", b"noderivatives"}
_WORD = re.compile(rb"[a-z0-9]+(?:\.[0-9]+)*")


def normalised(text: str | None) -> list[bytes]:
    """Lower-case words and numbers without punctuation; other letters than a-z separate words."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def dice(a: list[bytes], b: list[bytes]) -> float:
    """Dice coefficient of the word bigrams of two passages, counting repeats."""
    x, y = Counter(zip(a, a[1:])), Counter(zip(b, b[1:]))
    return 2 * (x & y).total() / max(1, x.total() + y.total())


def telling_words(words: list[bytes]) -> set[bytes]:
    """The numbers and telling words of a passage."""
    return {w for w in words if w in TELLING or w[:1].isdigit()}


class LicenseScanner:
    """Templates with a table of the bigrams that each of them has."""

    def __init__(self, templates: dict[str, list[str]], threshold: float) -> None:
        self.threshold = threshold
        self.templates = [(name, normalised(t)) for name, texts in templates.items() for t in texts]
        self.known = {w: i + 1 for i, w in enumerate(sorted({w for _, words in self.templates for w in words}))}
        self.size = len(self.known) + 1
        self.has = np.zeros((self.size**2, len(self.templates)), np.int32)
        for at, (_, words) in enumerate(self.templates):
            for a, b in zip(words, words[1:]):
                self.has[self.known[a] * self.size + self.known[b], at] = 1

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, Dice coefficient, first word, number of words) of the notices in a text, none overlapping."""
        words = normalised(text)
        ids = np.fromiter((self.known.get(w, 0) for w in words), np.int32, len(words))
        pairs = ids[:-1] * self.size + ids[1:]
        pairs[(ids[:-1] == 0) | (ids[1:] == 0)] = 0
        if not pairs.any():
            return []
        found = []
        for at, (name, template) in enumerate(self.templates):
            size = len(template) - 1
            if len(pairs) < self.threshold / (2 - self.threshold) * size:
                continue
            width = min(size, len(pairs))
            shared = np.concatenate([[0], np.cumsum(self.has[pairs, at])])
            shared = shared[width:] - shared[:-width]
            for start in np.flatnonzero(2 * shared >= self.threshold * (size + width)).tolist():
                passage = words[start : start + width + 1]
                likeness = dice(passage, template)
                if likeness >= self.threshold and telling_words(passage) == telling_words(template):
                    found.append((name, likeness, start, width + 1))
        taken: list[tuple[str, float, int, int]] = []
        for match in sorted(found, key=lambda m: (-m[1], -m[3], m[2], m[0])):
            if all(match[2] >= t[2] + t[3] or t[2] >= match[2] + match[3] for t in taken):
                taken.append(match)
        return sorted(taken, key=lambda m: m[2])


_NOTICES = "array<struct<license:string,dice:double,first_word:long,n_words:long>>"


def _scan_rows(templates: dict[str, list[str]], threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, threshold)
        names = ("license", "dice", "first_word", "n_words")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.float64(), pa.int64(), pa.int64())))))
        for batch in small_batches(batches):
            notices = [[dict(zip(names, m)) for m in scanner.find(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(notices, kind)], ["doc_id", "notices"])

    return run


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """``doc_id`` and ``notices`` of every document: all licence notices in it, in order.

    A notice has its licence, the Dice coefficient, its first word and its number
    of words. Null and empty texts have none. Repeated rows come back as often as
    they occur. Other columns of ``docs`` are not read.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan_rows(templates or TEMPLATES, threshold), f"doc_id long, notices {_NOTICES}"
    )
