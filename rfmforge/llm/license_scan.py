"""Licence notices found in texts by MinHash bands over overlapping windows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import Words, mix, overlapping_blocks, words

SHINGLE = 5
#: Templates of up to this many words must occur word for word, since one word can name another licence or version.
EXACT_WORDS = 12

#: Common short notices by licence identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: What licences are called in notices.
CALLED = {
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "ISC": ["ISC License", "ISC licence"],
    "BSD": ["BSD License", "BSD-style license", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 license", "Apache-2.0 license", "Apache Software License 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
} | {
    f"{short}-{version}": [
        f"{name}{way}" for name in (f"GNU {long}", f"GNU {short}", short) for way in (f" version {version}", f" v{version}", f" {version}")
    ] + [f"version {v} of the GNU {long}" for v in {version, version.removesuffix(".0")}] + [
        f"{name}{way}{version[0]}" for name in (f"GNU {long}", f"GNU {short}", short) for way in (" version ", " v", " ", "v") if version.endswith(".0")
    ]
    for short, long, version in [
        ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
        ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"),
        ("AGPL", "Affero General Public License", "3.0"),
    ]
}
LEADS = ["under", "under the", "under a", "under the terms of the", "under the terms and conditions of the", "subject to the terms of the"]

_GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation; either version {version} of the License, or (at your option) any later version. This {work} is distributed in
the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {name} for more details."""
#: Standard headers of source files, and the common part of the BSD licences.
HEADERS = {
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
        to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"""],
    "BSD": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution."""],
} | {
    f"{short}-{version if '.' in version else version + '.0'}": [_GNU_HEADER.format(work=work, name=name, version=version) for work in ("program", "library")]
    for short, name, version in [
        ("GPL", "General Public License", "2"), ("GPL", "General Public License", "3"), ("LGPL", "Lesser General Public License", "2.1"),
        ("LGPL", "Lesser General Public License", "3"), ("AGPL", "Affero General Public License", "3"),
    ]
}


def common_licenses() -> dict[str, list[str]]:
    """Full texts, headers and short notices of the common licences, by identifier."""
    found: dict[str, list[str]] = defaultdict(list)
    for name, text in NOTICES.items():
        found[name].append(text)
    for name, texts in HEADERS.items():
        found[name] += texts
    for name, called in CALLED.items():
        found[name] += [f"{lead} {c}" for lead in LEADS for c in called]
        found[name] += [f"SPDX-License-Identifier: {name}{end}" for end in ("", "-only", "-or-later")]
    found["BSD"] += [f"SPDX-License-Identifier: BSD-{n}-Clause" for n in (2, 3)]
    # Also found if the library is imported from an archive.
    texts = [file for file in resources.files(__package__).joinpath("licenses").iterdir() if file.name.endswith(".txt")]
    for file in sorted(texts, key=lambda f: f.name):
        found[file.name.removesuffix(".txt")].append(file.read_text())
    return dict(found)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of every two neighbouring words."""
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """Hash of every run of ``SHINGLE`` words."""
    n = max(0, len(hashes) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return mix(total)


def _slot(minima: np.ndarray) -> np.ndarray:
    """Place of a MinHash value in a table of ``2**12``, from its middle bits."""
    return (minima >> np.uint64(20)) & np.uint64(4095)


def _runs(block: Words, first: int, last: int) -> list[tuple[bytes, ...]]:
    found = [block.word(i) for i in range(first, min(last + SHINGLE - 1, len(block)))]
    return [tuple(found[i : i + SHINGLE]) for i in range(len(found) - SHINGLE + 1)]


@dataclass
class _Class:
    """Templates of up to ``half`` shingles, looked for in windows of twice as many that begin every ``half``."""

    half: int
    names: list[str]
    shingles: list[frozenset[tuple[bytes, ...]]]
    minima: np.ndarray  # bands x templates
    tables: np.ndarray  # bands x 2**12, true where a template's minimum falls


class Scanner:
    """Templates with the MinHash values of their word shingles.

    A window holds a template if it has at least ``containment`` of its
    shingles.  Bands are single MinHash values, as many as it takes for such a
    window to share one with the template with probability ``recall``; what is
    retrieved is then compared shingle by shingle.  Templates of up to
    ``EXACT_WORDS`` words are found by their last two and compared as a whole.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]], containment: float = 0.8, recall: float = 0.9999) -> None:
        self.containment = containment
        sizes: dict[int, list[tuple[str, Words, np.ndarray]]] = {}
        self.phrases: dict[int, set[tuple[str, tuple[bytes, ...]]]] = defaultdict(set)
        for name, text in ((name, text) for name, texts in templates.items() for text in texts):
            block = words(text.encode())
            if len(block) < 2:
                raise ValueError(f"a template of {name!r} has fewer than two words")
            if len(block) <= EXACT_WORDS:
                self.phrases[int(_pairs(block.hashes())[-1])].add((name, tuple(block.word(i) for i in range(len(block)))))
                continue
            hashes = np.unique(_shingles(block.hashes()))
            sizes.setdefault((len(hashes) - 1).bit_length(), []).append((name, block, hashes))
        self.endings = np.zeros(1 << 16, bool)
        self.endings[[pair & 0xFFFF for pair in self.phrases]] = True
        self.salts = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.classes = []
        for level, held in sorted(sizes.items()):
            least = min(math.ceil(containment * len(h)) / (2 ** (level + 1) + len(h) - math.ceil(containment * len(h))) for _, _, h in held)
            bands = min(len(self.salts), math.ceil(math.log(1 - recall) / math.log(1 - least)))
            minima = np.array([[self._values(h, b).min() for _, _, h in held] for b in range(bands)])
            tables = np.zeros((bands, 1 << 12), bool)
            for b in range(bands):
                tables[b, _slot(minima[b])] = True
            texts = [frozenset(_runs(block, 0, len(block))) for _, block, _ in held]
            self.classes.append(_Class(2**level, [name for name, _, _ in held], texts, minima, tables))
        self.overlap = max((4 * c.half + SHINGLE for c in self.classes), default=EXACT_WORDS)

    def _values(self, shingles: np.ndarray, band: int | np.ndarray) -> np.ndarray:
        return (shingles ^ self.salts[band]) * np.uint64(0xD6E8FEB86659FD93)

    def _candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """Class, first shingle of a window and template number, for windows that share a band's value."""
        found: set[tuple[int, int, int]] = set()
        bands = max((len(c.minima) for c in self.classes), default=0)
        least, width = self._values(shingles, np.arange(bands)[:, None]), 1
        for c, group in enumerate(self.classes):  # from small windows to large, whose minima build on them
            if group.half > width:
                least = np.minimum.reduceat(least, np.arange(0, least.shape[1], group.half // width), axis=1)
                width = group.half
            own = least[: len(group.minima)]
            windows = np.minimum(own[:, :-1], own[:, 1:]) if own.shape[1] > 1 else own
            band, near = np.nonzero(group.tables[np.arange(len(own))[:, None], _slot(windows)])
            values = windows[band, near]
            for k in range(len(group.names)):
                found.update((c, int(w) * width, k) for w in near[values == group.minima[band, k]])
        return found

    def _exact(self, block: Words, hashes: np.ndarray) -> Iterator[tuple[str, int, int]]:
        """Licence, first and last word of every short template in a block."""
        pairs = _pairs(hashes)
        for i in np.flatnonzero(self.endings[pairs & np.uint64(0xFFFF)]).tolist():
            for name, phrase in self.phrases.get(int(pairs[i]), ()):
                first = i + 2 - len(phrase)
                if first >= 0 and all(block.word(first + k) == word for k, word in enumerate(phrase)):
                    yield name, first, i + 1

    def scan(self, text: bytes | None) -> list[tuple[str, int, int, float]]:
        """Licence, first and last word (from 0) and share of its shingles, for every stretch that holds a template.

        Licences quote and resemble each other, so of overlapping stretches only
        the one with most words in common with its template counts.
        """
        spans: dict[str, set[tuple[int, int, float, int]]] = {}
        passed = 0
        for _, block, repeated in overlapping_blocks(text, self.overlap):
            base = passed - repeated
            passed = base + len(block)
            hashes = block.hashes()
            for name, first, last in self._exact(block, hashes):
                spans.setdefault(name, set()).add((base + first, base + last, 1.0, last - first + 1))
            shingles = _shingles(hashes)
            if not len(shingles):
                continue
            for c, first, k in self._candidates(shingles):
                group = self.classes[c]
                runs = _runs(block, first, min(first + 2 * group.half, len(shingles)))
                shared = [i for i, run in enumerate(runs) if run in group.shingles[k]]
                common = len({runs[i] for i in shared})
                share = common / len(group.shingles[k])
                if share >= self.containment:
                    at = base + first
                    spans.setdefault(group.names[k], set()).add((at + shared[0], at + shared[-1] + SHINGLE - 1, share, common + SHINGLE - 1))
        found = []
        for name, places in sorted(spans.items()):
            merged: list[list[float]] = []
            for start, end, share, common in sorted(places):
                if merged and start <= merged[-1][1]:
                    merged[-1][1:] = [max(end, merged[-1][1]), max(share, merged[-1][2]), max(common, merged[-1][3])]
                else:
                    merged.append([start, end, share, common])
            found += [(name, int(a), int(b), s, c) for a, b, s, c in merged]
        kept: list[tuple[str, int, int, float]] = []
        for name, start, end, share, _ in sorted(found, key=lambda f: (-f[4], f[:3])):
            if all(end < a or start > b for _, a, b, _ in kept):
                kept.append((name, start, end, share))
        return sorted(kept)


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, licenses`` for every row, ``licenses`` an array of (license, first_word, last_word, containment).

    Whole texts are scanned in overlapping windows; words are counted from 0,
    letter case and punctuation do not matter.  The array is empty for texts
    without a notice, NULL and empty ones included.  ``templates`` has the texts to
    look for by licence, by default those of ``common_licenses``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Scanner(common_licenses() if templates is None else templates))
    entry = pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(entry.names, f, strict=True)) for f in sent.value.scan(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(entry))], ["id", "licenses"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, licenses array<struct<license:string,first_word:bigint,last_word:bigint,containment:double>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
