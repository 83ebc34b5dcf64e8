"""License notices inside texts, found by MinHash and checked by their words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewise.llm.words import LOWER_ALNUM, Words, mix, run_hashes, run_starts, words_of

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
# One hash is a band. A notice at the least containment shares over 30% of its shingles with its nearest window,
# so all bands differ with a probability below 0.7^32 = 0.00001.
BANDS = 32

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY"
_BSD_NAMES = ("may be used to endorse or promote products derived from this software without specific prior written "
              "permission. ")
_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

# Usual notices by SPDX name of the license.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _GNU.format("program", "Affero General", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    # Clauses are numbered or marked with signs that are no words.
    ("BSD-2-Clause", _BSD.format("", "") + _BSD_END),
    ("BSD-2-Clause", _BSD.format("1. ", "2. ") + _BSD_END),
    ("BSD-3-Clause", _BSD.format("", "") + _BSD_NAMES + _BSD_END),
    ("BSD-3-Clause", _BSD.format("1. ", "2. ") + _BSD_NAMES + _BSD_END),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-3.0", "Licensed under CC BY 3.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                "rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU.format("program", "General", "2")),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of "
                "the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("program", "General", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.0", _GNU.format("library", "Library General", "2")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GNU.format("library", "Lesser General", "3")),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """BANDS minimum hashes for each row of shingles."""
    return np.stack([mix(shingles ^ mix(np.array([k + 1], np.uint64))).min(axis=1) for k in range(BANDS)], axis=1)


def _shingles(words: Words) -> np.ndarray:
    """Hash of the run of words from each word on; 0 where the text ends before."""
    runs = run_hashes(words.hashes(), SHINGLE_WORDS)
    return np.where(run_starts(words, SHINGLE_WORDS), runs, 0)


@dataclass
class Template:
    license: str
    shingles: np.ndarray
    order: np.ndarray  # where each shingle stands in the notice
    bands: np.ndarray
    window: int  # shingles in the windows it is compared with, a power of two
    rivals: list[tuple[np.ndarray, np.ndarray]]  # for each similar notice of another license: shingles only here, only there
    wholes: list[int]  # numbers of the notices of other licenses that hold all of this one


def templates_of(notices: Sequence[tuple[str, str]]) -> list[Template]:
    """Notices of fewer words than a shingle can't be told from chance and raise an error."""
    out = []
    for license_name, notice in notices:
        words = next(words_of(pa.array([notice]), LOWER_ALNUM, lower=True))
        shingles, order = np.unique(_shingles(words)[:max(len(words.start) - SHINGLE_WORDS + 1, 0)], return_index=True)
        if not len(shingles):
            raise ValueError(f"a notice needs {SHINGLE_WORDS} words: {notice!r}")
        out.append(Template(license_name, shingles, order, _min_hashes(shingles[None])[0],
                            1 << (len(shingles) - 1).bit_length(), [], []))
    for one in out:
        for i, other in enumerate(out):
            here, there = np.setdiff1d(one.shingles, other.shingles), np.setdiff1d(other.shingles, one.shingles)
            if one.license != other.license and 0 < len(here) <= len(one.shingles) / 2:
                one.rivals.append((here, there))
            if one.license != other.license and not len(here) and len(there):
                one.wholes.append(i)
    return out


def _is_nearest(shingles: np.ndarray, hits: np.ndarray, template: Template) -> bool:
    """Whether no similar notice of another license fits better where most of ``hits`` lie together.

    Only the shingles that set two notices apart are compared; one of the
    template's own must be there.
    """
    if not template.rivals:
        return True
    length = len(template.shingles) * 5 // 4
    number = np.searchsorted(template.shingles, shingles[hits])
    order = np.argsort(number, kind="stable")
    again = np.flatnonzero(np.diff(number[order]) == 0)
    before = np.full(len(hits), -1)  # the last place of the same shingle
    before[order[again + 1]] = hits[order[again]]
    fresh = (hits >= hits[:, None]) & (hits < hits[:, None] + length) & (before < hits[:, None])
    # The end of one notice and the beginning of the next are not one notice.
    fresh &= template.order[number] >= template.order[number][:, None]
    begin = hits[fresh.sum(axis=1).argmax()]
    content = shingles[max(begin - SHINGLE_WORDS, 0):begin + length]
    for here, there in template.rivals:
        share = np.isin(here, content).mean()
        if share == 0 or len(there) and np.isin(there, content).mean() > share:
            return False
    return True


def _scan(words: Words, templates: list[Template]) -> dict[tuple[int, str], tuple[float, int]]:
    """Best containment and place of each license in each text of one slice."""
    found: dict[tuple[int, str], tuple[float, int]] = {}
    shingles = _shingles(words) if len(words.start) >= SHINGLE_WORDS else np.zeros(0, np.uint64)
    # A window can share a minimum hash with a notice only if it shares a shingle; no other window is hashed.
    shared = np.flatnonzero(np.isin(shingles, np.concatenate([t.shingles for t in templates])))
    if not len(shared):
        return found
    text_of = np.searchsorted(words.first, np.arange(len(shingles)), side="right") - 1
    # Longer notices come first: their words don't count for a notice of another license that is a part of them.
    holders = {i: np.zeros(len(shingles), dtype=bool) for t in templates for i in t.wholes}
    for window in sorted({t.window for t in templates}, reverse=True):
        step = max(window // 4, 1)  # neighbouring windows overlap by three quarters
        starts = np.unique((shared // step * step)[:, None] - np.arange(0, window, step))
        starts = starts[starts > -window]
        at = starts[:, None] + np.arange(window)
        inside = (at >= 0) & (at < len(shingles))
        content = np.where(inside, shingles[np.clip(at, 0, len(shingles) - 1)], 0)
        content = np.where(content == 0, np.uint64(0xFFFFFFFFFFFFFFFF), content)
        bands = _min_hashes(content)
        for number, template in sorted(((i, t) for i, t in enumerate(templates) if t.window == window),
                                       key=lambda x: -len(x[1].shingles)):
            for i in np.flatnonzero((bands == template.bands).any(axis=1)):
                near = np.arange(max(starts[i] - step, 0), min(starts[i] + window + step, len(shingles)))
                hits = near[np.isin(shingles[near], template.shingles)]
                for whole in template.wholes:
                    hits = hits[~holders[whole][hits]]
                for text in np.unique(text_of[hits]):  # a window may touch two texts
                    own = hits[text_of[hits] == text]
                    share = len(np.unique(shingles[own])) / len(template.shingles)
                    place = int(own[0] - words.first[text])
                    if share >= LEAST_CONTAINMENT and _is_nearest(shingles, own, template):
                        best = found.get((int(text), template.license), (0.0, 0))
                        if number in holders:
                            holders[number][own] = True
                        found[int(text), template.license] = max(best, (share, place), key=lambda x: (x[0], -x[1]))
    return found


def license_notices(docs: DataFrame, text_col: str = "text", notices: Sequence[tuple[str, str]] = NOTICES) -> Column:
    """An array (license, start, containment) of the notices in each text of ``docs``, sorted by license.

    ``containment`` is the share of a notice's five-word shingles found near
    ``start``, the word where they begin; 0.8 is needed. Words are runs of ASCII
    letters (lower-cased), digits and other characters beyond ASCII, so line
    breaks and punctuation don't matter. Where similar notices of several
    licenses match the same place, such as two versions of one license, only the
    one whose distinctive words are there counts. A license is listed once, at
    its best place. Null and short texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(templates_of(notices))

    @F.arrow_udf("array<struct<license: string, start: long, containment: double>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"license": pa.string(), "start": pa.int64(), "containment": pa.float64()}))
        for texts in batches:
            rows: list[list] = []
            for words in words_of(texts, LOWER_ALNUM, lower=True):
                own: list[list] = [[] for _ in range(words.n)]
                for (text, name), (share, start) in sorted(_scan(words, shared.value).items()):
                    own[text].append({"license": name, "start": start, "containment": share})
                rows += own
            yield pa.array(rows, kind)

    return scan(F.col(text_col))
