"""Find licence notices in texts, whole or slightly changed.

Texts are cut into overlapping windows of words.  A window and a template that
share word shingles get the same MinHash value in one of 32 bands almost
surely, which retrieves the template.  There its shingles are followed in their
order, which tells notices in a row apart, and the share found decides on each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobframe.llm.textblocks import span_hashes, text_blocks, windows, words

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
# Bands of one value each.  A window is at most twice as long as the templates looked up in it, which
# are more than half as long as its stride; so at 80 % of a template's shingles the similarity is at
# least 0.19, and 32 bands miss one window in 900.
BANDS = 32

# Usual wordings of notices and passages of the licence texts.  A changed word alters five shingles, so
# passages of 29 words or more are found with any one word changed.
_GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{}General Public License as published by the Free Software Foundation"
)
_GPL_VERSION = _GPL + ", either version {} of the License, or (at your option) any later version"
_GPL_ONLY = _GPL + ", version {}"
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_CONDITIONS = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)


def _named(*names: str) -> tuple[str, ...]:
    """Short notices that name a licence."""
    forms = (
        "Licensed under the {}",
        "Released under the {}",
        "Distributed under the {}",
        "Available under the {}",
        "Published under the {}",
        "Provided under the {}",
        "Covered by the {}",
        "Governed by the {}",
        "Subject to the {}",
        "Under the terms of the {}",
        "Use of this source code is governed by the {}",
    )
    return tuple(form.format(name) for name in names for form in forms)


def _creative_commons(kind: str, short: str) -> tuple[str, ...]:
    name = f"Creative Commons Attribution{kind} 4.0 International"
    return (
        f"This work is licensed under a {name} License",
        f"This work is licensed under the {name} License",
        f"Licensed under a {name} License",
        f"Licensed under the {name} License",
        f"Licensed under {name}",
        f"{name} License",
        f"Licensed under CC {short} 4.0",
        f"Released under CC {short} 4.0",
        f"Available under CC {short} 4.0",
        f"Published under CC {short} 4.0",
        f"Shared under CC {short} 4.0",
        f"This work is licensed under CC {short} 4.0",
        f"Licensed under the CC {short} 4.0",
    )


# licence -> its wordings
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        *_named("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 license"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        *_named("MIT License"),
        "Licensed under the terms of the MIT License",
        "This project is licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    "BSD": (
        *_named("BSD License"),
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        _BSD,
        _BSD_CONDITIONS,
    ),
    "BSD-2-Clause": _named("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": (
        *_named("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "GPL": (*_named("GNU General Public License"), _GPL.format("")),
    "GPL-2.0": (
        *_named("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL version 2"),
        _GPL_VERSION.format("", 2),
        _GPL_ONLY.format("", 2),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        *_named("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3"),
        _GPL_VERSION.format("", 3),
        _GPL_ONLY.format("", 3),
    ),
    "LGPL": (*_named("GNU Lesser General Public License"), _GPL.format("Lesser ")),
    "LGPL-2.1": (
        *_named("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"),
        _GPL_VERSION.format("Lesser ", 2.1),
    ),
    "LGPL-3.0": (
        *_named("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3"),
        _GPL_VERSION.format("Lesser ", 3),
    ),
    "AGPL-3.0": (
        *_named("GNU Affero General Public License"),
        _GPL_VERSION.format("Affero ", 3),
    ),
    "MPL-2.0": (
        *_named("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "ISC": (
        *_named("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC-BY-4.0": _creative_commons("", "BY"),
    "CC-BY-NC-4.0": _creative_commons("-NonCommercial", "BY-NC"),
    "CC-BY-SA-4.0": _creative_commons("-ShareAlike", "BY-SA"),
    "CC-BY-ND-4.0": _creative_commons("-NoDerivatives", "BY-ND"),
    "CC-BY-NC-SA-4.0": _creative_commons("-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-NC-ND-4.0": _creative_commons("-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
}

# What tells licences with nearly the same passages apart: where the plain text of a notice does not match, it is
# another licence's.
TELLING = {
    "GPL": rb"(?!.*\b(lesser|library|affero)\b)",
    "GPL-2.0": rb"(?!.*\b(lesser|library|affero)\b)(?=.*\bv?2\b)",
    "GPL-3.0": rb"(?!.*\b(lesser|library|affero)\b)(?=.*\bv?3\b)",
    "LGPL": rb"(?=.*\blesser\b)",
    "LGPL-2.1": rb"(?=.*\blesser\b)(?=.*\bv?2\s+1\b)",
    "LGPL-3.0": rb"(?=.*\blesser\b)(?=.*\bv?3\b)",
    "AGPL-3.0": rb"(?=.*\baffero\b)",
}

# A-Z become small letters, ASCII punctuation becomes space; positions stay.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[0x41:0x5B] += 32
_PLAIN[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 0x20

_MULTIPLIERS = np.random.default_rng(0).integers(0, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOW_BITS = np.uint64(0xFFFF)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, start and end byte of each shingle of five words."""
    plain = _PLAIN[data]
    starts, ends, text = words(plain, offsets)
    grams, first = windows(span_hashes(plain, starts, ends), text, SHINGLE_WORDS)
    return grams, text[first], starts[first], ends[first + SHINGLE_WORDS - 1]


class Templates:
    """Templates by their MinHash values, in groups of similar length."""

    def __init__(self, licenses: Mapping[str, Iterable[str]]):
        texts = [(name, text) for name, wordings in licenses.items() for text in dict.fromkeys(wordings)]
        self.names = [name for name, _ in texts]
        self.telling = [re.compile(TELLING.get(name, b""), re.DOTALL) for name in self.names]
        self.shingles = []
        self.steps = []
        for name, text in texts:
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            grams = shingles(data, np.array([0, len(data)]))[0]
            grams, steps, times = np.unique(grams, return_index=True, return_counts=True)
            if not len(grams):
                raise ValueError(f"a template of {name} has fewer than {SHINGLE_WORDS} words")
            # A shingle that a template repeats does not tell how far a copy has got.
            once = times == times.min()
            self.shingles.append(grams[once])
            self.steps.append(steps[once])
        # stride -> values of each band, the template that has them, and which low bits occur among them
        self.bands: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        strides = [1 << int(len(g) - 1).bit_length() for g in self.shingles]
        for stride in sorted(set(strides)):
            members = np.array([i for i, s in enumerate(strides) if s == stride])
            values = np.stack([_minima(self.shingles[i], np.array([0]))[:, 0] for i in members], axis=1)
            low_bits = np.zeros((BANDS, int(_LOW_BITS) + 1), dtype=bool)
            low_bits[np.arange(BANDS)[:, None], values & _LOW_BITS] = True
            self.bands[stride] = values, members, low_bits

    def retrieved(self, stride: int, window: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each template that shares a band's value with some windows, and those windows in order."""
        values, members, low_bits = self.bands[stride]
        pairs = []
        for band in range(BANDS):
            maybe = np.flatnonzero(low_bits[band][window[band] & _LOW_BITS])
            hit, number = np.nonzero(window[band][maybe][:, None] == values[band])
            pairs.append(number * window.shape[1] + maybe[hit])
        number, at = np.divmod(np.unique(np.concatenate(pairs)), window.shape[1])
        for one in np.unique(number):
            yield int(members[one]), at[number == one]


def _minima(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each band the smallest permuted hash from each start to the next."""
    return np.stack([np.minimum.reduceat(grams * m, starts) for m in _MULTIPLIERS])


def _matches(known: Templates, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """(text, template, start byte, end byte, share of the template's shingles found)."""
    grams, text, starts, ends = shingles(data, offsets)
    if not len(grams):
        return []
    found = []
    # Runs of shingles, never over the end of a text; two neighbouring runs make a window.
    first = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.arange(len(grams)) - np.repeat(first, np.diff(first, append=len(grams)))
    runs, minima = np.arange(len(grams)), None
    for stride in range(max(known.bands).bit_length()):
        stride = 1 << stride
        if minima is None:
            minima = _minima(grams, runs)
        else:
            keep = np.flatnonzero(place[runs] % stride == 0)
            runs, minima = runs[keep], np.minimum.reduceat(minima, keep, axis=1)
        if stride not in known.bands:
            continue
        follows = np.append(text[runs[1:]] == text[runs[:-1]], False)
        window = np.where(follows, np.minimum(minima, np.roll(minima, -1, axis=1)), minima)
        for template, hits in known.retrieved(stride, window):
            for low, high in _regions(runs[hits], text, stride):
                for a, b, share in _copies(grams[low:high], known.shingles[template], known.steps[template]):
                    start, end = int(starts[low + a]), int(ends[low + b])
                    if known.telling[template].match(_PLAIN[data[start:end]].tobytes()):
                        found.append((int(text[low]), template, start, end, share))
    return _fullest(known, found)


def _fullest(known: Templates, found: list[tuple[int, int, int, int, float]]) -> list[tuple[int, int, int, int, float]]:
    """One match for each notice: several wordings of a licence, and shorter ones of others, can stand in it."""
    out: list[tuple[int, int, int, int, float]] = []
    together: list[tuple[int, int, int, int, float]] = []

    def settle() -> None:
        kept: list[tuple[int, int, int, int, float]] = []
        for m in sorted(together, key=lambda m: (-round(m[4] * len(known.shingles[m[1]])), -m[4], m[2], m[1])):
            name = known.names[m[1]]
            if not any(
                k[2] <= m[2] and m[3] <= k[3] or name == known.names[k[1]] and m[2] < k[3] and k[2] < m[3] for k in kept
            ):
                kept.append(m)
        out.extend(sorted(kept, key=lambda m: (m[2], m[1])))

    reach = 0
    for match in sorted(found, key=lambda m: m[2]):
        if match[2] >= reach:
            settle()
            together = []
        together.append(match)
        reach = max(reach, match[3])
    settle()
    return out


def _regions(lows: np.ndarray, text: np.ndarray, stride: int) -> Iterator[tuple[int, int]]:
    """Windows that start at ``lows``, with a run more on each side; those of one text that touch are one region."""
    if not len(lows):
        return
    begin = np.maximum(lows - stride, np.searchsorted(text, text[lows]))
    end = np.minimum(lows + 3 * stride, np.searchsorted(text, text[lows], side="right"))
    new = np.flatnonzero(np.append(True, (begin[1:] > end[:-1]) | (text[lows[1:]] != text[lows[:-1]])))
    yield from zip(begin[new].tolist(), end[np.append(new[1:], len(lows)) - 1].tolist(), strict=True)


def _copies(grams: np.ndarray, template: np.ndarray, steps: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """First and last shingle of each copy of a template, and the share of its shingles found.

    ``template`` is sorted; ``steps`` tells where in the template each shingle stands.
    """
    size = len(template)
    nearest = np.minimum(np.searchsorted(template, grams), size - 1)
    at = np.flatnonzero(template[nearest] == grams)
    if not len(at):
        return
    # A copy goes forward through the template, so going back begins the next one, and so do many foreign words.
    step = steps[nearest[at]]
    ahead = np.diff(step)
    cuts = np.flatnonzero((ahead <= 0) | (np.diff(at) - ahead > size // 4)) + 1
    least = LEAST_CONTAINED * size
    begin, seen = 0, set()
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
        run = set(step[low:high].tolist())
        # Parts too small to be copies make one together if they are near and differ, as when sentences are swapped.
        near = at[high - 1] - at[begin] < size + size // 2
        if seen and len(seen) < least and len(run) < least and near and len(run - seen) > len(run & seen):
            seen |= run
        else:
            if seen and len(seen) >= least:
                yield int(at[begin]), int(at[low - 1]), len(seen) / size
            begin, seen = low, run
    if len(seen) >= least:
        yield int(at[begin]), int(at[-1]), len(seen) / size


def find_licenses(docs: DataFrame, templates: Mapping[str, Iterable[str]] = TEMPLATES) -> DataFrame:
    """(doc_id, license, start, end, contained) for each licence notice in the texts.

    ``templates`` has the wordings of each licence, of five words at least.
    ``start`` and ``end`` (exclusive) count code points; ``contained`` is the
    share of the template's shingles found, 0.8 at least.  Case and ASCII
    punctuation do not matter.  Null, empty and short texts have no notice.
    Repeated rows each give their notices; an empty table gives an empty one.
    Other columns are ignored.
    """
    known = Templates(templates)
    names = np.array(known.names, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for low, _, data, offsets in text_blocks(batch["text"]):
                rows = []
                for text, template, start, end, share in _matches(known, data, offsets):
                    before = data[offsets[text] : start].tobytes().decode("utf-8")
                    inside = data[start:end].tobytes().decode("utf-8")
                    rows.append((doc_ids[low + text], names[template], len(before), len(before) + len(inside), share))
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "start", "end", "contained"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, start long, end long, contained double"
    )
