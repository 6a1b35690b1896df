"""License scan: patience alignment of documents with license notices and texts."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.llm.words import folded_words

_FSF_HEADER = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by the Free Software "
    "Foundation, either version {3} of the License, or (at your option) any later version."
)
_FSF_TEXT = (
    "GNU {0} Version {1} Copyright (C) {2} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this "
    "license document, but changing it is not allowed."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.",
)

#: Short notices, standard file headers and the telling parts of license texts, by SPDX identifier where there is one.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    )),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", _BSD[0]),
    ("BSD-2-Clause", " ".join(_BSD[:3])),
    ("BSD-3-Clause", " ".join(_BSD)),
    ("Apache-2.0", (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
        "or implied. See the License for the specific language governing permissions and limitations under the License."
    )),
    ("GPL-2.0-or-later", _FSF_HEADER.format("program", ";", "General Public License", "2")),
    ("GPL-3.0-or-later", _FSF_HEADER.format("program", ":", "General Public License", "3")),
    ("AGPL-3.0-or-later", _FSF_HEADER.format("program", ":", "Affero General Public License", "3")),
    ("LGPL-2.1-or-later", _FSF_HEADER.format("library", ";", "Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _FSF_HEADER.format("library", ":", "Lesser General Public License", "3")),
    ("GPL-2.0", _FSF_TEXT.format("GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991")),
    ("GPL-3.0", _FSF_TEXT.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("AGPL-3.0", _FSF_TEXT.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", "2007")),
    ("LGPL-3.0", _FSF_TEXT.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/."
    )),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    )),
    ("CC0-1.0", (
        "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public "
        "domain worldwide. This software is distributed without any warranty."
    )),
    ("LicenseRef-AllRightsReserved", "All rights reserved."),
)


def increasing(values: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tops, piles, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before.append(piles[k - 1] if k else -1)
        tops[k : k + 1] = [v]
        piles[k : k + 1] = [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: list, template: list, a: int = 0, b: int = 0) -> list[tuple[int, int]]:
    """Matching (text, template) places: equal ends first, then words unique to both sides in a common order, then the gaps between them."""
    low = 0
    while low < min(len(text), len(template)) and text[low] == template[low]:
        low += 1
    high = 0
    while high < min(len(text), len(template)) - low and text[-1 - high] == template[-1 - high]:
        high += 1
    pairs = [(a + k, b + k) for k in range(low)]
    ends = [(a + len(text) - k, b + len(template) - k) for k in range(high, 0, -1)]
    text, template, a, b = text[low : len(text) - high], template[low : len(template) - high], a + low, b + low
    in_text, in_template = Counter(text), Counter(template)
    place = {w: k for k, w in enumerate(template) if in_template[w] == 1}
    common = [(k, place[w]) for k, w in enumerate(text) if w in place and in_text[w] == 1]
    anchors = [common[i] for i in increasing([t for _, t in common])]
    if anchors:
        x, y = 0, 0
        for i, j in [*anchors, (len(text), len(template))]:
            pairs += align(text[x:i], template[y:j], a + x, b + y)
            if i < len(text):
                pairs.append((a + i, b + j))
            x, y = i + 1, j + 1
    return pairs + ends


def drawn_together(words: list, pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same matches, each moved to the equal word that is closest to the middle one, as the alignment may have taken a later notice's."""
    text = [i for i, _ in pairs]
    middle = len(text) // 2
    for k in range(middle + 1, len(text)):
        text[k] = words.index(words[text[k]], text[k - 1] + 1)
    for k in range(middle - 1, -1, -1):
        text[k] = next(i for i in range(text[k + 1] - 1, -1, -1) if words[i] == words[text[k]])
    return [(i, j) for i, (_, j) in zip(text, pairs)]


def place(words: list, template: list, low: int, high: int) -> list[tuple[int, int]]:
    """Matching (text, template) places between `low` and `high`, without strays from other notices.

    Where the text has many more words between two matches than the template, the part with fewer matches is a stray: what
    it stood for is looked for again close to the rest.
    """
    slack = max(2, len(template) // 4)
    while True:
        low = max(0, low)
        pairs = drawn_together(words, sorted(align(words[low:high], template, low)))
        breaks = [k for k in range(1, len(pairs)) if pairs[k][0] - pairs[k - 1][0] > pairs[k][1] - pairs[k - 1][1] + slack]
        if not breaks:
            return pairs
        part = max((pairs[a:b] for a, b in zip([0, *breaks], [*breaks, len(pairs)])), key=len)
        (first, i), (last, j) = part[0], part[-1]
        closer = max(low, first - i - slack), min(high, last + len(template) - j + slack)
        if closer == (low, high):
            return part
        low, high = closer


def scan(words: list, templates: list[tuple[str, list]], least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, end) of the places where a template is covered by at least `least`."""
    own = set(words)
    found = []
    for name, template in templates:
        distinct = set(template)
        missing = len(distinct - own)
        if missing > (1 - least) * len(template):
            continue
        # At least one of so many rare words has to be there; each place where one stands opens a stretch to align.
        counts = Counter(w for w in words if w in distinct)
        needed = int((1 - least) * len(template)) + 1
        seeds = set(sorted(distinct & own, key=lambda w: (counts[w], w))[: max(1, needed - missing)])
        reach, stretches = len(template) + len(template) // 4, []
        for k, w in enumerate(words):
            if w in seeds:
                offset = template.index(w)
                low, high = max(0, k - offset - len(template) // 4), k - offset + reach
                if stretches and low < stretches[-1][1] - reach // 2 and high <= stretches[-1][1] + len(template) // 4:
                    continue
                stretches.append((low, high))
        for low, high in stretches:
            pairs = place(words, template, low, high)
            if pairs and len(pairs) >= least * len(template):
                found.append((len(pairs), name, len(pairs) / len(template), min(p[0] for p in pairs), max(p[0] for p in pairs) + 1))
    found.sort(key=lambda f: (-f[0], -f[2], f[1]))
    kept: list[tuple[str, float, int, int]] = []
    for _, *f in found:  # of overlapping places, that with the most matching words
        if all(f[3] <= k[2] or f[2] >= k[3] for k in kept):
            kept.append(tuple(f))
    return sorted(kept, key=lambda f: f[2])


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least_coverage: float = 0.9) -> DataFrame:
    """License notices in whole texts: doc_id, license, coverage, start_word, end_word; a row for each place.

    Words are compared without case and punctuation. Coverage is the share of a template's words that patience
    alignment finds in the text in order. Null and empty texts have no rows; repeated rows are scanned one by one.
    """
    listed = [(license, folded_words(text)) for license, text in templates]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, *f) for d, t in zip(batch["doc_id"].tolist(), batch["text"], strict=True) if t for f in scan(folded_words(t), listed, least_coverage)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start_word", "end_word"])

    fields = T._parse_datatype_string("license string, coverage double, start_word long, end_word long").fields
    return docs.select("doc_id", "text").where(F.length("text") > 0).mapInPandas(find, T.StructType([docs.schema["doc_id"], *fields]))
