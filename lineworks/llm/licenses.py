"""Licence notices in texts.

Each template is cut into short runs of words; the winnowed hashes of these are its
fingerprints, held in an inverted index.  A text's own fingerprints are looked up
there, and places where they meet a template are candidates.  A banded alignment of
the template's words with the text's words then gives the span and the share of the
template that is there, so notices with a changed year or name are found.  Notices
of related licences and versions differ in a word or two, so a licence is only named if
the words that tell it from its relatives are there.

Defined results for odd rows: a null or empty text holds no notice; rows with equal
or null ids are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.repeated_passages import winnow
from lineworks.llm.words import shingles, text_bytes, words

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Name, version and date of the GNU licences, and what their names have before "General".
_GNU = [
    ("GPL", "1", "February 1989", ""),
    ("GPL", "2", "June 1991", ""),
    ("GPL", "3", "29 June 2007", ""),
    ("LGPL", "2", "June 1991", "Library "),
    ("LGPL", "2.1", "February 1999", "Lesser "),
    ("LGPL", "3", "29 June 2007", "Lesser "),
    ("AGPL", "3", "19 November 2007", "Affero "),
]


def _gnu_name(name: str, version: str) -> str:
    return f"{name}-{version}" if "." in version else f"{name}-{version}.0"


_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software"
)
_BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CONDITIONS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution."
)

#: Standard notices as their licences word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT": "Released under the MIT License.",
    "MIT permission": _MIT_GRANT,
    "MIT text": (
        f"{_MIT_GRANT}, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "BSD": _BSD_GRANT,
    "BSD-2-Clause conditions": _BSD_GRANT + _BSD_CONDITIONS,
    "BSD-3-Clause conditions": (
        f"{_BSD_GRANT}{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, "
        "or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
    "Apache-2.0 title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "MPL-2.0 title": "Mozilla Public License Version 2.0",
    "CC0-1.0 title": "Creative Commons Legal Code CC0 1.0 Universal",
}
for _name, _version, _date, _kind in _GNU:
    _full = _gnu_name(_name, _version)
    TEMPLATES[_full] = f"This work is licensed under the GNU {_kind}General Public License, version {_version}."
    TEMPLATES[f"{_full} header"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License as published "
        f"by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."
    )
    TEMPLATES[f"{_full} title"] = f"GNU {_kind}General Public License Version {_version}, {_date}"
for _kind, _words in _CREATIVE_COMMONS.items():
    for _version, _port in (("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES[f"CC-{_kind}-{_version}"] = f"Licensed under CC {_kind} {_version}."
        TEMPLATES[f"CC-{_kind}-{_version} notice"] = f"This work is licensed under a Creative Commons {_words} {_version} {_port} License."


#: SPDX identifiers, each with the ways its licence is called in "under the ...".
NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "Apache-2.0": ["Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0 License"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0 License"],
}
for _name, _version, _, _kind in _GNU:
    _short = [f"{_name}v{_version}", f"{_name} v{_version}", f"{_name} {_version}", f"GNU {_name} v{_version}", f"GNU {_name}v{_version}"]
    NAMES[_gnu_name(_name, _version)] = _short + [f"GNU {_kind}General Public License v{_version}", f"GNU {_kind}General Public License v{_version}.0"]
for _kind in _CREATIVE_COMMONS:
    NAMES |= {f"CC-{_kind}-{_version}": [f"CC {_kind} {_version} license"] for _version in ("3.0", "4.0")}
for _id, _names in NAMES.items():
    TEMPLATES[f"{_id} identifier"] = f"SPDX-License-Identifier: {_id}"
    for _name in _names:
        TEMPLATES[f"{_id} as {_name}"] = f"under the {_name}"


def spdx_id(template: str) -> str | None:
    """The licence that a template of ``TEMPLATES`` stands for; None for one that several licences share."""
    name = template.split(" ")[0]
    return None if name == "BSD" else name


def _telling_words() -> dict[str, str]:
    """Per template, a pattern for the words that tell its licence and version from related ones."""
    out = {"MIT": r"\bmit\b", "BSD-3-Clause conditions": r"\bneither the names?\b", "CC0-1.0 title": r"\bcc0 1\.0\b"}
    out |= dict.fromkeys(("Apache-2.0", "Apache-2.0 header", "Apache-2.0 title"), r"\bapache license\D*2\.0\b")
    out |= dict.fromkeys(("MPL-2.0 header", "MPL-2.0 title"), r"\bmozilla public license\D*2\.0\b")
    for name, version, _, kind in _GNU:
        before = rf"\b{kind.lower()}" if kind else r"(?<!lesser )(?<!library )(?<!affero )\b"
        pattern = before + rf"general public license\D*{re.escape(version)}(?:\.0)?(?!\.?\d)"
        out |= dict.fromkeys((_gnu_name(name, version) + part for part in ("", " header", " title")), pattern)
    for kind, words_ in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            out[f"CC-{kind}-{version}"] = rf"\bcc.{kind.lower()}.{re.escape(version)}(?!\d)"
            out[f"CC-{kind}-{version} notice"] = rf"\bcommons {words_.lower()} {re.escape(version)}(?!\d)"
    for name, called in NAMES.items():
        out[f"{name} identifier"] = rf"identifier:? \(?{re.escape(name.lower())}(?:-o\w*(?:-\w*)?|\+)?(?![-.\w])"
        out |= {f"{name} as {c}": rf"\bunder the {re.escape(c.lower())}(?!\.?\d)\b" for c in called}
    return out


TELLING_WORDS = _telling_words()

#: The band is at most half the template, so that two short notices in a row stay apart.
RUN_WORDS, WINDOW, BAND = 3, 2, 8
#: Marks right behind a notice that belong to it.
CLOSING_MARKS = re.compile(rb"[.,;:!?)\"']*")

_SCHEMA = "doc_id long, license string, spdx_id string, start long, end long, matched_words int, coverage double"


def banded_alignment(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words that follow each other in the text within a band, and their span.

    Template word ``k`` may meet text words from ``k + shift - band`` to
    ``k + shift + band``.  Of alignments with equally many words the shortest wins.
    """
    none = (0, 0, -1)  # words, minus the length of their span, first place
    row = dict.fromkeys(range(shift - band - 1, shift + band + 1), none)
    last, best = -1, none
    for k, word in enumerate(template.tolist()):
        new = {k + shift - band - 1: row.get(k + shift - band - 1, none)}
        for j in range(k + shift - band, k + shift + band + 1):
            cell = max(row.get(j, none), new[j - 1])
            if 0 <= j < len(text) and text[j] == word:
                count, _, first = row.get(j - 1, none)
                first = j if count == 0 else first
                cell = max(cell, (count + 1, first - j, first))
                if cell > best:
                    best, last = cell, j
            new[j] = cell
        row = new
    return best[0], best[2], last + 1


_SEPARATORS = np.arange(256, dtype=np.uint8)
_SEPARATORS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 0x20


def _without_punctuation(column: pa.Array) -> pa.Array:
    """Texts with a space for each ASCII punctuation mark, so that words keep their places."""
    offsets, data = text_bytes(column)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(_SEPARATORS[data]))


def _scan(templates: dict[str, str], telling: dict[str, str], least_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, index = list(templates), {}
        (known,) = words(_without_punctuation(pa.array(list(templates.values())))) if templates else (None,)
        bounds = known.bounds() if templates else np.zeros(1, int)
        own = [known.hash[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for t, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            hashed = shingles(known, RUN_WORDS)[0][a : max(a, b - RUN_WORDS + 1)]
            for place in winnow(hashed, WINDOW).tolist():
                index.setdefault(int(hashed[place]), []).append((t, place))
        prints = np.array(sorted(index), np.uint64)
        for batch in batches:
            rows, ids = [], batch.column(0).to_pylist()
            for w in words(_without_punctuation(batch.column(1))) if templates else ():
                hashed, whole = shingles(w, RUN_WORDS)
                starts = w.bounds()
                hits = np.flatnonzero(whole & (prints[np.minimum(np.searchsorted(prints, hashed), len(prints) - 1)] == hashed))
                tried, found = set(), []
                for at in hits.tolist():
                    text = int(w.text[at])
                    low, high = int(starts[text - w.first]), int(starts[text - w.first + 1])
                    for t, place in index[int(hashed[at])]:
                        begins, band = at - place, min(BAND, len(own[t]) // 2)
                        if any((t, begins + d) in tried for d in range(-(band // 2), band // 2 + 1)):
                            continue
                        tried.add((t, begins))
                        first = max(low, begins - band)
                        count, start, end = banded_alignment(own[t], w.hash[first : min(high, begins + len(own[t]) + band)], begins - first, band)
                        if count >= least_coverage * len(own[t]):
                            found.append((text, count / len(own[t]), count, first + start, first + end, t))
                taken: list[tuple[int, int]] = []
                for text, coverage, count, start, end, t in sorted(found, key=lambda x: (-x[2], -x[1], x[3], x[5])):
                    if any(a < end and start < b for a, b in taken):
                        continue  # a better notice covers this place
                    raw = batch.column(1)[text].as_py().encode()
                    if names[t] in telling:
                        # A differing word at an end is not in the span.
                        low, high = max(start - 1, int(starts[text - w.first])), min(end + 1, int(starts[text - w.first + 1]))
                        wording = " ".join(raw[w.start[low] : w.end[high - 1]].decode().lower().split())
                        if not re.search(telling[names[t]], wording):
                            continue
                    taken.append((start, end))
                    close = CLOSING_MARKS.match(raw, int(w.end[end - 1])).end()
                    span = (len(raw[: w.start[start]].decode()), len(raw[:close].decode()))
                    rows.append((ids[text], names[t], spdx_id(names[t]) if telling else None, *span, count, coverage))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "license", "spdx_id", "start", "end", "matched_words", "coverage"])

    return run


def find_licenses(documents: DataFrame, templates: dict[str, str] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """Notices in each text: which, where (characters ``start`` to ``end``), and how much of the template.

    ``documents`` has ``doc_id`` and ``text``; ``templates`` maps names to
    texts of at least three words, ``TEMPLATES`` by default, for which ``spdx_id`` names the licence.  Where notices overlap,
    the one with the most matched words is reported.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_scan(TEMPLATES if templates is None else templates, TELLING_WORDS if templates is None else {}, least_coverage), _SCHEMA)
