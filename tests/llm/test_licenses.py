import random

import numpy as np

from lineworks.llm.licenses import BAND, TEMPLATES, banded_alignment, find_licenses
from lineworks.llm.queries import license_notices


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_alignment_equals_full_table_within_the_band():
    rng = random.Random(3)
    for _ in range(200):
        a = [rng.randrange(5) for _ in range(rng.randrange(1, BAND))]
        b = [rng.randrange(5) for _ in range(rng.randrange(1, BAND))]
        count, start, end = banded_alignment(np.array(a), np.array(b), 0)
        assert count == longest_common(a, b)
        assert count == 0 or longest_common(a, b[start:end]) == count


def test_finds_notices_with_small_changes(spark):
    # Documents made up for the test.
    header = TEMPLATES["Apache-2.0 header"]
    texts = {
        1: "é intro. Licensed under  CC BY-NC 4.0.\nMore.",
        2: header.replace("this file", "these files").replace("You may", "You can"),
        3: "The license of this work is not known.",
        4: TEMPLATES["MIT"] + " x " * 50 + TEMPLATES["GPL-3.0"].upper(),
        5: "word " * 200_000 + TEMPLATES["MIT"],
        6: TEMPLATES["MIT"] + "\n" + TEMPLATES["MIT"],
        7: None,
        8: "",
    }
    rows = [(k, t, 1) for k, t in texts.items()] + [(None, TEMPLATES["BSD"], 1)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert sorted((r.doc_id or 0, r.license) for r in got) == [(0, "BSD"), (1, "CC-BY-NC-4.0"), (2, "Apache-2.0 header"), (4, "GPL-3.0"), (4, "MIT"), (5, "MIT"), (6, "MIT"), (6, "MIT")]
    span = next(r for r in got if r.doc_id == 1)
    assert texts[1][span.start : span.end] == "Licensed under  CC BY-NC 4.0."
    assert find_licenses(spark.createDataFrame(rows, "doc_id long, text string, start int"), {}).collect() == []
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_known_notice_gets_its_own_name(spark):
    names = list(TEMPLATES)
    rows = [(k, f"Some words before. {TEMPLATES[name]} And some after.") for k, name in enumerate(names)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(names))


def test_unknown_versions_get_no_name(spark):
    # Notices made up for the test.
    texts = ["This work is licensed under the GNU General Public License, version 4.", "Licensed under CC BY-SA 2.5.", "Released under the XYZ License.", "Licensed under the Apache License, Version 1.1."]
    assert find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() == []


def test_query_finds_every_exact_notice(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {(r.doc_id, name) for r in rows for name, notice in TEMPLATES.items() if f" {notice} " in f" {' '.join((r.text or '').split())} "}
    got = {(r.doc_id, r.license) for r in license_notices(spark, folder).collect()}
    assert want
    assert want <= got
    assert len(got) <= 1.1 * len(want)


def test_usual_short_wordings(spark):
    # Sentences made up for the test; none is a template.
    texts = {
        "This project is licensed under the MIT License": "MIT",
        "Distributed under the MIT license (see LICENSE).": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Licensed under the BSD 3-Clause License.": "BSD-3-Clause",
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": "GPL-2.0",
        "You may use it under the GPLv3, or ask us.": "GPL-3.0",
        "Code is available under the Apache License 2.0; docs are not.": "Apache-2.0",
        "Released under the GNU Lesser General Public License v2.1": "LGPL-2.1",
        "(SPDX-License-Identifier: (MIT OR Apache-2.0))": "MIT",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
        "SPDX-License-Identifier: LicenseRef-Own": None,
        "Works under the new license of the city.": None,
        "Licensed under the BSD 4-Clause License.": None,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in find_licenses(rows).collect():
        got.setdefault(r.doc_id, set()).add(r.spdx_id)
    assert {text: got.get(k, {None}) for k, text in enumerate(texts)} == {text: {name} for text, name in texts.items()}
