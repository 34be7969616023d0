"""License scan: whole texts, notices and their close neighbours."""

from __future__ import annotations

import random

import pytest

from gazette.llm.license_scan import scan_licenses
from gazette.llm.license_templates import license_templates

#: Usual wordings of notices, none of them a template word for word.
NOTICES = {
    "GPL-2.0": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
                "This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["it is licensed under the GNU General Public License, version 3 and comes without warranty"],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3"],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-4.0": ["This photo is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-3.0": ["Licensed under CC BY-NC 3.0"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def test_notices_are_told_from_their_neighbours(spark):
    said = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = [(i, f"Some words before.\n{text}\nAnd some after.") for i, (_, text) in enumerate(said)]
    rows += [(100, "the license of a general public library"), (101, None), (102, ""), (103, "GNU General Public License")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, name) for i, (name, _) in enumerate(said)]


def test_whole_texts_are_found_where_they_stand(spark):
    rng, rows, names = random.Random(2), [], []
    for name, text in license_templates():
        if len(text) < 400 or "Free Software Foundation; either" in text and len(text) < 600:
            continue
        words = text.replace("~", "").split(" ")
        for at in rng.sample(range(len(words)), len(words) // 100):  # made up for the test: misspelt words
            words[at] += "x"
        names.append(name)
        rows.append((len(rows), "before these words " + " ".join(words) + "\nafter them"))
    got = {}
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r["doc_id"], []).append(r)
    assert [max(got[i], key=lambda r: r["n_words"])["license"] for i in range(len(rows))] == names
    assert all(max(r["coverage"] for r in found) == pytest.approx(1, abs=0.05) for found in got.values())
