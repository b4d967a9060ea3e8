"""Own and inherited licences of a small made-up tree."""

import math
import re
from collections import Counter

import pytest

from rillflow.llm.licences import LEAST_COSINE, TEMPLATES, best_templates, file_licences

GPL = """ * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation{1} either version {2} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
TITLE = """                    GNU {}GENERAL PUBLIC LICENSE
                       Version {}

 Copyright (C) {} Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
STANDARD = [
    ("GPL-3.0", GPL.format(":", ",", 3)), ("GPL-2.0", GPL.format(";", ";", 2)),
    ("LGPL-3.0", GPL.format(":", ",", 3).replace("GNU General", "GNU Lesser General")),
    ("GPL-3.0", TITLE.format("", "3, 29 June 2007", 2007)), ("GPL-2.0", TITLE.format("", "2, June 1991", "1989, 1991")),
    ("LGPL-3.0", TITLE.format("LESSER ", "3, 29 June 2007", 2007) + """

  This version of the GNU Lesser General Public License incorporates
the terms and conditions of version 3 of the GNU General Public
License, supplemented by the additional permissions listed below.
"""),
    ("LGPL-2.1", TITLE.format("LESSER ", "2.1, February 1999", "1991, 1999")),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n"),
    ("Apache-2.0", """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""),
    ("Apache-2.0", """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""),
]


def test_standard_headers_and_licence_files(spark):
    code = "\nint main() {\n  return 0;\n}\n" * 50
    rows = [(i, f"{i}/{name}", text + code) for i, (_, text) in enumerate(STANDARD) for name in ("COPYING", "main.c")]
    rows += [(100 + i, f"{i}/sub/other.c", code) for i in range(len(STANDARD))]
    found = file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {
        (i + n, name) for i, (name, _) in enumerate(STANDARD) for n in (0, 100)}


def test_equals_cosine_over_all_pairs(spark):
    lines = [" ".join(text.split()) for _, text in STANDARD] + ["my licence to drive", "copyright", "version 2 of the License"]
    terms = lambda text: Counter(re.findall(r"[^\W_]+", text.lower()))
    templates = [(name, terms(text)) for name, texts in TEMPLATES.items() for text in texts]
    held = Counter(t for words in [*map(terms, lines), *(words for _, words in templates)] for t in words)
    idf = {t: math.log((1 + len(lines) + len(templates)) / (1 + n)) + 1 for t, n in held.items()}
    length = lambda words: math.sqrt(sum((n * idf[t]) ** 2 for t, n in words.items()))
    expected = {}
    for line in lines:
        words = terms(line)
        best = max((sum(words[t] * n * idf[t] ** 2 for t, n in other.items()) / length(words) / length(other), name)
                   for name, other in templates)
        if best[0] >= LEAST_COSINE:
            expected[line] = (best[1], pytest.approx(best[0]))
    found = best_templates(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.line: (r.licence, r.cosine) for r in found} == expected


def test_own_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/c/y.txt", None),
            ("a/b/LICENSE.md", "intro\n  Licensed under the Apache License, Version 2.0.  \nmore"), ("a/b/c/z.txt", ""),
            ("a/b/c/w.txt", "code " * 50_000 + "\nthis work is licensed under the gnu general public license version 3"),
            ("ab/q.txt", "text"), ("top.txt", "I lost my driving licence yesterday, said the old man to the crowd"),
            (None, "text"), ("a/d/COPYING", "nothing"), ("a/d/e.txt", "Licensed under CC BY-NC 4.0."),
            ("f/copyright.txt", "Licensed under CC BY 4.0."), ("f/g.txt", "text")]
    files = spark.createDataFrame([(i, p, t, "clash", "clash") for i, (p, t) in enumerate(rows)] + [(1, *rows[1], "", "")],
                                  "doc_id long, path string, text string, directory string, licence string")
    found = file_licences(files).collect()
    assert len(found) == len(rows) + 1
    result = {r.doc_id: (r.own_licence, r.licence, r.inherited_from) for r in found}
    assert result == {
        0: ("MIT", "MIT", None), 1: (None, "MIT", "a"), 2: (None, "Apache-2.0", "a/b"),
        3: ("Apache-2.0", "Apache-2.0", None), 4: (None, "Apache-2.0", "a/b"), 5: ("GPL-3.0", "GPL-3.0", None),
        6: (None, None, None), 7: (None, None, None), 8: (None, None, None), 9: (None, "MIT", "a"),
        10: ("CC-BY-NC-4.0", "CC-BY-NC-4.0", None), 11: ("CC-BY-4.0", "CC-BY-4.0", None), 12: (None, None, None)}
    assert file_licences(files.limit(0)).count() == 0
