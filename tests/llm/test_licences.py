"""Licence statements: known ones are found, ordinary prose is left alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbside.llm import licences
from curbside.llm.licences import STATEMENTS, fit, licence_statements, train

PROSE = ["The driver needs a license to use the car in public.", "Version 2.0 of the software is out.",
         "This work is hard, and the terms of the contract are general.", "Permission to land was granted."]


def test_every_statement_is_recognised():
    model = train(PROSE * 20)
    for family, statements in STATEMENTS.items():
        for statement in statements:
            text = f"Some prose.\n\n  {statement.upper()}.\nMore of it."
            assert [(s["paragraph"], s["family"]) for s in model.scan(text)] == [(2, family)], statement
    assert all(model.scan(text) == [] for text in PROSE + [None, "", "\n\n", "the License", "GNU " * 10_000])


def test_versions_short_forms_and_identifiers():
    model = train(PROSE * 20)
    for text, family in {"Licensed under CC BY-SA 3.0": "CC-BY-SA", "Licensed under CC BY 3.0": "CC-BY",
                         "// SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: EPL-2.0": "EPL",
                         "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL", 'license = "ISC"': "ISC",
                         "The code is under the GPLv3.": "GPL", "Available under the 3-clause BSD license": "BSD",
                         "License: LGPL-2.1": "LGPL", "license: mit": "MIT", "MIT-licensed": "MIT",
                         "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL", "under a Creative Commons Attribution-Share Alike 2.5 License": "CC-BY-SA",
                         "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                         "granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC"}.items():
        assert [s["family"] for s in model.scan(text)] == [family], text
    assert model.scan("Wir fahren under mit dem Auto. I like the Apache helicopter and the BSD.\n\nThe MIT License is short.") == []


def test_the_model_decides_about_names():
    """Wordings that it didn't learn from are found, and nothing is if it takes all for unknown."""
    model = train(PROSE * 20)
    texts = {"You may redistribute it under either the GPLv2 or later.": "GPL", "Terms: provided under the revised BSD": "BSD",
             "distributed under the conditions of the Mozilla Public License": "MPL", "licence = 'Zlib'": "Zlib"}
    for text, family in texts.items():
        found = model.scan(text)
        assert [s["family"] for s in found] == [family] and 0.5 <= found[0]["probability"] < 1, text
    model.weights[0, -1] += 1000
    assert all(model.scan(text) == [] for text in [*texts, *(s for all in STATEMENTS.values() for s in all)])


def test_wrapped_and_several_statements():
    model = train(PROSE * 20)
    found = lambda text: [(s["paragraph"], s["family"]) for s in model.scan(text)]
    assert found("A.\n\nB\nThis work is licensed under the GNU General\nPublic License, version 3") == [(3, "GPL")]
    assert found("Dual-licensed under the MIT License or the Apache License, Version 2.0.") == [(0, "MIT"), (0, "Apache")]
    assert found("SPDX-License-Identifier: (MPL-2.0 OR LGPL-2.1+)") == [(0, "MPL"), (0, "LGPL")]
    passages = [STATEMENTS["MIT"][1], "word " * 50, STATEMENTS["BSD"][1], STATEMENTS["Zlib"][0], "Released under CC0."]
    assert found(" ".join(passages)) == [(0, "MIT"), (0, "BSD"), (0, "Zlib"), (0, "CC0")]


def test_documents(spark, documents):
    rows = [(i, f"Prose number {i}.\n" + PROSE[i % 4]) for i in range(40)]
    rows += [(100, "Text.\nReleased under the MIT License."), (101, None), (102, ""), (None, "Licensed under CC BY-NC 4.0."),
             (103, "Licensed under the Apache License, Version 2.0.\n" + "long " * 50_000 + "\nReleased under the MIT License.")]
    docs = documents(rows + rows[-1:])
    found = docs.select("doc_id", licence_statements(fit(docs), F.col("text")).alias("found")).collect()
    stated = sorted((str(r.doc_id), [s.family for s in r.found]) for r in found if r.found)
    assert stated == [("100", ["MIT"]), ("103", ["Apache", "MIT"]), ("103", ["Apache", "MIT"]), ("None", ["CC-BY-NC"])]
    assert documents([]).select(licence_statements(fit(documents([])), F.col("text"))).count() == 0


def test_training_reads_whole_paragraphs(documents, monkeypatch):
    monkeypatch.setattr(licences, "learn", lambda ordinary: ordinary)
    assert fit(documents([(1, "word " * 1000 + "the GNU General")])) == [{("the", "gnu"), ("gnu", "general")}]
