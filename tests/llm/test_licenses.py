"""Licence notices in single lines, wrapped paragraphs and texts without any."""

from ledgerlens.llm import licenses


def test_every_notice_has_a_signal_word():
    for _, _, notice in licenses.NOTICES:
        assert any(w in notice.lower() for w in licenses.SIGNAL_WORDS)


def test_notices(spark):
    gpl = next(n for _, _, n in licenses.NOTICES if n.startswith("This program is free software"))
    words = gpl.split()
    wrapped = "\n".join(" ".join(words[i:i + 9]) for i in range(0, len(words), 9))
    first, second = wrapped.split("option) any later version.")
    rows = [(1, "some text without end\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
            (2, "LICENSED UNDER CC BY-NC 4.0! Released under the MIT License", ["CC-BY-NC-4.0", "MIT"]),
            (3, "Copyright somebody\n\n" + wrapped + "\n\nint main()", ["GPL-3.0"]),
            (4, second + "\n\n" + first + "option) any later version.", []),
            (5, "We never licensed this under the Apache License.", []), (6, None, []), (7, "", []),
            (8, "SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"])]
    rows += [rows[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, terms int")
    got = licenses.find_licenses(docs).collect()
    assert sorted((r.doc_id, r.licenses) for r in got) == sorted((i, want) for i, _, want in rows)
    assert {r.doc_id: r.terms for r in got}[2] == ["non-commercial", "permissive"]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_each_notice_is_found_as_its_licence(spark):
    docs = spark.createDataFrame([(name, notice) for name, _, notice in licenses.NOTICES], "name string, text string")
    assert all(r.licenses == [r.name] for r in licenses.find_licenses(docs).collect())


def test_columns_of_the_caller_stay(spark):
    docs = spark.createDataFrame([("All rights reserved.", "mine")], "text string, _sequence string")
    assert tuple(licenses.find_licenses(docs).first()) == ("All rights reserved.", "mine", ["reserved"], ["none"])
