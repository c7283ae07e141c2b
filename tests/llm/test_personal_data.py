"""Personal data against Python's regular expressions, and identifiers known by context. All data are made up."""

import re

from ledgerlens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if good:
                out.append((i, m.start(), m.end(), True))
    return out


def test_known_forms_match_plain_search(spark):
    texts = [
        None, "", "nothing here", "mail a.b@c.org, x@y, a@b@c.de a@b.c_d@e.f %@-.- é@ü.de ñ a@b.c.", "@a.b a@.b a@b..c a@b.c.d",
        "1.2.3.4.5.6.7.8 999.1.1.1 001.02.0003.255 1.2.3 1..2.3.4 12345678901234567890123.1.1.1", "😀 10.0.0.1 😀 a@b.co",
        "4111 1111-1111 1111, 4111111111111112 4111 1111 1111 1111 2 4111  1111 1111 1111 0000000000000000",
        "+1 (017) 555-7713 +49.30 1234567 +1 +12 +1 2 +1234567 + 12345678 ++44 20 7946 0958- +1 (5", "1" * 30000, "a" * 50000 + "@b.cc",
        "a.b-" * 20000, "1 " * 9000, "x1.2." * 5000, "+1" + " " * 30000 + "x", "a@b.c " * 2000,
    ]
    docs = spark.createDataFrame([(i, t, "k", 5) for i, t in enumerate(texts)], "doc_id long, text string, known string, hash int")
    found = personal_data.find_personal_data(docs.unionByName(docs.limit(4)))
    assert found.columns == [*docs.columns, "personal_data"]
    rows = found.collect()
    assert len(rows) == len(texts) + 4
    for r in rows:
        assert [tuple(s) for s in r.personal_data if s.by_form] == plain_spans(r.text), r.text[:80]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_context_shows_what_an_identifier_is(spark):
    texts = [f"Please call me at +1 (555) 010-{1000 + i} today, room {i} is free" for i in range(12)]
    texts += ["You can call me at 555 013 7788 tonight", "Her desk has 555 013 7788 on a note, and 555 013 9999 too",
              "He wrote to root@localhost", "the 1234567 items", "Please call me at 9 today"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert all(len(found[i]) == 1 and found[i][0][3] for i in range(12))
    assert found[12] == [(3, 19, 31, False)]
    assert found[13] == [(3, 13, 25, False)]  # known from the other text
    assert found[14] == found[15] == found[16] == []


def test_identifiers_are_counted_by_kind(spark, tmp_path):
    # The addresses and numbers are made up for the test.
    rows = [(1, "a@b.example 10.0.0.1 and 10.0.0.2"), (2, "call +49 30 1234567"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {1: (1, 2, 0, 0), 2: (0, 0, 0, 1), 3: (0, 0, 0, 0)}
