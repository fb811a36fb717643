"""Personal data, licences and URL lists.  All addresses, numbers and hosts are made up for the tests."""

import re
import textwrap
from datetime import datetime
from pathlib import Path

import duckdb

from staysearch.llm import license_notices, personal_data, url_lists


def test_fixed_forms_and_their_places(documents):
    texts = [
        "é𝄞 mail a.b@c.org, a@b.c_d@e.f and x@y", "10.0.0.1 and 300.1.1.1 or 1.2.3.4.5", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
        "call +1 (212) 555-0100 now, not +12", None, "", "plain words", "9" * 20000, "a" * 100000 + "@", "a@b" + ".c" * 5000,
    ]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(texts, [(None, "z@z.zz")])).collect()}
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for i in (1, 10):
        assert found[i].base == ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(email, texts[i - 1]))
    assert found[2].base == "ip:0:8,ip:26:33"
    assert found[3].base == "card:4:23"
    assert found[4].base == "phone:5:22"
    assert [found[i].base for i in (5, 6, 7, 8, 9)] == [""] * 5 and found[None].n_email == 1


def test_context_finds_identifiers_without_a_form(documents):
    known = [f"words here contact: user{i}@mail.example now" for i in range(8)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(
        documents([*known, "words contact: zz-4417 now", "here are 4417 words"])).collect()}
    assert found[9].spans == "id:15:22" and found[9].base == ""
    assert found[10].spans == ""


def test_whole_phrases_introduce_identifiers(documents):
    known = [f"reach me at user{i}@mail.example {'abcdefgh'[i]}" for i in range(8)]
    texts = [*known, "we met at noon and at home " * 20, "reach me at zz-4417 please", "we sat at 4417 tables"]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert found[10] == "id:12:19" and found[11] == ""


def test_plain_numbers_are_no_identifiers(documents):
    known = [f"user{i}@mail.example wrote {'abcdefgh'[i]}" for i in range(8)] + [f"email: box{i}@mail.example {'abcdefgh'[i]}" for i in range(8)]
    texts = [*known, "chapter 7 wrote it", "in march 2019 wrote they", "email: 3 times a day", "then zz-4417 wrote"]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert [found[i] for i in (17, 18, 19, 20)] == ["", "", "", "id:5:12"]


def test_notices_wrapped_over_lines(documents):
    notices = [(label, text) for label, text in license_notices.NOTICES if label in ("mit", "bsd")]
    texts = ["import os\n" + "\n".join(f" * {part}" for part in textwrap.wrap(text, 70)) + "\nmore text" for _, text in notices]
    texts.append(notices[1][1][:60] + "\n" + "other words " * 40 + "\n" + notices[1][1][60:])
    found = {r.doc_id: (r.labels, r.score) for r in license_notices.find_notices(documents(texts)).collect()}
    assert found == {1: ("mit", 1.0), 2: ("bsd", 1.0), 3: ("", 0.0)}


def test_phrases_and_notices(documents):
    bsd = next(text for label, text in license_notices.NOTICES if label == "bsd")
    texts = ["MIT License mit license.\nCC-BY x", bsd.replace("provided ", "") + " and more", None, "", "the license of the",
             "Licensed under CC BY-SA 4.0."]
    found = {r.doc_id: r for r in license_notices.find_notices(documents(texts, [(None, "apache\nlicense")])).collect()}
    assert found[1][1:] == (7, 3, 0, 4, "cc-by,mit", "cc-by,mit", 1.0)
    assert found[2].labels == "bsd" and found[2].n_base == 0 and 0.9 <= found[2].score < 1
    assert [found[i][1:] for i in (3, 4)] == [(0, 0, None, None, "", "", 0.0)] * 2
    assert found[5].labels == "" and found[6].labels == "cc-by,cc-by-sa" and found[None].base_labels == "apache"


def test_lists_apply_as_they_stood(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = spark.createDataFrame([
        ("example.org", day(3), "block"), ("example.org", day(9), None), ("good.Example.org.", day(5), "allow"),
        ("example.org", day(3), "allow"), (None, day(1), "block"), ("org", None, "block")], "entry string, changed_at timestamp, verdict string")
    url = "https://user@www.good.example.org:80/x"
    captures = spark.createDataFrame([
        (1, url, day(2)), (2, url, day(3)), (3, url, day(5)), (4, "http://EXAMPLE.org", day(8)), (5, "http://example.org/", day(9)),
        (6, None, day(4)), (7, "no address", day(4)), (8, url, None), (4, "http://EXAMPLE.org", day(8))],
        "page_id long, url string, fetched_at timestamp")
    found = sorted((r.page_id, r.verdict, r.entry) for r in url_lists.judge_captures(captures, changes).collect())
    assert [x[:2] for x in found] == [(1, "allow"), (2, "block"), (3, "allow"), (4, "block"), (4, "block"), (5, "allow"),
                                     (6, "allow"), (7, "allow"), (8, "allow")]
    assert found[2][2] == "good.example.org" and found[0][2] is None
    assert {r.verdict for r in url_lists.judge_captures(captures, changes.limit(0)).collect()} == {"allow"}


def test_phrases_as_sql_finds_them(spark, small):
    database = duckdb.connect()
    database.execute(f"CREATE VIEW documents AS SELECT * FROM '{small}/documents.parquet'")
    expected = database.execute(Path(license_notices.__file__).with_suffix(".sql").read_text()).fetchall()
    found = license_notices.find_notices(spark.read.parquet(f"{small}/documents.parquet"))
    assert sorted(map(tuple, found.select("doc_id", "n_words", "n_base", "first_word", "last_word").collect())) == sorted(expected)
