"""Surrogates: nothing personal is left, form and identity are, clean texts stay."""

import re

import pytest
from pyspark.sql import functions as F

from rowmill.llm import surrogates

# All people, numbers, addresses and secrets below are made up for the test.
ROWS = [
    (1, "Write to jane.doe7@mail.example.com or JANE.DOE7@MAIL.EXAMPLE.COM, call +1 (918) 555-3922."),
    (2, "Again jane.doe7@mail.example.com; card 4111111111111111 or 4111 1111 1111 1111."),
    (3, 'Server 10.20.30.40, token = "1c5c31775edb0e97c8e972c4a50a0d9e0560c638" and TOKEN = "1C5C31775EDB0E97C8E972C4A50A0D9E0560C638"!!'),
    (4, "Mrs. Anna Berg met Г-жа. Иванова and Mr Berg."),
    (5, "Version 4.0.1 of 2024, order 4111111111111112, page 1.2.3 of 12345."),
    (6, None),
    (7, ""),
    (None, "mail x@y.org"),
    (None, "mail x@y.org"),
    (8, "a@b.c" * 3000),
]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_replaced_in_kind(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, kind int")
    out = surrogates.replace_personal_data(docs, "key")
    assert out.columns == ["doc_id", "text", "kind", "n_replaced"]
    rows = out.collect()
    assert len(rows) == len(ROWS)
    got = {r.doc_id: r.text for r in rows}
    for old in ("jane", "JANE", "555-3922", "4111111111111111", "4111 1111", "10.20.30.40", "1c5c", "1C5C", "Anna", "Иванова", "x@y"):
        assert not any(old in (t or "") for i, t in got.items() if i != 5), old
    mails = re.findall(r"\S+@\S+\.(?:com|COM)", got[1] + " " + got[2])
    assert len(mails) == 3 and mails[0] == mails[2] and mails[1] == mails[0].upper()
    assert re.search(r"call \+\d \(\d{3}\) \d{3}-\d{4}\.", got[1])
    first, second = re.search(r"card (\d{16}) or ([\d ]{19})\.", got[2]).groups()
    assert first == second.replace(" ", "") and luhn(first) and first[0] == "4"
    low, high = re.search(r'token = "([0-9a-f]{40})" and TOKEN = "([0-9A-F]{40})"!!', got[3]).groups()
    assert low.upper() == high
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]{3} [A-Z][a-z]{3} met Г-жа\. [А-Я][а-я]{6} and Mr [A-Z][a-z]{3}\.", got[4])
    assert got[5] == ROWS[4][1] and got[6] is None and got[7] == ""
    assert surrogates.replace_personal_data(docs.where("false"), "key").count() == 0


def test_crowded_surrogates_stay_distinct(spark):
    rows = [("email", f"{a}{b}@x.org") for a in "abcdefghij" for b in "0123456789"]
    made = surrogates.distinct_surrogates(spark.createDataFrame(rows, "kind string, canonical string"), "key").collect()
    new = {r.surrogate for r in made}
    assert len(made) == len(new) == 100 and not new & {v for _, v in rows}


def test_short_names_never_run_out(spark):
    # Made up for the test: names that use up every surrogate of two letters.
    rows = [("name", a + b) for a in "bdfgklmnprstvz" for b in "aeiou"]
    made = surrogates.distinct_surrogates(spark.createDataFrame(rows, "kind string, canonical string"), "key").collect()
    new = {r.surrogate for r in made}
    assert len(made) == len(new) == 70 and not new & {v for _, v in rows}


def test_national_numbers_and_later_mentions(spark):
    # People and numbers made up for the test.
    rows = [
        (1, "Dr Anna Weber came. Weber said that Dr Weber and Anna Weber are one; Weberei is not."),
        (2, "Call (212) 555-0199, 212-555-0199, 030 1234567 or 01 23 45 67 89 by 2024-05-17."),
        (3, "Weber is a grill."),
    ]
    out = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    got = {r.doc_id: (r.text, r.n_replaced) for r in out}
    first, last = re.match(r"Dr (\w+) (\w+) came", got[1][0]).groups()
    assert {first, last}.isdisjoint({"Anna", "Weber"})
    assert got[1][0] == f"Dr {first} {last} came. {last} said that Dr {last} and {first} {last} are one; Weberei is not."
    a, b = re.fullmatch(r"Call (\(\d{3}\) \d{3}-\d{4}), (\d{3}-\d{3}-\d{4}), \d{3} \d{7} or \d\d(?: \d\d){4} by 2024-05-17\.", got[2][0]).groups()
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "2125550199"
    assert got[2][1] == 4 and got[3] == (rows[2][1], 0)


def test_each_kind_is_found_whole_wherever_it_stands(spark):
    # Addresses, numbers, names and secrets made up for the test.
    values = [
        "jo@x.org", "9.8.7.6", "4111-1111-1111-1111", "+49 30 1234 5678", "1 (918) 555-3922", "(0212) 555 0199",
        "212-555-0199", "030/123-4567", "123-45-6789", "abcdef-12345/_+", "Zoë Åberg",
    ]
    before = ["", "x ", "\n", 'Api_Key: "', "Frau "]
    texts = [(b + v, v) for v in values for b in (before[3:4] if "abc" in v else before[4:] if "Zo" in v else before)]
    near = ["passwd=short", "token abcdefghijklm", "Fraud Alert", "frau Berg", "1.2.3", "x12-34"]
    rows = spark.createDataFrame(texts + [(n, None) for n in near], "text string, value string")
    found = rows.select("text", "value", F.regexp_extract_all("text", F.lit(surrogates.PERSONAL), F.lit(0)).alias("found"))
    for r in found.collect():
        assert r.found == ([] if r.value is None else [r.value]), r.text


def test_texts_without_personal_data_are_not_shuffled(spark):
    # Addresses made up for the test: every tenth text has one.
    rows = [(i, f"Text {i} by a{i}@x.org" if i % 10 == 0 else None if i % 10 == 1 else f"Text {i} of 2024", -1) for i in range(200)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string, n_replaced long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = surrogates.replace_personal_data(docs, "key").withColumn("at", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted((r.doc_id, r.n_replaced) for r in out) == [(i, int(i % 10 == 0)) for i in range(200)]
    clean = [r for r in out if r.doc_id % 10]
    assert all(r.text == rows[r.doc_id][1] for r in clean)
    assert len({(r.doc_id // 50, r.at) for r in clean}) == 4


def test_rows_sharing_an_id_keep_their_own_texts_and_counts(spark):
    # People and numbers made up for the test.
    rows = [
        (1, "Write to ann@x.org now."), (1, "Or to bob@y.org today."),
        (2, "Mr Tom Hill, Hill and Hill; Tom Hill."), (3, "My name is John Smith, 123-45-6789; 010 12345 units. Smith."),
    ]
    out = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    got = sorted((r.doc_id, r.n_replaced, r.text) for r in out)
    assert [g[:2] for g in got] == [(1, 1), (1, 1), (2, 5), (3, 3)]
    assert re.fullmatch(r"Or to \w+@\w+\.org today\.", got[0][2]) and re.fullmatch(r"Write to \w+@\w+\.org now\.", got[1][2])
    assert re.fullmatch(r"My name is \w{4} (\w{5}), \d{3}-\d\d-\d{4}; 010 12345 units\. \1\.", got[3][2])
    assert "Smith" not in got[3][2] and "6789" not in got[3][2] and "Hill" not in got[2][2]


def test_used_up_surrogates_fail_instead_of_looping(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "MOST_ATTEMPTS", 3)
    numbers = spark.createDataFrame([("phone", str(n)) for n in range(10)], "kind string, canonical string")
    with pytest.raises(ValueError, match="too many"):
        surrogates.distinct_surrogates(numbers, "key")
