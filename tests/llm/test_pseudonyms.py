"""Pseudonyms keep formats, link equal values and leave other text alone. All personal data here is made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from metermill.llm import pseudonyms


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="k"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r.text for r in pseudonymised_sorted(df, key)]


def pseudonymised_sorted(df, key):
    return pseudonyms.pseudonymised(df, key).orderBy("doc_id").collect()


def test_formats(spark):
    values = {
        "4111111111111111": r"\d{16}",
        "4111-1111-1111-1111": r"\d{4}-\d{4}-\d{4}-\d{4}",
        "jo.12@mail.example.com": r"[a-z0-9]{2}\.[a-z0-9]{2}@mail\.example\.com",
        "+1 (217) 555-0143": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "10.200.3.44": r"\d{1,3}(\.\d{1,3}){3}",
        "0123456789abcdef" * 2: r"[0-9a-f]{32}",
        "2024-02-29": r"\d{4}-\d\d-\d\d",
        "12/31/1999": r"\d\d/\d\d/\d{4}",
        "31/12/1999": r"\d\d/\d\d/\d{4}",
    }
    texts = [f"{v} says x{v[:0]} and {v}." for v in values]
    for (value, form), text in zip(values.items(), replaced(spark, texts), strict=True):
        got = re.fullmatch(rf"({form}) says x and \1\.", text) if "(" not in form else re.fullmatch(r"(.*) says x and \1\.", text)
        assert got and value not in text, (value, text)
        assert re.fullmatch(form, got[1])
        if value[0] == "4":
            assert luhn(got[1])
        if value == "2024-02-29":
            assert abs((dt.date.fromisoformat(got[1]) - dt.date(2024, 2, 29)).days) < 10227
        if value.startswith("10."):
            assert all(int(x) < 256 for x in got[1].split("."))


def mod_97(iban):
    joined = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97


def test_national_forms(spark):
    """Phone, social security and account numbers and dates as they are written in different countries."""
    phones = ["(217) 555-0143", "217-555-0143", "217.555.0143", "1-217-555-0143", "217 555 0143", "+33 6 12 34 56 78", "06 12 34 56 78", "01.23.45.67.89"]
    phones += ["020 7946 0958", "(030) 1234567", "+49 (0)30 1234567", "+41 44 668 18 00", "+7 (495) 123-45-67", "+91 98765 43210"]
    social = ["123-45-6789", "123 45 6789"]
    ibans = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034", "NO9386011117947"]
    dates = ["31.12.1999", "1.2.1999", "12/5/1999", "1/15/1999", "31-12-1999", "31/12/1999"]
    values = [*phones, *social, *ibans, *dates]
    form = lambda x: re.sub("[A-Z]", "A", re.sub("[0-9]", "0", x))
    new = {}
    for value, text in zip(values, replaced(spark, [f"It is {v}, or {v}." for v in values]), strict=True):
        got = re.fullmatch(r"It is (.*), or \1\.", text)
        assert got and got[1] != value and form(got[1]) == form(value), (value, text)
        new[value] = got[1]
    digits = lambda x: re.sub("[^0-9]", "", x)
    assert new["+33 6 12 34 56 78"][:4] == "+33 " and digits(new["+33 6 12 34 56 78"])[2:] == digits(new["06 12 34 56 78"])[1:]
    assert digits(new["(217) 555-0143"]) == digits(new["217.555.0143"]) == digits(new["1-217-555-0143"])[1:]
    assert all(mod_97(new[x]) == 1 and new[x][:2] == x[:2] for x in ibans)
    assert new[ibans[0]] == new[ibans[1]].replace(" ", "")
    assert all(new[x][0] != "9" for x in social)
    for x in dates:
        one, two, year = map(int, re.split("[/.-]", new[x]))
        assert dt.date(year, *((one, two) if x in ("12/5/1999", "1/15/1999") else (two, one)))


def test_invalid_numbers_stay(spark):
    texts = ["000-12-3456 666-12-3456 123-00-4567", "DE88370400440532013000", "32.13.1999 1.2.3.1999", "117-555-0143", "+12.345678", "0.217 555", "10 217 555 0143 12"]
    assert replaced(spark, texts) == texts


def test_other_text_stays(spark):
    texts = [None, "", "no values", "4111111111111112 1.2.3 999.1.1.1 2023-02-30 12345", "a@b", "9" * 70, "x" * 300_000, "1" * 300_000]
    assert replaced(spark, texts) == texts


def test_permutation(spark):
    """Over all three-digit strings and all days of a span, different values get different pseudonyms."""
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert numbers.select(pseudonyms.permuted(F.col("v"), pseudonyms.DIGITS, "k").alias("p")).distinct().count() == 1000
    days = spark.range(10227).select(F.date_add(F.lit("1988-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    assert days.select(pseudonyms._date(F.col("v"), "k").alias("p")).distinct().count() == 10227


def test_key_and_columns(spark):
    """Another key gives other pseudonyms; columns that share names with intermediate ones stay."""
    text = "call +1 (217) 555-0143"
    assert replaced(spark, [text]) == replaced(spark, [text]) != replaced(spark, [text], "other")
    df = spark.createDataFrame([(None, text, "a", 1)], "doc_id long, text string, gaps string, new int")
    assert pseudonymised_sorted(df, "k")[0][2:] == ("a", 1)
    assert pseudonymised_sorted(df.where("false"), "k") == []


def test_a_phone_number_keeps_its_code_and_link_however_it_is_spaced(spark):
    forms = ["+12175550143", "+1 217 555 0143", "+1 (217) 555-0143", "+33612345678", "+33 6 12 34 56 78", "+420601234567", "+420 601 234 567"]
    got = [r.text for r in pseudonyms.pseudonymised(spark.createDataFrame([(i, f) for i, f in enumerate(forms)], "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    digits = ["".join(c for c in text if c.isdigit()) for text in got]
    assert len(set(digits[:3])) == len(set(digits[3:5])) == len(set(digits[5:])) == 1
    assert [d[:n] for d, n in zip(digits[::2], (1, 1, 2, 3))] == ["1", "1", "33", "420"] and got != forms
