"""Pseudonyms keep the format, stay equal for equal values and never collide. All numbers, names
and secrets here are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from labspark.llm.pseudonyms import date_pseudonym, feistel, permuted_digits, pseudonymize


def replaced(spark, *texts: str) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_formats_and_links(spark):
    card, spaced, phone, mail, address, social, born, secret = replaced(
        spark, "pay 4111111111111111.", "or 4111 1111 1111 1111 now", "+1 (643) 555-5742", "a.b-1@mail4.example.com, x",
        "at 10.20.30.40", "123-45-6789", "born 1980-02-29 or 12/31/1999", f'token = "{"ab12" * 10}"!!',
    )
    number = re.fullmatch(r"pay (\d{16})\.", card)[1]
    assert number != "4111111111111111" and spaced.replace(" ", "") == f"or{number}now"
    digits = [int(c) for c in reversed(number)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and "555-5742" not in phone
    assert re.fullmatch(r"u\w+@h\w+\.com, x", mail)
    assert all(int(o) < 256 for o in address[3:].split(".")) and address != "at 10.20.30.40"
    assert re.fullmatch(r"\d{3}-\d{2}-\d{4}", social) and social != "123-45-6789"
    assert re.fullmatch(r'token = "[0-9a-f]{40}"!!', secret) and "ab12ab12" not in secret


def test_what_fails_its_check_stays(spark):
    texts = ["4111111111111112", "300.1.1.1", "1980-02-30", "000-12-3456", "version 2.0 of 2021", "no data", "12345"]
    assert replaced(spark, *texts) == texts


def test_permutations_are_one_to_one(spark):
    rows = spark.range(5 * 7)
    pairs = rows.select(feistel((F.col("id") / 7).cast("long"), F.col("id") % 7, F.lit(5), F.lit(7), "key", "t").alias("p"))
    assert len({(r["p"]["l"], r["p"]["r"]) for r in pairs.collect()}) == 35
    digits = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "t").alias("p"))
    assert {r["p"] for r in digits.collect()} == {f"{i:03d}" for i in range(1000)}
    days = spark.range(73049).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("d"))
    new = days.select(date_pseudonym(F.col("d"), "key").alias("d"))
    assert new.distinct().count() == 73049 and new.exceptAll(days).count() == 0

    slashes = [f"{a:02d}/{b:02d}/{y}" for y in (1996, 2021) for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12]
    dates = spark.createDataFrame([(d,) for d in slashes], "d string").where(F.coalesce(F.try_to_date("d", "dd/MM/yyyy"), F.try_to_date("d", "MM/dd/yyyy")).isNotNull())
    assert dates.select(date_pseudonym(F.col("d"), "key")).distinct().count() == dates.count()


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = pseudonymize(docs, "key")._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
