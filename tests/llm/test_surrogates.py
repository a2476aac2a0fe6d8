"""Surrogates keep people apart and together, and survive any text. All people, numbers and keys are made up."""

import re

from blotter.llm import surrogates


def replaced(spark, texts, key="key"):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(frame, key).orderBy("doc_id").collect()]


def test_later_mentions_of_a_titled_name(spark):
    first, second, third = replaced(spark, ["Mr. John Smith came. Smith left; John Smith's dog wrote. Anna too.", "Dr. John Smith", "Smith and John walk."])
    given, surname = re.match(r"Mr\. (\w+) (\w+) came", first).groups()
    assert first == f"Mr. {given} {surname} came. {surname} left; {given} {surname}'s dog wrote. Anna too."
    assert second == f"Dr. {given} {surname}" and not {given, surname} & {"John", "Smith"}
    assert third == "Smith and John walk."  # nobody is named by a title here


def test_initials_stay_distinct(spark):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = replaced(spark, [f"Mr. {c}. Smith" for c in letters])
    assert len(set(texts)) == 26 and all(t[4] != c for t, c in zip(texts, letters))
    assert replaced(spark, ["Mr. É. Smith"])[0][4] != "É"


def test_another_key_gives_other_surrogates(spark):
    text = ["Mrs Smith, +1 988 555 2485, a.b@corp.example"]
    assert replaced(spark, text) == replaced(spark, text) != replaced(spark, text, "other")


def test_a_megabyte_of_each_kind(spark):
    texts = ["calm words", "a@b" + ".c" * 500_000, "x@y.example " * 80_000, "Dr. " * 250_000, "Mr. John Smith " * 70_000, "Mr. A" + " B" * 500_000,
             "Mr. O" + "'a" * 500_000, "+1 988 555 2485 " * 60_000, "+1" + "-1" * 500_000, "DE12" + " 1234" * 200_000, "1.2.3.4 " * 120_000,
             "1" * 1_000_000, "token=" + "k" * 1_000_000, "token=abcdef1 " * 70_000, "AKIA" * 250_000, "A’" * 500_000 + " Mr. Smith"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(16)
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    assert len(got) == len(texts) and got[0] == texts[0] and all(got.values())
    assert not re.search("John|Smith|988 555", got[4] + got[7] + got[15])


def test_an_address_after_a_phone_number_is_replaced_whole(spark):
    # Made-up number and address.
    frame = spark.createDataFrame([(1, "+1 (843) 555-7672 170.106.47.65 +1.843.555.7672.")], "doc_id long, text string")
    text = surrogates.replace_personal_data(frame, "key").first().text
    phone, address, dotted = re.fullmatch(r"\+1 (\(\d{3}\) \d{3}-\d{4}) (\d+(?:\.\d+){3}) \+1\.(\d{3}\.\d{3}\.\d{4})\.", text).groups()
    assert address != "170.106.47.65" and not address.endswith(".47.65")
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", dotted) != "8435557672"
