"""Licence names and notices in made-up files, against plain-Python searches."""

import random
import re

from blotter.llm import licences


def words_of(text):
    return re.findall(licences.WORD.replace(r"\x{80}-\x{10FFFF}", "\x80-\U0010ffff"), re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def find(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licences.find_licences(frame).collect()}


def test_every_notice_is_found_as_files_carry_it(spark):
    draw = random.Random(3)
    noise = lambda n: " ".join(draw.choice(["parse", "the", "value", "of", "software", "file", "any", "copy"]) for _ in range(n))
    texts, expected = [], []
    for notice in licences.NOTICES:
        shown = notice.text.split()
        commented = "\n".join("# " + " ".join(shown[i:i + 9]) for i in range(0, len(shown), 9))
        texts += [notice.text, f"{noise(300)}\n{commented}\n{noise(300)}", noise(50) + " " + " ".join(draw.sample(shown, len(shown))) + " " + noise(50)]
        expected += [True, True, False]
    got = find(spark, texts)
    for i, found in enumerate(expected):
        label, spoken = licences.NOTICES[i // 3].label, f" {' '.join(words_of(texts[i]))} "
        names = {name for phrase, name in (licences.BASE_PHRASES | licences.FURTHER_PHRASES).items() if f" {phrase} " in spoken}
        # Notices that share sentences are told apart.
        assert got[i].labels == ",".join(sorted(names | ({label} if found else set())))


def test_a_notice_needs_its_key_phrases_but_not_every_word(spark):
    mit = licences.NOTICES[0].text
    got = find(spark, [mit.replace("associated documentation", "all its documentation"), mit.replace("without restriction", "with restrictions"),
                       mit.replace("free of charge", "for a charge"), f"{mit} {licences.NOTICES[3].text}", None, ""])
    assert [got[i].labels for i in range(6)] == ["mit", "", "", "bsd,mit", "", ""]


def test_names_match_a_search_at_every_word(spark):
    draw = random.Random(4)
    vocabulary = ["MIT", "License", "apache", "General", "public", "license,", "the", "lesser"]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 60))) for _ in range(150)]
    got = find(spark, texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(at, label) for phrase, label in licences.BASE_PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(words), len(places), first, last)
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
