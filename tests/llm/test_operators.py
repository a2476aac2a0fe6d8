"""The corpus operators on small hand-made rows, against plain-Python versions."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest

from blotter.llm import chat_windows, embedding_groups, licences, mixing, packing, page_text, piecewise_hash, simhash, surrogates, toxicity

LONG = "some words that go on " * 3000
TEXTS = [None, "", "one", "Released under the MIT License.", "Released under the MIT License.", LONG, "a b  c\n\nd <x> été 漢字"]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and very long texts, with columns whose names operators use themselves."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.15, base[:5]])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, rows[0][1], None), (904, [1.0, None], 0), (905, [1.0], 0)]
    got = {r.vec_id: r for r in embedding_groups.group_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(65)[:, None] % 2 == np.arange(65) % 2) & ~np.eye(65, dtype=bool)
    assert [got[i].n_links for i in range(65)] == near.sum(axis=1).tolist()
    reach = near | np.eye(65, dtype=bool)
    for _ in range(7):
        reach = reach @ reach
    assert [got[i].component_id for i in range(65)] == reach.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))


def test_simhash_finds_every_close_pair(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2**63, 60, dtype="u8")
    prints = np.unique(np.concatenate([seeds] + [seeds ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, n, replace=False))) for n in (1, 2, 3, 4)]))
    plan = simhash.plan_search(prints, len(prints))
    frame = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view("i8"))], "id long, bits long")
    found = {tuple(sorted(r)) for r in simhash.linked_fingerprints(frame, plan).collect()}
    assert found == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 3}


def test_simhash_keeps_one_of_each_group(spark, docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5, 6]


def test_surrogates_agree_across_documents_and_spellings(spark):
    # Invented people and numbers.
    texts = ["Mr. John Smith, j.smith@corp.com, +1 (988) 555-2485", "call +1 988 555 2485, ask Mrs Smith or J.Smith@corp.com", "Herr Müller, г-жа Петрова", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, third, null, empty = [r.text for r in surrogates.replace_personal_data(frame, "key").orderBy("doc_id").collect()]
    assert not re.search("Smith|corp|555|Müller|Петрова", " ".join([first, second, third]))
    digits = lambda t: re.sub(r"\D", "", re.search(r"\+1[\d ()-]+", t)[0])
    assert digits(first) == digits(second)
    assert re.search(r"Mr\. \w+ (\w+),", first)[1] == re.search(r"Mrs (\w+)", second)[1]
    assert re.search(r"г-жа [а-яА-Я]+$", third) and null is None and empty == ""


def test_long_secrets_are_replaced_to_their_end(spark):
    # Made-up secrets: one much longer than usual, one with the signs that also stand before a secret.
    long, signs = "Ab3x" * 5000, "hunter22:second=third"
    frame = spark.createDataFrame([(0, f"token={long} end"), (1, f"password: {signs} end")], "doc_id long, text string")
    first, second = [r.text for r in surrogates.replace_personal_data(frame, "key").orderBy("doc_id").collect()]
    assert len(first) == len(long) + 10 and first.endswith(" end") and "Ab3xAb3x" not in first
    assert second.endswith(" end") and not re.search("hunter|second|third", second)


def test_every_word_of_a_titled_name_is_replaced(spark):
    # Invented people.
    texts = ["Dr. Anna Maria Schmidt came.", "Mr. John Q. Smith. They left", "Herr Dr. J.-P. von der Heide, Mrs Smith", "Mr. A B Smith I"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, third, fourth = [r.text for r in surrogates.replace_personal_data(frame, "key").orderBy("doc_id").collect()]
    assert not re.search("Anna|Maria|Schmidt|John|Smith|Heide", " ".join([first, second, third, fourth]))
    assert re.fullmatch(r"Dr\. [A-Z][a-z]+ [A-Z][a-z]+ [A-Z][a-z]+ came\.", first)
    surname = re.fullmatch(r"Mr\. [A-Z][a-z]+ [A-PR-Z]\. ([A-Z][a-z]+)\. They left", second)[1]
    assert re.fullmatch(rf"Herr Dr\. [A-IK-Z]\.-[A-OQ-Z]\. von der [A-Z][a-z]+, Mrs {surname}", third)
    assert re.fullmatch(rf"Mr\. [B-Z] [AC-Z] {surname} I", fourth)


def test_licence_phrases_are_located(spark, docs):
    got = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[3].labels, got[3].score) == (5, 1, 3, "mit", 1.0)
    assert (got[0].n_words, got[0].first_word, got[0].labels) == (0, None, "")


def test_piecewise_hash_follows_edits():
    rng = np.random.default_rng(1)
    text = "".join(chr(97 + c) for c in rng.integers(0, 26, 5000))
    a, b = piecewise_hash.fingerprint(text), piecewise_hash.fingerprint(text[:2000] + "edit" + text[2000:])
    assert a == piecewise_hash.fingerprint(text)
    assert a != b and sum(x != y for x, y in zip(a.split(":")[1][:10], b.split(":")[1][:10])) == 0
    assert piecewise_hash.fingerprint(None) == piecewise_hash.fingerprint("")


def test_piecewise_hash_of_repeats_keeps_detail():
    rng = np.random.default_rng(4)
    first, second = ["".join(chr(97 + c) for c in rng.integers(0, 26, 300)) for _ in range(2)]
    a, b, edited = [piecewise_hash.fingerprint(t).split(":") for t in (first * 100, second * 100, first * 60 + "edit" + first * 40)]
    assert min(len(a[1]), len(b[1])) >= 16 and a[1] != b[1]
    assert a[0] == edited[0] and a[1][:16] == edited[1][:16]


def test_chunk_hashes_do_not_depend_on_the_stretch(monkeypatch):
    text = LONG[:5000]
    whole = piecewise_hash.fingerprint(text)
    monkeypatch.setattr(piecewise_hash, "BYTES_AT_ONCE", 700)
    assert piecewise_hash.fingerprint(text) == whole


def test_chat_windows_read_back(spark):
    # Invented turns that hold the template's own control strings.
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"turn {i} \\### user: </turn>\n " + "word " * (i * 37 % 900)) for i in range(40)]
    rows += [(2, 0, None, None), (2, 0, None, None)]
    out = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), packing.rank_file())
    windows = sorted(out.collect(), key=lambda w: (w.conv_id, w.first_turn))
    read = [t for w in windows if w.conv_id == 1 for t in chat_windows.read_turns(w.formatted)[w.repeated:]]
    assert read == [(r[2], r[3]) for r in rows if r[0] == 1] and len(windows) > 3
    learnt = [chat_windows.unescape(w.formatted[a:b]) for w in windows for a, b in w.loss_spans]
    assert learnt == [r[3] for r in rows if r[2] == "assistant"]


def test_toxicity_learns_beginnings_and_ignores_groups(spark):
    rows = [(i, f"plain words {i % 7} " + ("grubfoo women" if i % 4 == 0 else "women" if i % 8 == 1 else "calm")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    frame = spark.createDataFrame(rows + [(1000, "grubbar"), (1001, "women"), (1002, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_documents(frame, labels).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(400) if zlib.crc32(str(i).encode()) % 3 == 1)
    assert got[1000].score > got[1001].score and got[1001].predicted == 0 and got[1002].predicted == 0


def test_main_text_leaves_out_repeated_and_declared_parts(spark):
    page = '<div class="ad">buy</div><div><p>same notice</p></div><section><p>story {0} &amp; <b>mo</b>re<br>end</section><footer>x</footer><script>"<p>"</script>'
    rows = [(i, "http://h.example/x", page.format("abcdefgh"[i] * 3)) for i in range(8)] + [(90, None, None), (91, "u", "")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "story aaa & more end" and got[90] == got[91] == ""


def _texts(spark, pages):
    frame = spark.createDataFrame([(i, "http://h.example/x", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.main_text(frame).orderBy("page_id").collect()]


def test_a_notice_in_a_wrapper_leaves_the_story_below(spark):
    pages = [f"<body><a>Skip to content</a><div><p>story {c * 3}</p></div></body>" for c in "abcdefgh"]
    assert _texts(spark, pages) == [f"story {c * 3}" for c in "abcdefgh"]


def test_copies_of_a_page_count_once(spark):
    pages = ["<div><p>the same story</p></div>"] * 20 + [f"<div><p>story {c * 3}</p></div>" for c in "abcdefgh"]
    assert _texts(spark, pages) == ["the same story"] * 20 + [f"story {c * 3}" for c in "abcdefgh"]


def test_long_class_lists_keep_nodes_apart(spark):
    wrapper = f'<div class="{"wide " * 100}">'
    pages = [f"{wrapper * 4}<p>same notice</p><section>story {c * 3}</section>" for c in "abcdefgh"]
    assert _texts(spark, pages) == [f"story {c * 3}" for c in "abcdefgh"]


def test_a_notice_repeated_in_the_article_goes(spark):
    pages = [f"<main><div>same notice</div><p>story {c * 3}</p></main>" for c in "abcdefgh"]
    assert _texts(spark, pages) == [f"story {c * 3}" for c in "abcdefgh"]


def test_mix_meets_targets(spark, docs):
    rows = [(i, "w " * (i * 7 % 50 + 1), f"s{i % 4}" if i % 4 else None) for i in range(800)]
    got = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    sums = got.groupby("target").agg(taken=("taken", "sum"))
    assert np.allclose(sums.taken, sums.index, rtol=0.01) and (got.taken <= 2 * got["size"]).all()
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_stages_keep_rows_without_an_id_of_their_own(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, " ".join(f"w{i}x{j}" for j in range(30)), "s") for i in range(30)]
    frame = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, source string")
    kept = simhash.keep_one_per_group(frame)
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(rows, frame.schema).collect()))
    # One source of equal sizes: the mix takes 1.5 times its words.
    mixed = mixing.repeat_documents(frame).collect()
    assert len(mixed) == 48 and {tuple(r) for r in mixed} == set(rows)


def test_packing_keeps_every_token(spark, docs):
    encode = packing.encoder(packing.rank_file())
    pieces = packing.pack_documents(docs, packing.rank_file()).toPandas()
    for doc, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        ids = encode(text or "") + bytes(4)
        assert [zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)]) for p in own.itertuples()] == own.ids_crc32.tolist()
    fill = pieces.groupby("sequence_id").length.sum()
    assert fill.max() <= 1024


def test_short_entities_stay_distinct(spark):
    # Made up: every one-digit secret occurs, so no surrogate of one digit is free.
    rows = [("secret", "", str(d), str(d)) for d in range(10)]
    table = surrogates.surrogate_table(spark.createDataFrame(rows, "kind string, gender string, canon string, text string"), "key").collect()
    drawn = {r.surrogate for r in table}
    assert len(table) == len(drawn) == 10 and not drawn & set("0123456789")


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(packing.rank_file().replace(".tiktoken", ".json"))
    encode = packing.encoder(packing.rank_file())
    spaces = [f"a{space}{end}" for space in ("\n" * 2_000_000, " " * 20_000, "\t " * 20_000, " \u3000" * 9000) for end in ("b", "", "<|endoftext|>", "\x1c", "\n\x1d ")]
    for text in [*TEXTS[1:], *spaces, "end<|endoftext|>", "a <|endoftext|> b  <|endoftext|>", " x's 12 \n\n y "]:
        assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_encoder_keeps_no_words():
    # Made-up words, all different: a memory of words would grow with each text and never pay off.
    encode = packing.Encoder(packing.rank_file())
    texts = [" ".join(f"w{n}x" for n in range(start, start + 20_000)) for start in (0, 20_000)]
    encode(texts[0])
    tracemalloc.start()
    try:
        encode(texts[1])
        assert tracemalloc.get_traced_memory()[0] < 100_000
    finally:
        tracemalloc.stop()


def test_turns_without_a_conversation_form_one(spark):
    # Made-up turns; the large id would be rounded as a floating-point number.
    rows = [(None, i, "assistant" if i % 2 else "user", f"turn {9 - i}") for i in range(6)] + [(2**60 + 1, 0, "user", "hello"), (2**60 + 1, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_windows.chat_windows(frame, packing.rank_file()).collect()}
    assert set(got) == {None, 2**60 + 1}
    assert chat_windows.read_turns(got[None].formatted) == [(r[2], r[3]) for r in rows[:6]]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.group_documents(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert surrogates.replace_personal_data(none, "key").count() == 0
    assert licences.find_licences(none).count() == 0
    assert packing.pack_documents(none, packing.rank_file()).count() == 0
    assert toxicity.score_documents(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert chat_windows.chat_windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), packing.rank_file()).count() == 0
    assert embedding_groups.group_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_licence_words_end_at_any_sign(spark):
    # Each text once more with letters of other scripts at the phrase, which then belong to its words.
    texts = ["the_mit_license_text", "(MIT)-License", "émit license", "mit licenseß", "Apache License"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word) for r in licences.find_licences(frame).collect()}
    assert got == {0: (1, 1), 1: (1, 0), 2: (0, None), 3: (0, None), 4: (0, None)}


def test_rows_without_an_id_are_kept(spark):
    rows = [(None, "some words that go on", "s0"), (None, None, None), (2**60 + 1, "other words that go on", "s0"), (2**60 + 1, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    ids = sorted([r[0] for r in rows], key=str)
    labels = spark.createDataFrame([(2**60 + 1, 1), (None, None)], "doc_id long, toxic int")
    for result in (simhash.group_documents(frame), surrogates.replace_personal_data(frame, "key"), licences.find_licences(frame),
                   toxicity.score_documents(frame, labels), mixing.mix_documents(frame),
                   piecewise_hash.with_fingerprints(frame, {"text": "print"})):
        assert sorted([r.doc_id for r in result.collect()], key=str) == ids
    packed = packing.pack_documents(frame, packing.rank_file())
    assert {r.doc_id for r in packed.collect()} == set(ids)


def test_each_row_is_kept_or_rejected_by_its_own_text(spark):
    # Made-up words; "grubfoo" stands for an insult.
    rows = [(i, "grubfoo you" if i % 4 == 0 else "calm words", 2**60 + i, "x") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1)], "doc_id long, toxic int")
    odd = [(None, "grubfoo you", None, "y"), (None, "calm words", 1, "y"), (8, "calm words", 2, "y"), (8, None, 3, None), (9, "grubfoo you", 4, "y")]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, score long, `a.b` string")
    kept = toxicity.keep_clean(frame, labels)
    assert kept.schema == frame.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in frame.collect() if "grubfoo" not in (r.text or ""))
    assert toxicity.keep_clean(frame.limit(0), labels).count() == 0


def test_turn_numbers_may_be_large(spark):
    # Made-up turns.
    rows = [(1, 2**40 + i, "user", f"turn {i}") for i in range(3)] + [(1, None, "user", "first")]
    window, = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), packing.rank_file()).collect()
    assert [t for _, t in chat_windows.read_turns(window.formatted)] == ["first", "turn 0", "turn 1", "turn 2"]
