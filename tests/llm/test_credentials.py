"""Secrets and credentials on made-up texts; none of the keys below exists."""

import random
import re

from blotter.llm import credentials

KEY = "AKIA" + "Q7" * 8


def spans(text):
    return [(kind, text[a:b]) for kind, a, b in credentials.find_parts(text)[0]]


def test_secrets_by_form():
    assert spans("Token = 'abcdefgh' token=short7c PASSWD:12345678 api-key=abcdefgh") == [
        ("assign", "Token = 'abcdefgh"), ("assign", "PASSWD:12345678")]
    assert spans(f"{KEY} {KEY[:15]}\n\nx{'0a' * 16}g {'0a' * 15}") == [("access", KEY), ("hex", "0a" * 16)]
    # Letters that only ignoring case in Unicode would accept: a long s and a Kelvin sign.
    assert spans("paſsword=abcdefgh apiKey=abcdefgh") == []


def test_weak_candidates_need_each_other():
    assert spans("user=anna went home") == spans("pwd=s3cr") == spans("host=db.example.org") == []
    text = "user=anna pwd=s3cr host=db.example.org"
    assert spans(text) == [("identifier", "user=anna"), ("secret", "pwd=s3cr"), ("endpoint", "host=db.example.org")]
    assert credentials.find_parts(text)[1] == [(0, 10, 19)]
    # Another paragraph, or too far away.
    assert spans("user=anna\n\npwd=s3cr") == spans("user=anna" + " x" * 160 + " pwd=s3cr") == []
    # An access key is an identifier, and its partner is then worth a report.
    assert spans(f"{KEY} wJalrXUtnFEMIK7MDENGbPxRfiCY") == [("access", KEY), ("secret", "wJalrXUtnFEMIK7MDENGbPxRfiCY")]


def test_partners_match_all_pairs():
    draw = random.Random(4)
    for _ in range(60):
        text = "".join(draw.choice(["user=anna ", "pwd=s3cr ", "ssh://a.b ", "\n\n", "word " * 20, "é "]) for _ in range(30))
        weak = credentials.weak_spans(text, [])
        scope = lambda at: len(re.findall(r"\n\s*?\n", text[:at + 1]))
        near = lambda a, b: scope(a[0]) == scope(b[0]) and max(b[0] - a[1], a[0] - b[1]) <= 40
        expected = [("identifier", *i) for i in weak["identifier"] if any(near(i, s) for s in weak["secret"])]
        expected += [("secret", *s) for s in weak["secret"] if any(near(i, s) for i in weak["identifier"])]
        found = [f for f in credentials.find_parts(text, 40)[0] if f[0] != "endpoint"]
        assert found == sorted(expected, key=lambda f: f[1])


def test_odd_rows(spark):
    long = f"user=anna {'pwd=s3cr ' * 50_000}"
    rows = [(None, None, "a"), (2**60 + 1, "", "b"), (3, long, None), (3, "token=abcdefgh", None), (3, "token=abcdefgh", None)]
    found = credentials.scan_credentials(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted((str(r.doc_id), len(r.spans)) for r in found) == [("1152921504606846977", 0), ("3", 1), ("3", 1), ("3", 35), ("None", 0)]
    assert credentials.scan_credentials(spark.createDataFrame([], "doc_id long, text string")).count() == 0
