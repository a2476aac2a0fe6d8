"""Main text of small pages made up for these tests."""

import math
import random
import time
from collections import Counter, defaultdict

import pytest

from blotter.llm import page_text


def _main(html):
    return " ".join(text for _, text, apart in page_text.page_blocks(html) if not apart)


def _texts(spark, pages):
    frame = spark.createDataFrame([(i, "http://h.example/x", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.main_text(frame).orderBy("page_id").collect()]


@pytest.mark.parametrize("html, text", [
    ('<p class="a"">one</p>', "one"),
    ("<p title='don't'>one</p><p>two</p>", "one two"),
    ('<p title="a > b">one</p>', "one"),
    ('<a href="x>one</a> two', "one two"),
    ("foo<img src=x>bar<wbr>s", "foobars"),
    ("a<svg/>b <svg><text>x</text></svg>c", "a b c"),
    ("1 < 2 &lt; 3<!-- x --!> <!-->end", "1 < 2 < 3 end"),
    ("<head><title>x</title><body>no end of the head", "no end of the head"),
    ("<script>'</scripts>'</script >one", "one"),
])
def test_tags_end_as_in_browsers(html, text):
    assert _main(html) == text


@pytest.mark.parametrize("html, text", [
    ('<p>story</p><section class="comments"><article>I disagree</article></section>', "story"),
    ('<p>story</p><div id="article-comments"><p>I disagree</p></div>', "story"),
    ('<aside><article>another story</article></aside><article>story</article>', "story"),
    ('<div class="post-header"><h1>Headline</h1></div><div class="share-price-report">up</div>', "Headline up"),
    ('<div class="big site-footer">f</div><div class="cookieBanner">c</div>story', "story"),
    ("<form><nav>menu</nav><main>story</main></form>", "story"),
    ("<article><header>Headline</header>story</article><header>site</header>", "Headline story"),
])
def test_parts_are_known_by_their_whole_names(html, text):
    assert _main(html) == text


def test_copies_of_a_story_with_other_counters_keep_it(spark):
    pages = [f"<h1>Headline</h1><p>A story that stands on several pages.</p><div>visit {i}</div>" for i in range(6)]
    assert _texts(spark, pages) == [f"Headline A story that stands on several pages. visit {i}" for i in range(6)]


def test_a_notice_stays_where_it_is_the_page(spark):
    pages = [f"<div>closed today</div><p>story {c * 9}</p>" for c in "abcdefgh"] + ["<div>closed today</div>"]
    assert _texts(spark, pages) == [f"story {c * 9}" for c in "abcdefgh"] + ["closed today"]


@pytest.mark.parametrize("html", ["<a " * 300_000 + '"', '<a b="' * 100_000, "<div>" * 100_000 + "</p>" * 100_000, "<p a" + " " * 500_000 + "x"])
def test_long_broken_markup_takes_little_time(html):
    start = time.monotonic()
    page_text.page_blocks(html)
    assert time.monotonic() - start < 10  # quadratic work would take minutes


def test_importance_matches_a_plain_loop(spark):
    """Entropies of every node, counted page by page in plain Python."""
    rng = random.Random(4)
    pages = []
    for i in range(60):
        parts = [f"<{tag}>{rng.choice('abcdefghij'[:kinds])}</{tag}>" * rng.choice((1, 1, 1, times))
                 for tag, kinds, times in (("h2", 1, 1), ("h3", 1, 2), ("h4", 2, 1), ("h5", 9, 1), ("h6", 1, 9)) if rng.random() < 0.8]
        pages.append((f"http://{'ab'[i % 2]}.example/{i}", "".join(parts) + f"<p>{'story ' * 9}{i}</p>"))
    seen = defaultdict(list)
    for url, html in pages:
        by_node = defaultdict(list)
        for node, text, _ in page_text.page_blocks(html):
            by_node[node].append(text)
        for node, texts in by_node.items():
            seen[url[7], node].append((tuple(texts), len(texts)))

    def entropy(values):
        return -sum(n / len(values) * math.log(n / len(values)) for n in Counter(values).values()) / math.log(len(values))

    expected = defaultdict(set)
    for (host, node), values in seen.items():
        content, layout = entropy([v[0] for v in values]), entropy([v[1] for v in values])
        if len(values) >= page_text.LEAST_PAGES and 1 - (1 - content) * (1 - layout) < page_text.LEAST_IMPORTANCE:
            expected[host + ".example"].add(node)
    frame = spark.createDataFrame(pages, "url string, html string").select(page_text.host_of("url").alias("host"), "html")
    got = {r.host: set(r.nodes) for r in page_text.unimportant_nodes(frame).collect()}
    assert got == dict(expected) and sum(map(len, got.values())) > 2
