"""Operators on whole texts against plain Python versions."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from helpers import assert_same_rows, duck_connect, duck_rows, spark_rows
from tessera.llm import byte_bpe, exact_dedup, language, order_minhash, page_text, sharding, url_rules

# Invented texts with odd content: empty, white space only, ties, repeats and non-Latin letters.
ODD = [(1, "a b\nc"), (2, "ab c "), (3, None), (4, ""), (5, " \t"), (6, "漢字 ß 😀"), (7, "x" * 50_000), (8, "a b\nc"), (8, "a b\nc"), (None, "ABC")]


def test_exact_copies_match_sql(spark, documents, save, sf001):
    root = save("documents", documents([r for r in ODD if r[0] is not None]).dropDuplicates(["doc_id"]))
    for folder in (root, sf001):
        want = duck_rows(duck_connect_glob(folder), exact_dedup.DOCUMENT_COPIES_SQL)
        assert_same_rows(spark_rows(exact_dedup.document_copies(spark, folder)), want)


def duck_connect_glob(folder):
    """Views over tables that Spark wrote as folders or that are single files."""
    if os.path.isdir(f"{folder}/documents.parquet") or os.path.isdir(f"{folder}/pages.parquet"):
        import duckdb

        con = duckdb.connect()
        for name in os.listdir(folder):
            con.execute(f"CREATE VIEW {name.split('.')[0]} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
        return con
    return duck_connect(folder)


def test_exact_copies_keep_repeated_rows_and_null_ids(documents):
    rows = exact_dedup.exact_copies(documents(ODD)).collect()
    assert len(rows) == len(ODD)
    assert {r.keep_id for r in rows if r.doc_id in (1, 2, 8)} == {1}
    assert {r.keep_id for r in rows if r.doc_id in (3, 4, 5)} == {5}
    assert exact_dedup.exact_copies(documents([])).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_tree_encoding_equals_encoding_in_one_go(ranks):
    codec = byte_bpe.TreeCodec(ranks, leaf=5, window=2)
    choice = random.Random(5)
    parts = ["a", "the", "'s", "'ll", " ", "  ", "\n", "\t", "12", "é", "漢", "😀", "?!", "\xa0", "\x1c", "<|endoftext|>"]
    for _ in range(2_000):
        text = "".join(choice.choices(parts, k=choice.randrange(40)))
        ids = codec.encode(text)
        assert ids.tolist() == codec.encoding.encode_ordinary(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_document_tokens_round_trip(spark, documents, save):
    root = save("documents", documents(ODD))
    rows = byte_bpe.document_tokens(spark, root).collect()
    digests = sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text in ODD)
    assert sorted(r.decoded_sha256 for r in rows) == digests
    assert {r.n_tokens for r in rows if r.doc_id in (3, 4)} == {0}


def test_language_of_held_out_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).collect()
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    judged = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out and known[r.doc_id]]
    assert len(rows) == len(known) and sum(judged) / len(judged) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_without_letters_or_labels(spark, documents, save):
    unlabelled = save("documents", documents([(i, text, None, None) for i, text in ODD]))
    assert {r.lang_pred for r in language.document_languages(spark, unlabelled).collect()} == {"und"}
    english, german = "the cat and the dog were there", "der hund und die katze sind hier"
    rows = [(i, english, "en", "web") for i in range(9)] + [(i, german, "de", "web") for i in range(10, 19)]
    odd = [(20, None, None, None), (21, "12 !?", None, None), (22, "die katze und der hund", None, None)]
    kept = language.drop_unclear_languages(documents(rows + odd)).collect()
    assert {r.doc_id for r in kept} == {*range(9), *range(10, 19), 22}
    assert next(r.lang for r in kept if r.doc_id == 22) == "de"


def test_languages_of_long_texts_are_learned(documents):
    long_text = "der hund und die katze " * 2_000
    rows = [(i, long_text, "de", "books") for i in range(20)] + [(i, long_text, "nl", "books") for i in range(20, 40)]
    learned = language.learn_dictionaries(documents([*rows, (40, "de hond en de kat", "nl", "web")]), sample_docs=2)
    assert learned["nl"].strip() == b"de hond en de kat"
    assert b"hund und die katze" in learned["de"] and len(learned["de"]) <= language.DICTIONARY_BYTES


def test_fingerprints_and_next_document(spark, documents, save):
    rows = [(i, " ".join(f"word{(i * 37 + k * k) % 997}" for k in range(200))) for i in range(60)] + [(100, None), (101, "ab"), (102, "")]
    got = {r.doc_id: r for r in order_minhash.document_fingerprints(spark, save("documents", documents(rows))).collect()}
    order = sorted(((i, text or "") for i, text in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        moved = len(text) // 3
        edited = text[: len(text) - moved] + following[:moved]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].edited_fingerprint == order_minhash.order_minhash(edited).tobytes().hex()
    long_texts = [got[i] for i in range(60)]
    assert min(r.near_edited for r in long_texts) > max(r.near_next for r in long_texts if r.doc_id)


def test_fingerprints_of_repeated_null_ids_and_of_nothing(spark, documents, save):
    assert order_minhash.document_fingerprints(spark, save("documents", documents(ODD))).count() == len(ODD)
    assert order_minhash.document_fingerprints(spark, save("documents", documents([]))).count() == 0
    assert order_minhash.document_fingerprints(spark, save("documents", documents([(None, "a"), (None, "b")]))).count() == 2


def test_minhash_sees_order():
    words = [f"w{k}" for k in range(300)]
    forward, swapped = " ".join(words), " ".join(words[150:] + words[:150])
    one, other = order_minhash.order_minhash(forward), order_minhash.order_minhash(swapped)
    assert order_minhash.likeness(one, one) == 1 and order_minhash.likeness(one, other) < 0.9


def test_shards_are_even_and_gapless(spark, documents, save):
    rows = [(i, "x" * (i % 7)) for i in range(500)] + [(None, None), (3, "xxx")]
    got = sharding.document_shards(spark, save("documents", documents(rows))).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert (r.shard, r.slot) == sharding.place_of(r.row_number, len(rows))
    counts = [len(s) for s in slots.values()]
    assert len(got) == len(rows) and len(slots) == 24 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("total", [1, 2, 3, 24, 1000])
def test_shuffle_is_a_permutation(total):
    assert sorted(sharding.shuffled_position(np.arange(total), total, seed=3)) == list(range(total))


def test_url_verdicts_match_sql(spark, save, sf001):
    odd = [None, "", "no scheme", "http://", "https://EXAMPLE.org/es/x", "https://a.example.org/en/12?q", "http://notexample.org/es/", "x://com", "x://a.com/fr/#y", "x://org?/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(odd)] + [(99, odd[4], None)], "page_id long, url string, html string")
    root = save("pages", pages)
    for folder in (root, sf001):
        want = duck_rows(duck_connect_glob(folder), url_rules.PAGE_URL_VERDICTS_SQL)
        assert_same_rows(spark_rows(url_rules.page_url_verdicts(spark, folder)), want)


def test_article_is_kept_whole_and_alone():
    body = "A first sentence, with a comma. And a second one; it is longer than the first."
    # Invented page with unclosed tags and everything that surrounds an article.
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, really.</div><form>Name <input></form><article><h1>Title &amp; more</h1>
    <p>{body}<p><b>Short.<br>Line</b></p><ul><li>one<li>two</ul><div class="comments"><p>{body} Nice!</p></div></article>
    <aside><p>{body}</p></aside><div class=ad>Buy, now!</div><script>var a="<p>";</script><footer>&copy; me</footer>"""
    assert page_text.page_text(page) == f"Title & more\n{body}\nShort. Line\none\ntwo"
    plain = f"<div id=top><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></div><div id=text><h2>Title</h2><p>{body}</p><p>{body}</p></div>"
    assert page_text.page_text(plain) == f"Title\n{body}\n{body}"
    assert page_text.page_text(None) == page_text.page_text("") == page_text.page_text("<p> </p>") == ""


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='elementor-widget'", "form id=aspnetForm"])
def test_wrapper_of_the_whole_article_is_no_surrounding(wrapper):
    body = "A first sentence, with a comma. And a second one; it is longer than the first."
    # Invented page whose layout names what it also holds.
    page = f"<body><{wrapper}><h1>Title</h1><p>{body}</p><p>{body}</p><div class=sidebar>Read this, too.</div></{wrapper.split()[0]}></body>"
    assert page_text.page_text(page) == f"Title\n{body}\n{body}"
    comments = f"<div class=comments><article><p>{body} Nice!</p></article></div>"
    inside = f"<{wrapper}><article><h1>Title</h1><p>{body}</p><p>{body}</p></article>{comments}</{wrapper.split()[0]}>"
    assert page_text.page_text(inside) == f"Title\n{body}\n{body}"


@pytest.mark.parametrize("holder", ["article", "div"])
def test_links_and_table_cells_of_the_article_stay(holder):
    body = "A sentence, with a comma. " * 24
    # Invented page with a list of sources and a table of short cells.
    article = f"<h1>Title</h1><p>{body}</p><table><tr><td>1<td>22</table><p>{body}</p><h2>Sources</h2><ul><li><a href=/s>Source</a></ul>"
    page = f"<body><div><ul><li><a href=/>Home</a></ul></div><{holder}>{article}</{holder}>"
    assert page_text.page_text(page).split("\n") == ["Title", body.strip(), "1", "22", body.strip(), "Sources", "Source"]


GOOD = "A first sentence, with a comma. And a second one; it is longer than the first."
# Invented layouts in which names of elements mislead, with the text that belongs to the article.
MISLEADING = {
    "sections named after their headings": (
        f"<article><h1>Guide</h1>" + "".join(f"<section id={n}><h2>{n}</h2><p>{GOOD}</p><p>{n} {GOOD}</p></section>" for n in ("start", "search", "comments")) + "</article>",
        ["Guide"] + [line for n in ("start", "search", "comments") for line in (n, GOOD, f"{n} {GOOD}")],
    ),
    "a paragraph on share prices": (f"<article><h1>T</h1><p>{GOOD}</p><p class='share-price'>Up, again.</p><p>{GOOD}</p></article>", ["T", GOOD, "Up, again.", GOOD]),
    "reader reactions below the article": (
        f"<article><h1>T</h1><p>{GOOD}</p><p>{GOOD}</p></article><div class=reader-reactions><div><b>Ann</b><p>{GOOD} Nice!</p></div></div>",
        ["T", GOOD, GOOD],
    ),
    "reader reactions in the article": (
        f"<article><h1>T</h1><p>{GOOD}</p><p>{GOOD}</p><div class=reader-reactions><div><b>Ann</b><p>{GOOD} Nice!</p></div></div></article>",
        ["T", GOOD, GOOD],
    ),
    "a teaser of another story": (f"<main><article><h1>T</h1><p>{GOOD}</p><p>{GOOD}</p></article><article><h2>Other</h2><p>{GOOD}</p></article></main>", ["T", GOOD, GOOD]),
    "a long paragraph in a box named search": (f"<article><h1>T</h1><p>{GOOD}</p><div class=search><p>{GOOD}</p></div><p>{GOOD}</p></article>", ["T", GOOD, GOOD, GOOD]),
    "more comments than article": (f"<div id=a><h1>T</h1><p>{GOOD}</p><p>{GOOD}</p></div><div id=comments>" + f"<div><p>{GOOD} Yes!</p></div>" * 9 + "</div>", ["T", GOOD, GOOD]),
}


@pytest.mark.parametrize("layout", MISLEADING)
def test_names_of_elements_alone_remove_nothing(layout):
    page, want = MISLEADING[layout]
    assert page_text.page_text(f"<body><nav><a href=/>Home</a></nav>{page}<footer>me</footer></body>").split("\n") == want


@pytest.mark.parametrize("nested", ["<div>", "<ul><li>", "<div class=a></p>"])
def test_deeply_nested_pages_take_time_in_proportion(nested):
    started = time.process_time()
    assert page_text.page_text(nested * 8_000 + GOOD) == GOOD
    assert time.process_time() - started < 5


def test_page_texts_of_no_pages(spark, save):
    assert page_text.page_main_texts(spark, save("pages", spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []


def test_page_texts_of_all_pages(spark, sf001):
    rows = page_text.page_main_texts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) > 0 and "©" not in r.text.split("\n")[-1] for r in rows)


def test_very_long_white_space_is_encoded():
    codec = byte_bpe.TreeCodec(byte_bpe.read_ranks())
    for text in ("a" + " " * 300_000 + "b", "\n" * 40_000, " \t" * 9_000 + " x"):
        ids = codec.encode(text)
        assert codec.decode(ids) == text.encode()
        if len(text) < 50_000:
            assert ids.tolist() == codec.encoding.encode_ordinary(text)


def test_language_sample_is_bounded_without_ids(documents):
    rows = [(None, f"der hund {k}", "de", "web") for k in range(300)] + [(None, "the cat", "en", "web")] * 50
    learned = language.learn_dictionaries(documents(rows), sample_docs=20)
    assert learned["en"].split() == [b"the", b"cat"] and learned["de"].count(b"hund") == 20


def test_exact_copies_match_a_plain_version(documents):
    draw = random.Random(4)
    rows = [(k, "".join(draw.choices("ab \t\n", k=draw.randrange(6)))) for k in range(200)]
    groups = {}
    for k, text in rows:
        groups.setdefault("".join(text.split()), []).append((-len(text), k))
    want = {k: (min(groups["".join(t.split())])[1], len(groups["".join(t.split())])) for k, t in rows}
    got = exact_dedup.exact_copies(documents(rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def slow_order_minhash(text):
    """The fingerprint with loops: k-mers numbered by occurrence, the smallest of each slot hashed in text order."""
    full = 2**64

    def mix(x):
        for _ in range(2):
            x = (x ^ (x >> 32)) * 0xD6E8FEB86659FD93 % full
        return x

    codes, width = [mix(ord(c) + 1) for c in text], 1
    while width < order_minhash.GRAM and len(codes) > width:
        codes = [mix((a * 3 + b) % full) for a, b in zip(codes, codes[width:])]
        width *= 2
    bits, seen, slots = len(codes).bit_length(), {}, {}
    for at, code in enumerate(codes):
        value = code >> bits
        numbered = mix((value + seen.get(value, 0) * 0x9E3779B97F4A7C15) % full)
        seen[value] = seen.get(value, 0) + 1
        slots.setdefault(numbered * order_minhash.SLOTS // full, []).append((numbered >> bits, at))
    out = []
    for slot in range(order_minhash.SLOTS):
        smallest = sorted(slots.get(slot, []))[: order_minhash.PER_SLOT]
        in_text = [value for value, at in sorted(smallest, key=lambda pair: pair[1])] + [0] * (order_minhash.PER_SLOT - len(smallest))
        code = 0
        for value in in_text:
            code = mix((code * 31 + value) % full)
        out.append(code >> 48 | 1 if smallest else 0)
    return out


def test_fingerprint_matches_a_plain_version():
    draw = random.Random(9)
    for text in ["a", "abc", "aaaaaaaaaaaaaaaa" * 9, "漢字 😀" * 40] + ["".join(draw.choices("abc de", k=draw.randrange(1, 900))) for _ in range(60)]:
        assert order_minhash.order_minhash(text).tolist() == slow_order_minhash(text)


def test_url_verdicts_match_a_plain_version(spark, save):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    draw = random.Random(2)
    urls = [
        f"{draw.choice(['http', 'x', ''])}{draw.choice(['://', '://', ':/'])}{draw.choice(['', 'a.', 'A.b.', 'not'])}{draw.choice(['example.org', 'Com', 'org', 'net'])}"
        f"{draw.choice(['', '/', '/es/', '/en/12', '/fr/x', '/de/', '/de'])}{draw.choice(['', '?q=/es/', '#/de/'])}"
        for _ in range(400)
    ]

    def verdict(url):
        rest = url.partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    root = save("pages", spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert {r.page_id: tuple(r)[1:] for r in url_rules.page_url_verdicts(spark, root).collect()} == {k: verdict(u) for k, u in enumerate(urls)}
