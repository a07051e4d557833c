"""Operators on single texts, against plain Python versions on small made-up rows."""

from __future__ import annotations

import collections
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from crashlake.llm import byte_bpe, line_rules, main_text, secret_links

LONG = "A plain sentence of the story goes on and on for a while, item {}."
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c a b c a b c", "x " * 3000, "tab\tand\x0bmore \x85 end", "É é ß 日本語 \x00 ²"]


def rows_of(spark, texts, kind="doc_id long, text string, kept string"):
    # A column named like one of the results must not get in the way.
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], kind)


def test_line_rules_figures_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, "\n".join(LONG.format(i % 7) for i in range(30)), "same line.\nsame line.\n\n\nother # | line"]
    for row in line_rules.clean_lines(rows_of(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_line_rules_drop_bad_lines_and_keep_prose(spark):
    prose = [" ".join(f"word{i}x{k}" for k in range(12)) + "." for i in range(10)]
    mixed = [prose[0], "Home | News | Shop | Contact", "All rights reserved.", "no end of sentence", *prose[1:]]
    menus = [*prose[:5], *(f"home{i} | news{i} | shop{i} | " + "x" * 200 for i in range(9))]
    good, poor = line_rules.clean_lines(rows_of(spark, ["\n".join(mixed), "\n".join(menus)])).orderBy("doc_id").collect()
    assert good.kept and good.clean_text == "\n".join(prose) and good.n_bad_lines == 3
    assert not poor.kept and not poor.base_failed


def test_line_rules_keep_sentences_in_padded_lines(spark):
    ends = [".", '."', ".)  ", ". »", "?" + " " * 500, "!”\t\r", "." + ")" * 60]
    prose = [" ".join(f"word{i}x{k}" for k in range(12)) + end for i, end in enumerate(ends)]
    (row,) = line_rules.clean_lines(rows_of(spark, ["\n".join([*prose, "no end" + " " * 50])])).collect()
    assert row.kept and row.clean_text == "\n".join(prose)


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_equals_the_reference_encoder(ranks_file):
    tiktoken = pytest.importorskip("tiktoken")
    with open(ranks_file, "rb") as f:
        content = f.read()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.parse_ranks(content), special_tokens={})
    random = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "a", "the", "'s", "it's", "é", "日本", "²", "12", "...", "\r\n", "\x00", "zxqj"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(random.choice(parts, random.integers(0, 30))) for _ in range(2000)]
    ids, offsets = byte_bpe.coder(content).encode(pa.array(texts))
    raw, ends = byte_bpe.coder(content).decode(ids, offsets)
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == known.encode_ordinary(text)
        assert raw[ends[i] : ends[i + 1]].tobytes().decode() == text


def test_byte_bpe_round_trip_of_a_table(spark, ranks_file):
    for row in byte_bpe.encode_and_decode(rows_of(spark, ODD_TEXTS), ranks_file).collect():
        assert row.decoded.decode() == (ODD_TEXTS[row.doc_id] or "")
        assert len(row.ids) == 4 * row.n_tokens
    assert byte_bpe.encode_and_decode(rows_of(spark, []), ranks_file).count() == 0


def test_main_text_leaves_out_what_is_no_article():
    # A made-up page without an article element.
    page = """<html><head><title>T</title></head><body><div class="top-menu"><a href=/>Home</a></div>
      <div id=main><h1>A   title</h1><p>First &amp; longest paragraph of the story, with a <a href=x>link</a>.
      <p>Second one.<ul><li>point one<li>point two</ul><div class='comments'><p>A reader's remark, which is long and dense.</p></div>
      <form>Your name <input></form></div><div class="sidebar">Other stories</div><script>if (a < b) "</p>"</script>
      <footer>Imprint</footer></body></html>"""
    want = "A title\nFirst & longest paragraph of the story, with a link.\nSecond one.\npoint one\npoint two"
    assert main_text.main_text(page) == want
    assert main_text.main_text("just text") == "just text"


def test_main_text_returns_the_whole_article():
    # Made-up pages.
    long = [f"Paragraph {i} tells a good part of the story, and goes on for quite a while." for i in range(5)]
    body = "".join(f"<p>{x}</p>" for x in long)
    links = "<div>" + "".join(f"<a href=/{i}>Story number {i}</a> " for i in range(20)) + "</div>"
    for name in ("article", "main", "div"):
        page = f"<body>{links}<{name}><h1>Title</h1>Bare text<div>{body}</div><section><p>Short.</p></section></{name}></body>"
        assert main_text.main_text(page).split("\n") == ["Title", "Bare text", *long, "Short."]
    extra = "<figure><img src=x><table><tr><td>7</td></tr></table><figcaption>A caption</figcaption></figure>"
    formula = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>"
    found = main_text.main_text(f"<article>{body}{extra}{formula}</article>").split("\n")
    assert found == [*long, "7", "A caption", "So x=2 holds."]


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "<", "<p>", "</div></p>", "<!-- open", "<script>never closed", "<article><p>cut o", "<div>" * 3000 + "deep"]
    found = main_text.extract(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert len(texts) == len(pages) and all(isinstance(t, str) for t in texts.values())
    assert texts[7] == "cut o"


def test_secrets_and_linked_parts(spark):
    # Credentials made up for this test.
    key_id, bare = "AKIA" + "Q7" * 8, "aB3" * 13 + "Z"
    texts = [
        None,
        f"id {key_id}\nkey {bare}\nhttps://store.example.com/bucket",
        f"only {bare} and https://store.example.com/bucket",
        f"id {key_id}\n\nanother part {bare}",
        "PassWord = 'hunter22' token:abc secret: token: abcdefgh " + "0f" * 12,
    ]
    found = {r.doc_id: r for r in secret_links.find_secrets(rows_of(spark, texts)).collect()}
    assert found[0].spans == "" and found[2].spans == ""
    assert [s.split(":")[0] for s in found[1].spans.split(",")] == ["access", "bare_key", "endpoint"]
    assert found[3].spans == f"access:3:{3 + len(key_id)}"
    assert (found[4].n_assign, found[4].n_access, found[4].n_hex) == (1, 0, 1)
    assert found[4].strong.startswith("assign:0:20,hex:")


def test_parts_of_a_credential_anywhere_in_their_scope():
    # Credentials made up for this test.
    key_id, bare = "AKIA" + "Q7" * 8, "aB3" * 13 + "Z"
    settings = "".join(f"option_{i} = {i}\n" for i in range(100))
    text = f"AWS_ACCESS_KEY_ID={key_id}\n{settings}AWS_SECRET_ACCESS_KEY={bare}\n{settings}https://store.example.com/bucket\n"
    found = secret_links.linked_spans(text, secret_links.strong_spans(text))
    assert [(text[a:b], kind) for a, b, kind in found] == [(bare, "bare_key"), ("https://store.example.com/bucket", "endpoint")]
    apart = text.replace(settings, settings + "\n")
    assert secret_links.linked_spans(apart, secret_links.strong_spans(apart)) == []


def test_main_text_of_pages_cut_off_inside_a_tag():
    # Made-up pages; each one must end in far less than a second.
    for rest in ('<a title="' + '"' * 1001, "<a title='x\" " * 1000, "<p " * 20_000, '<a b="' * 20_000, "<!-- " + "-" * 10**5, "=" * 10**5):
        start = time.monotonic()
        assert main_text.main_text(f"<article><p>Some text.</p>{rest}").startswith("Some text.")
        assert time.monotonic() - start < 1


@pytest.mark.parametrize(
    "opening",
    ['class="content has-sidebar"', 'aria-label="How to share a banner"', 'class="elementor-widget-theme-post-content"', 'class="widget"', 'id="main"'],
)
def test_main_text_does_not_depend_on_the_names_of_the_article(opening):
    long = [f"Paragraph {i} tells a good part of the story, and goes on for quite a while." for i in range(5)]
    body = "".join(f"<p>{x}</p>" for x in long)
    page = f"""<body><div class="top-menu"><a href=/>Home</a></div><div {opening}><h2 id="header-files">Header files</h2>{body}
      <section id="related-work"><h2>Related work</h2><p>Others did it too.</p></section>
      <div class="comment-list"><p>A reader's remark.</p></div></div><div id="footer">Imprint</div></body>"""
    assert main_text.main_text(page).split("\n") == ["Header files", *long, "Related work", "Others did it too."]


def test_line_rules_judge_languages_by_their_own_sentence_ends(spark):
    # Invented words in several scripts.
    words = {"۔": "لفظ", "။": "စာ", "።": "ቃል", "։": "բառ", "": "คำ"}
    for end, word in words.items():
        text = "\n".join(" ".join(f"{word * (1 + i)}{k}{word}" for k in range(12)) + end for i in range(6))
        (row,) = line_rules.clean_lines(rows_of(spark, [text])).collect()
        assert row.kept and row.clean_text == text


def test_time_grows_with_the_length_of_repetitive_texts(spark):
    def seconds(n):
        text = " ".join(f"w{i % (n // 2)}" for i in range(n))
        start = time.monotonic()
        (row,) = line_rules.clean_lines(rows_of(spark, [text])).select("n_words", "n_repeat_words").collect()
        assert (row.n_words, row.n_repeat_words) == (n, n)
        return time.monotonic() - start

    seconds(1000)
    assert seconds(400_000) < 20 * max(1, seconds(40_000))


def test_long_pieces_merge_like_short_ones(ranks_file, monkeypatch):
    with open(ranks_file, "rb") as f:
        bpe = byte_bpe.coder(f.read())
    random = np.random.default_rng(2)
    runs = ["".join(random.choice(list("abcdeéñß"), n)) for n in (1, 2, 3, 50, 1500)] + ["a" * 1999, "ab" * 700]
    short = bpe.encode(pa.array(runs))
    monkeypatch.setattr(byte_bpe, "LONG_PIECE", 0)
    assert all((a == b).all() for a, b in zip(short, bpe.encode(pa.array(runs)), strict=True))
    start = time.monotonic()
    bpe.encode(pa.array(["".join(random.choice(list("abcdefgh"), 500_000))]))
    assert time.monotonic() - start < 30


def test_logins_passwords_and_hosts_link_without_an_access_key():
    # Credentials made up for this test.
    def kinds(text):
        return [(text[a:b], kind) for a, b, kind in secret_links.linked_spans(text, secret_links.strong_spans(text))]

    block = 'host: db.example.com:5432\nuser: "reporter\npassword: hunter2222\n'
    assert kinds(block) == [('user: "reporter', "login"), ("host: db.example.com:5432", "endpoint")]
    assert kinds(block.replace("password", "remark")) == []
    assert kinds(block.replace("\npassword", "\n\npassword")) == []
    assert kinds("see postgres://me:pw12@db/x and https://example.com") == [("postgres://me:pw12@db/x", "endpoint")]
    start = time.monotonic()
    for piece in ("a", "://", "://a:", "://a:b", "user", "host:", "a.", "user=ab "):
        kinds(piece * 100_000)
    assert time.monotonic() - start < 20
