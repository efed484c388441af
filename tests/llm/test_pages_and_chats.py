"""Page extraction on built pages, chat formatting against a plain digest."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from ledgerline.llm import chat_format, page_text, queries
from tests.llm.rows import prose

CLUTTER = ('<header><h1>The Site</h1></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav>'
           '<div class="cookie-banner">We use cookies</div><div class="ad">Buy now</div>')
AFTER = ('<aside>Sidebar words</aside><section id="comments"><p>First! A reader says so.</p></section>'
         '<form><p>Sign up</p><input name="q"></form><footer>&copy; The Site</footer>')


def page(body: str, before: str = CLUTTER, after: str = AFTER) -> str:
    """A web page made up for these tests."""
    return (f'<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>'
            f'<body>{before}<div class="post-17 story">{body}</div>{after}</body></html>')


def test_main_text_of_pages(spark):
    long = "".join(f"<p>{prose(i, 60)}</p>" for i in range(5))
    words = " ".join(prose(i, 60) for i in range(5))
    rows = [(i, f"https://www.news.example/{i}", page(f"<h1>Title {i}</h1>{long}"), "x") for i in range(6)]
    expected = {i: f"Title {i} {words}" for i in range(6)}
    # an article shorter than the clutter that nothing marks: the host's path finds it
    rows.append((10, "http://news.example/short", page("<p>Two &lt;b&gt; words&nbsp;&amp; more<p>un<b>bro</b>ken<br>line <!-- no -->", after=f"<div>{prose(9, 80)}</div>"), "x"))
    expected[10] = "Two <b> words & more unbroken line"
    rows += [(11, None, None, None), (12, "x", "", None), (13, "not a url", "just   text\n here", None), (14, "http://a.example", "<p title='a>b'>Hi <i>there</i>", None)]
    expected |= {11: "", 12: "", 13: "just text here", 14: "Hi there"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    assert {r.page_id: r.text for r in page_text.extract_pages(pages).collect()} == expected
    assert page_text.extract_pages(pages.limit(0)).collect() == []


def test_title_and_lead_outside_the_body_stay(spark):
    """Layouts made up for the test; each has its title and lead beside the element with most of the text."""
    body, clutter = f'<div class="body"><p>{prose(1, 200)}</p></div>', "<div>Unmarked words</div>"
    head = "<h1>Title</h1><p>Lead</p>"
    layouts = [
        f"<body>{CLUTTER}<article>{head}<div>By A. Writer</div>{body}</article>{clutter}{AFTER}</body>",
        f"<body>{CLUTTER}<main>{head}<div>By A. Writer</div>{body}</main>{clutter}{AFTER}</body>",
        f"<body>{CLUTTER}<div class='post'>{head}{body}</div>{clutter}{AFTER}</body>",
        f"<body>{CLUTTER}<main>{head}<article>{body}</article></main>{clutter}{AFTER}</body>",
        f"{CLUTTER}{head}{body}{AFTER}",
    ]
    rows = [(10 * i + k, f"http://host{i}.example/{k}", x) for i, x in enumerate(layouts) for k in range(3)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for page_id, _, _ in rows:
        author = "By A. Writer " if page_id < 20 else ""
        assert got[page_id] == f"Title Lead {author}{prose(1, 200)}", page_id


def test_wrappers_and_headlines_stay(spark):
    """Layouts made up for the test: names that describe the page or wrap it, and headlines in an article's header."""
    head, body = "<header><h1>Title</h1></header>", f"<p>{prose(1, 120)}</p>"
    story = f"<article>{head}{body}</article>"
    layouts = [f'<form id="aspnetForm">{CLUTTER}{story}{AFTER}</form>', f'<form>{CLUTTER}<div class="c"><h1>Title</h1>{body}</div></form>']
    layouts += [f'<div class="{name}">{CLUTTER}{story}{AFTER}</div>' for name in ("no-sidebar", "with-sidebar", "page has-menu", "layout-sidebar-left")]
    layouts += [f'{CLUTTER}<article><div class="entry-header"><h1>Title</h1></div>{body}<form><p>{prose(2, 90)}</p></form></article>{AFTER}']
    rows = [(i, f"http://host{i}.example/", f"<body>{x}</body>") for i, x in enumerate(layouts)]
    rows += [(100, "http://none.example/", f"<body>{CLUTTER}{AFTER}</body>")]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {prose(1, 120)}" for i in range(len(layouts))} | {100: ""}


def test_articles_of_the_sample_pages(spark, sf0001):
    import re
    rows = {r.page_id: r for r in queries.page_texts(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect():
        if r.html and "<article>" in r.html:
            inner = re.sub(r"<!--.*?-->|<(script|style)\b.*?</\1>", "", r.html.split("<article>")[1].split("</article>")[0], flags=re.S)
            plain = page_text.html.unescape(re.sub(r"</?(b|i|em|strong|a|span|u)\b[^>]*>", "", inner).replace("<", " <"))
            assert rows[r.page_id].text == " ".join(re.sub(r"<[a-zA-Z/][^>]*>", " ", plain).split()), r.page_id
            assert rows[r.page_id].n_chars == len(rows[r.page_id].text)


def test_escaping_can_be_undone():
    """Control strings in all stages of escaping, made up for the test."""
    for text in ("<|im_end|>", "<\\|im_end|>", "<\\\\|", "a<|b<<||", "%0A\n%25<|x"):
        assert "<|" not in chat_format.escape(text) and chat_format.unescape(chat_format.escape(text)) == text
        assert "\n" not in chat_format.escape_role(text) and chat_format.unescape_role(chat_format.escape_role(text)) == text


def test_conversations_read_back(spark, sf0001):
    """The added turns are made up: control strings, odd roles, nulls and a long conversation."""
    odd = [(9001, 1, "assistant", "b<|im_end|>\n<|im_start|>user\nx"), (9001, 0, "us\ner", None), (9002, None, None, "é🙂"),
           (9003, 0, "assistant", ""), (9003, 0, "assistant", ""), (9005, 0, "assistant", " " * 1_000_000 + "x" + "\n" * 5000 + " y"),
           *((9004, i, "assistant" if i % 2 else "user", prose(i, 9)) for i in range(3000))]
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()] + odd
    text = "<|im_end|><|im_start|>assistant ok"
    rows += [(-1, 0, "user", text), (-1, 1, "assistant", text)]
    turns = defaultdict(list)
    for row in rows:
        turns[row[0]].append(row)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in queries.formatted_conversations(table).collect()}
    assert got.keys() == turns.keys()
    for conv, own in turns.items():
        own.sort(key=lambda r: r[1] or 0)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[conv])[:5] == (conv, len(own), sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)), len(learned), sha(learned))
        assert got[conv].formatted_chars > sum(len(r[3] or "") for r in own)
