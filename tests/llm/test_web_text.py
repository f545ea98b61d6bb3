"""Main texts of made-up pages, whose articles are known."""

from zlib import crc32

import pytest

from tidewater.llm import web_text

SCHEMA = "page_id long, url string, html string, text string, host string"


def words(*seed):
    return " ".join(f"w{crc32(repr((seed, i)).encode()) % 9973}" for i in range(12))


def framed(i, body):
    """A page whose frame has no telling names: only other pages of the host show what is template."""
    return (
        f"<html><body><div class='x1'><p>Company of many pages</p><p>Since 1950</p></div><div class='x2'>{body}</div>"
        f"<div class='x3'><p>All rights belong to us</p></div><div><a href='/{i}'>{words(i, 'next')}</a></div></body></html>"
    )


def extracted(df):
    return sorted((r["page_id"] or 0, r["text"]) for r in web_text.main_texts(df).collect())


def test_what_varies_between_pages_of_a_host_is_content(spark):
    rows, want = [], []
    for i in range(1, 31):
        parts = [words(i, k) for k in range(i % 4 + 1)]
        shared = ["A line that a third of the articles have"] * (i % 3 == 0)
        inserted = "<section><p>Today only: free delivery</p></section>" if i % 10 == 0 else ""
        rows.append((i, f"https://Frames.example/{i}", framed(i, inserted + "".join(f"<p>{p}" for p in parts + shared)), "clash", "clash"))
        want.append((i, "\n".join(["Today only: free delivery"] * bool(inserted) + parts + shared)))
    copies = [(i, "http://frames.example:80/copy", framed(0, "<p>One article on many addresses"), "", "") for i in range(31, 131)]
    want += [(i, "One article on many addresses") for i in range(31, 131)]
    assert extracted(spark.createDataFrame(rows + copies, SCHEMA).repartition(4)) == want


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup &amp; a   <b>bold</b>\n&eacute;nd", "no markup & a bold énd"),
        ("<article><header><h1>Title</h1></header><p>one<br>two<p>three <a href=x>link</a></article><footer>f</footer>", "Title\none two\nthree link"),
        ("<header>menu</header><nav><ul><li>a<li>b</ul></nav><main><div>x<aside>y</aside>z</div></main>", "x\nz"),
        ("<body class='has-sidebar'><div class='post comments-open'>text<span class='ad'>buy <span>this</span> now</span></div></body>", "text"),
        ("<article>text<script>if (a < b) '</p>'</script><form><label>name</label></form></article><div id='comments'><p>reader", "text"),
        ("<article>text</article><section class=comments><article class=comment>reader</article></section>", "text"),
        ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\nafter"),
        ("<p>" + "long text " * 300_000, ("long text " * 300_000).strip()),
    ],
)
def test_names_and_markup(html, text):
    page = web_text.PageBlocks(html or "")
    layout = page.layout()
    blocks = [{"node": node.number, "inside": node.inside, "linked": False, "text": t} for node, t, _ in page.blocks]
    assert web_text._main_text(blocks, web_text.places(layout, layout), set()) == text


def test_odd_tables(spark):
    assert extracted(spark.createDataFrame([], SCHEMA)) == []
    rows = [(None, None, None, "", ""), (1, "nowhere", "<p>x", "", ""), (1, "nowhere", "<p>x", "", "")]
    assert extracted(spark.createDataFrame(rows, SCHEMA)) == [(0, ""), (1, "x"), (1, "x")]
