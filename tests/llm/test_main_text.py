"""Main text of made-up pages with and without names that tell."""

import random

from obsengine.llm.main_text import with_main_text

SCHEMA = "page_id long, url string, html string, text string"


def made_up_page(rng, named):
    words = lambda n: " ".join(rng.choice("river stone walk green paper light &amp; été".split()) for _ in range(n))
    menu = "".join(f"<li><a href='/{k}'>{words(1)}</a></li>" for k in range(6))
    blocks = [words(5)] + [words(rng.randrange(30, 80)) for _ in range(rng.randrange(2, 6))]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}" + rng.choice(["</p>", "<br>", "</p>\n"]) for b in blocks[1:])
    if named:
        page = f"<nav><ul>{menu}</ul></nav><div class=ad>{words(8)}</div><article>{body}<div class='comments'><p>{words(30)}</p></div></article><aside>{words(20)}</aside><footer>&copy; {words(6)}</footer>"
    else:
        page = f"<div><ul>{menu}</ul></div><div>{body}</div>"
    html = f"<!DOCTYPE html><html><head><title>{words(5)}</title><script>var t='</p>';</script></head><body>{page}</body></html>"
    return html, "\n\n".join(" ".join(b.replace("&amp;", "&").split()) for b in blocks)


def test_articles_come_out_whole(spark):
    rng = random.Random(3)
    pages = [made_up_page(rng, i % 10 != 0) for i in range(300)]
    odd = [None, "", "plain < text", "<p", "<" * 20_000, "<a href=\"x>" * 2000, "<div>" * 3000, "<!-- never closed", "</p></div>"]
    rows = [(i, "u", h, "clash") for i, (h, _) in enumerate(pages)] + [(1000 + i, None, h, "") for i, h in enumerate(odd)]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == len(rows) and got[1000] == got[1001] == ""
    named = [i for i in range(300) if i % 10]
    assert all(got[i] == pages[i][1] for i in named)
    # Without telling names, most pages still give their paragraphs and not their menu.
    plain = [i for i in range(0, 300, 10)]
    assert sum(pages[i][1].split("\n\n", 1)[1] in got[i] for i in plain) >= 0.8 * len(plain)
    assert with_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
