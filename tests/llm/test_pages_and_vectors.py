"""Page extraction and vector links on small tables that the tests build."""

from functools import reduce

import numpy as np

from shelfwise.llm import vectors, webpages

# Invented pages: one layout per host, with text that differs from page to page.
PAGE = (
    "<html><head><title>t{0}</title><script>if (a < b) '<p>x</p>'</script></head><body><nav><ul><li>Home</ul></nav>"
    "<div class='{1}'><h1>Title {0}</h1><p>Some   <b>bold</b> &amp; plain<br>text {0}<p>second {0} {2}</div>"
    "<div class='comments'><p>Nice {0}</p></div><footer>&copy; {0}</footer></body></html>"
)


def test_main_text_of_hosts_and_odd_pages(spark):
    rows = [(i, f"http://h{i % 2}.example/{i}", PAGE.format(i, f"body{i % 2}", "more words " * i)) for i in range(20)]
    rows += [(20, None, None), (21, "http://h0.example/x", ""), (22, "no url", "<div>" * 5000 + "deep" + "</div>" * 5000)]
    rows += [(23, "http://alone.example/", "<p>only &lt;one&gt;<!-- open"), (23, "http://alone.example/", "<p>only &lt;one&gt;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = webpages.extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in got}
    for i in range(20):
        assert texts[i] == f"Title {i}\nSome bold & plain text {i}\nsecond {i} {'more words ' * i}".strip()
    assert (texts[20], texts[21], texts[22], texts[23]) == ("", "", "deep", "only <one>")
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert webpages.extract_main_text(pages.limit(0)).count() == 0


def test_headline_and_lead_beside_the_body_are_kept(spark):
    # Invented pages whose headline and lead stand outside the element with most text.
    html = "<body><div class=top>Our site</div>{0}<h1>Title {1}</h1><p>lead {1}</p><div class=body><p>{2}</p></div>{3}</body>"
    long = "long text " * 50
    rows = [(i, "http://a.example/", html.format("<article>", i, f"{long}{i}", "</article>")) for i in range(5)]
    rows += [(10 + i, "http://b.example/", html.format("<div class=post>", i, f"{long}{i}", "</div>")) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in webpages.extract_main_text(pages).collect()}
    assert got == {k + i: f"Title {i}\nlead {i}\n{long}{i}" for k in (0, 10) for i in range(5)}


def test_what_only_one_page_of_a_large_host_has_is_kept(spark):
    # Invented pages: one of 400 has its text in another element.
    html = "<body><div class=a><p>{0}</p></div><div class=b><p>{1}</p></div></body>"
    rows = [(i, "http://a.example/", html.format(f"text {i}", "see more")) for i in range(400)]
    rows[237] = (237, "http://a.example/", html.format("text 237", "the rest of it"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    got = {r.page_id: r.text for r in webpages.extract_main_text(pages).collect()}
    assert got == {i: f"text {i}" + ("\nthe rest of it" if i == 237 else "") for i in range(400)}


def test_layouts_without_an_article_element(spark):
    # Invented hosts of 40 pages: class names that mention side matter, template
    # text in plain elements, and one page with another bar or a breadcrumb.
    bar, legal = "<div class=topbar><ul><li>Start<li>Shop</ul></div>", "<div class=legal><p>All rights reserved</p></div>"
    story = "<h1>Title {0}</h1><p>lead {0}</p><div class=more><p>body text {0}</p><blockquote>said {0}</blockquote></div>"
    shells = [
        "<div class='content has-sidebar'>{}</div>",
        "<div class='post-with-social'>{}</div>",
        "<div class='article-body ad-free'>{}</div>",
        "<div id=page><div class='post comments-open'>{}</div><div class=comments><p>nice</p></div></div>",
        "<section class='main banner'>{}</section>",
        "<div id=post-{0}>{}</div>",
        "<main><div class=story>{}</div></main>",
        "<table><tr><td>{}</td></tr></table>",
    ]
    rows = []
    for host, shell in enumerate(shells):
        for i in range(40):
            own = bar.replace("Shop", "Sale") if i == 7 else bar
            page = f"<body>{own}{shell.replace('{0}', str(i)).replace('{}', story.format(i))}{legal}</body>"
            rows.append((100 * host + i, f"http://h{host}.example/{i}", page))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r.page_id: r.text for r in webpages.extract_main_text(pages).collect()}
    for page_id, _, _ in rows:
        i = page_id % 100
        text = f"Title {i}\nlead {i}\nbody text {i}\nsaid {i}"
        assert got[page_id] == (f"Start\nSale\n{text}" if i == 7 and page_id // 100 not in (6,) else text), page_id


def test_wrappers_do_not_depend_on_the_order_of_pages():
    page = "<body><div class=a{0}><p>{1}</p></div><div class=b><p>{2}</p>{3}</div></body>"
    pages = [page.format("bcd"[i % 3], i, i % 3, "<ul><li>x</ul>" * (i % 2)) for i in range(12)]
    wrappers = [webpages.infer_wrapper([p]) for p in pages]
    one = webpages.infer_wrapper(pages)
    halves = webpages.generalize(*[reduce(webpages.generalize, wrappers[k::2]) for k in (1, 0)])
    assert one == halves and webpages._unpacked(webpages._packed(one)) == one
    crowd = webpages.infer_wrapper([f"<div class={a}{b}><p>text {a}{b}</p></div>" for a in "abcdefghij" for b in "abcdefghij"])
    assert list(crowd.parts) == ["*"]


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centre = draw.standard_normal((30, 16))
    near = np.repeat(centre, 20, axis=0) + 0.05 * draw.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate([*near, near[0], near[0] * 1e150, centre[1]])]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    unit = np.array([np.array(v) / max(np.abs(v)) for _, v in rows[:603]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = np.array([got[i].n_links for i in range(603)])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.99 * linked.sum()
    label = np.arange(603)
    for _ in range(603):
        new = np.array([min([label[i], *label[linked[i]]]) for i in range(603)])
        if (new == label).all():
            break
        label = new
    assert [got[i].component_id for i in range(603)] == label.tolist()
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))
    assert vectors.near_vectors(table.limit(0)).count() == 0
