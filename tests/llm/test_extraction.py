from quarry.llm.extraction import extract_main_text, main_text

PROSE = "The mill stood by the river for two hundred years, and nobody remembered who had built it."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><a href="/">Site</a></header><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><div class="cookie-notice">We use cookies. {PROSE}</div>
    <article><header><h1>The&nbsp;mill &amp; the river</h1></header><p><b>{PROSE}<br><p>Short.</p><!-- no --><p>Two<em>fold</em>
      text</p><div class="ad">Buy {PROSE}</div><ul><li>one<li>two</ul><form><label>Mail</label></form><section id="comments"><p>{PROSE}</p></section></article>
    <aside>{PROSE}</aside><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == f"The mill & the river {PROSE} Short. Twofold text one two"


def test_article_without_markup_of_its_own():
    links = "".join(f"<div><a href='/{i}'>Link {i}</a></div>" for i in range(20))
    page = f"<body><div>{links}</div><div><h1>Mill</h1><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p></div><div>{links}</div></body>"
    assert main_text(page) == f"Mill {PROSE} Yes. {PROSE}"


def test_one_long_paragraph_does_not_hide_the_others():
    parts = [f"{i} " + " ".join([PROSE] * (90 if i == 4 else 3)) for i in range(9)]
    page = "<body><div>" + "".join(f"<div><p>{p}</p></div>" for p in parts) + "</div><div><a href='/'>Home</a></div></body>"
    assert main_text(page) == " ".join(parts)


def test_wrappers_and_titles_with_names_of_page_furniture():
    article = f"<h2 id='social-history'>History</h2><p>{PROSE}</p><section id='related-work'><p>{PROSE}</p></section>"
    expected = f"History {PROSE} {PROSE}"
    extra = f"<div class='sidebar'><p>{PROSE}</p></div>"
    assert main_text(f"<body><div class='content no-sidebar'><article>{article}</article>{extra}</div></body>") == expected
    assert main_text(f"<body><form><div class='page has-sidebar'>{article}{extra}</div></form></body>") == expected


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "just text"), (3, "u", "just text"), (4, "u", "<p>" + f"{PROSE} " * 5000), (5, "u", "<div" * 50), (6, "u", "</p></div><p>x")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert [g for g in got if g[0] != 5] == [(1, ""), (2, ""), (3, "just text"), (3, "just text"), (4, " ".join([PROSE] * 5000)), (6, "x")]
    assert extract_main_text(pages.where("false")).count() == 0


def test_link_lists_are_menus_wherever_they_stand():
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(8)) + "</ul>"
    article = f"<h1>Mill</h1><p>{PROSE}</p><ul><li>one</li><li>two</li></ul><p>{PROSE}</p>"
    expected = f"Mill {PROSE} one two {PROSE}"
    assert main_text(f"<body><div>{menu}{article}</div></body>") == expected
    assert main_text(f"<body><div><div>{menu}</div><div>{article}</div><div><p>{PROSE} End.</p></div></div></body>") == f"{expected} {PROSE} End."
    assert main_text(f"<body><article>{article}{menu}</article></body>") == expected


def test_comments_and_teasers_that_are_articles():
    article = f"<article><h1>Mill</h1><p>{PROSE}</p><p>{PROSE}</p></article>"
    expected = f"Mill {PROSE} {PROSE}"
    long_comment = f"<p>I disagree. {PROSE} {PROSE} {PROSE}</p>"  # made up, as are the others below
    for others in (f"<section class='comments'><article>{long_comment}</article><article><p>Yes.</p></article></section>",
                   f"<article class='comment'>{long_comment}</article>", f"<article>{long_comment}</article>",
                   f"<div class='related-posts'><article><h2>Bridge</h2><p>{PROSE}</p></article></div>"):
        assert main_text(f"<body><main>{article}{others}</main></body>") == expected
        assert main_text(f"<body><div class='post comments-open'>{article}</div>{others}</body>") == expected
    assert main_text(f"<body><article><h1>Mill</h1><p>{PROSE}</p><p>{PROSE}</p><article>{long_comment}</article></article></body>") == expected


def test_code_comments_and_formulas_stay():
    page = (f"<article><p>{PROSE}</p><pre><code>x = 1 <span class='hljs-comment'># one</span> <span class='token comment'># two</span></code></pre>"
            f"<p>So <math><mi>a</mi><mo>+</mo><mi>b</mi></math> it is.</p><p>{PROSE}</p></article>")
    assert main_text(page) == f"{PROSE} x = 1 # one # two So a+b it is. {PROSE}"
