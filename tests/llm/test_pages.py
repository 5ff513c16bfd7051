from genrelab.llm import html_text, url_filter

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for everyone.</div><article><h1>A &amp; B</h1><script>var x = "</p>";</script>
<p>First   paragraph,<br>with <b>bold</b>&nbsp;words.<p>Second.<aside>Read this too</aside><form><label>Name</label></form></article>
<section id="comments"><p>I liked this very much, thanks for writing it.</p></section><footer>&copy; Example</footer>"""


def test_article_only(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", None), (4, "<p>unclosed <b", "x")], "page_id long, html string, text string")
    found = {r.page.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found[1] == "A & B\n\nFirst paragraph, with bold words.\n\nSecond."
    assert found[2] == found[3] == ""
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_wrappers_of_the_page_do_not_hide_the_article():
    tree = html_text.trained_tree()
    long = [" ".join(f"{w}{i}" for i in range(90)) for w in ("first", "second", "third")]
    text = f"<h1>A title</h1><p>{long[0]}</p><p>A short sentence of it.</p><p>{long[1]}</p>"
    around = "<nav><a>Home</a></nav>", f"<div id=comments><p>{long[2]}</p></div><footer>Imprint</footer>"
    expected = ["A title", long[0], "A short sentence of it.", long[1]]
    inner = f"<div>{text}</div>".join(around)
    for page in (f"<body class='has-sidebar no-comments'>{inner}</body>", f"<body><form id=aspnetForm>{inner}</form></body>",
                 f"<body><div class='page has-sidebar'>{inner}</div></body>", f"<div class='has-sidebar'><div>{text}</div></div>".join(around)):
        assert html_text.main_blocks(page, tree) == expected
    untitled = f"<form><label>Name</label><p>{long[0]}</p><label>Mail</label></form>".join(around)
    assert html_text.main_blocks(untitled, tree) == [long[0]]
    assert html_text.main_blocks(f"<div class=cookie-notice><p>{long[0]}</p></div>", tree) == []


def test_tree_learns_its_table():
    tree = html_text.trained_tree()
    right = [(html_text.apply_tree(tree, html_text.block_features(blocks)) >= 0.5) == main for blocks, main in html_text.labelled_blocks()]
    assert sum(r.sum() for r in right) >= 0.97 * sum(map(len, right))


def test_url_verdicts(spark):
    expected = {
        "http://a.ORG/x": ("a.org", "/x", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"),
        "https://www.example.org/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://best-casino.net/": ("best-casino.net", "/", None, "block"), "http://casinoville.net/": ("casinoville.net", "/", None, "allow"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"), "http://free-free.net/": ("free-free.net", "/", None, "allow"),
        "http://a.net/?pornos": ("a.net", "/", None, "block"), "pornos": ("", "", None, "block"), "www.a.net/xxx/": ("", "", None, "block"),
        "http://a.net/s?q=free%20PORN": ("a.net", "/s", None, "block"), "http://a.net/#pornos": ("a.net", "/", None, "block"),
        "http://a.org/?pornos": ("a.org", "/", "org/", "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in expected], "url string, host string")
    found = url_filter.judge_urls(pages)
    assert {r.page.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == expected
    assert url_filter.judge_urls(pages.where("false"), rules=()).count() == 0


def test_common_words_do_not_block():
    # Made-up addresses of harmless pages, and of pages that a corpus should not hold.
    clean = ["https://x.com/deals", "https://site.net/farm/free-range", "https://shop.net/cheap-offers/free-delivery?track=win", "http://a.net/hot/girls-school",
             "https://a.net/sex-education/free-course", "https://a.net/bet-on-free-trade", "https://a.net/naked-cake-hot-chocolate", "https://a.net/casino-royale-review",
             "https://nakedcapitalism.com/2020/free-trade", "https://a.net/poker-face-lyrics", "https://a.net/nude-lipstick/cheap", "https://a.net/history-of-roulette",
             "https://sussex.ac.uk/free", "https://a.net/same-sex-marriage", "https://a.net/best-bet-for-growth", "https://a.net/escort-ford-1998", "https://a.net/betty-free",
             "https://a.net/wetten-dass-gottschalk", "https://a.net/sexto-libro", "https://a.net/alphabet/win", "https://a.net/torrent-river-rafting", "https://a.net/nue-propriete",
             "https://a.net/hardcore-punk-history", "https://a.net/jackpot-mine-nevada", "https://a.net/sexe-et-genre", "https://a.net/free-speech-and-gambling-law",
             "https://a.net/orgy-of-colour", "https://a.net/spam-filter-howto", "https://a.net/topless-towers", "https://a.net/fetish-in-anthropology",
             "https://a.net/sesso-e-genere", "https://a.net/the-naked-ape", "https://a.net/erotic-poetry-ovid", "https://a.net/casino-fire-1980?page=win",
             "https://scunthorpe.gov.uk/hot", "https://a.net/betting-shop-jobs-report", "https://a.net/wager-of-pascal", "https://a.net/tramadol-dosage",
             "https://clinic.net/pharmacy/pills", "https://news.net/adult-education/free-loans", "https://essex.net/bonus-track", "http://siriporn.net/free/x"]
    bad = ["https://www.pornhub.com/", "http://freeporn.net/", "youporn.com", "http://a.net/sportwetten/bonus", "http://a.net/apuestas-gratis", "http://sex-nackt.net/"]
    automaton = url_filter._automaton(url_filter.STRICT_TERMS, url_filter.SOFT_TERMS)
    blocked = lambda url: (lambda strict, soft: bool(strict) or len(soft) >= url_filter.LEAST_SOFT)(*url_filter._hits(url, automaton))
    assert [u for u in clean if blocked(u)] == [] and [u for u in bad if not blocked(u)] == []
