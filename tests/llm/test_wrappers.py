import random
from html import escape

from tallyframe.llm.wrappers import Node, extract_text, main_places, page_wrapper

PAGES = "page_id bigint, url string, html string, text string, host string, n_chars int"


def learn(*pages):
    wrapper = Node()
    for page in pages:
        wrapper.align(page_wrapper(page))
    return wrapper.pattern("page")


def test_mismatches_become_slots_optional_and_repeated_elements():
    assert learn("<h1>a</h1><p>b", "<h1>c</h1><p>b") == "<page><h1>#</><p>'71beeff9'</></>"
    assert learn("<h1>a</h1><p>b</p>", "<h1>a</h1><hr><ul><li>x</ul><p>b") == (
        "<page><h1>'e8b7be43'</><ul><li>'8cdc1683'</></>?<p>'71beeff9'</></>"
    )
    assert learn("<h2>a</h2><p>b<p>c<h2>d</h2><p>e") == "<page>(<h2>#</><p>#</>)+</>"
    assert learn("<p>b<h2>a</h2>", "<h2>a</h2><p>b") == "<page>(<p>'71beeff9'</><h2>'e8b7be43'</>)+</>"


# Templates of made-up sites around {0}, the article.
TEMPLATES = [
    "<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><article>{0}</article><footer>&copy; me</footer>",
    "<body class='has-sidebar'><form><header><h1>Site</h1></header><div id=main><div class='sidebar'>{1}</div><main>{0}"
    "<section class='comments'><article class='comment'>I disagree {1}</article></section></main></div></form></body>",
    "<div>Welcome to the site</div><div class=body><div>{0}</div></div><div><a href=/x>{1}</a></div><!-- <p>off</p> --><div>All rights reserved</div>",
]


def made_up_page(rng, template):
    def words(n):
        return " ".join(rng.choice(["<b>", "&", "naïve", "x", "word", "a;b"]) + str(rng.randrange(99)) for _ in range(n))

    lines = [words(rng.randint(1, 40)) for _ in range(rng.randint(1, 30))]
    marked = ["<h1>" + escape(lines[0]) + "</h1>"] + [
        rng.choice(["<p>{}", "<p>\n {}</p>", "<ul><li>{}</ul>", "<div><em>{}</em></div>", "<p>{}<span class=ad>Buy!</span><script>'</p>'</script>"]).format(
            escape(line).replace(" ", rng.choice([" ", "\n\t", " <br>"]))
        )
        for line in lines[1:]
    ]
    return template.format("".join(marked), escape(words(5))), "\n".join(lines)


def test_articles_come_back_from_made_up_sites(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for i in range(240):
        page, text = made_up_page(rng, TEMPLATES[i % 3])
        rows.append((i, f"http://site{i % 3}.example/{i}", page, "x", "y", 1))
        want[i] = text
    rows.append(rows[5])
    got = extract_text(spark.createDataFrame(rows, PAGES).repartition(6))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    got = got.collect()
    assert len(got) == 241
    for row in got:
        assert row.text == want[row.page_id]
        assert row.n_chars == len(row.text)


def test_odd_pages(spark):
    long = "word " * 300_000
    rows = [
        (1, None, None, "", "", 0),
        (None, "no host", "", "", "", 0),
        (3, "http://a/", "<article><p>cut off <b>here", "", "", 0),
        (4, "http://b/", f"<article>{long}</article>", "", "", 0),
        (5, "http://c/", "<article>" + "<div>" * 3000 + "deep", "", "", 0),
        (6, "http://d/", "1 < 2 <a title='>", "", "", 0),
    ]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {1: "", None: "", 3: "cut off here", 4: long.strip(), 5: "deep", 6: "1 < 2"}
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_places_of_an_empty_wrapper():
    assert main_places("[0, 0, [], \"\", 0, 0]") == "[[], [], []]"
