"""Fields collected from web pages."""

from html.parser import HTMLParser

from medintake.operators.pages import PAGE_FIELDS, Field, collect_fields
from medintake.plans import pages as plans


def _found(spark, page, *fields):
    rows = collect_fields(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string"), fields)
    return sorted((r.field, r.n, r.value) for r in rows.collect())


def test_text_and_attributes(spark):
    # Made up for the test: broken and unusual markup.
    page = """<TITLE>A &amp;amp; <!-- <h1>no</h1> --> b</TITLE><script>var x = "<h1>no</h1>";</script>
    <h1 class="a>b">One\n <b>two</b>&nbsp;</h1><a name=x>none</a><a HREF='/1?a&amp;b'>1</a><a href>2</a><a href=/3>3</a>
    <style>h1 { }</style><h1></h1><h1>cut <i>off"""
    assert _found(spark, page, *PAGE_FIELDS) == [
        ("heading", 1, "One two\xa0"),
        ("heading", 2, ""),
        ("heading", 3, "cut off"),
        ("link", 1, "/1?a&b"),
        ("link", 2, ""),
        ("link", 3, "/3"),
        ("title", 1, "A &amp; b"),
    ]


def test_nested_elements_and_two_fields_of_one_element(spark):
    page = '<div id="o">a<div>b</div>c</div>'
    assert _found(spark, page, Field("text", "DIV"), Field("id", "div", "ID")) == [
        ("id", 1, "o"),
        ("text", 1, "abc"),
        ("text", 2, "b"),
    ]


def test_stored_pages_agree_with_a_parser(spark, odd_dir):
    class Links(HTMLParser):
        def __init__(self):
            super().__init__()
            self.links = []

        def handle_starttag(self, tag, attrs):
            self.links += [value or "" for name, value in attrs if tag == "a" and name == "href"]

    expected = []
    for row in spark.read.parquet(f"{odd_dir}/pages.parquet").collect():
        parser = Links()
        parser.feed(row.html or "")
        expected += [(row.page_id, n, link) for n, link in enumerate(parser.links, 1)]
    got = plans.config_page_scrape(spark, odd_dir).filter("field = 'link'").collect()
    assert sorted((r.page_id, r.n, r.value) for r in got) == sorted(expected)
    assert expected
