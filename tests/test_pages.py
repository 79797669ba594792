"""HTML readers and the page operators built on them."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from turnstile.functions.html import element_class, link_blocks, page_tables
from turnstile.operators.harmonize import harmonized_fields, header_field, roster_table
from turnstile.operators.pages import page_table_rows, parse_pages, table_rows


def test_unclosed_cells_entities_and_empty_cells():
    t = page_tables("<table><tr><th>No.<th>Name<th>Ht.<tr><td>00<td> A &amp; <b>B</b><td></table>")
    assert t == [{"headers": ["No.", "Name", "Ht."], "rows": [["00", "A & B", None]], "links": [[]]}]


def test_spans_repeat_values():
    t = page_tables("<table><tr><th>a<th>b<th>c</tr><tr><td rowspan=2>x<td colspan=2>y</tr>"
                    "<tr><td>p<td>q</tr></table>")[0]
    assert t["rows"] == [["x", "y", "y"], ["x", "p", "q"]]


def test_no_tables_in_comments_scripts_or_null():
    html = ("<!-- <table><tr><td>x</td></tr></table> --><script>var s='<table><tr><td>y</td></tr>'"
            "</script><style>table{}</style><p>none</p>")
    assert page_tables(html) == [] and page_tables(None) == []


def test_nested_tables_numbered_by_start_tag():
    t = page_tables("<table><tr><td>a<table><tr><th>in</th></tr><tr><td>i</td></tr></table></td>"
                    "<td>b</td></tr><tr><td>c</td></tr></table>")
    assert [x["headers"] for x in t] == [[], ["in"]]
    assert t[0]["rows"] == [["aini", "b"], ["c"]] and t[1]["rows"] == [["i"]]


def test_whitespace_and_no_break_space_collapse():
    t = page_tables("<table><tr><td>  Big&nbsp;&nbsp;12 \n Conference  </td><td> </td></tr></table>")
    assert t[0]["rows"] == [["Big 12 Conference", None]]


def test_link_blocks_and_element_class():
    html = ('<div class="list-group"><a href="a">1</a><a href="b">2</a></div>'
            '<div class="x list-group"><a href="c">3</a><a>4</a></div><div class="list-groupish"><a href="z"></a></div>'
            '<a id="dirTable_next" class="paginate_button next disabled">N</a>')
    assert link_blocks(html, "div", "list-group") == [["a", "b"], ["c", None]]
    assert element_class(html, "a#dirTable_next") == "paginate_button next disabled"
    assert element_class("<p>none</p>", "a#dirTable_next") is None


def test_page_operator_rows_and_roster_choice(spark):
    pages = spark.createDataFrame([
        (1, "<table><tr><th>Name<th>Title<tr><td>Coach<td>Head</table>"
            "<table><tr><th>Name<th>Pos.<tr><td>Bo<td>G</table>"
            "<table><tr><th>Name<th>Ht.<tr><td>Cy<td>6-1</table>"),
        (2, None), (3, "<p>no table</p>"),
        (4, "<table><tr><th>Ht.</th></tr></table><table><tr><th>#<th>Full Name<th>Ht.<th>Wt.<th>Cl."
            "<tr><td>3<td>Ada Vale<td>6-5<td>210<td>Fr.</table>"),
    ], "page_id bigint, html string")
    rows = page_table_rows(pages).orderBy("page_id", "table_idx", "row_idx").collect()
    assert [(r.page_id, r.table_idx, r.row_idx) for r in rows] == [(1, 0, 0), (1, 1, 0), (1, 2, 0), (4, 1, 0)]
    parsed = parse_pages(pages, ["page_id"])
    chosen = {r.page_id: r.t for r in parsed.select("page_id", roster_table(F.col("tables")).alias("t")).collect()}
    assert chosen[1].table_idx == 1 and chosen[2] is None and chosen[3] is None
    assert chosen[4].table_idx == 1  # a marker table without body rows is skipped
    fields = (table_rows(parsed.where("page_id = 4"), ["page_id"])
              .select(*harmonized_fields(F.col("headers"), F.col("cells"))).first())
    assert tuple(fields) == ("Ada Vale", "3", "6-5", "210", "Fr.")


def test_header_rules(spark):
    df = spark.createDataFrame([
        (["Name", "Full Name", "Pos"], [None, "Bo Reed", "G"]),
        (["Name", "Height", "Weight"], ["Cy Moss", None, "190"]),
        (["Name", "HGT."], ["Di Park", "6-1"]),
    ], "headers array<string>, cells array<string>")
    out = [tuple(r) for r in df.select(*harmonized_fields(F.col("headers"), F.col("cells"))).collect()]
    assert out == [("Bo Reed", None, None, None, None), ("Cy Moss", None, None, "190", None),
                   ("Di Park", None, "6-1", None, None)]
    names = spark.createDataFrame([("Wt.",), ("HT",), ("Yr.",), ("NO.",), ("Pos",), ("Weight",)], "h string")
    assert [r.f for r in names.select(header_field(F.col("h")).alias("f")).collect()] == \
        ["weight", "height", "class_year", "jersey", None, "weight"]


def test_tokenizer_edge_cases():
    # upper-case tags, '>' inside a quoted attribute, a script holding table markup
    t = page_tables('<TABLE><TR><TH title="a>b">H</TH></TR><TR><TD>v<script>x="</table><td>";</script></TD>'
                    "</TR></TABLE>")
    assert t == [{"headers": ["H"], "rows": [["v"]], "links": [[]]}]
    # an unclosed comment hides the rest of the page
    assert page_tables("<table><tr><td>a</td></tr></table><!-- <table><tr><td>b") == \
        [{"headers": [], "rows": [["a"]], "links": [[]]}]
    # entities in text and attributes, links collected per row
    t = page_tables("<table><tr><td><a href='x?a=1&amp;b=2'>A&#39;s</a> &lt;b&gt;</td></tr></table>")
    assert t[0]["rows"] == [["A's <b>"]] and t[0]["links"] == [["x?a=1&b=2"]]
    # rowspan reaching past a short row fills the covered column
    t = page_tables("<table><tr><td>1<td rowspan=2>2<td>3<tr><td>4</table>")
    assert t[0]["rows"] == [["1", "2", "3"], ["4", "2"]]

FRAGMENTS = ["<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", "<th>", "</th>", "<td colspan=2>",
             "<td rowspan=3>", "<!--", "-->", "<script>", "</script>", "<a href='x'>", "</a>",
             "<div class='list-group'>", "</div>", "&amp;", "&nbsp;", "&#x41;", " ", "x", "<", ">", "\"", "'"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60) | st.text(max_size=200))
def test_reader_never_raises_on_mangled_markup(doc):
    html = "".join(doc) if isinstance(doc, list) else doc
    tables = page_tables(html)
    for t in tables:
        assert len(t["rows"]) == len(t["links"])
        for row in t["rows"]:
            assert all(c is None or (c == c.strip() and c) for c in row)
    link_blocks(html, "div", "list-group")
    element_class(html, "a#dirTable_next")
