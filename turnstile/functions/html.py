"""Small HTML readers that run inside Spark tasks.

Captured pages are messy: unclosed cells, entities, scripts, comments,
nested tables and spanning cells. These helpers walk a page once with the
standard library's tokenizer and return plain Python lists; the Spark
operators in :mod:`turnstile.operators.pages` call them from
``mapInPandas`` so the work is spread over the cluster's tasks.
"""

from __future__ import annotations

import re
from html import unescape

_WS = re.compile(r"[\s\u00a0]+")

# Tags whose text is never page content.
_SKIPPED = ("script", "style")


def clean_text(text: str | None) -> str | None:
    """Collapse white space runs (no-break space included) and trim; empty gives None."""
    if text is None:
        return None
    out = _WS.sub(" ", text).strip()
    return out or None


def _span(value: str | None) -> int:
    if not value:
        return 1
    value = value.strip()
    return int(value) if value.isdigit() and int(value) > 1 else 1


# One scan finds comments, declarations and tags; text between matches is data.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<![^>]*>|<\?[^>]*>",
    re.S)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_END = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>", re.I) for t in _SKIPPED}


def _attrs(text: str) -> dict[str, str | None]:
    out: dict[str, str | None] = {}
    for m in _ATTR.finditer(text):
        v = m.group(2)
        if v is None:
            v = m.group(3) if m.group(3) is not None else m.group(4)
        out[m.group(1).lower()] = unescape(v) if v is not None else None
    return out


class _Table:
    __slots__ = ("rows", "links", "row", "row_links", "cell", "pending", "col")

    def __init__(self) -> None:
        self.rows: list[tuple[list[str | None], bool]] = []
        self.links: list[list[str | None]] = []
        self.row: list[tuple[str | None, bool]] | None = None
        self.row_links: list[str | None] = []
        self.cell: dict | None = None
        # column -> [rows left, text] for cells spanning rows downwards
        self.pending: dict[int, list] = {}
        self.col = 0


class _PageReader:
    """One pass over a page collecting tables, link blocks and element classes.

    Text inside comments, ``script`` and ``style`` is never content. Tags are
    case-insensitive; attribute values are entity-decoded; text is decoded
    once per run between tags.
    """

    def __init__(self, block_tag: str | None = None, block_class: str | None = None,
                 class_of_id: str | None = None) -> None:
        self.tables: list[_Table] = []
        self._open: list[_Table] = []
        self.block_tag = block_tag
        self.block_class = block_class
        self.blocks: list[list[str | None]] = []
        self._block_stack: list[int | None] = []
        self.id_tag, self.id_value = (class_of_id.split("#", 1) if class_of_id else (None, None))
        self.id_class: str | None = None

    # ---- table model -------------------------------------------------
    def _start_row(self, t: _Table) -> None:
        self._end_row(t)
        t.row = []
        t.row_links = []
        t.col = 0

    def _carry(self, t: _Table) -> None:
        """Place the cell spanning down from an earlier row at the current column."""
        left = t.pending[t.col]
        t.row.append((left[1], False))
        left[0] -= 1
        if left[0] <= 0:
            del t.pending[t.col]
        t.col += 1

    def _end_cell(self, t: _Table) -> None:
        c = t.cell
        if c is None:
            return
        t.cell = None
        text = clean_text("".join(c[0]))
        while t.col in t.pending:
            self._carry(t)
        for _ in range(c[2]):
            t.row.append((text, c[1]))
            if c[3] > 1:
                t.pending[t.col] = [c[3] - 1, text]
            t.col += 1

    def _end_row(self, t: _Table) -> None:
        self._end_cell(t)
        if t.row is None:
            return
        if t.pending:
            last = max(t.pending)
            while t.col <= last:
                if t.col in t.pending:
                    self._carry(t)
                else:
                    t.row.append((None, False))
                    t.col += 1
        t.rows.append(([c[0] for c in t.row], any(c[1] for c in t.row)))
        t.links.append(t.row_links)
        t.row = None
        t.row_links = []

    # ---- events ------------------------------------------------------
    def start(self, tag: str, attr_text: str) -> None:
        a = None
        if self.id_tag is not None and tag == self.id_tag and self.id_class is None and "id" in attr_text:
            a = _attrs(attr_text)
            if a.get("id") == self.id_value:
                self.id_class = a.get("class") or ""
        if self.block_tag is not None and tag == self.block_tag:
            a = a or _attrs(attr_text)
            classes = (a.get("class") or "").split()
            if self.block_class is None or self.block_class in classes:
                self.blocks.append([])
                self._block_stack.append(len(self.blocks) - 1)
            else:
                self._block_stack.append(None)
        if tag == "table":
            t = _Table()
            self.tables.append(t)
            self._open.append(t)
            return
        if tag == "a":
            href = (a or _attrs(attr_text)).get("href") if "href" in attr_text.lower() else None
            for b in self._block_stack:
                if b is not None:
                    self.blocks[b].append(href)
            if self._open and self._open[-1].row is not None:
                self._open[-1].row_links.append(href)
            return
        if not self._open:
            return
        t = self._open[-1]
        if tag == "tr":
            self._start_row(t)
        elif tag == "td" or tag == "th":
            self._end_cell(t)
            if t.row is None:
                self._start_row(t)
            colspan = rowspan = 1
            if "span" in attr_text:
                a = a or _attrs(attr_text)
                colspan, rowspan = _span(a.get("colspan")), _span(a.get("rowspan"))
            t.cell = ([], tag == "th", colspan, rowspan)

    def end(self, tag: str) -> None:
        if self.block_tag is not None and tag == self.block_tag and self._block_stack:
            self._block_stack.pop()
        if not self._open:
            return
        t = self._open[-1]
        if tag == "table":
            self._end_row(t)
            self._open.pop()
        elif tag == "tr":
            self._end_row(t)
        elif tag == "td" or tag == "th":
            self._end_cell(t)

    def data(self, text: str) -> None:
        decoded = None
        for t in self._open:
            if t.cell is not None:
                if decoded is None:
                    decoded = unescape(text) if "&" in text else text
                t.cell[0].append(decoded)

    def feed(self, html: str) -> None:
        pos, n = 0, len(html)
        search = _TOKEN.search
        while pos < n:
            m = search(html, pos)
            if m is None:
                self.data(html[pos:])
                break
            if m.start() > pos:
                self.data(html[pos:m.start()])
            pos = m.end()
            name = m.group(2)
            if name is None:
                continue
            tag = name.lower()
            if m.group(1):
                self.end(tag)
                continue
            attr_text = m.group(3)
            if tag in _RAW_END:
                if attr_text.rstrip().endswith("/"):
                    continue
                e = _RAW_END[tag].search(html, pos)
                pos = e.end() if e else n
                continue
            self.start(tag, attr_text)

    def close(self) -> None:
        while self._open:
            t = self._open.pop()
            self._end_row(t)


def _read(html: str | None, **kw) -> _PageReader | None:
    if html is None:
        return None
    p = _PageReader(**kw)
    p.feed(html)
    p.close()
    return p


def page_tables(html: str | None) -> list[dict]:
    """Every table of a page in start-tag order.

    Each table is ``{"headers": [...], "rows": [[...], ...], "links": [[...], ...]}``.
    The first row becomes the header when it holds a ``th`` cell and is then not
    a body row. Cells covered by ``colspan``/``rowspan`` repeat the value.
    Tables inside comments, scripts or styles do not exist for this reader.
    """
    p = _read(html)
    if p is None:
        return []
    out = []
    for t in p.tables:
        rows = t.rows
        links = t.links
        headers: list[str | None] = []
        if rows and rows[0][1]:
            headers = rows[0][0]
            rows = rows[1:]
            links = links[1:]
        out.append({"headers": headers, "rows": [r[0] for r in rows], "links": links})
    return out


def link_blocks(html: str | None, tag: str, css_class: str | None) -> list[list[str | None]]:
    """``href`` of every ``a`` inside each ``tag`` element whose class list holds ``css_class``.

    Blocks come in start-tag order; an ``a`` without ``href`` gives None.
    """
    p = _read(html, block_tag=tag, block_class=css_class)
    return [] if p is None else p.blocks


def element_class(html: str | None, selector: str) -> str | None:
    """Class attribute of the first element matching ``tag#id``; '' if it has none."""
    p = _read(html, class_of_id=selector)
    return None if p is None else p.id_class
