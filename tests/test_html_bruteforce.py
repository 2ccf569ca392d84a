"""HTML and XML response parsing checked against the standard library's HTML parser."""

import os
import re
from html.parser import HTMLParser

import pytest

from jobtide.operators import extract_html as H
from jobtide.sources.tables import read_table


class Tree(HTMLParser):
    """A tiny element tree: (tag, attrs, children) with text strings as leaves."""

    VOID = {"br", "img", "hr", "input", "meta", "link"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ("root", {}, [])
        self.stack = [self.root]
        self.closed = set()

    def handle_starttag(self, tag, attrs):
        node = (tag, dict(attrs), [])
        self.stack[-1][2].append(node)
        if tag not in self.VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                for n in self.stack[i:]:
                    self.closed.add(id(n))
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1][2].append(data)


def parse(html):
    t = Tree()
    t.feed(html)
    return t


def find_all(node, tag):
    out = []
    for c in node[2]:
        if isinstance(c, tuple):
            if c[0] == tag:
                out.append(c)
            out.extend(find_all(c, tag))
    return out


def text(node):
    return "".join(c if isinstance(c, str) else text(c) for c in node[2])


def squish(s):
    return " ".join(s.split())


def classes(node):
    return (node[1].get("class") or "").split()


@pytest.fixture(scope="module")
def payloads(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "payloads")


def test_listing_cards(payloads):
    want = {}
    for p in payloads.where("source = 'computrabajo' AND kind = 'listing'").collect():
        tree = parse(p.body)
        arts = [a for a in find_all(tree.root, "article") if id(a) in tree.closed]
        offer = [a for a in arts if re.search("box_offer|offerList|js-o", a[1].get("class") or "")]
        cards = offer or arts
        for pos, a in enumerate(cards):
            h2s = find_all(a, "h2")
            if not h2s:
                continue
            links = find_all(h2s[0], "a")
            title = squish(text(links[0])) if links else squish(text(h2s[0]))
            link = (links[0][1].get("href") or "") if links else ""
            company = place = date = ""
            for para in find_all(a, "p"):
                cl = classes(para)
                if "dFlex" in cl:
                    cands = [x for x in find_all(para, "a") if {"t_ellipsis", "fc_base"} & set(classes(x))]
                    company = squish(text(cands[0])) if cands else ""
                elif "fs16" in cl:
                    spans = [x for x in find_all(para, "span") if "mr10" in classes(x)]
                    place = squish(text(spans[0])) if spans else squish(text(para))
                elif "fs13" in cl and "fc_aux" in cl:
                    date = squish(text(para))
            sal = ""
            for tag in ("span", "div", "p", "strong"):
                pass
            cands = []

            def walk(n):
                for c in n[2]:
                    if isinstance(c, tuple):
                        if re.search("salary|salario|tag", c[1].get("class") or ""):
                            cands.append(c)
                        walk(c)

            walk(a)
            if cands:
                sal = squish(text(cands[0]))
            want[(p.payload_id, pos)] = (title, link, company, place, date, sal)
    got = {
        (r.payload_id, r.card_pos): (r.title, r.link, r.company, r.place, r.date_text, r.salary)
        for r in H.listing_cards(payloads).collect()
    }
    assert got == want


def test_institutions(payloads):
    labels = H.INSTITUTION_UI_LABELS
    want = {}
    for p in payloads.where("source = 'encuentra_empleo' AND kind = 'listing'").collect():
        tree = parse(p.body)
        bodies = [b for b in find_all(tree.root, "tbody") if "itemsTable_data" in (b[1].get("id") or "")]
        scope = bodies[0] if bodies else tree.root
        for tr in find_all(scope, "tr"):
            if id(tr) not in tree.closed:
                continue
            tds = [td for td in find_all(tr, "td")]
            if len(tds) < 2:
                continue
            name, vac = text(tds[0]).strip(), text(tds[1]).strip()
            if not name or any(lbl in name for lbl in labels):
                continue
            ri = tr[1].get("data-ri")
            want[(p.payload_id, int(ri) if ri is not None and ri.strip().lstrip("-").isdigit() else None)] = (name, vac)
    got = {(r.payload_id, r.row_index): (r.name, r.vacantes_text) for r in H.institutions(payloads).collect()}
    assert got == want


def test_public_vacancies(payloads):
    inst = H.institutions(payloads)
    active = {
        f"{r.payload_id}#{r.row_index}": r.name for r in H.active_institutions(inst).collect()
    }
    want = {}
    for p in payloads.where("source = 'encuentra_empleo' AND kind = 'detail'").collect():
        if p.parent_key not in active:
            continue
        pos = 0
        for block in re.findall(r"<!\[CDATA\[(.*?)\]\]>", p.body, flags=re.S):
            tree = parse(block)
            for tr in find_all(tree.root, "tr"):
                if id(tr) not in tree.closed:
                    continue
                cells = [text(td).strip() for td in find_all(tr, "td")]
                if len(cells) < 5 or cells[1] == "":
                    continue
                if cells[0].upper().startswith("CÓDIGO") or cells[1].upper().startswith("DENOMINACIÓN"):
                    continue
                want[(p.payload_id, pos)] = (cells[0], cells[1], cells[4], cells[6] if len(cells) > 6 else None, active[p.parent_key])
                pos += 1
    got = {
        (r.payload_id, r.vac_pos): (r.codigo_puesto, r.title, r.location, r.etapa, r.organization)
        for r in H.public_vacancies(payloads, H.active_institutions(inst)).collect()
    }
    assert got == want


def test_detail_text_fallbacks():
    # Made-up detail pages for the three layouts and a page with none.
    pages = [
        '<div class="box_detail x"><p>Uno <b>dos</b></p><div><span>tres</span></div></div><div>fuera</div>',
        '<div class="cm-12 p0 dA"><p>cuatro</p></div>',
        '<section id="MainContent"><p>cinco &amp; seis</p></section>',
        "<div>nada</div>",
        '<div class="box_detail"><p>corte',
    ]
    assert [H.detail_block_text(p) for p in pages] == ["Uno dos tres", "cuatro", "cinco & seis", "", "corte"]
