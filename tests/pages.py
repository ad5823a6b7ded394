"""Hand-made registry pages for tests.  Every name, code and number here is made up."""

HEAD = "<!DOCTYPE html><html><head><title>t</title><script>var a='</p>';</script></head><body>"
TAIL = "<!-- served --></body></html>"
BOX = "<table><tr><td>Registry</td></tr></table>"


def directory(rows):
    """rows: list of (card, colour or None)."""
    body = "".join(
        f"<tr><td>{i}</td><td> {card} </td><td>"
        + (f'<font color="{c}">&#9679;</font>' if c else "no font")
        + "</td></tr>"
        for i, (card, c) in enumerate(rows, 1)
    )
    return HEAD + BOX + "<table><tr><td>x</td></tr></table><table><tr><td>y</td></tr></table>" \
        + "<table><tr><th>S.No</th><th>Card No</th><th>Status</th></tr>" + body + "</table>" + TAIL


def card(card_no, persons, nested_tables=2, spells=None):
    """persons: list of 5-tuples; nested_tables: 0, 1 or 2 nested tables in the household table."""
    r = [("Job card details", ""), ("Registration", ""), ("Job card No", card_no), ("Head", "Maïra Dev")]
    rows = "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in r)
    rows += "<tr><td>x</td><td></td><td>Category</td><td></td><td> SC</td></tr>"
    rows += "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in [
        ("Father", "Ram Lal"), ("Date", "01/02/2008"), ("Address", "Lane 4, Gaon"), ("Village", ""),
        ("Panchayat", "रामपुर"), ("Block", "Blk"), ("District", "Dst")])
    rows += "<tr><td>BPL</td><td>No</td><td>Family Id</td><td>77</td></tr>"
    if nested_tables >= 1:
        prs = "".join(f"<tr><td>{i}</td>" + "".join(f"<td>{v}</td>" for v in p) + "</tr>"
                      for i, p in enumerate(persons, 1))
        rows += "<tr><td><table><tr><th>a</th></tr><tr><th>b</th></tr>" + prs + "<tr><td>end</td></tr></table></td></tr>"
    if nested_tables >= 2:
        rows += "<tr><td><table><tr><td>photo</td></tr></table></td></tr>"
    html = HEAD + BOX + "<table>" + rows + "</table>"
    if spells is not None:
        html += '<table id="GridView3"><tr>' + "".join(f"<th>{i}</th>" for i in range(8)) + "</tr>"
        for s in spells:
            html += "<tr>" + "".join(f"<td>{c}</td>" for c in s) + "</tr>"
        html += "</table>"
    return html + TAIL


def spell(msr, href):
    return ["d1", "d2", "6", "Work", "x", f'<a href="{href}">{msr}</a>', "1", "2"]


def roll(days, workers, table=True, headers=None, bad=False, span=True):
    """workers: list of dicts with card, name, caste, village, marks (list), trail (list of 13)."""
    b = "The Values specified are wrong, Please enter Proper values" if bad else "Muster Roll"
    html = HEAD + BOX + "<table><tr><td>x</td></tr></table>" + f"<table><tr><td><b>{b}</b></td></tr></table>"
    if span:
        html += '<span id="ContentPlaceHolder1_lblMsrNo2"> 4242 </span>'
    html += ('<span id="ContentPlaceHolder1_lbldatefrom">01/05/2016</span>'
             '<span id="ContentPlaceHolder1_lbldateto">15/05/2016</span>'
             '<span id="ContentPlaceHolder1_lblSanctionDate">02/02/2016</span>'
             '<span id="ContentPlaceHolder1_lblWorkCode">0700000001/WC/1</span>'
             '<span id="ContentPlaceHolder1_lblWorkName">Pond désilting</span>')
    if table:
        from rollbook.operators.rolls import LEADING_HEADERS, TRAILING_HEADERS
        hdrs = headers or (LEADING_HEADERS + list(days) + TRAILING_HEADERS)
        html += '<table id="ContentPlaceHolder1_grdShowRecords"><tr>' + "".join(f"<th>{h}</th>" for h in hdrs) + "</tr>"
        for i, w in enumerate(workers, 1):
            cells = [str(i), f"{w['card']}<br><a href=\"#\">{w['name']}</a>", w["caste"], w["village"]]
            cells += w["marks"] + w["trail"]
            html += "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
        html += "<tr><td>Total</td></tr></table>"
    return html + TAIL


def trail(credit="10/06/2016", sign=""):
    return ["5", "180", "900", "0", "0", "900", "Gramin Bank", "Br", "BR1", "WL/1", "Credited", credit, sign]
