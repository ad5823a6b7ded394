"""Attendance-roll pages, as roll-ledger rows, quarantine flags and quality issues.

Functions take pages parsed by ``rollbook.operators.tree.parse_page_tree``
and work on one page per row (no shuffle).  A roll page is valid when its
third table's first bold text is not the site's "wrong values" notice and
the roll-number span exists.  A valid page without the worker table yields
one placeholder row; otherwise each worker row (all rows but the header and
the total) yields one ledger row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schemas as S
from rollbook.functions import dom as D
from rollbook.functions.text import clean_text, fold_stripped, is_integer_text, py_strip
from rollbook.functions.urls import normalize_url, url_param


def _N() -> Column:
    return D.nodes_col()


# Notice the site shows instead of a roll when the request is wrong.
WRONG_VALUES = "The Values specified are wrong, Please enter Proper values"
ROLL_TABLE_ID = "ContentPlaceHolder1_grdShowRecords"
SPAN_PREFIX = "ContentPlaceHolder1_"
# span ids (after the prefix) of the six roll-level values, and their ledger names
ROLL_SPANS = [
    ("lblMsrNo2", "msr_no"), ("lbldatefrom", "work_start_date"), ("lbldateto", "work_end_date"),
    ("lblSanctionDate", "work_approval_date"), ("lblWorkCode", "work_code"), ("lblWorkName", "work_name"),
]

# Worker-table headers as the roll pages are expected to show them: four
# leading ones, then the day columns of the page, then thirteen trailing ones.
# The fifth trailing header is written with the precomposed letter U+095B.
LEADING_HEADERS = ["", "नाम/पंजीकरण संख्या", "जाति", "गांव"]
TRAILING_HEADERS = [
    "कुल हाजिरी",
    "प्रतिदन मजदूर (माप के अनुसार )",
    "देय राशि",
    "यात्रा और खान पान का व्यय",
    "औ\u095bार सम्बंधित भुगतान",
    "कुल नकद भुगतान",
    "Postoffice/Bank Name",
    "Postoffice Code/Branch name",
    "Postoffice address/Branch code",
    "Wagelist No.",
    "Status",
    "A/c Credited Date",
    "हस्ताक्षर/अगुठे का निशान",
]
# ledger field of each trailing header, in the same order
TRAILING_FIELDS = [
    "days_worked", "average_daily_wage", "dues", "travel_food_expenses", "tool_payments",
    "total_cash_payments", "bank_po_name", "po_code_branch_name", "po_address_branch_code",
    "wagelist_no", "status", "ac_credited_date", "signature",
]
LEADING_CELLS = 4


def _canon(c: Column) -> Column:
    """Header text for matching: stripped, with ज + nukta composed to U+095B."""
    return F.replace(py_strip(c), F.lit("\u091c\u093c"), F.lit("\u095b"))


def roll_valid() -> Column:
    """True for a readable roll page; false when the 3rd table, its bold text or the span is missing."""
    t3 = F.get(D.find_all(_N(), "table"), 2)
    bold = F.get(D.find_all(D.descendants(_N(), t3), "b"), 0)
    span = D.by_id(_N(), "span", SPAN_PREFIX + "lblMsrNo2")
    ok = D.let(bold, lambda b: b.isNotNull() & (D.text_of(_N(), b) != F.lit(WRONG_VALUES))) & span.isNotNull()
    return F.coalesce(ok, F.lit(False))


def with_validity(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("valid", roll_valid())


def span_values(spans: Column, clean=py_strip) -> list[Column]:
    """The six roll-level values from the page's ``spans`` (first span with the id wins)."""
    return [clean(D.text_of(_N(), D.by_id(spans, "span", SPAN_PREFIX + sid))).alias(name) for sid, name in ROLL_SPANS]


def roll_page_header(parsed: DataFrame) -> DataFrame:
    keep = [c for c in parsed.columns if c != "nodes"]
    values = D.let(D.find_all(_N(), "span"), lambda spans: F.struct(*span_values(spans)))
    return parsed.select(*keep, values.alias("_values"), "nodes").select(*keep, "_values.*")


def _table() -> Column:
    return D.by_id(_N(), "table", ROLL_TABLE_ID)


def _trailing_index(headers: Column, n_days: Column) -> Column:
    """Cell index of each trailing field by the headers as they stand; null where a header is missing.

    A header under its expected name binds its field.  The other fields are aligned between
    the bound ones around them: if as many headers of unknown name stand there as fields are
    left, these were renamed and bind in order.  Otherwise headers are missing or new ones
    came in, it is open which is which, and the fields get null instead of a neighbour's cell.
    """
    expected = F.array(*[_canon(F.lit(h)) for h in TRAILING_HEADERS])

    def bind(row: Column) -> Column:
        headers, first = row["headers"], row["first"]
        at = F.transform(expected, lambda h, k: F.struct(k.alias("k"), (F.array_position(headers, h) - 1).cast("int").alias("at")))
        end = F.struct(F.lit(len(TRAILING_HEADERS)).alias("k"), F.size(headers).alias("at"))
        bound = F.concat(
            F.array(F.struct(F.lit(-1).alias("k"), (first - 1).alias("at"))), F.filter(at, lambda f: f["at"] >= 0), F.array(end))
        unknown = F.filter(
            F.transform(headers, lambda h, i: F.when((i >= first) & ~F.array_contains(expected, h), i)), lambda i: i.isNotNull())
        return D.let(F.struct(bound.alias("bound"), unknown.alias("unknown")), fill)

    def fill(found: Column) -> Column:
        def cell(k: Column) -> Column:
            before = F.element_at(F.filter(found["bound"], lambda f: f["k"] <= k), -1)
            after = F.get(F.filter(found["bound"], lambda f: f["k"] > k), 0)
            return D.let(F.struct(before.alias("before"), after.alias("after")), lambda gap: between(k, gap["before"], gap["after"]))

        def between(k: Column, before: Column, after: Column) -> Column:
            here = F.filter(found["unknown"], lambda i: (i > before["at"]) & (i < after["at"]))
            renamed = D.let(here, lambda u: F.when(F.size(u) == after["k"] - before["k"] - 1, F.get(u, k - before["k"] - 1)))
            return F.when(before["k"] == k, before["at"]).otherwise(renamed)

        return F.transform(F.sequence(F.lit(0), F.lit(len(TRAILING_HEADERS) - 1)), cell)

    return D.let(F.struct(F.transform(headers, _canon).alias("headers"), (n_days + LEADING_CELLS).alias("first")), bind)


def with_roll_table(parsed: DataFrame) -> DataFrame:
    """Page-level columns of the worker table, each computed once per page.

    ``has_table``; ``rows`` (its ``tr`` nodes); ``headers`` (texts of the
    first row's ``th`` cells); ``days`` (integer headers); ``trail_idx`` (cell
    index of each trailing field).
    """
    keep = [c for c in parsed.columns if c != "nodes"]
    t = parsed.select(*keep, "nodes", _table().alias("_t"))
    t = t.select(*keep, "nodes", F.col("_t").isNotNull().alias("has_table"),
                 D.find_all(D.descendants(_N(), F.col("_t")), "tr").alias("rows"))
    first_ths = D.find_all(D.descendants(_N(), F.get(F.col("rows"), 0)), "th")
    t = t.select("*", F.transform(first_ths, lambda h: D.text_of(_N(), h)).alias("headers"))
    t = t.select("*", F.filter("headers", lambda h: is_integer_text(h)).alias("days"))
    return t.select("*", _trailing_index(F.col("headers"), F.size("days")).alias("trail_idx"))


def roll_day_headers(tabled: DataFrame) -> DataFrame:
    rows = F.transform(F.col("days"), lambda d, i: F.struct((i + 1).alias("pos"), d.alias("label")))
    return tabled.where("has_table").select("page_id", "url", F.inline(rows))


def table_th_texts(parsed: DataFrame) -> DataFrame:
    """Every ``th`` of the worker table with its 1-based position and integer test."""
    ths = D.find_all(D.descendants(_N(), _table()), "th")
    rows = F.transform(ths, lambda h, i: D.let(D.text_of(_N(), h), lambda x: F.struct(
        (i + 1).alias("pos"), x.alias("text"), is_integer_text(x).alias("is_day"))))
    return parsed.select("page_id", F.inline(F.coalesce(rows, F.array().cast(
        "array<struct<pos:int,text:string,is_day:boolean>>"))))


def worker_rows(rows: Column) -> Column:
    """Array of worker-row structs (all rows but the first and last): row_pos and td cells."""
    def body(rs: Column) -> Column:
        kept = F.filter(rs, lambda r, i: (i >= 1) & (i < F.size(rs) - 1))
        return F.transform(kept, lambda r, i: F.struct(
            (i + 1).alias("row_pos"), D.find_all(D.descendants(_N(), r), "td").alias("cells")))

    return D.let(rows, body)


def cell_texts(cells: Column) -> Column:
    """Stripped texts of cells, in one pass over them."""
    return F.transform(cells, lambda c: py_strip(D.text_below(_N(), c)))


def is_clean_row(raw: Column) -> Column:
    """True when no text of a row needs stripping or folding: all are printable ASCII and no blank is at an end.

    One look at the joined texts. A text that holds the separator can only make this false, never true.
    """
    return D.let(F.array_join(raw, "|"), lambda line: ~(
        line.rlike("[^ -~]") | line.contains("| ") | line.contains(" |") | line.startswith(" ") | line.endswith(" ")))


def row_texts(cells: Column) -> Column:
    """Texts of a row's cells: ``stripped``, and ``cleaned`` as by :func:`clean_text`."""
    def both(raw: Column) -> Column:
        stripped = F.transform(raw, py_strip)
        slow = D.let(stripped, lambda texts: F.struct(texts.alias("stripped"), F.transform(texts, fold_stripped).alias("cleaned")))
        return F.when(is_clean_row(raw), F.struct(raw.alias("stripped"), raw.alias("cleaned"))).otherwise(slow)

    return D.let(F.transform(cells, lambda c: D.text_below(_N(), c)), both)


def day_cells(cells: Column, n_days: Column) -> Column:
    """Of a worker row's cells, or of their texts, those below the day headers."""
    return F.slice(cells, LEADING_CELLS + 1, n_days)


def presence(day_texts: Column) -> Column:
    """Day i (1-based position) -> 'i' when its text is 'P', else ''; ';'-joined."""
    return F.array_join(F.transform(day_texts, lambda t, i: F.when(t == "P", (i + 1).cast("string")).otherwise("")), ";")


def roll_presence(tabled: DataFrame) -> DataFrame:
    def body(n: Column) -> Column:
        return F.transform(worker_rows(F.col("rows")), lambda w: F.struct(
            w["row_pos"].alias("row_pos"), presence(cell_texts(day_cells(w["cells"], n))).alias("present")))

    return tabled.where("has_table").select("page_id", F.inline(D.let(F.size("days"), body)))


def roll_row_arity(tabled: DataFrame) -> DataFrame:
    """Worker rows whose cell count after the leading and day cells is not 13."""
    def body(n: Column) -> Column:
        return F.transform(worker_rows(F.col("rows")), lambda w: F.struct(
            w["row_pos"].alias("row_pos"), (F.size(w["cells"]) - LEADING_CELLS - n).cast("int").alias("trailing")))

    out = tabled.where("has_table").select("page_id", F.inline(D.let(F.size("days"), body)))
    return out.where(F.col("trailing") != len(TRAILING_HEADERS))


def expected_headers(days: Column) -> Column:
    lead = F.array(*[F.lit(h) for h in LEADING_HEADERS])
    trail = F.array(*[F.lit(h) for h in TRAILING_HEADERS])
    return F.concat(lead, days, trail)


def header_issues(headers: Column, days: Column) -> Column:
    """Drift of actual against expected headers as an array of issue structs.

    ``count`` (pos null) when the numbers differ; ``header`` for each position
    present in both whose stripped texts differ; ``extra`` for each actual
    header beyond the expected number.
    """
    def issue(kind, pos, e, a):
        return F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"),
                        e.cast("string").alias("expected"), a.cast("string").alias("actual"))

    def body(v: Column) -> Column:
        act, exp = v["act"], v["exp"]
        n_act, n_exp = F.size(act), F.size(exp)
        count = F.when(n_act != n_exp, F.array(issue("count", F.lit(None), n_exp, n_act))).otherwise(F.array())
        common = F.transform(F.slice(act, 1, F.least(n_act, n_exp)), lambda a, i: F.struct(
            (i + 1).alias("pos"), a.alias("a"), F.get(exp, i).alias("e")))
        diffs = F.filter(common, lambda s: ~s["a"].eqNullSafe(s["e"]) & ~py_strip(s["a"]).eqNullSafe(py_strip(s["e"])))
        header = F.transform(diffs, lambda s: issue("header", s["pos"], s["e"], s["a"]))
        extra = F.transform(F.filter(act, lambda h, i: i >= n_exp),
                            lambda h, i: issue("extra", i + n_exp + 1, F.lit(None), h))
        return F.concat(count, header, extra)

    return D.let(F.struct(headers.alias("act"), expected_headers(days).alias("exp")), body)


def roll_header_drift(tabled: DataFrame) -> DataFrame:
    """Quality issues of valid roll pages with a worker table; pages without issues give none."""
    src = tabled.where(F.col("valid") & F.col("has_table"))
    return src.select("page_id", "url", F.inline(header_issues(F.col("headers"), F.col("days"))))


def roll_quality_summary(tabled: DataFrame) -> DataFrame:
    """Quality issues of valid roll pages with a worker table, counted per kind.

    Kinds are the header-drift kinds (``count``, ``header``, ``extra``) and
    ``trailing`` for a worker row whose trailing cell count is not 13.  Per
    kind: pages with at least one such issue and the number of issues.  Both
    come from one pass over the parsed pages; the counts are partial
    aggregates, so the few kinds never gather rows in one task.
    """
    n_trailing = len(TRAILING_HEADERS)

    def body(n: Column) -> Column:
        rows = F.filter(worker_rows(F.col("rows")), lambda w: F.size(w["cells"]) - LEADING_CELLS - n != n_trailing)
        return F.transform(rows, lambda w: F.lit("trailing"))

    drift = F.transform(header_issues(F.col("headers"), F.col("days")), lambda i: i["kind"])
    kinds = F.concat(drift, D.let(F.size("days"), body))
    issues = tabled.where(F.col("valid") & F.col("has_table")).select("page_id", F.explode(kinds).alias("kind"))
    return issues.groupBy("kind").agg(
        F.count_distinct("page_id").alias("n_pages"), F.count(F.lit(1)).alias("n_issues"))


def roll_row_array() -> Column:
    """Roll-ledger rows of one page (needs the columns of ``with_roll_table``).

    Without the worker table the page gives one placeholder row whose 18
    worker fields are ''.  Trailing cells are bound to fields by the header
    above them, so the credit date lands in ``ac_credited_date`` and the
    signature in ``signature``.  ``job_card_number`` takes the anchor text of
    cell 1 and ``worker_name`` the text two nodes before the anchor, the
    assignment the ledgers have always used.
    """
    page = D.let(D.find_all(_N(), "span"), lambda spans: F.struct(
        F.size("days").alias("n"), F.col("trail_idx").alias("ti"),
        url_param(normalize_url("url"), "panchayat_name").alias("panchayat_name"),
        *span_values(spans, clean_text),
    ))

    def rows_of(ctx: Column) -> Column:
        def row(w: Column) -> Column:
            return D.let(row_texts(w["cells"]), lambda t: fields_of(w["cells"], t["stripped"], t["cleaned"]))

        def fields_of(cells: Column, texts: Column, cleaned: Column) -> Column:
            def named(a: Column) -> Column:
                return F.struct(clean_text(D.text_below(_N(), a)).alias("card"),
                                clean_text(D.text_of(_N(), D.sibling(_N(), a, -2))).alias("name"))

            def fields(who: Column) -> Column:
                found = {
                    "panchayat_name": ctx["panchayat_name"], "job_card_number": who["card"], "worker_name": who["name"],
                    "sc_st_category": F.get(cleaned, 2), "village_name": F.get(cleaned, 3),
                    "present": presence(day_cells(texts, ctx["n"])),
                }
                for k, name in enumerate(TRAILING_FIELDS):
                    found[name] = F.get(cleaned, F.get(ctx["ti"], k))
                for _, name in ROLL_SPANS:
                    found[name] = ctx[name]
                return F.struct(*[found[f].alias(f) for f in S.ROLL_COLUMNS])

            anchor = F.get(D.find_all(D.descendants(_N(), F.get(cells, 1)), "a"), 0)
            return D.let(D.let(anchor, named), fields)

        blank = {f: F.lit("") for f in S.ROLL_WORKER_FIELDS}
        blank["panchayat_name"] = ctx["panchayat_name"]
        for _, name in ROLL_SPANS:
            blank[name] = ctx[name]
        placeholder = F.struct(*[blank[f].alias(f) for f in S.ROLL_COLUMNS])
        return F.when(F.col("has_table"), F.transform(worker_rows(F.col("rows")), row)).otherwise(
            F.array(placeholder))

    return D.let(page, rows_of)


def roll_rows(tabled: DataFrame) -> DataFrame:
    """Roll-ledger rows of the valid pages of ``tabled``, every text folded and stripped."""
    keep = [c for c in ("page_id", "url", "fetched_at") if c in tabled.columns]
    return tabled.where("valid").select(*keep, F.inline(roll_row_array()))
