"""Council directory pages and household card pages, as rows.

All functions take pages already parsed by
``rollbook.operators.tree.parse_page_tree`` (a ``nodes`` column) and work on
one page per row with higher-order expressions, so none of them shuffles.
``find_all`` semantics are recursive: rows and cells of nested tables count
in document order, as positions on these pages are defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schemas as S
from rollbook.functions import dom as D
from rollbook.functions.text import clean_text, py_strip
from rollbook.functions.urls import card_digest, card_url, normalize_url, site_link, url_param
from rollbook.operators.tree import unparsable


def _N() -> Column:
    return D.nodes_col()


# Font colours of listed cards on a directory page: active and inactive states.
ACTIVE_COLOURS = ["#00CC33", "#D39027"]
INACTIVE_COLOURS = ["Red", "Gray"]


def _tables() -> Column:
    return D.find_all(_N(), "table")


def _rows(t: Column) -> Column:
    return D.find_all(D.descendants(_N(), t), "tr")


def _cells(r: Column, tag: str = "td") -> Column:
    return D.find_all(D.descendants(_N(), r), tag)


def _cell_text(r: Column, k: int) -> Column:
    return py_strip(D.text_of(_N(), F.get(_cells(r), k)))


# --------------------------------------------------------------------------
# directory pages

def directory_card_array() -> Column:
    """Array of (pos, job_card, color) of the 4th table's rows but row 0 (a header)."""
    t4 = F.get(_tables(), 3)

    def one(r: Column, i: Column) -> Column:
        def body(cells: Column) -> Column:
            font = F.get(D.find_all(D.descendants(_N(), F.get(cells, 2)), "font"), 0)
            return F.struct(
                i.cast("int").alias("pos"),
                py_strip(D.text_of(_N(), F.get(cells, 1))).alias("job_card"),
                font["attrs"]["color"].alias("color"),
            )

        return D.let(_cells(r), body)

    listed = F.filter(F.transform(_rows(t4), one), lambda s: s["pos"] >= 1)
    return F.coalesce(listed, F.array().cast("array<struct<pos:int,job_card:string,color:string>>"))


def directory_cards(parsed: DataFrame) -> DataFrame:
    """Rows of the 4th table but row 0: 1-based position, card number, font colour.

    The colour is the ``color`` attribute of the first font in the third cell,
    as written, null without a font.  Pages with fewer than four tables give
    no rows.
    """
    keep = [c for c in parsed.columns if c != "nodes"]
    return parsed.select(*keep, F.inline(directory_card_array()))


def card_state(color: Column) -> Column:
    return F.when(color.isin(ACTIVE_COLOURS), F.lit("active")).when(color.isin(INACTIVE_COLOURS), F.lit("inactive"))


def card_state_by_colour(cards: DataFrame) -> DataFrame:
    """Directory rows whose colour marks an active or inactive card, with that state."""
    return cards.withColumn("card_state", card_state(F.col("color"))).where(F.col("card_state").isNotNull())


def frontier_rows(cards: DataFrame) -> DataFrame:
    """Card frontier rows from directory card rows: council code, card, state and card URL."""
    cards = card_state_by_colour(cards)
    code = url_param(normalize_url("url"), "panchayat_code")
    out = cards.withColumn("panchayat_code", code)
    jc, pc = F.col("job_card"), F.col("panchayat_code")
    return out.withColumn("card_url", card_url(jc, pc, card_digest(jc, pc)))


def table_count() -> Column:
    return F.size(_tables())


# --------------------------------------------------------------------------
# card pages

# household fields read from cell 1 of these rows of the 2nd table
HOUSEHOLD_ROW_FIELDS = [
    (2, "job_card_number"), (3, "head_of_hh_name"), (5, "father_husband_name"),
    (6, "reg_date"), (7, "address"), (9, "panchayat_name"), (10, "block_name"),
    (11, "district_name"), (12, "bpl_status"),
]
FAMILY_ID_AT = (12, 3)  # row, cell of the family id
CASTE_TD_INDEX = 13  # the caste category is the 14th cell of the page


def household_fields(parsed: DataFrame, clean=py_strip) -> DataFrame:
    """Household-level fields by fixed row and cell positions; null when a position is missing."""
    t2 = F.get(_tables(), 1)

    def body(rows: Column) -> Column:
        def cell(row: int, k: int) -> Column:
            return clean(D.text_of(_N(), F.get(_cells(F.get(rows, row)), k)))

        fields = [cell(r, 1).alias(name) for r, name in HOUSEHOLD_ROW_FIELDS]
        fields.append(cell(*FAMILY_ID_AT).alias("family_id"))
        return F.struct(*fields)

    caste = clean(D.text_of(_N(), F.get(D.find_all(_N(), "td"), CASTE_TD_INDEX))).alias("sc_st_category")
    keep = [c for c in parsed.columns if c != "nodes"]
    out = parsed.select(*keep, D.let(_rows(t2), body).alias("_hh"), caste, "nodes")
    return out.select(*keep, "_hh.*", "sc_st_category", "nodes")


def person_rows(clean=py_strip) -> Column:
    """Array of person structs of the household table's first nested table.

    At most one nested table means the household lists no persons: the result
    is null.  Otherwise the direct ``tr`` children of the first nested table
    without the first two and the last one, each giving cells 1 to 5.
    """
    t2 = F.get(_tables(), 1)

    def person(r: Column, i: Column) -> Column:
        return D.let(_cells(r), lambda cells: F.struct(
            (i + 1).alias("pos"),
            *[clean(D.text_of(_N(), F.get(cells, k + 1))).alias(name) for k, name in enumerate(S.PERSON_FIELDS)],
        ))

    def from_trs(trs: Column) -> Column:
        kept = F.filter(trs, lambda r, i: (i >= 2) & (i < F.size(trs) - 1))
        return F.transform(kept, person)

    def from_nested(nested: Column) -> Column:
        trs = F.filter(D.children(_N(), F.get(nested, 0)), lambda n: n["tag"] == "tr")
        return F.when(F.size(nested) > 1, D.let(trs, from_trs))

    return D.let(D.find_all(D.descendants(_N(), t2), "table"), from_nested)


def persons_or_nobody(clean=py_strip) -> Column:
    """:func:`person_rows`, with one person of null fields for a household that lists none."""
    nobody = F.struct(F.lit(None).cast("int").alias("pos"), *[F.lit(None).cast("string").alias(f) for f in S.PERSON_FIELDS])
    return F.coalesce(person_rows(clean), F.array(nobody))


def card_persons(parsed: DataFrame) -> DataFrame:
    """One row per person of each card page; a household without a person table gives one null row.

    A person table without a row between its head and its last line gives no row.
    """
    keep = [c for c in parsed.columns if c != "nodes"]
    return parsed.select(*keep, F.inline(persons_or_nobody()))


def directory_page_issue() -> Column:
    """Why a directory page cannot be read: rejected by the parser, or without the table of cards (null when fine)."""
    return F.when(unparsable(), F.lit("parse_error")).when(table_count() < 4, F.lit("missing_table"))


def card_page_issue() -> Column:
    """Why a card page cannot be read: rejected by the parser, a missing table or URL parameter (null when fine)."""
    u = normalize_url("url")
    return (
        F.when(unparsable(), F.lit("parse_error"))
        .when(table_count() < 2, F.lit("missing_table"))
        .when(url_param(u, "reg_no").isNull() | url_param(u, "panchayat_code").isNull(), F.lit("missing_param"))
    )


# --------------------------------------------------------------------------
# work spells and their target pages

SPELL_TABLE_ID = "GridView3"
SPELL_CELLS = 8
SPELL_ROLL_CELL = 5


def spell_links() -> Column:
    """Array of (pos, msr_no, link) of the spell table rows with 8 cells and a roll link."""
    table = D.by_id(_N(), "table", SPELL_TABLE_ID)

    def one(r: Column, i: Column) -> Column:
        def body(cells: Column) -> Column:
            c5 = F.get(cells, SPELL_ROLL_CELL)
            a = F.get(D.find_all(D.descendants(_N(), c5), "a"), 0)
            return F.struct(
                (i + 1).alias("pos"), F.size(cells).alias("n_cells"),
                py_strip(D.text_of(_N(), c5)).alias("msr_no"), a["attrs"]["href"].alias("href"),
            )

        return D.let(_cells(r), body)

    rows = F.transform(_rows(table), one)
    good = F.filter(rows, lambda s: (s["n_cells"] == SPELL_CELLS) & (s["msr_no"] != "") & s["href"].isNotNull())
    return F.transform(good, lambda s: F.struct(s["pos"].alias("pos"), s["msr_no"].alias("msr_no"),
                                                site_link(s["href"]).alias("link")))


def work_spell_links(parsed_cards: DataFrame) -> DataFrame:
    keep = [c for c in parsed_cards.columns if c != "nodes"]
    return parsed_cards.select(*keep, F.inline(F.coalesce(spell_links(), F.array())))


def page_anchors(parsed: DataFrame) -> DataFrame:
    """Compact anchors ``array<struct<text, href>>`` of each page, nodes dropped."""
    anchors = F.transform(D.find_all(_N(), "a"), lambda a: F.struct(
        D.text_of(_N(), a).alias("text"), a["attrs"]["href"].alias("href")))
    keep = [c for c in parsed.columns if c != "nodes"]
    return parsed.select(*keep, anchors.alias("anchors"))


def first_anchor_containing(anchors: Column, needle: Column) -> Column:
    """First anchor (document order) whose text contains ``needle``; case matters."""
    return F.get(F.filter(anchors, lambda a: F.contains(a["text"], needle)), 0)
