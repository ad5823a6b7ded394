import urllib.parse

from pyspark.sql import functions as F

from rollbook.functions.letters import UNKNOWN, spelling
from rollbook.functions.text import ascii_fold, clean_text, format_pct, is_integer_text, py_strip
from rollbook.functions.urls import normalize_url, resolve_url, url_param, url_param_split


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_matches_python(spark):
    values = ["  Rampur \t", "a b", "", None, " x　", "\x1cq\x85", "​z"]
    got = one_col(spark, values, py_strip)
    assert got == [None if v is None else v.strip() for v in values]


def test_strip_removes_every_white_character(spark):
    """Python's white space, found among all characters of the basic plane, at both ends and alone."""
    white = [chr(cp) for cp in range(0x10000) if chr(cp).isspace()]
    values = [v for c in white for v in (f"{c}a{c}b{c}{c}", c)] + [f"\u200ba{c}" for c in white]
    assert one_col(spark, values, py_strip) == [v.strip() for v in values]


def test_strip_is_idempotent(spark):
    values = ["   a  ", " b ", "c"]
    once = one_col(spark, values, py_strip)
    twice = one_col(spark, once, py_strip)
    assert once == twice


def test_integer_text_matches_python_int(spark):
    values = ["1", " 12 ", "+3", "-4", "1_0", "1__0", "_1", "१२", "٣", " 7 ", "", "x", "1.5", "²"]

    def py_int(s):
        try:
            int(s)
            return True
        except ValueError:
            return False

    assert one_col(spark, values, is_integer_text) == [py_int(v) for v in values]


def test_format_pct_rounds_like_python(spark):
    values = [0.25, 0.15, 12.35, 99.95, 100.0, 0.0, 60.37735849056604]
    got = one_col(spark, values, format_pct, "double")
    assert got == ["{:.1f}".format(v) for v in values]


def test_url_param_split_plain_text(spark):
    urls = ["http://h/a?reg_no=1&panchayat_code=007&x=1", "http://h/a?reg_no=1", "http://h/a?panchayat_code=0%201"]
    assert one_col(spark, urls, lambda c: url_param_split(c, "panchayat_code")) == ["007", None, "0%201"]


def test_url_param_matches_parse_qs(spark):
    urls = [
        "http://h/p?panchayat_name=Maha%20Gaon&msrno=1",
        "http://h/p?panchayat_name=&panchayat_name=Second",
        "http://h/p?a=1#panchayat_name=frag",
        "http://h/p?panchayat_name=A+B&x=y",
        "http://h/p",
        "http://h/p?PANCHAYAT_NAME=x",
        "http://h/p?panchayat_name=%E0%A4%B0",
    ]

    def py(u):
        v = urllib.parse.parse_qs(urllib.parse.urlparse(u).query).get("panchayat_name")
        return v[0] if v else None

    assert one_col(spark, urls, lambda c: url_param(c, "panchayat_name")) == [py(u) for u in urls]


def test_normalize_url(spark):
    assert one_col(spark, ["http://h/a?n=A%20B  ", " http://h/b%2F "], normalize_url) == \
        ["http://h/a?n=A B", "http://h/b%2F"]


def test_resolve_url_matches_urljoin(spark):
    base = "http://registry.example.org/netreg/citizen_html/link.aspx?id=1"
    hrefs = ["citizen_html/musternew.aspx?a=1", "../x/y.aspx", "/root.aspx?q", "?only=1", "#frag",
             "http://other.org/z", "//cdn.org/a", "./same.aspx", "a/b/../c", "../../../../up"]
    df = spark.createDataFrame([(base, h) for h in hrefs], "b string, h string")
    got = [r[0] for r in df.select(resolve_url(F.col("b"), F.col("h"))).collect()]
    assert got == [urllib.parse.urljoin(base, h) for h in hrefs]


def test_ascii_fold(spark):
    values = ["Maïra Désilting", "Straße", "रामपुर", "plain", None, "Ærø"]
    got = one_col(spark, values, ascii_fold)
    assert got[0] == "Maira Desilting"
    assert got[1] == "Strasse"
    assert got[2].isascii() and got[2] != ""
    assert got[3] == "plain" and got[4] is None
    assert got[5] == "AEro"


def test_names_in_any_alphabet_keep_their_sounds(spark):
    spelt = {
        "Щукин": "Shchukin", "Αθήνα": "Athena", "తెలుగు": "telugu", "ગુજરાત": "gujraat", "தமிழ்": "tmilll", "پاکستان": "pakstan",
        "שלום": "shlvm", "თბილისი": "tbilisi", "カタカナ": "katakana", "٣٤": "34", "½ Ａ": "1/2 A", "漢字😀x": "?x"}
    assert one_col(spark, list(spelt), ascii_fold) == list(spelt.values())


def test_every_character_folds_as_the_letter_table_says(spark):
    chars = [chr(cp) for cp in range(0x80, 0x3200)]
    expected = [spelling(ch).replace(UNKNOWN, "?") for ch in chars]
    assert one_col(spark, chars, ascii_fold) == expected


def test_clean_text_is_idempotent_and_ascii(spark):
    values = ["  Ćirić \t", "गांव", " a "]
    once = one_col(spark, values, clean_text)
    assert all(v.isascii() for v in once)
    assert one_col(spark, once, clean_text) == once
