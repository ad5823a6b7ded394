"""URL expressions: query parameters, normalisation, link building and resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.dom import let
from rollbook.functions.text import py_strip

# Root of the registry site; card and spell links are built below it.
REGISTRY_ROOT = "http://registry.example.org/netreg/"
CARD_PAGE = REGISTRY_ROOT + "state_html/jcr.aspx"
# Financial year the card pages are requested for.
FIN_YEAR = "2016-2017"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_url(c: Column | str) -> Column:
    """``%20`` becomes a space, then surrounding Unicode white space is removed."""
    return py_strip(F.replace(_col(c), F.lit("%20"), F.lit(" ")))


def url_param_split(c: Column | str, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; no decoding.

    This is plain text splitting, so ``xname=`` also matches.  Null when the
    URL does not hold ``name=``.
    """
    u, key = _col(c), f"{name}="
    rest = F.substr(u, F.instr(u, key) + len(key))
    return F.when(F.instr(u, key) > 0, F.substring_index(F.substring_index(rest, key, 1), "&", 1))


def _query(u: Column) -> Column:
    """Query part: after the first '?' (later ones belong to values), before any '#'."""
    return F.regexp_extract(u, r"(?s)^[^?#]*\?([^#]*)", 1)


def _decode(v: Column) -> Column:
    """'+' as space and %xx as UTF-8; a '%' that starts no valid escape stays as it is."""
    return F.url_decode(F.regexp_replace(v, "%(?![0-9A-Fa-f]{2})", "%25"))


def url_param(c: Column | str, name: str) -> Column:
    """First non-blank value of query parameter ``name``, decoded; null when absent.

    Values are split on ``&``; a parameter given blank (``name=``) is skipped
    in favour of a later non-blank one.  The fragment is excluded.  Names are
    case-sensitive.
    """
    raw = F.regexp_extract(_query(_col(c)), rf"(?:^|&){name}=([^&]+)", 1)
    return let(raw, lambda r: F.when(r != "", _decode(r)))


def card_url(job_card: Column, panchayat_code: Column, digest: Column | None = None) -> Column:
    """Card page URL for a card number and council code with the fixed financial year."""
    parts = [F.lit(CARD_PAGE + "?reg_no="), job_card, F.lit("&panchayat_code="), panchayat_code,
             F.lit("&fin_year=" + FIN_YEAR)]
    if digest is not None:
        parts += [F.lit("&digest="), digest]
    return F.concat(*parts)


def card_digest(job_card: Column, panchayat_code: Column) -> Column:
    """A short digest parameter for a card link (8 hex characters of its SHA-256)."""
    return F.substring(F.sha2(F.concat_ws("|", job_card, panchayat_code), 256), 1, 8)


def site_link(href: Column, root: str = REGISTRY_ROOT) -> Column:
    """``root`` + href without its first three characters (the leading ``../``)."""
    return F.concat(F.lit(root), F.substring(href, 4, 1 << 30))


def resolve_url(base: Column, href: Column) -> Column:
    return let(F.struct(base.alias("b"), href.alias("h")), lambda v: _resolve(v["b"], v["h"]))


def _resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the absolute URL ``base`` (RFC 3986, section 5.2).

    Handles absolute, scheme-relative, root-relative, query-only,
    fragment-only and relative references, and removes ``.``/``..`` path
    segments with a fold over the path's segments.
    """
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    authority = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    base_nofrag = F.split_part(base, F.lit("#"), F.lit(1))
    base_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    href_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    href_rest = F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    base_dir = F.regexp_extract(base_path, r"^(.*/)", 1)
    merged = F.when(href_path.startswith("/"), href_path).otherwise(
        F.concat(F.when(base_dir == "", F.lit("/")).otherwise(base_dir), href_path)
    )
    return let(F.split(merged, "/"), lambda segs: _join_path(authority, base_nofrag, scheme, href, href_rest, segs))


def _join_path(authority, base_nofrag, scheme, href, href_rest, segs):

    def step(acc: Column, seg: Column) -> Column:
        return F.when(seg == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)) \
            .when(seg == ".", acc).otherwise(F.concat(acc, F.array(seg)))

    cleaned = F.aggregate(F.slice(segs, 2, F.size(segs)), F.array(F.lit("")), step)
    last = F.element_at(segs, -1)
    trailing = F.when(last.isin("..", "."), F.lit("/")).otherwise(F.lit(""))
    path = let(F.concat(F.array_join(cleaned, "/"), trailing), lambda p: F.when(p == "", F.lit("/")).otherwise(p))
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("#"), F.concat(base_nofrag, href))
        .when(href.startswith("?"), F.concat(F.split_part(base_nofrag, F.lit("?"), F.lit(1)), href))
        .when(href == "", base_nofrag)
        .otherwise(F.concat(authority, path, href_rest))
    )
