"""Lookups over a page's node array (see ``rollbook.operators.tree``).

A node ``t`` owns the slice ``[t.ix + 1, t.end)`` of the array, so subtree
access is an O(subtree) ``slice`` rather than a scan of the page.  All
functions take the ``nodes`` column and node structs and return columns; a
missing node is null and every lookup on it is null.

Higher-order functions are evaluated per element and Spark does not share
common subexpressions inside them, so a value that an expression uses more
than once is bound once with :func:`let` instead of being repeated.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.get(F.transform(F.array(value), body), 0)


def nodes_col(name: str = "nodes") -> Column:
    return F.col(name)


def descendants(nodes: Column, t: Column) -> Column:
    """All nodes below ``t`` in document order."""
    return let(t, lambda v: F.slice(nodes, v["ix"] + 2, v["end"] - v["ix"] - 1))


def subtree(nodes: Column, t: Column) -> Column:
    """``t`` and all nodes below it."""
    return let(t, lambda v: F.slice(nodes, v["ix"] + 1, v["end"] - v["ix"]))


def find_all(arr: Column, tag: str) -> Column:
    """Elements of ``arr`` with tag ``tag``, document order kept."""
    return F.filter(arr, lambda n: n["tag"] == tag)


def nth(arr: Column, tag: str, k: int | Column) -> Column:
    """The k-th (0-based) element with tag ``tag``; null when out of range."""
    return F.get(find_all(arr, tag), k)


def children(nodes: Column, t: Column) -> Column:
    """Direct children of ``t`` (elements, text and comments)."""
    return let(t, lambda v: F.filter(
        F.slice(nodes, v["ix"] + 2, v["end"] - v["ix"] - 1), lambda n: n["parent"] == v["ix"]))


def by_id(arr: Column, tag: str, id_value: str) -> Column:
    """First element of ``arr`` with tag ``tag`` and attribute ``id == id_value``."""
    return F.get(F.filter(arr, lambda n: (n["tag"] == tag) & (n["attrs"]["id"] == id_value)), 0)


def text_below(nodes: Column, v: Column) -> Column:
    """Concatenated text of the subtree of ``v``, a lambda variable (scripts, styles and comments excluded).

    Most cells hold one text and nothing else: of a subtree of one or two nodes only the
    last can be text, and it is read in place.
    """
    last = F.get(nodes, v["end"] - 1)
    short = F.when(last["tag"] == "#text", last["text"]).otherwise("")
    texts = F.transform(F.slice(nodes, v["ix"] + 1, v["end"] - v["ix"]), lambda n: F.when(n["tag"] == "#text", n["text"]))
    return F.when(v["end"] - v["ix"] <= 2, short).otherwise(F.array_join(texts, ""))  # which leaves out nulls


def text_of(nodes: Column, t: Column) -> Column:
    """Concatenated text of ``t``'s subtree, for any expression ``t`` (see :func:`text_below`)."""
    return let(t, lambda v: text_below(nodes, v))


def sibling(nodes: Column, t: Column, offset: int) -> Column:
    """The node ``offset`` places from ``t`` among its parent's children (e.g. -2)."""
    def body(v: Column) -> Column:
        parent = F.get(nodes, v["parent"])
        pool = F.when(v["parent"] >= 0, children(nodes, parent)).otherwise(
            F.filter(nodes, lambda n: n["parent"] == -1))
        return F.get(F.filter(pool, lambda n: n["sib"] == v["sib"] + offset), 0)

    return let(t, body)
