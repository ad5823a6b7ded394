"""Trailing roll cells keep to their fields when headers are missing, renamed, new or in another order."""

import random

import pytest
from pyspark.sql import functions as F

from rollbook.operators import rolls as R


def aligned(headers, n_days):
    """The same rule in plain Python, run by run of fields without a header of their own."""
    headers = [h.strip().replace("ज़", "ज़") for h in headers]
    expected = [h.strip().replace("ज़", "ज़") for h in R.TRAILING_HEADERS]
    first = n_days + R.LEADING_CELLS
    cells = [headers.index(h) if h in headers else None for h in expected]
    out, k = list(cells), 0
    while k < len(cells):
        end = k
        while end < len(cells) and cells[end] is None:
            end += 1
        if end > k:
            low = cells[k - 1] if k else first - 1
            high = cells[end] if end < len(cells) else len(headers)
            free = [i for i in range(low + 1, high) if i >= first and headers[i] not in expected]
            out[k:end] = free if len(free) == end - k else [None] * (end - k)
        k = end + 1
    return out


def test_headers_align_as_in_plain_python(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(300):
        n_days, trail = rng.randint(0, 3), [h + rng.choice(["", " "]) for h in R.TRAILING_HEADERS]
        for _ in range(rng.randint(0, 4)):
            at, change = rng.randrange(len(trail)), rng.choice(["missing", "renamed", "new", "moved"])
            if change in ("missing", "moved"):
                taken = trail.pop(at)
            if change == "renamed":
                trail[at] = f"renamed {at}"
            if change == "new":
                trail.insert(at, f"new {at}")
            if change == "moved":
                trail.insert(rng.randrange(len(trail)), taken)
        rows.append((R.LEADING_HEADERS + list("123")[:n_days] + trail, n_days))
    rows.append(([], 0))
    found = spark.createDataFrame(rows, "h array<string>, n int").select("h", "n", R._trailing_index(F.col("h"), F.col("n")).alias("at"))
    for row in found.collect():
        assert row["at"] == aligned(row["h"], row["n"])


@pytest.mark.parametrize("change, status, credited", [
    (lambda h: [x for x in h if x != "Status"], None, 16),
    (lambda h: [x if x != "Status" else "State" for x in h], 16, 17),
    (lambda h: [y for x in h for y in ([x, "New"] if x == "Status" else [x])], 16, 18),
    (lambda h: [y for x in h if x != "Status" for y in ([x, "New", "Newer"] if x == "Wagelist No." else [x])], None, 18)])
def test_a_value_never_moves_to_its_neighbours_field(spark, change, status, credited):
    headers = change(R.LEADING_HEADERS + ["1", "2"] + R.TRAILING_HEADERS)
    at = spark.createDataFrame([(headers,)], "h array<string>").select(R._trailing_index(F.col("h"), F.lit(2)).alias("at")).first()["at"]
    fields = dict(zip(R.TRAILING_FIELDS, at))
    assert (fields["status"], fields["ac_credited_date"]) == (status, credited)
