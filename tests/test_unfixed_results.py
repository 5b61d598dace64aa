"""Jobs whose output is approximate, random or partly free, checked by bounds and brute force."""

from __future__ import annotations

import csv
import math
import re
from collections import Counter

import pytest

from kestrel.plans import animals, retail, text
from tests.compare import duck_rows

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
DATE = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$")


def _valid_date(text: str) -> bool:
    import datetime as dt

    m = DATE.match(text)
    if not m:
        return False
    mo, d, y, h, mi = map(int, m.groups())
    try:
        dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return False
    return True


def _csv_verdicts(rows):
    """Brute-force validation of landed CSV lines with Python's csv module."""
    out = {}
    for file_name, line_no, line in rows:
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip(" \t") == "" or line == HEADER:
            continue
        fields = next(csv.reader([line]))
        ok = len(fields) == 8
        if ok:
            qty, date, price, cust = fields[3], fields[4], fields[5], fields[6]
            ok = bool(re.fullmatch(r"[+-]?[0-9]+", qty)) and -(2**31) <= int(qty) < 2**31
            ok = ok and bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", price))
            ok = ok and _valid_date(date)
            ok = ok and (cust == "" or bool(re.fullmatch(r"[+-]?[0-9]{1,18}(\.0*)?", cust)))
        customer = None
        if ok and fields[6] != "":
            customer = int(re.sub(r"\.0*$", "", fields[6]))
        out[(file_name, line_no)] = (ok, customer)
    return out


def test_customer_union_counts(spark, sf001):
    rows = duck_rows(sf001, "SELECT file_name, line_no, line FROM retail_csv_lines")
    csv_counts = Counter(c for ok, c in _csv_verdicts(rows).values() if ok and c is not None)
    typed = dict(duck_rows(sf001, "SELECT customer_id, count(*) FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY 1"))
    got = {r["customer_id"]: (r["rows_typed"], r["rows_csv"]) for r in retail.customer_union(spark, sf001).collect()}
    assert set(got) == set(typed) | set(csv_counts)
    assert all(got[c] == (typed.get(c, 0), csv_counts.get(c, 0)) for c in got)


def test_approx_distinct_customers_within_bound(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duck_rows(sf001, retail.APPROX_DISTINCT_CUSTOMERS_SQL)}
    got = {(r["country"], r["month"]): r["customers"] for r in retail.approx_distinct_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n


def test_quantiles_are_present_values_near_the_rank(spark, sf001):
    data = {}
    for country, q in duck_rows(sf001, "SELECT country, quantity FROM retail_lines"):
        data.setdefault(country, []).append(q)
    for r in retail.quantity_quantiles(spark, sf001).collect():
        values = sorted(data[r["country"]])
        n = len(values)
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            v = r[col]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_words_match_exact_counts(spark, sf001):
    exact = dict(duck_rows(sf001, text.WORD_COUNT_NORMALIZED_SQL))
    exact.pop("", None)
    kth = sorted(exact.values(), reverse=True)[49]
    got = {r["word"]: r["count"] for r in text.top_words(spark, sf001).collect()}
    assert len(got) == 50
    assert all(exact[w] == c for w, c in got.items())
    assert all(w in got for w, c in exact.items() if c > kth)


def test_animal_age_ranks(spark, sf001):
    want = {
        r[0]: (r[1], r[2])
        for r in duck_rows(
            sf001,
            f"""WITH {animals.DUCK_ANIMALS}
            SELECT line_no, CAST(rank() OVER w AS INTEGER), CAST(dense_rank() OVER w AS INTEGER)
            FROM animals WHERE age IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY age DESC)""",
        )
    }
    rows = animals.age_ranks(spark, sf001).collect()
    assert {r["line_no"]: (r["age_rank"], r["dense_rank"]) for r in rows} == want
    by_species = {}
    for r in rows:
        by_species.setdefault(r["name"], []).append((r["row_number"], r["age"]))
    for items in by_species.values():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        assert [a for _, a in items] == sorted((a for _, a in items), reverse=True)


def test_sorted_by_value_is_ordered(spark, sf001):
    rows = retail.sorted_by_value(spark, sf001).select("value", "invoice_no", "stock_code").collect()
    keys = [(-r["value"], r["invoice_no"], r["stock_code"]) for r in rows]
    assert len(rows) == duck_rows(sf001, "SELECT count(*) FROM retail_lines")[0][0]
    assert keys == sorted(keys)
