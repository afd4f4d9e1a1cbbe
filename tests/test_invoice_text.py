"""The CSV export parser agrees with a plain character-by-character parser."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from basketlab.sources.invoice_text import INVOICE_TEXT_HEADER, parse_invoice_text

INT_RANGE = (-(2**31), 2**31 - 1)
BIGINT_RANGE = (-(2**63), 2**63 - 1)


def split_record(line: str):
    """Fields of one CSV record, or None when quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append("")
            return fields


def whole(text, lo_hi):
    t = text.lstrip("+-")
    if not t.isdigit() or not t.isascii():
        return False
    return lo_hi[0] <= int(text) <= lo_hi[1]


def reference_parse(values):
    rows, rejects = [], []
    for v in values:
        line = v[:-1] if v.endswith("\r") else v
        line = line.strip(" \t\r\n")
        if line == "" or line == INVOICE_TEXT_HEADER:
            continue
        f = split_record(line)
        if f is None or len(f) != 8:
            rejects.append(v)
            continue
        if (f[3] and not whole(f[3], INT_RANGE)) or (f[6] and not whole(f[6], BIGINT_RANGE)):
            rejects.append(v)
            continue
        cells = [x if x != "" else None for x in f]
        cells[3] = int(cells[3]) if cells[3] is not None else None
        cells[6] = int(cells[6]) if cells[6] is not None else None
        rows.append(tuple(cells))
    return rows, rejects


# Made-up export lines for the test, covering the dirt found in real exports.
LINES = [
    INVOICE_TEXT_HEADER + "\r",
    '1,A1,"MUG, ""BLUE""",2,1/3/2022 9:00,1/3/2022,7,France',
    '2,A2,TIN "FOLK" SIGN,3,1/3/2022 9:00,1/3/2022,,Spain\r',
    " 3,A3,PLAIN,1,1/3/2022 9:00,1/3/2022,8,Italy\r  ",
    "4,A4,COMMA, SPLIT,1,1/3/2022 9:00,1/3/2022,8,Italy",
    '5,A5,"UNCLOSED,1,1/3/2022 9:00,1/3/2022,8,Italy',
    "6,A6,TRUNC,1,1/3/2022",
    "",
    "   ",
    "7,A7,BADQTY,x1,1/3/2022 9:00,1/3/2022,8,Italy",
    "8,A8,BIGQTY,99999999999,1/3/2022 9:00,1/3/2022,8,Italy",
    "9,A9,BADCUST,1,1/3/2022 9:00,1/3/2022,17850.0,Italy",
    "10,B1,,,,,,",
    INVOICE_TEXT_HEADER,
    '11,B2,"  SPACED  ",-4,1/3/2022 9:00,1/3/2022,9,"Côte d\'Ivoire"',
    '12,B3,"AFTER"JUNK,1,1/3/2022 9:00,1/3/2022,9,X',
]


def test_parser_on_made_up_lines(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    rows, rejects = parse_invoice_text(df)
    want_rows, want_rejects = reference_parse(LINES)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(want_rows, key=str)
    assert sorted(r.value for r in rejects.collect()) == sorted(want_rejects)
    reasons = {r.value: r.reason for r in rejects.collect()}
    assert reasons[LINES[4]] == "field_count"
    assert reasons[LINES[5]] == "bad_quoting"
    assert reasons[LINES[9]] == "bad_quantity"
    assert reasons[LINES[11]] == "bad_customer_id"


def test_empty_description_kept_as_item(spark):
    df = spark.createDataFrame([("10,B1,,,,,,",)], "value string")
    rows, _ = parse_invoice_text(df, empty_description_as_null=False)
    assert rows.first().description == ""


def test_parser_on_export_table(spark, sf001):
    path = f"{sf001}/invoice_text.parquet"
    values = pq.read_table(path).column("value").to_pylist()
    rows, rejects = parse_invoice_text(spark.read.parquet(path))
    want_rows, want_rejects = reference_parse(values)
    got_rows = sorted(map(tuple, rows.collect()), key=str)
    assert got_rows == sorted(want_rows, key=str)
    assert sorted(r.value for r in rejects.collect()) == sorted(want_rejects)
    skipped = sum(1 for v in values if v.strip(" \t\r\n") in ("", INVOICE_TEXT_HEADER))
    assert len(values) == len(got_rows) + len(want_rejects) + skipped


@pytest.mark.parametrize("line", ['"a""b",c', '"",x', '"""",y', "a,,b", ",", "x"])
def test_split_record_edge_cases(spark, line):
    df = spark.createDataFrame([(line + ",1,1/3/2022 9:00,1/3/2022,1,Z",)], "value string")
    rows, rejects = parse_invoice_text(df)
    want_rows, _ = reference_parse([line + ",1,1/3/2022 9:00,1/3/2022,1,Z"])
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(want_rows, key=str)


def python_levelwise(baskets, min_count):
    """Plain level-wise counting in Python: every itemset held by at least min_count baskets."""
    from collections import Counter

    level = Counter(i for b in baskets for i in b)
    frequent = {(i,): c for i, c in level.items() if c >= min_count}
    result = dict(frequent)
    k = 1
    while frequent:
        keep = {x[0] for x in frequent} if k == 1 else None
        counts = Counter()
        for b in baskets:
            items = sorted(i for i in b if keep is None or i in keep)
            prev = [s for s in frequent if set(s) <= set(items)]
            for s in prev:
                for i in items:
                    if i > s[-1]:
                        counts[s + (i,)] += 1
        frequent = {s: c for s, c in counts.items() if c >= min_count}
        result.update(frequent)
        k += 1
    return result


def test_text_export_top_itemsets_match_plain_python(spark, sf001):
    import math

    from basketlab.plans.mining import text_export_top_itemsets

    values = pq.read_table(f"{sf001}/invoice_text.parquet").column("value").to_pylist()
    rows, _ = reference_parse(values)
    baskets = {}
    for r in rows:
        items = baskets.setdefault(r[0], set())
        items.add(r[2] if r[2] is not None else "")
    sets = python_levelwise(list(baskets.values()), math.ceil(0.002 * len(baskets)))
    big = sorted(((-c, "|".join(s), s) for s, c in sets.items() if len(s) >= 3))[:20]
    want = [(i + 1, list(s), len(s), -c) for i, (c, _, s) in enumerate(big)]
    got = [tuple(r) for r in text_export_top_itemsets(spark, sf001).orderBy("rank").collect()]
    assert [tuple(w) for w in want] == got


@pytest.mark.parametrize("empty", [0, 2, 4, 7])
def test_an_empty_field_is_null_wherever_it_stands(spark, empty):
    fields = ["1", "A1", "MUG", "3", "1/3/2022 9:00", "1/3/2022", "7", "France"]
    fields[empty] = ""
    rows, rejects = parse_invoice_text(spark.createDataFrame([(",".join(fields),)], "value string"))
    got = rows.first()
    assert rejects.count() == 0
    assert [i for i, v in enumerate(got) if v is None] == [empty]
