"""Refund matches, valuable itemsets, sequences, similar texts, price changes and communities against plain Python.

All lines, prices and graphs are made up by the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from basketlab.operators import matching, refunds, reports, sales, sequences, similar, valuable
from basketlab.operators.communities import communities
from basketlab.operators.demand import demand_forecast
from basketlab.operators.influence import influence
from basketlab.sources.tables import INVOICE_COLUMNS
from basketlab.streaming import loads

SCHEMA = "invoice_no string, stock_code string, description string, quantity int, invoice_date_ws string, customer_id bigint"


def made_up_lines(count: int, seed: int) -> list[tuple]:
    """Lines of few customers and products, so that they often meet; some are repeated, undated or anonymous."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        code, day = rng.choice("aaaabc"), f"1/{rng.randrange(1, 20)}/2022"
        quantity = rng.choice([None, 0, -9, -3, -2, -1, 1, 2, 3, 8])
        rows.append((f"{rng.randrange(60)}", code, code.upper(), quantity, rng.choice([day] * 9 + [None, "2022-01-01", "2/30/2022"]), rng.choice([None, 1, 1, 2, 3])))
    return rows + rng.sample(rows, count // 9)


def day_of(text: str | None) -> dt.date | None:
    try:
        return dt.datetime.strptime(text or "", "%m/%d/%Y").date()
    except ValueError:
        return None


def ledger(rows: list[tuple]) -> Counter:
    """Serve every refunded unit from the customer's purchases one by one."""
    bought, returned = defaultdict(Counter), defaultdict(Counter)
    for invoice, code, _, quantity, text, customer in set(rows):
        if customer is not None and quantity and day_of(text):
            side = bought if quantity > 0 else returned
            side[customer, code][day_of(text), invoice] += abs(quantity)
    found = Counter()
    for key, refunded in returned.items():
        free = Counter(bought[key])
        for (day, invoice), units in sorted(refunded.items()):
            for _ in range(units):
                source = next((p for p in sorted(free) if free[p] and p[0] <= day), None)
                if source:
                    free[source] -= 1
                found[(*key, invoice, day, *((source[1], source[0]) if source else (None, None)))] += 1
    return found


@pytest.mark.parametrize("seed", range(3))
def test_refunds_take_the_first_free_units(spark, seed):
    rows = made_up_lines(500, seed)
    got = refunds.refund_matches(spark.createDataFrame(rows, SCHEMA)).collect()
    want = ledger(rows)
    assert len(got) == len(want) and {tuple(r)[:6]: r["units"] for r in got} == want
    assert any(k[4] is None for k in want) and any(k[4] for k in want)


def test_no_lines_give_no_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert refunds.refund_matches(none).count() == 0
    assert sequences.purchase_sequences(none, 0.1).count() == 0
    assert similar.similar_texts(none, "description", "stock_code", 0.6).count() == 0
    assert sales.price_effects(none, spark.createDataFrame([("a", dt.date(2022, 1, 1), 5)], "stock_code string, valid_from date, price_pence bigint")).count() == 0
    assert valuable.valuable_itemsets(spark.createDataFrame([], "basket string, item string, pence bigint"), 0.1).count() == 0
    assert demand_forecast(none)[0].count() == 0
    assert influence(spark.createDataFrame([], "src string, dst string, weight bigint")).count() == 0
    assert communities(spark.createDataFrame([], "src string, dst string, weight bigint")).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.02, 0.2])
def test_valuable_itemsets_equal_all_subsets_tried(spark, share):
    rng = random.Random(4)
    baskets = [{i: rng.choice([1, 5, 90]) for i in rng.sample("abcdefg", rng.randrange(1, 6))} for _ in range(60)] + [{"y": 10**12, "z": 1}] * 2
    least = share * sum(sum(b.values()) for b in baskets)
    freq, value = Counter(), Counter()
    for basket in baskets:
        for size in range(2, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                freq[items] += 1
                value[items] += sum(basket[i] for i in items)
    want = {(i, freq[i], value[i]) for i in freq if freq[i] >= 2 and value[i] >= least}
    amounts = [(n, i, p) for n, b in enumerate(baskets) for i, p in b.items()]
    got = valuable.valuable_itemsets(spark.createDataFrame(amounts, "basket int, item string, pence bigint"), share).collect()
    assert len(got) == len(want) and {(tuple(r["items"]), r["freq"], r["value_pence"]) for r in got} == want


def test_sequences_equal_all_patterns_tried(spark):
    rng = random.Random(5)
    rows = [(f"{i}", rng.choice("aabcd"), None, rng.choice([1, 2, 2, -1]), f"3/{rng.randrange(1, 7)}/2022", rng.randrange(12)) for i in range(240)]
    visits = defaultdict(lambda: defaultdict(set))
    for _, code, _, quantity, text, customer in rows:
        if quantity > 0:
            visits[customer][day_of(text)].add(code)
    followers = Counter()
    for days in visits.values():
        found = {()}
        for day in sorted(days):
            found |= {s + (code,) for s in found for code in days[day]}
        followers.update(s for s in found if len(s) > 1)
    want = {s: n for s, n in followers.items() if n >= max(2, 0.3 * len(visits))}
    got = sequences.purchase_sequences(spark.createDataFrame(rows + rows[:20], SCHEMA), 0.3).collect()
    assert {tuple(r["codes"]): r["customers"] for r in got} == want and len(got) == len(want)
    assert max(map(len, want)) > 3


def test_similar_texts_equal_all_pairs_tried(spark):
    rng = random.Random(6)
    names = ["RED  ENAMEL MUG", "red enamel mug ", "RED ENAMEL MUGS", "BLUE ENAMEL MUG", "", " ", None, "ab", "AB\n", "abc", "é😀x", "É😀x y"]
    names += ["".join(rng.choice("ab ") for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    rows = [(rng.choice(names), rng.choice("123")) for _ in range(400)]
    lines, codes = Counter(), defaultdict(set)
    for name, code in rows:
        text = " ".join((name or "").lower().split())
        if text:
            lines[text] += 1
            codes[text].add(code)
    want = {}
    for a, b in combinations(sorted(lines), 2):
        x, y = ({t[i : i + 3] for i in range(max(1, len(t) - 2))} for t in (a, b))
        if len(x & y) / len(x | y) >= 0.6:
            want[a, b] = (len(x & y) / len(x | y), lines[a], lines[b], len(codes[a] & codes[b]))
    got = similar.similar_texts(spark.createDataFrame(rows, "name string, code string"), "name", "code", 0.6).collect()
    assert len(got) == len(want) > 5 and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_price_changes_equal_a_count_day_by_day(spark):
    rng = random.Random(7)
    rows, start = made_up_lines(300, 8), dt.date(2021, 12, 20)
    prices = [(rng.choice("abcd"), start + dt.timedelta(rng.randrange(40)), rng.choice([None, 0, 5, 5, 7])) for _ in range(60)]
    sold, known = Counter(), defaultdict(dict)
    for _, code, _, quantity, text, _ in set(rows):
        if (quantity or 0) > 0 and day_of(text):
            sold[code, day_of(text)] += quantity
    for code, day, price in prices:
        if price is not None:
            known[code][day] = max(price, known[code].get(day, 0))
    first, last = min(d for _, d in sold), max(d for _, d in sold)
    want = set()
    for code, changes in known.items():
        spells = []
        for day in (first + dt.timedelta(i) for i in range((last - first).days + 1)):
            held = [d for d in changes if d <= day]
            if held:
                price = changes[max(held)]
                if not spells or spells[-1][1] != price:
                    spells.append([day, price, 0, 0])
                spells[-1][2] += 1
                spells[-1][3] += sold[code, day]
        for (_, p, n, u), (day, q, m, v) in zip(spells, spells[1:]):
            want.add((code, day, p, q, n, m, u, v, round(v / m / (u / n), 9) if u else None))
    table = spark.createDataFrame(prices * 2, "stock_code string, valid_from date, price_pence bigint")
    got = sales.price_effects(spark.createDataFrame(rows, SCHEMA), table).collect()
    assert {(*tuple(r)[:8], r[8] and round(r[8], 9)) for r in got} == want and len(got) == len(want) > 3


def modularity(edges: list[tuple], group: dict) -> float:
    total, inside, degree = sum(w for *_, w in edges), 0, Counter()
    for a, b, w in edges:
        degree[group[a]] += w
        degree[group[b]] += w
        inside += w * (group[a] == group[b])
    return inside / total - sum((d / 2 / total) ** 2 for d in degree.values())


def greedy(edges: list[tuple]) -> dict:
    """Always merge the two groups whose merger raises modularity most."""
    group = {v: v for a, b, _ in edges for v in (a, b)}
    while True:
        now, best = modularity(edges, group), (1e-12, None)
        for a, b in {tuple(sorted((group[a], group[b]))) for a, b, _ in edges if group[a] != group[b]}:
            best = max(best, (modularity(edges, {v: a if g == b else g for v, g in group.items()}) - now, (a, b)), key=lambda t: t[0])
        if not best[1]:
            return group
        group = {v: best[1][0] if g == best[1][1] else g for v, g in group.items()}


@pytest.mark.parametrize("hub", [0, 0.4])
def test_communities_are_as_good_as_greedy_merging_and_linked(spark, hub):
    rng, weights = random.Random(9), {}
    for _ in range(110):
        a = 0 if rng.random() < hub else rng.randrange(50)
        b = a // 10 * 10 + rng.randrange(10) if rng.random() < 0.7 else rng.randrange(50)
        if a != b:
            weights[min(a, b), max(a, b)] = rng.randrange(1, 40)
    edges = [(f"v{a:02}", f"v{b:02}", w) for (a, b), w in weights.items()]
    got = communities(spark.createDataFrame(edges, "src string, dst string, weight bigint")).collect()
    group = {r["item"]: r["community"] for r in got}
    assert len(got) == len({v for e in edges for v in e[:2]})
    assert modularity(edges, group) >= 0.95 * modularity(edges, greedy(edges))
    sizes = Counter(group.values())
    for r in got:
        assert r["community_size"] == sizes[r["community"]] and r["community"] == min(i for i, g in group.items() if g == r["community"])
    for name in sizes:
        reached, todo = set(), [name]
        while todo:
            v = todo.pop()
            reached.add(v)
            todo += [u for a, b, _ in edges for u in ((b,) if a == v else (a,) if b == v else ()) if group[u] == name and u not in reached]
        assert len(reached) == sizes[name]


@pytest.mark.parametrize("shared_edges", [0, 1000])
def test_influence_equals_the_solved_equations(spark, shared_edges):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "d", 7), ("d", "a", 2), ("d", "e", 1), ("x", "y", 5)]
    names = sorted({v for e in edges for v in e[:2]})
    steps = np.zeros((7, 7))
    for a, b, w in edges:
        steps[names.index(a), names.index(b)] = steps[names.index(b), names.index(a)] = w
    steps /= steps.sum(1, keepdims=True)
    want = 0.15 * np.linalg.inv(np.eye(7) - 0.85 * steps)
    got = influence(spark.createDataFrame(edges, "src string, dst string, weight bigint"), shared_edges=shared_edges).collect()
    assert len(got) == (want > 0).sum() == 29
    for r in got:
        assert r["score"] == pytest.approx(want[names.index(r["source"]), names.index(r["item"])], rel=2e-3)


def test_forecast_follows_the_level_and_the_season(spark):
    rng, start = random.Random(3), dt.date(2021, 1, 4)
    rows = []
    for week in range(130):
        # Made-up sales that double every winter.
        season = 2 if week % 52 < 26 else 1
        for code, level in (("a", 40), ("b", 400)):
            day = start + dt.timedelta(7 * week + rng.randrange(7))
            rows.append((f"{week}{code}", code, None, season * level + rng.randrange(level // 4), f"{day.month}/{day.day}/{day.year}", None))
    rows.append(("1", "new", None, 5, rows[-1][4], None))
    found, errors = demand_forecast(spark.createDataFrame(rows + rows[:9], SCHEMA))
    got = found.toPandas()
    assert len(got) == 3 * 26 and got["forecast"].notna().all() and (got["forecast"] >= 0).all()
    assert got["week"].min() == start + dt.timedelta(7 * 117) and got["units"].isna().sum() == 39
    sold = {(r[1], start + dt.timedelta(7 * i)): r[3] for i in range(130) for r in rows[2 * i : 2 * i + 2]}
    for r in got.itertuples():
        if r.stock_code != "new":
            assert r.last_year == sold[r.stock_code, r.week - dt.timedelta(364)]
            assert abs(r.forecast - r.last_year) < 0.35 * r.last_year
    assert {r["method"] for r in errors.collect()} == {"forecast", "last_year"}


def tables_written(monkeypatch, module) -> list[tuple[str, list[str]]]:
    """Name and columns of every intermediate table that the module writes from now on."""
    written, write = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, name="stage": written.append((name, df.columns)) or write(df, name))
    return written


def test_customers_are_never_stored_with_the_codes_they_follow(spark, monkeypatch):
    written = tables_written(monkeypatch, sequences)
    rows = [(f"{c}{d}", code, None, 1, f"3/{d}/2022", c) for c in range(3) for d in range(1, 7) for code in "ab"]
    assert sequences.purchase_sequences(spark.createDataFrame(rows, SCHEMA), 0.5).count() == sum(2**n for n in range(2, 7))
    assert written and not [name for name, columns in written if {"customer_id", "codes"} <= set(columns)]


def test_more_lines_get_more_tasks_when_repeats_are_removed(spark):
    lines = spark.range(9).selectExpr("id % 3 as id")
    distinct = reports.dedupe_lines(lines, 20 * reports.ROWS_PER_TASK)
    assert distinct.rdd.getNumPartitions() == 21 and distinct.count() == 3


def test_loads_deal_out_lines_by_their_number(spark, monkeypatch, tmp_out):
    counts, dedupe = [], reports.dedupe_lines
    monkeypatch.setattr(loads, "dedupe_lines", lambda lines, count: counts.append(count) or dedupe(lines, count), raising=False)
    row = ("1", "a", "A", 1, "1/2/2022 9:00", "1/2/2022", None, None)
    days = [dt.datetime(2022, 1, day, 12) for day in (2, 2, 3)]
    kinds = "string string string int string string bigint string timestamp".split()
    lines = spark.createDataFrame([(*row, day) for day in days], ", ".join(map(" ".join, zip(INVOICE_COLUMNS, kinds))))
    assert loads.apply_loads(lines, f"{tmp_out}/table", f"{tmp_out}/registry") == 2 and counts == [3]


def test_few_itemsets_are_sent_to_the_baskets(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"])], "basket int, items array<string>")
    found = matching.baskets_holding(baskets, spark.createDataFrame([(["a", "b"],), (["b"],)], "itemset array<string>"))
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["basket"], r["itemset"]) for r in found.collect()) == [(1, ["a", "b"]), (1, ["b"]), (2, ["b"])]


def test_first_occurrences_are_written_before_they_are_extended(spark, monkeypatch):
    written = tables_written(monkeypatch, valuable)
    amounts = spark.createDataFrame([(b, i, 5) for b in range(3) for i in "ab"], "basket int, item string, pence bigint")
    assert valuable.valuable_itemsets(amounts, 0.1).count() == 1
    names = [name for name, _ in written]
    assert names.index("occurrences") < names.index("valuable_sets")
