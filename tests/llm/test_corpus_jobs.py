"""Whole corpus jobs against plain Python, on small tables written by the test, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from basketlab.llm import corpus, filter_audit, languages, merkle

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def made_up_documents(count: int, seed: int = 3) -> list[tuple]:
    """Made-up documents: NULL and blank texts, copies, symbols, capitals, line breaks and one source with most rows."""
    rng = random.Random(seed)
    words = ["stone", "river", "Über", "señor", "A&B", "LOUD", "日本", "12", "tree\nhouse", "end."]
    texts = [None, "", " \n\t", "one", "same text\nfor many"] + [
        " ".join(rng.choice(words[: rng.choice([2, 10])]) + str(rng.randrange(rng.choice([3, 900]))) for _ in range(rng.choice([4, 150])))
        for _ in range(count // 2)
    ]
    sources = [None, "", "a", "ä", "big", "big", "big", "big", "z"]
    rows = [(i * 3 - 5, rng.choice(texts), rng.choice([None, "", "en", "de"]), rng.choice(sources), rng.choice([None, i])) for i in range(count)]
    rows.append((10**9, "alone", "fr", "only one row", 5))
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder with made-up documents and labels, and the documents' rows."""
    folder, rows = str(tmp_path_factory.mktemp("corpus")), made_up_documents(900)
    spark.createDataFrame(rows, DOC_SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = {r[0]: (r[0] % 2, int(r[0] % 7 == 0)) for r in rows if r[0] % 5}
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, labels


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def prove(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of one tree and, for every leaf, its siblings before and after it on each level."""
    paths, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for leaf, place in enumerate(places):
            run = place // 3 * 3
            paths[leaf].append(("".join(hashes[run:place]), "".join(hashes[place + 1 : run + 3])))
            places[leaf] = place // 3
        hashes = [sha(*hashes[i : i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0], paths


def expected_proofs(rows: list[tuple]) -> dict:
    def leaf(row: tuple, text: str | None) -> str:
        doc_id, _, lang, source, n_chars = row
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[3] == s) if s is not None else sorted((r for r in rows if r[3] is None), key=lambda r: r[0]) for s in sources]
    trees = [prove([leaf(r, r[1]) for r in sorted(g, key=lambda r: r[0])]) for g in groups]
    root, tops = prove([t[0] for t in trees])
    found = {}
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(sorted(group, key=lambda r: r[0]), paths):
            changed = row[1] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
            folded = leaf(row, row[1].replace("\n", "") if changed else row[1])
            for left, right in path + top:
                folded = sha(left, folded, right)
            siblings = sha(*[s for step in path + top for s in step])
            found[row[0]] = (leaf(row, row[1]), subroot, root, siblings, folded, folded == root)
    return found


def test_proofs_of_all_documents(spark, tables):
    folder, rows, _ = tables
    got = {r[0]: tuple(r)[1:] for r in corpus.document_proofs(spark, folder).collect()}
    assert got == expected_proofs(rows)
    assert 0 < sum(v[-1] for v in got.values()) < len(got)


@pytest.mark.parametrize("groups", [["a"], ["a", None], [f"g{i}" for i in range(800)]])
def test_trees_of_one_row_and_of_many_groups(spark, groups):
    rows = spark.createDataFrame([(None, g, sha(str(g)), None) for g in groups], "id bigint, group string, hash string, changed string")
    got = merkle.prove_rows(rows, "id", "group").collect()
    root = prove([sha(str(g)) for g in sorted(groups, key=lambda g: (g is not None, g or ""))])[0]
    assert len(got) == len(groups) and {(r["root"], r["folded_root"], r["verified"]) for r in got} == {(root, root, True)}


def test_repeated_rows_and_an_empty_table_have_proofs(spark):
    schema = "id bigint, group string, hash string, changed string, row string"
    rows = spark.createDataFrame([(1, "g", sha("x"), sha("y"), "kept out")] * 2 + [(2, "g", sha("z"), None, "")], schema)
    got = merkle.prove_rows(rows, "id", "group")
    assert sorted(r["verified"] for r in got.collect()) == [False, False, True]
    assert merkle.prove_rows(rows.where("false"), "id", "group").count() == 0


def failed_filters(row: tuple, seen: dict) -> str:
    text = row[1] or ""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": row[0] > seen[text],
    }
    return "".join(f for f, failed in checks.items() if failed)


def test_filters_in_all_orders(spark, tables):
    folder, rows, labels = tables
    seen: dict[str, int] = {}
    for r in rows:
        seen[r[1] or ""] = min(r[0], seen.get(r[1] or "", r[0]))
    marked = [(r[2] or "", failed_filters(r, seen), *labels.get(r[0], (0, 0))) for r in rows]
    assert len({m[1] for m in marked}) > 8
    want = {}
    for part in {m[0] for m in marked}:
        own = [m for m in marked if m[0] == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                out = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                total[f] += len(out)
                fails = sum(f in m[1] for m in own)
                want[part, order, step] = [len(left), len(out), fails - len(out), sum(m[1] == f for m in own), sum(m[2] for m in out), sum(m[3] for m in out)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in corpus.filter_orders(spark, folder).collect()}
    assert got == want


def test_audit_of_two_filters_and_of_nothing(spark):
    rows = spark.createDataFrame([("x", True, None, 2), ("x", True, True, 3), (None, False, False, 1)], "p string, F boolean, G boolean, n int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(rows, ["F", "G"], "p", "n", []).collect()}
    assert got["x", "FG", 1] == (0, 5, 0, 2, 7) and got["x", "GF", 2] == (0, 2, 3, 2, 7) and got[None, "GF", 2] == (1, 0, 0, 0, 0)
    assert filter_audit.audit(rows.where("false"), ["F", "G"], "p", "n", []).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    got = corpus.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    unseen = got[got["held_out"]]
    assert len(unseen) > 100 and (unseen["lang"] == unseen["lang_pred"]).mean() > 0.98 and got["score"].between(0, 1).all()


def test_languages_of_odd_texts(spark):
    # Two made-up languages.
    known = [(i, "zaza zuzu zaz", "zz") for i in range(20)] + [(99, None, "zz"), (98, "text", None)] + [(i, "Momo mimi mom", "mm") for i in range(20, 50)]
    docs = spark.createDataFrame(known, "doc_id bigint, text string, lang string")
    model = languages.train(docs)
    assert model.languages == ["mm", "zz"]
    texts = [(1, None), (2, ""), (3, "123 !?"), (4, "ZUZU"), (5, "mo\nmi"), (None, "zaz " * 200_000), (5, "mo\nmi")]
    odd = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id bigint, text string, id string, score int")
    got = sorted(((r[0] or 0, r[1]) for r in languages.identify(odd, model).collect()))
    assert got == [(0, "zz"), (1, "und"), (2, "und"), (3, "und"), (4, "zz"), (5, "mm"), (5, "mm")]
    nothing = languages.train(docs.where("false"))
    assert {(r[1], r[2]) for r in languages.identify(odd, nothing).collect()} == {("und", 0.0)}
    assert languages.identify(odd.where("false"), model).count() == 0


def test_language_probability_equals_the_formula(monkeypatch):
    rng = np.random.default_rng(2)
    model = languages.LanguageModel(["a", "b", "c"], np.log([0.5, 0.3, 0.2]), rng.normal(-9, 0.3, (languages.BUCKETS, 3)).astype(np.float32))
    text = "Some words, some more"
    log_odds = model.prior.copy()
    for word in text.lower().split():
        for _, buckets in languages.word_ngrams(pa.array([word])):
            log_odds += model.weights[buckets].sum(0, dtype=float) / len(languages.NGRAMS)
    share = np.exp(log_odds) / np.exp(log_odds).sum()
    for cells in (1, languages.BLOCK_CELLS):
        monkeypatch.setattr(languages, "BLOCK_CELLS", cells)
        (found, _), score = languages.predict(model, pa.array([text, ""]))
        assert found == model.languages[share.argmax()] and abs(score[0] - share.max()) < 1e-9
