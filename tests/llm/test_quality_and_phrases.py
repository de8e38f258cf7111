"""Quality rules, filter audits and phrase mining against plain references, on rows made up for the tests."""

import base64
import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from measureqc.llm import filter_audit, phrases, quality_rules, queries


def prose(n, seed, vocabulary=400):
    draw = random.Random(seed)
    table = ["".join(draw.choices("etaoinshrdlucmfwyp", k=draw.randint(2, 9))) for _ in range(vocabulary)]
    return " ".join(draw.choices(table, k=n))


ODD_TEXTS = {
    1: prose(500, 1), 2: "", 3: None, 4: "one two", 5: "é\xa0ß 🙂 $5 # <b>\n\nsame line\nsame line \nsame line\n \n",
    6: prose(100, 2) + "\n" + " ".join(["again and again"] * 200), 7: "Buy now " * 300, 8: prose(9000, 3),
    9: base64.b64encode(random.Random(4).randbytes(6000)).decode().replace("a", " "), 10: prose(500, 1), 11: "a b c d e f g h a b c d e f g h",
    12: prose(1500, 5) + " " + "na " * 4000, 13: "AB\x0bcd\x1cef\tgh",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables with nulls, repeated rows and columns that the jobs don't know."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "en" if k % 2 else None, None if k == 4 else f"s{k % 2}", "x") for k, t in ODD_TEXTS.items()]
    rows.append(rows[0])
    docs = spark.createDataFrame([*rows, (None, ODD_TEXTS[1], "fr", "s1", "x")], "doc_id long, text string, lang string, source string, part string")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(1, 1, 0), (1, 1, 0), (5, 0, 1), (6, None, 1), (None, 1, 1), (8, 1, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts_and_verdicts(spark, folder, empty_folder):
    found = {r.doc_id: r for r in queries.judge_quality(spark, folder).where("doc_id is not null").collect()}
    for k, text in ODD_TEXTS.items():
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        runs = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) for j in range(8) if runs[tuple(words[i : i + 8])] > 1}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[k])[1:6] == want, k
        assert found[k].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert {k for k, r in found.items() if r.kept} == {1, 8, 10}
    assert not found[9].base_failed  # random characters: only compression tells
    assert queries.judge_quality(spark, empty_folder).count() == 0


def test_repeated_runs_of_any_width():
    for size in (1, 3, 8):
        for seed in range(20):
            words = [bytes([c]) for c in random.Random(seed).choices(b"ab", k=seed * 2)]
            runs = collections.Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
            want = {i + j for i in range(len(words) - size + 1) for j in range(size) if runs[tuple(words[i : i + size])] > 1}
            assert quality_rules.repeated_words(words, size) == len(want)


def test_filter_orders_against_applying_them_one_by_one(spark, folder, empty_folder):
    rows = [(r.doc_id, r.text or "", r.source or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    good, toxic = {1, 8}, {5, 6, 8}
    fails = []
    for k, text, _ in rows:
        words = WORD.findall(text)
        fails.append({f for f, hit in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": k is not None and any(j is not None and j < k and text == other for j, other, _ in rows)}.items() if hit})
    want, everywhere = {}, collections.Counter()
    for part in {r[2] for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [i for i, r in enumerate(rows) if r[2] == part]
            members = left
            for step, f in enumerate(order, 1):
                out = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                everywhere[part, f] += len(out)
                want[part, order, step] = (
                    len(left), len(out), sum(f in fails[i] for i in members) - len(out), sum(fails[i] == {f} for i in members),
                    sum(rows[i][0] in good for i in out), sum(rows[i][0] in toxic for i in out))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in queries.audit_filter_orders(spark, folder).collect()}
    assert found == {k: (*v, everywhere[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert queries.audit_filter_orders(spark, empty_folder).count() == 0


def test_wide_counters_do_not_overflow(spark):
    row = spark.createDataFrame([(True, None)], "a boolean, p string")
    one = filter_audit.audit_interactions(row, F.col("p"), {"A": F.col("a"), "B": F.lit(None).cast("boolean")}, {}).collect()
    assert [(r.part, r.filter_order, r.step, r.kept, r.removed, r.redundant) for r in sorted(one)] == [
        ("", "AB", 1, 0, 1, 0), ("", "AB", 2, 0, 0, 0), ("", "BA", 1, 1, 0, 0), ("", "BA", 2, 0, 1, 0)]
    most = (1 << 63) - 1
    total = sum(filter_audit.packed_outcomes(2)[m] * n for m, n in ((0, most // 2), (3, most - most // 2)))
    assert int.from_bytes(total.to_bytes(8 * 5, "little")[-8:], "little") == most
    with pytest.raises(ValueError):
        filter_audit.audit_interactions(row, F.col("p"), {}, {})


def plain_phrases(rows, limit, least):
    total, f = collections.Counter(), collections.defaultdict(collections.Counter)
    for lang, text in rows:
        lang = lang or "und"
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        kept = []
        candidates = {p: a for p, a in count.items() if a >= least and " " in p}
        for p, a in candidates.items():
            words = p.split(" ")
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (x * y), k) for k, (x, y) in enumerate(cuts))
            longer = [b for q, b in candidates.items() if q != p and f" {p} " in f" {q} "]
            if not any(100 * b >= 50 * a for b in longer):
                kept.append((-score, -a, p.encode(), p, a, *cuts[k]))
        out += [(lang, i, p, a, x, y, total[lang], -s) for i, (s, _, _, p, a, x, y) in enumerate(sorted(kept)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize(("limit", "least"), [(3, 2), (20, 2), (100000, 3)])
def test_strongest_phrases(spark, limit, least):
    draw = random.Random(limit)
    rows = [(lang, prose(draw.randint(0, 150), k % 5, 25).replace("t", draw.choice("t.T")).replace("e", draw.choice(["e", "\xa0", "é"])))
            for k in range(60) for lang in ("en", "fr")]
    rows += [(None, "x y z " * 9), ("und", "x y, z\tx\x1fy"), ("en", None), ("it", ""), ("en", "new york city " * 30), ("en", "..")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = sorted(tuple(r) for r in phrases.strongest_phrases(docs, limit, least).collect())
    assert found == plain_phrases(rows, limit, least)
    assert phrases.strongest_phrases(docs.limit(0), limit, least).count() == 0
