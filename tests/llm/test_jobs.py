"""The jobs over a folder of tables against plain references. The texts are made up for the tests."""

import collections
import hashlib
import random
import re
from zlib import crc32

import pytest

from measureqc.llm import queries


def words(n, seed):
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + draw.choice("klmnopqrst") * draw.randint(1, 3) for _ in range(n)]


SHARED = "é" * 230  # 460 bytes
TEXTS = {
    1: "start " + SHARED + " one", 2: "x" + SHARED + " two", 3: None, 4: "", 5: "One two", 6: "one TWO", 7: " ".join(words(200, 1)),
    8: " ".join(words(200, 1)[:-2]), 9: "É one", 10: "é one", 11: "z" * 401, 12: "z" * 399,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3).write.parquet(f"{root}/documents.parquet")
    return root


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_repeated_passages(spark, folder):
    data = {k: (t or "").encode() for k, t in TEXTS.items()}
    seen = collections.Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    for row in queries.remove_repeated_passages(spark, folder).collect():
        d = data[row.doc_id]
        gone = {i + j for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for j in range(400)}
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert row[1:] == (len(d), len(gone), spans, digest(kept), kept.decode(errors="replace"))


def test_exact_groups(spark, folder):
    groups = collections.defaultdict(list)
    for k, t in TEXTS.items():
        groups[folded(t)].append(k)
    want = {(k, max(g), len(g), k == max(g), digest(t.encode())) for t, g in groups.items() for k in g}
    assert set(map(tuple, queries.group_exact_copies(spark, folder).collect())) == want


def test_near_groups(spark, folder):
    sets = {}
    for k, t in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", folded(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    linked = lambda a, b: a == b or (sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    want = {(k, len(s), min(j for j in sets if linked(k, j))) for k, s in sets.items()}
    assert set(map(tuple, queries.cluster_near_copies(spark, folder).collect())) == want


def test_held_out_split_and_base_scores(spark, folder):
    import math

    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", folded(t)), None] for k, t in TEXTS.items()}
    training = {k: crc32(str(k).encode()) % 10 != 0 for k in TEXTS}
    count = collections.Counter(w for k, ws in tokens.items() if training[k] for w in ws)
    total = sum(count.values())
    for row in queries.score_documents(spark, folder).collect():
        ws = tokens[row.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws)
        assert row[1:5] == (not training[row.doc_id], len(ws), sum(count[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(base)


def test_near_groups_of_large_ids(spark):
    from measureqc.llm.jaccard_join import near_copies

    top, text = (1 << 63) - 1, " ".join(words(60, 2))
    rows = [(top, text), (top - 5, text + " more"), (None, text.upper()), (-7, "alone"), (top - 1, "other"), (None, "other"), (None, None)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (top, top - 5), (top - 5, top - 5), (None, top - 5), (-7, -7), (top - 1, top - 1), (None, top - 1), (None, None)]))
