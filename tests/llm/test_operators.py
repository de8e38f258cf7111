"""Each operator against a plain reference on small rows made up for the tests."""

import collections
import hashlib
import math
import os
import pathlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from measureqc.functions.staging import stage
from measureqc.llm import (
    backoff_model,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    pseudonyms,
    sentence_pieces,
    suffix_dedup,
    url_rules,
)

SCHEMA = "doc_id long, text string, digest string"  # the last column clashes with internal names


def words(n, seed):
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + draw.choice("klmnopqrst") * draw.randint(1, 3) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, passage = words(300, 1), " ".join(words(150, 2))
    near = base[:100] + ["changed"] + base[101:]
    return {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base).upper(), 4: " ".join(words(40, 3)) + " " + passage,
        5: passage + " " + " ".join(words(60, 4)), 6: None, 7: "", 8: "one two", 9: "ONE two", 10: "é ß 🙂 \x00 end ", 11: "ab" * 900,
        12: " ".join(words(9000, 5)), 13: "12 34 !",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "x") for k, v in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_exact_copies(docs, texts, empty):
    groups = collections.defaultdict(list)
    for k, v in texts.items():
        groups[exact_dedup.UPPER and "".join(c.lower() if c in exact_dedup.UPPER else c for c in v or "")].append(k)
    want = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs, keep="max", fan_in=2).collect()} == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_copies(docs, texts, empty):
    found = {r[0]: tuple(r[1:]) for r in jaccard_join.near_copies(docs).collect()}
    sets = {k: shingle_set(v) for k, v in texts.items()}
    linked = lambda a, b: a == b or (sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert found == {k: (len(s), min(j for j in sets if linked(k, j))) for k, s in sets.items()}
    assert jaccard_join.near_copies(empty).count() == 0


def test_near_copies_of_rows_without_or_with_repeated_ids(spark):
    a, b, c = (" ".join(words(200, seed)) for seed in (20, 21, 22))
    rows = [(7, a), (7, b), (3, b + " more"), (9, a + " more"), (None, c), (None, c + " more"), (12, c), (None, "alone"), (None, None)]
    found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(
        [(7, 3), (7, 3), (3, 3), (9, 3), (None, 12), (None, 12), (12, 12), (None, None), (None, None)], key=str)


def test_near_copies_of_documents_with_two_versions_each(spark):
    rows = []
    for k in range(12):  # documents 2k and 2k + 1 are near copies, each held in two versions
        base = " ".join(words(200, 100 + k))
        rows += [(2 * k, base), (2 * k, base + " v"), (2 * k + 1, base + " w x"), (2 * k + 1, base + " w x y")]
    found = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(k, k - k % 2) for k in range(24)}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c = (" ".join(words(200, seed)) for seed in (50, 51, 52))
    rows = [(7, a), (7, b), (3, b + " more"), (None, c), (None, c + " more"), (None, a + " more"), (8, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = {(r.doc_id, r.text) for r in kept}
    assert len(kept) == 4 and {(7, a), (3, b + " more"), (8, None)} < found
    assert found & {(None, c), (None, c + " more")}


def test_near_copies_in_long_chains_and_of_very_different_lengths(spark):
    draw = random.Random(8)
    texts = {}
    for k in range(60):  # each text changes some words of an earlier one
        base = texts[draw.randrange(k)].split() if k % 6 else words(draw.choice([6, 60, 900, 6000]), k)
        for _ in range(draw.randint(0, max(1, len(base) // 60))):
            base[draw.randrange(len(base))] = f"new{draw.random()}"
        texts[k] = " ".join(base)
    sets = {k: shingle_set(v) for k, v in texts.items()}
    lowest = {k: k for k in texts}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, two = sorted((lowest[a], lowest[b]))
                lowest = {k: one if v == two else v for k, v in lowest.items()}
    found = jaccard_join.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == lowest


def test_long_repeats(docs, texts, empty):
    data = {k: (v or "").encode() for k, v in texts.items()}
    starts = collections.Counter(d[i : i + 400] for d in data.values() for i in range(len(d) - 399))
    for row in suffix_dedup.remove_repeats(docs).collect():
        d = data[row.doc_id]
        covered = {i + j for i in range(len(d) - 399) if starts[d[i : i + 400]] > 1 for j in range(400)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(d) if i not in covered)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_copies_of_one_text_are_spread_over_buckets():
    text, suffixes = " ".join(words(150, 40)), [{"at": 10, "first": 0, "windows": 20, "gram": 5}]
    schema = pa.schema([("id", pa.int64()), ("hash", pa.int64()), ("text", pa.string()),
                        ("suffixes", pa.list_(pa.struct([(c, pa.int64()) for c in ("at", "first", "windows", "gram")])))])
    batches = [pa.RecordBatch.from_pylist([{"id": 50 * b + k, "hash": 1, "text": text, "suffixes": suffixes} for k in range(50)], schema)
               for b in range(40)]
    rows = [r for batch in suffix_dedup._run_writer(400, 16)(iter(batches)) for r in batch.to_pylist()]
    merged, spans = ([r for r in rows if (r["tail"] is None) == only] for only in (False, True))
    assert {r["bucket"] for r in merged} == {5} and sum(len(r["doc"]) for r in merged) == 40
    held = collections.Counter()
    for r in spans:
        held[r["bucket"]] += len(r["doc"])
    assert 5 not in held and sum(held.values()) == 2000 and max(held.values()) <= 500


def test_runs_merge_in_order_with_shared_prefixes():
    draw = random.Random(3)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(0, 9))) for _ in range(draw.randint(0, 12))) for _ in range(11)]
    lcps = [[suffix_dedup.shared_prefix(r[i - 1] if i else b"", s, 0) for i, s in enumerate(r)] for r in runs]
    merged = [(lcp, runs[r][k]) for lcp, r, k in suffix_dedup.merge_runs(runs, lcps)]
    assert [s for _, s in merged] == sorted(sum(runs, []))
    assert all(b[0] == suffix_dedup.shared_prefix(a[1], b[1], 0) for a, b in zip(merged, merged[1:]))


def test_repeated_line_runs(spark, empty):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, None), (4, ""), (5, "z\nz\nz\nz"), (None, "q\na\nb"), (6, "b\nc\nd\n"), (6, "b\nc\nd\n")]
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id or 0), r.text, r.n_removed) for r in found.collect() if r.text is not None) == [
        (0, "q\na\nb", 0), (1, "a\nb\nc\nd", 0), (2, "x\ny", 3), (4, "", 0), (5, "z", 3), (6, "", 3), (6, "", 3)]
    assert line_dedup.remove_repeated_runs(empty).count() == 0


def test_long_passages_of_few_lines_are_removed(spark):
    one, short = " ".join(words(51, 30)), " ".join(words(50, 31))
    two = " ".join(words(30, 32)) + "\n" + " ".join(words(21, 33))
    rows = [(1, f"a\n{one}\nb\n{short}\nc\n{two}"), (2, f"d\n{one}\ne"), (3, f"{short}\nf"), (4, f"g\n{two}\nh\n{one}"), (5, one)]
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in found.collect()} == {
        1: (rows[0][1], 0), 2: ("d\ne", 1), 3: (f"{short}\nf", 0), 4: ("g\nh", 3), 5: ("", 1)}


def test_pseudonyms_are_reversible_and_keep_their_format(docs, empty):
    key = b"a key for tests only"
    # Made-up values: none belongs to a person or service.
    text = ("mail ann.42@mail8.example.com, +1 (988) 555-2485, 42.144.35.254, 4532015112830366, 2020-02-29, 31.12.1999, "
            "DE89 3704 0044 0532 0130 00, 123-45-6789, password=b7db7aa4a5fcc78305")
    swapped, kinds = pseudonyms.replace_values(text, key)
    assert len(kinds) == 9 and len(swapped.split(", ")) == 9
    assert not set(text.split(", ")) & set(swapped.split(", "))
    assert pseudonyms.replace_values(swapped, key, inverse=True)[0] == text
    assert pseudonyms.replace_values("4532015112830367 99.99.9999 v 4.0", key) == ("4532015112830367 99.99.9999 v 4.0", [])
    assert sorted(pseudonyms.permute(x, 10, 3, key, "t") for x in range(1000)) == list(range(1000))
    assert pseudonyms.pseudonymise(docs, key).where("text is null").count() == 1
    assert pseudonyms.pseudonymise(empty, key).count() == 0


def test_pseudonyms_of_values_beside_other_numbers():
    # Made-up values: none belongs to a person or service.
    card, phone, ssn, iban = "4111 1111 1111 1111", "988-555-2485", "123-45-6789", "AT61 1904 3002 3457 3201"
    cases = [(f"{card} 12/27", card, "card"), (f"{card} 123", card, "card"), ("4111111111111111 123", "4111111111111111", "card"),
             (f"12 {card}", card, "card"), (f"2024 {card}", card, "card"), (f"{ssn} 12345", ssn, "ssn"), (f"{phone} 2024", phone, "phone"),
             (f"1234 {phone}", phone, "phone"), (f"{iban} PAID", iban, "iban")]
    for number in range(40):
        key = f"a key for tests only {number}".encode()
        for text, value, kind in cases:
            swapped, kinds = pseudonyms.replace_values(text, key)
            assert kinds == [kind] and value not in swapped, text
            assert swapped.replace(swapped[text.index(value) :][: len(value)], value) == text
            assert pseudonyms.replace_values(swapped, key, inverse=True)[0] == text
    assert pseudonyms.replace_values(f"{ssn} {card}", key)[1] == ["ssn", "card"]
    assert pseudonyms.replace_values("4111 1111 1111 1112", key) == ("4111 1111 1111 1112", [])


def test_dates_with_the_month_first():
    for number in range(40):
        key = f"a key for tests only {number}".encode()
        for text in ("12/31/2020", "02.29.2020", "12/11/2020", "31/12/2020"):
            swapped, kinds = pseudonyms.replace_values(text, key)
            assert kinds == ["date"] and swapped != text
            assert pseudonyms.replace_values(swapped, key, inverse=True)[0] == text
    assert pseudonyms.replace_values("13/31/2020 02/30/2020", key)[1] == []


def test_url_rules(spark):
    rules = spark.sql("SELECT * FROM VALUES ('block','net','/'),('allow','example.net','/en/'),('block','example.net','/en/x'),"
                      "('allow','org','') AS t(verdict, host, path)")
    urls = ["http://A.Example.net/en/x1?q", "http://example.net/en/y", "https://b.net/", "http://b.net", "x.org", None, "http://org#a",
            "http://notexample.net/en/", "http://example.net/en/"]
    pages = spark.createDataFrame([(1, u, "h") for u in urls], "page_id long, url string, rule string")
    found = collections.Counter((r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect())
    assert found == {("example.net/en/x", "block"): 1, ("example.net/en/", "allow"): 2, ("net/", "block"): 2, (None, "allow"): 3, ("org", "allow"): 1}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(urls)


def test_language_identification_on_held_out_text(spark, data_dir, docs):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    net = language_id.train(language_id.training_sample(table.where(~held_out)))
    rows = table.where(held_out).select("lang", language_id.identify(F.col("text"), net).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in rows) > 0.97 * len(rows)
    odd = {r.doc_id: r.p.lang for r in docs.select("doc_id", language_id.identify(F.col("text"), net).alias("p")).collect()}
    assert odd[6] == odd[7] == odd[13] == "und" != odd[1]
    assert language_id.train([]) is None


def test_benchmark_items(docs, texts, spark, empty):
    items = {1: " ".join(texts[12].split()[4000:4030]), 2: " ".join(words(30, 9)), 3: None, 4: "one TWO"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contained_items(docs, benchmark, block_chars=50)
    pairs = {(r.doc_id, i.item_id) for r in found.collect() for i in r.benchmark_items}
    assert pairs == {(12, 1), (8, 4), (9, 4)}
    assert decontamination.contained_items(empty, benchmark).count() == 0


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sp = SentencePieceProcessor(model_proto=model)
    odd = docs.select("text").unionByName(docs.select(F.explode(F.array(*map(F.lit, [" ", "  a  ", "▁a ▁", "a\n\tb "]))).alias("text")))
    rows = odd.withColumn("ids", sentence_pieces.encode(F.col("text"), model)).withColumn("back", sentence_pieces.decode(F.col("ids"), model))
    for row in rows.collect():
        assert row.ids == sp.encode(row.text or "") and row.back == (sp.decode(row.ids) if row.ids else "")


def test_pieces_and_their_comparison_take_one_python_step(texts, spark):
    rows = [*texts.values(), None, "", " ", "▁a ▁", "a\n\tb ", "ﬁ"]
    docs = spark.createDataFrame([(k, "en", "s", t) for k, t in enumerate(rows)], "doc_id long, lang string, source string, text string")
    encoded = corpus_pipeline.encode_pieces(spark, docs, "")
    assert encoded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = docs.withColumn("ids", sentence_pieces.encode(F.col("text"), model)).withColumn("back", sentence_pieces.decode(F.col("ids"), model))
    want = {r.doc_id: (r.ids, len(r.ids), r.back == (r.text or "")) for r in ids.collect()}
    assert {r.doc_id: (r.ids, r.n_tokens, r.decodes_to_text) for r in encoded.collect()} == want
    assert {same for *_, same in want.values()} == {True, False}


def test_pieces_with_a_small_table_of_words(texts, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(sentence_pieces, "TABLE_WORDS", 20)  # less than one text needs
    monkeypatch.setattr(sentence_pieces, "TEXTS", 3)
    sp = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = list(texts.values())
    parts = list(sentence_pieces._encoded(iter([pa.array(rows, pa.string())]), sp))
    assert max(len(found) for _, found in parts) == 3
    assert [ids for _, found in parts for ids in found.to_pylist()] == [sp.encode(t or "") for t in rows]


def test_backoff_scores_follow_a_normalised_model(spark, empty):
    texts = {1: "a b a b c a b", 2: "b a c", 3: None, 4: "a b", 10: "b new a", 11: "c c b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {k: [*(v or "").split(), "END"] for k, v in texts.items()}
    single = collections.Counter(w for k, t in tokens.items() if k < 10 for w in t)
    pairs = collections.Counter(p for k, t in tokens.items() if k < 10 for p in zip(["BEGIN", *t], t))
    keep = backoff_model.good_turing(collections.Counter(pairs.values()))
    total = sum(single.values())

    def probability(before, word):
        alone = lambda w: (single[w] + 0.1) / (total + 0.1 * (len(single) + 1))
        after = {w: n for (v, w), n in pairs.items() if v == before}
        if not after:
            return alone(word)
        kept = sum(n * keep.get(n, 1) for n in after.values())
        count = sum(after.values())
        count += count - kept < 1e-9
        if word in after:
            return after[word] * keep.get(after[word], 1) / count
        return (1 - kept / count) / (1 - sum(map(alone, after))) * alone(word)

    for before in ("BEGIN", "a", "b", "c", "new"):
        assert sum(probability(before, w) for w in [*single, "unknown"]) == pytest.approx(1)
    for row in backoff_model.katz_scores(docs, F.col("doc_id") < 10).collect():
        t = tokens[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(["BEGIN", *t], t)))
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(t), total, sum(w in single for w in t))
    assert backoff_model.katz_scores(empty, F.lit(True)).count() == 0


def test_backoff_scores_are_the_same_however_texts_are_gathered(spark, monkeypatch):
    words = "the cat sat on a mat and the dog sat by the door while a cat ran".split()
    texts = [" ".join(words[(i * k) % len(words)] for k in range(1, 4 + i % 9)) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (7, "the cat"), (None, "a new dog")], "doc_id long, text string").coalesce(1)

    def scores(order):
        found = backoff_model.katz_scores(docs, F.col("doc_id") % 4 != 0, order=order).collect()
        return sorted(tuple(row) for row in found if row.doc_id is not None) + [tuple(row)[1:] for row in found if row.doc_id is None]

    for order in (2, 3):
        monkeypatch.setattr(backoff_model, "CHUNK_TOKENS", 1 << 20)
        whole = scores(order)
        monkeypatch.setattr(backoff_model, "CHUNK_TOKENS", 40)
        assert len(whole) == 63
        for one, other in zip(whole, scores(order), strict=True):
            assert one == pytest.approx(other)


def test_staging_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(f) for folder in disk.localDirsString() for f in pathlib.Path(folder).glob("*/shuffle_*.data")}
    before = files()
    staged = stage(spark.range(1000).groupBy(F.col("id") % 7).count(), "groups")
    assert files() <= before
    assert staged.count() == 7
