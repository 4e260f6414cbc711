"""Text operators on small made-up tables with nulls, empty and long texts, repeated rows and extra columns."""

import hashlib
import math
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (credentials, decontamination, language_id, lattice_lm, near_duplicates, quality_classifier,
                        quality_rules, source_mix, token_records, web_archive)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n bigint, row string"
DE, EN = "der und nicht ein straße wald hügel".split(), "the and with some river stone house".split()


def prose(seed, words=60, vocabulary=EN):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(vocabulary) + chosen.choice(["", "s", "er", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(i, 40 + i, DE if i % 3 == 0 else EN) for i in range(40)]
    texts += ["junk | " * 30 + str(i) for i in range(12)]  # made-up junk
    texts += [None, "", "  \n\t", "!?", "word", texts[1], texts[1] + " end", "x" * 50_000, prose(1, 30_000)]
    rows = [(i, t, None if t is None else "de" if i < 40 and i % 3 == 0 else "en", f"s{i % 3}" if i % 7 else None, len(t or ""),
             "clash", 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, "the river", "en", "s1", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i < 40)) for i in range(52)] + [(None, 1), (3, None), (4, 1)],
                                 "doc_id bigint, quality int")


def texts_of(documents):
    return [(r.doc_id, r.text or "") for r in documents.collect()]


def test_quality_classifier(documents, labels):
    model = quality_classifier.fit_quality(documents, labels, metadata=["n_chars"])
    rows = documents.select("doc_id", quality_classifier.quality_score(model, metadata=["n_chars"]).alias("s")).collect()
    assert len(rows) == documents.count() and all(0 <= r.s <= 1 for r in rows)
    assert all((r.s >= 0.7) == (r.doc_id < 40) for r in rows if r.doc_id is not None and r.doc_id < 52)
    assert quality_classifier.fit_quality(documents, labels.limit(0)) == 0.5


def test_interactions_equal_the_sum_over_pairs():
    random = np.random.default_rng(1)
    model = quality_classifier.FactorisationMachine([], random.normal(size=9), random.normal(size=(9, 3)), 0.5)
    index, value = np.array([1, 4, 6, 2]), np.array([1.0, 0.5, 2.0, 1.0])
    raw = model.raw(index, value, np.array([0, 3, 4]))[0]
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for i, (a, x) in enumerate(zip(index[:3], value[:3]))
                for b, y in list(zip(index[:3], value[:3]))[:i])
    assert np.allclose(raw, [0.5 + model.weights[index[:3]] @ value[:3] + pairs, 0.5 + model.weights[2]])


def test_language(documents):
    rows = documents.select("doc_id", "text", "lang", language_id.language_of(
        language_id.fit_languages(documents)).alias("l")).select("*", "l.*").collect()
    assert all(r.lang_pred == r.lang for r in rows if r.doc_id is not None and r.doc_id < 40)
    assert all((r.lang_pred == "und") == (not re.search("[a-z]", r.text or "")) for r in rows)
    none = documents.select(language_id.language_of(language_id.fit_languages(documents.limit(0))).alias("l")).first().l
    assert tuple(none) == ("und", 0.0, False)


def test_quality_rules(documents, labels):
    def repeats(words):
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})

    for seed in range(30):
        words = [random.Random(seed * 99 + i).choice([b"a", b"b", b"c"]) for i in range(seed * 2)]
        assert quality_rules.repeated_words(words) == repeats(words)
    assert quality_rules.rule_statistics("a b\nä |\n\na b\n x".encode())[:4] == (7, 8, 1, 1)
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(documents, *quality_rules.fit_rules(documents, labels)).collect()}
    assert sum(kept[i] for i in range(40)) >= 38 and not any(kept[i] for i in range(40, 57))


def test_token_records(spark, documents):
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = token_records.read_tokens(token_records.write_tokens(documents, vocabulary, 1, folder)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = sorted((-1 if i is None else i, [*tokenizer.encode(t, add_special_tokens=False).ids, 1]) for i, t in texts_of(documents))
    assert [(-1 if r.id is None else r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == expected
    assert [r.start for r in rows] == [0, *np.cumsum([len(ids) for _, ids in expected])[:-1]]
    record = bytearray(token_records.framed(b"abcd"))
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframed(bytes(record))


def test_web_archive(spark):
    long = "<p>" + "x\r\n\r\n" * 300
    pages = spark.createDataFrame([(1, "http://a/ b", long), (5, None, long), (3, "http://c\r\nX: y", long), (4, "u", None),
                                   (6, "u", "short"), (7, "u", "short"), (None, "u", "ü")], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams = web_archive.write_archives(pages, f"{folder}/streams", "2025-01-01T00:00:00Z")
    rows = web_archive.read_pages(web_archive.split_members(streams, folder)).collect()
    sha1 = hashlib.sha1(long.encode()).hexdigest()
    found = {r.page_id: (r.payload_bytes, r.payload_digest == sha1, r.record_type, r.refers_to) for r in rows}
    assert found == {"1": (len(long), True, "revisit", "5"), "3": (len(long), True, "revisit", "5"),
                     "5": (len(long), True, "response", None), "4": (0, False, "response", None),
                     "6": (5, False, "response", None), "7": (5, False, "response", None), None: (2, False, "response", None)}


def test_decontamination(spark, documents):
    texts = dict(texts_of(documents))
    passage = " ".join(texts[5].split()[10:25])
    benchmark = spark.createDataFrame([("a", passage), ("b", "word"), ("c", None), ("d", "..."), ("a", passage)],
                                      "item_id string, text string")
    rows = documents.select("doc_id", "text", decontamination.benchmark_overlap(benchmark).alias("f")).collect()
    words = decontamination.phrase_words
    windows = {(item, tuple(words(t.encode())[i:i + 10])) for item, t in (("a", passage), ("b", "word"))
               for i in range(max(1, len(words(t.encode())) - 9))}
    for row in rows:
        own, hit, items = words((row.text or "").encode()), set(), set()
        if len(own) < 1000:
            for item, window in windows:
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        items.add(item)
            assert (row.f.n_words, sum(s.end - s.start for s in row.f["spans"]), row.f["items"]) == (len(own), len(hit), sorted(items))
    assert all(not r.f["items"] for r in documents.select(decontamination.benchmark_overlap(benchmark.limit(0)).alias("f")).collect())


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("a", passage), ("b", "river")], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    texts = spark.createDataFrame([(0, "the river"), (1, f"see {passage} here"), (2, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, texts, str(tmp_path)).collect()) == [0, 2]


def test_source_mix(documents):
    sized = documents.select("doc_id", *source_mix.mix_columns("doc_id", "text", "source"))
    bounds = {r.source_key: r for r in source_mix.mix_thresholds(sized).collect()}
    assert math.isclose(sum(r.target for r in bounds.values()), 1.5 * sum(r.source_size for r in bounds.values()))
    assert all(r.target <= 2 * r.source_size for r in bounds.values()) and "" in bounds
    mixed = source_mix.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert mixed.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 4  # a repeated row, twice each
    assert source_mix.mix_sources(documents.limit(0)).count() == 0


def test_credentials(spark):
    # made-up credentials
    secret, key = "aB3" * 12, "AKIA" + "ABCD1234" * 2
    texts = [f'token = "{"0f" * 10}" é {key} then {secret} at https://host.example/x', f"only {secret} here", None, "",
             "token=secret: abcdefghijklmnop", f"user=anna {'z ' * 400}{secret}", f"user=anna {secret} 10.0.0.1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.id: [s.kind for s in r.spans] for r in credentials.find_credentials(table).collect()}
    assert kinds == {0: ["assign", "hex", "access", "secret", "endpoint"], 1: [], 2: [], 3: [], 4: [], 5: [],
                     6: ["account", "secret", "endpoint"]}
    spans = credentials.find_credentials(table).where("id = 0").first().spans
    assert texts[0][spans[2].start:spans[2].end] == key and texts[0][spans[3].start:spans[3].end] == secret


def test_credentials_with_assigned_secrets(spark):
    # made-up credentials
    secret, key = "aB3/" * 10, "AKIA" + "ABCD1234" * 2
    texts = [f"aws_access_key_id = {key}\naws_secret_access_key = {secret}", f'{{"AccessKeyId": "{key}", "SecretAccessKey": "{secret}"}}',
             f"{key} AccountKey={secret}", f"{key} password={secret}", f"{key} {secret} password={secret} {secret}",
             f"AccountKey={secret}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.id: [(s.kind, texts[r.id][s.start:s.end]) for s in r.spans] for r in credentials.find_credentials(table).collect()}
    both, assigned = [("access", key), ("secret", secret)], ("assign", f"password={secret}")
    assert spans == {0: both, 1: both, 2: both, 3: [both[0], assigned], 4: [*both, assigned, both[1]], 5: []}


def test_near_duplicates(documents):
    rows = near_duplicates.near_duplicate_groups(documents, shingle_words=2).collect()
    sets = {}
    for i, text in texts_of(documents):
        words = text.encode().lower().split()
        sets[i] = set(zip(words, words[1:])) or set(words)
    group = {i: i for i in sets if i is not None}
    for _ in range(5):
        for a in group:
            for b in group:
                if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(rows) == documents.count()
    assert all((r.n, r.group) == (len(sets[r.id]), group.get(r.id)) for r in rows)


def test_near_duplicates_in_families_that_share_a_template(spark):
    # made-up texts: of each family only the first two are similar enough, at exactly 80%
    rows = [(1000 * family + i, " ".join([f"t{family}x{k}" for k in range(80)] +
                                         [f"o{family}x{i}x{k}" for k in range(10 if i < 2 else 16)]))
            for family in range(5) for i in range(1000)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    assert sorted((r.id, r.group) for r in groups.where("id != group").collect()) == [
        (1000 * family + 1, 1000 * family) for family in range(5)]


def test_lattice_model(spark, documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    training = documents.where("doc_id % 5 > 0")
    rows = lattice_lm.score_texts(documents, training, vocabulary).collect()
    counts, total = {}, 0
    for _, text in texts_of(training):
        for word in [*text.encode().lower().split(), None]:
            counts[word], total = counts.get(word, 0) + 1, total + 1
    expected = sorted((len(words), sum(w in counts for w in words), round(sum(
        math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words), 4))
        for words in ([*text.encode().lower().split(), None] for _, text in texts_of(documents)))
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in rows)


def test_lattice_scores_do_not_depend_on_the_listed_words(documents, monkeypatch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def scores():
        return sorted(r.score for r in lattice_lm.score_texts(documents, documents.where("doc_id % 5 > 0"), vocabulary).collect())

    expected = scores()
    monkeypatch.setattr(lattice_lm, "LISTED_WORDS", 5)
    assert np.allclose(scores(), expected)


def test_lattice_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab"]
    lattice = lattice_lm.Lattice(pieces, np.log([0.1, 0.2, 0.3, 0.15, 0.1, 0.15]), np.log(np.full(256, 1e-3)), 0.0)
    assert math.isclose(math.exp(lattice.score([b"ab"])[0]), 0.1 * 0.3 * 0.15 + 0.1 * 0.1 + 0.2 * 0.15 + 0.15)
    counts, _ = lattice.expected([b"ab"], np.array([1.0]))
    assert math.isclose(counts[5], 0.15 / (0.1 * 0.3 * 0.15 + 0.1 * 0.1 + 0.2 * 0.15 + 0.15))


def test_rules_are_fitted_to_all_labelled_documents(spark, monkeypatch):
    fitted = []
    weigh = quality_rules.IsolationForest.weigh
    monkeypatch.setattr(quality_rules.IsolationForest, "weigh",
                        lambda self, counts, rows: (fitted.append((counts.sum(axis=1), rows)), weigh(self, counts, rows)))
    documents = spark.range(11_000).selectExpr("id doc_id", "concat(repeat('some words, ', cast(5 + id % 7 as int)), id) text")
    forest, limit = quality_rules.fit_rules(documents, documents.selectExpr("doc_id", "1 quality"))
    (counts, rows), = fitted
    assert rows == 11_000 and set(counts) == {11_000}
    kept = quality_rules.apply_rules(documents, forest, limit).where("outlierness <= " + repr(limit)).count()
    assert kept >= 0.99 * 11_000
