"""Each stage of the text pipeline, and samples that work at any size and with many copies."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import language_id, near_duplicates, token_records
from strata.llm.texts import drawn

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string"


def documents_of(spark, texts, langs=None):
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, lang, "web", 1, "clash") for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def test_samples_of_very_many_rows(spark):
    rows = spark.range(50_000_000)
    assert 10 < rows.where(drawn("id", 100_000, 10 ** 11)).count() < 120  # about 50
    assert rows.limit(1000).where(drawn("id", 5, 3)).count() == 1000


def test_languages_are_learned_despite_copies_and_rare_ones(spark):
    # made-up texts: one English text has 3,000 copies, Spanish is rare
    english = [f"the house and the river were {i} miles away" for i in range(60)]
    spanish = [f"la casa y el río estaban a {i} millas" for i in range(12)]
    texts = [english[0]] * 3000 + english + spanish
    model = language_id.fit_languages(documents_of(spark, texts, ["en"] * 3060 + ["es"] * 12), max_rows=40)
    assert model.languages == ["en", "es"]
    asked = documents_of(spark, ["½ ²", "① 12", "", None, "la casa y el río", "the house"])
    assert [r.lang_pred for r in asked.orderBy("doc_id").select(language_id.language_of(model)["lang_pred"].alias("lang_pred"))
            .collect()] == ["und"] * 4 + ["es", "en"]


def test_special_tokens_are_encoded_as_written(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["<|ENDOFTEXT|> The End", "a<|endoftext|>B", "Plain, Text.", "< | x <|"]
    index = token_records.write_tokens(documents_of(spark, texts), file, 1, str(tmp_path / "tokens"))
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in token_records.read_tokens(index).orderBy("id").collect()]
    tokenizer = Tokenizer.from_file(file)
    assert ids == [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_near_copies_leave_one_document_of_each_group(spark, monkeypatch):
    base = " ".join(f"word{i}" for i in range(100))
    texts = [base, base + " end", "quite another text of some words", None, "", base, None]
    documents = documents_of(spark, texts)
    documents = documents.union(documents.where("doc_id = 0")).union(spark.createDataFrame([(None, base, "en", "s", 1, "c")], SCHEMA))
    for broadcast in (1_000_000, 0):
        monkeypatch.setattr(near_duplicates, "MOST_BROADCAST_IDS", broadcast)
        kept = corpus_pipeline.drop_near_copies(spark, documents, "")
        assert kept.columns == documents.columns
        assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [
            (False, 0), (False, 0), (False, 2), (False, 3), (False, 4), (False, 6), (True, 0)]
    assert corpus_pipeline.drop_near_copies(spark, documents.limit(0), "").count() == 0


def test_quality_mix_and_tokens(spark, tmp_path):
    good = [f"the quiet river ran past stone houses and {i} gardens in the evening light" for i in range(60)]
    junk = ["buy | now | $$$ | " * 8 + str(i) for i in range(60)]  # made-up junk
    documents = documents_of(spark, good + junk)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, documents, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == set(range(60)) and kept.columns == documents.columns
    mixed = corpus_pipeline.mix(spark, kept, str(tmp_path))
    assert mixed.columns == documents.columns and mixed.count() >= 60
    written = corpus_pipeline.write_tokens(spark, mixed, str(tmp_path)).orderBy("start").collect()
    assert len(written) == mixed.count()
    assert [r.start for r in written] == [0, *np.cumsum([r.n_tokens for r in written])[:-1].tolist()]
