"""Language identification and toxicity on made-up languages and a made-up insult."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.llm.language_id import fit_languages, identify_languages, keep_known_languages
from listing_analytics.llm.learning import SAMPLE_CHARS, held_out, labelled_sample
from listing_analytics.llm.toxicity import ToxicityField, find_toxicity, fit_toxicity, toxic_documents
from tests.llm.rows import documents, empty, sentence

#: Frequent words of real languages, for made-up texts.
WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde wenn können schon zwischen immer Jahre Menschen",
    "en": "the of and to in is that for it was on are as with they at be this from have or by one had not but what all were when we there can an your which their said if will each about how up out them then many some would make like him into time has look two more write go see number way could people than first water been who its now find long down day did get come made may part over new sound take only little work know place years live back give most very after things our just name good sentence man think say great where help through much before line right too means old any same tell boy follow came want show also around farm three small set put end does another well large must big even such because turn here why ask went men read need land different home us move try kind hand picture again change off play spell air away animal house",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son dos también fue había era muy años hasta desde está mi porque qué sólo han yo hay vez puede todos así nos ni parte tiene él uno donde bien tiempo mismo ese ahora cada vida otro después te otros aunque esa eso hace otra gobierno tan durante siempre",
}
LETTERS = {"aa": "abcde fgh", "bb": "eéèfghikl", "cc": "хуцйкенга"}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        lang = rng.choice(list(LETTERS))
        words = sentence(rng, rng.randint(20, 80), LETTERS[lang].replace(" ", "")).split()
        toxic = i % 3 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), "grumpfel" + rng.choice(["", "en", "ig"]))
        rows.append((i, " ".join(words), lang, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_languages_of_documents_not_learned_from(spark, corpus):
    models = fit_languages(corpus)
    found = identify_languages(corpus, models).where(held_out(F.col("document.doc_id")))
    right = found.agg(F.mean((F.col("lang_pred") == F.col("document.lang")).cast("int")), F.mean(F.col("rejected").cast("int"))).first()
    assert right[0] > 0.97 and right[1] < 0.03
    odd = identify_languages(documents(spark, [None, "", "12 !?", "ЖЖЖЪЪЪЫЫЫ ЭЭЭЭ ЩЩЩЩ", "abc fed"]), models).collect()
    got = {r.document.doc_id: (r.lang_pred, r.rejected) for r in odd}
    assert got[0] == got[1] == got[2] == ("und", True) and got[3][1] and got[4] == ("aa", False)
    assert all(0 <= r.score <= 1 for r in odd)


def test_noisy_documents_do_not_let_another_language_pass(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        lang = list(WORDS)[i % 3]
        text = " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(5, 80)))
        # Made-up noise under a label: one document in fifty is a few rare letters.
        noise = lang != "en" and i % 50 < 1
        rows.append((i, "".join(rng.choices("qxjwkyzv", k=6)) if noise else text, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = fit_languages(docs.where("lang <> 'en'"))
    found = identify_languages(docs.where("length(text) > 6"), models).groupBy("document.lang").agg(F.mean(F.col("rejected").cast("int")))
    shares = dict(found.collect())
    assert shares["en"] > 0.95 and max(shares["de"], shares["es"]) < 0.02


def test_a_language_of_long_documents_is_learned(spark, corpus):
    rng = random.Random(5)
    long = [(1000 + i, sentence(rng, 3000, "mnopqrst"), "dd", 0) for i in range(20)]
    docs = corpus.unionByName(spark.createDataFrame(long, corpus.schema))
    sample = labelled_sample(docs, "lang")
    windows, texts = sample[sample["label"] == "dd"]["text"], [x[1] for x in long]
    assert len(windows) > 5 and all(len(x) == SAMPLE_CHARS and any(x in text for text in texts) for x in windows)
    found = identify_languages(docs, fit_languages(docs)).where("document.lang = 'dd'").collect()
    assert len(found) == 20 and all(r.lang_pred == "dd" and not r.rejected for r in found)


def test_entropy_does_not_depend_on_the_texts_beside(corpus):
    models = fit_languages(corpus)
    texts = ["abc de", "é", "хуц " * 50, "gh fed cba"]
    together, alone = models.entropies(texts), [models.entropies([x])[0] for x in texts]
    assert abs(together - alone).max() < 1e-4


def test_language_stage_keeps_columns_and_odd_tables(spark, corpus):
    kept = keep_known_languages(corpus)
    assert kept.columns == corpus.columns and kept.count() >= 590
    assert keep_known_languages(empty(spark)).count() == 0
    assert identify_languages(documents(spark), None).where("lang_pred <> 'und'").count() == 0


def test_toxicity_of_documents_not_learned_from(spark, corpus):
    labels = corpus.select("doc_id", "toxic")
    field = fit_toxicity(corpus, labels)
    found = find_toxicity(corpus, field).join(corpus, "doc_id").where(held_out(F.col("doc_id"))).collect()
    wrong = [r for r in found if (r.score >= 0.3) != bool(r.toxic)]
    assert len(wrong) <= 0.03 * len(found)
    for r in found:
        words = r.text.split()
        assert not r.toxic or [i for i, w in enumerate(words) if w.startswith("grumpf")] == r.toxic_words


def test_toxicity_of_odd_tables(spark, corpus):
    field = fit_toxicity(corpus, corpus.select("doc_id", "toxic"))
    got = find_toxicity(documents(spark), field).collect()
    assert len(got) == documents(spark).count() and all(0 <= r.score < 0.3 and not r.toxic_words for r in got)
    none = fit_toxicity(corpus, corpus.select("doc_id", "toxic").limit(0))
    assert {r.score < 0.3 for r in find_toxicity(corpus, none).collect()} == {True}
    assert find_toxicity(empty(spark), field).count() == 0


def test_marginals_equal_a_pass_over_every_word():
    rng = np.random.default_rng(7)
    field = ToxicityField([], [])
    field.emission, field.transition = rng.normal(0, 2, field.emission.shape), rng.normal(0, 2, (2, 2))
    step, emit = np.exp(field.transition), np.exp(field.emission)
    for n in (1, 2, 50, 6000):
        grades = np.where(rng.random(n) < 0.01 + (n < 3), rng.integers(1, 6, n), 0)
        forward, backward = np.empty((2, n, 2))
        forward[0], backward[-1] = emit[grades[0]], 1
        for i in range(1, n):
            forward[i] = forward[i - 1] @ step * emit[grades[i]]
            forward[i] /= forward[i].sum()
            backward[-1 - i] = step @ (emit[grades[-i]] * backward[-i])
            backward[-1 - i] /= backward[-1 - i].sum()
        both = forward * backward
        at, chances = field.marginals(grades)
        assert at.tolist() == np.flatnonzero(grades).tolist()
        assert np.allclose(chances, (both[:, 1] / both.sum(axis=1))[at])


def test_toxic_documents_of_a_folder(spark, corpus, tmp_path):
    corpus.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    corpus.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r.doc_id: r for r in toxic_documents(spark, str(tmp_path)).collect()}
    assert len(rows) == corpus.count()
    assert all(r.predicted == (r.score >= 0.3) and r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    assert sum(rows[r.doc_id].predicted == r.toxic for r in corpus.collect()) >= 0.97 * len(rows)
