"""Learnt scores on documents they have not seen, and personal data against plain patterns."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from kpiloom.llm import privacy, quality_model, toxicity

from .conftest import prose

INSULTS = ["wretchling", "scumbag", "nitwit"]  # made up for the test


def labelled(spark, damage, n=240):
    """Made-up documents, a quarter of them changed by ``damage``."""
    rows = [(i, damage(prose(1000 + i, 60)) if i % 4 == 0 else prose(1000 + i, 60), int(i % 4 == 0)) for i in range(n)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, None), (None, 1)], "doc_id long, bad int")
    return docs, labels, {i: y for i, _, y in rows}


def accuracy(scores, truth) -> float:
    held = {r.doc_id: r.score for r in scores.collect()}
    assert len(held) == len(truth) + 2 and all(0 <= s <= 1 for s in held.values())
    return np.mean([(held[i] >= 0.5) == truth[i] for i in truth if i >= 160])


def test_quality(spark):
    docs, labels, truth = labelled(spark, lambda t: t.replace(" ", "*** "))
    model = quality_model.train(docs, labels.where("doc_id < 160"), "bad")
    assert accuracy(quality_model.score(docs, model), truth) > 0.95
    assert quality_model.select(docs, model, 0.0).count() == docs.count()
    untaught = quality_model.train(docs, labels.where("false"), "bad")
    assert set(untaught.scores(pa.array(["a b", None, ""]))) == {0.5}


def test_toxicity_and_disguises(spark):
    docs, labels, truth = labelled(spark, lambda t: f"{INSULTS[0]} {t} {INSULTS[1]} {INSULTS[2]}")
    model = toxicity.train(docs, labels.where("doc_id < 160"), "bad")
    assert accuracy(toxicity.score(docs, model), truth) > 0.95
    open_, hidden, clean = model.evidence(pa.array(["you nitwit", "you n1twiiiit", "you there"]))
    assert open_ > 0 and hidden > 0 and clean == 0


def test_spread_out_letters_are_joined(spark):
    docs = spark.createDataFrame([("the idiot and the stupid idiot",)], "text string")
    letters = toxicity.letter_model(docs)
    assert [toxicity.decode(w, letters) for w in ("1d10t", "i d i o t", "s.t.u.p.i.d", "stuuupid")] == ["idiot", "idiot", "stupid", "stupid"]


def test_spread_out_words_inside_sentences(spark):
    # Made-up insults in made-up sentences.
    docs, labels, _ = labelled(spark, lambda t: f"you are a scum and you idiot {t} scum idiot")
    said = spark.createDataFrame([(1000 + i, "you are a scum and i say you idiot") for i in range(50)], docs.schema)
    model = toxicity.train(docs.union(said), labels, "bad")
    assert toxicity.decode("a s c u m", model.letters, model.known) == "a scum"
    assert toxicity.decode("y o u i d i o t", model.letters, model.known) == "you idiot"
    plain, *spread = model.evidence(pa.array(["they are here", "they are a s c u m", "y o u i d i o t", "i s a y s c u m"]))
    assert plain == 0 and min(spread) > 0


def test_disguised_endings_and_accented_letters(spark):
    # Made-up insults in made-up sentences.
    docs, labels, _ = labelled(spark, lambda t: f"you idiot {t} you imbécile")
    model = toxicity.train(docs, labels, "bad")
    assert [toxicity.decode(w, model.letters, model.known) for w in ("idi07", "1mbécile", "idiot!")] == ["idiot", "imbécile", "idiot"]
    plain, *hidden = model.evidence(pa.array(["they are here!", "they are idi07", "they are 1mbécile", "they are 1MBÉCILE", "i m b é c i l e", "imbééééc1le"]))
    assert plain == 0 and min(hidden) > 0
    assert len(set(model.evidence(pa.array(["you idiot", "you idiot!"])))) == 1


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up insults, each in three of 9,000 made-up documents, and made-up words in three unlabelled ones.
    insults = ["wretchling", "scumbag", "nitwit", "dimbulb", "clodpate", "lackwit", "muttonhead", "numpty", "pillock", "blockhead"]
    texts = [f"you {insults[i // 3]} there" if i < 30 else "nothing to see there" for i in range(9000)] + ["quillfeather"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.train(docs, docs.where("doc_id < 9000").selectExpr("doc_id", "int(doc_id < 30) AS bad"), "bad")
    counts = Counter(w for t in texts for w in t.split())
    assert model.known == {w: float(np.log(n / counts.total())) for w, n in counts.items()}
    assert min(model.evidence(pa.array(insults))) > 0
    assert min(model.scores(pa.array(insults))) > 0.9 and max(model.scores(pa.array(["nothing to see there", None]))) < 0.1
    assert toxicity.known_words(docs, 2).keys() == {"there", "nothing"}


def test_beginnings_are_counted_once_a_document(spark):
    texts = ["Idiots idiot idiotic", "an idiom, 1d10t and imbécile imbéciles", None, "", "idio idiots"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    letters = toxicity.letter_model(docs)
    listed = list(toxicity._different_words(letters, {})(iter([pa.RecordBatch.from_pylist(
        [{"doc_id": i, "text": t} for i, t in enumerate(texts)])])))
    batch = pa.RecordBatch.from_arrays([listed[0].column("words"), pa.array([1, 0, 1, 0, 0])], ["words", "label"])
    got = {k: (n, t) for b in toxicity._counted_beginnings(iter([batch])) for k, n, t in zip(*(c.to_pylist() for c in b.columns))}
    expected = Counter(), Counter()
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").lower().encode(), np.uint8)
        offsets = np.array([0, len(data)])
        parts = [(data, offsets), toxicity.restored(data, offsets, letters, {})]
        own = {int(k) for part in parts for keys in toxicity.beginnings(*part)[0] for k in keys.view(np.int64) if k}
        expected[0].update(own)
        expected[1].update(own if i == 0 else ())
    assert got == {k: (n, expected[1][k]) for k, n in expected[0].items()}


def test_logistic_curve_is_the_likeliest(spark):
    r = np.random.default_rng(1)
    x = np.where(r.random(400) < 0.7, 0, r.random(400) * 5)
    for y in (x > 2, (x > 2) ^ (r.random(400) < 0.1), x > 9):  # parted, noisy, one label only
        slope, bias = toxicity.logistic_curve(spark.createDataFrame(
            [(float(a), int(b)) for a, b in zip(x, y)], "x double, label int"))
        rest = 1 / (1 + np.exp(-slope * x - bias)) - y
        assert abs(rest @ x + 0.1 * slope) < 1e-6 and abs(rest.sum() + 0.1 * bias) < 1e-6


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m[0].split(".")),
             "card": lambda m: 12 <= len(digits(m)) <= 19 and privacy.luhn(digits(m)), "phone": lambda m: 9 <= len(digits(m)) <= 15}
    found = [(m.start(), list(PATTERNS).index(k), m.end(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid[k](m)]
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_patterns_equal_plain_regular_expressions():
    # Made-up personal data, broken forms included.
    for text in ["a@b.c@d.e f@g", "x.@y.z.. @a.b q@@w.e", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112",
                 "+1 (632) 555-4827. +12 +49 30 1234567", "é me+tag@mail.example.com,10.0.0.1"]:
        assert privacy.pattern_spans(text) == plain_spans(text)
    assert privacy.pattern_spans("a" * 300_000 + "@ " + "1" * 300_000) == []


def test_the_field_adds_spans(spark):
    weights = privacy.train()
    text = "write to ann at corp dot com or call 632-555-4827 in 2024, version 2.0. password=e3b3ed3cc8548923d6 end"
    base, spans = privacy.find(text, weights)
    assert base == [] and [s[2] for s in spans] == ["email", "phone", "secret"]
    assert privacy.redacted(text, spans).endswith("in 2024, version 2.0. <secret> end")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a@b.de")], "doc_id long, text string")
    assert [r.text for r in privacy.redact(docs).orderBy("doc_id").collect()] == [None, "", "<email>"]


def test_secrets_without_digits_and_upper_case_addresses():
    # Made-up secrets and addresses.
    weights = privacy.train()
    for text, kind, value in [("the login is password=correcthorsebattery for all of them", "secret", "password=correcthorsebattery"),
                              ("set PASSWORD=CORRECTHORSE here", "secret", "PASSWORD=CORRECTHORSE"),
                              ("write to ANN AT CORP DOT COM please", "email", "ANN AT CORP DOT COM")]:
        assert [(k, text[a:b]) for a, b, k in privacy.find(text, weights)[1]] == [(kind, value)]
    assert privacy.find("he forgot his password yesterday, and the key to success is patience", weights)[1] == []
