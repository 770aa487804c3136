"""The stages of the corpus pipeline, one after another, on documents made up for the test."""

import random

import corpus_pipeline


def test_each_stage_on_odd_documents(spark):
    rng = random.Random(3)
    syllables = {"en": ["th", "he", "ing", "er", "st"], "fr": ["eau", "que", "é", "ou", "ai"]}

    def text(lang, n=60):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))

    rows = [(i, text(lang), lang, f"https://{lang}{i % 2}.org") for i in range(60) for lang in [rng.choice(["en", "fr"])]]
    copied, secret = text("en"), "AKIA" + "Q7ZP2M4X9L1K8R3T"  # made up, opens nothing
    rows += [(100, copied, "en", "a"), (101, copied + " ing", "en", "b"), (102, text("en") + " key " + secret, "en", "a")]
    # One id with two languages, rows without an id, a repeated row, rows without text or letters.
    rows += [(103, text("en"), None, None), (103, text("fr"), None, None), (None, text("en"), "en", "a"), (104, text("fr"), "fr", None), rows[0]]
    rows += [(105, None, "en", "a"), (106, "", "en", "a"), (107, "12 34", "en", "a")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, language int")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language", "near_duplicates", "secrets", "mix", "tokens"]

    ids = lambda df: sorted((r.doc_id is None, r.doc_id) for r in df.select("doc_id").collect())
    known = stages["language"](spark, docs, "").persist()
    assert known.columns == docs.columns
    assert ids(known) == sorted((r[0] is None, r[0]) for r in rows if r[0] not in (105, 106, 107))
    assert sorted(r.lang for r in known.filter("doc_id = 103").collect()) == ["en", "fr"]

    single = stages["near_duplicates"](spark, known, "").persist()
    assert single.columns == docs.columns
    assert ids(single) == [i for i in ids(known) if i[1] != 101]

    safe = stages["secrets"](spark, single, "").persist()
    assert safe.columns == docs.columns and ids(safe) == ids(single)
    assert safe.filter(safe.text.contains(secret)).isEmpty() and safe.filter("n_chars <> length(text)").isEmpty()
    unchanged = safe.join(single.select("doc_id", "text"), ["doc_id", "text"], "left_semi")
    assert unchanged.filter("doc_id <> 102").count() == safe.filter("doc_id <> 102").count()

    mixed = stages["mix"](spark, safe, "").persist()
    assert mixed.columns == docs.columns and mixed.join(safe, ["doc_id", "text"], "left_anti").filter("doc_id is not null").isEmpty()

    tokens = stages["tokens"](spark, mixed, "")
    assert tokens.count() == mixed.count() and tokens.filter("size(ids) = 0").isEmpty()
