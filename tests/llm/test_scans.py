"""Licence and secret scans against plain Python."""

import base64
import random
import re

from pyspark.sql import functions as F

from leadspark.llm.licences import licence_notices
from leadspark.llm.reports import document_secrets
from leadspark.llm.secrets import FORMS, find_secrets, redact

PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_licence_phrases_at_all_places(spark):
    # Made-up texts around licence phrases.
    rng = random.Random(2)
    bits = ["Under the MIT-License.", "under the mit", "license", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc", "by", "nc", "the é", "x", "\n", "Version 2", "apache license"]
    texts = [" ".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(300)]
    texts += [None, "", "apache", "license version 2", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in licence_notices(df).collect():
        words = _words(texts[r.doc_id])
        want = sorted(i for p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert r.n_words == len(words)
        assert sorted(h.start for h in r.hits if h.phrase) == want
    assert [h.label for h in licence_notices(df.filter("doc_id = 304")).first().hits] == ["mit"]


def test_titles_and_headers_of_common_licences(spark):
    header = "# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    texts = {
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "gpl-3",
        header.format(":", "", 3): "gpl-3",
        header.format(";", "", 2): "gpl-2",
        header.format(";", "Lesser ", "2.1"): "lgpl-2",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "agpl-3",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that": "isc",
        "Mozilla Public License Version 2.0": "mpl-2",
        "The general public may license version 3 of the GNU header.": "",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: ",".join(sorted({h.label for h in r.hits})) for r in licence_notices(df).collect()}
    assert found == dict(enumerate(texts.values()))


def _known(text):
    patterns = [
        r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "AKIA[A-Z0-9]+",
        "[0-9a-f]+",
    ]
    length = [lambda m: len(m[2]) >= 8, lambda m: len(m[0]) >= 16, lambda m: len(m[0]) >= 32]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if length[k](m))


def test_known_forms_of_secrets(spark):
    # Made-up credentials for the test.
    rng = random.Random(4)
    bits = ["token=", "secret: ", "API_KEY = '", "password", '"', "=", "abcdefgh", "AKIA", "0123456789ABCDEF", "deadbeef" * 4, "f", "é😀", " ", "\n", "passwd:short", "apikey:x", "AKIAAKIA"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(14))) for _ in range(400)] + [None, "", "token=secret: abcdefghijk"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, secrets int").repartition(3)
    for r in find_secrets(df).collect():
        assert [(s.start, s.kind, s.end) for s in r.secrets if s.kind < len(FORMS)] == _known(r.text), r.text


def test_random_strings_are_found_and_words_left_alone(spark):
    # Made-up keys among long ordinary words, names and paths.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["tion", "ing", "er", "the", "an", "on", "st", "le"]) for _ in range(12))
    plain = [f"see {word()} and some_long_variable_name_2 or docs/reference/page/index-2024 {word()}" for _ in range(300)]
    keys = [base64.b64encode(bytes(rng.randrange(256) for _ in range(36))).decode() for _ in range(30)]
    rows = list(enumerate(plain + [f"é {k} end" for k in keys]))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    hit = {r.doc_id: r.t for r in found.filter(F.size("secrets") > 0).select("doc_id", redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert min(hit) >= len(plain)
    assert len(hit) >= 27
    assert set(hit.values()) == {"é [SECRET] end"}


def test_rare_keys_of_every_encoding_are_found(spark):
    # Made-up keys, one in about 250 long ordinary strings.
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["tion", "ing", "er", "the", "an", "on", "st", "le"]) for _ in range(12))
    name = lambda: rng.choice([word(), word().upper(), f"{word()}_{rng.randrange(100)}", "/".join(word()[:9].title() for _ in range(3)), str(rng.randrange(10**24, 10**25))])
    plain = [" ".join(name() for _ in range(25)) for _ in range(600)]
    kinds = [("0123456789ABCDEF", 40), ("0123456789abcdef", 28), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32)]
    keys = ["".join(rng.choice(chars) for _ in range(n)) for chars, n in kinds for _ in range(20)]
    found = find_secrets(spark.createDataFrame(list(enumerate(plain + [f"a {k} b" for k in keys])), "doc_id long, text string"))
    hit = {r.doc_id - len(plain) for r in found.filter(F.size("secrets") > 0).collect()}
    assert all(len(hit & set(range(i, i + 20))) >= 17 for i in (0, 20, 40))
    assert len([i for i in hit if i < 0]) <= 2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(empty).count() == 0
    assert licence_notices(empty).count() == 0


def test_secrets_are_counted_by_form(spark, scratch):
    # Made-up credentials, two of one form and in another order than the forms are listed in.
    texts = {1: "f" * 32 + " token=abcdefgh1 " + "0" * 40, 2: "AKIA" + "Z" * 12, 3: "secret: short, password: longenough", 4: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in document_secrets(spark, scratch).collect()}
    assert found == {1: (1, 0, 2), 2: (0, 1, 0), 3: (1, 0, 0), 4: (0, 0, 0)}
