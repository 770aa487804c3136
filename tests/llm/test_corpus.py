"""Encoding, mixing, chat examples, languages and quality on small made-up rows."""

import hashlib
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadspark.llm.bpe import BytePairs, decode_ids, encode_texts, vocabulary
from leadspark.llm.chat import digest_examples, prefix_examples, unescape, write_examples
from leadspark.llm.language import identify_languages
from leadspark.llm.mixing import mix_documents, mix_sizes
from leadspark.llm.quality import BYTE_CLASS, CLASSES, SPACE, perplexities, rate_quality, train_spelling, train_words

TEXTS = [None, "", "  a\n\n b's  ", "x<|endoftext|> y", "é日本 \u0085 z", "ab" * 3000, " " * 2000 + "x", "the cat's 12 dogs!!\t", "\U0001f600" * 400, "-" * 1500 + "a" * 1501]


def test_encoding_equals_the_library_and_decodes_back(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    content = vocabulary()
    rows = decode_ids(encode_texts(df, content), content).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_long_pieces_stream_through_a_window():
    pairs = BytePairs(vocabulary())
    rng = random.Random(1)
    data = "".join(rng.choice("abcdefghij") for _ in range(5 * pairs.window)).encode()
    assert list(pairs.stream(data)) == list(pairs.merge([data])[0])


def _targets(sizes, weights, share, most):
    left, out, free = share * sum(sizes), {}, dict(enumerate(sizes))
    while free:
        level = left / sum(weights[i % len(weights)] for i in free)
        full = [i for i, s in free.items() if level * weights[i % len(weights)] > most * s]
        if not full:
            return [out.get(i, level * weights[i % len(weights)]) for i in range(len(sizes))]
        for i in full:
            out[i] = most * free.pop(i)
            left -= out[i]
    return [out[i] for i in range(len(sizes))]


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    sources = ["Z", "a", "b", "ä", "\U0001f600", "", None]
    rows = [(i, "w " * rng.randrange(60), sources[min(rng.randrange(12), 6)]) for i in range(900)] + [(900, None, "a"), (901, "one long " * 4000, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    order = ["", "Z", "a", "b", "ä", "\U0001f600", None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in order]
    want = _targets(sizes, [3, 1, 2], 1.5, 2.0)
    found = mix_sizes(df, [3, 1, 2], 1.5)
    taken = {i: 0 for i in range(7)}
    by_id = {i: (t, s) for i, t, s in rows}
    for r in found.collect():
        at = order.index(by_id[r.doc_id][1])
        assert (r.size, r.source_size) == (len((by_id[r.doc_id][0] or "").split()), sizes[at])
        assert r.target == pytest.approx(want[at]) and r.taken in (0, r.size, 2 * r.size)
        taken[at] += r.taken
    largest = [max(len((t or "").split()) for _, t, s in rows if s == name) for name in order]
    assert all(abs(taken[i] - want[i]) <= largest[i] / 2 + 1 for i in range(7))
    assert sorted(found.collect()) == sorted(mix_sizes(df.repartition(2), [3, 1, 2], 1.5).collect())
    mixed = mix_documents(df, [3, 1, 2], 1.5)
    assert mixed.columns == df.columns
    words = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect() if r.n}
    assert words == {r.doc_id: r.taken for r in found.collect() if r.taken}
    assert all(r.text == by_id[r.doc_id][0] for r in mixed.collect())


def test_mix_keeps_the_only_document_of_small_sources(spark):
    rows = [(i, "a b c d e f " * size, f"host{i:02}") for i, size in enumerate([10] * 30 + [500])] + [(99, "x", "host99")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share in (1.5, 0.2):
        mixed = mix_documents(df, [3, 1, 2], share).collect()
        assert {(r.doc_id, r.text) for r in mixed} == {(i, t) for i, t, _ in rows}
        assert sum(r.taken for r in mix_sizes(df, [3, 1, 2], share).collect()) == sum(len(r.text.split()) for r in mixed)


def test_chat_examples_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    bits = ["[INST]", " [/INST]", "</s>", "\\", "[", "INST]", "<", "/s>", "é\n", "[ROLE] ", " [/ROLE]", "x"]
    rng = random.Random(8)
    text = lambda: "".join(rng.choice(bits) for _ in range(rng.randrange(8)))
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a [/ROLE]"]), text() or None) for c in range(60) for t in range(rng.randrange(1, 7))]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, piece int").repartition(4)
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    found = digest_examples(prefix_examples(df)).collect()
    assert len(found) == 60
    for r in found:
        turns = [(role, t or "") for c, _, role, t in rows if c == r.conv_id]
        replies = [t for role, t in turns if role == "assistant"]
        assert (r.n_turns, r.loss_chars) == (len(turns), sum(map(len, replies)))
        assert r.turns_sha256 == digest(f"{role}\n{t}\n" for role, t in turns)
        assert r.loss_sha256 == digest(replies)
    examples = prefix_examples(df.filter("conv_id = 3")).orderBy("position").collect()
    assert [e.example for e in examples] == [sum(x.loss_end is not None for x in examples[:i]) for i in range(len(examples))]


def test_examples_show_all_turns_up_to_their_reply(spark):
    # Made-up conversations.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "system", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e"), (2, 0, "user", "f")]
    found = prefix_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "example").collect()
    first = "[INST] a [/INST]b</s>"
    second = first + "[ROLE] system [/ROLE]c</s>d</s>"
    assert [(r.conv_id, r.position, r.text) for r in found] == [(1, 1, first), (1, 3, second), (1, 4, second + "[INST] e [/INST]"), (2, 0, "[INST] f [/INST]")]
    assert [r.loss_end and r.text[r.loss_start : r.loss_end] for r in found] == ["b", "d", None, None]


def test_every_reply_is_the_target_of_one_example(spark):
    # Made-up conversations; one is long, one has no reply, one ends with a question.
    talks = {1: ["u", "a", "u", "a"], 2: ["u"], 3: ["s", "u", "a", "u"], 4: ["u", "a"] * 150, None: ["a"]}
    names = {"u": "user", "a": "assistant", "s": "system"}
    rows = [(c, t, names[r], f"</s>{r}{t}" + "é" * 90) for c, turns in talks.items() for t, r in enumerate(turns)]
    df = spark.createDataFrame([*rows, (5, 0, "assistant", None)], "conv_id long, turn int, role string, text string").repartition(3)
    found = {(r.conv_id, r.example): r for r in write_examples(prefix_examples(df)).collect()}
    replies = {(c, sum(r == "a" for r in turns[:t])): t for c, turns in talks.items() for t, r in enumerate(turns) if r == "a"}
    assert set(found) == {*replies, (5, 0)}
    text = {(c, t): x for c, t, _, x in rows}
    for (conv, number), turn in replies.items():
        example = found[conv, number]
        assert unescape(example.text[example.loss_start : example.loss_end]) == text[conv, turn]
        assert example.text[example.loss_end :] == "</s>"
        before = unescape(example.text[: example.loss_start])
        assert all(text[conv, t] in before for t in range(turn)) and text[conv, turn] not in before


def _made_up(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_are_told_apart_despite_wrong_labels(spark):
    rng = random.Random(5)
    kinds = {"en": ["th", "he", "ing", "er"], "fr": ["eau", "que", "é", "ou"]}
    rows, truth = [], {}
    for i in range(400):
        lang = rng.choice(["en", "fr"])
        truth[i] = lang
        declared = lang if rng.random() < 0.9 else rng.choice(["en", "fr", None, "??"])
        rows.append((i, _made_up(rng, kinds[lang], 40), declared and declared.upper() + "-X", f"https://{lang}.site{i % 3}.org/p?q={i}"))
    rows += [(900, None, None, None), (901, "", "en", "https://en.site1.org"), (902, "12 34 !!", "fr", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in identify_languages(df).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].language == lang and found[i].accepted for i, lang in truth.items()) >= 396
    assert not any(found[i].accepted for i in (900, 901, 902)) and found[901].language == "en"


def test_quality_separates_noise_from_text_like_the_trusted(spark):
    rng = random.Random(6)
    good = [(i, _made_up(rng, ["th", "he", "ing", "er"], 60), "en") for i in range(400)]
    noise = [(1000 + i, "".join(rng.choice("%$#!| qxzjkvw") for _ in range(200)), "en") for i in range(50)]
    df = spark.createDataFrame(good + noise + [(2000, None, None), (2001, "ab", "en"), (2002, good[0][1], None)], "doc_id long, text string, lang string")
    rated = {r.doc_id: r.good for r in rate_quality(df, spark.createDataFrame([(i,) for i in range(200)], "doc_id long")).collect()}
    assert sum(rated[i] for i in range(200, 400)) >= 185
    assert not any(rated[1000 + i] for i in range(50)) and not rated[2000] and not rated[2001] and rated[2002]


def _discounts(counts):
    once, twice, thrice, more = (max(sum(n == i for n in counts), 1) for i in (1, 2, 3, 4))
    y = once / (once + 2 * twice)
    off = [1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * more / thrice]
    return [0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(off))]


def test_perplexity_equals_the_formula(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "é1", "x"]) for _ in range(rng.randrange(3, 30))) for _ in range(40)]
    asked = texts[:5] + ["the dog sat", "zebra", "cat  cat\ncat", texts[0]]
    table = train_spelling(spark.createDataFrame([(t,) for t in texts], "text string"))
    model, unknown = train_words(spark.createDataFrame([(t,) for t in texts], "text string"), table)
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    found = {r.id: r.perplexity for r in perplexities(rows, table, model, unknown, "doc_id", "text", "lang").collect()}

    # A text's last word stands before its first.
    around = lambda text: list(zip([text.split()[-1], *text.split()], text.split()))
    pairs = Counter(p for t in texts for p in around(t))
    follows = Counter(w for _, w in pairs)
    off_pair, off_word = _discounts(pairs.values()), _discounts(follows.values())

    def spelled(word):
        codes = [SPACE] * 3 + [int(BYTE_CLASS[b]) for b in word.encode()] + [SPACE]
        return math.exp(sum(table[sum(c * CLASSES ** (3 - k) for k, c in enumerate(codes[i : i + 4]))] for i in range(len(codes) - 3)))

    def word_chance(word):
        left = sum(off_word[min(n, 3)] for n in follows.values())
        return (follows[word] - off_word[min(follows[word], 3)] + left * spelled(word)) / len(pairs)

    def chance(before, word):
        own = {w: n for (v, w), n in pairs.items() if v == before}
        if not own:
            return word_chance(word)
        n = own.get(word, 0)
        return (n - off_pair[min(n, 3)] + sum(off_pair[min(m, 3)] for m in own.values()) * word_chance(word)) / sum(own.values())

    for i, text in enumerate(asked):
        size = sum(len(w.encode()) + 1 for w in text.split())
        assert found[i] == pytest.approx(math.exp(-sum(math.log(chance(v, w)) for v, w in around(text)) / size), rel=1e-4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert mix_sizes(docs, [3, 1, 2]).count() == mix_documents(docs, [1]).count() == 0
    assert identify_languages(docs).count() == rate_quality(docs, docs).count() == 0
    assert encode_texts(docs, vocabulary()).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert digest_examples(prefix_examples(turns)).count() == 0
