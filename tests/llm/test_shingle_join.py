"""Near-duplicate components against a plain comparison of all pairs."""

import random
import re

import pytest

from leadspark.llm import shingle_join
from leadspark.llm.shingle_join import near_duplicates


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _expected(rows):
    sets = [_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 75 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def _result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_shingles", "component_id").collect())


def _edited(words, rng, share):
    return [rng.choice(["zig", "zag", "zog"]) + str(rng.random()) if rng.random() < share else w for w in words]


def test_components_equal_those_of_all_pairs(spark):
    # Texts made up for the test: clusters of copies edited more or less, around the threshold.
    rng = random.Random(3)
    rows, passage = [], [f"p{i}" for i in range(60)]
    for _ in range(12):
        base = [f"w{rng.randrange(40)}" for _ in range(rng.choice([6, 30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 15])):
            words = _edited(base, rng, rng.choice([0, 0.01, 0.03, 0.05]))
            rows.append((len(rows) + 1, " ".join(words + (passage if rng.random() < 0.3 else []))))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one\u000btwo "), (905, "one two three"), (906, "É a b c d"), (907, "é a b c d")]
    rows += [(908, rows[3][1].upper()), (0, rows[20][1]), (20, rows[20][1]), (909, "  x\u0085y")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, "k") for d, t in rows], "doc_id long, text string, key string").repartition(3)
    assert _result(near_duplicates(df)) == _expected(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("copies", [400])
def test_large_group_of_copies_is_one_component(spark, copies):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(_edited(base, rng, 0.01 * (i % 5)))) for i in range(copies)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert _result(near_duplicates(df)) == _expected(rows)


def test_many_small_buckets_change_nothing(spark, monkeypatch):
    texts = [" ".join(str((i // 3 * 40 + k) % 977) for k in range(40 + i % 3)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(near_duplicates(docs).collect())
    monkeypatch.setattr(shingle_join, "BUCKET_SHINGLES", 100)
    monkeypatch.setattr(shingle_join, "UPPER", 4)
    assert sorted(near_duplicates(docs).collect()) == whole
    assert len({r.component_id for r in whole}) == 20


def test_only_texts_that_may_have_a_partner_are_dealt_whole(spark, monkeypatch):
    # Texts made up for the test: 60 share one line only, and two are nearly the same.
    line = " ".join(f"l{i}" for i in range(12))
    rows = [(i, " ".join(f"{i}w{k}" for k in range(200)) + " " + line) for i in range(60)]
    rows += [(60, rows[7][1] + " end"), (61, "one two"), (62, "One  two"), (63, "one two three")]
    dealt, among = [], shingle_join.among
    monkeypatch.setattr(shingle_join, "among", lambda docs, ids, key: dealt.append(ids.count()) or among(docs, ids, key))
    assert _result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == _expected(rows)
    assert dealt == [4]
