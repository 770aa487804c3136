"""Common lines, conversation repair and the filter audit against plain Python, on made-up rows."""

import hashlib
import heapq
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadspark.llm import line_index
from leadspark.llm.conversation_repair import apply_repairs, cheapest_edits, digest_turns, mark_faults, plan_repairs
from leadspark.llm.filter_audit import document_cells, filter_interactions
from leadspark.llm.line_index import common_lines, document_lines, drop_common_lines, find_slots, index_lines, perfect_hash
from leadspark.llm.reports import conversation_repairs

SPACE = " \t\n\v\f\r"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def _lined_texts():
    rng = random.Random(3)
    lines = ["", " ", "Home", " home\r", "HOME\t", "É", "é", "x", "a b", "a  b", "\u0085", "日本"]
    texts = ["\n".join(rng.choice(lines + [str(rng.random())]) for _ in range(rng.randrange(1, 7))) for _ in range(120)]
    return [*texts, None, "", "\n", "home\n" * 5000 + "end", *["copy\nof a text"] * 40]


@pytest.mark.parametrize("min_docs,min_chars", [(10, 1), (30, 2), (1, 1)])
def test_common_lines_are_dropped_whatever_the_index_size(spark, monkeypatch, min_docs, min_chars):
    monkeypatch.setattr(line_index, "SHARD_LINES", 20)
    monkeypatch.setattr(line_index, "COPY_PLACES", 50)
    texts = _lined_texts()
    rows = [(i if i % 7 else None, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines int").repartition(5)
    counts = Counter(k for t in texts for k in {_key(line) for line in (t or "").split("\n")})
    want = []
    for i, text, line, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < min_chars or counts[_key(x)] < min_docs]
        want.append((i, None if text is None else "\n".join(kept), line, len(lines), len(lines) - len(kept)))
    found = drop_common_lines(docs, min_docs, min_chars)
    assert found.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    order = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(want, key=order)


def test_other_documents_may_ask_the_index(spark):
    known = spark.createDataFrame([(i, "shared\n" + str(i)) for i in range(12)], "doc_id long, text string")
    asking = spark.createDataFrame([(1, "new\nSHARED \n3"), (2, "nothing")], "doc_id long, text string")
    found = common_lines(document_lines(asking), index_lines(document_lines(known)))
    assert [r.position for r in found.collect()] == [1]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    for n in (0, 1, 2, len(keys)):
        sizes, bits, slots = perfect_hash(keys[:n])
        assert sorted(slots) == list(range(n))
        assert (find_slots(keys[:n], sizes, bits) == slots).all()


def _cheapest(turns):
    """Shortest path over (turns read, last role), with the audit to break ties."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    todo, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(todo)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        heapq.heappush(todo, (cost + 2, audit + "I", at, due[last]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, last))
            if fault in "t-":
                cost += fault == "t"
                heapq.heappush(todo, (cost + 2, audit + "R", at + 1, due[last]))
                if role == due[last] or (role == "s" and not last):
                    heapq.heappush(todo, (cost, audit + "K", at + 1, role))


def test_repairs_are_the_cheapest_with_the_smallest_audit():
    rng = random.Random(4)
    for _ in range(2000):
        turns = [rng.choice("suuaa-") + rng.choice("---tbd") for _ in range(rng.randrange(9))]
        assert cheapest_edits("".join(turns)) == _cheapest(turns), turns
    assert cheapest_edits("u-a-" * 2000) == (0, "K" * 4000)


def test_conversations_are_repaired(spark):
    # Made-up turns, damaged on purpose.
    long = "very long " * 50_000 + "."
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Cut off"), (2, 5, "user", "Cut off"), (2, 9, "assistant", " "), (2, None, "user", "Why?"),
        (3, None, None, None),
        (4, 1, "system", "Only this."),
        (5, 0, "user", long), (5, 1, "user", "Go on."),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn int, role string, text string, edit string, position int").repartition(4)
    found = {r.conv_id: r for r in conversation_repairs(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    want = {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello.")),
        2: (3, 1, 1, 1, 2, 9, "KRDD", None),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 0, 0, 0, 3, "D", digest()),
        5: (0, 0, 0, 0, 1, 2, "KR", digest("user:" + long, "assistant:Go on.")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me.")),
    }
    for conv, values in want.items():
        got = tuple(found.pop(conv))[1:]
        assert got[:7] == values[:7] and values[7] in (None, got[7]), (conv, got)
    assert not found
    marked = mark_faults(turns)
    repaired = apply_repairs(marked, plan_repairs(marked)).filter("conv = 2").orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in repaired] == [("K", "user", "Why?"), ("R", "assistant", "Cut off")]


def test_filters_are_audited_in_every_order(spark):
    rng = random.Random(5)
    texts = ["word " * 300, " ".join(map(str, range(250))), "UP " + "down " * 20, "a & b", "", None, " ".join(f"W{i}" for i in range(220)), "x " * 10**6]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(150)]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, lang string, part string").repartition(6)
    labels = spark.createDataFrame(marks + marks[:9], "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    fails, seen = {}, set()
    for i, text, _ in rows:
        text = text or ""
        words = text.split()
        checks = [len(words) < 200, 2 * len(set(words)) < len(words), 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in "#$%&*|" for c in text), text in seen]
        fails[i] = {name for name, failed in zip("ABCDE", checks) if failed}
        seen.add(text)
    want, shapley = {}, Counter()
    for part in ("en", "de", ""):
        own = [i for i, _, lang in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] for i in own) - len(out)
                left -= out
                shapley[part, name] += len(out)
                want[part, order, step] = (len(left), len(out), redundant, sum(fails[i] == {name} for i in own), len(out & good), len(out & toxic))
    found = filter_interactions(document_cells(docs, labels)).collect()
    assert len(found) == len(want)
    for r in found:
        assert tuple(r)[3:9] == want[r.part, tuple(r.filter_order), r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_common_lines(docs).count() == 0
    assert filter_interactions(document_cells(docs, labels)).count() == 0
    marked = mark_faults(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert digest_turns(apply_repairs(marked, plan_repairs(marked))).count() == 0
