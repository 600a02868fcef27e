"""Operators that compare documents with each other, against plain Python versions."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import language, line_dedup, mixing, simhash


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if group[j] < group[i] and (a ^ b).bit_count() <= 2:
                    group[i], changed = group[j], True
    return group


def test_near_duplicates_match_brute_force(documents):
    words = [f"w{k * k % 101}" for k in range(400)]
    texts = [" ".join(words[s : s + 200]) for s in range(0, 40, 5)]
    texts += [t + f" extra{k}" for k, t in enumerate(texts)] + [texts[0].upper(), "", None, " \n", "one", "one two", "ONE two"]
    rows = [(k * 3 + 1, t) for k, t in enumerate(reversed(texts))]
    want = slow_components([(i, slow_simhash(t)) for i, t in rows])
    got = simhash.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.print % 2**64 for r in got} == {i: slow_simhash(t) for i, t in rows}
    assert {r.doc_id: r.component_id for r in got} == want


def test_index_finds_every_near_pair():
    draw = np.random.default_rng(7)
    prints = draw.integers(0, 2**63, 60, dtype=np.uint64)
    for _ in range(3):
        prints = np.concatenate([prints, prints ^ (np.uint64(1) << draw.integers(0, 64, len(prints)).astype(np.uint64))])
    index = simhash.GrayIndex(np.unique(prints))
    found = {pair for a, b in index.links(2) for pair in zip(a.tolist(), b.tolist())}
    distance = np.bitwise_count(index.prints[:, None] ^ index.prints)
    assert found == set(zip(*(side.tolist() for side in np.nonzero(np.triu(distance <= 2, 1)))))


def test_large_nodes_are_split_without_losing_links(spark):
    draw = np.random.default_rng(3)
    near_zero = [sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 6), replace=False)) for _ in range(300)]
    prints = sorted({p - 2**64 if p >> 63 else p for p in near_zero})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), most=8).collect()
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        assert a == b or (a in group and b in group)
        group[root(a)] = root(b)
    want = slow_components([(k, p % 2**64) for k, p in enumerate(prints)])
    got = {}
    for k, p in enumerate(prints):
        got.setdefault(root(p), set()).add(k)
    expected = {}
    for k, first in want.items():
        expected.setdefault(first, set()).add(k)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_one_document_of_each_near_group_stays(documents):
    text = " ".join(f"w{k}" for k in range(300))
    rows = [(5, text), (3, text), (3, text), (9, text + " more"), (7, "something else entirely"), (None, "no id but a text of its own")]
    kept = simhash.keep_one_of_each_group(documents(rows).selectExpr("*", "1 AS `key`", "2 AS `row`", "3 AS id")).collect()
    assert Counter(r.doc_id for r in kept) == {3: 1, 7: 1, None: 1}
    assert {(r.key, r.row, r.id) for r in kept} == {(1, 2, 3)}
    assert simhash.keep_one_of_each_group(documents([])).count() == 0


def test_different_texts_stay_whatever_their_ids(documents):
    texts = [" ".join(f"{name}{k * k % 97}" for k in range(120)) for name in "abcdefg"]
    rows = [(None, t) for t in texts[:5]] + [(4, texts[5]), (4, texts[6]), (4, texts[6]), (None, texts[0]), (9, texts[1])]
    kept = simhash.keep_one_of_each_group(documents(rows)).collect()
    assert sorted(r.text for r in kept) == sorted(texts) and Counter(r.doc_id for r in kept) == {None: 4, 4: 2, 9: 1}


def passage(name, words):
    return " ".join(f"{name}{k}" for k in range(words))


def test_later_repeats_are_cut_and_the_rest_stays(documents):
    shared = "\n".join([passage("a", 8), passage("b", 60), passage("c", 9)])
    loop = "\n".join(["again and again"] * 60)
    rows = [
        (1, f"{passage('x', 30)}\n{shared}\n{passage('y', 5)}"),
        (2, f"{passage('p', 30)}\n{shared}\n{passage('q', 30)}"),
        (3, shared),
        (4, f"short line\n{passage('r', 30)}"),
        (5, f"short line\n{passage('s', 30)}"),
        (6, loop),
        (7, None),
        (8, ""),
        (9, passage("t", 3)),
        (10, passage("t", 3)),
    ]
    got = {r.row.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    text = dict(rows)
    assert got == text | {2: f"{passage('p', 30)}\n{passage('q', 30)}", 3: "", 6: got[6]}
    assert 0 < got[6].count("again and again") < 60
    kept = line_dedup.cut_repeated_lines(documents(rows).selectExpr("*", "1 AS `row`", "2 AS id", "3 AS lines")).collect()
    assert {r.doc_id for r in kept} == set(text) - {3}
    assert next(r.n_chars for r in kept if r.doc_id == 2) == len(got[2])


def test_every_repeat_over_fifty_words_is_found_and_no_line_is_lost(documents):
    draw = np.random.default_rng(11)
    pool = [passage(f"l{k}_", int(draw.choice([1, 3, 12, 26, 70]))) for k in range(40)]
    rows = []
    for i in range(40):
        start, length = draw.integers(0, 30), draw.integers(3, 10)
        rows.append((i, "\n".join([passage(f"own{i}_", 4), *pool[start : start + length], passage(f"end{i}_", 4)])))
    got = {r.row.doc_id: (r.text or "").split("\n") for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert {line for _, t in rows for line in t.split("\n")} == {line for lines in got.values() for line in lines}
    seen = set()
    for i, text in rows:
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(line.split()) for line in run) >= 50 and run in seen:
                    assert "\n".join(run) not in "\n".join(got[i]), (i, run)
        seen |= {tuple(lines[a:b]) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)}


def test_repeats_are_cut_whole_beside_a_line_that_stands_alone_earlier(documents):
    rows, want = [], {}
    for k in range(8):
        middle = passage(f"m{k}_", 30)
        shared = "\n".join([passage(f"l{k}_", 15), middle, passage(f"r{k}_", 15)])
        alone, one, other = (f"{passage(f'{x}{k}_', 30)}\n{{}}\n{passage(f'{x}{k}_end', 30)}" for x in "abc")
        rows += [(k, alone.format(middle)), (10 + k, one.format(shared)), (20 + k, other.format(shared))]
        want[20 + k] = other.replace("{}\n", "")
    got = {r.row.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert {i: got[i] for i in want} == want


def test_words_between_tabs_count(documents):
    row = passage("cell", 60).replace(" ", "\t")
    rows = [(1, f"{passage('a', 3)}\n{row}\n{passage('b', 3)}"), (2, f"{passage('c', 3)}\n{row}\n\n{passage('d', 3)}")]
    got = {r.row.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert got == {1: rows[0][1], 2: f"{passage('c', 3)}\n\n{passage('d', 3)}"}


def test_repeated_rows_and_null_ids_are_one_document(documents):
    text = passage("z", 80)
    rows = [(2, text), (2, text), (None, text), (None, passage("n", 80))]
    got = line_dedup.without_repeated_lines(documents(rows)).collect()
    assert sorted((r.row.doc_id or 0, r.text) for r in got) == sorted([(2, text), (2, text), (0, ""), (0, passage("n", 80))])
    assert line_dedup.without_repeated_lines(documents([])).count() == 0


def test_targets_are_shared_by_weight_up_to_the_cap():
    sizes = {"a": 100, "b": 100, "c": 100, None: 100}
    assert mixing.share_out(sizes) == pytest.approx({"a": 200, None: 200, "b": 400 / 3, "c": 200 / 3})
    assert mixing.share_out({}) == {} and mixing.share_out({"a": 0}) == {"a": 0}


def test_flow_repeats_only_when_nothing_else_is_left():
    supply, members = {"A": 10, "B": 10, "AB": 10}, {"A": ["a"], "B": ["b"], "AB": ["a", "b"]}
    assert mixing.cheapest_flow(supply, members, {"a": 20, "b": 10}) == {"A": 10, "B": 10, "AB": 10}
    taken = mixing.cheapest_flow(supply, members, {"a": 35, "b": 0})
    assert sum(taken.values()) == 35 and taken["B"] == 0


def test_mix_comes_near_its_targets(spark, documents, save):
    rows = [(i, "w " * (1 + i * i % 90), "en", ["a", "b", "c", None][i % 4] if i % 3 else "a") for i in range(400)]
    root = save("documents", documents([*rows, (1000, None, None, "c"), (1001, "", None, "d")]))
    got = mixing.document_mix(spark, root).collect()
    assert len(got) == len(rows) + 2 and sorted(got) == sorted(mixing.document_mix(spark, root).collect())
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.005 * own[0].target


def test_one_long_document_does_not_end_the_selection(spark):
    rows = [(1000 * s + k, [f"s{s}"], 6000 if k == 0 else 30) for s in range(8) for k in range(201)]
    mix = mixing.plan_mix(spark.createDataFrame(rows, "id long, sources array<string>, size long"), weights=(1,), share=0.25)
    got = Counter()
    for r in mix.taken(spark.createDataFrame(rows, "id long, sources array<string>, size long")).collect():
        got[r.sources[0]] += r.taken
    assert mix.targets == {f"s{s}": 3000 for s in range(8)} == dict(got)


def test_mixed_documents_are_whole_and_repeat(documents):
    rows = [(i, f"text {i}", "en", "ab"[i % 2]) for i in range(100)] + [(200, None, None, None)]
    mixed = mixing.mix_documents(documents(rows).selectExpr("*", "1 AS size", "2 AS taken", "3 AS `row`"))
    got = mixed.collect()
    counts = Counter(r.doc_id for r in got)
    assert len(got) == 150 and max(counts.values()) <= 2 and 200 not in counts
    assert all(r.text == f"text {r.doc_id}" and (r["size"], r.taken, r.row) == (1, 2, 3) for r in got)
    assert mixing.mix_documents(documents([])).count() == 0


def test_stages_keep_clashing_columns(documents):
    docs = documents([(i, "the cat and the dog", "en", "a") for i in range(5)] + [(9, "der hund und die katze", "de", "a")] * 2)
    out = language.drop_unclear_languages(docs.selectExpr("*", "1 AS language", "2 AS margin", "3 AS `row`"))
    assert out.columns == [*docs.columns, "language", "margin", "row"] and out.count() == 7
