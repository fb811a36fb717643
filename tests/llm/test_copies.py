"""Repeated lines, near copies and benchmark passages against plain comparisons of every pair."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from staysearch.llm import decontamination, line_dedup, simhash
from staysearch.llm.components import connected_components

LONG = "the quick brown fox jumps over the lazy dog near the old river bank"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_and_segments_find_every_close_pair():
    rng = random.Random(1)
    for edits in (1, 2, 3):
        for _ in range(400):
            a = "".join(rng.choice("abé") for _ in range(rng.randint(30, 36)))
            b = list(a)
            for _ in range(rng.randint(0, edits + 1)):
                i = rng.randrange(len(b))
                b[i : i + rng.randint(0, 1)] = rng.choice(["", "a", "é", "x"])
            b = "".join(b)
            close = edit_distance(a, b) <= edits
            assert line_dedup.within_edits(a, b, edits) == close
            if close and a != b:
                own, probes = ({*x} for x in line_dedup.segment_keys(max(a, b, key=len), edits))
                assert (own | probes) & {*line_dedup.segment_keys(min(a, b, key=len), edits)[0]}


def test_lines_within_their_word_edits_share_a_segment():
    rng = random.Random(2)
    for n in [*range(6, 45)] * 8 + [60, 99, 150] * 20:
        a = [str(rng.randrange(9)) for _ in range(n)]
        b = a[:]
        for _ in range(rng.randint(0, line_dedup.word_edits(n) + 1)):
            i = rng.randrange(len(b))
            b[i : i + rng.randint(0, 1)] = rng.choice([[], ["new"]])
        edits = edit_distance(a, b)
        assert line_dedup.distance(a, b) == edits
        short, long = sorted((a, b), key=len)
        if edits <= line_dedup.word_edits(len(short)):
            own, probes = line_dedup.word_keys(" ".join(long))
            assert {*own, *probes} & {*line_dedup.word_keys(" ".join(short))[0]}


def test_lines_with_changed_words_are_near_copies(documents):
    line = "The flat is close to the old harbour and has two rooms with a view of the sea"
    long = " ".join(f"{line} {i}" for i in range(4))
    texts = [line, line.replace("harbour", "market"), line.replace("harbour", "market").replace("two", "three").replace("sea", "hill"),
             long, long.replace("harbour", "market", 2).replace("rooms 3", "x"), long.replace("The flat is", "A house was", 1),
             long.replace("The flat is", "A house was")]
    out = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert out == {1: 0, 2: 1, 3: 0, 4: 0, 5: 1, 6: 1, 7: 0}


def test_dropped_lines_equal_a_comparison_of_all_pairs(documents):
    """Made-up families of lines that differ by words, by characters, and by words joined or split."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    lines = []
    for n in [5, 6, 7, 12, 21, 41, 60]:
        for _ in range(3):
            first = " ".join(word() for _ in range(n))
            for _ in range(9):
                words = first.split(" ")
                for _ in range(rng.randint(0, 1 + n // 20)):
                    words[rng.randrange(len(words))] = word()
                line, i = " ".join(words), rng.randrange(len(first) - 8)
                lines.append(line if rng.random() < 0.4 else line[:i] + rng.choice(["", " ", "x"]) + line[i + rng.randint(0, 1) :])
    rng.shuffle(lines)
    root = list(range(len(lines)))
    for i, j in combinations(range(len(lines)), 2):
        a, b = lines[i], lines[j]
        few = min(a.count(" "), b.count(" ")) + 1
        allowed = max(1, few // line_dedup.WORDS_PER_EDIT) if few >= line_dedup.MIN_WORDS else 0
        if a == b or min(len(a), len(b)) >= line_dedup.MIN_CHARS and (edit_distance(a, b) <= 1 or edit_distance(a.split(" "), b.split(" ")) <= allowed):
            root = [root[i] if r == root[j] else r for r in root]
    expected = {i + 1: int(r in root[:i]) for i, r in enumerate(root)}
    assert {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(documents(lines)).collect()} == expected
    assert 0 < sum(expected.values()) < len(lines)


def test_lines_stay_where_they_stand_first(documents):
    docs = documents(
        [f"{LONG}\nfirst", f"second\n\n{LONG}", f"{LONG.replace('lazy', 'lzy')}\nthird\nthird", None, "", f"{LONG} and on"],
        [(None, f"{LONG}\n{LONG}"), (1, f"{LONG}\nfirst")])
    out = [(r.doc_id, r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(out, key=str) == sorted([
        (1, f"{LONG}\nfirst", 0), (1, f"{LONG}\nfirst", 0), (2, "second\n", 1), (3, "third", 2), (4, None, 0), (5, "", 0),
        (6, f"{LONG} and on", 0), (None, LONG, 1)], key=str)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)]
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(documents):
    texts = [LONG * 9, LONG.upper() * 9, LONG * 9 + " end", None, "", " \n", "one", "one two", "É é É x", "a " * 3000]
    found = {r.doc_id: r for r in simhash.simhash_components(documents(texts, [(None, "one")])).collect()}
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    groups = {i: i for i in marks}
    for _ in marks:
        for a, b in combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                groups[a] = groups[b] = min(groups[a], groups[b])
    assert {i: (found[i].fingerprint, found[i].component_id) for i in marks} == {
        i: (f"{m:016x}", groups[i]) for i, m in marks.items()}
    assert found[None].component_id == 7


def test_trie_join_links_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", 40)  # deal out some levels of the trie
    monkeypatch.setattr(simhash, "FRONTIER", 100)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 300), dtype=np.uint64)
    marks = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1] ^ np.uint64(1 << 63)]))
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "mark long")
    links = {frozenset(map(tuple, [r])) for r in simhash.fingerprint_links(table).collect()}
    root = {int(m): int(m) for m in marks.view(np.int64)}
    near = [(int(a), int(b)) for a, b in combinations(marks.view(np.int64), 2) if ((int(a) ^ int(b)) % 2**64).bit_count() <= 2]

    def groups(pairs):
        of = dict(root)
        for _ in range(8):
            for a, b in pairs:
                of[a] = of[b] = min(of[a], of[b])
        return of

    assert near and groups([next(iter(x)) for x in links]) == groups(near)


def test_leaks_are_found_word_by_word(spark, documents):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda mu"
    texts = ["so " + item.upper() + " end", "x beta gamma delta epsilon zeta eta theta iota kappa", "", None,
             "x beta gamma delta epsilon zeta eta theta iota kappa lambda", "then short! item", "clean words only"]
    items = spark.createDataFrame([(10, item, 1), (9, "Short item", 1), (8, None, 1), (7, "", 1), (None, "clean words", 1)],
                                  "item_id long, text string, doc_id long")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_leaks(documents(texts), items).collect()}
    assert found == {1: (14, 12, [10]), 2: (10, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (11, 10, [10]),
                     6: (3, 2, [9]), 7: (3, 0, [])}
    none = decontamination.find_leaks(documents(texts), items.limit(0)).collect()
    assert {r.n_hit for r in none} == {0} and len(none) == len(texts)
