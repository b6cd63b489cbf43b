"""Repeated bytes, near-duplicates and repeated passages against brute force; all texts are made up."""

import random

import pytest
import xxhash

from airstream.llm.components import components
from airstream.llm.line_dedup import aligned_lines, without_repeated_passages
from airstream.llm.repeated_bytes import without_repeated_bytes
from airstream.llm.simhash import covering_masks, keep_one_of_each_group, near_duplicates, near_links

TEXTS = "doc_id long, text string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


def left_by_brute_force(texts, length=200):
    starts, covered = {}, {d: bytearray(len(t)) for d, t in texts.items()}
    for d, t in texts.items():
        for i in range(len(t) - length + 1):
            starts.setdefault(t[i:i + length], []).append((d, i))
    for places in starts.values():
        for d, i in places if len(places) > 1 else ():
            covered[d][i:i + length] = b"\1" * length
    return {d: (bytes(c for c, gone in zip(t, covered[d]) if not gone), bytes(covered[d]).replace(b"\0", b" ").split())
            for d, t in texts.items()}


def test_repeated_bytes_equal_brute_force(spark):
    rng = random.Random(5)
    base, passage = [words(rng, 150) for _ in range(3)], words(rng, 50)
    texts = {900: "", 901: "a" * 199, 902: "b" * 200, 903: "c" * 201, 904: "ab" * 150, 905: "x", 906: "\0" * 300}
    for i in range(50):
        edited = rng.choice(base).split()
        edited[rng.randrange(len(edited))] = f"edit{i}"
        texts[i] = rng.choice([" ".join(edited), f"{words(rng, i)} {passage} {words(rng, 50 - i)}", base[0], words(rng, 3 * i)])
    for i, length in enumerate((199, 200, 201, 260)):
        source = words(rng, 120)
        texts[100 + i], texts[200 + i] = source, words(rng, 5) + source[i * 7:i * 7 + length] + words(rng, 9)
    expected = left_by_brute_force({d: t.encode() for d, t in texts.items()})
    table = spark.createDataFrame([*texts.items(), (999, None)], TEXTS).repartition(5)
    rows = {r.doc_id: r for r in without_repeated_bytes(table).collect()}
    assert rows[999].n_bytes == rows[999].n_removed == rows[999].n_spans == 0
    for d, (kept, spans) in expected.items():
        assert bytes(rows[d].kept) == kept, d
        assert (rows[d].n_removed, rows[d].n_spans) == (len(texts[d].encode()) - len(kept), len(spans)), d


def plain_fingerprint(text):
    tokens = text.encode().lower().split()
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(len(tokens) - 2, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = {1: "", 2: " \n", 3: "One", 4: "one two", 5: None, 6: "É é É"}
    base = words(rng, 400).split()
    for i in range(10, 90):
        edited = list(base)
        edited[rng.randrange(400)] = "edit"
        texts[i] = rng.choice([" ".join(edited), words(rng, i), " ".join(base).upper()])
    prints = {d: plain_fingerprint(t or "") for d, t in texts.items()}
    group = {d: d for d in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2)
    table = spark.createDataFrame([*texts.items()], TEXTS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table).collect()}
    assert got == {d: (f"{prints[d]:016x}", group[d]) for d in texts}
    kept = keep_one_of_each_group(table.selectExpr("*", "1 as bits", "2 as label"))
    assert kept.columns == ["doc_id", "text", "bits", "label"]
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_documents_without_an_id_are_kept_once(spark):
    rng = random.Random(4)
    alone, twice, named = (words(rng, 50) for _ in range(3))
    table = spark.createDataFrame([(None, alone), (None, twice), (None, f"{twice}\n"), (None, named), (7, named), (8, named)], TEXTS)
    kept = sorted((r.text.strip(), r.doc_id) for r in keep_one_of_each_group(table).collect())
    assert kept == sorted([(alone, None), (twice, None), (named, 7)])


def test_masks_cover_all_pairs_within_the_distance():
    masks = [m % 2 ** 64 for m in covering_masks(2)]
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(64))


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_values_within_the_distance(spark, distance):
    values = [0, 1, 3, 7 << 20, 3 << 20, 1 << 62, -2 ** 63, 2 ** 62 + 1]
    links = {frozenset((r.a, r.b)) for r in near_links(spark.createDataFrame([(v,) for v in values], "bits long"), distance).collect()}
    near = {frozenset((a, b)) for a in values for b in values if a != b and ((a ^ b) % 2 ** 64).bit_count() <= distance}
    assert links <= near

    def groups(pairs):
        label = {v: v for v in values}
        for _ in values:
            for a, b in map(tuple, pairs):
                label[a] = label[b] = min(label[a], label[b])
        return label
    assert groups(links) == groups(near)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.label for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_alignment_keeps_order_and_prefers_unique_lines():
    old, new = [1, 2, 9, 3, 4, 9, 5], [7, 1, 2, 9, 8, 4, 9, 3]
    pairs = aligned_lines(old, new)
    assert all(old[i] == new[j] for i, j in pairs)
    assert pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs)
    assert {(0, 1), (1, 2), (2, 3)} <= set(pairs)


def test_passages_go_from_later_documents_only(spark):
    a, b, c = ("%s" % x * 60 for x in "abc")
    texts = [(1, f"{a}\nshort\n{b}"), (2, f"start\n{a}\nshort\n{b}\nend"), (3, "short"), (4, f"{a}\nshort\n{b}"),
             (5, None), (6, ""), (7, f" {c}"), (8, f"new\n{c} \n{a}")]
    table = spark.createDataFrame([(d, t, 1) for d, t in texts], "doc_id long, text string, n_lines int")
    rows = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in without_repeated_passages(table).collect()}
    assert rows == {1: (texts[0][1], 3, 0), 2: ("start\nend", 5, 3), 3: ("short", 1, 0), 4: ("", 3, 3), 5: (None, 0, 0),
                    6: ("", 1, 0), 7: (f" {c}", 1, 0), 8: ("new", 3, 2)}


def test_passages_go_wherever_and_however_often_they_stand(spark):
    a, b, c = ("%s" % x * 60 for x in "abc")
    texts = [(1, f"x\n{a}\n{b}\ny\n{a}\n{b}\nz"), (2, f"p\n{a}\n{b}\nq"), (3, f"{c}\nr"), (4, f"s\n{c}\nt\n{c}\nu"),
             (5, f"{b}\nv\n{a}\nw\n{b}")]
    rows = {r.doc_id: r.text for r in without_repeated_passages(spark.createDataFrame(texts, TEXTS)).collect()}
    assert rows == {1: texts[0][1], 2: "p\nq", 3: texts[2][1], 4: "s\nt\nu", 5: "v\nw"}


def test_passages_of_short_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [words(rng, n)[:n * 4] for n in (1, 2, 3, 3, 4, 5, 20)] + [""]
    verse = [words(rng, 3) for _ in range(8)]
    texts = {i: rng.choices(pool, k=rng.randint(1, 12)) for i in range(30)}
    texts |= {40: ["one", *verse, "two"], 41: ["three", *verse[:6], "four", *verse[4:]]}
    seen, expected = set(), {}
    for d, lines in texts.items():
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len("\n".join(lines[a:b])) >= 40]
        gone = {i for a, b in runs if tuple(lines[a:b]) in seen for i in range(a, b)}
        seen |= {tuple(lines[a:b]) for a, b in runs}
        expected[d] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    assert expected[41] == ("three\nfour", 10)
    table = spark.createDataFrame([(d, "\n".join(lines)) for d, lines in texts.items()], TEXTS)
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in without_repeated_passages(table).collect()} == expected


@pytest.mark.parametrize("operator", [near_duplicates, without_repeated_passages, without_repeated_bytes])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], TEXTS)).count() == 0
