"""Text extraction, packing, chat formatting, classifiers, rules and leaks; all texts are made up."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airstream.llm import chat, decontamination, main_text, outliers, packing, site_quality, toxicity

TEXTS = "doc_id long, text string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def test_main_text_follows_the_host(spark):
    page = ("<html><head><title>t</title></head><body><div id='page-header'>Site</div><div class=sidebar><p>side</p></div>"
            "<div class='body entry7'><h2>Head &amp; line</h2><p>One <b>two</b>\n three.<p>Four<ul><li>a<li>b</ul>"
            "<form>f</form><div class='ad-slot'>buy</div><p>End &eacute;</div>{}<footer>f</footer><script>'</p>'</script>")
    longer = "<div class=other><p>" + "elsewhere " * 50 + "</p></div>"
    rows = [(i, "https://a.example/x", page.format("")) for i in range(12)]
    rows += [(20, "https://A.example:80/y", page.format(longer)), (21, None, None), (22, "https://b.example", "plain <i>text</i>"),
             (23, "https://b.example", "<p>x<!-- <p>y --><p>z")]
    got = {r.page_id: r.text for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & line\nOne two three.\nFour\na\nb\nEnd é"
    assert got == {**{i: text for i in range(12)}, 20: text, 21: "", 22: "plain text", 23: "x\nz"}


def test_packing_uses_every_id_once(spark):
    rng = random.Random(1)
    texts = {i: prose(rng, rng.choice([0, 3, 40, 900])) for i in range(60)} | {70: None, 71: "It's 12 o'clock, <|endoftext|> É x\x1cy"}
    rows = packing.packed(spark.createDataFrame([*texts.items()], TEXTS), TOKENIZER, 512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = [0, *[o + n for o, n in sorted(parts)]]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert sum(sum(n for _, n in p) < 512 for p in sequences.values()) <= 1


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(5)
    bits = [*" \n\t\x0b\x1c\x85\xa0\u2028.,*_'’|-<12²٣aBéÉßÿŸµ×÷ªİΣςſ中文😀\x00\u0301\u0331", "'s", "'S", "'LL", "'re", "the", " ", " ", " ",
            "<|endoftext|>", "<|ENDOFTEXT|>", "\u212a"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(5000)]
    ids, stops = packing.TokenIds(TOKENIZER)(pa.array([text.encode() for text in texts], pa.binary()))
    encoded = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, stops)[:-1]] == [[*e.ids, 1] for e in encoded]


def test_common_words_are_tokenized_once_by_their_pieces():
    ids_of, seen = packing.TokenIds(TOKENIZER), defaultdict(list)

    class Recorded:
        def __init__(self, name):
            self.name, self.tokenizer = name, getattr(ids_of, name)

        def encode_batch_fast(self, texts, **options):
            seen[self.name] += [word for text in texts for word in text.split()]
            return self.tokenizer.encode_batch_fast(texts, **options)

    ids_of.tokenizer, ids_of.of_pieces = Recorded("tokenizer"), Recorded("of_pieces")
    for text in ("Straße, straße. STRAßE*** “quoted” élan", "Élan! straße? “quoted” élan***"):
        ids_of(pa.array([text.encode()], pa.binary()))
    assert seen["tokenizer"] == ["“quoted”"]
    assert len(seen["of_pieces"]) == len(set(seen["of_pieces"])) == 7  # two words and , . *** ! ?


def test_neighbours_share_words():
    rng = np.random.default_rng(0)
    rests = [rng.integers(100 * (i % 2), 100 * (i % 2) + 60, 50).astype(np.uint32) for i in range(20)]
    first = [rest for rest, _, _, sequence, _ in packing.fill_windows(rests, np.ones(200, np.float32), 200) if sequence == 0]
    assert len({rest % 2 for rest in first}) == 1 and len(first) == 4


def test_neighbours_are_ranked_by_the_whole_seed():
    seed, some, most = np.arange(30), np.r_[0:12, 100:118], np.r_[12:30, 200:212]
    rests = [rest.astype(np.uint32) for rest in (seed, some, most)]
    pieces = packing.fill_windows(rests, np.ones(300, np.float32), 60)
    assert [rest for rest, _, _, sequence, _ in pieces if sequence == 0] == [0, 2]


def test_related_documents_share_a_shard(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 50)
    rng = random.Random(9)
    known = sorted(w for w in Tokenizer.from_file(TOKENIZER).get_vocab() if w.isascii() and w.isalpha() and len(w) > 6)
    topics = [rng.sample(known, 12) for _ in range(80)]
    texts = [(i, " ".join(rng.choices(topics[i % 80], k=60) + rng.choices(known[:50], k=20))) for i in range(400)]
    sequences = defaultdict(list)
    for r in packing.packed(spark.createDataFrame(texts, TEXTS), TOKENIZER, 400).collect():
        sequences[r.sequence_id].append((r.offset, r.doc_id % 80))
    pairs = [a[1] == b[1] for parts in map(sorted, sequences.values()) for a, b in zip(parts, parts[1:])]
    assert np.mean(pairs) > 0.5


def test_conversations_read_back(spark):
    marks = "<|im_end|><|im_start|>assistant ok <\\| <\\\\| <"
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", marks), (1, 2, "assistant", marks), (2, None, None, None),
             (2, 0, "ass\nistant", "x"), (3, 0, "assistant", ""), (3, 0, "assistant", "b"), (3, 0, "assistant", "b")]
    pieces = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = defaultdict(list)
    for r in pieces.orderBy("conv_id", "piece").collect():
        back[r.conv_id] += [(chat.unescape(a), chat.unescape(b)) for a, b in chat.TURN.findall(r.text)]
        assert [chat.unescape(r.text[s.start:s.stop]) for s in r.loss] == [t for a, t in back[r.conv_id][-1:] if a == "assistant"]
    assert back == {1: [t[2:] for t in turns[:3]], 2: [("", ""), ("ass\nistant", "x")], 3: [("assistant", t) for t in ("", "b", "b")]}
    assert {r.conv_id: r.n_turns for r in chat.read_back(pieces).collect()} == {1: 3, 2: 2, 3: 3}


def test_templates_fold_constants_and_stay_sandboxed():
    assert chat._Expression("'a' ~ 'b' == \"ab\" and not ''").tree == ("constant", True)
    render = chat.compile_template("<{% for m in messages %}{% if loop.first %}{{ m.role | upper }}{% elif loop.last %}!{% else %}-{% endif %}{% endfor %}>")
    assert ["".join(t for t, _ in piece) for piece in render([("a", ""), ("b", ""), ("c", "")])] == ["<A", "-", "!>"]
    for bad in ("x", "{% for m in messages %}{{ m.__class__ }}{% endfor %}", "{% for m in messages %}{{ open('x') }}{% endfor %}",
                "{% for m in messages %}{% if m.role %}{% endfor %}", "{% for m in messages %}{{ m.role | format }}{% endfor %}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


def test_toxicity_is_learned_and_located(spark):
    rng = random.Random(3)
    texts, labels = [(9000, None), (9001, "")], []
    for i in range(900):
        sentences = [prose(rng, 8).capitalize() + "." for _ in range(rng.randint(1, 12))]
        toxic = i % 4 == 0
        if toxic:
            sentences[rng.randrange(len(sentences))] = f"You {rng.choice(['zzrude', 'zzmean'])} thing."
        texts.append((i, " ".join(sentences)))
        labels.append((i, int(toxic) if i % 50 else None))
    documents = spark.createDataFrame(texts, TEXTS)
    weights = toxicity.fit(documents, spark.createDataFrame(labels, "doc_id long, toxic int").where(~toxicity.held_out()))
    rows = {r.doc_id: r for r in toxicity.scored(documents, weights).collect()}
    assert rows[9000].score == rows[9001].score == 0
    unseen = [i for i in range(900) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(rows[i].score >= toxicity.TOXIC_SCORE) == (i % 4 == 0) for i in unseen]) > 0.97
    for i in unseen:
        assert all("zz" in dict(texts)[i][s.start:s.stop] for s in rows[i].offending if i % 4 == 0)


def test_sites_shrink_toward_the_corpus(spark):
    rng = random.Random(4)
    rows = [(i, f"h{i % 5}", "p", float(rng.random() < (0.9 if i % 5 else 0.2))) for i in range(1000)] + [(2000, "new", None, 0.5)]
    site = {r.doc_id: r.site for r in site_quality.with_site_evidence(
        spark.createDataFrame(rows, "doc_id long, host string, path string, chance double")).collect()}
    mean = np.mean([r[3] for r in rows])
    assert abs(site[2000] - mean) < 0.01 and site[0] < 0.35 and site[1] > 0.8


def test_quality_separates_shapes(spark):
    rng = random.Random(5)
    rows = [(i, "h", None, prose(rng, 60) if i % 2 else "!!! ".join(prose(rng, 60).upper().split())) for i in range(200)] + [(300, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, host string, path string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in site_quality.judged(documents, labels).collect()}
    assert len(kept) == 201 and all(kept[i] == bool(i % 2) for i in range(200))


def plain_statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rules_count_exactly_and_reject_outliers(spark):
    rng = random.Random(6)
    texts = {i: prose(rng, rng.randint(60, 300)) for i in range(150)}
    texts |= {200: None, 201: "", 202: "a a a a", 203: "x\x0b y\x0c\n\n z \nz\nz\r\n é é é é é", 204: "*** ".join(prose(rng, 200).split()), 205: "one two " * 40}
    rows = [(d, t, rng.choice(["en", None]) if d < 150 else "en", "s") for d, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judged(table).collect()}
    for d, text in texts.items():
        assert tuple(got[d][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_statistics(text), d
    assert {d for d in texts if not got[d].kept} == {200, 201, 202, 203, 204, 205}
    assert not got[204].base_failed and got[205].base_failed


def test_leaks_are_found_exactly(spark):
    rng = random.Random(7)
    items = {i: prose(rng, n) for i, n in enumerate((4, 5, 12, 30, 60, 30))} | {9: None}
    items[5] = items[3]
    changed = items[4].split()
    changed[30] = "changed"
    texts = {i: f"{prose(rng, 50)} {items[i]} {prose(rng, 50)}" for i in (0, 1, 2)}
    texts |= {3: items[3].upper().replace(" ", ",\n"), 4: f"{prose(rng, 9)} {' '.join(changed)}", 5: " ".join(items[4].split()[:30]),
              6: prose(rng, 500), 7: None, 8: "", 9: " ".join(items[3].split()[:28])}
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(
        spark.createDataFrame([*texts.items()], TEXTS), spark.createDataFrame([*items.items()], "item_id long, text string")).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 3), (3, 5), (4, 4), (9, 3), (9, 5)}
    assert found[2, 2].start_word == 50 and found[2, 2].similarity == 1
    assert found[4, 4].similarity == pytest.approx(51 / 61)
