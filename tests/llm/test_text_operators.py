"""Each text operator on small rows made up for the test, odd ones included.

The secrets, addresses and card numbers below are invented and belong to nobody.
"""

from __future__ import annotations

import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starfreight.llm import boosted_trees, components, decontamination, near_duplicates as near_duplicates_module, secret_scan
from starfreight.llm.decontamination import PassageFinder, edit_match, find_passages, remove_contaminated
from starfreight.llm.licenses import TEMPLATES, find_licenses
from starfreight.llm.near_duplicates import keep_one_of_each, near_duplicates, shared_counts, sketch
from starfreight.llm.page_text import branch_importance, extract_text, page_blocks
from starfreight.llm.personal_data import BASE_KINDS, KINDS, PersonalDataFinder, find_personal_data, luhn
from starfreight.llm.pieces import PieceCodec, encode_documents
from starfreight.llm.quality import COUNTS, judge_quality, keep_good, statistics
from starfreight.llm.sharding import assign_shards
from starfreight.llm.url_filter import Rule, judge_urls
from starfreight.llm.words import blocks

WORDS = [a + b for a in "ka lo mi ne ru sa to vi".split() for b in "bar den fil gor hus".split()]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with nulls, blanks, repeats, a very long text, and columns named like internal ones."""
    rows = [(None, prose(1, 60)), (1, None), (2, ""), (3, " \n\t"), (4, prose(2, 80)), (4, prose(2, 80)),
            (5, prose(3, 30_000)), (6, "é" * 100), (7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"node": F.lit("n"), "spans": F.lit(1), "row": F.lit(2), "depth": F.lit(3), "score": F.lit(4), "ids": F.lit("i")})


def shingle_set(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(zip(*[words[k:] for k in range(size)])) if len(words) >= size else frozenset([tuple(words)] if words else [])


def groups_by_hand(texts: list[str], size: int, percent: int) -> list[int]:
    sets, group = [shingle_set(t, size) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("block, shingles", [(near_duplicates_module.BLOCK, near_duplicates_module.BLOCK_SHINGLES), (3, 10**6), (1024, 150)])
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", shingles)
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    random_ = random.Random(5)
    texts = []
    for k in range(60):
        base = prose(k % 12, 40 + k % 12 * 9).split()
        for _ in range(random_.randint(0, 6)):
            base[random_.randrange(len(base))] = random_.choice(WORDS)
        texts.append(" ".join(base))
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    found = {r.doc_id: (r.component_id, r.kept, r.n_shingles) for r in got.collect()}
    want = groups_by_hand(texts, 3, 85)
    assert found == {k: (want[k], want[k] == k, len(shingle_set(t, 3))) for k, t in enumerate(texts)}


def test_near_duplicates_of_odd_rows(odd):
    got = sorted(tuple(r) for r in near_duplicates(odd, 3, 85).where("doc_id is not null").drop("n_shingles").collect())
    assert got == [(k, k, True) for k in (1, 2, 3, 4, 4, 5, 6, 7)]
    assert keep_one_of_each(odd).where("doc_id = 4").count() == 1
    assert keep_one_of_each(odd).count() == odd.count() - 1
    assert near_duplicates(odd.limit(0)).count() == 0


def test_different_texts_that_share_a_doc_id_are_judged_apart(spark):
    near = prose(11, 100)
    rows = [(3, near), (5, prose(12, 100)), (5, near + " more"), (5, prose(13, 100)), (5, prose(13, 100)), (7, prose(13, 100)), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(documents)
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got.collect()) == [
        (3, 3, True), (5, 3, False), *[(5, 5, True)] * 4, (7, 5, False)]
    kept = keep_one_of_each(documents).collect()
    assert len(kept) == 4 and {tuple(r) for r in kept} == {rows[k] for k in (0, 1, 3, 6)}


def test_sketches_fill_every_coordinate_and_estimate_likeness():
    left, right = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    drawn = sketch(np.repeat([0, 1, 2], [300, 300, 1]), np.r_[left, right, left[:1]], 3, 280)
    assert (drawn != np.uint64(2**64 - 1)).all()
    assert abs((drawn[0] == drawn[1]).mean() - 0.5) < 0.12
    assert shared_counts([left], [right, left]).tolist() == [[200, 300]]


def test_edited_passages_are_found_and_clean_texts_left(spark, odd):
    items = [(k, prose(100 + k, 30)) for k in range(5)]
    edited = items[2][1][:50] + "q" + items[2][1][53:]
    documents = [(1, prose(7, 200)), (2, prose(8, 90) + " " + items[1][1].upper() + " " + prose(9, 50)), (3, "é " + edited), (None, None)]
    benchmark = spark.createDataFrame([*items, (9, None), (10, "short")], "item_id long, text string")
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_passages(frame, benchmark).collect()}
    assert set(got) == {(2, 1), (3, 2)}
    assert documents[1][1][got[2, 1].start:got[2, 1].end].lower() == items[1][1] and got[2, 1].distance == 0
    assert got[3, 2].distance == 3 and got[3, 2].start == 2
    assert sorted(str(r.doc_id) for r in remove_contaminated(frame, benchmark).collect()) == ["1", "None"]
    assert find_passages(odd, benchmark).count() == 0 == find_passages(frame, benchmark.limit(0)).count()
    assert edit_match("abcdef", "xxabdefyy") == (1, 2, 7)


def test_short_items_are_found_as_whole_words(spark):
    rows = [(1, "É: What is 2+2? Four."), (2, "what is 2+2?"), (3, "somewhat is 2+2?"), (4, prose(1, 40)), (5, None), (6, "問題は東京都です")]
    items = [(1, "What is 2+2?"), (2, " what is 2+2? "), (3, "東京都"), (4, " "), (5, None), (6, "kabar" + "x")]
    documents, benchmark = (spark.createDataFrame(r, f"{k} long, text string") for r, k in ((rows, "doc_id"), (items, "item_id")))
    got = sorted(tuple(r) for r in find_passages(documents, benchmark).collect())
    assert got == [(1, 1, 3, 15, 0), (1, 2, 3, 15, 0), (2, 1, 0, 12, 0), (2, 2, 0, 12, 0), (6, 3, 3, 6, 0)]


def test_passages_are_found_in_scripts_without_spaces(spark):
    random_ = random.Random(6)

    def run(first: int, n: int) -> str:
        return "".join(chr(first + random_.randrange(60)) for _ in range(n))

    # Random characters made up for the test: Chinese, Japanese, Thai, and Chinese around a Latin item.
    items = [(k, run(first, 60)) for k, first in enumerate((0x4E00, 0x3042, 0x0E01))] + [(3, prose(60, 12).replace(" ", ""))]
    documents = [(k, run(first, 300) + items[k][1] + run(first, 300)) for k, first in enumerate((0x4E00, 0x3042, 0x0E01, 0x4E00))]
    documents.append((4, run(0x4E00, 300) + items[0][1][:20] + "x" + items[0][1][21:] + run(0x4E00, 300)))
    got = find_passages(spark.createDataFrame(documents, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in got) == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 0, 1)]
    assert all(r.start == 300 for r in got)


def test_passages_with_all_edits_near_the_front_are_found():
    random_ = random.Random(7)
    items = [(k, prose(1000 + k, 40)) for k in range(200)]
    texts = []
    for _, text in items:
        signs = list(text)
        for at in random_.sample(range(len(text) // 3), len(text) // 20):
            signs[at] = random_.choice(["", "q", signs[at] + "q"])
        texts.append("".join(signs).encode())
    edges = np.cumsum([0, *map(len, texts)])
    found = {(row, item) for row, item, *_ in PassageFinder(items).find(np.frombuffer(b"".join(texts), np.uint8), edges)}
    assert sum((k, k) in found for k in range(200)) >= 199


def test_personal_data_equals_whole_text_patterns(odd):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "card": r"[0-9]([\x20-]?[0-9])+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]()

    random_, finder = random.Random(1), PersonalDataFinder()
    for _ in range(5000):
        text = "".join(random_.choices(["a", "b.c", "@", "+", "-", " ", "1", "250.", "4111111111111111", "(", "\n"], k=25))
        want = sorted((m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0]))
        assert sorted(tuple(s) for s in finder.find(text) if s.kind in BASE_KINDS) == want, text
    cued = finder.find("IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678; http://me:pw@host.example/")
    assert {s.kind for s in cued} - set(BASE_KINDS) == set(KINDS[4:])
    assert find_personal_data(odd).where("size(spans) = 0").count() == odd.count()


def test_secrets_are_found_learned_and_masked(spark, odd):
    random_ = random.Random(3)

    def key(n: int, signs: str = "0123456789abcdef") -> str:
        return "".join(random_.choices(signs, k=n))

    values = [key(40) for _ in range(60)]
    rows = [(k, f'{prose(k, 9)} Token = "{v}" and {prose(k, 3).replace(" ", "")} {random_.randrange(10**15, 10**16)}') for k, v in enumerate(values)]
    rows += [(100, "AKIA" + "B" * 16 + " secret: abc password: abcdef"), (101, f"{prose(4, 5)} {key(32, 'ABCDEFGHxyzw0123456789')} {prose(5, 5)}")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in secret_scan.find_secrets(frame).collect()}
    assert all(len(found[k]) == 2 and found[k] == secret_scan.base_spans(rows[k][1]) for k in range(60))
    assert found[100] == [(0, 20, "access"), (33, 49, "assign")]
    assert [s[2] for s in found[101]] == ["model"]
    masked = secret_scan.mask_secrets(frame)
    assert masked.count() == len(rows) and not any(v in r.text for r in masked.collect() for v in values)
    assert masked.where("doc_id = 100").first().text == "[secret] secret: abc [secret]"
    # A table too small to learn from uses what the larger one taught.
    small, network = frame.where("doc_id = 101"), secret_scan.learn_secrets(frame)
    assert [s.kind for s in secret_scan.find_secrets(small, network).first().spans] == ["model"]
    assert "[secret]" in secret_scan.mask_secrets(small, network=network).first().text
    assert secret_scan.mask_secrets(odd).exceptAll(odd).count() == 0 == secret_scan.find_secrets(odd.limit(0)).count()


def test_secrets_are_found_in_tables_without_findings(spark):
    random_ = random.Random(9)
    keys = ["".join(random_.choices(string.ascii_letters + string.digits, k=k)) for k in range(24, 64)]
    rows = [(k, f"{prose(k, 8)} {key} {prose(k + 100, 8)}") for k, key in enumerate(keys)]
    # A key far inside a long run of plain letters.
    rows += [(98, f"x {'kalo' * 30}{keys[0]}{'kalo' * 30} y"), (99, f"{prose(1, 30)} " + "".join(prose(2, 9).split()) + " 0000000000000000000000")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[k] == ["model"] for k in range(len(keys))) >= 0.9 * len(keys)
    assert found[98] == ["model"] and found[99] == []


def test_held_out_secrets_pass_the_threshold():
    network = secret_scan.train([], [])
    secrets, others = secret_scan.drawn_examples(np.random.default_rng(11))
    assert (network.probability(secret_scan._codes(secrets)) >= network.threshold).mean() >= 0.9
    assert (network.probability(secret_scan._codes(others)) >= network.threshold).mean() <= 0.05


def test_embedding_windows_in_parts_changes_nothing(monkeypatch):
    items = [(k, prose(k, 60)) for k in range(4)]
    text = " ".join(t for _, t in items * 5).encode()
    data, edges = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    whole = PassageFinder(items).find(data, edges)
    monkeypatch.setattr(decontamination, "EMBEDDED_BYTES", 10_000)
    assert PassageFinder(items).find(data, edges) == whole and len(whole) == 4


def test_columns_may_be_named_like_internal_ones(spark):
    names = ["_id", "_spans", "_text_hash", "row", "digest", "spans", "own_digest"]
    frame = spark.createDataFrame([(1, "token = abcdef12", 5), (2, prose(3, 80), 5), (None, None, 5)], "doc_id long, text string, n int")
    frame = frame.withColumns({n: F.lit(n) for n in names})
    masked = secret_scan.mask_secrets(frame)
    assert masked.columns == frame.columns and sorted(r.text or "" for r in masked.collect()) == ["", "[secret]", prose(3, 80)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [tuple(r) for r in keep_good(frame, labels).collect()] == [(2, prose(3, 80), 5, *names)]


def test_many_short_rows_are_cut_into_blocks():
    texts = pa.array(["a b c"] * 70_000)
    assert [b.rows for b in blocks(texts)] == [65_535, 4_465]


def test_quality_counts_and_verdicts(spark, odd):
    text = "A b c\na b! c\nA b c\n\n A b c # é"
    counts = dict(zip(COUNTS, np.concatenate([statistics(b) for b in blocks(pa.array([text]))])[0].tolist()))
    assert counts["n_words"] == 14 and counts["n_symbols"] == 1 and counts["n_dup_lines"] == 1
    assert counts["word_chars"] == 15 and counts["n_repeat_words"] == 10
    good = [(k, prose(k, 80 + k)) for k in range(80)]
    bad = [(k, " ".join(w + "&&#" for w in prose(k, 90).split())) for k in range(80, 160)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(0, 160, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    verdict = judge_quality(frame, labels)
    assert [r.doc_id for r in verdict.where("kept").orderBy("doc_id").collect()] == list(range(80))
    # The very long text draws on few words, so most of them lie in repeated windows.
    assert sorted(str(r.doc_id) for r in judge_quality(odd, labels.limit(0)).where("kept").collect()) == ["4", "4", "None"]
    assert keep_good(odd, labels.limit(0)).columns == odd.columns


def test_quality_judges_each_row_by_its_own_text(spark):
    rows = [(None, prose(1, 90)), (None, "short"), (1, prose(2, 90)), (1, "short"), (2, None), (3, prose(2, 90))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = keep_good(frame, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in frame.collect() if r.text and r.text != "short")


def test_constrained_trees_never_rise_with_the_feature():
    random_ = np.random.default_rng(2)
    x = random_.uniform(size=(2000, 2))
    y = (x[:, 0] + 0.6 * np.sin(9 * x[:, 1]) + random_.normal(0, 0.3, 2000) < 0.6).astype(float)
    trees = boosted_trees.fit(x, y, np.array([0, -1]))
    line = np.stack([np.full(200, 0.4), np.linspace(0, 1, 200)], axis=1)
    assert (np.diff(trees.probability(line)) <= 1e-12).all()
    assert ((boosted_trees.fit(x, y, np.array([0, 0])).probability(x) > 0.5) == y).mean() > 0.8


def test_pieces_equal_the_library(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        codec = PieceCodec(file.read())
    random_ = random.Random(4)
    texts = ["".join(random_.choices("aabcde  \n\t▁éß漢😀thing.,XY01 ", k=random_.randint(0, 60))) for _ in range(3000)]
    for text in [*texts, *(" " * k + "a" for k in range(40)), *("b" + " " * k for k in range(40))]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True), text
        assert codec.decode(ids) == library.decode(ids.tolist())
    rows = encode_documents(odd, path).collect()
    assert len(rows) == odd.count() and all(r.decoded == (r.text or "") for r in rows)


def test_licence_notices(spark, odd):
    rows = [(1, "x\nlicensed under the APACHE license version 2.0\ny"), (2, "Released under the MIT License. Or not, who knows."),
            (3, prose(1, 50) + "\nReleased under the MIT License."), (4, None)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.dice) for r in got] == [(1, "Apache-2.0", 1.0), (2, "MIT", 1.0), (3, "MIT", 1.0)]
    assert rows[0][1][got[0].start:got[0].end] == "licensed under the APACHE license version 2.0"
    assert find_licenses(odd).count() == 0


def test_licence_notices_among_other_words(spark):
    gpl = "This work is licensed under the\nGNU General Public License, version 3"
    mit = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 100)
    rows = [(1, "é Copyright 2020 Example Corp. Licensed under the Apache License, Version 2.0."), (2, f"{prose(1, 30)} {gpl}, {prose(2, 30)}"),
            (3, f"{prose(3, 40)}\n{mit.replace('Software', 'Program', 1)} {prose(4, 90)}"),
            (4, "Copyright 2020 Example Corp. Licensed under the Apache License, Version 1.1, and more."),
            (5, "All of it was released under the"), (6, "MIT License. Nothing else.")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "Apache-2.0"), (2, "GPL-3.0"), (3, "MIT")]
    assert rows[0][1][got[0].start:got[0].end] == "Licensed under the Apache License, Version 2.0"
    assert rows[1][1][got[1].start:got[1].end] == gpl and got[1].dice == 1


def test_page_text_keeps_the_article_alone(spark):
    marked = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article>"
              "<h1>A &amp; B</h1><p><b>One\n  two<br>three<p>Four</p><div class='comments'><p>Nice</p></div></article><footer>F</footer>")
    plain = "<body><div class=k1>{0}</div><div class=k2>Always the same offer</div><p>{1}</p></body>"
    rows = [(0, "http://A.example/x", marked), (1, None, None), (2, "http://a.example", ""), (3, "u", "no marks < here")]
    rows += [(k, f"https://site.example/{k}", plain.format(prose(k, 5), prose(k + 50, 9))) for k in range(10, 22)]
    rows += [(k, "https://site.example/22", plain.format("copied", "page")) for k in range(22, 60)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "A & B\nOne two three\nFour" and got[0].n_chars == 24
    assert (got[1].text, got[2].text, got[3].text) == ("", "", "no marks < here")
    assert got[10].text == f"{prose(10, 5)}\n{prose(60, 9)}" and got[30].text == "copied\npage"
    assert len(got) == len(rows)


@pytest.mark.parametrize("pages", [8, 200])
def test_page_text_keeps_titles_that_every_page_has(spark, pages):
    body = "<h1>{0}</h1><h2>Ingredients</h2><ul><li>{1}</li></ul><h2>Method</h2><p>Heat the oven.</p>"
    declared = f"<body><article>{body}</article></body>"
    # Three in four pages, and no more, repeat the hint.
    plain = f"<body><div class=top>Best recipes</div><div class=text>{body}</div><div class=hint>{{2}}</div></body>"
    rows = [(k, f"http://{host}.example/{k}", html.format(prose(k, 3), prose(k + 500, 4), "Try it" if k % 4 else prose(k, 2)))
            for host, html, first in (("declared", declared, 0), ("plain", plain, 1000)) for k in range(first, first + pages)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(pages):
        assert got[k] == f"{prose(k, 3)}\nIngredients\n{prose(k + 500, 4)}\nMethod\nHeat the oven."
    assert got[1001] == f"{prose(1001, 3)}\nIngredients\n{prose(1501, 4)}\nMethod\nHeat the oven.\nTry it"


def test_names_do_not_cut_a_declared_article(spark):
    html = ("<article class=share><p class='market-share'>Shares fell.</p><section id='related-work'><p>Others did so.</p></section>"
            "<div class='ad-slot'>Buy</div><div class='comments-area'><p>Nice</p></div><div class=newsletter>Join</div><p class='ad-hoc'>Done.</p></article>")
    outside = "<div class='related-links'>More</div><div class=story>Only here.</div>"
    got = extract_text(spark.createDataFrame([(1, "http://a.example", html), (2, "http://a.example", outside)], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {1: "Shares fell.\nOthers did so.\nDone.", 2: "Only here."}


def test_pages_with_a_declared_article_count_in_the_style_tree(spark):
    offer = "<div class=offer>Always the same offer</div>"
    rows = [(k, f"http://a.example/{k}", f"<body>{offer}<article><p>{prose(k, 9)}</p><div>Same end</div></article></body>") for k in range(20)]
    rows.append((20, "http://a.example/20", f"<body>{offer}<div class=story>{prose(20, 9)}</div></body>"))
    blocks, tree = page_blocks(rows[0][2])
    assert {b for b, _ in blocks} <= {b for b, _, _ in tree}
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # Only the other pages show that the offer is the site's, not the last page's.
    assert got == {20: prose(20, 9)} | {k: f"{prose(k, 9)}\nSame end" for k in range(20)}


def test_importance_equals_entropies_by_hand(spark):
    # Three pages: one shared line, one line of their own, and a list that each arranges differently.
    html = "<body><div id=a>Same</div><div id=b>{0}</div><ul id=c>{1}</ul></body>"
    rows = [(k, f"http://a.example/{k}", html.format(f"own {k}", "<li>x</li>" * (k + 1))) for k in range(3)]
    parsed = spark.createDataFrame([(host_of_page, *page_blocks(h)) for host_of_page, h in (("a", r[2]) for r in rows)],
                                   "host string, blocks array<struct<branch:bigint,text:string>>, tree array<struct<branch:bigint,above:bigint,style:bigint>>")
    got = {r.branch: r.importance for r in branch_importance(parsed).collect()}
    branch = {text: b for b, text in page_blocks(rows[0][2])[0]}
    log = np.log
    assert got[branch["Same"]] == pytest.approx(0.9 * (1 - log(3) / log(6)))
    assert got[branch["own 0"]] == pytest.approx(0.9)
    assert got[branch["x"]] == pytest.approx((1 - 0.9**3) * log(3) / log(6) + 0.9**3 * (1 - log(3) / log(6)))


def test_url_rules_and_link_trust(spark):
    rules = [Rule("block", "bad.example", "/"), Rule("allow", "bad.example", "/ok/"), Rule("allow", "good.example", "")]
    link = '<a class="x" href="https://{}/a?b">l</a>'
    rows = [(1, "http://WWW.bad.example/x?y", ""), (2, "http://bad.example/ok/1", ""), (3, "http://farm.example/", link.format("bad.example")),
            (4, "http://friend.example", link.format("other.example")), (5, "http://good.example/p#f", link.format("friend.example")),
            (6, None, None), (7, "no scheme", link.format("bad.example")), (8, "http://notbad.example/", None)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [got[k].verdict for k in range(1, 9)] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "allow"]
    assert (got[1].host, got[1].path, got[1].rule) == ("www.bad.example", "/x", "bad.example/")
    assert got[4].trust > 0 and got[3].distrust > 0 and (got[7].host, got[7].path, got[7].rule) == ("", "", None)


def test_rules_with_a_path_seed_trust_and_distrust(spark):
    rules = [Rule("block", "bad.example", "/"), Rule("allow", "good.example", "/en/"), Rule("block", "mixed.example", "/ads/")]
    link = '<a href="http://{}/">l</a>'
    rows = [(1, "http://good.example/en/1", link.format("friend.example")), (2, "http://good.example/de/1", ""),
            (3, "http://friend.example/", link.format("bad.example") + "".join(link.format(f"h{k}.example") for k in range(4))),
            (4, "http://stranger.example/", link.format("bad.example")), (5, "http://mixed.example/ads/1", ""),
            (6, "http://mixed.example/news", ""), (7, "http://fan.example/", link.format("mixed.example"))]
    rows += [(k, f"http://other{k}.example/", link.format("bad.example")) for k in (8, 9)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [got[k].verdict for k in range(1, 8)] == ["allow", "allow", "allow", "block", "block", "allow", "block"]
    assert (got[2].trust, got[6].distrust) == (0.5, 0.5)
    assert got[3].trust == pytest.approx(0.425) and got[7].distrust == pytest.approx(0.425)


def test_shards_fit_their_limit(spark, odd):
    rows = [(k % 50 if k % 3 else 0, 100 + k % 7) for k in range(3000)] + [(None, 10), (7, None), (8, 50_000)]
    got = assign_shards(spark.createDataFrame(rows, "k long, n long"), "k", "n", 5000).toPandas()
    sizes = got.fillna({"n": 0}).groupby("shard")["n"].agg(["sum", "count"])
    assert len(got) == len(rows) and ((sizes["sum"] <= 5000) | (sizes["count"] == 1)).all() and len(sizes) > 60
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert assign_shards(odd, "doc_id", "depth", 10).count() == odd.count() and assign_shards(odd.limit(0), "doc_id", "row", 10).count() == 0


def test_few_links_are_joined_in_few_tasks(spark, monkeypatch):
    parts, keep = [], components.keep
    monkeypatch.setattr(components, "keep", lambda df: parts.append(df.rdd.getNumPartitions()) or keep(df))
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31)], "a long, b long").repartition(8)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = {r.node: r.component for r in components.connected_components(links).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {**{k: 0 for k in range(21)}, 30: 30, 31: 30}
    assert len(parts) > 2 and set(parts[1:]) == {1}
