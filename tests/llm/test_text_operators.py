"""Text operators against brute-force versions, on small rows that hold every odd case.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwatch.llm import boosting, licenses, packing, quality, token_counts
from clickwatch.llm.decontamination import benchmark_hits, drop_contaminated, edit_search
from clickwatch.llm.language import fit_language, identify, training_sample
from clickwatch.llm.license_rules import WORDINGS
from clickwatch.llm.texts import filled

SPACE = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r",
    "one",
    "one two",
    "a b c a b c a b",
    " lead  double   triple end ",
    "Größe ÉCOLE naïve space   line\nGröße ÉCOLE\nGröße ÉCOLE\n \n",
    "# $5 <b> 100% a|b & c*",
    "x" * 5000,
    "it's the 3rd. end, of... it; <|endoftext|> <|ENDOFTEXT|> <s> </s>",
    "日本語 テキスト, ok. 😀 étude É.",
    "word " * 3000,
    "long text, no. Two alike\n" * 9000,
]


def words(text):
    return re.findall(SPACE, text or "")


def test_document_counts_equal_a_plain_count():
    found = quality.count_texts(filled(pa.array(ODD_TEXTS, pa.string())))
    for row, text in enumerate(ODD_TEXTS):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = {x for x in set(windows) if windows.count(x) > 1} if len(windows) < 4000 else set(windows)
        repeated = {i + k for i, x in enumerate(windows) if x in often for k in range(3)}
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(found[name][row]) for name in quality.COUNTS) == want, text and text[:40]


def test_trees_follow_labels_and_their_directions():
    random_ = np.random.default_rng(0)
    x = random_.random((2000, 2))
    y = ((x[:, 0] < 0.6) ^ (random_.random(2000) < 0.05)).astype(int)
    trees = boosting.train(x, y, np.array([-1, 0]))
    steps = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], 1)
    assert (np.diff(trees.score(steps)) <= 1e-12).all()
    assert ((trees.score(x) > 0.5) == (x[:, 0] < 0.6)).mean() > 0.98


def test_quality_without_labels_keeps_what_passes_the_base_rules(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "short"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    kept = docs.where(quality.quality(model)(F.col("text"))["kept"]).collect()
    assert [row["doc_id"] for row in kept] == [1]


def test_token_counts_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD_TEXTS, "\u2581 \U0001f600", "a \u2581b \u2581\u2581 c", "a\u2581", "\u2581"]
    found = token_counts.token_counts(filled(pa.array(texts, pa.string())), path)
    assert found.tolist() == [len(model.encode(text or "")) for text in texts]


def test_token_ids_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.token_ids(filled(pa.array(ODD_TEXTS, pa.string())), path)
    for ids, text in zip(found, ODD_TEXTS, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_plan_gives_each_piece_one_place_without_gaps(seed):
    random_ = random.Random(seed)
    capacity = 50
    counts = {n: random_.randint(1, 40) for n in random_.sample(range(1, capacity + 1), 20)}
    plan = packing.plan_sequences(counts, capacity)
    places = {}
    for length, n in counts.items():
        rows = plan[plan[:, 0] == length]
        for rank in range(n):
            row = rows[rows[:, 1] <= rank][-1]
            places.setdefault(int(row[2] + rank - row[1]), []).append((int(row[3]), length))
    for content in places.values():
        content.sort()
        assert [offset for offset, _ in content] == [sum(n for _, n in content[:i]) for i in range(len(content))]
        assert sum(n for _, n in content) <= capacity
    assert sum(map(len, places.values())) == sum(counts.values())
    gaps = []  # plain best-fit, longest piece first
    for length in sorted((length for length, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    assert len(places) <= len(gaps)


def test_packed_pieces_cover_every_text(spark):
    docs = spark.createDataFrame([(i % 12, text) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS])], "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs)).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= packing.CAPACITY
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = filled(pa.array(ODD_TEXTS, pa.string()))
    want = sorted(
        zlib.crc32((ids + b"\1\0\0\0")[at : at + 4 * 4096])
        for ids in packing.token_ids(texts, path) * 2
        for at in range(0, len(ids) + 4, 4 * 4096)
    )
    assert sorted(rows.ids_crc32) == want


def test_license_places_and_suppression():
    text = "Under the GNU General Public License, v3; CC BY CC-BY 4.0 -- the MIT License. SPDX-License-Identifier: Apache-2.0"
    found = licenses.scan(text)
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    places = [i for p in licenses.BASE_PHRASES for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    assert (found["n_words"], found["n_base"]) == (len(w), len(places))
    assert (found["first_word"], found["last_word"]) == (min(places), max(places))
    assert found["base_labels"] == "cc-by,gpl,mit"
    assert {"gpl-3.0", "cc-by-4.0", "apache-2.0"} <= set(found["labels"].split(","))
    assert [f["label"] for f in licenses.scan("GNU Affero General Public License")["findings"]] == ["agpl"]
    assert licenses.scan("")["n_words"] == 0 and licenses.scan("commit early")["labels"] == ""

def test_licence_texts_are_told_apart_without_their_names():
    free = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
        " * documentation files (the \"Software\"), to deal in the Software without restriction, and to permit persons to\n"
        " * whom the Software is furnished to do so"
    )
    as_is = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND'
    notice = "subject to the following conditions:\n * The above copyright notice and this permission notice shall be included"
    bsd = (
        "Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other\n"
        "# materials provided with the distribution.\n# "
    )
    advertising = (
        "3. All advertising materials mentioning features or use of this software must display the following\n"
        "acknowledgement: This product includes software developed by the organization.\n"
    )
    names = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse products.\n"
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS \"AS IS\""
    texts = {
        f"{mit}, {notice} in all copies. {as_is}": "mit",
        f"{mit}. {as_is}": "mit-0",
        f"{free}, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        f"{free}. {as_is}": "0bsd",
        bsd + end: "bsd-2-clause",
        bsd + "3. " + names + end: "bsd-3-clause",
        bsd + advertising + "4. " + names + end: "bsd-4-clause",
    }
    assert {text: licenses.scan(text)["labels"] for text in texts} == texts


def test_no_licence_rule_exceeds_the_stretch_that_suppression_looks_back():
    for wordings in WORDINGS.values():
        for wording in wordings:
            assert len(wording) + 6 * 21 * wording.count(" * ") <= licenses.STRETCH
            # Each sentence is found where it stands alone, by its own rule.
            text = wording.replace(" * ", " some company ")
            assert any(f["words"] == len(text.split()) for f in licenses.scan(text)["findings"]), wording


def test_edit_search_equals_the_distance_table():
    random_ = random.Random(3)
    for _ in range(200):
        item = "".join(random_.choices("abc", k=random_.randint(1, 20)))
        text = "".join(random_.choices("abc", k=random_.randint(0, 40)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert edit_search(item, text)[0] == min(row)


def test_every_letter_before_a_stop_gets_the_ids_of_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x30000) if chr(c).isalnum()]
    # Not too many rare ones of one kind: every ideograph and syllable is split alike.
    letters = [c for c in letters if not ("\u3400" <= c <= "\ud7a3" or c > "\U00016000") or ord(c) % 64 == 0]
    texts = [text for c in letters for text in (f"a{c}.", f"{c},")]
    found = packing.token_ids(pa.array(texts), path)
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, ids, x in zip(texts, found, want, strict=True) if np.frombuffer(ids, "<u4").tolist() != x.ids] == []


def test_short_items_are_found_as_whole_words_only(spark):
    items = {1: "two and two is", 2: "Two plus two is?", 3: "\u4e2d\u56fd\u6700\u957f\u7684\u6cb3\u6d41\u662f\u54ea\u4e00\u6761\u6cb3", 4: "what is it"}
    texts = {
        1: "so TWO plus, two is... four", 2: "two plus two isn", 3: "xtwo plus two is", 4: f"\u8bf7\u95ee{items[3]}\u5462",
        5: "what is it", 6: "two  plus two is", 7: "xtwo plus two is two plus two is",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    hits = benchmark_hits(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    # The first has 14 characters and the last 10, which is too short.
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in hits) == [(1, 2, 0), (4, 3, 0), (6, 2, 0), (7, 2, 0)]


def test_benchmark_items_are_found_with_small_edits_only(spark):
    item = "Which of these seven rivers crosses the most borders on its way to the northern sea, and why does it do so?"
    docs = spark.createDataFrame(
        [
            (1, "intro words " + item + " and more"),
            (2, item.upper().replace("SEVEN", "SEVERAL").replace(",", " -")),
            (3, "Which of these rivers is long? " * 20),
            (4, None),
            (5, ""),
        ],
        "doc_id long, text string",
    ).withColumn("_hits", F.lit(7))
    items = spark.createDataFrame([(7, item), (None, item), (9, "short"), (10, None)], "item_id long, text string")
    hits = {(r["doc_id"], r["item_id"]): r["distance"] for r in benchmark_hits(docs, items).collect()}
    assert set(hits) == {(1, 7), (1, None), (2, 7), (2, None)} and hits[1, 7] == 0 and hits[2, 7] > 0
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [3, 4, 5]
    assert benchmark_hits(docs, items.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    random_ = random.Random(5)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["eau", "oi", "ent", "que"]}

    def text(lang):
        return " ".join("".join(random_.choices(parts[lang], k=3)) for _ in range(30))

    rows = [(i, lang, text(lang)) for i, lang in enumerate(sorted(parts) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, text("aa")), (901, "aa", None), (902, "aa", "12 !!")], "doc_id long, lang string, text string")
    model = fit_language(docs.where("doc_id % 4 <> 2"))
    found = docs.select("doc_id", "lang", identify(model)(F.col("text")).alias("l")).select("doc_id", "lang", "l.*").collect()
    held = [r for r in found if r["doc_id"] % 4 == 2 and r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held)
    assert [r["lang_pred"] for r in found if r["doc_id"] > 900] == ["und", "und"]
    nothing = fit_language(docs.limit(0))
    assert docs.select(identify(nothing)(F.col("text"))["lang_pred"]).distinct().collect()[0][0] == "und"


def test_rare_languages_and_copies_in_the_training_sample(spark):
    # Made-up rows: one text in half of them, a language of 40 texts, and 4,000 other texts.
    rows = [("aa", "copied")] * 4_000 + [("bb", f"rare {i}") for i in range(40)] + [("aa", f"text {i}") for i in range(4_000)]
    docs = spark.createDataFrame([*rows, ("aa", None), (None, "unlabelled")], "lang string, text string")
    sample = training_sample(docs, rows=200).collect()
    assert len({r["text"] for r in sample}) == len(sample)
    assert {lang: sum(r["lang"] == lang for r in sample) for lang in ("aa", "bb")} == {"aa": 100, "bb": 40}
