"""Web archives round trip, periodic runs and collocations against plain versions; the rows are made up for the tests."""

import gzip
import hashlib
import re
from base64 import b32encode
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from clickwatch.llm.collocations import collocations
from clickwatch.llm.periodic_runs import periodic_runs
from clickwatch.llm.warc import archive_records, read_archive, write_archive

PAGES = [(1, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c/\r\nX: y", None), (4, "d", ""), (9, "e", "ü\r\n\r\nWARC/1.1\r\n"), (7, "f", "z" * 3_000_000)]


def test_pages_come_back_from_archives_and_copies_refer_to_the_last(spark, tmp_path):
    pages = spark.createDataFrame([(*row, "en") for row in PAGES], "page_id long, url string, html string, payload string")
    write_archive(archive_records(pages), f"file://{tmp_path}/a")
    rows = {int(r["record_id"].split(":")[-1]): r for r in read_archive(spark, f"{tmp_path}/a").collect()}
    assert sorted(rows) == [1, 2, 3, 4, 7, 9]
    for page_id, url, html in PAGES:
        row, body = rows[page_id], (html or "").encode()
        assert row["payload_bytes"] == len(body)
        assert row["payload_digest"] == b32encode(hashlib.sha1(body).digest()).decode()
        assert row["target_uri"] == (url and url.replace("\r\n", " "))
        if page_id in (1, 3):
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"urn:page:{page_id + 1}", None)
        else:
            assert (row["record_type"], bytes(row["payload"]), row["intact"]) == ("response", body, True)


def test_conditions_are_tested_on_headers_and_lost_files_stay_unread(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archive(archive_records(pages), str(tmp_path))
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"broken")
    found = read_archive(spark, str(tmp_path), "record_id string, record_type string, payload_bytes long")
    found = found.where("record_type = 'revisit' and record_id in ('urn:page:1', 'urn:page:4')")
    assert "Filter" not in found._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert [tuple(r) for r in found.collect()] == [("urn:page:1", "revisit", 8)]
    long = read_archive(spark, str(tmp_path), "record_id string, payload_bytes long").where("payload_bytes > 100")
    assert [tuple(r) for r in long.collect()] == [("urn:page:7", 3_000_000)]


def test_archives_of_others_can_be_read(spark, tmp_path):
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    image = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:b>\r\nContent-Length: 2\r\n\r\n\xff\x00\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(info + image)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(image))
    rows = read_archive(spark, str(tmp_path)).select("record_type", "record_id", "payload", "intact").collect()
    want = [("resource", "urn:b", b"\xff\x00", None), ("warcinfo", "urn:a", b"abc", None)]
    assert sorted((r[0], r[1], bytes(r[2]), r[3]) for r in rows) == sorted(want * 2)
    (tmp_path / "c.warc").write_bytes(info[:-8])
    with pytest.raises(Exception, match="c.warc"):
        read_archive(spark, str(tmp_path)).collect()


def test_an_archive_without_pages_is_empty(spark, tmp_path):
    write_archive(archive_records(spark.createDataFrame([], "page_id long, url string, html string")), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0


def plain_runs(words, shortest=12):
    """Each period's maximal stretches of equal words; of equal stretches the smallest period counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(shortest, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(random):
    kinds = random.choice([1, 2, 3, 5, 40])
    words = [f"w{random.randrange(kinds)}" for _ in range(random.choice([0, 1, 11, 12, 13, 40, 90]))]
    if words and random.random() < 0.7:
        a = random.randrange(len(words))
        p = random.randint(1, max(1, (len(words) - a) // 2))
        words = [word if i < a else words[a + (i - a) % p] for i, word in enumerate(words)]
    return words + words[: random.randint(0, len(words))] + words if random.random() < 0.3 else words


def test_runs_equal_those_of_a_plain_search(spark):
    random = Random(5)
    texts = [looping_text(random) for _ in range(400)]
    rows = [(i, random.choice([" ", "\n\t", "  "]).join(words) + " ") for i, words in enumerate(texts)]
    rows += [(1000, None), (1001, "  \x1f"), (1002, "a b " * 100_000)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, runs string").repartition(2)
    found = {r["doc_id"]: r["t"] for r in docs.select("doc_id", periodic_runs()(F.col("text")).alias("t")).collect()}
    for i, words in enumerate(texts):
        runs, kept = plain_runs(words), list(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        for start, length, period in runs:
            kept[start + period : start + length] = [""] * (length - period)
        assert found[i]["collapsed"] == " ".join(filter(None, kept))
    assert tuple(found[1000]) == (0, [], "")
    assert found[1001]["n_words"] == 2 and not found[1001]["runs"]
    assert tuple(found[1002]["runs"][0]) == (0, 200_000, 2) and found[1002]["collapsed"] == "a b"


def plain_collocations(docs, least, percent, top):
    count, words = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count.update((lang or "und", *found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    ranked = {}
    for (lang, *phrase), a in count.items():
        if len(phrase) < 2 or a < least:
            continue
        longer = [n for (l, *p), n in count.items() if l == lang and len(p) == 3 and n >= least and phrase in (p[:2], p[1:])]
        if any(100 * n >= percent * a for n in longer):
            continue
        cuts = [(count[(lang, *phrase[:k])], count[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(phrase), l, r))
    return {
        (lang, rank, phrase, -a, l, r, words[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2].encode()))[:top], 1)
    }


def test_collocations_equal_plain_counts(spark):
    random = Random(3)
    names = ["New", "york", "city", "É", "of", "of", "the", "\x1fa", "ünd"]
    docs = [(random.choice(["en", "de", None]), "".join(random.choice(names) + random.choice("   \t,\n\x0b.") for _ in range(random.randrange(60)))) for _ in range(300)]
    docs += [("en", None), ("fr", ""), ("en", "new york city " * 50), ("en", "new york city " * 50)]
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, n long").repartition(3)
    found = [tuple(r) for r in collocations(table, top=60).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_collocations(docs, 10, 50, 60)
    assert collocations(table.where("text = ''")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    formula = "(cast(a as decimal(19, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)"
    a, l, r = 3_000_000_000_019, 4_000_000_000_007, 3_000_000_000_021
    got = spark.createDataFrame([(a, l, r)], "a long, l long, r long").selectExpr(formula).first()[0]
    assert got == 10**6 * a * a // (l * r)
