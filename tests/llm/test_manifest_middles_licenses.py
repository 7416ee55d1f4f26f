"""Hash trees, fill-in-the-middle cuts and licence scans against plain models, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tableload.llm import corpus_jobs, license_scan, merkle
from tableload.llm.fill_in_middle import fill_in_middle, restored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(-5, "É\nb\n\nÜ😀x", "de", "s", 9), (7, None, None, None, None), (8, "", "en", "", 0), (9, "a<P>b\nc", "en", "s", 7), (10, "\n", "en", "s", 1),
       (2**40, "Far Away\n" * 3, "en", "s", 27), (11, "No Line Break", None, "ä", 13), (12, "ends\n", "en", "z", 5)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(spark, rows, folder, schema=DOCS):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def tree(nodes):
    """(root, per node the digests beside its way up, the way's places) by walking up level by level."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = nodes[p // 16 * 16 : p // 16 * 16 + 16]
            beside[i].append((run[: p % 16], run[p % 16 + 1 :]))
            place[i] = p // 16
        nodes = [sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], beside


def fold(leaf, beside):
    for left, right in beside:
        leaf = sha("".join([*left, leaf, *right]))
    return leaf


def leaf_of(row):
    doc_id, text, lang, source, n = row
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n, text)))


def test_manifest_matches_a_tree_built_by_hand(spark, tmp_path):
    ids = random.Random(4).sample(range(-300, 3000), 700)
    rows = ODD + [(i, f"Text {i}" if i % 3 else f"text {i}", "en", "big" if i % 4 else f"s{i % 40}", i) for i in ids if i not in (-5, 7, 8, 9, 10, 11, 12)]
    got = {r.doc_id: r for r in corpus_jobs.dataset_manifest(spark, write(spark, rows, tmp_path)).collect()}
    sources = {}
    for row in sorted(rows):
        sources.setdefault(row[3], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(r) for r in sources[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    assert len(got) == len(rows)
    for k, s in enumerate(order):
        for row, below in zip(sources[s], trees[s][1], strict=True):
            beside, r = below + above[k], got[row[0]]
            changed = row[1] and zlib.crc32(str(row[0]).encode()) % 5 == 0
            claimed = leaf_of((row[0], re.sub("[A-Z]", lambda m: m[0].lower(), row[1]), *row[2:])) if changed else leaf_of(row)
            proof = sha("".join("".join(left + right) for left, right in beside))
            folded = fold(claimed, beside)
            assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) == (leaf_of(row), trees[s][0], root, proof, folded, folded == root)
    assert not all(r.verified for r in got.values())


def test_leaves_with_repeated_or_missing_ids_have_places(spark):
    rows = [(i, "s", sha(str(k)), k) for k, i in enumerate([3, 3, 3, None, None, 1, 70, 2**62, 3])]
    got = merkle.merkle_proofs(spark.createDataFrame(rows, "doc_id long, source string, leaf string, place int")).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    assert [r.row.place for r in sorted(got, key=lambda r: r.place)] == [r[3] for r in expected]
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.merkle_proofs(empty).count() == 0


def test_one_document_is_its_own_root(spark):
    one = merkle.merkle_proofs(spark.createDataFrame([(1, None, "ab")], "doc_id long, source string, leaf string")).first()
    assert (one.subroot, one.root, one.path) == ("ab", "ab", [])


def test_middles_match_cuts_of_plain_strings(spark, tmp_path):
    pick = random.Random(8)
    rows = ODD + [(i, "".join(pick.choices("aé\n 漢😀Z", k=pick.randrange(60))), "en", "s", 0) for i in range(100, 400)]
    got = {r.doc_id: r for r in corpus_jobs.middles_filled_in(spark, write(spark, rows, tmp_path)).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        lines, digest = re.findall(r"[^\n]*\n|[^\n]+", text), sha(f"7:{doc_id}")
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        n = len(lines)
        low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, m, s = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
        form = "plain" if not text or "<P>" in text else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        chars = (None, None) if form == "plain" else (len(p), len(m))
        assert tuple(got[doc_id]) == (doc_id, n, form, *chars, sha(output), sha(text))


def test_middles_cut_by_character_and_restored(spark):
    rows = [(i, "né😀x漢\n" * (i % 7) + "a" * (i % 5)) for i in range(200)] + [(None, "ab"), (1, "<S"), (2, "x<")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = docs.select("text", fill_in_middle("doc_id", "text", unit="char", percent=80).alias("c"))
    found = cut.select("text", "c.*", restored("c.output", "c.form").alias("again")).collect()
    assert all(r.again == r.text and r.n_units == len(r.text) for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        if r.form != "plain":
            assert r.output.endswith("<M>" + r.text[r.prefix_chars : r.prefix_chars + r.middle_chars])
    with pytest.raises(ValueError):
        fill_in_middle("doc_id", "text", unit="word")


def all_matches(words, notice, share):
    """The most words of a notice that any stretch holds, by trying every stretch."""
    own = license_scan.words_of(notice.encode())
    width, distinct = len(own) + len(own) // 4, set(own)
    most = max((len(distinct & set(words[k : k + width])) for k in range(len(words))), default=0)
    return most / len(distinct) if most / len(distinct) >= share - 1e-9 else None


def test_notices_are_found_in_every_stretch_that_holds_enough_words(spark):
    pick = random.Random(2)
    vocabulary = [w.decode() for n in license_scan.NOTICES.values() for w in license_scan.words_of(n.encode())]
    rows = []
    for i in range(150):
        label, notice = pick.choice(sorted(license_scan.NOTICES.items()))
        words = notice.split()
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = pick.choice(["changed", "the"])
        around = pick.choices([*vocabulary, "hill", "ünder"], k=pick.randrange(80))
        rows.append((i, " ".join(around[:30]) + "\n# ".join(["", *[" ".join(words[k : k + 6]) for k in range(0, len(words), 6)]]) + " ".join(around[30:])))
    rows += [(900, None), (901, ""), (902, "...")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.f for r in docs.select("doc_id", license_scan.license_finder(docs).alias("f")).collect()}
    for doc_id, text in rows:
        words = license_scan.words_of((text or "").encode())
        expected = {label: all_matches(words, n, license_scan.LEAST_SHARE) for label, n in license_scan.NOTICES.items()}
        assert {n.label: n.share for n in got[doc_id].notices} == {k: v for k, v in expected.items() if v}
    assert sum(len(f.notices) for f in got.values()) > 50


def test_license_phrases_stand_word_by_word(spark, tmp_path):
    rows = [(1, "The MIT\n License, an mit license and GENERAL public-license 1", "en", "s", 0), (2, "submit license; mit licenses", "en", "s", 0), (3, None, None, None, None),
            (4, "Released under the Apache License\nGNU general public license", "en", "s", 0), (5, "licensed under CC\nBY-NC 4.0", "en", "s", 0)]
    got = {r.doc_id: tuple(r)[1:] for r in corpus_jobs.license_labels(spark, write(spark, rows, tmp_path)).collect()}
    assert got == {1: (11, 3, 1, 7, "gpl,mit", "gpl,mit", 1.0), 2: (4, 0, None, None, "", "", 0.0), 3: (0, 0, None, None, "", "", 0.0),
                   4: (9, 2, 3, 6, "apache,gpl", "apache,gpl", 1.0), 5: (7, 0, None, None, "", "cc-by-nc", 1.0)}
