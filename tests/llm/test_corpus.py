"""The corpus operators against brute force, exact round trips and held-out labels, on small invented texts.

Every table has null and empty texts, repeated rows, and extra columns whose names clash with those the
operators use inside."""

import hashlib
import math
import os
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from bridgeledger.llm import latent_search, licenses, line_quality, line_runs, ppm, simhash, toxicity, warc, wfst
from bridgeledger.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, words int, row string, line string"


def sentence(rng, n, words="river stone walks under quiet trees while seven birds carry small letters home".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ing", "ed", "er"]) for _ in range(n))


def table(spark, rows):
    """Rows of (doc_id, text, lang, source), with the clashing columns filled in."""
    return spark.createDataFrame([(*r, 1, "x", None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [(i, "\n".join(sentence(rng, rng.randint(5, 30)) for _ in range(rng.randint(1, 8))), "en", "a") for i in range(40)]
    found += [(40, None, None, None), (41, "", "en", "a"), (42, "a b a b a b\na b\n\t\n a b", "en", "a"), (43, "É x <b>", "en", None)]
    return found + [(50 + i, found[i % 3][1], "en", "a") for i in range(6)]


def test_counts_of_the_quality_profile(spark, texts):
    for row in line_quality.judge(table(spark, texts)).collect():
        text = dict((t[0], t[1]) for t in texts)[row["doc_id"]] or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)})


def test_boilerplate_goes_but_prose_and_its_first_carrier_stay(spark):
    rng = random.Random(1)
    rows = [(i, "read our other stories here\n" + sentence(rng, 70), "en", "h") for i in range(30)]
    rows += [(30, "read our other stories here\n" * 30, "en", "h")]
    kept = {r["doc_id"]: r["text"] for r in line_quality.clean(table(spark, rows)).collect()}
    assert set(kept) == set(range(30))
    assert "stories here" in kept[0] and all("stories here" not in kept[i] for i in range(1, 30))


def test_fingerprints_and_groups_equal_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {}
    for doc_id, text, *_ in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id]["fingerprint"] == f"{prints[doc_id]:016x}"
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            label[a] = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in found.items()} == label


def test_links_of_random_fingerprints(spark):
    rng = random.Random(5)
    codes = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):
        codes.append(rng.choice(codes) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    codes = list(dict.fromkeys(codes))
    rows = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)], "fingerprint long, rep long")
    found = {r["node"]: r["component"] for r in components(simhash.links(rows)).collect()}
    label = list(range(len(codes)))
    changed = True
    while changed:
        new = [min(label[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 2) for c in codes]
        changed, label = new != label, new
    assert [found.get(i, i) for i in range(len(codes))] == label


def test_later_copies_of_long_line_runs_go(spark):
    lines = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(20)]
    rows = [(1, "\n".join(lines[:10])), (2, "own\n" + "\n".join(lines[2:7]) + "\nend"), (3, lines[3]), (4, "\n".join(lines[:10]))]
    found = {r["doc_id"]: r["text"] for r in line_runs.delete_repeats(table(spark, [(*r, "en", "a") for r in rows])).collect()}
    assert found == {1: rows[0][1], 2: "own\nend", 3: lines[3], 4: ""}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    vocabularies = {"xa": "ela moru sati venolo kira".split(), "xb": "schtrum gelk brond wirtz pfund".split()}
    rows = [(i, sentence(rng, 40, vocabularies[x]), x, "a") for i, x in enumerate(["xa", "xb"] * 30)] + [(99, "12 34", "xa", "a")]
    found = ppm.identify(table(spark, rows), F.col("doc_id") % 3 != 1).collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] == 99 else rows[r["doc_id"]][2]) and 0 <= r["score"] <= 1 for r in found)


def test_toxic_sentences_are_learned_from_document_labels(spark):
    """The insult is an invented word."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(300):
        parts = [sentence(rng, 8) for _ in range(5)]
        if i % 3 == 0:
            parts[i % 5] += " you grobnik"
        rows.append((i, ". ".join(parts), "en", "a"))
        labels.append((i, int(i % 3 == 0)))
    found = toxicity.score(table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 5 != 0)
    for r in found.where("held_out").collect():
        assert r["predicted"] == int(r["doc_id"] % 3 == 0)
        assert not r["predicted"] or r["worst_sentence"] == r["doc_id"] % 5


def test_license_notices(spark):
    rows = [(1, "Some text here.\nReleased under the MIT License.\nmore", "en", "a"), (2, "the license of the river", "en", "a"),
            (3, "\n".join(licenses.NOTICES[2][1][i:i + 60] for i in range(0, 540, 60)), "en", "a")]
    found = {r["doc_id"]: (r["license"], r["first_line"]) for r in licenses.scan(table(spark, rows)).collect()}
    assert found == {1: ("MIT", 1), 3: ("MIT", 0)}


def test_benchmark_passages_and_paraphrases(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "ka lo mi nu pe ra si to".split() for b in "ban dor fel gim hus jat".split()]
    items = [(i, " ".join(rng.choices(words, k=30)) + ". Answer " + " ".join(rng.choices(words, k=3))) for i in range(20)]
    rows = [(i, sentence(rng, 200), "en", "a") for i in range(20)]
    rows.append((100, rows[0][1] + " " + items[3][1].upper() + " " + rows[1][1], "en", "a"))
    changed = items[7][1].split()
    changed[2:24:3] = ["other"] * len(changed[2:24:3])
    rows.append((101, rows[2][1] + " " + " ".join(changed), "en", "a"))
    found = latent_search.find(table(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100, 3), (101, 7)}


def test_token_ids_equal_the_library_and_decode(spark, texts):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [*texts, (90, "  two  blanks, 日本🙂 \u0000 <s> ünïcode\r\n", "en", "a")]
    for r in wfst.decode(wfst.encode(table(spark, rows), model), model).collect():
        text = dict((t[0], t[1]) for t in rows)[r["doc_id"]]
        assert r["text"] == text
        assert r["token_ids"] == (None if text is None else library.encode(text))


def test_archives_return_every_payload(spark, tmp_path):
    big = "<p>long page</p>" * 200_000
    pages = [(1, "http://a.example/1", big), (2, "http://a.example/2", big), (3, None, "x" * 999), (4, "u", "x" * 999), (5, "u", None), (None, "u", "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    listed = warc.write(frame, f"file://{tmp_path}/archives")
    rows = warc.read(listed).collect()
    parts = sorted((r for r in rows if r["page_id"] == 2), key=lambda r: r["chunk"])
    assert len(parts) > 1 and b"".join(r["data"] for r in parts).decode() == big
    found = {r["page_id"]: r for r in warc.round_trip(frame).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id]["payload_digest"] == hashlib.sha1(payload).hexdigest() and found[page_id]["payload_bytes"] == len(payload)
        assert (found[page_id]["record_type"], found[page_id]["refers_to"]) == (("revisit", 2) if page_id == 1 else ("response", None))
