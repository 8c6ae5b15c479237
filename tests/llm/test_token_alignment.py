"""Alignments against the tokenizers' own ids for whole texts, and sums over all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from bridgeledger.llm import token_alignment

SCHEMA = "doc_id long, text string, doc string, part int, pair string"


def brute_force(texts, byte_model, piece_model):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(byte_model)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    _, bytes_a = token_alignment.byte_level(open(byte_model, "rb").read())
    _, bytes_b = token_alignment.piece_level(open(piece_model, "rb").read())

    def spans(ids, output):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(output[i])))
            at += len(output[i])
        return found

    rows, counts = [], Counter()
    for text in texts:
        a, b = spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, bytes_a), spans(second.encode(text or ""), bytes_b)
        whole = text and all(b"".join(o[x[0]] for x in t) == (" " + text).encode() for t, o in ((a, bytes_a), (b, bytes_b)))
        a, b = (a, b) if whole else ([], [])
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(x[0]) for x in t if start <= x[1] < end) for t in (a, b)))
            start = end
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
        counts.update(set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(a, b, g, len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, g, links, groups in rows]


@pytest.mark.parametrize(("fragment", "size"), [(32_000, 6_000_000), (40, 150)])
def test_counts_equal_brute_force(spark, monkeypatch, fragment, size):
    monkeypatch.setattr(token_alignment, "FRAGMENT", fragment)
    monkeypatch.setattr(token_alignment, "SLICE", size)
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rng = random.Random(8)
    words = "The unbelievable tokenization of naïve café 日本語テキスト 12345 don't  \n\n x=y; <|endoftext|> 🙂🙃 ÄÖ \t   end".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(60)]
    texts += [None, "", " ", "  two", "trailing ", "a▁b is lost", "nothing" * 30, texts[0], texts[0], "x" * 39 + " " + "y" * 40 + " z",
              "<s> </s> <0x41> \x00", "long text with a ▁ in one of its later parts, after quite some other words " * 2, "a b c d"]
    found = token_alignment.align(spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA), *files).collect()
    expected = brute_force(texts, *files)
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row)[1:] == expected[row["doc_id"]], texts[row["doc_id"]]


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    empty = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align(empty, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0
