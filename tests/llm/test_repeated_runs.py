"""Deleted runs of lines against a search through all earlier lines, on texts of few different lines."""

import random

from bridgeledger.llm import line_runs


def brute_force(texts, min_words):
    """Lines in a run of ``min_words`` words that also stands in one piece earlier, without overlap with the original; blank lines don't count."""
    lines = {i: [(n, x.strip()) for n, x in enumerate(t.split("\n")) if x.strip()] for i, t in texts.items()}
    runs = {}
    for doc in sorted(lines):
        for a in range(len(lines[doc])):
            for b in range(a + 1, len(lines[doc]) + 1):
                run = tuple(x for _, x in lines[doc][a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    runs.setdefault(run, []).append((doc, a))
    gone = set()
    for run, places in runs.items():
        for doc, a in places[1:]:
            if doc != places[0][0] or a >= places[0][1] + len(run):
                gone |= {(doc, n) for n, _ in lines[doc][a:a + len(run)]}
    return {i: [x for n, x in found if (i, n) not in gone] for i, found in lines.items()}


def test_deleted_lines_equal_brute_force(spark):
    rng = random.Random(12)
    lines = ["a b c", "d e f g h", "i", "j k", "l m n o p q r s t u v w", " i ", "", "x y"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for i in range(80)}
    found = line_runs.delete_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), min_words=12)
    assert {r["doc_id"]: [x.strip() for x in r["text"].split("\n") if x.strip()] for r in found.collect()} == brute_force(texts, 12)


def test_runs_of_different_documents_are_not_chained(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    texts = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}"), (4, f"{a}\n{b}\n{c}")]
    found = line_runs.delete_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(texts[:3]) | {4: ""}
