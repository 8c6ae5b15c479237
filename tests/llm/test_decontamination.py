"""Recall of benchmark items in invented documents."""

import random

from bridgeledger.llm import latent_search


def test_latent_candidates_miss_few_of_the_items_that_the_exact_index_finds(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("ka lo mi nu pe ra si to ban dor".split(), k=rng.randint(2, 5))) for _ in range(3000)]
    often = [1 / (i + 5) for i in range(len(words))]
    items = [(i, " ".join(rng.choices(words, often, k=15 if i % 2 else 38))) for i in range(3000)]
    rows = [(i, " ".join([*rng.choices(words, often, k=i % 90), text, *rng.choices(words, often, k=90)])) for i, text in items[::15]]
    found = {exact: {(r["doc_id"], r["item_id"], r["share"]) for r in latent_search.find(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(8),
        spark.createDataFrame(items, "item_id int, text string"), exact=exact).collect()} for exact in (False, True)}
    copies = {(i, i, 1.0) for i, _ in items[::15]}
    assert copies <= found[True]
    assert len(copies & found[False]) >= 0.95 * len(copies)
    assert found[False] <= found[True] and len(found[False]) >= 0.9 * len(found[True])


def test_a_paraphrase_of_an_item_of_one_sentence_is_found(spark):
    words = [f"{a}{b}" for a in "ka lo mi nu".split() for b in "ban dor fel gim hus".split()]
    changed = [w if i % 5 < 3 else "other" for i, w in enumerate(words)]
    rows = [(1, " ".join(changed))] + [(i, " ".join(reversed([w for k, w in enumerate(words) if k % 5 > 1]))) for i in range(2, 30)]
    found = latent_search.find(spark.createDataFrame(rows, "doc_id long, text string"),
                               spark.createDataFrame([(7, " ".join(words) + ".")], "item_id int, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["answered"]) for r in found] == [(1, 7, True)]
