"""Licence notices inside longer lines, wrapped over several, beside each other and after parts of themselves.

The names and the words around the notices are made up for the test."""

import random
import textwrap

from bridgeledger.llm import licenses

SCAN = licenses.Templates(licenses.NOTICES, licenses.MIN_LIKENESS).scan


def test_notices_inside_lines_and_wrapped_texts():
    line = b"Copyright 2020 Jane Doe and the other authors of this page. Released under the MIT License. All other rights reserved."
    assert SCAN(b"Title\n" + line) == [(1, 1, "MIT", 1.0)]
    assert [x[2] for x in SCAN(line + b" " + line)] == ["MIT", "MIT"]
    for name, text in licenses.NOTICES:
        wrapped = "Intro words\n" + textwrap.fill("Some page about rivers. " + text + " More about rivers.", 60)
        assert [x[2] for x in SCAN(wrapped.encode())] == [name]
    assert SCAN(b"This project is licensed under the terms of the River license.") == []


def test_every_pair_of_neighbouring_notices_is_found():
    for name, text in licenses.NOTICES:
        for other, more in licenses.NOTICES:
            for between in (" ", "\nSome words about a river.\n"):
                assert sorted(x[2] for x in SCAN((text + between + more).encode())) == sorted([name, other])


def test_a_whole_notice_is_found_after_a_part_of_it():
    for name, text in licenses.NOTICES:
        words = text.split()
        for part in (0.3, 0.5):
            for gap in (5, 45, 200):
                before = [*words[:int(len(words) * part)], *(f"river{i}" for i in range(gap))]
                found = SCAN(("\n".join([" ".join(before), text])).encode())
                assert (name, 1.0) in [(x[2], x[3]) for x in found if x[0] == x[1] == 1]


def test_a_text_has_a_hit_exactly_where_some_passage_is_like_a_template():
    draw = random.Random(5)
    hits = 0
    for _ in range(2000):
        letters = "abcdefgh"[:draw.randint(3, 8)]
        template = draw.choices(letters, k=draw.randint(3, 8))
        text = draw.choices(letters, k=draw.randint(0, 25))
        wanted = licenses.bigrams(template)
        width = int(len(wanted) * 1.5)
        passages = [licenses.bigrams(text[i:j + 1]) for i in range(len(text)) for j in range(i + 1, min(i + width + 1, len(text)))]
        likest = max((2 * len(p & wanted) / (len(p) + len(wanted)) for p in passages), default=0)
        found = licenses.Templates([("any", " ".join(template))], 0.8).scan(" ".join(text).encode())
        assert bool(found) == (likest >= 0.8)
        assert not found or max(x[3] for x in found) <= likest
        hits += bool(found)
    assert 100 < hits < 1900
