"""Licence scan: notices found in documents by their likeness to licence templates.

Texts are normalised to lower-case words.  A passage and a template are compared by the Dice coefficient of
their word-bigram sets, 2 |A and B| / (|A| + |B|).  To reach a threshold t, a passage must share t / (2 - t) of a
template's |B| bigrams, and needs no more than (2 - t) / t |B| bigrams of its own.  These size bounds prune: only where
a stretch of that length shares enough is a template compared with the passages that start there, inside a line or
across lines.  Where passages overlap, the one with the highest product of likeness and shared bigrams stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LIKENESS = 0.8
PLAIN = bytes(10 if i in b"\n\r" else i + 32 if 65 <= i <= 90 else i if i >= 128 or 97 <= i <= 122 or 48 <= i <= 57 else 32
              for i in range(256))

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
       "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
       "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
       "distribution. ")
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
    "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; "
    "loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in "
    "contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this "
    "software, even if advised of the possibility of such damage.")

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
       "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
       "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
       "this permission notice shall be included in all copies or substantial portions of the Software. ")
MIT_DISCLAIMER = (
    "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the "
    "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or "
    "copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, "
    "arising from, out of or in connection with the software or the use or other dealings in the software.")
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
       "provided that the above copyright notice and this permission notice appear in all copies. ")
ISC_DISCLAIMER = (
    "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all "
    "implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, "
    "indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an "
    "action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of "
    "this software.")

#: Licence identifiers and the notices that announce them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", MIT),
    ("MIT", MIT + MIT_DISCLAIMER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Released under the ISC License."),
    ("ISC", ISC),
    ("ISC", ISC + ISC_DISCLAIMER),
    ("BSD-2-Clause", BSD + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission. " + BSD_DISCLAIMER),
]
#: Wording that any licence's notice may have: a passage with nothing else in common names no licence.
GENERAL = "This project is licensed under the terms of the license. This work is licensed under a license. Released under the"


def bigrams(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:], strict=False))


class Templates:
    """Templates by bigram."""

    def __init__(self, notices: Iterable[tuple[str, str]], min_likeness: float):
        self.min_likeness = min_likeness
        self.of: dict[tuple[bytes, bytes], list[int]] = {}
        self.names, self.bigrams = [], []
        self.general = bigrams(GENERAL.lower().encode().translate(PLAIN).split())
        for name, text in notices:
            found = bigrams(text.encode().translate(PLAIN).split())
            if found:
                for pair in found:
                    self.of.setdefault(pair, []).append(len(self.names))
                self.names.append(name)
                self.bigrams.append(found)

    def likest(self, template: int, pairs: list[tuple[bytes, bytes]], first: int, end: int) -> tuple[float, int, int]:
        """(likeness, shared bigrams, last bigram) of the passage from ``first``, ending before ``end``, that is most like a template."""
        wanted, passage, shared, best = self.bigrams[template], set(), 0, (0.0, 0, first)
        for at in range(first, min(end, len(pairs))):
            if pairs[at] not in passage:
                passage.add(pairs[at])
                if pairs[at] in wanted:
                    shared += 1
                    likeness = 2 * shared / (len(passage) + len(wanted))
                    if likeness > best[0]:
                        best = likeness, shared, at
        return best

    def passages(self, template: int, places: list[int], pairs: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, float, str, int, int]]:
        """(shared bigrams, likeness, name, first, last bigram) of passages like a template, whose bigrams are at ``places``."""
        size, ratio = len(self.bigrams[template]), (2 - self.min_likeness) / self.min_likeness
        width = int(size * ratio + 1e-9)
        ahead, end = Counter(), 0  # the template's bigrams in the stretch that starts at a place
        for i, first in enumerate(places):
            while end < len(places) and places[end] < first + width:
                ahead[pairs[places[end]]] += 1
                end += 1
            # A passage that could also begin with the bigram before, and has it nowhere else, is better with it.
            longer = i > 0 and places[i - 1] == first - 1 and pairs[first - 1] not in ahead
            if not longer and len(ahead) * ratio >= size - 1e-9:
                likeness, shared, last = self.likest(template, pairs, first, first + width)
                if likeness >= self.min_likeness - 1e-9 and not self.bigrams[template].intersection(
                        pairs[first:last + 1]) <= self.general:
                    yield shared, likeness, self.names[template], first, last
            ahead[pairs[first]] -= 1
            if not ahead[pairs[first]]:
                del ahead[pairs[first]]

    def scan(self, text: bytes | None) -> list[tuple[int, int, str, float]]:
        """(first line, last line, name, likeness) of each notice in a text."""
        words, lines = [], []
        for i, line in enumerate((text or b"").translate(PLAIN).split(b"\n")):
            more = line.split()
            words += more
            lines += [i] * len(more)
        pairs = list(zip(words, words[1:], strict=False))
        places: dict[int, list[int]] = {}
        if not self.of.keys().isdisjoint(pairs):
            for at, pair in enumerate(pairs):
                for template in self.of.get(pair, ()):
                    places.setdefault(template, []).append(at)
        found = [hit for template, at in places.items() for hit in self.passages(template, at, pairs)]
        taken, kept = bytearray(len(words)), []
        for _, likeness, name, first, last in sorted(found, key=lambda hit: (-hit[0] * hit[1], hit[4] - hit[3], hit[2:])):
            if not any(taken[first:last + 2]):
                taken[first:last + 2] = b"\1" * (last + 2 - first)
                kept.append((lines[first], lines[last + 1], name, likeness))
        return sorted(kept)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: Iterable[tuple[str, str]] = tuple(NOTICES),
         min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """(doc_id, first_line, last_line, license, likeness): one row per notice found in ``docs``.

    Lines count from 0.  A document without a notice, or with a null or empty text, has no row; rows that
    share an id are scanned separately."""
    templates = docs.sparkSession.sparkContext.broadcast(Templates(notices, min_likeness))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                     for hit in templates.value.scan(text)]
            yield pd.DataFrame(found, columns=["doc_id", "first_line", "last_line", "license", "likeness"]).astype(
                {"doc_id": batch["doc_id"].dtype})

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
            .mapInPandas(run, f"doc_id {kind}, first_line int, last_line int, license string, likeness double"))
