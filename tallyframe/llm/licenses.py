"""License scans: texts that hold a known notice, found by MinHash and verified by shingles."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.common import column_function, table
from tallyframe.llm.decontaminate import normalise

# Notices that are commonly put at the head or foot of a work.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "reserved": "All rights reserved.",
}

# The usual header of the GNU licenses: how a program is called, the license, its version, and the mark after "version".
GNU_HEADER = (
    "This {program} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind}General "
    "Public License as published by the Free Software Foundation{comma} either version {version} of the License, or (at your "
    "option) any later version."
)
GNU_HEADERS = {
    "GPL-2.0 header": dict(program="program", kind="", version="2", mark=";", comma=";"),
    "GPL-3.0 header": dict(program="program", kind="", version="3", mark=":", comma=","),
    "LGPL-2.1 header": dict(program="library", kind="Lesser ", version="2.1", mark=";", comma=";"),
    "LGPL-3.0 header": dict(program="library", kind="Lesser ", version="3", mark=":", comma=","),
    "AGPL-3.0 header": dict(program="program", kind="Affero ", version="3", mark=":", comma=","),
}
HEADERS = {name: GNU_HEADER.format(**parts) for name, parts in GNU_HEADERS.items()}
SPDX = ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0")


def known_templates() -> dict[str, str]:
    """The notices, the usual headers, SPDX lines, and the full texts of common licenses."""
    lines = {f"{name} SPDX line": f"SPDX-License-Identifier: {name}" for name in SPDX}
    texts = {f"{path.stem} text": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return NOTICES | HEADERS | lines | texts


# Words that tell licenses of one family apart, besides version numbers.
KINDS = frozenset(b"lesser affero noncommercial nc sharealike sa noderivatives nd".split())
# Longer templates have so many words of their own that none has to be told apart by a single one.
SHORT_WORDS = 100

SHINGLE_WORDS = 5
BITMAP = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of each run of ``size`` words."""
    codes = _mix(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = _mix(total + codes[i : i + count])
    return total


def tightest(places: np.ndarray, part: np.ndarray, length: int) -> np.ndarray:
    """``places`` in ``part``; if they span more than ``length``, without those at the ends that others repeat."""
    held = part[places].tolist()
    left = Counter(held)
    first, last = 0, len(held) - 1
    for _ in held:
        if places[last] - places[first] < length:
            break
        if left[held[first]] > 1:
            left[held[first]] -= 1
            first += 1
        elif left[held[last]] > 1:
            left[held[last]] -= 1
            last -= 1
    return places[first : last + 1]


class NoticeIndex:
    """MinHash bands of notices, grouped by their length in shingles.

    A text is read in windows as long as the notice, an eighth of it apart. The window that
    fits a notice best misses a sixteenth of it at most, so with a containment of 0.8 their
    similarity is at least 0.58. With 16 bands of 2 values that gives a shared band with a
    probability over 0.998; an exact copy in place shares them all.

    Notices under five words are one shingle of their own length. Short ones of one family differ in
    a word or two, so a place must also have their version numbers, and no other kind of license.
    Where places overlap, that of the longest notice stays, then the one that holds most in fewest words.
    """

    def __init__(self, notices: Mapping[str, str], containment: float, bands: int = 16, rows: int = 2):
        self.containment, self.bands, self.rows = containment, bands, rows
        self.salts = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
        self.groups: dict[tuple[int, int], list[tuple[str, np.ndarray, set[int]]]] = {}
        self.known: dict[tuple[int, int], np.ndarray] = {}
        self.telling: dict[str, tuple[set[bytes], frozenset[bytes]]] = {}
        for name, text in notices.items():
            words = normalise(text).split()
            if words:
                size = min(SHINGLE_WORDS, len(words))
                found = shingles(words, size)
                keys = set(self._keys(found[None, :])[0].tolist())
                self.groups.setdefault((size, len(found)), []).append((name, np.unique(found), keys))
                self.known.setdefault((size, len(found)), np.zeros(BITMAP, bool))[found & np.uint64(BITMAP - 1)] = True
                if len(words) < SHORT_WORDS:
                    numbers = {w for w in words if any(48 <= c <= 57 for c in w)}
                    self.telling[name] = numbers | KINDS.intersection(words), KINDS.difference(words)

    def _own(self, name: str, place: list[bytes]) -> bool:
        """Whether the words at a place tell this license from its siblings."""
        needed, foreign = self.telling.get(name, (set(), frozenset()))
        return needed.issubset(place) and foreign.isdisjoint(place)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Band keys of each row of shingle hashes."""
        least = np.stack([_mix(windows ^ salt).min(axis=1) for salt in self.salts], axis=1)
        banded = least.reshape(len(windows), self.bands, self.rows)
        keys = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), banded.shape[:2])
        for row in range(self.rows):
            keys = _mix(keys + banded[:, :, row])
        return keys

    def find(self, text: str | None) -> Iterator[tuple[str, int, int, float]]:
        """(notice, first word, words, containment) of every place of a notice in a text, in order."""
        places: set[tuple[int, float, int, int, str]] = set()
        words = normalise(text).split()
        hashed = {size: shingles(words, size) for size in {size for size, _ in self.known}}
        for (size, length), notices in self.groups.items():
            at = np.flatnonzero(self.known[size, length][hashed[size] & np.uint64(BITMAP - 1)])
            step = max(1, length // 8)
            # A text with fewer known shingles can't contain enough of any notice.
            if len(at) < max(1, self.containment * min(len(wanted) for _, wanted, _ in notices)):
                continue
            # Windows without any known shingle have no containment, so they need no bands.
            last = max(0, len(hashed[size]) - length)
            reach = np.arange(-(length - 1) // step, 1)
            starts = np.unique(np.clip((at[:, None] // step + reach) * step, 0, last))
            for block in np.array_split(starts, 1 + len(starts) * length // 1_000_000):
                windows = hashed[size][np.minimum(block[:, None] + np.arange(length), len(hashed[size]) - 1)]
                keys = self._keys(windows)
                for name, wanted, bands in notices:
                    for k in np.flatnonzero(np.isin(keys, np.array(list(bands), np.uint64)).any(axis=1)):
                        start = max(0, int(block[k]) - length // 4)
                        around = hashed[size][start : int(block[k]) + length + length // 4]
                        known = np.isin(around, wanted)
                        # The part as long as the notice that shares most, so that a next copy stays out.
                        sums = np.concatenate(([0], np.cumsum(known)))
                        fit = int(np.argmax(sums[length:] - sums[:-length])) if len(around) > length else 0
                        for first, part in ((fit, around[fit : fit + length]), (0, around)):
                            held = float(np.isin(wanted, part).mean())
                            if held >= self.containment:
                                shared = tightest(np.flatnonzero(known[first : first + len(part)]), part, length)
                                begin, count = start + first + int(shared[0]), int(shared[-1] - shared[0]) + size
                                if self._own(name, words[begin : begin + count]):
                                    places.add((-length, -held, count, begin, name))
                                break
        taken: list[tuple[int, int, str, float]] = []
        for _, held, count, begin, name in sorted(places):
            if all(begin >= end or begin + count <= first for first, end, _, _ in taken):
                taken.append((begin, begin + count, name, -held))
        for begin, end, name, held in sorted(taken):
            yield name, begin, end - begin, held


def find_notices(
    docs: DataFrame,
    notices: Mapping[str, str] | None = None,
    text: str = "text",
    containment: float = 0.8,
    into: str = "licenses",
) -> DataFrame:
    """``docs`` with ``into``: all places of notices in each whole text; by default of ``known_templates``.

    An entry has the ``notice``, its ``first_word`` and number of ``words``, and the share of
    its shingles ``contained`` there. Case and punctuation don't matter. Null and empty texts
    and texts without a notice have an empty list; equal rows have equal lists. An existing column
    ``into`` is replaced.
    """
    index = NoticeIndex(known_templates() if notices is None else notices, containment)

    def scan(body: str | None) -> list[tuple]:
        return sorted(index.find(body))

    kind = "array<struct<notice:string,first_word:bigint,words:int,contained:double>>"
    return docs.withColumn(into, column_function(scan, kind)(text))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document."""
    return find_notices(table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "licenses")
