"""Licence notices in texts, found by conditional compression.

Wherever a text speaks of a licence, the words around that place are a candidate block. It is compressed alone and again
with each known wording as a raw zstandard dictionary: the more bytes a wording saves, the more of it the block holds. In
the order of these savings, wordings are then compared with the block word by word. The first whose naming words are all
there is confirmed and takes its words out of the text, so that several licences in one place are all found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lakeshelf.llm.text import small_batches

_TAG = "spdx-license-identifier"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""

# Names by which notices call a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "EPL 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License, version 1.0", "CDDL 1.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal"],
}
# Licence texts and sentences that name no licence.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def _wordings(names: list[str]) -> list[str]:
    return [form.format(name) for name in names for form in ("Licensed under the {}.", "License: {}")]


def known_notices() -> dict[str, list[str]]:
    """Usual wordings of notices, by SPDX identifier: each name in a sentence and as a heading, texts, headers and tags."""
    found = {spdx: [*_wordings([*names, spdx]), f"{_TAG}: {spdx}"] for spdx, names in NAMES.items()}
    for spdx, text in TEXTS.items():
        found[spdx].append(text)
    for kind, short, versions in (("", "GPL", "2 3"), ("Library ", "LGPL", "2"), ("Lesser ", "LGPL", "2.1 3"), ("Affero ", "AGPL", "3")):
        for version in versions.split():
            name, spdx = f"GNU {kind}General Public License", f"{short}-{float(version)}"
            found[spdx] = [*_wordings([f"{name}, version {version}", f"{short}v{version}", f"GNU {short} v{version}"]),
                           f"under the terms of version {version} of the {name}",
                           f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
                           *(f"{_TAG}: {spdx}{end}" for end in ("", "-only", "-or-later"))]
    long = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for version in ("2.0", "2.5", "3.0", "4.0"):
            name = "-".join(long[part] for part in code.split("-"))
            found[f"CC-{code}-{version}"] = [*_wordings([f"CC {code} {version}", f"Creative Commons {name} {version} International License"]),
                                             f"{_TAG}: CC-{code}-{version}"]
    return found


NOTICES = known_notices()
# Words that notices share; any other word of a notice names its licence.
COMMON_WORDS = frozenset("this work is licensed released under the terms of license version international".split())
# Long wordings may lack a tenth of their naming words, but none of these and none with a digit.
_DECISIVE = re.compile(r"\d|^(?:gnu|library|lesser|affero|general|public)$")
# Words that put something under a licence. A name without any of them is a notice only if nothing else stands in its lines, or
# if it follows another notice and an "or" or "and".
_GRANTS = frozenset(["under", _TAG, "hereby", "redistribution", "unencumbered"])
CUE = r"(?i)licen[sc]e|\bCC0\b|\bCC[ -]BY\b|\b[AL]?GPL|\b[CEM]D?[DP]L\b|\bredistributions?\b|\bhereby\s|\bunencumbered\b"
_WORD = re.compile(r"(?i:\b[AL]?GPL(?=[ -]?v?\d))|\w+(?:[.-]\w+)*")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?")
SHORT = 24  # words; longer wordings are compared with larger blocks


def _normal(word: str) -> str:
    """A word in lower case, and a version without ``v`` and a last ``.0``."""
    if word == "MIT":  # in small letters it is a common German word
        return word
    version = _VERSION.fullmatch(word.lower())
    return version[1] if version else word.lower()


class Wording(NamedTuple):
    """A known notice: its licence and words, where its first naming word stands, and a compressor that knows it."""

    name: str
    words: list[str]
    key: int
    compressor: zstandard.ZstdCompressor


class Notice(NamedTuple):
    """A notice in a text: its first line, licence, bytes saved, words it lacks or words otherwise, and its lines."""

    line: int
    license: str
    saved_bytes: int
    missing_words: list[str]
    notice: str


class Words:
    """The words of a text with their places. Those of notices found before are None."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.breaks = [match.start() for match in re.finditer("\n", text)]
        self.words: list[str | None] = []
        self.places: list[tuple[int, int]] = []
        tagged = -1
        for match in _WORD.finditer(text):
            word = _normal(match[0])
            if word == _TAG:
                tagged = text.find("\n", match.end()) % (len(text) + 1)
            elif word in ("or", "and") and match.start() < tagged:
                word = _TAG  # each licence of a tag's expression is tagged
            self.words.append(word)
            self.places.append(match.span())

    def lines(self, first: int, last: int) -> tuple[int, int, int]:
        """Number of the line with word ``first``, and where the lines of both words begin and end."""
        top, bottom = (bisect_right(self.breaks, self.places[k][0]) for k in (first, last))
        return top, self.breaks[top - 1] + 1 if top else 0, self.breaks[bottom] if bottom < len(self.breaks) else len(self.text)


class Scanner:
    """Finds all notices of a text."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        self._alone = zstandard.ZstdCompressor(level=3)
        wordings = []
        for name, texts in notices.items():
            for text in texts:
                words = [_normal(word) for word in _WORD.findall(text)]
                key = next((i for i, word in enumerate(words) if word not in COMMON_WORDS), 0)
                known = zstandard.ZstdCompressionDict(" ".join(text.split()).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=3)
                wordings.append(Wording(name, words, key, zstandard.ZstdCompressor(level=3, dict_data=known)))
        self._groups = [group for group in ([w for w in wordings if len(w.words) > SHORT], [w for w in wordings if len(w.words) <= SHORT]) if group]

    def _differences(self, wording: Wording, at: int, found: Words) -> tuple[list[int], list[str]] | None:
        """Places of the shared words and missing words, if the words around ``at`` are a notice of this wording."""
        words, size = found.words, len(wording.words)
        slack = size // 4 + 3
        low = max(0, at - wording.key - slack)
        blocks = SequenceMatcher(None, wording.words, words[low:at - wording.key + size + slack], autojunk=False).get_matching_blocks()
        held = {block.a + k for block in blocks for k in range(block.size)}
        missing = [word for i, word in enumerate(wording.words) if i not in held]
        naming = [word for word in wording.words if word not in COMMON_WORDS]
        lost = [word for word in missing if word not in COMMON_WORDS]
        if 2 * len(held) <= size or 10 * len(lost) > len(naming) or any(map(_DECISIVE.search, lost)):
            return None
        if _GRANTS.isdisjoint(wording.words[i] for i in held):
            places = {low + block.b + k for block in blocks for k in range(block.size)}
            first = min(places)
            _, start, end = found.lines(first, max(places))
            near = range(max(0, first - size), min(len(words), max(places) + size + 1))
            shares = first > 1 and words[first - 1] in ("or", "and") and words[first - 2] is None  # the grant of the notice before it
            if not shares and any(start <= found.places[k][0] < end and k not in places and words[k] not in COMMON_WORDS for k in near):
                return None
        # Common words alone, apart from the others, may belong to the neighbouring sentence.
        return [low + block.b + k for block in blocks if set(wording.words[block.a:block.a + block.size]) - COMMON_WORDS for k in range(block.size)], missing

    def _ranked(self, group: list[Wording], low: int, high: int, found: Words) -> list[tuple[int, Wording]]:
        """Wordings by how many bytes each saves on the block of words from ``low`` to ``high``, those that save none left out."""
        block = found.text[found.places[low][0]:found.places[high - 1][1]].encode("utf-8", "replace")
        alone = len(self._alone.compress(block))
        saved = [(alone - len(wording.compressor.compress(block)), wording) for wording in group]
        return sorted((pair for pair in saved if pair[0] > 0), key=lambda pair: (-pair[0], pair[1].name))

    def scan(self, text: str) -> list[Notice]:
        """The notices in the order of their lines."""
        found, notices = Words(text), []
        starts = [start for start, _ in found.places]
        cues = sorted({bisect_right(starts, match.start()) - 1 for match in re.finditer(CUE, text)} - {-1} | {k for k, word in enumerate(found.words) if word == _TAG})
        for group in self._groups:
            reach = max(len(wording.words) for wording in group) * 5 // 4 + 3
            for cue in cues:
                if found.words[cue] is None:
                    continue
                low, high = max(0, cue - reach), min(len(starts), cue + reach)
                for saved, wording in self._ranked(group, low, high, found):
                    for at in range(low, high):
                        if found.words[at] != wording.words[wording.key]:
                            continue
                        match = self._differences(wording, at, found)
                        if not match or not match[0][0] <= cue <= match[0][-1]:
                            continue
                        shared, missing = match
                        line, start, end = found.lines(shared[0], shared[-1])
                        notices.append(Notice(line, wording.name, saved, missing, text[start:end]))
                        for k in shared:
                            if found.words[k] not in COMMON_WORDS or k == cue:
                                found.words[k] = None
                        break
                    if found.words[cue] is None:
                        break
        return sorted(notices)


def find_licenses(docs: DataFrame, *, notices: dict[str, list[str]] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice: ``doc_id, line, license, saved_bytes, missing_words, notice``.

    ``line`` is the notice's first line, counted from 0, and ``notice`` has all its lines as a whole. ``notices`` has the
    known wordings of each licence. Texts that speak of a licence but match no known wording, null texts and empty ones
    give no rows. Repeated rows and null identifiers are scanned each; an empty table gives an empty result; further
    columns are ignored.
    """
    notices = notices or NOTICES
    texts = docs.where(F.col(text_column).rlike(CUE)).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in small_batches(batches, "text"):
            found = [(i, notice) for i, text in enumerate(batch["text"].to_pylist()) for notice in scanner.scan(text)]
            columns = [pa.array([notice[k] for _, notice in found], kind) for k, kind in enumerate(
                (pa.int32(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array([i for i, _ in found], pa.int64())), *columns],
                                             names=["doc_id", *Notice._fields])

    schema = texts.select("doc_id").schema.add("line", "integer").add("license", "string").add("saved_bytes", "long").add(
        "missing_words", ArrayType(StringType())).add("notice", "string")
    return texts.mapInArrow(scan, schema)
