"""License notices found by conditional compression.

A candidate passage is compressed once on its own and once with each template as raw
dictionary. The template that saves most explains the passage best; the pair is kept
when the wording differs in no word that tells licenses apart. Passages are sentences, also
over line breaks and in comments, and blocks that begin like the text or header of a license.
"""

from __future__ import annotations

import difflib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices by license identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
#: Lines that name a license for tools.
TEMPLATES |= {f"{name} tag": f"SPDX-License-Identifier: {name}" for name in TEMPLATES}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_GNU = "free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Parts of full license texts and standard headers that tell which license it is.
FULL_TEXTS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    "BSD-2-Clause": _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    "BSD-3-Clause": _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "GPL-2.0": _GNU.format("General Public License", 2),
    "GPL-3.0": _GNU.format("General Public License", 3),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-3.0": _GNU.format("Lesser General Public License", 3),
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: What a sentence must hold to be a candidate.
_HINT = r"(?i)licen[sc]e|public domain|copyright"
_SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|$)", re.M)
#: A sentence over several lines of a paragraph, and what begins such a line in comments.
_WRAPPED = re.compile(r"(?:[^\n]|\n(?![^\w\n]*(?:\n|$)))+?(?:[.!?](?=\s)|(?=\n[^\w\n]*(?:\n|$))|$)")
_LINE_START = re.compile(r"\n[^\w\n(\"]*")
#: Numbers of list items, which texts write in different ways.
_ITEM = re.compile(r"(?<=\s)\d[.)]\s")
#: Words that turn a notice around when they come before the license's name.
_DENIALS = frozenset("aren isn longer never not wasn".split())
#: A full text may differ in this share of its words, but in none of those that tell licenses apart.
MAX_DIFFERENCE = 0.1
_TELLING = re.compile(r"\d|^(?:affero|lesser|library)$")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Words of a notice that carry no license's name or version.
_COMMON = frozenset("a an and are by dedicated distributed domain is it license licence licensed of project public released software spdx-license-identifier subject terms the this to under use version work".split())
MIN_REDUCTION = 0.2
SCHEMA = "doc_id long, license string, start long, text string, reduction double, differences array<string>"


@dataclass(frozen=True)
class Match:
    license: str
    reduction: float
    differences: list[str]


class LicenseMatcher:
    """Compares passages with license templates."""

    def __init__(self, templates: dict[str, str]):
        self._words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self._plain = zstandard.ZstdCompressor(level=19)
        self._given = {
            name: zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, text in templates.items()
        }
        self._seen: dict[str, Match | None] = {}

    def match(self, passage: str) -> Match | None:
        """The license whose template explains the passage, with '-word' and '+word' for its differences."""
        if passage not in self._seen:
            if len(self._seen) > 10_000:
                self._seen.clear()
            self._seen[passage] = self._match(passage)
        return self._seen[passage]

    def _match(self, passage: str) -> Match | None:
        saved = {name: self.reduction(name, passage) for name in self._given}
        words = _WORD.findall(passage.lower())
        for name in sorted(saved, key=lambda n: (-saved[n], n)):
            if saved[name] < MIN_REDUCTION:
                return None
            missing, added = self.differences(name, words)
            named = next((k for k, w in enumerate(words) if w in self._words[name] and w not in _COMMON), 0)
            if not _DENIALS.isdisjoint(words[:named]):
                return None
            if _COMMON.issuperset(missing) and not any(w in other for w in added if w not in _COMMON for other in self._words.values()):
                return Match(name.removesuffix(" tag"), saved[name], [f"-{w}" for w in missing] + [f"+{w}" for w in added])
        return None

    def reduction(self, name: str, passage: str) -> float:
        """The share of the passage's compressed size that the template saves."""
        data = passage.encode()
        return 1 - len(self._given[name].compress(data)) / len(self._plain.compress(data))

    def differences(self, name: str, words: list[str]) -> tuple[list[str], list[str]]:
        """Words of the template that are missing, and words it doesn't have."""
        steps = difflib.SequenceMatcher(None, self._words[name], words, autojunk=False).get_opcodes()
        missing = [w for op, a, b, _, _ in steps if op != "equal" for w in self._words[name][a:b]]
        return missing, [w for op, _, _, a, b in steps if op != "equal" for w in words[a:b]]


class FullTexts(LicenseMatcher):
    """Finds license texts and headers by their first words."""

    def __init__(self, texts: dict[str, str]):
        super().__init__(texts)
        starts: dict[str, list[str]] = {}
        for name, words in self._words.items():
            starts.setdefault(r"\b" + r"\W+".join(map(re.escape, words[:4])) + r"\b", []).append(name)
        self._starts = [(re.compile(start, re.I), names) for start, names in starts.items()]

    def find(self, text: str) -> Iterator[tuple[int, int, Match]]:
        """(start, end, match) of every block that is one of the texts."""
        for start, names in self._starts:
            for found in start.finditer(text):
                blocks = []
                for name in names:
                    # As many words as the template has.
                    words = itertools.islice(_WORD.finditer(text, found.start()), len(self._words[name]))
                    end = max(w.end() for w in words)
                    block = _ITEM.sub("", _LINE_START.sub(" ", text[found.start() : end]))
                    blocks.append((-self.reduction(name, block), name, end, block))
                for saved, name, end, block in sorted(blocks):
                    missing, added = self.differences(name, _WORD.findall(block.lower()))
                    if -saved >= MIN_REDUCTION and len(missing) <= MAX_DIFFERENCE * len(self._words[name]) and not any(map(_TELLING.search, missing + added)):
                        yield found.start(), end, Match(name, -saved, [f"-{w}" for w in missing] + [f"+{w}" for w in added])
                        break


def _notices(text: str, matcher: LicenseMatcher, full: FullTexts, hint: re.Pattern) -> Iterator[tuple[int, str, Match]]:
    """(start, passage, match) of all license notices in a text."""
    blocks = sorted(full.find(text), key=lambda b: b[:2])
    yield from ((start, text[start:end], match) for start, end, match in blocks)
    done, ahead = 0, 0
    for found in hint.finditer(text):
        while ahead < len(blocks) and blocks[ahead][1] <= found.start():
            ahead += 1
        if found.start() < done or ahead < len(blocks) and blocks[ahead][0] <= found.start():
            continue
        line = max(done, text.rfind("\n", 0, found.start()) + 1)
        for sentence in _SENTENCE.finditer(text, line):
            done = sentence.end()
            if done > found.start():
                break
        passage = sentence[0].strip()
        match = matcher.match(passage)
        if not match and text[done : done + 1] == "\n":
            longer = _WRAPPED.match(text, sentence.start())[0].strip()
            match = matcher.match(_LINE_START.sub(" ", longer))
            passage = longer if match else passage
        if match:
            start = text.index(passage, sentence.start())
            done = max(done, start + len(passage))
            yield start, passage, match


def license_notices(documents: DataFrame, templates: dict[str, str] = TEMPLATES, texts: dict[str, str] = FULL_TEXTS) -> DataFrame:
    """One row for each passage of a document that states a known license or is its text.

    Returns doc_id, license, start (in characters), text, reduction (share of the
    compressed size saved by the template) and differences in wording. Null and empty
    texts give no rows, repeated documents repeat their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, full, hint = LicenseMatcher(templates), FullTexts(texts), re.compile(_HINT)
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column(1), _HINT), False))
            rows = [
                (doc_id, match.license, start, passage, match.reduction, match.differences)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for start, passage, match in _notices(text.as_py(), matcher, full, hint)
            ]
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string())]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "license", "start", "text", "reduction", "differences"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
