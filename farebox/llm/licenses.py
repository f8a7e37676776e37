"""Licence notices found by matching template markup.

A template is a notice's wording with two kinds of markup, as licence lists publish them:
``<<beginOptional>>...<<endOptional>>`` may be missing, and ``<<var>>`` stands for one or more
words of any kind, such as a holder's name.  Each template compiles into an automaton over
words, and a text carries the licence if the automaton reaches its end somewhere in it: every
word outside the markup must be there, in order, and nothing else may stand between.  Case,
punctuation and line breaks don't matter.

Licences that are short enough to be copied into a file have a template of their whole text,
conditions and disclaimer included, so that a text with altered conditions has no such label.
The sentences by which a file names its licence have templates of their own.

Plain phrases are looked up besides, as weaker signs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import each, split_words

#: Phrases whose words must stand next to each other, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.
"""
BSD_NAMES = """
<<beginOptional>>3.<<endOptional>> Neither the name of <<var>> nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var>> BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Licence labels and the templates of their texts and notices.
TEMPLATES = {
    "mit": [
        "under the <<beginOptional>>terms of the<<endOptional>> MIT License",
        """
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var>> (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
the following conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next
paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
    ],
    "gpl-3.0": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License, version 3",
        "<<beginOptional>>This program is<<endOptional>> free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "gpl-2.0": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License, version 2",
        "<<beginOptional>>This program is<<endOptional>> free software; you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "cc-by-4.0": [
        "licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0",
        "Creative Commons Attribution 4.0 <<beginOptional>>International<<endOptional>> <<beginOptional>>Public<<endOptional>> License",
    ],
    "cc-by-nc-4.0": [
        "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 <<beginOptional>>International<<endOptional>> "
        "<<beginOptional>>Public<<endOptional>> License",
    ],
    "bsd-2-clause": [
        "under the <<beginOptional>>terms of the<<endOptional>> BSD 2-Clause License",
        BSD_START + BSD_DISCLAIMER,
    ],
    "bsd-3-clause": [
        "under the <<beginOptional>>terms of the<<endOptional>> BSD 3-Clause License",
        BSD_START + BSD_NAMES + BSD_DISCLAIMER,
    ],
    "isc": [
        "under the <<beginOptional>>terms of the<<endOptional>> ISC License",
        """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
<<var>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
IN NO EVENT SHALL <<var>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
""",
    ],
}

MARKUP = re.compile(r"<<(beginOptional|endOptional|var)>>")

RESULT = ("struct<n_words:bigint,places:array<struct<label:string,word:bigint>>,"
          "matches:array<struct<label:string,start:bigint,end:bigint>>>")


@dataclass
class Automaton:
    """States with moves by a word, by any word, and without one; state ``end`` accepts."""

    by_word: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    by_any: list[int | None] = field(default_factory=lambda: [None])
    skips: list[set[int]] = field(default_factory=lambda: [set()])
    anchor: bytes = b""
    end: int = 0

    def _add(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        self.skips.append(set())
        return len(self.skips) - 1

    @classmethod
    def compile(cls, template: str) -> Automaton:
        """Build the automaton; a template must begin and end with wording or optional wording."""
        out, at, opened, run, runs = cls(), 0, [], [], []
        for i, piece in enumerate(MARKUP.split(template)):
            if i % 2 == 0:
                for word in split_words(piece.encode()):
                    new = out._add()
                    out.by_word[at][word] = at = new
                    run.append(word)
                continue
            if not opened:
                runs.append(run)
            run = []
            if piece == "beginOptional":
                opened.append(at)
            elif piece == "endOptional":
                out.skips[opened.pop()].add(at)
            else:
                if at == 0:
                    raise ValueError("a template can't begin with replaceable words")
                inside, at, before = out._add(), out._add(), at
                out.by_any[before] = out.by_any[inside] = inside
                out.skips[inside].add(at)
        out.anchor = b" " + b" ".join(max([*runs, run], key=len)) + b" "
        out.end = at
        return out

    def _reach(self, states: set[int]) -> set[int]:
        todo, out = list(states), set(states)
        while todo:
            for state in self.skips[todo.pop()] - out:
                out.add(state)
                todo.append(state)
        return out

    def find_all(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Matches from left to right without overlap, in one pass over the words.

        Of the matches that end first, the shortest counts.  Each state remembers the latest
        start that reached it, so the work per word is bounded by the template.
        """
        begin = self._reach({0})
        firsts = {word for s in begin for word in self.by_word[s]}
        out, starts = [], {}
        for i, word in enumerate(words):
            if word in firsts:
                starts.update(dict.fromkeys(begin, i))
            elif not starts:
                continue
            moved: dict[int, int] = {}
            for state, start in starts.items():
                for new in (self.by_word[state].get(word), self.by_any[state]):
                    if new is not None:
                        for reached in self._reach({new}):
                            moved[reached] = max(start, moved.get(reached, -1))
            starts = moved
            if self.end in starts:
                out.append((starts[self.end], i + 1))
                starts = {}
        return out


def phrase_places(joined: bytes, phrase: str) -> list[int]:
    """Where the phrase's words stand consecutively, counted in words.

    ``joined`` holds the text's words with one space before, between and after them.
    """
    wanted, out, at, before, counted = f" {phrase} ".encode(), [], joined.find(f" {phrase} ".encode()), 0, 0
    while at >= 0:
        before += joined.count(b" ", counted, at)
        counted = at
        out.append(before)
        at = joined.find(wanted, at + 1)
    return out


def find_licenses(text: Column | str, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES) -> Column:
    """Words, phrase places and template matches of a text column; null texts count as empty."""
    automata = [(label, Automaton.compile(t)) for label, several in templates.items() for t in several]

    def look(text: bytes | None) -> dict:
        words = split_words(text or b"")
        joined = b" " + b" ".join(words) + b" "
        places = [{"label": label, "word": at} for phrase, label in phrases.items() for at in phrase_places(joined, phrase)]
        matches = [{"label": label, "start": a, "end": b} for label, automaton in automata if automaton.anchor in joined
                   for a, b in automaton.find_all(words)]
        return {"n_words": len(words), "places": places, "matches": matches}

    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)), ("matches", pa.list_(match))])

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(map(look, each(texts.cast(pa.binary()))), kind)

    return search(text)


def scan(docs: DataFrame, text_col: str = "text", **rules) -> DataFrame:
    """``docs`` with ``licenses``: ``n_words``, ``places`` of phrases and ``matches`` of templates.

    Null and empty texts have no words and no licences.  A column ``licenses`` is replaced.
    """
    return docs.withColumn("licenses", find_licenses(text_col, **rules))
