"""Find licence statements in documents.

The words of all licence templates form one generalised suffix automaton. A
document is streamed through it once; at each word the automaton knows the longest
run of words, ending there, that occurs in some template (the matching statistics).
Short phrases are read off directly. Runs of at least LINK_WORDS words are chained
in template order into a span, and a template counts as present once its chain
covers COVERED of its words, so reflowed, cut or slightly edited texts are found. The
titles and names that tell versions and variants apart must match in full, and of
licences that match at the same place the one that matches most words holds.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import texts

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices, as they are published, by the label they earn.
TEMPLATES = {
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
}
#: Licences that are named with a version: label without it, name, versions.
VERSIONED = (
    ("gpl", "GNU General Public License", ("1", "2", "3")),
    ("lgpl", "GNU Library General Public License", ("2",)),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
    ("gfdl", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("apache", "Apache License", ("1.0", "1.1", "2.0")),
    ("mpl", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("epl", "Eclipse Public License", ("1.0", "2.0")),
    ("cddl", "Common Development and Distribution License", ("1.0", "1.1")),
    ("bsl", "Boost Software License", ("1.0",)),
    ("ofl", "SIL Open Font License", ("1.0", "1.1")),
    ("artistic", "Artistic License", ("1.0", "2.0")),
)
#: Parts that Creative Commons licences add to Attribution.
CC_PARTS = {
    "": "", "-sa": "-ShareAlike", "-nc": "-NonCommercial", "-nd": "-NoDerivatives", "-nc-sa": "-NonCommercial-ShareAlike",
    "-nc-nd": "-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
LINK_WORDS = 3
#: Words that two linked runs may lie apart, in the document or in the template.
GAP_WORDS = 12
COVERED = 0.8
#: Parts of a template that don't earn its label are told from so many words on; fewer are everyday phrases.
PART_WORDS = 20

_PLACE = "struct<label:string,first_word:long,last_word:long>"
_SPAN = "struct<label:string,first_word:long,last_word:long,covered:double,holds:boolean>"
FOUND = f"struct<n_words:long,phrases:array<{_PLACE}>,spans:array<{_SPAN}>,covered:double>"


def versioned_names() -> dict[str, str]:
    """The label of every way to name a licence with its version and variant; nothing less than all words will do."""
    found = {}
    for family, name, versions in VERSIONED:
        for version in versions:
            label = f"{family}-{version if '.' in version else version + '.0'}"
            found |= {f"{name} {v}{version}": label for v in ("version ", "v", "v ")}
            if "." in version:
                found[f"{name} {version}"] = label
            for choice in ("either ", ""):
                found[f"{name} as published by the Free Software Foundation {choice}version {version} of the License"] = label
    for part, words in CC_PARTS.items():
        for version in CC_VERSIONS:
            label = f"cc-by{part}-{version}"
            for w in (words, words.replace("NoDerivatives", "NoDerivs")):
                found[f"{'' if w else 'Creative Commons '}Attribution{w} {version}"] = label
            found[f"CC BY{part} {version}"] = label
    return found


def known_templates() -> list[tuple[str, str, str]]:
    """Label, title and text of every notice and full licence text. A full text's first line is its title, if it has one."""
    found = [(label, "", text) for label, text in TEMPLATES.items()]
    for file in sorted(resources.files("shopflow.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            found.append((file.name.removesuffix(".txt"), *file.read_text(encoding="utf-8").split("\n", 1)))
    return found


def _words(text: str | bytes) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text).translate(texts.PLAIN_WORDS).split()


class TemplateAutomaton:
    """Suffix automaton over the words of several templates."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str, str]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state, where its words end in each template.
        self.ends: list[dict[int, list[int]]] = [{}]
        #: For each template its label, number of words, and number of words in its title.
        self.templates: list[tuple[str, int, int]] = []
        for n, (label, title, text) in enumerate(templates):
            words = _words(title) + _words(text)
            self.templates.append((label, len(words), len(_words(title))))
            self._insert(words, n)
        for phrase in phrases:
            self._insert(_words(phrase), None)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            above = self.link[state]
            if self.length[above] >= LINK_WORDS:
                for n, ends in self.ends[state].items():
                    self.ends[above].setdefault(n, []).extend(ends)
        for ends in self.ends:
            for places in ends.values():
                places.sort()
        self.spread = [len(ends) for ends in self.ends]
        #: For each state, the phrases that end with it: (words, label).
        self.phrases: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for phrase, label in phrases.items():
            state = 0
            for word in _words(phrase):
                state = self.next[state][word]
            self.phrases[state] += ((len(_words(phrase)), label),)
        for state in order:
            self.phrases[state] += self.phrases[self.link[state]]

    def _state(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.next.append(dict(follow))
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _branch(self, state: int, word: bytes) -> int:
        """The state for the words of state plus word, split off if it stands for longer ones too."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], self.next[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _insert(self, words: list[bytes], template: int | None) -> None:
        last = 0
        for end, word in enumerate(words):
            if word in self.next[last]:
                last = self._branch(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._branch(state, word)
                last = new
            if template is not None:
                self.ends[last].setdefault(template, []).append(end)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, int]]]:
        """Phrases found (label, first, last word) and longest runs (state, first, last word)."""
        found, runs = [], []
        follow, link, length, phrases, start = self.next, self.link, self.length, self.phrases, self.next[0]
        spread = self.spread
        state = size = 0
        before = -2
        for i in [i for i, word in enumerate(words) if word in start]:
            if size and (i != before + 1 or words[i] not in follow[state]):
                if size >= LINK_WORDS:
                    runs.append((state, before - size + 1, before))
                if i != before + 1:
                    state = size = 0
                while words[i] not in follow[state]:
                    state = link[state]
                    size = length[state]
            after = follow[state][words[i]]
            if size >= LINK_WORDS and spread[after] < spread[state]:
                # Some templates end or differ here, while others go on.
                runs.append((state, before - size + 1, before))
            state, size, before = after, size + 1, i
            if phrases[state]:
                found += [(label, i - n + 1, i) for n, label in phrases[state] if n <= size]
        if size >= LINK_WORDS:
            runs.append((state, before - size + 1, before))
        return found, runs

    def chains(self, runs: list[tuple[int, int, int]], names: list[tuple[str, int, int]]) -> tuple[list[tuple[str, int, int, float, bool]], float]:
        """Spans of names and of templates whose runs follow each other, and the largest share that any covers.

        A span has its label, first and last word, the share covered and whether the label holds.
        """
        open_: dict[int, list[list[int]]] = {}
        done = []
        for state, first, last in runs:
            size = last - first + 1
            for n, ends in self.ends[state].items():
                title = self.templates[n][2]
                chains = open_[n] = [c for c in open_.get(n, ()) if first - c[1] <= GAP_WORDS]
                linked = False
                for chain in chains:
                    at = bisect_right(ends, chain[2])
                    if at < len(ends) and ends[at] - size + 1 - chain[2] <= GAP_WORDS:
                        end = ends[at]
                        new = min(end - chain[2], last - chain[1], size)
                        chain[3] += new
                        chain[4] += max(0, min(end + 1, title) - (end + 1 - new))
                        chain[1], chain[2], linked = last, end, True
                if not linked:
                    end = ends[0]
                    chains.append([first, last, end, size, max(0, min(end + 1, title) - (end + 1 - size))])
                    done.append((n, chains[-1]))
        best = 1.0 if names else 0.0
        whole, parts = [(last - first + 1, label, first, last, 1.0) for label, first, last in names], []
        for n, (first, last, _, matched, titled) in done:
            label, size, title = self.templates[n]
            covered = min(1.0, matched / size)
            best = max(best, covered)
            if covered >= COVERED and titled >= title:
                whole.append((matched, label, first, last, covered))
            elif matched >= PART_WORDS:
                parts.append((label, first, last, covered, False))
        kept: list[tuple[str, int, int, float, bool]] = []
        for _, label, first, last, covered in sorted(whole, key=lambda w: (-w[0], -w[4], w[1:])):
            if all(2 * (min(last, k[2]) - max(first, k[1]) + 1) <= last - first + 1 for k in kept):
                kept.append((label, first, last, covered, True))
        return sorted(kept + parts), best


_BASE = frozenset(PHRASES.values())


@cache
def _automaton() -> TemplateAutomaton:
    return TemplateAutomaton(PHRASES | versioned_names(), known_templates())


def _find(content: bytes) -> dict:
    words = _words(content)
    found, runs = _automaton().scan(words)
    phrases = [x for x in found if x[0] in _BASE]
    spans, covered = _automaton().chains(runs, [x for x in found if x[0] not in _BASE])
    return {
        "n_words": len(words),
        "phrases": [dict(zip(("label", "first_word", "last_word"), x, strict=True)) for x in phrases],
        "spans": [dict(zip(("label", "first_word", "last_word", "covered", "holds"), x, strict=True)) for x in spans],
        "covered": covered,
    }


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of docs, unchanged, with a struct column licences (n_words, phrases, spans, covered).

    phrases are all places of a known phrase. spans are the places where a template's
    label holds, and longer parts of templates that don't earn it, with the share of the
    template they cover; covered is the largest share of any. NULL texts have no words; a
    column of docs that is already called licences is replaced.
    """
    out = docs.drop("licences").withColumn("licences", F.lit(None).cast(FOUND))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("licences")
        found = pa.array([_find(t) for t in texts.raw(batch.column(text))], batch.column(at).type)
        return batch.set_column(at, batch.schema.field(at), found)

    return out.mapInArrow(texts.per_batch(scan), out.schema)


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def licence_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: phrases that name a licence, the labels earned, and how much of a template it holds.

    score is the largest share of any template or phrase found; a named phrase is whole.
    """
    docs = find_licences(texts.table(spark, location, "documents").select("doc_id", "text"))
    places = F.col("licences.phrases")
    base = F.array_distinct(places.label)
    spans = F.filter("licences.spans", lambda s: s.holds)
    return docs.select(
        "doc_id",
        F.col("licences.n_words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places.first_word).alias("first_word"),
        F.array_max(places.first_word).alias("last_word"),
        _listed(base).alias("base_labels"),
        _listed(F.concat(base, spans.label)).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.col("licences.covered")).alias("score"),
    )
