"""Finds licence statements in documents and names their family.

A statement either names a licence ("under the MIT License", "License: GPL-3.0", an
SPDX identifier, a heading, also several licences in a row) or is a passage of a
licence's text.  Version numbers play no part.  Paragraphs end at blank lines, so a
statement may run over several lines, and a paragraph may hold several statements.

Multinomial logistic regression over word pairs and short names classifies every
window of words that may be a statement.  Only if it finds a family likely, and a
name or passage of that family stands in the window, there is a statement.  The
model learns from the statements below, thinned at random, from names in common
wordings, and from paragraphs of the corpus as the class "unknown"; a temperature
fitted on rows kept aside calibrates its probabilities.

Training takes a bounded sample of paragraphs; every paragraph is scanned.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

#: How works commonly state their licence, and passages of the licences' texts.
STATEMENTS = {
    "AGPL": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
             "specifically designed to ensure cooperation with the community in the case of network server software"],
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
               "irrevocable copyright license to reproduce, prepare Derivative Works of"],
    "BSD": ["Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSL": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
            "and accompanying documentation covered by this license"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work",
            "Dedicated to the public domain under CC0 1.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0"],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0",
                 "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License",
            "The accompanying program is provided under the terms of this Eclipse Public License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "The GNU General Public License is a free, copyleft license for software and other kinds of works",
            "the GNU General Public License is intended to guarantee your freedom to share and change free software"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3",
             "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
             "of the GNU General Public License, supplemented by the additional permissions listed below"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["subject to the terms of the Mozilla Public License, version 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"],
}
#: What the licences are called, without version numbers.
NAMES = {
    "AGPL": ["AGPL", "AGPLv", "GNU AGPL", "Affero General Public License", "GNU Affero General Public License"],
    "Apache": ["Apache", "Apache License", "Apache Software License"],
    "BSD": ["BSD", "BSD Clause"],
    "BSL": ["BSL", "Boost Software License"],
    "CC0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL": ["EPL", "Eclipse Public License"],
    "GPL": ["GPL", "GPLv", "GNU GPL", "GNU GPLv", "General Public License", "GNU General Public License"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL", "LGPLv", "GNU LGPL", "GNU LGPLv", "Lesser General Public License", "GNU Lesser General Public License",
             "GNU Library General Public License"],
    "MIT": ["MIT", "Expat"],
    "MPL": ["MPL", "Mozilla Public License"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["Zlib", "Zlib libpng"],
}
for short, long in {"": "", " NC": " NonCommercial", " ND": " NoDerivatives", " SA": " ShareAlike",
                    " NC ND": " NonCommercial NoDerivatives", " NC SA": " NonCommercial ShareAlike"}.items():
    spaced = long.replace("NonC", "Non C").replace("NoD", "No D").replace("ShareA", "Share A")
    NAMES["CC-BY" + short.replace(" ", "-")] = sorted({
        f"CC BY{short}", f"Creative Commons BY{short}", *(f"{start}Creative Commons Attribution{end}"
                                                          for start in ("", "CC ") for end in (long, spaced))})
#: Words that lead to a licence's name, and those that may stand between or between two names.
LEADS = {"under", "identifier"}
LABELS = re.compile(r"""licen[sc]e["']?\s*[:=][\s"'\[({]*$""", re.IGNORECASE)
BETWEEN = set("a an the either both of or and with any later only version terms conditions new revised simplified modified "
              "clause license licence licenses licences international unported generic public at your option v".split())
#: Wordings from which the model learns names.
WORDINGS = ("under the {} License", "under {}", "under a {}", "License: {}", "SPDX-License-Identifier: {}", "{} License",
            "or the {} License", "or {}", "and {}", "{} licensed", "{}", "the {} version")
UNKNOWN = "unknown"
#: Paragraphs of the corpus that training reads at most, and variants of each statement.
SAMPLE, VARIANTS = 4000, 60
LEAST_PROBABILITY, LEAST_OVERLAP = 0.5, 0.7
WORD = re.compile(r"cc0|[^\W\d_]+", re.IGNORECASE)
#: Lines up to the next blank one.
PARAGRAPH = re.compile(r"\S[^\n]*(?:\n[^\S\n]*\S[^\n]*)*")


def word_pairs(paragraph: str) -> set[tuple[str, str]]:
    words = WORD.findall(paragraph.lower())
    return set(zip(words, words[1:]))


FAMILY_OF = {tuple(WORD.findall(name.lower())): family for family, names in NAMES.items() for name in names}
LONGEST_NAME = max(map(len, FAMILY_OF))
NAME_STARTS = {name[0] for name in FAMILY_OF}
HEADING = BETWEEN.union(*FAMILY_OF)
SHORT_NAMES = {name for name in FAMILY_OF if len(name) == 1}


def features(words: list[str]) -> set[tuple[str, ...]]:
    """What the model sees of some words: their pairs, and short names."""
    return {*zip(words, words[1:]), *(SHORT_NAMES & {(word,) for word in words})}


def named_licences(paragraph: str) -> list[tuple[int, int, tuple[str, ...]]]:
    """(first word, word after the last, name) of each licence that a paragraph states by name."""
    places = list(WORD.finditer(paragraph))
    words = [place[0].lower() for place in places]
    title = set(WORD.findall(paragraph.partition("\n")[0].lower()))
    found, open_from = [], 0 if title <= HEADING and title & {"license", "licence"} else None
    k = 0
    while k < len(words):
        if words[k] in NAME_STARTS:
            name = next((n for size in range(LONGEST_NAME, 0, -1) if (n := tuple(words[k:k + size])) in FAMILY_OF), ())
            after = words[k + len(name):k + len(name) + 1]
            sure = after == ["licensed"] or LABELS.search(paragraph, max(0, places[k].start() - 30), places[k].start())
            # In small letters, short names can be other words, such as the German "mit".
            other = len(name) == 1 and places[k][0].islower() and not sure and after not in (["license"], ["licence"])
            if name and (sure or open_from is not None) and not other:
                found.append((k if open_from is None else open_from, k + len(name), name))
                k = open_from = k + len(name)
                continue
        if words[k] in LEADS:
            open_from = k
        elif words[k] not in BETWEEN:
            open_from = None
        k += 1
    return found


@dataclass
class LicenceModel:
    pairs: dict[tuple[str, str], int]
    weights: np.ndarray
    temperature: float
    statements: dict[str, list[set[tuple[str, str]]]]

    def __post_init__(self):
        self.holders = defaultdict(list)
        for family, statements in self.statements.items():
            for number, statement in enumerate(statements):
                for pair in statement:
                    self.holders[pair].append((family, number))

    def shares(self, pairs: set[tuple[str, str]]) -> dict[str, float]:
        """The probability of each class."""
        columns = [0, *(1 + self.pairs[p] for p in pairs & self.pairs.keys())]
        share = softmax(self.weights[columns].sum(axis=0, keepdims=True) / self.temperature)[0]
        return dict(zip([*self.statements, UNKNOWN], map(float, share)))

    def names(self, words: list[str], named: list[tuple[int, int, tuple[str, ...]]]) -> list[tuple[int, int, str, float, float]]:
        """Those of the named licences that the model takes for a statement, like ``passages``."""
        found, earlier = [], 0
        for start, end, name in named:
            window = words[max(start - 1, earlier):end + 1]  # with the words around, but no other licence's name
            probability = self.shares(features(window))[FAMILY_OF[name]]
            if probability >= LEAST_PROBABILITY:
                found.append((start, end, FAMILY_OF[name], probability, 1.0))
            earlier = end
        return found

    def passages(self, words: list[str], taken: set[int]) -> list[tuple[int, int, str, float, float]]:
        """(first word, word after the last, family, probability, overlap) of the passages
        among words that are not taken."""
        places = defaultdict(list)
        for k, pair in enumerate(zip(words, words[1:])):
            if pair in self.holders and k not in taken and k + 1 not in taken:
                for holder in self.holders[pair]:
                    places[holder].append((k, pair))
        windows = []
        for (family, number), hits in places.items():
            size = len(self.statements[family][number])
            if len(hits) < LEAST_OVERLAP * size:
                continue
            held, first = Counter(), 0
            for k, pair in hits:
                held[pair] += 1
                while k - hits[first][0] > 1.5 * size or held[hits[first][1]] > 1:
                    held[hits[first][1]] -= 1
                    held += Counter()
                    first += 1
                if len(held) >= LEAST_OVERLAP * size:
                    windows.append((-len(held), -len(held) / size, hits[first][0], k + 2, family))
        found, used = [], set(taken)
        for _, overlap, start, end, family in sorted(windows):
            if used.isdisjoint(range(start, end)):
                shares = self.shares(features(words[start:end]))
                if shares[family] >= LEAST_PROBABILITY:
                    used.update(range(start, end))
                    found.append((start, end, family, shares[family], -overlap))
        return found

    def scan(self, text: str | None) -> list[dict]:
        """The licence statements of a text, in order, with the line each starts on."""
        found, line, counted = [], 0, 0
        for paragraph in PARAGRAPH.finditer(text or ""):
            words = WORD.findall(paragraph[0].lower())
            if self.pairs.keys().isdisjoint(zip(words, words[1:])) and NAME_STARTS.isdisjoint(words):
                continue  # no statement can match
            named = named_licences(paragraph[0])
            stated = self.names(words, named) if named else []
            stated += self.passages(words, {k for start, end, _ in named for k in range(start, end)})
            if stated:
                starts = [word.start() for word in WORD.finditer(paragraph[0])]
            for start, _, family, probability, overlap in sorted(stated):
                place = paragraph.start() + starts[start]
                line, counted = line + text.count("\n", counted, place), place
                found.append({"paragraph": line, "family": family, "probability": probability, "overlap": overlap})
        return found


STATED = {family: [word_pairs(s) for s in texts] for family, texts in STATEMENTS.items()}
WORDED = [(features(WORD.findall(wording.format(" ".join(name)).lower())), family)
          for name, family in FAMILY_OF.items() for wording in WORDINGS]
KNOWN = sorted(set().union(*(s for texts in STATED.values() for s in texts), *(held for held, _ in WORDED)))


def train(ordinary: list[str], seed: int = 7) -> LicenceModel:
    """Learn from the statements and from ordinary paragraphs."""
    return learn([features(WORD.findall(paragraph.lower())) for paragraph in ordinary], seed)


def learn(ordinary: list[set[tuple[str, str]]], seed: int = 7) -> LicenceModel:
    """Learn from the statements and from the word pairs of ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    pairs = {pair: i for i, pair in enumerate(KNOWN)}
    order = {family: k for k, family in enumerate(STATED)}
    whole = [(s, order[family]) for family, texts in STATED.items() for s in texts]
    rows = [(frozenset(p for p in sorted(s) if rng.random() < keep), k) for s, k in whole
            for keep in np.linspace(0.7, 1, VARIANTS)]
    rows += [(frozenset(held), order[family]) for held, family in WORDED for _ in range(VARIANTS // 10)]
    # A few pairs alone, as in talk about licences, are no statement.
    rows += [(frozenset(p for p in sorted(s) if rng.random() < 0.2), len(order)) for s, _ in whole for _ in range(VARIANTS)]
    rows += [(frozenset(held & pairs.keys()), len(order)) for held in ordinary]
    # Equal rows are one row with a weight.
    counts = Counter(rows)
    features = np.zeros((len(counts), 1 + len(pairs)), dtype=np.float32)
    features[:, 0] = 1
    for row, (held, _) in zip(features, counts):
        row[[1 + pairs[p] for p in held]] = 1
    target = np.eye(len(order) + 1, dtype=np.float32)[[k for _, k in counts]]
    weight = np.array(list(counts.values()), dtype=np.float32)[:, None]
    aside = rng.random(len(counts)) < 0.2
    weights = np.zeros((features.shape[1], target.shape[1]), dtype=np.float32)
    for _ in range(400):
        share = softmax(features[~aside] @ weights)
        weights += 2 * (features[~aside].T @ (weight[~aside] * (target[~aside] - share)) / weight[~aside].sum() - 1e-5 * weights)
    odds = features[aside] @ weights
    loss = lambda t: -(weight[aside, 0] * np.log((softmax(odds / t) * target[aside]).sum(axis=1) + 1e-12)).mean()
    return LicenceModel(pairs, weights, min(np.linspace(0.2, 3, 57), key=loss), STATED)


def softmax(odds: np.ndarray) -> np.ndarray:
    share = np.exp(odds - odds.max(axis=1, keepdims=True))
    return share / share.sum(axis=1, keepdims=True)


@F.arrow_udf(ArrayType(IntegerType()))
def known_pairs(paragraphs: pa.Array) -> pa.Array:
    """Which of KNOWN stand in each paragraph."""
    number = {pair: i for i, pair in enumerate(KNOWN)}
    return pa.array([sorted(number[p] for p in features(WORD.findall((x.as_py() or "").lower())) & number.keys()) for x in paragraphs],
                    pa.list_(pa.int32()))


def fit(docs: DataFrame, sample: int = SAMPLE) -> LicenceModel:
    """Train with one paragraph from each of at most ``sample`` documents, picked
    by a hash; paragraphs that look like a statement are left out."""
    parts = F.split("text", r"\n\s*\n")
    part = F.get(parts, F.pmod(F.xxhash64("text"), F.size(parts)).cast("int"))
    rows = docs.where("text is not null").select(F.xxhash64("text").alias("order"), part.alias("part"))
    # The hashes alone tell which documents are picked; only then are paragraphs read.
    last = rows.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    picked = rows.where(F.col("order") <= last).dropDuplicates(["order"]) if last is not None else rows
    chosen = picked.select(known_pairs("part").alias("held")).collect()
    ordinary = [{KNOWN[i] for i in row.held} for row in chosen]
    stated = [s for texts in STATED.values() for s in texts]
    return learn([held for held in ordinary if all(len(held & s) < 0.5 * len(s) for s in stated)])


def licence_statements(model: LicenceModel, text: Column) -> Column:
    """An array of (paragraph, family, probability, overlap), empty if none."""
    @F.arrow_udf("array<struct<paragraph: int, family: string, probability: double, overlap: double>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()),
                                   ("probability", pa.float64()), ("overlap", pa.float64())]))
        return pa.array([model.scan(t.as_py()) for t in texts], kind)
    return scan(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families stated in every document, and where."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return (docs.select("doc_id", licence_statements(fit(docs), F.col("text")).alias("statements"))
                .select("doc_id", F.array_sort(F.array_distinct("statements.family")).alias("families"), "statements"))
