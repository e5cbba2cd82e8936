"""Licence notices in texts, found by a trained paragraph classifier.

Paragraphs are lines; long ones are scored in overlapping windows, so that the words around a
notice don't outweigh it. A multinomial logistic regression over word pairs and single words
tells licence families, notices of unknown licences and ordinary text apart. It is trained
here on notices put together from templates and on a bounded sample of ordinary paragraphs.
The family's probability must pass a threshold set on notices left out of training; a match
is confirmed when the paragraph shares enough word pairs with a template of that family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.batches import limit_text_batches

ORDINARY, UNKNOWN = "ordinary", "unknown"

#: Names under which each licence family is granted in one-line notices.
NAMES = {
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD-style license"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License",
              "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 3.0 License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC BY-NC-SA 4.0",
                 "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License v2.0",
            "GNU GPL version 3 or later", "GNU Lesser General Public License, version 2.1"],
    "MIT": ["MIT License", "MIT licence", "terms of the MIT license"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
}
#: Opening sentences of the licence texts and their usual file headers.
PASSAGES = {
    "Apache": ["Unless required by applicable law or agreed to in writing, software distributed "
               "under the License is distributed on an AS IS BASIS, without warranties or "
               "conditions of any kind, either express or implied"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    UNKNOWN: ["All rights reserved", "Use of this work is subject to the license agreement",
              "This work may be used under the terms of its own license"],
}
GRANTS = ["{}", "Licensed under {}", "Licensed under the {}", "Released under the {}",
          "This work is licensed under the {}", "This work is licensed under a {}",
          "Distributed under the terms of the {}", "Available under {}"]
#: Identifiers of the families in the headers of source files.
IDENTIFIERS = {
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-3-Clause", "BSD-2-Clause"],
    "CC-BY": ["CC-BY-4.0", "CC-BY-SA-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"],
    "GPL": ["GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0-only", "GPL-2.0-or-later",
            "LGPL-2.1-or-later", "AGPL-3.0-only"],
    "MIT": ["MIT"],
    "MPL": ["MPL-2.0"],
    UNKNOWN: ["Zandor-1.0", "Quill-2.0-only", "LicenseRef-Velmar", "XPL-3.1-or-later"],
}
HEADERS = ["SPDX-License-Identifier: {}", "License: {}"]
#: Invented names stand for licences that the families don't cover.
UNCOVERED = ["Zandor License", "Open Quill Licence 1.0", "Harbour Public License, version 2",
             "XPL 3.1", "Community Source License", "Velmar Attribution Terms"]
#: Ordinary sentences that use the words of licence notices.
LOOKALIKES = ["The driving license was renewed under the old rules in version two",
              "He found the keys under the table and in the public house",
              "The terms of the contract and the conditions of the work are fair",
              "Seats are reserved for the general and the foundation",
              "They released the second version of the song to the public",
              "A person may use this form or any other form of notice",
              "Er kam mit dem Zug und ging mit ihr nach Hause"]
#: Single words that make a paragraph worth classifying. MIT isn't one: it is German for "with",
#: and notices that name it hold another of these.
CUE_WORDS = {"license", "licence", "licensed", "licenced", "spdx", "copyright", "bsd", "gpl",
             "lgpl", "agpl", "mpl", "apache", "gnu", "mozilla"}
WORD = re.compile(r"[a-z0-9]+").findall
PASS_SHARE = 0.98  # of left-out notices that the threshold lets through


def notices() -> list[tuple[str, str]]:
    """Family and text of every notice the templates give."""
    names = NAMES | {UNKNOWN: UNCOVERED}
    granted = [(family, grant.format(name)) for family, own in names.items()
               for name in own for grant in GRANTS[family == UNKNOWN:]]
    headers = [(family, header.format(name)) for family, own in IDENTIFIERS.items()
               for name in own for header in HEADERS]
    return granted + headers + [
        (family, text) for family, texts in PASSAGES.items() for text in texts]


def terms(paragraph: str) -> set[str]:
    """Distinct words and pairs of neighbouring words."""
    words = WORD(paragraph.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


#: Words two neighbouring windows share, so that one of them holds each notice whole; and the
#: words of a window. Notices of a few words are also looked at with NEAR words on either side.
OVERLAP = max(len(WORD(text.lower())) for _, text in notices())
WINDOW = OVERLAP + 12
NEAR = 6


def windows(paragraph: str) -> list[tuple[int, str]]:
    """First word and text of each window: the whole of a short paragraph, and the surroundings
    of words of licences."""
    places = [word.span() for word in re.finditer("[A-Za-z0-9]+", paragraph)]
    last = len(places) - WINDOW
    found = [(0, paragraph)] if last <= 0 else [
        (first, paragraph[places[first][0]: places[first + WINDOW - 1][1]])
        for first in [*range(0, last, WINDOW - OVERLAP), last]]
    for number, (start, stop) in enumerate(places if len(places) > 2 * NEAR else []):
        if paragraph[start:stop].lower() in CUE_WORDS:
            first, end = max(0, number - NEAR), min(len(places), number + NEAR + 1)
            found.append((first, paragraph[places[first][0]: places[end - 1][1]]))
    return found


@dataclass
class LicenceModel:
    """Sparse weights per term and class, the threshold, and the terms of each template."""

    classes: list[str]
    place: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float
    templates: dict[str, list[set[str]]]

    def probabilities(self, found: set[str]) -> np.ndarray:
        known = [self.place[term] for term in found if term in self.place]
        logits = self.bias + self.weights[known].sum(axis=0) / np.sqrt(max(1, len(found)))
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def classify(self, paragraph: str) -> tuple[str, float, float, bool] | None:
        """Family, its probability, closeness to a template, confirmed; None if ordinary."""
        found = terms(paragraph)
        if found.isdisjoint(self.cues):
            return None
        chances = self.probabilities(found)
        best = int(chances.argmax())
        if self.classes[best] == ORDINARY:
            return None
        if 1 - chances[self.classes.index(ORDINARY)] < self.threshold:
            return None
        family = self.classes[best] if chances[best] >= self.threshold else UNKNOWN
        close = max((len(found & own) / len(own) for own in self.templates.get(family, [])),
                    default=0.0)
        return family, float(chances[best]), close, family != UNKNOWN and close >= 0.8

    def find(self, paragraph: str) -> list[tuple[str, str, float, float, bool]]:
        """Text and classification of each notice, from the window that shows it best.

        Windows that share words show the same notice, unless both are confirmed as different
        families.
        """
        if terms(paragraph).isdisjoint(self.cues):
            return []
        hits = [(first, text, *notice) for first, text in windows(paragraph)
                if (notice := self.classify(text))]
        best: list[tuple] = []
        for hit in sorted(hits, key=lambda hit: (hit[5], hit[2] != UNKNOWN, hit[3]), reverse=True):
            if not any(abs(hit[0] - other[0]) < WINDOW
                       and not (hit[5] and other[5] and hit[2] != other[2]) for other in best):
                best.append(hit)
        return [hit[1:] for hit in sorted(best, key=lambda hit: hit[0])]

    @property
    def cues(self) -> set[str]:
        """Word pairs of notices and words of licences: without any a paragraph is ordinary."""
        if not hasattr(self, "_cues"):
            self._cues = CUE_WORDS | {
                pair for _, text in notices() for pair in terms(text) if " " in pair}
        return self._cues


def train(ordinary: list[str], steps: int = 300, seed: int = 7) -> LicenceModel:
    """Fit the classifier on the templates' notices and on ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    fixed = notices()
    around = [WORD(text.lower()) for text in ordinary if text] or [["text"]]
    samples = []
    for family, text in fixed * 6:  # also with words missing, or inside an ordinary paragraph
        words = [w for w in WORD(text.lower()) if rng.random() > 0.05]
        other = around[rng.integers(len(around))][: rng.integers(0, max(12, WINDOW - len(words)))]
        before = rng.integers(0, len(other) + 1)
        samples.append((family, " ".join([*other[:before], *words, *other[before:]])))
    samples += fixed + [(ORDINARY, " ".join(words[:WINDOW])) for words in around]
    samples += [(ORDINARY, text) for text in LOOKALIKES] * 5
    held = rng.random(len(samples)) < 0.2
    classes = sorted({family for family, _ in samples})
    vocabulary = sorted({term for _, text in fixed for term in terms(text)})
    place = {term: number for number, term in enumerate(vocabulary)}
    data = np.zeros((len(samples), len(vocabulary)), np.float32)
    for row, (_, text) in enumerate(samples):
        found = terms(text)
        data[row, [place[t] for t in found if t in place]] = 1 / np.sqrt(max(1, len(found)))
    truth = np.array([[family == c for c in classes] for family, _ in samples], np.float32)
    weights, bias = np.zeros((len(vocabulary), len(classes)), np.float32), np.zeros(len(classes))
    kept, known = data[~held], truth[~held]
    balance = (1 / known.sum(axis=0))[known.argmax(axis=1)][:, None] / len(classes)
    for _ in range(steps):
        logits = kept @ weights + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - known) * balance
        weights -= 30 * (kept.T @ error + 1e-5 * weights)
        bias -= 3 * error.sum(axis=0)
    templates = {family: [terms(name) for name in names] for family, names in NAMES.items()}
    for family in NAMES:
        templates[family] += [terms(header.format(name)) for name in IDENTIFIERS[family]
                              for header in HEADERS]
    for family, texts in PASSAGES.items():
        templates.setdefault(family, []).extend(terms(text) for text in texts)
    model = LicenceModel(classes, place, weights, bias, 0.0, templates)
    passed = [chances.max() for (family, text), out in zip(samples, held)
              if out and family not in (ORDINARY, UNKNOWN)
              and classes[(chances := model.probabilities(terms(text))).argmax()] == family]
    model.threshold = float(np.quantile(passed, 1 - PASS_SHARE)) if passed else 0.5
    return model


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample: int = 2000) -> DataFrame:
    """Every licence notice in every paragraph (line) of whole texts.

    Returns a row per notice: the id, paragraph (from 0), notice (the line, or
    the window of it that shows the notice best), family
    ('unknown' for licences outside the known families), probability, template_share (of the
    closest template's terms) and confirmed. About `sample` rows, by a hash of the id, give the
    ordinary paragraphs for training. Texts without notices, null and empty ones give no rows;
    repeated rows give repeated results.
    """
    limit_text_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.col("text").isNotNull())
    share = min(1.0, sample / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    line = F.element_at(F.split("text", "\n"), 1)
    ordinary = [row[0] for row in drawn.select(F.substring(line, 1, 400)).collect()]
    cue = re.compile(r"licen[cs]|copyright|reserved|permi|redistrib|CC BY|GPL|MPL|XPL|SPDX", re.I)
    shared = docs.sparkSession.sparkContext.broadcast(
        train([text for text in ordinary if not cue.search(text)]))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = shared.value.find
        for batch in batches:
            found = [(doc, number, *notice)
                     for doc, text in zip(batch["id"], batch["text"])
                     for number, paragraph in enumerate(text.split("\n"))
                     for notice in find(paragraph)]
            yield pd.DataFrame(found, columns=columns)

    columns = ["id", "paragraph", "notice", "family", "probability", "template_share", "confirmed"]
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(
        scan, f"id {kind}, paragraph int, notice string, family string, probability double, "
              "template_share double, confirmed boolean").withColumnRenamed("id", id_col)
