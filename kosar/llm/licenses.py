"""Find licence notices in documents.

Overlapping windows of a document are compared with templates by MinHash: for
each of several hash functions a window and a template share the smallest
value about as often as they share runs of words. One shared value retrieves
the template; the exact share of its runs found around the window decides.
Only windows that hold a run of some template are formed, as no other can share
a value. Notices too short for runs must be there word by word.
Licences of one family differ by a word or a number in a long notice, so these
must be the same, whatever the share.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm.wordarrays import ALPHANUMERIC, LOWER, find_words, slices

RUN_WORDS = 5
MIN_SHARE = 0.8

# Bands of one value each. A window holding a notice shares at least 0.4 of
# their joint runs, so all bands miss it with a chance of 0.6 ** 16 = 0.0003.
_BANDS = 16
_FACTORS = np.random.default_rng(11).integers(0, 2**63, _BANDS, np.uint64) * np.uint64(2) + np.uint64(1)

# Words that tell licences apart whose notices are alike otherwise. Numbers do so too.
TELLING_WORDS = (
    "lesser library affero apache mozilla eclipse noncommercial nc sharealike sa noderivatives noderivs nd"
).split()


def _public_licences() -> Iterator[tuple[str, str]]:
    """Notices that give a licence's full name and version."""
    for name, title, version in [
        ("Apache-2.0", "Apache License", "2.0"),
        ("GPL-1.0", "GNU General Public License", "1"),
        ("GPL-2.0", "GNU General Public License", "2"),
        ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.0", "GNU Library General Public License", "2"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"),
        ("MPL-1.1", "Mozilla Public License", "1.1"),
        ("MPL-2.0", "Mozilla Public License", "2.0"),
        ("EPL-1.0", "Eclipse Public License", "1.0"),
        ("EPL-2.0", "Eclipse Public License", "2.0"),
        ("BSL-1.0", "Boost Software License", "1.0"),
    ]:
        for number in (f"version {version}", f"v. {version}", f"v{version}", version):
            yield name, f"under the {title}, {number}"
            yield name, f"under the terms of the {title}, {number}"
        if title.startswith("GNU"):
            terms = f"under the terms of the {title} as published by the Free Software Foundation"
            yield name, f"{terms}, version {version}"
            yield (
                name,
                f"you can redistribute it and/or modify it {terms}, either version {version} of the License, "
                "or (at your option) any later version.",
            )


def _headings() -> Iterator[tuple[str, str]]:
    """The first lines of full licence texts."""
    yield "Apache-2.0", "Apache License Version 2.0, January 2004"
    yield "GPL-1.0", "GNU General Public License Version 1, February 1989"
    yield "GPL-2.0", "GNU General Public License Version 2, June 1991"
    yield "GPL-3.0", "GNU General Public License Version 3, 29 June 2007"
    yield "LGPL-2.0", "GNU Library General Public License Version 2, June 1991"
    yield "LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"
    yield "LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"
    yield "AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"


def _short_names() -> Iterator[tuple[str, str]]:
    """Notices that name a licence by its abbreviation."""
    for family, versions in [("GPL", ("2", "3")), ("LGPL", ("2.1", "3")), ("AGPL", ("3",))]:
        for version in versions:
            name = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            for spelling in ("license", "licence"):
                yield name, f"under the {family}v{version} {spelling}"
                yield name, f"under the GNU {family}v{version} {spelling}"
    for clauses in ("2", "3"):
        yield "BSD", f"under the BSD {clauses}-Clause License"
        yield "BSD", f"under the {clauses}-Clause BSD License"
        yield "BSD", f"SPDX-License-Identifier: BSD-{clauses}-Clause"


def _creative_commons() -> Iterator[tuple[str, str]]:
    """Notices of the Creative Commons licences in all versions, by short name, full name and address."""
    for short, *titles in [
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"),
        ("BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
        ("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
    ]:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{short}-{version}"
            yield name, f"under CC {short} {version}"
            yield name, f"under a CC {short} {version}"
            yield name, f"under the CC {short} {version}"
            yield name, f"creativecommons.org/licenses/{short.lower()}/{version}"
            for title in titles:
                yield name, f"under a Creative Commons {title} {version}"
                yield name, f"under the Creative Commons {title} {version}"


# Licence names and the notices that announce them.
_NAMED = [
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "under the Creative Commons CC0 1.0"),
    *_public_licences(),
    *_headings(),
    *_creative_commons(),
]
_TAGS = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in _NAMED} - {"BSD"})]
NOTICES = [*_NAMED, *_short_names(), *_TAGS]


@dataclass
class _Template:
    """The words of a notice that are looked for."""

    runs: np.ndarray  # the different runs of RUN_WORDS words, as sorted hashes
    place: np.ndarray  # the word at which each of them begins first
    words: int
    telling: np.ndarray  # those of TELLING_WORDS that it has, in order
    numbers: np.ndarray


def _word_hashes(words: list[str]) -> np.ndarray:
    return find_words(pa.array([" ".join(words)], pa.string()), ALPHANUMERIC, LOWER).value


_TELLING = _word_hashes(TELLING_WORDS)


def _template(text: str) -> _Template:
    words = find_words(pa.array([text], pa.string()), ALPHANUMERIC, LOWER)
    runs, place = np.unique(words.runs(RUN_WORDS)[words.left() >= RUN_WORDS], return_index=True)
    numbers = _word_hashes(re.findall(r"[A-Za-z]*[0-9][A-Za-z0-9]*", text))
    return _Template(runs, place, len(words.value), words.value[np.isin(words.value, _TELLING)], numbers)


def _share(template: _Template, runs: np.ndarray, words: np.ndarray) -> float:
    """The largest share of the template's runs that one stretch of ``words`` has; 0 where telling words differ.

    ``runs`` are the runs from each word on. A stretch begins and ends where
    the template would, judged by the first and the last run found.
    """
    at = np.flatnonzero(np.isin(runs, template.runs))
    place = template.place[np.searchsorted(template.runs, runs[at])]
    again = np.flatnonzero(np.diff(place) <= 0) + 1  # the template begins anew
    best = 0.0
    for i, j in zip(np.r_[0, again], np.r_[again, len(at)] - 1) if len(at) else ():
        start, end = max(0, at[i] - place[i]), at[j] - place[j] + template.words
        stretch = words[start:end]
        same = np.array_equal(stretch[np.isin(stretch, _TELLING)], template.telling)
        if same and np.isin(template.numbers, stretch).all():
            best = max(best, float(np.isin(template.runs, runs[start : end - RUN_WORDS + 1]).mean()))
    return best


def _known(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``values`` are among ``wanted``; a table of their lowest bits spares most of them a search."""
    low = np.uint64((1 << 20) - 1)
    table = np.zeros(1 << 20, bool)
    table[wanted & low] = True
    maybe = np.flatnonzero(table[values & low])
    return maybe[np.isin(values[maybe], wanted)]


def _windows_around(hits: np.ndarray, size: int, step: int, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(starts of windows, their runs as rows) for all windows with one of ``hits``, some thousand at a time."""
    back = np.arange(-(-size // step))
    number = np.unique((hits // step)[:, None] - back)
    starts = number[number >= 0] * step
    for part in np.array_split(starts, 1 + len(starts) * size // 1_000_000):
        yield part, runs[np.minimum(part[:, None] + np.arange(size), len(runs) - 1)]


def _window_sizes(templates: list[_Template]) -> dict[int, list[int]]:
    """Templates by the size of the windows they are looked up in: their own number of runs, cut to two binary digits."""
    sizes: dict[int, list[int]] = {}
    for i, template in enumerate(templates):
        if not (n := len(template.runs)):
            continue
        unit = 1 << max(0, n.bit_length() - 2)
        sizes.setdefault(-(-n // unit) * unit, []).append(i)
    return sizes


def licence_matches(documents: DataFrame, notices: list[tuple[str, str]], min_share: float = MIN_SHARE) -> DataFrame:
    """``(doc_id, licences, shares)`` for every row of ``documents``.

    ``licences`` are the names of ``notices`` of whose runs of five words at
    least ``min_share`` stand together in the document, sorted, each once;
    ``shares`` has the largest share for each. The numbers and TELLING_WORDS of
    a notice must all be there, and no other TELLING_WORDS. Notices of fewer than
    five words must stand there as they are. Words are letters and digits,
    without regard to case. Notices are few enough to be sent to every task.

    Null and empty texts have none. Repeated rows are treated alike, and
    other columns are ignored. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    templates = [_template(text) for _, text in notices]
    if empty := [text for (_, text), template in zip(notices, templates) if not template.words]:
        raise ValueError(f"notices need words: {empty}")
    short: dict[int, dict[int, str]] = {}  # by number of words: names by hash
    for (name, text), template in zip(notices, templates):
        if template.words < RUN_WORDS:
            words = find_words(pa.array([text], pa.string()), ALPHANUMERIC, LOWER)
            short.setdefault(template.words, {})[int(words.runs(template.words)[0])] = name
    sizes = _window_sizes(templates)
    runs_of = {size: np.unique(np.concatenate([templates[i].runs for i in members])) for size, members in sizes.items()}
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *runs_of.values()]))
    smallest_of = {
        f: {size: np.array([(templates[i].runs * f).min() for i in members]) for size, members in sizes.items()}
        for f in _FACTORS
    }

    def scan(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC, LOWER)
            found: list[dict[str, float]] = [{} for _ in range(len(batch))]
            runs, fits = words.runs(RUN_WORDS), words.left() >= RUN_WORDS
            places = np.flatnonzero(fits)
            runs, of = runs[places], words.document()[places]
            first = np.searchsorted(of, np.arange(len(batch) + 1))
            retrieved: set[tuple[int, int, int]] = set()
            hits = _known(runs, every)
            for size, members in sizes.items():
                near = hits[np.isin(runs[hits], runs_of[size])]
                for starts, windows in _windows_around(near, size, max(1, size // 4), runs):
                    for factor in _FACTORS:
                        smallest, keys = (windows * factor).min(axis=1), smallest_of[factor][size]
                        for window in np.flatnonzero(np.isin(smallest, keys)).tolist():
                            for i in np.flatnonzero(keys == smallest[window]).tolist():
                                retrieved.add((int(starts[window]), size, members[i]))
            for start, size, i in retrieved:
                # A window at the end of one document may show the next one's notice: look at each it touches.
                for doc in range(of[start], of[min(start + size, len(of)) - 1] + 1):
                    a, b = max(first[doc], start - size), min(first[doc + 1], start + 2 * size)
                    if a >= b:
                        continue
                    share = _share(templates[i], runs[a:b], words.value[places[a] : places[b - 1] + RUN_WORDS])
                    if share >= min_share:
                        name = notices[i][0]
                        found[doc][name] = max(share, found[doc].get(name, 0.0))
            for length, named in short.items():
                sequences, whole = words.runs(length), words.left() >= length
                for at in _known(sequences, np.array(list(named), np.uint64)).tolist():
                    if whole[at]:
                        doc = int(np.searchsorted(words.first, at, "right")) - 1
                        found[doc][named[int(sequences[at])]] = 1.0
            names = [sorted(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array([[f[n] for n in ns] for f, ns in zip(found, names)], pa.list_(pa.float64())),
                ],
                ["doc_id", "licences", "shares"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, licences array<string>, shares array<double>"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every row of the ``documents`` table."""
    return licence_matches(spark.read.parquet(f"{folder}/documents.parquet"), NOTICES)
