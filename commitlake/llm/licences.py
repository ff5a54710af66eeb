"""Find licence statements in texts with a positional index of rare words.

The index holds each phrase, name and notice by its rarest words, with their
places. A document's rare licence words are looked up, each gives the place where
the whole would start, and the words standing there decide: phrases and names of
licences with their version must match in full; of a notice most words must stand
within a few words of their place, and its key phrase in full. How rare a word is
comes from the documents themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.textbytes import ALPHANUMERIC, schema_of, text_slices, word_hash, words_of

#: Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices of public licences: label, mandatory key phrase, text.
NOTICES = [
    ("mit-notice", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-reference", "mit license", "released under the mit license"),
    ("gpl-notice", "gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl-notice", "gnu lesser general public license", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl-notice", "gnu affero general public license", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("bsd-notice", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-notice", "mozilla public license", "this source code form is subject to the terms of the mozilla public license"),
    ("isc-notice", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]
ANCHORS = 3
NOTICE_SHARE = 0.8
#: By how many words a notice's words may be out of place.
SHIFT = 3

#: Licences with versions: label, versions, long names, short names.
VERSIONED = [
    ("gpl", "1 2 3", ["gnu general public license", "gnu general public licence"], ["gpl"]),
    ("lgpl", "2 2.1 3", ["gnu lesser general public license", "gnu library general public license"], ["lgpl"]),
    ("agpl", "3", ["gnu affero general public license"], ["agpl"]),
    ("apache", "1.0 1.1 2.0", ["apache license", "apache software license"], ["apache"]),
    ("mpl", "1.0 1.1 2.0", ["mozilla public license"], ["mpl"]),
    ("epl", "1.0 2.0", ["eclipse public license"], ["epl"]),
    ("eupl", "1.1 1.2", ["european union public licence"], ["eupl"]),
    ("artistic", "1.0 2.0", ["artistic license"], []),
    ("bsl", "1.0", ["boost software license"], ["bsl"]),
]
CREATIVE_COMMONS = {"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}


def licence_names() -> dict[str, str]:
    """Names of common licences in all usual spellings, with their labels."""
    names = {"cc0": "cc0", "isc license": "isc", "zlib license": "zlib", "bsd license": "bsd"}
    for label, versions, long, short in VERSIONED:
        names |= {name: label for name in long}
        for version in versions.split():
            number = version.replace(".", " ")
            for digits in {number, number if "." in version else f"{number} 0"}:
                names |= {f"{name} {v}{digits}": f"{label}-{version}" for name in long + short for v in ("", "v", "version ")}
                names |= {f"{name}v{digits}": f"{label}-{version}" for name in short}
    for clauses, word in ((2, "two"), (3, "three"), (4, "four")):
        names |= {name: f"bsd-{clauses}-clause" for n in (clauses, word) for name in (f"bsd {n} clause", f"{n} clause bsd")}
    for kind in ("by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd"):
        label, long = "cc-" + kind.replace(" ", "-"), " ".join(CREATIVE_COMMONS[k] for k in kind.split())
        older = long.replace("noncommercial", "non commercial").replace("sharealike", "share alike").replace("noderivatives", "no derivatives")
        for name in {f"cc {kind}", f"creative commons {long}", f"creative commons {older}"}:
            names[name] = label
            for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
                names |= {f"{name} {v}{version.replace('.', ' ')}": f"{label}-{version}" for v in ("", "license ", "version ")}
    return names


NAMES = licence_names()


def hashes(phrase: str) -> np.ndarray:
    return np.array([word_hash(w) for w in phrase.split()], np.uint64)


class LicenceIndex:
    """Phrases, names and notices by their rarest words; ``frequency`` counts a word's documents."""

    def __init__(self, frequency: dict[int, int]):
        rank = lambda words: np.argsort([frequency.get(int(w), 0) for w in words], kind="stable")
        self.phrases = [(label, words, rank(words)[:1]) for phrase, label in PHRASES.items() for words in [hashes(phrase)]]
        self.names = [(label, words, rank(words)[:1]) for name, label in NAMES.items() for words in [hashes(name)]]
        self.notices = []
        for label, key, text in NOTICES:
            words, texts = hashes(text), text.split()
            place = next(i for i in range(len(texts)) if texts[i : i + len(key.split())] == key.split())
            self.notices.append((label, words, rank(words)[:ANCHORS], slice(place, place + len(key.split()))))

    def places(self, found: dict[int, np.ndarray], words, document: np.ndarray, text: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrase may start, and which of its words stand there, inside one document."""
        starts = np.unique(np.concatenate([found[int(text[a])] - a for a in anchors]))
        starts = starts[(starts >= 0) & (starts + len(text) <= len(words.hash))]
        starts = starts[document[starts] == document[starts + len(text) - 1]] if len(starts) else starts
        return starts, words.hash[starts[:, None] + np.arange(len(text))] == text

    def near(self, found: dict[int, np.ndarray], words, document: np.ndarray, text: np.ndarray, anchors: np.ndarray, key: slice) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may hold the notice with its key phrase, and the share of its words near their places."""
        hits = np.concatenate([found[int(text[a])] for a in anchors])
        starts, one = np.unique(np.concatenate([found[int(text[a])] - a for a in anchors]) if len(hits) else hits, return_index=True)
        own = document[hits[one]]
        same, whole = np.zeros((len(starts), len(text)), bool), np.zeros(len(starts), bool)
        for shift in range(-SHIFT, SHIFT + 1) if len(starts) else ():
            at = starts[:, None] + np.arange(len(text)) + shift
            inside = (at >= words.first[own][:, None]) & (at < words.first[own + 1][:, None])
            here = inside & (words.hash[np.clip(at, 0, len(words.hash) - 1)] == text)
            same |= here
            whole |= here[:, key].all(axis=1)
        return own[whole], same[whole].mean(axis=1)


def outside_longer(spans: list[tuple[int, int, str]]) -> Iterator[str]:
    """Labels of the names that no longer name covers, so that CC BY-NC is not taken for CC BY-NC-SA."""
    reach = -1
    for start, end, label in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end > reach:
            reach = end
            yield label


def vocabulary() -> np.ndarray:
    """The hashes of all words in phrases, names and notices."""
    return np.unique(np.concatenate([hashes(x) for x in [*PHRASES, *NAMES, *(text for _, _, text in NOTICES)]]))


def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice, in how many of its documents each licence word stands."""
    known = vocabulary()
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = words_of(texts, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
            hit = known[at] == words.hash
            pairs = np.unique(words.document()[hit] * len(known) + at[hit])
            counts = np.bincount(pairs % len(known), minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(counts, pa.int64())], ["word", "documents"])


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scanner(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        anchors = np.unique(np.concatenate([text[a] for _, text, a, *_ in index.phrases + index.names + index.notices]))
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, ALPHANUMERIC)
                document = words.document()
                at = np.minimum(np.searchsorted(anchors, words.hash), len(anchors) - 1)
                hits = np.flatnonzero(anchors[at] == words.hash)
                found = {int(anchor): hits[at[hits] == i] for i, anchor in enumerate(anchors)}
                n = len(texts)
                count, first, last, share = np.zeros(n, np.int64), np.full(n, 2**62), np.full(n, -1), np.zeros(n)
                base: dict[int, set[str]] = {}
                labels: dict[int, set[str]] = {}
                named: dict[int, list[tuple[int, int, str]]] = {}
                for label, text, rare in index.phrases:
                    starts, same = index.places(found, words, document, text, rare)
                    starts = starts[same.all(axis=1)]
                    own = document[starts]
                    place = starts - words.first[own]
                    np.add.at(count, own, 1)
                    np.minimum.at(first, own, place)
                    np.maximum.at(last, own, place)
                    for d in np.unique(own).tolist():
                        base.setdefault(d, set()).add(label)
                for label, text, rare in index.names:
                    starts, same = index.places(found, words, document, text, rare)
                    starts = starts[same.all(axis=1)]
                    share[document[starts]] = 1
                    for d, start in zip(document[starts].tolist(), starts.tolist()):
                        named.setdefault(d, []).append((start, start + len(text), label))
                for d in base.keys() | named.keys():
                    labels[d] = base.get(d, set()).union(outside_longer(named.get(d, [])))
                for label, text, rare, key in index.notices:
                    own, matched = index.near(found, words, document, text, rare, key)
                    good = matched >= NOTICE_SHARE
                    np.maximum.at(share, own[good], matched[good])
                    for d in np.unique(own[good]).tolist():
                        labels.setdefault(d, set()).add(label)
                joined = lambda d, found: ",".join(sorted(found.get(d, ())))
                none = count == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first_row, n),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(count, pa.int64()),
                        pa.array(first, pa.int64(), mask=none),
                        pa.array(last, pa.int64(), mask=none),
                        pa.array([joined(d, base) for d in range(n)], pa.string()),
                        pa.array([joined(d, labels) for d in range(n)], pa.string()),
                        pa.array((~none + share) / 2, pa.float64()),
                    ],
                    ["doc_id", *(c.split()[0] for c in RESULT.split(", "))],
                )

    return scan


def licence_statements(docs: DataFrame) -> DataFrame:
    """One row per document: where licences are named, and the labels of phrases, names and notices.

    ``n_base`` places name a licence; ``first_word`` and ``last_word`` are the
    smallest and largest start, in words from 0, null if there is none. ``labels`` holds
    all of ``base_labels``: a text under CC BY-NC also names CC BY. ``score``
    is half for a licence named and half for the matched share of the best
    notice, 1 for a licence's full name. A null or empty text has no words and empty labels. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select("doc_id", "text")
    counted = texts.mapInArrow(document_counts, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    frequency = {word % 2**64: n for word, n in counted.collect()}  # one row per word of the notices above
    index = docs.sparkSession.sparkContext.broadcast(LicenceIndex(frequency))
    return texts.mapInArrow(scanner(index), schema_of(texts.select("doc_id"), RESULT))
