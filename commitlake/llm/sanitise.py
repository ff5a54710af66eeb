"""Find personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are the protected
entities. A term that stands in the same documents as one entity, and in few
others, tells who or what is meant even when the entity itself is masked. How
strongly it does is estimated from co-occurrence in whole texts. From the share of
the term's documents that have the entity, a lower confidence bound of p(entity | term)
is taken. A term discloses the entity if

- it leaves at most one bit of doubt: -log2 p(entity | term) <= 1, and
- it tells at least two bits: log2(p(entity | term) / p(entity)) >= 2.

The bound counts each surrounding of the term (the words before and after) as one
observation. So one shared document proves nothing, nor do its copies: ordinary rare
words stay, and the bar is the same for corpora of any size. Disclosing terms are
removed with the entity; numbers are generalised instead, and keep their first digits.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.textbytes import ALPHANUMERIC, BASE as HASH_BASE, Texts, byte_classes, mixed, schema_of, spans_covered, text_slices, words_of
from commitlake.sources.tables import store_once

#: Bits of doubt that a disclosing term leaves at most, and bits that it tells at least.
DOUBT = 1.0
TOLD = 2.0
#: Standard errors of the lower bound: 97.5 % confidence.
ERRORS = 1.96
SIEVE_WORDS = 1 << 17

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = byte_classes((0x30, 0x39), (0x40, 0x40))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``; the part before it starts no earlier than the last match ended."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def is_card(found: str) -> bool:
    """13 to 19 digits whose Luhn sum ends in 0."""
    digits = [int(c) for c in reversed(found) if c not in " -"]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def entities(text: str) -> list[tuple[int, int, int]]:
    """(number of the kind, start, end) of all personal data, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    for kind, pattern, valid in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def digest(text: str) -> int:
    """A signed 64-bit digest of a short text."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def marked_documents(texts: Texts) -> np.ndarray:
    """The numbers of the texts that hold a digit or ``@``, as all entities do."""
    return np.unique(np.searchsorted(texts.offsets, np.flatnonzero(MARKED[texts.data]), "right") - 1)


BASE = "n_email long, n_ip long, n_card long, n_phone long, base string, entities array<long>, words array<struct<term:long,context:long>>"


def find_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Base spans of each document; where there are any, also its distinct entities, and its words with the surroundings of each."""
    names = ["n_email", "n_ip", "n_card", "n_phone", "base", "entities", "words"]
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            n = len(texts)
            counts, base, held, own = np.zeros((len(KINDS), n), np.int64), [""] * n, [[] for _ in range(n)], [np.zeros(0, np.int64)] * n
            words = words_of(texts, ALPHANUMERIC)
            context = mixed(np.append(0, words.hash[:-1]).astype(np.uint64) + HASH_BASE * np.append(words.hash[1:], 0).astype(np.uint64))[: len(words.hash)].view(np.int64)
            for d in marked_documents(texts).tolist():
                text = texts.text(d)
                spans = entities(text)
                base[d] = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
                for kind, *_ in spans:
                    counts[kind, d] += 1
                if spans:
                    held[d] = list({digest(KINDS[k] + text[a:b].lower()) for k, a, b in spans})
                    own[d] = words.first[d] + np.unique(words.hash[words.first[d] : words.first[d + 1]], return_index=True)[1]
            places = np.concatenate(own)
            pairs = pa.StructArray.from_arrays([pa.array(words.hash.view(np.int64)[places]), pa.array(context[places])], ["term", "context"])
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32))
            lists = [pa.array(held, pa.list_(pa.int64())), pa.ListArray.from_arrays(offsets, pairs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first_row, n), *(pa.array(c) for c in counts), pa.array(base), *lists], ["doc_id", *names])


def sieve_of(terms: DataFrame):
    """A sieve of a fixed megabyte that lets these terms and a few other words through, on all executors."""
    slot = F.col("term").bitwiseAND(SIEVE_WORDS - 1)
    bit = F.expr("shiftleft(1L, int(shiftrightunsigned(term, 58)))")
    sieve = np.zeros(SIEVE_WORDS, np.uint64)
    slots = terms.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    sieve[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy().view(np.uint64)
    return terms.sparkSession.sparkContext.broadcast(sieve)


def passing(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The positions of the words that pass the sieve."""
    return np.flatnonzero(sieve[hashes & np.uint64(SIEVE_WORDS - 1)] >> (hashes >> np.uint64(58)) & np.uint64(1))


def sieve_counts(sieve):
    """Document counts of the words that pass the sieve, for each slice of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, ALPHANUMERIC)
                passed = passing(sieve.value, words.hash)
                pairs = np.stack([words.hash[passed], words.document()[passed].astype(np.uint64)])
                pairs = pairs[:, np.lexsort(pairs)]
                new = np.ones(pairs.shape[1], bool)
                new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
                terms, documents = np.unique(pairs[0, new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents, pa.int64())], ["term", "documents"])

    return count


def sieve_places(sieve):
    """Where words that pass the sieve stand, in characters, outside of entities."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, ALPHANUMERIC)
                passed = passing(sieve.value, words.hash)
                document = words.document()[passed]
                chars = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)])
                start, end = (chars[x[passed]] - chars[texts.offsets[document]] for x in (words.start, words.end))
                free = np.ones(len(passed), bool)
                for d in np.intersect1d(marked_documents(texts), document).tolist():
                    text = texts.text(d)
                    if spans := entities(text):
                        _, starts, ends = np.array(spans).T
                        inside = np.concatenate([[0], np.cumsum(spans_covered(starts, ends, len(text)))])
                        own = slice(*np.searchsorted(document, [d, d + 1]))
                        free[own] = inside[start[own]] == inside[end[own]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(document[free] + texts.first_row)),
                        pa.array(words.hash[passed][free].view(np.int64)),
                        pa.array(start[free], pa.int32()),
                        pa.array(end[free], pa.int32()),
                    ],
                    ["doc_id", "term", "start", "end"],
                )

    return find


def disclosing_terms(docs: DataFrame, found: DataFrame, doubt: float = DOUBT) -> DataFrame:
    """``term`` of all terms that give an entity away.

    Entities that stand in the same documents have the same figures and count as
    one. Entities in fewer different documents than a proof needs are left out, and
    so are terms with fewer surroundings beside an entity, or that stand beside
    others too often. All documents are searched only for the terms that are left.
    """
    bar = 2.0**-doubt
    least = math.ceil(ERRORS**2 * bar / (1 - bar))  # with fewer observations, no bound reaches the bar
    total = float(max(1, found.count()))
    held = found.where(F.size("entities") > 0).select("doc_id", F.xxhash64("words").alias("content"), F.explode("entities").alias("entity"))
    sets = held.groupBy("entity").agg(F.count("*").alias("owners"), F.count_distinct("content").alias("different"), F.bit_xor(F.xxhash64("doc_id")).alias("set"))
    told = (F.col("different") >= least) & (F.col("owners") * 2**TOLD <= total)
    sets = store_once(held.join(sets.where(told), "entity").select("doc_id", "owners", "set").distinct(), "entity-documents")
    beside = found.select(F.explode("words.term").alias("term")).groupBy("term").agg(F.count("*").alias("beside")).where(F.col("beside") >= least)
    together = found.select("doc_id", "words").join(sets, "doc_id").select("set", "owners", F.inline("words")).groupBy("set", "owners", "term").agg(F.count("*").alias("together"), F.count_distinct("context").alias("seen"))
    likely = store_once(together.where(F.col("seen") >= least).join(beside, "term").where(F.col("together") >= bar * F.col("beside")), "likely-terms")
    documents = docs.select("text").mapInArrow(sieve_counts(sieve_of(likely)), "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    share, n, z = F.col("together") / F.col("documents"), F.col("seen"), ERRORS
    bound = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    given = likely.join(documents, "term").select("term", "owners", bound.alias("given"))
    return given.where((F.col("given") >= bar) & (F.col("given") * total >= F.col("owners") * 2**TOLD)).select("term").distinct()


def personal_data(docs: DataFrame, doubt: float = DOUBT) -> DataFrame:
    """``doc_id``, counts by kind, ``base`` spans, and ``terms``: the spans of disclosing terms.

    Spans are in characters, end exclusive; ``base`` lists them as
    ``kind:start:end``, by kind and start. A null or empty text has none.
    A disclosing term counts wherever it stands, also in documents without the entity.
    Rows that share a ``doc_id``, null included, should be equal: each gets the terms of all.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select("doc_id", "text")
    found = store_once(docs.mapInArrow(find_entities, schema_of(docs.select("doc_id"), BASE)), "personal-data")
    terms = store_once(disclosing_terms(docs, found, doubt), "disclosing-terms")
    places = docs.mapInArrow(sieve_places(sieve_of(terms)), schema_of(docs.select("doc_id"), "term long, start int, end int"))
    spans = places.join(terms, "term").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("terms"))
    spans = spans.withColumnRenamed("doc_id", "id")
    return found.drop("entities", "words").join(spans, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")


def span_list(found: DataFrame) -> DataFrame:
    """Add ``spans``: base spans, then the terms' spans, in one comma-joined text."""
    terms = F.array_join(F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"])), ",")
    return found.withColumn("spans", F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.when(F.size("terms") > 0, terms)))


def generalised(term: str) -> str:
    """What stands for a disclosing term: a number keeps its first half, other terms go without trace."""
    return term[: len(term) // 2] + "x" * (len(term) - len(term) // 2) if term.isdigit() else ""


def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each span of the last column in ``text`` by its kind in brackets, and terms by what they generalise to."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, listed in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            if listed:
                spans = sorted((int(a), -int(b), kind) for kind, a, b in (s.split(":") for s in listed.split(",")))
                parts, at = [], 0
                for start, end, kind in spans:
                    if start >= at:
                        parts += [texts[i][at:start], generalised(texts[i][start:-end]) if kind == "term" else f"[{kind}]"]
                    at = max(at, -end)
                texts[i] = "".join(parts) + texts[i][at:]
        columns = dict(zip(batch.schema.names[:-1], batch.columns))
        columns["text"] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def sanitised(docs: DataFrame, doubt: float = DOUBT) -> DataFrame:
    """The documents with personal data masked by kind, and disclosing terms removed or generalised.

    Rows and columns stay as they are but for ``text``; ``n_chars``, if there,
    is brought up to date. Documents without either are not changed.
    """
    new = max(docs.columns, key=len) + "_"  # clashes with no column
    spans = span_list(personal_data(docs, doubt)).where("spans <> ''").select(F.col("doc_id").alias(f"{new}id"), F.col("spans").alias(new)).dropDuplicates([f"{new}id"])
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans[f"{new}id"]), "left").drop(f"{new}id")
    out = joined.mapInArrow(mask, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out
