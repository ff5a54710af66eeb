"""Operators on single texts against plain Python versions."""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from commitlake.llm import decontaminate, licences, quality_cascade, sanitise, source_mix, token_counts

LOWER = {i: i + 32 for i in range(65, 91)}


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_contamination_counts_words_in_benchmark_windows(spark, make_docs, odd_texts):
    rng = random.Random(1)
    word = lambda: rng.choice("ab cd ef gh é ij".split())
    passages = [" ".join(word() for _ in range(n)) for n in (30, 14, 13, 4, 1)] + ["", None]
    texts = odd_texts + [" ".join([word() for _ in range(20)] + passages[k % 5].upper().split()[:13] + [word() for _ in range(k)]) for k in range(12)]
    benchmark = spark.createDataFrame([(i, p, 0) for i, p in enumerate(passages)] + [(0, passages[0], 1), (None, passages[1], 1)], "item_id long, text string, n_words int")
    windows = collections.defaultdict(set)
    for i, p in enumerate(passages):
        w = alphanumeric(p)
        for k in range(len(w) - min(13, len(w)) + 1) if w else []:
            windows[tuple(w[k : k + 13])].add(i)
    for block_bytes in (1 << 20, 120):
        got = by_id(decontaminate.contamination(decontaminate.benchmark_matches(make_docs(texts), benchmark, block_bytes=block_bytes)))
        for i, text in enumerate(texts):
            w, hit, items = alphanumeric(text), set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k : k + n]) in windows:
                        hit.update(range(k, k + n))
                        items |= windows[tuple(w[k : k + n])]
            digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
            r = got[i]
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w))


def test_decontaminated_documents_keep_their_columns(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "the quick brown fox")], "item_id long, text string")
    docs = make_docs(["the quick brown fox", "a clean text", None])
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert decontaminate.without_contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.without_contaminated(docs, benchmark.limit(0)).count() == 3


def test_personal_data_spans(make_docs, odd_texts):
    # addresses and numbers made up for the test
    texts = odd_texts + ["mail é.a@b-c.example.org, a@b@c.de @x.y", "at 10.0.0.255 or 1.2.3.4.5.6.7.8 not 300.1.1.1", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 or +12", "1" * 6000]
    found = by_id(sanitise.personal_data(make_docs(texts)))
    spans = [found[i].base for i in range(len(odd_texts), len(texts))]
    assert spans[1:] == ["ip:3:13,ip:17:24,ip:25:32", "card:5:24", "phone:5:22", ""]
    assert [texts[len(odd_texts)][int(a) : int(b)] for _, a, b in (s.split(":") for s in spans[0].split(","))] == [".a@b-c.example.org", "b@c.de"]
    assert all(found[i].base == "" for i in range(len(odd_texts)))


def test_terms_that_disclose_an_entity_go_from_all_documents(make_docs):
    # a made-up person whose nickname and number often stand in documents with the address, and once without it
    animals = "cat dog cow hen fox owl bee ant elk yak bat eel".split()
    texts = [f"{w} Zorblax {w} 198745 wrote about {w}s {'and so on ' * (k % 3)} to z@mail.example.org" for k, w in enumerate(animals)]
    texts += ["é ask ZORBLAX, then zorblax"] + [f"{w} wrote about {w}s and so on to é ask then" for w in animals] * 10
    docs = make_docs(texts).withColumn("spans", F.lit("own"))
    clean = by_id(sanitise.sanitised(docs))
    assert clean[0].text == "cat  cat 198xxx wrote about cats  to [email]" and clean[12].text == "é ask , then "
    assert clean[20].text == texts[20] and clean[0].words == 7 and clean[0].spans == "own"
    found = by_id(sanitise.personal_data(docs))
    assert [tuple(s) for s in found[12].terms] == [(6, 13), (20, 27)] and found[13].terms is None


def test_rare_words_beside_an_entity_stay(make_docs):
    # made-up texts: one document with an address, and many copies of another
    texts = ["Quixotic words about z@mail.example.org"] + ["a peculiar notice from y@mail.example.org"] * 30 + ["quite common words"] * 300
    clean = by_id(sanitise.sanitised(make_docs(texts)))
    assert clean[0].text == "Quixotic words about [email]" and clean[1].text == "a peculiar notice from [email]"
    assert sanitise.sanitised(make_docs(texts).limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(make_docs, odd_texts, scratch, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    docs = make_docs(odd_texts)
    for _ in range(2):  # the second run reads the cache
        got = by_id(token_counts.count_tokens(docs, path, scratch))
        for i, text in enumerate(odd_texts):
            assert got[i].n_tokens == len(library.encode(text or "", add_special_tokens=False)) and got[i].n_bytes == len((text or "").encode())
    assert docs.sparkSession.read.parquet(scratch).count() == len({t or "" for t in odd_texts})


def test_very_long_white_space_and_words_are_counted(make_docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "y" * 300_000]
    got = by_id(token_counts.count_tokens(make_docs(texts), path, scratch))
    assert [got[i].n_tokens for i in range(3)] == [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False)) for t in texts]
    assert token_counts.count_tokens(make_docs(texts).limit(0), path, scratch).count() == 0


def test_licence_phrases_and_notices(make_docs, odd_texts):
    texts = odd_texts + ["Released under the MIT License. MIT license", "see Apache\nLicense", "apache", "CC-BY 4.0", "gnu general public", "general public license gnu general public license"]
    got = by_id(licences.licence_statements(make_docs(texts)))
    rows = [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in (got[i] for i in range(len(odd_texts), len(texts)))]
    assert rows == [(2, 3, 5, "mit"), (1, 1, 1, "apache"), (0, None, None, ""), (1, 0, 0, "cc-by"), (0, None, None, ""), (1, 3, 3, "gpl")]
    assert got[len(odd_texts)].labels == "mit,mit-reference" and got[0].n_words == 0


def test_statements_of_common_licences_are_labelled(make_docs):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "CC BY and CC BY-SA 3.0": "cc-by,cc-by-sa-3.0",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "GNU Lesser General Public License v2.1": "lgpl-2.1",
        "BSD 3-Clause or MPL 2.0": "bsd-3-clause,mpl-2.0",
        "Redistribution and any use in source and binary forms, with or without modification, are permitted provided the following conditions are met": "bsd-notice",
    }
    got = by_id(licences.licence_statements(make_docs(list(texts))))
    assert [got[i].labels for i in range(len(texts))] == list(texts.values())


def test_quality_figures(make_docs, odd_texts):
    texts = odd_texts + ["the cat sat on the mat and " * 3 + "then it left", "a b c\na b c\n \n \nd | $5", " ".join(f"word{i}" for i in range(40)), "LOUD NOISE! " * 3 + " ".join(f"N{i}OISE" for i in range(30))]
    got = by_id(quality_cascade.quality_figures(make_docs(texts)))
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        count = collections.Counter(windows)
        repeated = {p for k, x in enumerate(windows) if count[x] > 1 for p in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert got[len(texts) - 2].kept and not got[len(texts) - 1].kept and not got[0].kept


def test_good_documents_keep_their_columns(make_docs):
    docs = make_docs([" ".join(f"word{i}" for i in range(40)), "too short", None])
    kept = quality_cascade.good_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert quality_cascade.good_documents(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(make_docs):
    rng = random.Random(2)
    texts = ["w " * rng.randint(0, 60) for _ in range(900)] + [None] * 5
    source = lambda i: None if i % 50 == 0 else "tiny" if i % 45 == 1 else f"big{i % 4}"
    rows = source_mix.mixed_sources(make_docs(texts, source)).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        s = source(r.doc_id)
        size[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken in {k * r.size for k in range(4)}
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    for s in size:
        assert target[s] <= 3 * size[s] and abs(taken[s] - target[s]) <= max(5, 0.02 * target[s])
    again = source_mix.mixed_sources(make_docs(texts, source)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert source_mix.mixed_sources(make_docs(texts).limit(0)).agg(F.count("*")).first()[0] == 0
