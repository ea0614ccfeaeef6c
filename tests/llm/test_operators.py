"""Each operator against a brute-force version or an exact round trip, on small rows built here."""

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, components, fingerprints, lengths, licenses, line_dedup, mixing, near_dups, neighbours, quality, warc
from tallyhouse.session import work_root

DOCS = "doc_id long, text string, lang string, source string, n long, total long, cut string, target string"


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, "en", sources[i % len(sources)], 1, 2, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD = [None, "", " \n\t ", "one", "two words", "é ü 漢字 \x1c x\u0085y", "a" * 50_000, prose(1, 30_000)]


def test_encoding_equals_tiktoken_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=known, special_tokens={})
    rng = random.Random(5)
    signs = ["a", "the", "-", "=", " ", "  ", "\n", "é", "漢", "🙂", "7", "'s", "<|endoftext|>", "\u0085", "\x1c", "²"]
    texts = ODD + ["".join(rng.choice(signs) * rng.choice((1, 2, 9)) for _ in range(12)) for _ in range(300)]
    rows = bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == other.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        for token, start, end in list(zip(row.token_ids, row.token_starts, row.token_ends, strict=True))[:50]:
            assert other.decode_single_token_bytes(token) in text[start:end].encode()
    assert bpe.encode(documents(spark, ["x"]).limit(0), ranks).count() == 0


def test_length_histogram_totals(spark):
    ranks = bpe.read_ranks()
    docs = documents(spark, ODD + [prose(i, i) for i in range(40)])
    sizes = [row.n_tokens for row in bpe.count_tokens(docs.select("doc_id", "text"), ranks).collect()]
    rows = lengths.length_histogram(docs, ranks).collect()
    assert sum(row.documents for row in rows) == len(sizes)
    for row in rows:
        assert row.documents_from == sum(size >= row.n_tokens for size in sizes)
        assert row.truncated_tokens == sum(min(size, row.n_tokens) for size in sizes)
    cut = lengths.at_limits(lengths.length_histogram(docs, ranks), [10, 100]).collect()
    assert {row.token_limit: row.tokens_kept for row in cut} == {k: sum(min(size, k) for size in sizes) for k in (10, 100)}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda sign: sign[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("block", [2048, 8])
def test_near_duplicates_equal_brute_force(spark, block):
    rng = random.Random(2)
    texts = list(ODD)
    for group in range(6):
        base = prose(group, 120).split()
        for _ in range(4 if group else 60):
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(copy).title() if rng.random() < 0.2 else " ".join(copy))
    sets = [shingles(text, 4) for text in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = near_dups.near_duplicates(documents(spark, texts), words=4, block=block).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        i: (len(own), root(i), root(i) == i) for i, own in enumerate(sets)
    }


def test_near_duplicates_of_no_documents(spark):
    assert near_dups.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    docs = documents(spark, ["same text here"] * 3)
    assert [row.doc_id for row in near_dups.without_near_duplicates(docs).collect()] == [0]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {row.id: row.component for row in components.components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_passages_are_removed_but_once(spark):
    passage = "\n".join(prose(90 + i, 25) for i in range(4))
    texts = ["Start.\n" + passage + "\nEnd.", None, "", prose(3, 80) + "\n" + passage, passage, "short\nline\nhere", "short\nline\nhere", passage + "\nTail."]
    rows = {row.doc_id: row for row in line_dedup.without_repeats(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].text for i in range(len(texts))] == [
        texts[0], None, "", prose(3, 80), "", texts[5], texts[6], "Tail."
    ]
    assert rows[7].removed_lines == 4 and rows[0].cut == "x"


def without_repeated_lines(texts, fewest_words=50):
    """Each text without the lines of every run that has enough words and an earlier place, by comparing all places."""
    split = [text.split("\n") for text in texts]
    left = []
    for i, own in enumerate(split):
        removed = set()
        for j, other in enumerate(split[: i + 1]):
            for shift in range(1 if i == j else 1 - len(other), len(own)):
                run = []
                for k in range(max(0, shift), len(own) + 1):
                    if k < len(own) and k - shift < len(other) and own[k] == other[k - shift]:
                        run.append(k)
                        continue
                    if sum(len(own[at].split()) for at in run) >= fewest_words:
                        removed.update(run)
                    run = []
        left.append("\n".join(line for k, line in enumerate(own) if k not in removed))
    return left


def test_passages_of_few_lines_between_other_lines(spark):
    texts = []
    for seed in range(60):
        lines = 1 + seed % 3
        passage = "\n".join(prose(1000 * seed + k, 60 // lines) for k in range(lines))
        texts += [f"{prose(7000 + seed, 9)}\n{passage}\n{prose(8000 + seed, 9)}", f"{prose(9000 + seed, 9)}\n{passage}\nend {seed}"]
    rows = {row.doc_id: row.text for row in line_dedup.without_repeats(documents(spark, texts)).collect()}
    for seed in range(60):
        assert rows[2 * seed] == texts[2 * seed]
        assert rows[2 * seed + 1] == f"{prose(9000 + seed, 9)}\nend {seed}"


def test_passages_of_lines_that_are_frequent_elsewhere(spark):
    rng = random.Random(12)
    pool = ["", "", *(prose(300 + k, words) for k, words in enumerate([1, 3, 8, 15, 24, 30, 30, 49, 50, 70]))]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    one, two = prose(401, 30), prose(402, 30)
    texts += [f"{one}\nx", f"y\n{two}", f"z\n{one}\n{two}", f"u\n{one}\n{two}\nv"]
    rows = {row.doc_id: row.text for row in line_dedup.without_repeats(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == without_repeated_lines(texts)
    assert rows[len(texts) - 1] == "u\nv"


def test_long_passages_of_short_lines_whose_edges_move(spark):
    rng = random.Random(5)
    passages = [[prose(5000 + 100 * k + i, rng.randrange(1, 12)) for i in range(60)] for k in range(4)]
    texts = []
    for i in range(60):
        whole = rng.choice(passages)
        begin = rng.randrange(40)
        own = [prose(20_000 + 10 * i + k, rng.randrange(1, 70)) for k in range(rng.randrange(5))]
        texts.append("\n".join(own + whole[begin : begin + rng.randrange(3, 60)] + own[:1]))
    rows = {row.doc_id: row.text for row in line_dedup.without_repeats(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == without_repeated_lines(texts)


def test_a_passage_is_cut_into_the_same_chunks_wherever_it_stands():
    rng = np.random.default_rng(3)
    passage, before = rng.integers(0, 1 << 63, 400).astype(np.uint64), rng.integers(0, 1 << 63, 7).astype(np.uint64)
    lines = np.concatenate([passage, before, passage])
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1, 2]), pa.ListArray.from_arrays(pa.array([0, 400, 807], pa.int32()), pa.array(lines.view(np.int64))),
         pa.ListArray.from_arrays(pa.array([0, 400, 807], pa.int32()), pa.array(np.full(807, 9, np.int32)))],
        ["doc_id", "lines", "words"],
    )
    rows = next(line_dedup.chunks(50)([batch])).to_pylist()
    alone = {(row["start"], row["stop"], row["chunk"]) for row in rows if row["doc_id"] == 1}
    moved = {(row["start"] - 7, row["stop"] - 7, row["chunk"]) for row in rows if row["doc_id"] == 2}
    assert len(alone) > 30 and len(alone - moved) <= 2


def test_fingerprints_estimate_what_sets_say(spark):
    texts = ODD + [prose(8, 900), prose(8, 900) + " " + prose(9, 300)]
    docs = documents(spark, texts).withColumn("print", fingerprints.fingerprint(F.col("text")))
    rows = {row.doc_id: row for row in fingerprints.with_next(docs, "doc_id", "text", "print").collect()}
    assert len(rows) == len(texts)
    for i in range(len(texts)):
        assert rows[i].next_text == texts[i - 1]  # after the smallest id comes the largest
    last = len(texts) - 1
    near = docs.where(f"doc_id = {last}").select(
        fingerprints.resemblance(F.col("print"), F.lit(rows[last].next_print)).alias("near"),
        fingerprints.containment(F.lit(rows[last].next_print), F.col("print")).alias("inside"),
        fingerprints.distinct_shingles(F.col("print")).alias("n"),
    ).first()
    a, b = (len(shingles(texts[i], 5)) for i in (last - 1, last))
    assert abs(near.near - a / b) < 0.15 and near.inside > 0.75 and abs(near.n / b - 1) < 0.3
    whole = fingerprints.merge_groups(docs.select(F.lit(1).alias("g"), "print"), "print", "g").first().print
    assert whole == sorted({h for row in rows.values() for h in row.print})[: fingerprints.K]


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = ODD[:6] + ["w " * rng.randrange(1, 200) for _ in range(600)]
    docs = documents(spark, texts, sources=("a", "b", "b", "b", "c", "c", None)).withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(texts)}
    assert {row.doc_id: row["size"] for row in rows} == sizes
    total, taken, target = sum(sizes.values()), {}, {}
    for row in rows:
        assert 0 <= row.copies <= 2
        taken[row.source] = taken.get(row.source, 0) + row.copies * row["size"]
        target[row.source] = row["target"], row.source_size
    assert abs(sum(goal for goal, _ in target.values()) - 1.5 * total) < 1e-6 * total
    free = [(goal / weight) for (source, weight) in (("a", 5), ("b", 2), ("c", 1), (None, 5)) for goal, own in [target[source]] if goal < 2 * own - 1e-6]
    assert max(free) - min(free) < 1e-6 * total
    assert all(abs(taken[source] - goal) <= 200 for source, (goal, _) in target.items())
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(7)).collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    good = [prose(i, rng.randrange(20, 300)) for i in range(150)]
    bad = [" ".join(word.upper() + "!!" for word in prose(i, rng.randrange(20, 300)).split()) for i in range(150, 220)]
    docs = documents(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 220, 2)] + [(1, None)], "doc_id long, quality int")
    evidence = quality.with_evidence(docs, quality.train(docs, labels))
    rows = quality.with_quality(evidence, quality.section_priors(evidence)).collect()
    assert len(rows) == 222 and all(row.kept == (row.doc_id < 150) for row in rows if row.doc_id < 220 and row.doc_id % 2)
    assert not quality.train(docs, labels.limit(0)).any()


def test_notices_and_phrases(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = ODD + [
        "The MIT License. See mit-license; MIT  LICENSES are not it.", "Licensed under the Apache License, Version 2.0.",
        grant + ' (the "Software"), to deal in the Software without restriction', "license " * 300 + "general public license",
    ]
    rows = {row.doc_id: row for row in licenses.scan(documents(spark, texts)).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words = word.findall(re.sub("[A-Z]", lambda sign: sign[0].lower(), text or ""))
        places = sorted(
            (k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
        )
        assert rows[i].n_words == len(words)
        assert sorted((m.start, m.label) for m in rows[i].notices if m.is_phrase) == places
    last = len(ODD)
    assert [{m.label for m in rows[i].notices} for i in (last + 1, last + 2)] == [{"apache", "apache-2.0"}, {"mit-grant"}]


def test_notices_of_source_files(spark):
    # made-up file headers around the standard notices
    gpl = """ * Example is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""
    words = "free software foundation license version 3 general public gnu published terms redistribute"
    texts = [gpl.format(3), gpl.format(2), prose(1, 500) + "\n" + apache + "\n" + gpl.format(3), words, " ".join([words] * 50)]
    rows = {row.doc_id: {m.label for m in row.notices} for row in licenses.scan(documents(spark, texts)).collect()}
    assert rows[0] == {"gpl", "gpl-3.0"} and rows[1] == {"gpl", "gpl-2.0"}
    assert rows[2] == {"apache", "apache-2.0", "gpl", "gpl-3.0"}
    assert rows[3] == rows[4] == set()


def test_archive_round_trip(spark):
    same = "<p>" + "x" * 2000
    pages = [(1, "http://a/", same), (2, None, same), (3, "http://a/ b\n", same), (4, "http://a/", "tiny"), (5, "http://a/", "tiny"), (6, "u", None), (7, "u", "é" * 700)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    place = work_root(spark, "warc-test")
    manifest = warc.write(table, place, file_bytes=700, shard_bytes=4000)
    assert manifest.count() > 1
    rows = {row.page_id: row for row in warc.read(manifest, place).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert rows[page].refers_to == (3 if page < 3 else None)
        assert rows[page].payload == (None if page < 3 else payload)
    again = warc.write(table.repartition(5), work_root(spark, "warc-test"), file_bytes=700, shard_bytes=4000)
    assert sorted(manifest.collect()) == sorted(again.collect())
    assert warc.write(table.limit(0), work_root(spark, "warc-test")).count() == 0


def test_neighbours_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 1600)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for row in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = row.id
    units = np.array([own for _, own in rows[:1600]], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = 0
    for query in range(0, 1600, 50):
        score = np.round(units @ units[query], 12)
        score[query] = -9
        best = np.lexsort((np.arange(1600), -score))[:5]
        hits += len({*best} & {*found[query].values()})
        if query == 0 or query >= 1500:
            assert [found[query][k] for k in range(1, 6)] == list(best)
    assert hits >= 0.9 * 5 * 32 and found.keys() == {*range(0, 1600, 50)}


@pytest.mark.parametrize("spread", [1e-5, 0.05])
def test_neighbours_within_a_large_group_of_near_copies(spark, spread):
    rng = np.random.default_rng(8)
    own = rng.normal(size=(3900, 256))
    own[::3] = own[0] + spread * rng.normal(size=(1300, 256))
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(own)], "vec_id long, embedding array<double>")
    units = own / np.linalg.norm(own, axis=1)[:, None]
    hits = 0
    for row in neighbours.nearest(vectors, vectors.where("vec_id % 150 = 0")).collect():
        score = units @ units[row.query_id]
        score[row.query_id] = -9
        hits += row.score >= np.sort(score)[-5] - 1e-12
    assert hits >= 0.98 * 5 * 26


def test_neighbours_of_equal_direction_go_by_id(spark):
    own = np.random.default_rng(9).normal(size=8)
    order = random.Random(9).sample(range(900), 900)
    vectors = spark.createDataFrame([(i, ((i + 1) * own).tolist()) for i in order], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(vectors, vectors.where("vec_id in (2, 800)")).collect()
    assert {(row.query_id, row["rank"]): row.id for row in rows} == {
        (query, k + 1): i for query, ids in ((2, [0, 1, 3, 4, 5]), (800, [0, 1, 2, 3, 4])) for k, i in enumerate(ids)
    }
