"""Spelling variants and hard negatives against brute force, languages by held-out accuracy; all rows are built here."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import hard_negatives, languages, spelling

ODD = [None, "", " \n\t ", "x", "é ü 漢字 × ÷", "7 7 7", "a" * 30_000]


def one_edit(left, right):
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(texts, shortest, least):
    lower = {code: code + 32 for code in range(65, 91)}
    counts = Counter(word.translate(lower) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= shortest and n >= least}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    best = {word: min(others, key=lambda other: (-words[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= 2 * words[word]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcÉé", "abcdefghijklmnop"])
def test_spelling_variants_equal_brute_force(spark, letters):
    rng = random.Random(len(letters))
    pool = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(150)]
    pool += [word[:i] + rng.choice(letters) + word[i + rng.randrange(2) :] for word in pool for i in (0, len(word) // 2, len(word))]
    texts = ODD + ["a" * 30_001, "a" * 30_002] * 3 + ODD * 2
    texts += [" ".join(rng.choice(pool[: rng.choice((3, 40, 600))]).title() for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame([(text, "mine", 1) for text in texts], "text string, word string, n int")
    found = spelling.variants(docs, shortest=4, least=2).collect()
    assert len(found) == len({row.word for row in found})
    assert {tuple(row) for row in found} == expected_variants(texts, 4, 2)


def test_roots_follow_long_chains(spark):
    links = spark.createDataFrame([(f"{i:02}", f"{i + 1:02}") for i in range(20)] + [("x", "y")], "word string, form string")
    assert {row.word: row.root for row in spelling.roots(links).collect()} == {f"{i:02}": "20" for i in range(20)} | {"x": "y"}


def test_spelling_of_no_documents(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0


def expected_negatives(rows, anchors, positives, count):
    rows = [(key, label, [math.floor(256 * x) for x in vector]) for key, label, vector in rows
            if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    answers = set()
    for key, label, vector in rows:
        if key not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), own, kind) for own, kind, other in rows if own != key and len(other) == len(vector))
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            inside = [row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score][:count]
            answers |= {(key, positive, rank, own, -score, -other) for rank, (other, own, _) in enumerate(inside, 1)}
    return answers


@pytest.mark.parametrize(("block", "size"), [(7, 1.0), (1000, 1.0), (40, 3e6)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, size):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "TILE", 3)
    rng = random.Random(block)
    rows = [(i, rng.choice((0, 0, 0, 1, 2)), [size * rng.choice((-0.5, 0.0, 0.3, 1.0)) for _ in range(5)]) for i in range(160)]
    rows += [(200, None, [1.0] * 5), (None, 1, [1.0] * 5), (201, 1, None), (202, 1, [1.0, None, 1.0, 1.0, 1.0]), (203, 1, [math.inf] * 5), (204, 1, [math.nan] * 5),
             (205, 0, [1.0, 2.0]), (206, 1, [1.0, 1.5]), (207, 0, [1.0, 1.9]), (208, 2, [0.0] * 5), (209, 0, [])]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:5]], "vec_id long, label int, embedding array<double>, id string, score int")
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 9 = 0 or vec_id > 199"), positives=4, count=2)
    answers = [tuple(row) for row in found.collect()]
    assert len(answers) == len(set(answers))
    assert set(answers) == expected_negatives(rows, {key for key in range(160) if key % 9 == 0} | set(range(200, 210)), 4, 2)
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


SYLLABLES = {"aa": "ka ko mi ra ne to".split(), "bb": "sch ung ein te ber lo".split(), "cc": "eau ou ré ka ti on".split()}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    known = [(i, sentence(rng, lang, 30), lang, 0.0) for i, lang in enumerate([*SYLLABLES] * 60)] + [(900, None, "aa", 0.0), (901, "kako", None, 0.0), (902, "", "bb", 0.0)]
    schema = "doc_id long, text string, lang string, score double"
    classifier = languages.train(spark.createDataFrame(known + known[:9], schema))
    fresh = [(i, sentence(rng, lang, rng.choice((3, 8, 20_000 if i < 2 else 40))), lang, 1.0) for i, lang in enumerate([*SYLLABLES] * 30)]
    odd = [(500 + i, text, None, 1.0) for i, text in enumerate([None, "", " 7 -- ² ", "\n"])] + [(None, "ka", "aa", 1.0), (600, "漢字" * 40, None, 1.0)]
    rows = {row.doc_id: row for row in languages.identify(spark.createDataFrame(fresh + odd, schema), classifier).collect()}
    assert len(rows) == len(fresh) + len(odd)
    assert sum(rows[i].lang_pred == lang for i, _, lang, _ in fresh) >= 0.97 * len(fresh)
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert {tuple(rows[i])[1:4] for i in range(500, 504)} == {("und", 0.0, False)}
    assert rows[600].lang_pred in SYLLABLES and not rows[600].accepted


def test_rare_letter_groups_count_however_many_there_are(spark, monkeypatch):
    rng = random.Random(5)
    known = [(i, sentence(rng, lang, 30), lang) for i, lang in enumerate([*SYLLABLES] * 20)] + [(90, "漢字 é", "bb")]
    fresh = [(i, sentence(rng, lang, 12) + " 漢字", None) for i, lang in enumerate([*SYLLABLES] * 5)] + [(7, None, None), (None, "--", None)]
    known, fresh = (spark.createDataFrame(rows, "doc_id long, text string, lang string") for rows in (known, fresh))

    def found():
        rows = languages.identify(fresh, languages.train(known)).collect()
        return sorted(((str(r.doc_id), r.lang_pred, r.accepted, round(r.score, 9), round(r.bits_per_letter or 0, 9)) for r in rows))

    whole = found()
    monkeypatch.setattr(languages, "MODEL_GRAMS", 400)
    assert found() == whole and languages.train(known).models.parts > 2


def test_model_probabilities_add_up(spark):
    rng = random.Random(4)
    counts = languages.gram_counts(spark.createDataFrame([(sentence(rng, "cc", 400), "cc")], "text string, lang string"), "text", "lang").toPandas()
    model = languages.Model.fitted(counts[["gram", "n"]])
    letters = sorted(set("".join(counts["gram"])))
    for context in ("eau", "   ", "zzz", "kat"):
        groups = languages._codes("".join(context[-3:] + letter for letter in [*letters, "漢"])).reshape(-1, 4)
        *known, unknown = (2.0 ** -model.bits(groups)).tolist()
        assert sum(known) + unknown * (0x110000 - len(letters)) == pytest.approx(1, abs=1e-5)


def test_without_anything_learned(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [row.lang_pred for row in languages.identify(docs, languages.train(docs)).collect()] == ["und"]
    assert languages.identify(docs.where(F.lit(False)), languages.train(docs)).count() == 0
