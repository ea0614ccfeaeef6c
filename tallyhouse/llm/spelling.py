"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

The vocabulary becomes a minimised acceptor (a finite-state machine that accepts its words).  Composing it with
a one-edit transducer and with itself gives a machine that accepts just the pairs of words one edit apart.

No task needs the whole vocabulary.  Of two words one edit apart, either the first half is the same or the last half.
So each word is posted under its first half and, read backwards, under its last half.
Words posted together share the state that their half leads to.  The composed machine starts there,
and its pairs are enumerated for each such initial state by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import map_texts
from tallyhouse.session import saved

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
STATES = 200_000  # that one task's acceptor shares between initial states


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs, with A-Z as a-z; a null text has none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch.column(0):
                found.update(WORD.findall((value.as_py() or "").translate(LOWER)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return map_texts(docs.select(text), counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class State(NamedTuple):
    accepts: bool
    arcs: dict[str, tuple[State, int]]  # by letter: the next state, and how many words come before those through it
    words: int  # accepted from here


def acceptor(words: list[str], skip: int, known: dict) -> State:
    """The state from which the sorted ``words``, less their first ``skip`` letters, are accepted.

    ``known`` holds the states made so far; of states that accept the same words, only one is kept.
    """

    def closed(accepts: bool, arcs: list[tuple[str, State]]) -> State:
        name = accepts, *((letter, id(to)) for letter, to in arcs)
        if name not in known:
            before, places = int(accepts), {}
            for letter, to in arcs:
                places[letter] = to, before
                before += to.words
            known[name] = State(accepts, places, before)
        return known[name]

    open_states: list[list] = [[False, []]]  # along the latest word: whether it ends here, and the finished arcs
    last = ""
    for word in [*(word[skip:] for word in words), None]:
        shared = 0
        while word is not None and shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(open_states) > shared + 1:
            done = closed(*open_states.pop())
            open_states[-1][1].append((last[len(open_states) - 1], done))
        if word is not None:
            open_states += [[False, []] for _ in word[shared:]]
            open_states[-1][0] = True
            last = word
    return closed(*open_states[0])


def one_edit_apart(start: State, rests: list[str]) -> Iterator[tuple[int, int]]:
    """Numbers of the words accepted from ``start`` that are one edit apart; ``rests`` are those words in order."""
    same = [(start, 0, 0)]  # before the edit: state, number of words passed over, letters read
    while same:
        state, number, read = same.pop()
        if state.words < 2:
            continue
        edited = []  # after it: both states and numbers, letters read by the second, and the one that may not follow
        for letter, (to, before) in state.arcs.items():
            same.append((to, number + before, read + 1))
            # a letter more; before the same letter it counts only at its last place
            edited.append((to, state, number + before, number, read + 1, read, letter))
            edited += [(to, there, number + before, number + passed, read + 1, read + 1, None)
                       for other, (there, passed) in state.arcs.items() if other > letter]
        while edited:
            left, right, i, j, left_read, right_read, barred = edited.pop()
            if left.words == right.words == 1:
                rest = rests[j][right_read:]
                if rests[i][left_read:] == rest and (barred is None or rest[:1] != barred):
                    yield i, j
                continue
            if left.accepts and right.accepts:
                yield i, j
            for letter in left.arcs.keys() & right.arcs.keys():
                if letter != barred:
                    (to, before), (there, passed) = left.arcs[letter], right.arcs[letter]
                    edited.append((to, there, i + before, j + passed, left_read + 1, right_read + 1, None))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near): all ordered pairs of different words in the column ``word`` that are one edit apart."""
    size = F.length("word")
    # the shorter word of a pair sets where both are halved; a word may be it or be longer by one
    halves = F.explode(F.array_distinct(F.array(
        *(F.struct(F.lit(back).alias("back"), F.floor((size - less + back) / 2).cast("int").alias("half")) for back in (0, 1) for less in (0, 1)))))
    posted = (
        vocabulary.select("word", halves.alias("place")).select("place.*", F.when(F.col("place.back") == 1, F.reverse("word")).otherwise(F.col("word")).alias("letters"))
        .select("back", "half", "letters", F.substring("letters", F.lit(1), F.col("half")).alias("start"))
    )

    def enumerated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        known: dict = {}
        pairs: list[tuple[str, str]] = []
        for (back, half, _), group in groupby(rows, itemgetter(0, 1, 2)):
            words = [row[3] for row in group]
            if len(words) > 1:
                if len(known) > STATES:
                    known = {}
                rests = [word[half:] for word in words]
                for i, j in one_edit_apart(acceptor(words, half, known), rests):
                    if (min(len(words[i]), len(words[j])) + back) // 2 == half:
                        pairs.append((words[i][::-1], words[j][::-1]) if back else (words[i], words[j]))
            if len(pairs) > 10_000:
                yield as_batch(pairs)
                pairs = []
        yield as_batch(pairs)

    def as_batch(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
        both = pairs + [(near, word) for word, near in pairs]
        return pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in both], pa.string()) for side in (0, 1)], ["word", "near"])

    keys = ["back", "half", "start"]
    ordered = posted.repartition(*keys).sortWithinPartitions(*keys, "letters").select(*keys, "letters")
    return ordered.mapInArrow(enumerated, "word string, near string").distinct()


def variants(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``shortest`` letters that occurs ``least`` times.

    ``form`` is the most frequent word one edit away (ties: the first in code-point order) if it occurs at least
    twice as often, else null.  ``root`` is the last word that following the forms leads to.  Documents without
    text add nothing; repeated documents count again.  Other columns of ``docs`` play no part.
    """
    counts = saved(word_counts(docs, text).where((F.length("word") >= shortest) & (F.col("n") >= least)), "vocabulary")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    often = -F.col("best.col1") >= 2 * F.col("n")
    words = saved(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.col1")).alias("form_n")), "forms")
    return words.join(roots(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` ends.  Each round doubles the steps taken."""
    links = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
