"""Words that differ by one letter, and the common form of each rare spelling.

A frequency vector counts a word's letters in each of the GROUPS. One inserted letter adds
one to a count, one deleted letter takes one away, one replaced letter does both or
neither. So near words have near vectors. The words are arranged in a trie by their
counts, group after group. A search goes down the trie depth first with a surplus and a
deficit of one each to spend; the words at the leaf it reaches are compared letter by
letter. The deficit may only be spent after the surplus: the pairs that this leaves out
are found from their other word.

Scale: words are counted where texts are read, so a task passes on each word once. The
first levels of the trie deal the words to tasks: a word goes to its own branch and to
those it can reach. There are as many such levels as it takes for no branch to hold more
than BRANCH_WORDS words. Pairs never leave their task, only each word's sums over them.

Defined results: a null or empty text has no words. Letters count by code point, so
accents and capitals other than A to Z make different words. Ties go to the smaller word
in code-point order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import stored

LETTERS = "A-Za-zÀ-ÿ"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Letter groups, one per level of the trie, the most telling first; other letters form the last.
GROUPS = ("e", "n", "i", "t", "a", "o", "r", "s", "h", "u", "cl", "d")
BRANCH_WORDS = 100_000
HELD = 500_000  # different words a task holds before it passes them on
LEAF_WORDS = 64
COMPARED = 1 << 20  # letters compared at a time


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").translate(LOWER).decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of letters in all texts (text), A to Z in lower case."""
    runs = re.compile(f"(?<![{LETTERS}])[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update(runs.findall(lower_ascii(text.as_py() or "")))
                if len(held) > HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    return (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letters of all words in a row, where each word begins, frequency vectors)."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    begins = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)))
    level = np.full(256, len(GROUPS))
    for k, group in enumerate(GROUPS):
        level[[ord(letter) for letter in group]] = k
    width = len(GROUPS) + 1
    of_word = np.repeat(np.arange(len(words)), np.diff(begins))
    place = of_word * width + level[np.minimum(letters, 255)]
    return letters, begins, np.bincount(place, minlength=len(words) * width).reshape(-1, width)


def _ends(letters: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word's first and last letters. One letter more, less or replaced leaves one end as it is."""
    size = min(int(np.diff(begins).min()) // 2, 3)
    code = lambda first: letters[first[:, None] + np.arange(size)].astype(np.int64) @ (1 << 21 * np.arange(size))
    return code(begins[:-1]), code(begins[1:] - size)


def _candidates(counts: np.ndarray, ends: tuple[np.ndarray, np.ndarray], home: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs (visitor, resident) with an end in common whose vectors differ by a surplus and a deficit of one at most."""
    # All counts in one number, the first level highest: a surplus and a later deficit differ
    # by 2^i - 2^j, a row of ones.
    packed = counts @ (1 << 4 * np.arange(counts.shape[1])[::-1])
    begin, end = ends
    residents = np.flatnonzero(home)
    waiting = [(0, residents[np.lexsort(counts[residents].T[::-1])], np.arange(len(counts)), np.zeros(len(counts), np.int8))]
    while waiting:  # depth first; spent: 0 nothing, 1 the surplus, 2 the deficit too
        level, branch, visitors, spent = waiting.pop()
        if len(branch) <= LEAF_WORDS or level == counts.shape[1]:
            for k in range(0, len(visitors), LEAF_WORDS * 64):
                part = visitors[k:k + LEAF_WORDS * 64]
                a, b = np.nonzero((begin[part, None] == begin[branch]) | (end[part, None] == end[branch]))
                a, b = part[a], branch[b]
                more = packed[b] - packed[a]
                # Words of equal counts meet twice, once from either side.
                near = (more > 0) & (np.bitwise_count(more + (more & -more)) == 1) | (more == 0) & (a < b)
                yield np.stack([a[near], b[near]])
            continue
        theirs = counts[visitors, level]
        for child in np.split(branch, np.flatnonzero(np.diff(counts[branch, level])) + 1):
            step = counts[child[0], level] - theirs
            allowed = np.flatnonzero((step == 0) | (step == 1) & (spent == 0) | (step == -1) & (spent == 1))
            if len(allowed):
                waiting.append((level + 1, child, visitors[allowed], spent[allowed] + np.abs(step[allowed])))


def _one_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by one letter; those in long have as many letters, or one more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    same_begin = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_begin + same_end >= short.shape[1]


def _search(words: pa.Array, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs of one branch of the trie; home marks the words that live there."""
    letters, begins, counts = _counts(words)
    letters = letters.astype(np.uint8) if not len(letters) or letters.max() < 256 else letters
    lengths = np.diff(begins)
    place = np.empty(len(words), np.int64)
    tables = {}
    for size in np.unique(lengths).tolist():
        same = np.flatnonzero(lengths == size)
        place[same] = np.arange(len(same))
        tables[size] = letters[begins[same][:, None] + np.arange(size)]
    found, held = [np.empty((2, 0), np.int64)], []

    def compare() -> None:
        a, b = np.concatenate(held, axis=1)
        held.clear()
        fits = (lengths[b] - lengths[a]) >> 1 == 0
        a, b = a[fits], b[fits]
        if not len(a):
            return
        kind = lengths[b] * 2 + (lengths[a] < lengths[b])
        order = np.argsort(kind, kind="stable")
        for pairs in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1):
            size = int(lengths[b[pairs[0]]])
            short, long = tables[int(lengths[a[pairs[0]]])], tables[size]
            for k in range(0, len(pairs), max(1, COMPARED // size)):
                part = pairs[k:k + max(1, COMPARED // size)]
                near = part[_one_apart(short[place[a[part]]], long[place[b[part]]])]
                found.append(np.stack([a[near], b[near]]))

    for pairs in _candidates(counts, _ends(letters, begins), home):
        if pairs.size:
            held.append(pairs)
        if len(held) >= 256:
            compare()
    if held:
        compare()
    return tuple(np.concatenate(found, axis=1))


def _summed(table: pa.Table) -> pa.Table:
    """For each word of a branch: how many near words it has here, and the most frequent one."""
    words, n = table["word"].combine_chunks(), table["n"].to_numpy()
    home = table["home"].to_numpy()
    a, b = _search(words, home)
    word, other = np.append(a, b), np.append(b, a)
    order_of = np.empty(len(words), np.int64)
    order_of[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((order_of[other], -n[other], word))
    word, other = word[order], other[order]
    near = np.bincount(word, minlength=len(words))
    best = np.full(len(words), -1)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best[word[first]] = other[first]
    told = np.flatnonzero(home | (near > 0))
    form = pa.array(best[told], mask=best[told] < 0)
    return pa.table({"word": words.take(pa.array(told)), "n": n[told], "n_near": near[told],
                     "form": words.take(form), "form_n": pa.array(n).take(form)})


def _branches(vector: list[Column]) -> Column:
    """The branches in which a word's near words can be, told by the counts of the first levels."""
    levels = range(len(vector))
    # A letter gained here may be lost on a deeper level, but not the other way round.
    moves = [(None, None)] + [(more, less) for more in levels for less in (None, *levels[more + 1:])]

    def branch(more: int | None, less: int | None) -> Column:
        counts = [c + 1 if k == more else c - 1 if k == less else c for k, c in enumerate(vector)]
        there = F.lit(True) if less is None else vector[less] > 0
        return F.when(there, F.struct(F.lit(more is None).alias("home"), F.concat_ws(" ", *counts).alias("branch")))

    return F.array_compact(F.array(*[branch(*move) for move in moves]))


def _levels(words: DataFrame, vector: list[Column]) -> int:
    """How many levels of the trie leave no more than BRANCH_WORDS words to a branch, if any do."""
    names = [f"c{k}" for k in range(len(vector))]
    vectors = words.select(*[c.alias(name) for c, name in zip(vector, names)]).groupBy(*names).count()
    branches = vectors.rollup(*names).agg(F.sum("count").alias("words"), F.bit_count(F.grouping_id()).alias("below"))
    sizes = branches.groupBy("below").agg(F.max("words").alias("most")).collect()
    return min((len(names) - r.below for r in sizes if r.most <= BRANCH_WORDS and r.below < len(names)), default=len(names))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n): how many words differ by one letter, and the commonest.

    words: (word, n), each word once.
    """
    words = stored(words, "words")
    vector = [F.length("word") - F.length(F.translate("word", group, "")) for group in GROUPS]
    vector = vector[:_levels(words, vector)]
    dealt = words.select("word", "n", F.explode(_branches(vector)).alias("at")).select("word", "n", "at.home", "at.branch")
    sums = dealt.groupBy("branch").applyInArrow(_summed, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))))
    return sums.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of words (word, n).

    A word's form is its commonest near word, if that is at least `ratio` times as
    frequent; the root is where a chain of forms ends.
    """
    near = near_words(words)
    rare = F.col("form_n") >= ratio * F.col("n")
    near = stored(near.withColumns({"form": F.when(rare, F.col("form")), "form_n": F.when(rare, F.col("form_n"))}), "near-words")
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is `ratio` times as frequent as the word before, so chains are short, and
    # every round doubles the steps taken.
    top = near.agg(F.max("form_n")).first()[0] or 1
    for _ in range(ceil(log2(max(1.0, log10(top) / log10(ratio)) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
