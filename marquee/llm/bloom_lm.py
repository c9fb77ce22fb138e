"""A language model in a log-frequency Bloom filter, and scores of whole texts.

All words and word pairs of the training texts are counted. A count c is kept as its
binary order of magnitude: the n-gram enters the filter once for each level from 1 up to
1 + floor(log2 c), so a reader probes level after level until one is missing. An n-gram
that occurs once has level 1 and is told apart from an unseen one.

The filter has no largest size. It is cut into blocks by n-gram hash, as many as the
texts need, each with room for the n-grams it holds. No task sees the whole filter:

1. Texts are dealt into chunks. A chunk sends each block its different n-grams, and how
   often its training texts have them.
2. A block's task sums these counts, fills its filter and probes it once per n-gram. Each
   chunk gets its n-grams' levels back in the order of their hashes, without the hashes.
3. A chunk's texts meet the levels and are scored.

    P(word | previous) = seen * c(previous word) / c(previous) + (1 - seen) * P(word)
    P(word) = (c(word) + 1) / (N + V + 1)

`seen` is the share of training pairs that also occur elsewhere in the training texts.
Each text is also scored by exact add-one word frequencies.

Defined results: a null text is empty and scores as its end alone; rows are scored one
by one, so repeated ids stay apart; without training texts every word is unseen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import stored
from marquee.llm.words import mixed, slices, word_hashes

CHUNK_BYTES = 8 << 20  # of text
BLOCK_BYTES = 8 << 20  # of text for each block of the filter
LEAST_BLOCKS = 64
BITS_PER_ITEM = 10
PROBES = 5

END = np.uint64(0x5DEECE66D)  # the token after the last word, also read before the first


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words and its end; where the texts begin and end."""
    found, lengths = [], []
    for _, part in slices(texts):
        words, bounds = word_hashes(part)
        bounds = bounds + np.arange(len(bounds))
        tokens = np.full(bounds[-1], END)
        is_word = np.ones(bounds[-1], bool)
        is_word[bounds[1:] - 1] = False
        tokens[is_word] = words
        found.append(tokens)
        lengths.append(np.diff(bounds))
    return np.concatenate(found), np.append(0, np.cumsum(np.concatenate(lengths)))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before; the last token is an end, as is the one before the first."""
    return mixed(np.roll(tokens, 1) * np.uint64(0x2545F4914F6CDD1D) + tokens)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds `bytes` and `chunk`, the place of the first row of up to CHUNK_BYTES of text."""
    chunk = filled = 0
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        chunks = []
        for at, size in zip(batch.column("at").to_pylist(), (sizes + 64).tolist()):
            if not filled or filled + size > CHUNK_BYTES:
                chunk, filled = at, 0
            filled += size
            chunks.append(chunk)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(chunks, pa.int64())],
                                         names=[*batch.schema.names, "bytes", "chunk"])


def _packed(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}" if n else "u1").astype(np.int64)


def _grams(blocks: int):
    """Each chunk's different n-grams with their training counts, one row per block.

    A chunk can be read by two tasks. Each then sends its own rows, from place `first` to `last`.
    """

    def rows(chunk: int, first: int, last: int, held: list) -> pa.RecordBatch:
        columns = {}
        for name, parts in zip(("words", "pairs"), zip(*held)):
            grams, counts = (np.concatenate(x) for x in zip(*parts))
            grams, of = np.unique(grams, return_inverse=True)
            counts = np.bincount(of, counts, len(grams)).astype(np.int64)
            cuts = np.searchsorted(((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), np.arange(blocks + 1))
            columns[name] = [grams[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            columns[f"{name}_trained"] = [_packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])]
        place = {k: np.full(blocks, v) for k, v in (("chunk", chunk), ("first", first), ("last", last))}
        return pa.RecordBatch.from_pydict({"block": np.arange(blocks), **place, **columns})

    def counted(texts: pa.Array, trains: np.ndarray) -> Iterator[tuple]:
        tokens, bounds = _tokens(texts)
        weights = np.repeat(trains, np.diff(bounds)).astype(float)
        for grams in (tokens, _pairs(tokens)):
            different, of = np.unique(grams, return_inverse=True)
            yield different, np.bincount(of, weights, len(different))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = first = last = None
        held: list = []
        for batch in batches:
            chunks, at = batch.column("chunk").to_numpy(), batch.column("at").to_numpy()
            trains = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(chunks) != 0) | (np.diff(at) != 1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(at)]):
                if held and (chunks[a] != chunk or at[a] != last + 1):
                    yield rows(chunk, first, last, held)
                    held = []
                if not held:
                    chunk, first = chunks[a], at[a]
                last = at[b - 1]
                for start, texts in slices(batch.column("text").slice(a, b - a)):
                    held.append(tuple(counted(texts, trains[a + start:a + start + len(texts)])))
        if held:
            yield rows(chunk, first, last, held)
    return run


class Filter:
    """Counts of n-grams, each rounded down to a power of two."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        levels = np.frexp(counts)[1]  # 1 + floor(log2 count)
        self.size = 1 << max(10, math.ceil(math.log2(max(1, int(levels.sum()) * BITS_PER_ITEM))))
        bits = np.zeros(self.size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            bits[self._places(grams[levels >= level], level)] = True
        self.bits = np.packbits(bits, bitorder="little")

    def _places(self, grams: np.ndarray, level: int) -> np.ndarray:
        """The bits of n-grams at a level: one row per n-gram, one column per probe."""
        h = mixed(grams + np.uint64(0xD6E8FEB86659FD93 * level % (1 << 64)))
        step = (h >> np.uint64(32)) | np.uint64(1)
        return (h[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(self.size - 1)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level of each n-gram, 0 if the filter lacks it."""
        found = np.zeros(len(grams), np.uint8)
        left, level = np.arange(len(grams)), 1
        while len(left):
            places = self._places(grams[left], level)
            left = left[((self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)]
            found[left] = level
            level += 1
        return found


def _rough(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level: 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, 0.75 * 2.0 ** levels - 0.5, 0.0)


def _answer(table: pa.Table) -> pa.Table:
    """One block: the levels of all n-grams that chunks have sent, and exact counts of the words."""
    different, counts, of, cuts = {}, {}, {}, {}
    for name in ("words", "pairs"):
        sent = [np.frombuffer(x, np.uint64) for x in table[name].to_pylist()]
        trained = [_unpacked(x, len(g)) for x, g in zip(table[f"{name}_trained"].to_pylist(), sent)]
        different[name], of[name] = np.unique(np.concatenate(sent), return_inverse=True)
        counts[name] = np.bincount(of[name], np.concatenate(trained), len(different[name])).astype(np.int64)
        cuts[name] = np.append(0, np.cumsum([len(g) for g in sent]))
    grams, all_counts = np.concatenate([*different.values()]), np.concatenate([*counts.values()])
    levels = Filter(grams[all_counts > 0], all_counts[all_counts > 0]).levels(grams)
    levels = dict(zip(different, np.split(levels, [len(different["words"])])))
    back = lambda values, name: [_packed(values[of[name][a:b]]) for a, b in zip(cuts[name], cuts[name][1:])]
    once = lambda total: np.append(total, np.zeros(len(table) - 1, np.int64))  # in the block's first row
    return pa.table({
        **{k: table[k] for k in ("block", "chunk", "first", "last")},
        "word_counts": back(counts["words"], "words"), "word_levels": back(levels["words"], "words"),
        "pair_levels": back(levels["pairs"], "pairs"),
        "total": once(counts["words"].sum()), "distinct": once((counts["words"] > 0).sum()),
        "again": once(np.maximum(counts["pairs"] - 1, 0).sum())})


def _scorer(total: int, distinct: int, again: int):
    """total: N, distinct: V, again: training pairs beyond the first of their kind."""
    whole, seen = total + distinct + 1, again / max(total, 1)

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by([("first", "ascending"), ("block", "ascending")])
        scored = []
        for first in pc.unique(answers["first"]).to_pylist():
            mine = answers.filter(pc.equal(answers["first"], first))
            at = docs["at"]
            part = docs.filter(pc.and_(pc.greater_equal(at, first), pc.less_equal(at, mine["last"][0])))
            tokens, bounds = _tokens(part["text"])
            starts, n = bounds[:-1], np.diff(bounds)
            words, of = np.unique(tokens, return_inverse=True)
            pairs, of_pair = np.unique(_pairs(tokens), return_inverse=True)
            joined = lambda name: b"".join(mine[name].to_pylist())
            word = _rough(np.frombuffer(joined("word_levels"), np.uint8))[of]
            history = np.roll(word, 1)
            pair = np.minimum(_rough(np.frombuffer(joined("pair_levels"), np.uint8))[of_pair], history)
            alone = (word + 1) / whole
            chance = np.where(history > 0, seen * pair / np.maximum(history, 1) + (1 - seen) * alone, alone)
            sizes = [len(x) for x in mine["word_levels"].to_pylist()]
            exact = np.concatenate([_unpacked(x, k) for x, k in zip(mine["word_counts"].to_pylist(), sizes)])[of]
            scored.append(pa.table({
                "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": n,
                "n_known": np.add.reduceat((exact > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(n), total),
                "base_score": np.add.reduceat(np.log10(exact + 1.0), starts) - n * math.log10(whole),
                "score": np.add.reduceat(np.log10(chance), starts)}))
        return pa.concat_tables(scored)
    return run


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every text scored by a model of the rows that are not held out.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.monotonically_increasing_id().alias("at"), "text")
    row = f"doc_id {doc_type}, held_out boolean"
    texts = stored(marked.mapInArrow(_chunks, f"{row}, at long, text string, bytes long, chunk long"), "lm-texts")
    size = texts.agg(F.sum("bytes")).first()[0] or 0
    blocks = max(LEAST_BLOCKS, math.ceil(size / BLOCK_BYTES))
    place = "block long, chunk long, first long, last long"
    grams = texts.select("chunk", "at", "held_out", "text").mapInArrow(
        _grams(blocks), f"{place}, words binary, words_trained binary, pairs binary, pairs_trained binary")
    answers = stored(grams.groupBy("block").applyInArrow(
        _answer, f"{place}, word_counts binary, word_levels binary, pair_levels binary, "
        "total long, distinct long, again long"), "lm-answers")
    sums = answers.agg(*[F.coalesce(F.sum(k), F.lit(0)) for k in ("total", "distinct", "again")]).first()
    return texts.drop("bytes").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scorer(*sums), f"{row}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
