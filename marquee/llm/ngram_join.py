"""Similarity join of texts on the Jaccard similarity of their word n-grams.

The global order of n-grams (their hash) is cut into fragments. Two similar texts
differ in few n-grams, so if there are more fragments than differences, at least one
fragment is the same in both. This finds every similar pair without comparing others:

1. Texts with equal n-gram sets form a class; from here on, classes are compared.
2. Each class signs its fragments. How many differences a similar pair can have follows
   from the texts' sizes, so sizes are grouped into bands and a class signs for its own
   band and, if similar texts can lie there, for the next.
3. Classes that share a signature meet in a cluster around their smallest member, unless
   they share fewer fragments with others than a similar pair must.
4. In a cluster, overlaps are counted fragment by fragment and summed per pair. Large
   clusters are cut into blocks, so a task holds two blocks at most. Only links leave it.
5. Links make connected components.

No text is left out for having many copies or common passages, and no pairs are listed
within a group of copies.

Defined results: A-Z are lower-cased; a text of fewer words than an n-gram is one n-gram;
an empty or null text has none and links with nothing; rows equal in id and text are
copies of each other; a component's id is the smallest doc_id in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import stored
from marquee.llm.components import components
from marquee.llm.words import mixed, slices, word_hashes

FILTER_BITS = 26
BLOCK_MEMBERS = 1000
BLOCK_NGRAMS = 2_000_000
FRAGMENTS = 8  # in which overlaps are counted
COLUMNS = 4096  # n-grams compared at once

BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 3 // 2))
BANDS = np.array(BANDS)


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as sorted hashes, and where each text's begin and end."""
    words, bounds = word_hashes(texts)
    n = np.diff(bounds)
    grams = np.maximum(n - width + 1, np.minimum(n, 1))
    of = np.repeat(np.arange(len(n)), grams)
    at = bounds[:-1][of] + np.arange(len(of)) - (np.cumsum(grams) - grams)[of]
    h = np.zeros(len(of), np.uint64)
    for j in range(width):
        word = np.where(j < n[of], words[np.minimum(at + j, len(words) - 1)], np.uint64(j)) if len(of) else h
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + word)
    order = np.lexsort((h, of))
    h, of = h[order], of[order]
    first = np.append(True, (h[1:] != h[:-1]) | (of[1:] != of[:-1]))[:len(h)]
    return h[first], np.searchsorted(of[first], np.arange(len(n) + 1))


def _set_keys(h: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set; 0 for an empty one."""
    total = np.append(np.uint64(0), np.cumsum(mixed(h), dtype=np.uint64))
    size = np.diff(bounds).astype(np.uint64)
    return np.where(size > 0, mixed(total[bounds[1:]] - total[bounds[:-1]] + size), np.uint64(0))


def _signatures(h: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of fragments, the text of each, and its `need`.

    need holds the band in its low byte and above it how many of the text's fragments
    in this band any similar text must share.
    """
    size = np.diff(bounds)
    band = np.searchsorted(BANDS, size, side="right") - 1
    of = np.repeat(np.arange(len(size)), size)
    found = []
    for step in (0, 1):
        b = band + step
        largest = BANDS[b + 1] - 1
        # |A or B| - |A and B| <= (100 - percent) / (100 + percent) * (|A| + |B|)
        differences = (100 - percent) * 2 * largest // (100 + percent)
        pieces = np.maximum(8, (differences + 1) * 5 // 4)
        use = size > 0 if step == 0 else (size > 0) & (size * 100 // percent >= BANDS[b])
        mine, text = h[use[of]], of[use[of]]
        if not len(mine):
            continue
        piece = ((mine >> np.uint64(32)) * pieces[text].astype(np.uint64)) >> np.uint64(32)
        start = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])))
        owner, piece, sums = text[start], piece[start], np.add.reduceat(mixed(mine), start)
        need = np.bincount(owner, minlength=len(size)) - differences
        # Empty fragments are signed only where too few are filled.
        for t in np.flatnonzero(use & (need < 1)):
            missing = np.setdiff1d(np.arange(pieces[t], dtype=np.uint64), piece[owner == t])
            owner, piece = np.append(owner, np.full(len(missing), t)), np.append(piece, missing)
            sums = np.append(sums, np.zeros(len(missing), np.uint64))
            need[t] = 1  # a similar text with more filled fragments signs no empty ones
        signature = mixed(sums + mixed((piece << np.uint64(8)) + b[owner].astype(np.uint64)))
        found.append((signature, owner, (need * 256 + b)[owner]))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _sizes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                h, bounds = ngram_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, len(texts)), pa.array(np.diff(bounds)),
                     pa.array(_set_keys(h, bounds).view(np.int64))], names=["row", "n_shingles", "key"])
    return run


def _sign(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                h, bounds = ngram_sets(texts, width)
                keys = _set_keys(h, bounds)
                signatures, of, need = _signatures(h, bounds, percent)
                once = np.zeros(len(keys), bool)
                once[np.unique(keys, return_index=True)[1]] = True  # copies sign once
                keep = once[of]
                yield _batch(signature=signatures[keep].view(np.int64), key=keys[of[keep]].view(np.int64), need=need[keep])
    return run


def _wanted_sets(width: int, shared):
    """The n-gram sets of keys in a bitmap; shared is the broadcast bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                h, bounds = ngram_sets(texts, width)
                keys = _set_keys(h, bounds)
                place = keys & np.uint64((1 << FILTER_BITS) - 1)
                bit = (shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                rows = [i for i in np.flatnonzero((bit > 0) & (keys > 0)) if int(keys[i]) not in seen]
                rows = list({int(keys[i]): i for i in rows}.values())
                seen.update(int(keys[i]) for i in rows)
                if rows:
                    yield _batch(key=keys[rows].view(np.int64), size=np.diff(bounds)[rows],
                                 ngrams=[h[bounds[i]:bounds[i + 1]].tobytes() for i in rows])
    return run


def _compare(percent: int):
    """Links within one block or between two: each linked key with the smallest it reaches."""
    def run(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["ngrams"]]
        size = np.array([len(s) for s in sets])
        grams, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
        overlap = np.zeros((len(keys), len(keys)), np.float32)
        for fragment in range(FRAGMENTS):
            inside = grams >> np.uint64(61) == fragment
            _, column, owners = np.unique(grams[inside], return_inverse=True, return_counts=True)
            common = owners > 1
            number = np.cumsum(common) - 1
            row, column = of[inside][common[column]], number[column[common[column]]]
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for start in range(0, int(common.sum()), COLUMNS):
                a, b = np.searchsorted(column, [start, start + COLUMNS])
                has = np.zeros((len(keys), min(COLUMNS, int(common.sum()) - start)), np.float32)
                has[row[a:b], column[a:b] - start] = 1
                overlap += has @ has.T
        linked = 100 * overlap.astype(np.int64) >= percent * (size[:, None] + size[None, :] - overlap.astype(np.int64))
        root = np.arange(len(keys))
        while True:
            least = np.where(linked, root[None, :], len(keys)).min(axis=1)
            least = np.minimum(root, least)[np.minimum(root, least)]
            if (least == root).all():
                break
            root = least
        moved = np.flatnonzero(root != np.arange(len(keys)))
        return pa.table({"a": keys[moved], "b": keys[root[moved]]})
    return run


def _bitmap(keys: DataFrame) -> np.ndarray:
    """FILTER_BITS wide bitmap of the keys' lowest bits; built in pieces of 4 KB."""
    place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    pieces = keys.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in pieces:
        found[(row.piece - 1) * 4096:row.piece * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def _links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) keys of linked classes: enough links to connect every component."""
    signed = texts.mapInArrow(_sign(width, percent), "signature long, key long, need long").repartition("signature")
    same = Window.partitionBy("signature")
    groups = (signed.withColumn("hub", F.min("key").over(same)).withColumn("last", F.max("key").over(same))
              .where("hub != last").dropDuplicates(["signature", "key"]))
    # A class without enough shared fragments has no similar one.
    groups = stored(groups.groupBy("key", "need").agg(F.count("*").alias("shared"), F.collect_set("hub").alias("hubs"))
                    .where(F.col("shared") >= F.floor(F.col("need") / 256))
                    .select("key", F.explode("hubs").alias("hub")).distinct(), "join-groups")
    # Hubs that are members elsewhere move to the smallest hub there: fewer, fuller clusters.
    moved = groups.groupBy(F.col("key").alias("hub")).agg(F.min("hub").alias("cluster"))
    members = groups.join(moved, "hub", "left").select(F.coalesce("cluster", "hub").alias("cluster"), "key").distinct()
    members = stored(members, "join-members")
    several = members.groupBy("cluster").count().where("count > 1").select("cluster")
    members = stored(members.join(several, "cluster"), "join-members")
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(members.select("key")))
    sets = stored(texts.mapInArrow(_wanted_sets(width, shared), "key long, size long, ngrams binary")
                  .dropDuplicates(["key"]), "join-sets")
    sized = members.join(sets.select("key", "size"), "key").groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("size") / BLOCK_NGRAMS)).alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    pairs = (members.join(sized, "cluster").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    # With several blocks, a block meets itself whenever it meets another.
    pairs = pairs.join(sized, "cluster").where("blocks = 1 OR i != j")
    return pairs.join(sets, "key").select("cluster", "i", "j", "key", "ngrams").groupBy(
        "cluster", "i", "j").applyInArrow(_compare(percent), "a long, b long")


def similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of docs: doc_id, row_key (its id and text), n_shingles, component_id, component.

    `component` is a number that no two components share, even if ids repeat.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    row = F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row_key")).alias("row")
    rows = stored(docs.select(row, "text").mapInArrow(
        _sizes(width), f"row struct<doc_id:{doc_type},row_key:long>, n_shingles long, key long"), "join-rows")
    rows = rows.select("row.*", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key"))
    roots = stored(components(_links(docs.select("text"), width, percent)), "join-roots")
    classes = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("least"))
    classes = classes.join(roots, classes["key"] == roots["node"], "left").select(
        "key", "least", F.coalesce("root", "key").alias("root"))
    whole = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(classes.join(whole, "root").select("key", "root", "component_id"), "join-classes")
    return rows.join(named, "key", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("root", "row_key").alias("component"))


def keep_one_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs with one row of each component of similar texts: one with the smallest doc_id."""
    found = similar(docs, width, percent)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    kept = found.groupBy("component").agg(F.min(first).alias("first")).select(F.col("first.row_key").alias("kept"))
    times = found.groupBy("row_key").count().join(kept, F.col("row_key") == F.col("kept"), "left")
    # Few rows are dropped or repeated, so the texts are seldom shuffled.
    changed = stored(times.where("kept IS NULL OR count > 1").select("row_key", F.col("kept").isNotNull().alias("once")), "join-changed")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    alone = keyed.join(changed, "row_key", "left_anti")
    once = keyed.join(changed.where("once"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return alone.unionByName(once).select("row.*")
