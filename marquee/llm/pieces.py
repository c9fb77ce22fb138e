"""SentencePiece encoding and decoding as joins with the piece table.

A text is cut into units wherever no piece holds the two neighbouring signs: before the
spaces that precede a word, around digits, between letters that no piece joins. Every
unit is encoded by itself:

1. explode its substrings, up to the longest piece, and join them to the piece table:
   the matches are the edges of the unit's lattice;
2. group the edges by unit;
3. fold them with a higher-order aggregate. For a unigram model this is Viterbi's
   search for the most likely path. A BPE model has no likelihoods; its pieces carry
   the order of merges, and the fold applies the merges in this order.

The ids equal those of the SentencePiece library, but for runs of over forty spaces,
which may be cut into other pieces of equal rank. Signs that the pieces lack become
byte pieces. The most frequent units, at most COMMON, are encoded once and broadcast.
The others occur in few texts: their edges are found and folded in the row of the text
that holds them, between the ids of the common units. So no text is ever shuffled, and
each is read twice: to count its units, and to encode it.

Defined results: a null or empty text has no ids; spaces, also repeated and outer ones,
survive the round trip; `▁` reads as a space. The fold takes time in proportion to the
square of a unit's length, so a text of one endless word is slow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import bind, stored
from marquee.llm.words import byte_offsets, mixed, run_hashes, slices

SPACE_MARK = "▁"
COMMON = 1_000_000  # about 20 bytes each, in every worker
OFTEN = 3  # binary logarithm of the uses from which encoding a unit once costs less than in every row
HELD = 100_000  # different units a task holds before it passes them on


@dataclass
class PieceModel:
    """The pieces of a SentencePiece model, spaces written as spaces."""

    pieces: list[tuple[str, int, float]]  # text, id, score
    first_byte: int  # id of the piece for byte 0
    texts: list[bytes]  # by id; empty for control pieces
    merges: bool  # BPE: scores are the order of merges

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        text = {i: model.id_to_piece(i).replace(SPACE_MARK, " ") for i in plain}
        byte = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) for i in ids if model.is_byte(i)}
        scores = {i: model.get_score(i) for i in plain}
        return cls([(text[i], i, scores[i]) for i in plain], min(byte),
                   [byte.get(i, text.get(i, "").encode()) for i in ids],
                   all(s == int(s) for s in scores.values()))

    def cuts(self) -> np.ndarray:
        """For each pair of neighbouring UTF-8 bytes (256 * first + second): does no piece hold it?"""
        held = np.zeros((256, 256), bool)
        held[:, 0x80:0xC0] = True  # inside a character
        for piece, _, _ in self.pieces:
            signs = np.frombuffer(piece.encode(), np.uint8)
            held[signs[:-1], signs[1:]] = True
        return ~held.ravel()


def _units(texts: pa.Array, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all units, their first bytes, each text's bounds among them, and the bytes."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    begun = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, begun)
    offsets, buffer = byte_offsets(texts), texts.buffers()[2]
    if buffer is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.uint8)
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]]
    cut = np.ones(len(data), bool)
    cut[1:] = cuts[data[:-1] * np.uint16(256) + data[1:]]
    offsets = offsets - offsets[0]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    return run_hashes(data, starts), starts, np.searchsorted(starts, offsets), data


def _different_units(cuts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, place = np.empty(0, np.uint64), np.empty(0, np.int64)  # sorted hashes, and where their units are held
        units: list[bytes] = []
        counts = np.empty(0, np.int64)

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(units, pa.binary()).cast(pa.string()), pa.array(counts)], names=["unit", "count"])

        for batch in batches:
            for _, texts in slices(batch.column("text")):
                hashes, starts, _, data = _units(texts, cuts)
                ends = np.append(starts[1:], len(data))
                different, first, times = np.unique(hashes, return_index=True, return_counts=True)
                at, known = _lookup(keys, different)
                counts[place[at[known]]] += times[known]
                new = first[~known]
                place = np.append(place, len(units) + np.arange(len(new)))
                units += [data[a:b].tobytes() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
                counts = np.append(counts, times[~known])
                keys = np.append(keys, different[~known])
                order = np.argsort(keys, kind="stable")
                keys, place = keys[order], place[order]
                if len(units) > HELD:
                    yield held()
                    keys, place, units, counts = keys[:0], place[:0], [], counts[:0]
        if units:
            yield held()
    return run


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, ids) of each unit, hashed as _units does."""
    for batch in batches:
        units = batch.column("unit").cast(pa.large_string())
        offsets = byte_offsets(units)
        data = np.frombuffer(units.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(run_hashes(data, offsets[:-1] - offsets[0]).view(np.int64)), batch.column("ids")], names=["hash", "ids"])


def _merged(edges: Column, length: Column) -> Column:
    """Piece boundaries after all merges. edges: (rank, size, start, id), sorted.

    One pass in order of rank suffices, since a piece ranks after the pieces it is made of.
    """
    def step(cuts: Column, e: Column) -> Column:
        at = F.array_position(cuts, e["start"]).cast("int")
        fits = (at > 0) & (F.get(cuts, at + 1) == e["start"] + e["size"])
        return F.when(fits, F.array_remove(cuts, F.get(cuts, at))).otherwise(cuts)
    return F.aggregate(F.filter(edges, lambda e: e["size"] > 1), F.sequence(F.lit(0), length), step)


def _likeliest(edges: Column, length: Column, unknown: float) -> Column:
    """Piece boundaries of the path with the highest sum of scores (Viterbi)."""
    def start(k: Column) -> Column:  # the cost of single signs, known or not
        return F.struct((k * unknown).cast("double").alias("score"), (k - 1).alias("from"))

    def step(best: Column, k: Column) -> Column:
        ending = F.transform(F.filter(edges, lambda e: e["start"] + e["size"] == k), lambda e: F.struct(
            (F.get(best, e["start"])["score"] - e["rank"]).alias("score"), e["start"].alias("from")))
        sign = F.struct((F.get(best, k - 1)["score"] + unknown).alias("score"), (k - 1).alias("from"))
        return F.concat(best, F.array(F.array_max(F.concat(ending, F.array(sign)))))

    path = F.aggregate(F.sequence(F.lit(1), length), F.array(start(F.lit(0))), step)
    return bind(path, lambda best: F.aggregate(
        F.reverse(F.sequence(F.lit(1), length)), F.array(length),
        lambda cuts, k: F.when(F.get(cuts, F.lit(0)) == k, F.concat(F.array(F.get(best, k)["from"]), cuts)).otherwise(cuts)))


def _folded(unit: Column, edges: Column, model: PieceModel) -> Column:
    """The ids of a unit. edges: its lattice, (rank, size, start, id), sorted."""
    length = F.length(unit)
    unknown = min(s for _, _, s in model.pieces) - 10.0
    cuts = _merged(edges, length) if model.merges else _likeliest(edges, length, unknown)

    def ids_of(span_start: Column, span_end: Column) -> Column:
        known = F.filter(edges, lambda e: (e["start"] == span_start) & (e["size"] == span_end - span_start))
        sign = F.hex(F.encode(F.substring(unit, span_start + 1, F.lit(1)), "utf-8"))
        as_bytes = F.transform(F.regexp_extract_all(sign, F.lit(".."), F.lit(0)),
                               lambda b: F.conv(b, 16, 10).cast("int") + model.first_byte)
        return F.when(F.size(known) > 0, F.transform(known, lambda e: e["id"])).otherwise(as_bytes)

    def on_path(c: Column, e: Column) -> Column:
        # No piece ends at 0, the first boundary, which stands for a start that is none.
        return F.get(c, F.array_position(c, e["start"]).cast("int")) == e["start"] + e["size"]

    def ids(c: Column) -> Column:
        taken = F.sort_array(F.transform(F.filter(edges, lambda e: on_path(c, e)), lambda e: F.struct(
            e["start"].alias("start"), e["id"].alias("id"))))
        # Only a path with signs that the pieces lack is spelt out span by span.
        return bind(taken, lambda t: F.when(F.size(t) == F.size(c) - 1, F.transform(t, lambda e: e["id"])).otherwise(
            F.flatten(F.transform(F.slice(c, F.lit(1), F.size(c) - 1), lambda start, k: ids_of(start, F.get(c, k + 1))))))

    return bind(cuts, ids)


def encode_units(units: DataFrame, model: PieceModel) -> DataFrame:
    """units with the column ids. units: (unit, ...), each unit once and not empty."""
    spark = units.sparkSession
    # A tokenizer's vocabulary is small whatever the corpus. The empty piece, which
    # every unit starts with, keeps units that match nothing else.
    table = spark.createDataFrame(pa.table({
        "piece": [p for p, _, _ in model.pieces] + [""], "id": pa.array([i for _, i, _ in model.pieces] + [-1], pa.int32()),
        "score": [s for _, _, s in model.pieces] + [0.0]}))
    longest = max(len(p) for p, _, _ in model.pieces)
    # A fixed number of partitions: each row is about to become dozens.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    units = units.withColumn("length", F.length("unit")).repartition(parts, "unit")
    substring = lambda i, n: F.struct(n.alias("size"), i.alias("start"), F.substring("unit", i + 1, n).alias("piece"))
    spans = F.flatten(F.transform(F.sequence(F.lit(0), F.col("length") - 1), lambda i: F.transform(
        F.sequence(F.when(i == 0, 0).otherwise(1), F.least(F.lit(longest), F.col("length") - i)),
        lambda n: substring(i, n))))
    edge = F.struct((-F.col("score")).alias("rank"), "span.size", "span.start", "id")
    lattice = (units.withColumn("span", F.explode(spans)).join(F.broadcast(table), F.col("span.piece") == F.col("piece"))
               .groupBy("unit").agg(F.sort_array(F.collect_list(edge)).alias("edges"),
                                    *[F.first(c).alias(c) for c in units.columns if c != "unit"]))
    edges = F.filter("edges", lambda e: e["size"] > 0)
    return lattice.withColumn("ids", _folded(F.col("unit"), edges, model)).drop("edges", "length")


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted in the sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _lattices(shared, model: PieceModel):
    """Per text: the ids of its common units, and the others with their edges.

    `common` has the ids before, between and after the other units; `order` says which of
    `rare` stands in each gap. A text holds each of its rare units once.
    """
    cuts = model.cuts()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Beginnings of pieces map to -1, so that a search ends where no piece goes on.
        table = {piece[:n]: -1 for piece, _, _ in model.pieces for n in range(1, len(piece))}
        table.update((piece, k) for k, (piece, _, _) in enumerate(model.pieces))
        sizes = np.array([len(piece) for piece, _, _ in model.pieces], np.int32)
        piece_ids = np.array([i for _, i, _ in model.pieces], np.int32)
        ranks = -np.array([score for _, _, score in model.pieces], float)
        turns = np.unique(np.stack([ranks, sizes]), axis=1, return_inverse=True)[1].ravel()
        keys, offsets, ids = shared.value

        def edges(units: list[str]) -> pa.Array:
            """Each unit's edges, sorted."""
            found, at, ends = [], [], [0]
            for unit in units:
                for i in range(len(unit)):
                    for end in range(i + 1, len(unit) + 1):
                        k = table.get(unit[i:end])
                        if k is None:
                            break
                        if k >= 0:
                            found.append(k)
                            at.append(i)
                ends.append(len(found))
            found, at = np.array(found, np.int64), np.array(at, np.int32)
            # Edges of one turn stay in order of their start.
            order = np.argsort(np.repeat(np.arange(len(units)), np.diff(ends)) * len(turns) + turns[found], kind="stable")
            found, at = found[order], at[order]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(ranks[found]), pa.array(sizes[found]), pa.array(at), pa.array(piece_ids[found])],
                names=["rank", "size", "start", "id"]))

        for batch in batches:
            for first, texts in slices(batch.column("text")):
                hashes, starts, bounds, data = _units(texts, cuts)
                ends = np.append(starts[1:], len(data))
                at, known = _lookup(keys, hashes)
                at = at[known]
                length = np.zeros(len(hashes), np.int64)
                length[known] = offsets[at + 1] - offsets[at]
                before = np.append(0, np.cumsum(length))  # ids of common units before each unit
                place = np.arange(before[-1]) + np.repeat(offsets[at] - before[:-1][known], length[known])

                missing = np.flatnonzero(~known)
                gaps = np.searchsorted(missing, bounds)  # where each text's rare units begin and end
                rows = np.repeat(np.arange(len(texts)), np.diff(gaps))
                _, once, which = np.unique(mixed(hashes[missing] + rows.astype(np.uint64)), return_index=True, return_inverse=True)
                by_place = np.argsort(once)
                number = np.empty(len(once), np.int64)
                number[by_place] = np.arange(len(once))
                once = once[by_place]
                of_row = np.searchsorted(once, gaps)
                rare = missing[once]
                units = [data[a:b].tobytes().decode() for a, b in zip(starts[rare].tolist(), ends[rare].tolist())]

                runs = np.append(np.insert(before[missing], gaps[:-1], before[bounds[:-1]]), before[-1])
                common = pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.array(ids[place].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.ListArray.from_arrays(pa.array(gaps + np.arange(len(gaps)), pa.int32()), common),
                    pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(units, pa.string()), edges(units)], names=["unit", "edges"])),
                    pa.ListArray.from_arrays(pa.array(gaps, pa.int32()), pa.array((number[which] - of_row[rows]).astype(np.int32)))],
                    names=["doc_id", "common", "rare", "order"])
    return run


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, ids) for every row of docs."""
    spark = docs.sparkSession
    # Each task has counted already, so its units go straight to their partition.
    found = docs.select("text").mapInArrow(_different_units(model.cuts()), "unit string, count long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    units = stored(found.repartition(parts, "unit").groupBy("unit").agg(F.sum("count").alias("count")), "units")
    level = F.floor(F.log2("count") + 1e-9).cast("int")
    sizes = units.groupBy(level.alias("level")).count().collect()
    least = next(x for x in range(64) if sum(r["count"] for r in sizes if r.level >= x) <= (COMMON if x >= OFTEN else COMMON // 4))
    common = encode_units(units.where(level >= least).select("unit"), model).select("unit", "ids").mapInArrow(
        _hashed, "hash long, ids array<int>").toArrow().combine_chunks()
    keys = common["hash"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    lists = common["ids"].combine_chunks().take(pa.array(order))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    small = np.uint16 if len(model.texts) <= 1 << 16 else np.int32
    shared = spark.sparkContext.broadcast((keys[order], np.append(0, np.cumsum(lengths)),
                                           lists.flatten().to_numpy().astype(small)))

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        _lattices(shared, model), f"doc_id {doc_type}, common array<array<int>>, rare array<struct<unit:string,"
        "edges:array<struct<rank:double,size:int,start:int,id:int>>>>, order array<int>")
    folded = F.transform("rare", lambda r: _folded(r["unit"], r["edges"], model))
    common = F.col("common")
    filled = bind(folded, lambda ids: F.flatten(F.concat(F.slice(common, 1, 1), F.flatten(F.transform(
        "order", lambda k, i: F.array(F.get(ids, k), F.get(common, i + 1)))))))
    return found.select("doc_id", F.when(F.size("order") == 0, F.get(common, F.lit(0))).otherwise(filled).alias("ids"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, text) from (doc_id, ids)."""
    texts = model.texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(texts, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            parts = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
            joined = pc.binary_join(parts, b"").cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.utf8_slice_codeunits(joined, 1)], names=["doc_id", "text"])

    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        run, f"doc_id {doc_type}, text string")


def load_model(folder: str, name: str = "piece_bpe_32k.model") -> PieceModel:
    return PieceModel.load(f"{folder}/{name}")
