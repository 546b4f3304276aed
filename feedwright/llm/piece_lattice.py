"""SentencePiece encoding and decoding with a relational lattice of pieces.

Texts break into units that no piece crosses: a word with the blanks before
it.  Each distinct unit is solved once:

1. explode its substrings, up to the longest piece;
2. equi-join them to the piece table, which gives the edges of the lattice;
3. group the edges by unit and fold them with a higher-order aggregate.

The fold gives the ids of the model's own BPE encoding.  Its state is the set
of cuts between pieces, one bit each.  Every edge is visited once, best score
first and leftmost among equals, and joins its span if exactly two pieces fill
it.  One visit is enough, because a piece always scores below the two it was
made from.  (The path with the best sum of scores, which a Viterbi fold finds,
is right for unigram models but not for BPE.)  A character without a piece
becomes its UTF-8 bytes.

Texts travel as compressed blocks of a few thousand documents.  Every block
asks for the distinct units it holds and gets back just their ids, so neither
the dictionary nor the words' occurrences ever meet in one place.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.words import slices
from feedwright.session import materialize

BLANK = "▁"
#: Text bytes in a block.
BLOCK_BYTES = 8 << 20
#: Units with more characters are encoded by the library: the cuts must fit a 64-bit number.
LONGEST_FOLDED = 60
_UNITS = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")
_BLOCK = pa.schema([("doc_id", pa.int64()), ("text", pa.large_string())])


def piece_table(spark: SparkSession, model_file: str) -> tuple[DataFrame, list[int], list[str]]:
    """The pieces that text can match, the ids of the 256 byte pieces, and every id's piece."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = [(names[i], i, float(model.get_score(i))) for i in range(len(names))
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(BLANK in p.lstrip(BLANK) or "\n" in p for p, _, _ in plain):
        raise ValueError("pieces that span several words are not supported")
    rank = {score: place for place, score in enumerate(sorted({s for _, _, s in plain}, reverse=True))}
    return (spark.createDataFrame([(p, i, rank[s]) for p, i, s in plain], "piece string, id int, rank int"),
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], names)


def _units(text: str | None) -> list[str]:
    return _UNITS.findall(BLANK + text.replace(" ", BLANK)) if text else []


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents packed into compressed blocks, named by a hash of what they hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[pa.Table]) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, _BLOCK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in parts:
                    out.write_table(part)
            data = sink.getvalue().to_pybytes()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["packed"])
        held, size = [], 0
        for batch in batches:
            for low, text in slices(batch.column("text")):
                part = pa.table([batch.column("doc_id").slice(low, len(text)), text.cast(pa.large_string())], schema=_BLOCK)
                held.append(part)
                size += part.nbytes
                if size >= BLOCK_BYTES:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)
    blocks = docs.mapInArrow(run, "packed binary")
    return materialize(blocks.select(F.monotonically_increasing_id().alias("block"), "packed"), "text_blocks")


def _open(packed: bytes) -> tuple[pa.Table, list[list[str]], list[str]]:
    """A block's documents, the units of each, and the distinct units in order."""
    table = pa.ipc.open_stream(packed).read_all()
    units = [_units(t) for t in table["text"].to_pylist()]
    return table, units, sorted(set(chain.from_iterable(units)))


def _asked_units(blocks: DataFrame) -> DataFrame:
    """``block``, ``place`` and ``unit`` for every distinct unit of every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("packed")):
                _, _, distinct = _open(packed.as_py())
                for low in range(0, len(distinct), 50_000):
                    part = distinct[low:low + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block] * len(part), pa.int64()), pa.array(range(low, low + len(part)), pa.int32()),
                         pa.array(part, pa.string())], ["block", "place", "unit"])
    return blocks.mapInArrow(run, "block long, place int, unit string")


def _byte_ids(char: Column, byte_ids: list[int]) -> Column:
    code = F.hex(F.encode(char, "UTF-8"))
    table = F.array(*[F.lit(i) for i in byte_ids])
    return F.transform(F.sequence(F.lit(0), (F.length(code) / 2 - 1).cast("int")), lambda i: F.get(
        table, F.conv(F.substring(code, i * 2 + 1, F.lit(2)), 16, 10).cast("int")))


def encoded_units(units: DataFrame, pieces: DataFrame, byte_ids: list[int]) -> DataFrame:
    """``unit`` and ``ids`` of each distinct ``unit``; the work grows with the square of a unit's length."""
    longest = int(pieces.agg(F.max(F.length("piece"))).first()[0] or 1)
    starts = units.select("unit", F.explode(F.sequence(F.lit(0), F.length("unit") - 1)).alias("start"))
    parts = starts.select("unit", "start", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(longest), F.length("unit") - F.col("start")))).alias("size"))
    edges = parts.withColumn("piece", F.substring(F.col("unit"), F.col("start") + 1, F.col("size"))) \
        .join(F.broadcast(pieces), "piece", "left").where("id is not null or size = 1")
    # An edge is one number, so that sorting the edges puts them in the order in
    # which BPE merges: best score first, then leftmost.  Fields from the top:
    # rank of the score, start and end (6 bits each), id + 1 (0: no piece).
    edge = F.expr("shiftleft(cast(coalesce(rank, 0) as bigint), 36) + shiftleft(cast(start as bigint), 30)"
                  " + shiftleft(cast(start + size as bigint), 24) + coalesce(id + 1, 0)")
    lattice = edges.select("unit", edge.alias("edge")).groupBy("unit").agg(
        F.sort_array(F.collect_list("edge")).alias("edges"))
    start, end = "cast(shiftright(e, 30) & 63 as int)", "cast(shiftright(e, 24) & 63 as int)"
    ends_are_cuts = f"(shiftright(cuts, {start}) & shiftright(cuts, {end}) & 1) = 1"
    inside = f"(cuts & (shiftleft(1L, {end}) - shiftleft(2L, {start})))"
    cut = lattice.withColumn("cuts", F.expr(
        "aggregate(edges, shiftleft(2L, length(unit)) - 1, (cuts, e) -> "
        f"if({ends_are_cuts} and bit_count({inside}) = 1, cuts ^ {inside}, cuts))"))
    # Without the rank, the remaining edges sort by their place in the unit.
    path = F.expr(f"sort_array(transform(filter(edges, e -> {ends_are_cuts} and {inside} = 0), e -> e & {(1 << 36) - 1}L))")

    def ids(e: Column) -> Column:
        number = e.bitwiseAND(F.lit((1 << 24) - 1)).cast("int")
        char = F.substring(F.col("unit"), F.shiftright(e, 30).cast("int") + 1, F.lit(1))
        return F.when(number > 0, F.array(number - 1)).otherwise(_byte_ids(char, byte_ids))
    return cut.withColumn("path", path).select("unit", F.flatten(F.transform("path", ids)).alias("ids"))


def _encoded_long_units(units: DataFrame, model_file: str) -> DataFrame:
    """The same ids from the library, for units too long for the fold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        lead = len(model.encode("\n"))
        for batch in batches:
            # A line end keeps the model from adding its own blank to the unit.
            ids = [model.encode("\n" + u.replace(BLANK, " "))[lead:] for u in batch.column("unit").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("unit"), pa.array(ids, pa.list_(pa.int32()))], ["unit", "ids"])
    return units.mapInArrow(run, "unit string, ids array<int>")


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``text_crc32`` (of the UTF-8 text) of every row.

    A null or empty text has no ids.
    """
    pieces, byte_ids, _ = piece_table(docs.sparkSession, model_file)
    blocks = _blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    asked = materialize(_asked_units(blocks), "text_units")
    units, short = asked.select("unit").distinct(), F.length("unit") <= LONGEST_FOLDED
    solved = encoded_units(units.where(short), pieces, byte_ids).unionByName(
        _encoded_long_units(units.where(~short), model_file))
    answers = asked.join(solved, "unit").select("block", "place", "ids")

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        parts = []
        lists = found["ids"].combine_chunks()
        values, at = np.asarray(lists.values).astype("<i4", copy=False), lists.offsets.to_numpy()
        rows = np.argsort(found["place"].to_numpy()).tolist()
        for packed in block["packed"]:
            table, units, distinct = _open(packed.as_py())
            ids = {unit: values[at[r]:at[r + 1]].tobytes() for unit, r in zip(distinct, rows)}
            joined = [b"".join([ids[u] for u in text]) for text in units]
            offsets = np.concatenate([[0], np.cumsum([len(j) // 4 for j in joined])]).astype(np.int32)
            parts.append(pa.table({
                "doc_id": table["doc_id"], "ids": pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.frombuffer(b"".join(joined), "<i4"))),
                "text_crc32": pa.array([zlib.crc32((t or "").encode()) for t in table["text"].to_pylist()], pa.int64())}))
        return pa.concat_tables(parts)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        run, "doc_id long, ids array<int>, text_crc32 long")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for."""
    _, byte_ids, names = piece_table(encoded.sparkSession, model_file)
    spelled = [name.replace(BLANK, " ").encode() for name in names]
    for byte, number in enumerate(byte_ids):
        spelled[number] = bytes([byte])
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join([spelled[i] for i in ids or []])[1:].decode("utf-8", "replace")
                     for ids in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias("text")).schema)
