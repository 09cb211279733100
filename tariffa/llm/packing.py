"""Packing tokenised documents into sequences of power-of-two length.

A document is cut into full sequences and, for what remains, one piece per set bit of
its length.  Every piece is a sequence of its own: none crosses documents, none needs
padding, and sequences of one length can be batched together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffa.llm.common import raw_text, table
from tariffa.llm.subwords import WordTokenizer

MAX_LENGTH = 2048
END_ID = 1
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
BATCH_BYTES = 8 << 20


def binary_pieces(tokens: int, max_length: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces: full ones first, then halving lengths."""
    start = 0
    while tokens - start >= max_length:
        yield start, max_length
        start += max_length
    while start < tokens:
        length = 1 << ((tokens - start).bit_length() - 1)
        yield start, length
        start += length


def pack_documents(docs: DataFrame, tokenizer_file: str, max_length: int = MAX_LENGTH, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, close it with ``end_id`` and cut it into sequences.

    ``max_length`` is a power of two.  Returns one row per sequence: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` and a unique ``sequence_id``.  Null and empty
    texts give the single closing id.  Works row by row without a shuffle.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64())])
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode_all(batch.column(1))):
                ids += end
                tokens = len(ids) // 4
                rows += [(doc_id, start, n, ids[4 * start:4 * (start + n)], tokens)
                         for start, n in binary_pieces(tokens, max_length)]
                held += len(ids)
                if held > BATCH_BYTES:
                    yield pa.record_batch([list(c) for c in zip(*rows)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([list(c) for c in zip(*rows)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), raw_text(F.col(text_col)).alias("body")).mapInArrow(
        cut, PIECES).withColumn("sequence_id", F.monotonically_increasing_id())


def write_length_buckets(packed: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, ready to be batched without padding."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packing_report(packed: DataFrame) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents into sequences of at most 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing_report(pack_documents(table(spark, data_dir, "documents"), tokenizer))
