"""Byte-level BPE encoding via a table of distinct words, and decoding via a join to the vocabulary pieces.

Spark splits the texts into words, builds a table of distinct words and their locations, encodes each word
once, and joins the token ids back. Exploding every occurrence would shuffle many times the corpus size, with
"the" as a hot key. Documents are therefore first packed into dictionary-encoded blocks, which store each
distinct word once and each occurrence as a dictionary index (slot). A word has at most one location per block.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.columns import evaluate_once
from cuadre.llm.arrays import to_list_array, bounded_slices, list_lengths, segment_sums
from cuadre.llm.corpus import text_or_empty
from cuadre.llm.vocabularies import ByteLevelVocabulary
from cuadre.runtime import (
    repartition_for_parallelism,
    materialize,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

BLOCK_WORDS = 3_000_000

# Salting gives a word one row per this many input partitions, which bounds the number of locations per row.
_PARTITIONS_PER_ROW = 4096
_WORDS_PER_BATCH = 1 << 18
_IDS_PER_ROW = 6
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def encode_texts(
    docs: DataFrame, tokenizer: str | Path, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, matching the output of the ``tokenizers`` library.

    ``ids_sha256`` is the hex checksum of the ids serialized as little-endian unsigned 32-bit integers.
    Special tokens are not added, but are recognized if they appear in the text. Empty text produces no ids.
    Each block holds whole documents totaling at most ``block_words`` words, or a single longer document.
    """
    vocabulary = ByteLevelVocabulary(tokenizer)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts = docs.select("doc_id", text_or_empty().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    pretokenized = texts.select(
        "doc_id", vocabulary.words(F.col("text")).alias("words")
    )
    pack = partial(_pack_blocks, block_words=block_words)
    blocks = repartition_for_parallelism(
        pretokenized.mapInArrow(
            pack, "block long, salt int, words binary, documents binary"
        ),
        "block",
    )

    # The table of distinct words grows with the corpus, so it is neither collected nor broadcast.
    exploded = repartition_for_parallelism(
        blocks.mapInArrow(_explode_words, "word string, salt int, home long, slot int"),
        "word",
        "salt",
    )
    word_locations = (
        exploded.groupBy("word", "salt")
        .agg(F.collect_list(F.struct("home", "slot")).alias("places"))
        .drop("salt")
    )
    bundles = word_locations.mapInArrow(
        partial(_encode_words, vocabulary=vocabulary), "home long, bundle binary"
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, ids_sha256 string"
    return (
        blocks.groupBy("block")
        .cogroup(bundles.groupBy("home"))
        .applyInArrow(_assemble_document_ids, schema)
    )


def decode_ids(encoded: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text`` column.

    Special tokens are included in the output. Null and unknown ids are skipped, invalid UTF-8 bytes become
    U+FFFD, and a null or empty list decodes to an empty string. The piece table is only as large as the
    vocabulary, so it is broadcast, which keeps a document's tokens in order and in the same task. Per-row
    overhead far exceeds the cost of a hash probe, so each row holds a chunk of several ids. The other columns
    are passed through as JSON on each document's first chunk only.
    """
    passthrough_schema = encoded.drop("ids", "text").schema
    row = F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_schema.names)
    )
    rows = encoded.select(
        evaluate_once(F.to_json(row, _LOSSLESS_JSON_OPTIONS), "row"), "ids"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_ROW)
    )

    def build_chunk(start: Column) -> Column:
        # Embed the row JSON in the first chunk; as a separate column it would be copied for every chunk.
        header = F.when(start == 1, F.col("row")).alias("opening")
        return F.struct(header, F.slice("ids", start, _IDS_PER_ROW).alias("run"))

    chunks = rows.select(F.inline(F.transform(starts, build_chunk)))
    pieces = []
    piece_lookup = F.broadcast(piece_table(encoded.sparkSession, tokenizer))
    for i in range(_IDS_PER_ROW):
        chunks = chunks.join(
            piece_lookup.toDF(f"id_{i}", f"piece_{i}"),
            F.get("run", i) == F.col(f"id_{i}"),
            "left",
        )
        pieces.append(F.coalesce(f"piece_{i}", F.lit(b"")))
    decoded = chunks.select("opening", F.concat(*pieces).alias("piece")).mapInArrow(
        _decode_batches, "row string, text string"
    )
    return decoded.select(
        F.from_json("row", passthrough_schema, _LOSSLESS_JSON_OPTIONS).alias("row"),
        "text",
    ).select("row.*", "text")


def piece_table(spark: SparkSession, tokenizer: str | Path) -> DataFrame:
    """Build a lookup table from each token ``id`` to the bytes of its ``piece``."""
    pieces = ByteLevelVocabulary(tokenizer).pieces()
    table = pa.table(
        {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
    )
    return materialize(spark.createDataFrame(table), "pieces")


def _rebatch(
    batches: Iterator[pa.RecordBatch],
    size_fn: Callable[[pa.Table], np.ndarray],
    max_size: int,
) -> Iterator[pa.Table]:
    """Regroup rows into tables of at most ``max_size``, as measured by ``size_fn``, regardless of input batching."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        *full_chunks, last_chunk = bounded_slices(size_fn(rows), max_size)
        yield from (rows[chunk] for chunk in full_chunks)
        pending = rows[last_chunk].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    blocks = _rebatch(
        batches, lambda docs: list_lengths(docs["words"]) + 1, block_words
    )
    yield from starmap(_build_block, enumerate(blocks))
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory, since this Python worker stays alive alongside those of later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _build_block(number: int, docs: pa.Table) -> pa.RecordBatch:
    encoded = pc.list_flatten(docs["words"]).dictionary_encode().combine_chunks()
    # Give the most frequent words the lowest slots so that the high bytes compress to almost nothing.
    # Most words tie on frequency; breaking ties alphabetically helps the words and their ids compress too.
    word_counts = pa.table(
        {"uses": np.bincount(encoded.indices.to_numpy()), "word": encoded.dictionary}
    )
    frequency_order = pc.sort_indices(
        word_counts, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    slots = pa.array(np.argsort(frequency_order), pa.int32()).take(encoded.indices)
    words = _serialize_parquet({"word": encoded.dictionary.take(frequency_order)})
    documents = _serialize_parquet(
        {
            "doc_id": docs["doc_id"],
            "slots": to_list_array(slots, list_lengths(docs["words"])),
        }
    )
    # Hash the word list into the block id so that token ids can never be joined to the wrong block.
    partition_id = TaskContext.get().partitionId()
    digest = hashlib.sha256(f"{partition_id} {number} ".encode() + words).digest()
    block_id = np.frombuffer(digest[:8], np.int64)
    salt = np.int32([partition_id // _PARTITIONS_PER_ROW])
    return pa.record_batch(
        {"block": block_id, "salt": salt, "words": [words], "documents": [documents]}
    )


def _explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, salt, serialized in zip(
            batch["block"], batch["salt"], batch["words"]
        ):
            words = _deserialize_parquet(serialized)["word"].combine_chunks()
            block_columns = {
                "salt": pa.repeat(salt, len(words)),
                "home": pa.repeat(block_id, len(words)),
            }
            yield pa.record_batch(
                {
                    "word": words,
                    **block_columns,
                    "slot": np.arange(len(words), dtype=np.int32),
                }
            )


def _encode_words(
    batches: Iterator[pa.RecordBatch], vocabulary: ByteLevelVocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each ``word`` and emit its token ids for every location in ``places``, bundled by block."""
    encode = vocabulary.encoder()

    def encode_batch(word_batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pa.array(encode(word_batch["word"].to_pylist()), pa.list_(pa.int32()))
        locations = pa.RecordBatch.from_struct_array(word_batch["places"].flatten())
        return locations.append_column(
            "ids", ids.take(pc.list_parent_indices(word_batch["places"]))
        )

    def count_tokens(rows: pa.Table) -> np.ndarray:
        return list_lengths(rows["ids"])

    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in bounded_slices(list_lengths(batch["places"]), _WORDS_PER_BATCH)
    )
    yield from map(
        _build_bundles,
        _rebatch(map(encode_batch, sub_batches), count_tokens, 8 * _WORDS_PER_BATCH),
    )
    _release_memory()


def _build_bundles(rows: pa.Table) -> pa.RecordBatch:
    """Build one compressed bundle per block (``home``): slot count, delta-encoded slots, token counts, token ids."""
    rows = rows.sort_by([("home", "ascending"), ("slot", "ascending")])
    block_ids, starts, counts = np.unique(
        rows["home"], return_index=True, return_counts=True
    )
    bundles = []
    for group in map(rows.slice, starts, counts):
        parts = [
            [len(group)],
            np.diff(group["slot"], prepend=0),
            list_lengths(group["ids"]),
            pc.list_flatten(group["ids"]),
        ]
        byte_streams = (
            np.concatenate(parts).astype("<i4").view(np.uint8).reshape(-1, 4).T
        )
        bundles.append(zstandard.compress(byte_streams.tobytes()))
    return pa.record_batch({"home": block_ids, "bundle": bundles})


def _ids_by_slot(bundles: pa.ChunkedArray) -> pa.ListArray:
    slots = [np.empty(0, int)]
    ids = [pa.array([], pa.list_(pa.int32()))]
    for bundle in bundles:
        byte_streams = np.frombuffer(
            zstandard.decompress(bundle.as_py()), np.uint8
        ).reshape(4, -1)
        payload = byte_streams.T.ravel().view("<i4")
        slot_deltas, lengths, values = np.split(
            payload[1:], [payload[0], 2 * payload[0]]
        )
        slots.append(np.cumsum(slot_deltas))
        ids.append(to_list_array(values, lengths))
    return pa.concat_arrays(ids).take(np.argsort(np.concatenate(slots)))


def _assemble_document_ids(block: pa.Table, bundles: pa.Table) -> pa.Table:
    ids_by_slot = _ids_by_slot(bundles["bundle"])
    if len(block) != 1 or len(ids_by_slot) != len(
        _deserialize_parquet(block["words"][0])
    ):
        raise RuntimeError(
            "the documents changed while they were encoded; write them to a table first"
        )
    docs = _deserialize_parquet(block["documents"][0])
    id_chunks = []
    for chunk in bounded_slices(list_lengths(docs["slots"]), _WORDS_PER_BATCH):
        slots = docs["slots"][chunk].combine_chunks()
        word_tokens = ids_by_slot.take(slots.flatten())
        id_chunks.append(
            to_list_array(
                word_tokens.flatten(),
                segment_sums(list_lengths(word_tokens), list_lengths(slots)),
            )
        )
    ids = pa.chunked_array(id_chunks)
    checksums = [
        hashlib.sha256(doc_tokens.values.to_numpy().astype("<u4")).hexdigest()
        for doc_tokens in ids
    ]
    return pa.table({"doc_id": docs["doc_id"], "ids": ids, "ids_sha256": checksums})


def _serialize_parquet(columns: dict[str, pa.Array]) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {"word": "DELTA_BYTE_ARRAY", "slots.list.element": "BYTE_STREAM_SPLIT"}
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_parquet(serialized: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(serialized.as_buffer())).read(
        use_threads=False
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into documents. Each starts at a non-null ``opening`` and may span multiple batches."""
    pending_row, content = None, bytearray()
    for batch in batches:
        doc_starts = np.flatnonzero(
            batch["opening"].is_valid().to_numpy(zero_copy_only=False)
        )
        doc_pieces = to_list_array(
            batch["piece"], np.diff(doc_starts, prepend=0, append=len(batch))
        )
        continuation, *doc_contents = pc.binary_join(
            doc_pieces, pa.scalar(b"", batch["piece"].type)
        ).to_pylist()
        content += continuation
        if doc_contents:
            rows = batch["opening"].drop_null()
            if pending_row is not None:
                rows = pa.concat_arrays([pending_row, rows])
                doc_contents = [content, *doc_contents]
            yield _build_text_batch(rows[:-1], doc_contents[:-1])
            pending_row = rows[-1:]
            content = bytearray(doc_contents[-1])
    if pending_row is not None:
        yield _build_text_batch(pending_row, [content])


def _build_text_batch(rows: pa.Array, contents: list[bytes]) -> pa.RecordBatch:
    texts = pa.array(
        [content.decode(errors="replace") for content in contents], pa.string()
    )
    return pa.record_batch({"row": rows, "text": texts})
