"""Encode documents with a lookup table of distinct words, and decode with an id-to-piece table.

1. Documents are split into words and grouped into dictionary-encoded blocks. Each block stores
   its distinct words and the dictionary index (*slot*) of the word at each position.
2. Each block's words are hash-partitioned into shards. Every distinct word in the corpus is
   encoded once by its shard, which returns the token ids to each block that requested it.
3. The responses are joined back without shuffling the blocks, and the ids are assembled in order.

Each word is shuffled once per block, regardless of frequency. The words or ids for a block-shard
pair are packed into one compressed row, since one row each would cost more than the corpus itself.
"""

import os
from array import array
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from weirline.llm.batches import (
    split_batches,
    build_list_array,
    map_chunks,
    release_memory,
)
from weirline.llm.documents import sanitize_text
from weirline.llm.words import ASCII_WHITESPACE, Bytes
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize_bucketed

ship_with_tasks(__name__)

# This byte never occurs in valid UTF-8.
_WORD_DELIMITER = b"\xff"
_WORD_BATCH_SIZE = 2048
_BLOCK_SCHEMA = (
    "parts array<struct<doc_ids: array<long>, n_words: binary, slots: binary>>, "
    "words binary, n_distinct long"
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_PROBE_TEXT = "It's  one of the\n\n 12 tests,\tisn't it? "


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packed: bool = False,
    decode: bool = False,
    block_bytes: int = 32 << 20,
    shard_words: int = 500_000,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each input row.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. The ids match that library's output with
    ``add_special_tokens=False`` and no truncation or padding. Tokenizers whose tokens cross word
    boundaries are rejected. ``block_bytes`` and ``shard_words`` limit memory usage per task.

    If ``packed`` is set, ids are serialized as little-endian uint32, ready for a training file.
    If ``decode`` is set, the same tasks also add ``decoded``, as in :func:`decode_documents`.

    Null or empty text produces no ids, and a block grows to fit an oversized text. Duplicate rows
    and rows with a null or duplicate ``doc_id`` each get the ids for their own text. Empty input
    returns no rows, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = _load_word_tokenizer(tokenizer_file)
    tokenizer_json = sc.broadcast(tokenizer.to_str())
    piece_table = sc.broadcast(_build_piece_table(tokenizer)) if decode else None
    pretokenized = docs.select(
        F.col("doc_id").cast("long"), sanitize_text()
    ).mapInArrow(
        lambda batches: _split_blocks(batches, block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks = materialize_bucketed(
        pretokenized.withColumn("block", F.monotonically_increasing_id()),
        "block",
        "blocks",
    )
    n_lookups = blocks.agg(F.sum("n_distinct")).first()[0] or 0
    n_shards = max(sc.defaultParallelism, n_lookups // shard_words + 1)

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard_requests(requests, tokenizer_json.value)

    responses = (
        blocks.select("block", "words")
        .mapInArrow(
            lambda batches: _build_shard_requests(batches, n_shards),
            "block long, shard long, slot_steps binary, words binary",
        )
        .repartitionById(n_shards, F.col("shard").cast("int"))
        .mapInArrow(
            encode_requests, "block long, slot_steps binary, lengths binary, ids binary"
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("slot_steps", "lengths", "ids")).alias("answers"))
    )

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in chain.from_iterable(
            map(_assemble_token_ids, _iter_rows(batches))
        ):
            columns = {"doc_id": doc_ids, "ids": _serialize_ids(ids) if packed else ids}
            if decode:
                columns["decoded"] = _decode_ids(ids, *piece_table.value)
            yield pa.record_batch(columns)

    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}"
    return (
        blocks.drop("words", "n_distinct")
        .join(responses, "block", "left")
        .mapInArrow(
            assemble_documents, f"{schema}, decoded string" if decode else schema
        )
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column equivalent to ``decode(ids, skip_special_tokens=False)``.

    Each task looks up ids in a broadcast id-to-piece table, which preserves order and avoids a
    shuffle. The table's size depends only on the vocabulary, not on the corpus.

    Null or empty ``ids`` decode to an empty string; null and unknown ids are skipped. All rows and
    columns are preserved, except that an existing ``decoded`` column is replaced.
    """
    sc = encoded.sparkSession.sparkContext
    piece_table = sc.broadcast(_build_piece_table(Tokenizer.from_file(tokenizer_file)))
    return map_chunks(
        encoded.drop("decoded").withColumn("ids", F.col("ids").cast("array<int>")),
        "ids",
        lambda ids: (ids, _decode_ids(ids, *piece_table.value)),
        "ids array<int>, decoded string",
    )


def _load_word_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words, _ = _pretokenize(pa.array([_PROBE_TEXT]))
    full_text_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_PROBE_TEXT, *words.to_pylist())
    )
    if full_text_ids != list(chain(*per_word_ids)):
        raise ValueError(f"{path} does not encode a text word by word")
    return tokenizer


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including their leading whitespace, and the word count of each text.

    Splits only where ASCII whitespace follows a non-whitespace character. Case, accents,
    punctuation and special tokens are left to the tokenizer, so its own Unicode tables apply.
    """
    raw = Bytes.of(texts)
    is_space = raw.among(ASCII_WHITESPACE)
    is_boundary = is_space[1:] & ~is_space[:-1]
    data = np.frombuffer(raw.data, np.uint8)
    ends = np.flatnonzero(is_boundary)
    ends = ends[data[ends] >= 0x80]
    is_boundary[ends] = ~np.isin(
        data[ends - 1].astype(int) << 8 | data[ends], _UNICODE_SPACE_SUFFIXES
    )
    words, word_offsets = raw.cut(is_boundary)
    return words, np.diff(np.searchsorted(word_offsets, raw.bounds))


def _split_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    parts, n_bytes = [], 0
    for docs in split_batches(batches, "text"):
        words, n_words = _pretokenize(docs["text"])
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        parts.append((docs["doc_id"].to_pylist(), n_words, dict_encoded))
        if (n_bytes := n_bytes + docs.nbytes) >= block_bytes:
            yield _build_block(parts)
            parts, n_bytes = [], 0
    if parts:
        yield _build_block(parts)


def _build_block(
    parts: list[tuple[list, np.ndarray, pa.DictionaryArray]],
) -> pa.RecordBatch:
    """Combine document chunks into a single block row with a unified word dictionary."""
    release_memory()
    merged = pa.concat_arrays(
        [words.dictionary for *_, words in parts]
    ).dictionary_encode()
    distinct = merged.dictionary
    packed = []
    offset = 0
    for doc_ids, n_words, words in parts:
        slots = merged.indices.slice(offset).take(words.indices).to_numpy()
        packed.append((doc_ids, _compress_ints(n_words), _compress_ints(slots)))
        offset += len(words.dictionary)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(distinct)], distinct), _WORD_DELIMITER
    )
    part_type = pa.struct(
        {"doc_ids": pa.list_(pa.int64()), "n_words": "binary", "slots": "binary"}
    )
    return pa.record_batch(
        {
            "parts": pa.array([packed], pa.list_(part_type)),
            "words": [zstandard.compress(joined[0].as_py())],
            "n_distinct": [len(distinct)],
        }
    )


def _build_shard_requests(
    blocks: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(blocks):
        words = np.array(
            zstandard.decompress(block["words"]).split(_WORD_DELIMITER), object
        )
        shards = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64) % n_shards
        order = np.argsort(shards, kind="stable")
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": block["block"],
                    "shard": int(shards[slots[0]]),
                    "slot_steps": _compress_ints(np.diff(slots, prepend=0)),
                    "words": zstandard.compress(_WORD_DELIMITER.join(words[slots])),
                }
                for slots in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1)
            ]
        )


def _encode_shard_requests(
    requests: Iterator[pa.RecordBatch], tokenizer_json: str
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's requests, caching token ids so that each word is encoded only once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    cache: dict[bytes, bytes] = {}
    for request in _iter_rows(requests):
        words = zstandard.decompress(request["words"]).split(_WORD_DELIMITER)
        for uncached in batched(
            [word for word in words if word not in cache], _WORD_BATCH_SIZE
        ):
            texts = [word.decode() for word in uncached]
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            cache.update(
                zip(uncached, (array("i", enc.ids).tobytes() for enc in encodings))
            )
        ids = [cache[word] for word in words]
        yield pa.record_batch(
            {
                "block": [request["block"]],
                "slot_steps": [request["slot_steps"]],
                "lengths": [_compress_ints(np.fromiter(map(len, ids), np.int32) // 4)],
                "ids": [_compress_ints(np.frombuffer(b"".join(ids), np.int32))],
            }
        )


def _assemble_token_ids(block: dict) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield the document ids and their token ids for each chunk in a block."""
    responses = block["answers"]
    slots = np.concatenate(
        [_decompress_ints(part["slot_steps"]).cumsum() for part in responses]
    )
    lengths = np.concatenate([_decompress_ints(part["lengths"]) for part in responses])
    ids = np.concatenate([_decompress_ints(part["ids"]) for part in responses])
    by_slot = pa.ListArray.from_arrays(_lengths_to_offsets(lengths), ids).take(
        np.argsort(slots)
    )
    for part in block["parts"]:
        by_position = by_slot.take(_decompress_ints(part["slots"]))
        offsets = by_position.offsets.take(
            _lengths_to_offsets(_decompress_ints(part["n_words"]))
        )
        by_document = pa.ListArray.from_arrays(offsets, by_position.values)
        yield pa.array(part["doc_ids"], pa.int64()), by_document


def _serialize_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
    )


def _decode_ids(
    ids: pa.ListArray, piece_table: pa.RecordBatch, separator: bytes
) -> pa.Array:
    matches = pc.index_in(ids.flatten(), piece_table["id"])
    parent_indices = pc.list_parent_indices(ids).filter(matches.is_valid()).to_numpy()
    pieces = build_list_array(
        piece_table["piece"].take(matches.drop_null()), parent_indices, len(ids)
    )
    joined = pc.binary_join(pieces, separator).to_pylist()
    return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _build_piece_table(tokenizer: Tokenizer) -> tuple[pa.RecordBatch, bytes]:
    """Return a lookup table from ``id`` to decoded ``piece`` bytes, and the piece separator."""
    vocabulary = tokenizer.get_vocab()
    if tokenizer.decoder is None:
        pieces = [token.encode() for token in vocabulary]
        separator = b" "
    elif isinstance(tokenizer.decoder, decoders.ByteLevel):
        # Visible Latin-1 characters map to their own byte; U+0100 onwards map to the other bytes.
        remapped = [
            code for code in range(256) if code == 32 or not chr(code).isprintable()
        ]
        char_to_byte = {chr(code): code for code in range(256) if code not in remapped}
        char_to_byte |= {chr(256 + rank): code for rank, code in enumerate(remapped)}
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in vocabulary
        ]
        separator = b""
    else:
        raise ValueError(f"Pieces cannot be joined for the decoder {tokenizer.decoder}")
    ids = pa.array(vocabulary.values(), pa.int32())
    return pa.record_batch({"id": ids, "piece": pieces}), separator


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    release_memory()
    for batch in batches:
        for row_no in range(len(batch)):
            yield from batch.slice(row_no, 1).to_pylist()
    release_memory()


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, include_initial=True)


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, so zero high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<i4").ravel()
