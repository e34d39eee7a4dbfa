"""Linear-time byte-level BPE, using dynamic programming over the prefixes of a text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoding the pair's bytes in isolation yields the same two tokens. The encoding of a prefix is
therefore the encoding of a shorter prefix plus one token, and exactly one of the tokens ending at
that position is compatible with its predecessor. An Aho-Corasick automaton enumerates the tokens
ending at each byte.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from pairstats.llm.arrays import lengths_to_offsets, to_list
from pairstats.llm.documents import map_texts, read_input
from pairstats.llm.pretokens import character_classes, pretokenize
from pairstats.operators.skew import repartition_for_compute

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_NUM_BYTE_TOKENS = 256
_PIECE_CACHE_BYTES = 6 << 20
_PAIR_CACHE_SIZE = 1 << 16


def _build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in tokenizer files."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(_NUM_BYTE_TOKENS + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(_NUM_BYTE_TOKENS)
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's vocabulary, indexed by *rank*: the 256 bytes, then the merges in merge order.

    ``spellings`` holds each token's bytes, ``parts`` the ranks of each merge's left and right
    tokens, and ``ids`` the token id that the tokenizer file assigns to each rank.
    """

    spellings: list[bytes]
    parts: list[tuple[int, int]]
    ids: list[int]
    special_ids: dict[str, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a Hugging Face ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ranks = {token: byte for byte, token in enumerate(_build_byte_alphabet())}
        token_bytes = [bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)]
        merge_pairs = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"{path}: each merge must make a new token of two earlier ones"
                )
            ranks[left + right] = len(token_bytes)
            merge_pairs.append((ranks[left], ranks[right]))
            token_bytes.append(token_bytes[ranks[left]] + token_bytes[ranks[right]])
        ids = [config["model"]["vocab"][token] for token in ranks]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(token_bytes, merge_pairs, ids, special_ids, character_classes())

    def spellings_by_id(self) -> pa.Array:
        """Return token bytes indexed by id; unused ids and a trailing sentinel id are empty."""
        id_to_bytes = dict(zip(self.ids, self.spellings))
        id_to_bytes |= {id_: token.encode() for token, id_ in self.special_ids.items()}
        return pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )


def _make_piece_encoder(vocabulary: Vocabulary) -> Callable[[bytes], list[int]]:
    """Build a function that encodes the bytes of one pre-tokenized piece to token ids."""
    merge_pairs = vocabulary.parts
    ids = vocabulary.ids
    token_lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
    merge_ranks = {
        pair: _NUM_BYTE_TOKENS + index for index, pair in enumerate(merge_pairs)
    }
    special_ids = {token.encode(): id_ for token, id_ in vocabulary.special_ids.items()}
    no_merge_rank = len(token_lengths)
    automaton = ahocorasick.Automaton()
    for rank, token_bytes in enumerate(vocabulary.spellings):
        automaton.add_word(token_bytes.decode("latin-1"), rank)
    automaton.make_automaton()

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_compatible(left: int, right: int) -> bool:
        # Undo the merges at the token boundary in reverse order. The pair is incompatible if a
        # merge across the boundary would have been applied earlier.
        rank_limit = no_merge_rank
        while merge_ranks.get((left, right), no_merge_rank) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit = left
                left = merge_pairs[left - _NUM_BYTE_TOKENS][1]
            else:
                # Ties go to the leftmost merge, so an equal rank counts as earlier here.
                rank_limit = right + 1
                right = merge_pairs[right - _NUM_BYTE_TOKENS][0]
        return False

    def encode_piece(piece: bytes) -> list[int]:
        if piece in special_ids:
            return [special_ids[piece]]
        last_tokens, position = [], -1
        for end, token in automaton.iter(piece.decode("latin-1")):
            if end > position:
                prev_end = end - token_lengths[token]
                if prev_end < 0 or is_compatible(last_tokens[prev_end], token):
                    last_tokens.append(token)
                    position = end
        reversed_ids = []
        while position >= 0:
            reversed_ids.append(ids[last_tokens[position]])
            position -= token_lengths[last_tokens[position]]
        return reversed_ids[::-1]

    return encode_piece


def make_text_encoder(vocabulary: Vocabulary) -> Callable[[list[str]], pa.ListArray]:
    """Build a function that encodes texts to token ids, with a bounded cache of encoded pieces."""
    encode_piece = _make_piece_encoder(vocabulary)
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_token_re = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )
    empty_cache = cached_pieces, cached_ids = pa.array([], pa.large_binary()), pa.array(
        [], pa.list_(pa.int32())
    )

    def encode_texts(texts: list[str]) -> pa.ListArray:
        nonlocal cached_pieces, cached_ids
        segments_by_text = [special_token_re.split(text) for text in texts]
        segments = [
            segment for text_segments in segments_by_text for segment in text_segments
        ]
        is_special = np.array(
            [segment in vocabulary.special_ids for segment in segments]
        )
        pieces, segment_offsets = pretokenize(segments, is_special, vocabulary.classes)

        dict_encoded = pc.dictionary_encode(pa.concat_arrays([cached_pieces, pieces]))
        new_ids = map(
            encode_piece, to_list(dict_encoded.dictionary[len(cached_pieces) :])
        )
        all_ids = pa.concat_arrays([cached_ids, pa.array(new_ids, cached_ids.type)])
        ids_by_piece = all_ids.take(dict_encoded.indices[len(cached_pieces) :])
        is_cache_full = dict_encoded.dictionary.nbytes > _PIECE_CACHE_BYTES
        cached_pieces, cached_ids = (
            empty_cache if is_cache_full else (dict_encoded.dictionary, all_ids)
        )

        offsets = ids_by_piece.offsets.take(
            segment_offsets[lengths_to_offsets(list(map(len, segments_by_text)))]
        )
        return pa.ListArray.from_arrays(offsets, ids_by_piece.values)

    return encode_texts


def _decode(id_lists: pa.Array, id_to_bytes: pa.Array) -> pa.Array:
    unknown_id = len(id_to_bytes) - 1
    flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = id_to_bytes.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
    joined = to_list(pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())))
    return pa.array(
        [data and data.decode(errors="replace") for data in joined], pa.string()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add an ``ids`` column of token ids that exactly match the ``tokenizers`` library's output.

    Special tokens that appear in a text map to their ids; none are inserted. Null and empty texts
    yield no ids. Rows are encoded independently, without deduplication or a shuffle. Long texts are
    not truncated, empty input gives empty output, and existing columns with the same name as an
    output column are overwritten.

    ``round_trip`` also decodes the ids into a ``decoded`` column, avoiding the second Python worker
    that :func:`decoded` would need.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        encode_texts = make_text_encoder(local_vocab)
        id_to_bytes = local_vocab.spellings_by_id()
        for texts in batches:
            columns = {"ids": encode_texts(to_list(texts))}
            if round_trip:
                columns["decoded"] = _decode(columns["ids"], id_to_bytes)
            yield pa.record_batch(columns).to_struct_array()

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs, encode_batches, schema)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text, keeping special tokens. Null arrays give null.

    Unknown and null ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    id_to_bytes = vocabulary.spellings_by_id()

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, id_to_bytes)

    return arrow_udf(decode, "string")(ids)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    # Encoding costs far more than a shuffle, so repartition first if there are too few partitions.
    if docs.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        docs = repartition_for_compute(docs, "doc_id")
    return encode(docs, Vocabulary.load(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
