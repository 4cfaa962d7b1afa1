"""Exact token counting that skips BPE merges for words known to encode to a single token."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import bounded_slices, list_lengths, segment_sums, text_slices
from cuadre.llm.corpus import text_or_empty
from cuadre.llm.vocabularies import (
    ByteLevelVocabulary,
    PieceVocabulary,
    WordEncoder,
    load_vocabulary,
)
from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_WORDS_AT_ONCE = 1 << 22
_MERGED_BYTES_AT_ONCE = 1 << 19


def count_tokens(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row. Both counts are 0 for empty text.

    ``tokenizer`` is a SentencePiece ``.model`` or a byte-level BPE ``.json`` file. Counts match the tokenizer's
    own library, excluding BOS and EOS tokens. No shuffle is required.
    """
    vocabulary = load_vocabulary(tokenizer)
    broadcast_words = docs.sparkSession.sparkContext.broadcast(
        pa.array(find_single_token_words(vocabulary), pa.string())
    )

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()
        for words in batches:
            chunks = bounded_slices(list_lengths(words), _WORDS_AT_ONCE)
            yield pa.array(
                np.concatenate(
                    [
                        _count_tokens_per_text(
                            words[chunk], broadcast_words.value, encode
                        )
                        for chunk in chunks
                    ]
                )
            )

    return docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(vocabulary.words(F.col("text"))).alias("n_tokens"),
    )


def find_single_token_words(
    vocabulary: ByteLevelVocabulary | PieceVocabulary,
) -> list[str]:
    """Return the vocabulary strings that, encoded individually, produce only their own token id.

    Vocabulary membership is not enough: the merge order can make a token unreachable from its own text.
    """
    strings = vocabulary.strings()
    encoded = vocabulary.encoder()(list(strings.values()))
    return [
        string
        for (token_id, string), ids in zip(strings.items(), encoded)
        if ids == [token_id]
    ]


def _count_tokens_per_text(
    words: pa.ListArray, single_token_words: pa.Array, encode: WordEncoder
) -> np.ndarray:
    dict_encoded = words.flatten().dictionary_encode()
    token_counts = np.ones(len(dict_encoded.dictionary), np.int32)
    unmatched_indices = np.flatnonzero(
        ~pc.is_in(dict_encoded.dictionary, single_token_words).to_numpy(
            zero_copy_only=False
        )
    )
    words_to_encode = dict_encoded.dictionary.take(unmatched_indices)
    for chunk in text_slices(words_to_encode, _MERGED_BYTES_AT_ONCE):
        token_counts[unmatched_indices[chunk]] = [
            len(ids) for ids in encode(words_to_encode[chunk].to_pylist())
        ]
    return segment_sums(
        token_counts[dict_encoded.indices.to_numpy()], list_lengths(words)
    )
