"""Byte-level BPE encoding and decoding of text columns. Neither requires a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.batches import lengths_to_offsets, to_byte_buffer, to_int_list_array
from fondsmith.llm.frames import sanitize_text
from fondsmith.llm.vocabulary import Vocabulary
from fondsmith.llm.workers import prepare_workers, make_text_udf

_TOKENS_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
# Leave memory for downstream Python UDFs in the same task, each of which has its own process.
_REMEMBERED_WORDS = 200_000


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "tokens",
) -> DataFrame:
    """Tokenize each text into a struct of token `ids` and code point offsets `starts` and `ends`.

    If a character is split across tokens, each of them spans that character. Null or empty text
    yields no tokens, and long text is not truncated. All rows, including duplicates, and all
    other columns are preserved; an existing `output_col` is overwritten.
    """
    encode_udf = make_text_udf(
        docs.sparkSession, partial(_encode, vocabulary), _TOKENS_SCHEMA
    )
    return docs.withColumn(output_col, encode_udf(sanitize_text(text_col)))


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids into a struct of raw `bytes` and UTF-8 `text`.

    Bytes are concatenated before decoding, so characters split across tokens are restored. A
    character truncated at either end of the list becomes U+FFFD in `text` but stays in `bytes`,
    where it can be joined with the adjacent chunk. Null or unknown ids decode to U+FFFD, and a
    null list is treated as empty. Rows and other columns are preserved as in `encode_texts`.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return vocabulary.codec.decode(ids, offsets).cast(pa.binary())

    raw_bytes = decode_to_bytes(F.col(ids_col))
    text = F.make_valid_utf8(raw_bytes.cast("string"))
    return df.withColumn(
        output_col, F.struct(raw_bytes.alias("bytes"), text.alias("text"))
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    codec = vocabulary.codec
    codec.forget_beyond(_REMEMBERED_WORDS)
    ids, list_offsets = codec.encode(texts)
    data, text_offsets = to_byte_buffer(texts)
    # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a character.
    cumulative_chars = lengths_to_offsets(data >> 6 != 0b10)
    token_offsets = lengths_to_offsets(codec.token_lengths[ids])
    chars_before_text = np.repeat(
        cumulative_chars[text_offsets[:-1]], np.diff(list_offsets)
    )
    starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - chars_before_text
    ends = cumulative_chars[token_offsets[1:]] - chars_before_text
    columns = [
        to_int_list_array(values, list_offsets) for values in (ids, starts, ends)
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "starts", "ends"])
