"""SentencePiece encoding (with seeded BPE dropout) and decoding as Spark columns. Neither requires a shuffle.

Which merges are dropped depends only on the seed, the ``doc_id`` and the position in the text. Task retries therefore
produce the same ids, a new seed produces a new segmentation for another epoch, and all decode to the same text.

Null text yields null token ids, and empty text an empty array. Texts are not truncated. A null ``doc_id`` is treated
like any other, and duplicate rows get the same token ids. Output columns overwrite input columns of the same name.
"""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from chargelake.llm.batches import map_texts
from chargelake.llm.piece_codec import PieceCodec

DROPOUT = 0.1
DEFAULT_MODEL = "piece_bpe_32k.model"


def load_codec(model_path: str | None = None) -> PieceCodec:
    """Load a model from the driver's local filesystem. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return PieceCodec(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


def encode(
    docs: DataFrame, codec: PieceCodec, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Add ``token_ids`` and a ``lossless`` flag that is true when the ids decode to the original text.

    ``dropout`` is the fraction of merges to skip: 0 gives the standard segmentation and 1 gives single characters.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_and_verify(texts: pa.Array, dropout_keys: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts, dropout_keys, dropout)
        lossless = pc.equal(codec.decode(token_ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [token_ids, lossless], ["token_ids", "lossless"]
        )

    dropout_key = xxhash64(lit(seed), "doc_id")
    encoded = map_texts(
        encode_and_verify,
        "struct<token_ids: array<int>, lossless: boolean>",
        col("text"),
        dropout_key,
    )
    return docs.withColumns(
        {"token_ids": encoded["token_ids"], "lossless": encoded["lossless"]}
    )


def decode(encoded_docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. Unknown ids and invalid byte sequences decode to U+FFFD."""
    return encoded_docs.withColumn(
        "text", map_texts(codec.decode, "string", col("token_ids"))
    )
