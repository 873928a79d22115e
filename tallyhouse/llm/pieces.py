"""Encode and decode documents with a SentencePiece model (see `transducer`)."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import Columns, map_batches
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.transducer import PieceTransducer


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row, returning its `doc_id`, `token_ids`, `n_tokens` and a `round_trips` flag.

    No BOS or EOS token is added. A null or empty text has no tokens and round-trips. A text does
    not round-trip if the model's normaliser alters it or if it contains U+2581, which decodes as a
    space. Rows are encoded independently and in full, so null and duplicate ids pass through.
    """
    tokenizer = _broadcast_model(docs, model_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = tokenizer.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": token_ids,
            "n_tokens": pc.list_value_length(token_ids),
            "round_trips": pc.equal(
                batch["text"], pa.array(tokenizer.value.decode(token_ids))
            ),
        }

    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trips boolean"
    return map_batches(select_texts(docs), encode_batch, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `token_ids`, returning its `doc_id` and `text`.

    A null list decodes to an empty string. Control ids produce no output, and a null or
    out-of-vocabulary id decodes to the model's placeholder for an unknown piece.
    """
    tokenizer = _broadcast_model(encoded, model_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": tokenizer.value.decode(batch["token_ids"]),
        }

    doc_tokens = encoded.select(col("doc_id").cast("bigint"), "token_ids")
    return map_batches(doc_tokens, decode_batch, "doc_id bigint, text string")


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    tokenizer = PieceTransducer(Path(model_path).read_bytes())
    return df.sparkSession.sparkContext.broadcast(tokenizer)
