"""Number of tokens of every document, without keeping the tokens.

Arrow tasks encode texts in batches of similar size in bytes and return only
lengths. Long texts are cut at boundaries that no piece crosses, so a count is
exact however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.batching import by_bytes
from ledgerloom.llm.piece_coding import read_model
from ledgerloom.llm.sentencepiece_model import parse_model
from ledgerloom.llm.words_apart import PartTable
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

CONTEXT_TOKENS = 4096


def count_tokens(
    docs: DataFrame, model_bytes: bytes, keep: list[str], text: str = "text", context: int = CONTEXT_TOKENS
) -> DataFrame:
    """``keep`` columns, then ``n_bytes``, ``n_tokens`` and ``over_limit``, a row for each text.

    Counts are those of SentencePiece for the whole text without begin and end
    tokens. A null text counts as empty: no bytes, no tokens.
    """
    counted = "n_bytes bigint, n_tokens bigint, over_limit boolean"
    kept = docs.select(*keep, F.coalesce(F.col(text), F.lit("")))
    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(counted).fields)
    if len(set(schema.names)) < len(schema.names):
        raise ValueError(f"columns would be overwritten: {schema.names}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model_bytes)
        table = PartTable(parse_model(model_bytes), lambda parts: list(map(len, library.encode(parts, num_threads=1))))
        for batch in batches:
            texts = batch.column(len(keep))
            counts: list[int] = []
            for _, part in by_bytes(texts):
                counts += [sum(map(table.known.__getitem__, parts)) for parts in table.look_up(part)]
            tokens = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(keep)], pc.binary_length(texts).cast(pa.int64()), tokens,
                    pc.greater(tokens, context),
                ],
                names=schema.names,
            )

    return kept.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context window."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_model(), ["doc_id"])


ship_by_value(__name__)
