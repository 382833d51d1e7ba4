"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read once on the driver and rebuilt as a ``tokenizers``
pipeline: normaliser, space marker, pieces with their scores, byte fallback
and decoder. Tasks take whole texts in batches of similar size in bytes, and
the library spreads the encoding of a batch over its threads. Each text is
checked twice: its ids must be those that SentencePiece itself gives
(``parity``), and decoding them must give the text back (``round_trip``).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.batching import by_bytes, release_memory, use_few_threads, use_small_batches
from ledgerloom.llm.sentencepiece_model import BPE, MARKER, NORMAL, USER_DEFINED, PieceModel, parse_model
from ledgerloom.llm.words_apart import PartTable
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

MODEL_FILE = "piece_bpe_32k.model"
WORDS_A_LINE = 256
CODED = "ids array<int>, n_tokens bigint, round_trip boolean, parity boolean"


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    usable = {text: score for text, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    found = []
    for text, score in usable.items():
        found += [
            (-score, i, text[:i], text[i:]) for i in range(1, len(text)) if text[:i] in usable and text[i:] in usable
        ]
    return [(left, right) for _, _, left, right in sorted(found)]


def build_tokenizer(model: PieceModel):
    """The ``tokenizers.Tokenizer`` that does what the SentencePiece model does."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    texts = [text for text, _, _ in model.pieces]
    if model.kind == BPE:
        core = models.BPE(
            {text: i for i, text in enumerate(texts)}, _merges(model), unk_token=texts[model.unknown_id],
            fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    else:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], model.unknown_id, model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if model.words_are_independent:
        # Words then repeat, and the library's word cache finds them again.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+$"), "isolated")
    decoding = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(decoding + [decoders.Strip(" ", 1, 0)] * model.add_dummy_prefix)
    return tokenizer


def tokenizer_json(model_bytes: bytes) -> str:
    return build_tokenizer(parse_model(model_bytes)).to_str()


class PieceCoder:
    """Encodes texts inside a task and checks the ids against SentencePiece itself."""

    def __init__(self, settings: str, model_bytes: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(settings)
        self.reference = SentencePieceProcessor(model_proto=model_bytes)
        self.numbers = list(range(self.tokenizer.get_vocab_size()))  # one object for each id, shared by all parts
        self.table = PartTable(parse_model(model_bytes), self.encode_parts, most_parts=150_000)
        self.unlike: set[str] = set()  # parts with other ids than SentencePiece gives
        self.changed: set[str] = set()  # parts that decoding does not give back

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part, with both checks made on the way.

        Words are encoded many to a line, which costs the library far less
        than one by one. Where a line's ids equal those that SentencePiece
        gives for its words, the words' lengths say where to cut it; the words
        of any other line are encoded one by one.
        """
        expected = self.reference.encode(parts, num_threads=1)
        width = WORDS_A_LINE if self.table.separable else 1
        starts = range(0, len(parts), width)
        lines = self.ids_of([" ".join(parts[i : i + width]) for i in starts])
        ids = expected
        for i, line in zip(starts, lines):
            if line != list(chain.from_iterable(expected[i : i + width])):
                ids[i : i + width] = self.ids_of(parts[i : i + width])
                again = self.reference.encode(parts[i : i + width], num_threads=1)
                self.unlike.update(p for p, x, y in zip(parts[i : i + width], ids[i : i + width], again) if x != y)
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        self.changed.update(p for p, text in zip(parts, back) if p != text)
        return [[self.numbers[i] for i in x] for x in ids]

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool], list[bool]]:
        """Ids of each text, whether decoding gives it back, and whether SentencePiece agrees."""
        split = self.table.look_up(texts)
        ids = [list(chain.from_iterable(map(self.table.known.__getitem__, parts))) for parts in split]
        return ids, *([not odd or odd.isdisjoint(x) for x in split] for odd in (self.changed, self.unlike))


def encode_texts(docs: DataFrame, model_bytes: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns, then ``ids``, ``n_tokens``, ``round_trip`` and ``parity``, a row for each text.

    A null or empty text has no ids. ``round_trip`` is false only for texts
    that the model cannot give back, such as those holding the space marker
    itself.
    """
    clash = {"ids", "n_tokens", "round_trip", "parity"} & set(keep)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    use_small_batches(docs.sparkSession)
    settings = tokenizer_json(model_bytes)
    kept = docs.select(*keep, F.coalesce(F.col(text), F.lit("")))
    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(CODED).fields)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_few_threads()
        coder = PieceCoder(settings, model_bytes)
        for batch in batches:
            for start, texts in by_bytes(batch.column(len(keep))):
                ids, same, alike = coder.encode(texts)
                columns = [batch.column(i).slice(start, len(texts)) for i in range(len(keep))]
                columns += [
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(map(len, ids), pa.int64()),
                    pa.array(same, pa.bool_()),
                    pa.array(alike, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        del coder
        release_memory()

    return kept.mapInArrow(encode, schema)


def decode_ids(coded: DataFrame, model_bytes: bytes, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text that each id list stands for; null ids give null."""
    settings = tokenizer_json(model_bytes)

    @F.pandas_udf("string")
    def decode(column):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(settings)
        there = column.notna()
        column.loc[there] = tokenizer.decode_batch([list(x) for x in column[there]], skip_special_tokens=False)
        return column

    return coded.withColumn(into, decode(F.col(ids)))


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the 32k model in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document's whole text, with both checks."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_model(), ["doc_id"])


ship_by_value(__name__)
