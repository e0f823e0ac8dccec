"""BPE encoding with a lookup table of the corpus's distinct words, and decoding with a vocabulary table.

Spark splits the texts into words, and each distinct word is tokenized once. The lookup table has two parts.
A bounded number of the most frequent words are broadcast, so hot keys are never shuffled. All other words are
shuffled with their positions, and their token ids are joined back to the documents by position.

Lookups in the two broadcast tables process a document's whole array at a time. Exploding it into one row
per token and aggregating it again costs several times as much as all other steps combined.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ticketrail.errors import SettingError
from ticketrail.llm.frames import (
    column,
    columns_except,
    materialize_and_release_shuffle,
    share,
    sanitize_text,
    expand_struct,
)
from ticketrail.llm.words import lengths_to_offsets
from ticketrail.operators.joins import MAX_BROADCAST_ROWS

# Longer words are excluded from the broadcast table to bound its size in bytes.
MAX_COMMON_WORD_BYTES = 32
# Approximate number of words or ids per slice. Assembly uses smaller slices, as each word expands to several tokens.
_SLICE_LENGTH, _ASSEMBLED_WORDS = 2**20, 2**18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 10 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


class WordCodec:
    """Encodes and decodes exactly like the ``tokenizers`` file at ``path``, without adding or skipping special tokens.

    The tokenizer must either drop whitespace or, like byte-level BPE, start a new word at each space.
    Truncation and padding are disabled. The Arrow batch size limit is lowered unless the session already sets one,
    since ids and tokens take several times as much memory as their source words.
    """

    def __init__(
        self, spark: SparkSession, path: str, common_words: int = MAX_BROADCAST_ROWS
    ):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if not 0 <= common_words <= MAX_BROADCAST_ROWS:
            raise SettingError(
                f"At most {MAX_BROADCAST_ROWS:,} common words can be broadcast"
            )
        self._drops_spaces = self._ids("to  \nbe") == self._ids("to") + self._ids("be")
        if not self._drops_spaces and self._ids("to be") != self._ids("to") + self._ids(
            " be"
        ):
            raise SettingError(f"The tokenizer in {path} does not encode word by word")
        spark.conf.set(
            _BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or _BATCH_BYTES
        )
        self._spark = spark
        self._common_words = common_words
        self._definition = share(spark, self._tokenizer.to_str())
        # The word table stores ids in two bytes where possible. The dtype's maximum is the end-of-word sentinel.
        self._id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values()) + 1
        )

    def encode(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        *,
        decoded: bool = False,
    ) -> DataFrame:
        """Replace ``text`` with token ``ids`` and ``packed_ids``, the same ids as little-endian 32-bit integers.

        Null or empty text produces no ids. Keys may be null or duplicated. Set ``decoded`` to also add the output
        of :meth:`decode` without starting a second Python worker per task.
        """
        output_ddl = "ids array<int>, packed_ids binary" + (
            ", decoded string" if decoded else ""
        )
        doc_words = docs.select(
            F.struct(
                *columns_except(docs, text, *StructType.fromDDL(output_ddl).names)
            ).alias("row"),
            column(key).alias("id"),
            F.xxhash64(sanitize_text(text)).alias("hash"),
            self._words(sanitize_text(text)).alias("words"),
        )
        common_words, common_ids = (
            share(self._spark, array.combine_chunks())
            for array in self._common_table(doc_words)
        )
        rare_ids = self._rare_ids(
            _explode_rare_words(doc_words.drop("row"), common_words)
        ).toDF("rare_id", "rare_hash", "rare")
        joined = _with_common_word_indices(doc_words, common_words).join(
            rare_ids, F.expr("id <=> rare_id AND hash = rare_hash"), "left"
        )
        assemble = partial(
            _assemble_token_ids, common_ids=common_ids, id_type=self._id_type
        )
        decode = self._decoder() if decoded else None

        def build_outputs(batch: pa.RecordBatch) -> list[pa.Array]:
            ids, packed_ids = assemble(batch)
            return [ids, packed_ids, decode(ids)] if decoded else [ids, packed_ids]

        input_cols = ["length", "entries", "rare"]
        encoded = _map_slices(
            joined.select("row", *input_cols),
            input_cols,
            build_outputs,
            output_ddl,
            _ASSEMBLED_WORDS,
        )
        return encoded.select("row.*", *encoded.columns[1:])

    def decode(self, encoded: DataFrame, ids: str = "ids") -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column. Null and unknown ids are skipped; a row without ids yields ''."""
        decode = self._decoder()

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    decode(id_lists[row_slice])
                    for row_slice in _slice_by_length(id_lists)
                ]
            )

        return expand_struct(
            encoded,
            F.struct(decode_ids(column(ids).cast("array<int>")).alias("decoded")),
        )

    def _decoder(self) -> Callable[[pa.ListArray], pa.Array]:
        """Return a function that decodes lists of token ids to text using a broadcast vocabulary table."""
        vocabulary = self._tokenizer.get_vocab()
        decoder = self._tokenizer.decoder
        vocab_ids = pa.array(vocabulary.values(), pa.int32())
        vocab_table = share(
            self._spark, pa.table({"id": vocab_ids, "piece": list(vocabulary)})
        )

        def decode_batch(ids: pa.ListArray) -> pa.Array:
            tokens = (
                vocab_table.value["piece"]
                .take(pc.index_in(ids.flatten(), vocab_table.value["id"]))
                .combine_chunks()
            )
            valid_offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[lengths_to_offsets(_get_lengths(ids))]
            token_lists = pa.LargeListArray.from_arrays(
                valid_offsets, tokens.drop_null()
            )
            return (
                pa.array(map(decoder.decode, token_lists.to_pylist()))
                if decoder
                else pc.binary_join(token_lists, " ")
            )

        return decode_batch

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _words(self, text: Column) -> Column:
        """Split ``text`` into words, only at boundaries that no token can span."""
        if self._drops_spaces:
            return F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
        return F.split(text, "(?<=[!-~])(?= )")

    def _common_table(self, doc_words: DataFrame) -> list[pa.ChunkedArray]:
        """Return the most common words and their packed ids, in descending order of frequency."""
        words = doc_words.select(F.explode("words").alias("word"))
        word_counts = (
            words.where(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
            .groupBy("word")
            .count()
        )
        repeated_words = materialize_and_release_shuffle(word_counts.where("count > 1"))
        # Bucket the counts on a log scale, 16 buckets per doubling, which gives at most about a thousand buckets.
        frequency_bucket = F.floor(16 * F.log2("count")).alias("level")
        remaining_capacity = self._common_words
        cutoff_bucket = 0
        for bucket, bucket_size in sorted(
            repeated_words.groupBy(frequency_bucket).count().collect(), reverse=True
        ):
            remaining_capacity -= bucket_size
            if remaining_capacity < 0:
                cutoff_bucket = bucket
                break
        common_table = self._encoded(
            repeated_words.where(frequency_bucket > cutoff_bucket).withColumn(
                "entry", F.col("word")
            )
        ).toArrow()
        return (
            common_table.sort_by([("count", "descending")])
            .select(["entry", "word_ids"])
            .columns
        )

    def _rare_ids(self, rare_words: DataFrame) -> DataFrame:
        """Encode ``rare_words`` and concatenate their packed ids in position order per ``id`` and text ``hash``."""
        encoded = self._encoded(
            rare_words.hint("rebalance", "word").sortWithinPartitions("word")
        )
        # Concatenating the packed ids as strings preserves their raw bytes.
        sorted_ids = F.sort_array(
            F.collect_set(
                F.struct("position", F.col("word_ids").cast("string").alias("ids"))
            )
        )
        return materialize_and_release_shuffle(
            encoded.groupBy("id", "hash").agg(
                F.array_join(sorted_ids["ids"], "").cast("binary")
            )
        )

    def _encoded(self, words: DataFrame) -> DataFrame:
        """Replace each ``word`` with its packed ``word_ids``. Consecutive duplicates are encoded only once."""
        tokenizer_json = self._definition
        id_type = self._id_type

        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer, sentinel, cache = (
                Tokenizer.from_str(tokenizer_json.value),
                np.iinfo(id_type).max,
                {},
            )
            for batch in batches:
                dict_encoded = batch["word"].dictionary_encode()
                distinct_words = dict_encoded.dictionary.to_pylist()
                cache = {word: cache.get(word) for word in distinct_words}
                uncached = [word for word, ids in cache.items() if ids is None]
                cache.update(
                    zip(
                        uncached,
                        (
                            encoding.ids
                            for encoding in tokenizer.encode_batch_fast(
                                uncached, add_special_tokens=False
                            )
                        ),
                    )
                )
                packed_ids = np.array(
                    [
                        token_id
                        for ids in cache.values()
                        for token_id in (*ids, sentinel)
                    ],
                    id_type,
                )
                yield batch.drop_columns("word").append_column(
                    "word_ids",
                    _split_packed_by_word(packed_ids).take(dict_encoded.indices),
                )

        schema = StructType(
            [*words.drop("word").schema, *StructType.fromDDL("word_ids binary")]
        )
        return words.mapInArrow(encode_words, schema)


def _explode_rare_words(doc_words: DataFrame, common_words: Broadcast) -> DataFrame:
    """Return one row per ``word`` not in ``common_words``, with its ``position`` among the document's rare words."""

    def anti_join(batch: pa.RecordBatch) -> list[pa.Array]:
        words = batch["words"].flatten()
        rare_indices = np.flatnonzero(
            ~pc.is_in(words, common_words.value).to_numpy(zero_copy_only=False)
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(
                    rare_indices, lengths_to_offsets(_get_lengths(batch["words"]))
                ),
                words.take(rare_indices),
            )
        ]

    rare_word_lists = _map_slices(doc_words, ["words"], anti_join, "rare array<string>")
    return rare_word_lists.select(
        "*", F.posexplode("rare").alias("position", "word")
    ).drop("rare")


def _with_common_word_indices(
    doc_words: DataFrame, common_words: Broadcast
) -> DataFrame:
    """Replace ``words`` with their count (``length``) and their indices in ``common_words`` (``entries``).

    Rare words get index -1. The compressed indices take less than half the space of the text.
    """

    def lookup_indices(batch: pa.RecordBatch) -> list[pa.Array]:
        indices = (
            pc.index_in(batch["words"].flatten(), common_words.value)
            .fill_null(-1)
            .to_numpy()
        )
        lengths = _get_lengths(batch["words"])
        compressor = zstandard.ZstdCompressor(1)
        return [
            lengths,
            [
                compressor.compress(indices[start:stop])
                for start, stop in pairwise(lengths_to_offsets(lengths))
            ],
        ]

    return _map_slices(
        doc_words, ["words"], lookup_indices, "length long, entries binary"
    )


def _assemble_token_ids(
    batch: pa.RecordBatch, common_ids: Broadcast, id_type: np.dtype
) -> tuple[pa.Array, pa.Array]:
    """Merge the token ids of each row's common and rare words in word order, and return them as lists and packed."""
    decompress = zstandard.ZstdDecompressor().decompress
    indices = np.frombuffer(
        b"".join(map(decompress, batch["entries"].to_pylist())), np.int32
    )
    rare_ids = _split_packed_by_word(
        np.frombuffer(b"".join(batch["rare"].drop_null().to_pylist()), id_type)
    )
    is_rare = indices < 0
    lookup_table = pa.concat_arrays([common_ids.value, rare_ids])
    encoded_words = lookup_table.take(
        np.where(is_rare, len(common_ids.value) + np.cumsum(is_rare) - 1, indices)
    )
    word_offsets = (
        np.frombuffer(encoded_words.buffers()[1], np.int32, len(encoded_words) + 1)
        // id_type.itemsize
    )
    packed_ids = np.frombuffer(encoded_words.buffers()[2], id_type, word_offsets[-1])
    ids = packed_ids[packed_ids != np.iinfo(id_type).max].astype("<i4")
    row_bounds = lengths_to_offsets(batch["length"])
    offsets = word_offsets[row_bounds] - row_bounds
    return pa.ListArray.from_arrays(offsets, ids), _to_binary_array(ids, offsets)


def _map_slices(
    df: DataFrame,
    input_cols: list[str],
    func: Callable[..., list],
    output_ddl: str,
    slice_length: int = _SLICE_LENGTH,
) -> DataFrame:
    """Replace ``input_cols`` with the output of ``func``, applied to slices sized by the first input column."""
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_length(batch[input_cols[0]], slice_length):
                result = batch[row_slice].drop_columns(input_cols)
                for field, values in zip(arrow_schema, func(batch[row_slice])):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        map_slices, StructType([*df.drop(*input_cols).schema, *output_schema])
    )


def _slice_by_length(
    values: pa.Array, slice_length: int = _SLICE_LENGTH
) -> list[slice]:
    """Return slices of consecutive rows whose lengths (see :func:`_get_lengths`) sum to about ``slice_length``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(_get_lengths(values)) // slice_length)) + 1
    )
    return [
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(values)])
    ]


def _get_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list, or ``values`` themselves if they are integers. Nulls count as 0."""
    return (
        (values if pa.types.is_integer(values.type) else values.value_lengths())
        .fill_null(0)
        .to_numpy()
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of ``values`` as an Arrow binary array, split at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_packed_by_word(packed_ids: np.ndarray) -> pa.Array:
    """Split ``packed_ids`` after each end-of-word sentinel, giving one binary value per word."""
    return _to_binary_array(
        packed_ids,
        np.append(0, np.flatnonzero(packed_ids == np.iinfo(packed_ids.dtype).max) + 1),
    )
