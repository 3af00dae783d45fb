"""Column expressions for tokenization, detokenization and token generation.

These expressions run Python UDFs on the executors. The UDFs process Arrow batches in slices, and
each worker process builds its tokenizer only once.
"""

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tuneprep.models.sampling import NextTokenModel, generate_token_ids
from tuneprep.models.vocabulary import Vocabulary

_IDS_TYPE = ArrayType(IntegerType())
_ARROW_IDS_TYPE = pa.list_(pa.int32())
# Approximate bytes or token ids per slice. Bounds memory, as rows are far larger as Python objects.
_SLICE_SIZE = 2**18


def encode(
    text: Column | str, vocabulary: Vocabulary, parse_special: bool = True
) -> Column:
    """Encode the full text as token ids without adding special tokens. Null input returns null.

    With ``parse_special=False``, the EOS token is treated as plain text, so user input cannot
    inject its id.
    """

    @F.arrow_udf(_IDS_TYPE)
    def encode_text(texts: pa.Array) -> pa.Array:
        return _map_texts(
            lambda batch: vocabulary.encode(batch, parse_special),
            texts,
            _ARROW_IDS_TYPE,
        )

    return encode_text(F.make_valid_utf8(text))


def token_count(
    text: Column | str, vocabulary: Vocabulary, parse_special: bool = True
) -> Column:
    """Compute ``size(encode(text))`` without retaining the ids or sending them to the JVM."""

    @F.arrow_udf(IntegerType())
    def count_ids(texts: pa.Array) -> pa.Array:
        return _map_texts(
            lambda batch: vocabulary.count(batch, parse_special), texts, pa.int32()
        )

    return count_ids(F.make_valid_utf8(text))


def decode(
    ids: Column | str, vocabulary: Vocabulary, skip_special: bool = True
) -> Column:
    """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""

    def decode_slice(sequences: pa.Array) -> pa.Array:
        texts = vocabulary.decode(
            sequences.to_numpy(zero_copy_only=False), skip_special
        )
        return pa.array(texts, pa.string())

    @F.arrow_udf(StringType())
    def decode_ids(sequences: pa.Array) -> pa.Array:
        return _apply_in_slices(decode_slice, sequences, sequences.value_lengths())

    return decode_ids(ids)


def generate_continuation(
    ids: Column,
    models: Mapping[str, NextTokenModel],
    model_name: Column,
    temperature: Column,
    seed: Column,
    max_new_tokens: int,
) -> Column:
    """Generate the token ids that follow ``ids``, using each row's model, temperature and seed.

    Return null if ``ids`` is null, or an empty array if the row's model is not in ``models``.
    """

    @F.arrow_udf(_IDS_TYPE)
    def generate_ids(
        prompts: pa.Array,
        model_names: pa.Array,
        temperatures: pa.Array,
        seeds: pa.Array,
    ) -> pa.Array:
        sequences = prompts.to_numpy(zero_copy_only=False)
        results = [None if sequence is None else [] for sequence in sequences]
        for name, model in models.items():
            mask = pc.and_(prompts.is_valid(), pc.equal(model_names, name)).fill_null(
                False
            )
            indices = np.flatnonzero(mask)
            generated = generate_token_ids(
                model,
                sequences[indices],
                temperatures.take(indices).to_numpy(),
                seeds.take(indices).to_numpy(),
                max_new_tokens,
            )
            for index, new_ids in zip(indices, generated, strict=True):
                results[index] = new_ids
        return pa.array(results, _ARROW_IDS_TYPE)

    return generate_ids(ids, model_name, temperature, seed)


def ids_after_prompt(input_ids: Column | str, output_ids: Column | str) -> Column:
    """Return the generated ids by dropping the first ``size(input_ids)`` ids from the output."""
    return F.slice(output_ids, F.array_size(input_ids) + 1, F.array_size(output_ids))


def ids_before(ids: Column, stop_id: Column) -> Column:
    """Return the ids before the first ``stop_id``, or all ids if it is null or not found."""
    stop_position = F.array_position(ids, stop_id.cast("int")).cast("int")
    return F.when(stop_position > 0, F.slice(ids, 1, stop_position - 1)).otherwise(ids)


def shared_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common prefix of two token id sequences."""
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _map_texts(
    func: Callable[[list[str]], list], texts: pa.Array, return_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to the distinct texts in each slice and map the results back to the rows.

    Duplicate texts, such as health check prompts, are encoded only once per slice.
    """

    def map_slice(text_slice: pa.Array) -> pa.Array:
        dict_encoded = text_slice.dictionary_encode()
        return pa.array(func(dict_encoded.dictionary.to_pylist()), return_type).take(
            dict_encoded.indices
        )

    return _apply_in_slices(map_slice, texts, pc.binary_length(texts))


def _apply_in_slices(
    func: Callable[[pa.Array], pa.Array], rows: pa.Array, sizes: pa.Array
) -> pa.Array:
    """Apply ``func`` to contiguous slices of whole rows and concatenate the results."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // _SLICE_SIZE)) + 1
    return pa.concat_arrays(
        [func(rows[start:end]) for start, end in pairwise([0, *boundaries, len(rows)])]
    )
