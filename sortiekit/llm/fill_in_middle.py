"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into units, a word with the white space before it each, at two places drawn from
its id. Its parts are then written as prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``), each after a mark; other texts stay as they are (``plain``). All units of a batch are
handled at once with Arrow's compute functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"
_UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
# This byte occurs in no UTF-8 text.
_END = b"\xff"


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange about ``percent`` of the texts, ``spm_percent`` of those with the suffix first.

    Everything is drawn from a hash of ``seed`` and the id, so that a text always comes out the
    same. Null counts as the empty text. Empty texts and texts that contain a mark stay plain.
    Returns one row per input row: ``id``, ``n_units``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. Repeated rows come out alike, rows without
    an id as if it were an empty string. Other columns are not read.
    """
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(name, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    form = F.when((text == "") | text.rlike(_ANY_MARK) | (draws[2] % 100 >= percent), "plain").when(
        draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), draws[0].alias("cut1"),
                       draws[1].alias("cut2"))
    schema = (f"id {dict(rows.dtypes)['id']}, n_units long, form string, prefix_chars long, middle_chars long, "
              "output string")
    return rows.mapInArrow(_rearrange, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the rearranged one."""
    parts = F.split(output, _ANY_MARK)
    return F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))).when(
        form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output)


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            yield _rearranged(batch.slice(block.first_row, len(block)))


def _rearranged(rows: pa.RecordBatch) -> pa.RecordBatch:
    ids, texts, form, *draws = rows.columns
    ended = pc.replace_substring_regex(texts.cast(pa.large_string()).cast(pa.large_binary()), pattern=_UNIT,
                                       replacement=b"\\0" + _END)
    # Every text has one empty unit more, after its last end.
    units = pc.split_pattern(ended, pattern=_END)
    sizes = pc.cast(pc.list_value_length(units), pa.int64())
    n_units = pc.subtract(sizes, 1)
    cuts = [_remainder(draw, sizes) for draw in draws]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    first = pc.subtract(pc.cumulative_sum(sizes), sizes)
    ordinals = pc.subtract(pa.array(np.arange(len(flat))), pc.take(first, parents))
    after_low = pc.greater_equal(ordinals, pc.take(low, parents))
    after_high = pc.greater_equal(ordinals, pc.take(high, parents))
    prefix = _joined(flat.filter(pc.invert(after_low)), low)
    middle = _joined(flat.filter(pc.and_not(after_low, after_high)), pc.subtract(high, low))
    suffix = _joined(flat.filter(after_high), pc.subtract(sizes, high))

    before_prefix, before_suffix, before_middle, nothing = (
        pa.scalar(mark, pa.large_string()) for mark in (PREFIX, SUFFIX, MIDDLE, ""))
    psm = pc.binary_join_element_wise(before_prefix, prefix, before_suffix, suffix, before_middle, middle, nothing)
    spm = pc.binary_join_element_wise(before_suffix, suffix, before_prefix, prefix, before_middle, middle, nothing)
    plain = pc.equal(form, "plain")
    output = pc.if_else(plain, texts.cast(pa.large_string()), pc.if_else(pc.equal(form, "psm"), psm, spm))
    lengths = [pc.if_else(plain, None, pc.cast(pc.utf8_length(part), pa.int64())) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays([ids, n_units, form, *lengths, output.cast(pa.string())],
                                      ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def _remainder(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def _joined(units: pa.Array, sizes: pa.Array) -> pa.Array:
    """Units put together again, so many for each text."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)])
    lists = pa.LargeListArray.from_arrays(offsets, units)
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())
