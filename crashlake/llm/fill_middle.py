"""Fill-in-the-middle examples: texts cut into three parts and put in another order.

A text is a sequence of units, its lines with their line ends. Two cuts drawn
from a hash of the document's key split them into prefix, middle and suffix.
The suffix then stands before the middle, so that a model trained on the
result learns to fill a gap from both of its sides.

Whole batches are cut at once by Arrow functions: the texts become lists of
lines, the lists are flattened beside the numbers of their texts, each line
gets its ordinal and from it its role, and the lines of a role are joined
again text by text.

A text that is NULL or empty, or holds one of the marks, stays plain. Rows
with equal keys and texts give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.ragged import offsets_of, pieces
from crashlake.session import ship_library

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Shares of the texts that are transformed, and of those that have the suffix first.
RATE_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
#: Text bytes handled at once; the lists and parts of a piece take several times as much.
PIECE = 4 << 20

RESULTS = "n long, form string, prefix_chars long, middle_chars long, output string"


def lines_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines with their ends, the number of each line's text, and each line's ordinal in it."""
    split = pc.split_pattern(texts, "\n")
    parts, parents = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    starts = offsets_of(pc.list_value_length(split).to_numpy())
    ordinals = np.arange(len(parts)) - starts[parents]
    last = np.zeros(len(parts), bool)
    last[starts[1:] - 1] = True
    ends = pc.if_else(pa.array(last), "", "\n")
    # What follows a final line end is no line.
    real = ~last | pc.not_equal(parts, "").to_numpy(zero_copy_only=False)
    lines = pc.binary_join_element_wise(parts, ends, "").filter(pa.array(real))
    return lines, parents[real], ordinals[real]


def joined(lines: pa.Array, parents: np.ndarray, role: np.ndarray, n_texts: int) -> pa.Array:
    """The lines of one role put together again for each text."""
    ends = offsets_of(np.bincount(parents[role], minlength=n_texts)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, lines.filter(pa.array(role))), "")


def rearranged(texts: pa.Array, draws: np.ndarray, rate: int, suffix_first: int) -> dict[str, pa.Array]:
    """The result columns of a batch of texts; each has four drawn numbers."""
    texts = texts.cast(pa.string()).fill_null("")
    lines, parents, ordinals = lines_of(texts)
    n = np.bincount(parents, minlength=len(texts))
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    first, second = cuts[parents, 0], cuts[parents, 1]
    roles = (ordinals < first, (first <= ordinals) & (ordinals < second), second <= ordinals)
    prefix, middle, suffix = (joined(lines, parents, role, len(texts)) for role in roles)

    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
    plain = pa.array(marked | (n == 0) | (draws[:, 2] % 100 >= rate))
    spm = pa.array(draws[:, 3] % 100 < suffix_first)
    ordered = pc.if_else(
        spm,
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
    )
    none = pa.scalar(None, pa.int64())
    return {
        "n": pa.array(n, pa.int64()),
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, texts, ordered),
    }


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = SEED,
    rate: int = RATE_PERCENT,
    suffix_first: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """One row for each row of ``docs``: its key and the columns of ``RESULTS``.

    ``n`` counts the text's lines and ``form`` is 'plain', 'psm' (prefix,
    suffix, middle) or 'spm'. Other columns of ``docs`` are left out.
    """
    ship_library(docs.sparkSession)
    # The numbers come from the key alone, so a repeated task cuts alike.
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), docs[key].cast("string")), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.coalesce(draws, F.array_repeat(F.lit(0).cast("long"), 4)).alias("draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE):
            drawn = batch.column("draws").flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
            found = rearranged(batch.column("text"), drawn, rate, suffix_first)
            yield pa.record_batch({"key": batch.column("key")} | found)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {RESULTS}").withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    prefix = F.get(parts, F.when(form == "psm", 1).otherwise(2))
    suffix = F.get(parts, F.when(form == "psm", 2).otherwise(1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, 3), suffix))
