"""Fill-in-the-middle: documents reordered so that a model learns to fill gaps.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end. Cuts fall
between units: a word with the white space before it, or white space at the end of the text. One
full match of ``(unit)*`` finds all units, as the regex library keeps every repetition of a group.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.llm.common import ship

ship(__name__)

# Atomic, so that no ways back are kept: a unit never needs to be matched in another way.
UNITS = regex.compile(r"((?>[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+))*+")
MARKS = ("<P>", "<S>", "<M>")
FORMS = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def rearrange(text: str, key: str, percent: int, suffix_first: int, seed: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the rearranged text."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, whether, which = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= percent or any(mark in text for mark in MARKS):
        return len(ends) - 1, "plain", None, None, text
    start, end = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if which % 100 < suffix_first:
        return len(ends) - 1, "spm", start, end - start, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", start, end - start, f"<P>{prefix}<S>{suffix}<M>{middle}"


def fill_in_middle(text: Column, key: Column, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> Column:
    """Rearrange about ``percent`` of 100 texts, ``suffix_first`` of 100 of these with the suffix in front.

    Returns a struct: ``n`` units, ``form``, code points of the prefix and the middle (null if the form is plain)
    and ``output``. Forms are ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix
    ``<P>`` prefix ``<M>`` middle) and ``plain`` (the text as it is). Texts that hold one of the marks
    stay plain, and so do empty texts. Null counts as empty.

    The choice depends on ``seed`` and ``key``, written as text, alone. Rows with equal keys share it; so do those with a null key.
    """

    @F.arrow_udf(FORMS)
    def transform(texts: pa.Array, keys: pa.Array) -> pa.Array:
        found = [rearrange(t.as_py() or "", k.as_py() or "", percent, suffix_first, seed) for t, k in zip(texts, keys)]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, names=[part.split()[0] for part in FORMS.split(", ")])

    return transform(text, key.cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
