"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Every step looks only at rows that the step before could not tell apart, and no text is moved:
what a step found is passed on as a bitmap of fixed size, which each scan tests locally. The full
text is hashed only for rows whose length and prefix occur more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.llm.bitmaps import bitmap_of, flag
from quantlane.llm.frames import free_name, lower_ascii
from quantlane.session import cut_lineage

PREFIX_CHARS = 256


def _repeated(df: DataFrame, *keys: Column) -> DataFrame:
    """Bitmap of the key combinations that occur in more than one row."""
    names = [f"k{i}" for i in range(len(keys))]
    counts = df.groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("n"))
    return bitmap_of(counts.filter("n > 1"), *map(F.col, names))


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark the copies among texts that are equal after lower-casing A-Z.

    Returns all rows and columns of ``df`` with ``keep_id`` (the largest id among equal texts),
    ``group_size`` and ``kept``; columns of those names are replaced.

    A null text counts as empty. Rows that repeat both text and id share one verdict. Rows without
    an id are kept only if no equal text has one. An empty table gives an empty result.
    """
    df = df.drop("keep_id", "group_size", "kept")
    sized, suspect, full = (free_name(n, df.columns) for n in ("same_size", "suspect", "full_hash"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text)
    prefix = F.xxhash64(lower_ascii(F.substring(text, 1, PREFIX_CHARS)))

    same_size = _repeated(df, size)
    close = flag(df, same_size, sized, size)
    same_prefix = _repeated(close.filter(F.col(sized)), size, prefix)

    # The prefix is hashed again only where the length is shared.
    marked = flag(close, same_prefix, suspect, size, F.when(F.col(sized), prefix)).drop(sized)
    hashed = marked.filter(F.col(suspect)).withColumn(full, F.sha2(lower_ascii(text), 256))
    groups = hashed.groupBy(F.col(full).alias(f"of_{full}")).agg(
        F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # Written out, so that the join shuffles both sides itself and can split a large group.
    groups = cut_lineage(groups)
    columns = [F.col(c) for c in df.columns]
    copies = hashed.join(groups, F.col(full) == F.col(f"of_{full}")).select(*columns, "keep_id", "group_size")
    alone = marked.filter(~F.col(suspect)).select(
        *columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    both = alone.unionByName(copies)
    return both.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))


def without_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that ``exact_duplicates`` keeps, one for each text; same columns.

    Of rows that repeat both text and id, one stays.
    """
    names = {c: free_name(f"in_{c}", df.columns) for c in ("keep_id", "group_size", "kept") if c in df.columns}
    marked = exact_duplicates(df.withColumnsRenamed(names), id_col, text_col).filter("kept")
    single = marked.filter("group_size = 1")
    several = marked.filter("group_size > 1").dropDuplicates(["keep_id", "group_size", text_col])
    back = {v: k for k, v in names.items()}
    return single.unionByName(several).drop("keep_id", "group_size", "kept").withColumnsRenamed(back).select(*df.columns)
