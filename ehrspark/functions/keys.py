"""Repeatable draw keys and code-list key conversion.

``rand(seed)`` depends on how rows are partitioned, so every random draw in
the library orders rows by a hash of ``(seed, purpose, id)`` instead: the same
seed gives the same sample at any partitioning and on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 15 hex digits = 60 bits, which fits a signed bigint.
_KEY_HEX_DIGITS = 15
_KEY_SPACE = float(16**_KEY_HEX_DIGITS)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw_key(seed: int, purpose: str | Column, *cols: str | Column) -> Column:
    """A 60-bit non-negative bigint that is uniform and fixed for ``(seed, purpose, cols)``."""
    purpose_col = F.lit(purpose) if isinstance(purpose, str) else purpose
    parts = [F.lit(str(seed)), purpose_col.cast("string")] + [_col(c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, _KEY_HEX_DIGITS), 16, 10).cast("bigint")


def draw_unit(seed: int, purpose: str | Column, *cols: str | Column) -> Column:
    """``draw_key`` scaled to a double in [0, 1)."""
    return draw_key(seed, purpose, *cols).cast("double") / F.lit(_KEY_SPACE)


def code_as_id(code: str | Column) -> Column:
    """Turn code-list text into the bigint id it names, or NULL.

    A code matches an id only when it is exactly the id's decimal text, so
    ``"007"`` or ``" 7"`` match nothing. Converting the small code list once
    lets the large event tables join on their native bigint column.
    """
    text = _col(code).cast("string")
    as_id = text.try_cast("bigint")
    return F.when(as_id.cast("string") == text, as_id)
