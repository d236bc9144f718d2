"""Text functions, all built from native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters, or a maximal run of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"


def title_case(col: Column | str) -> Column:
    """Title-case text the way the audit displays names.

    Each maximal run of letters gets its first letter upper-cased and the rest
    lower-cased; digits, spaces and punctuation end a run and stay as they are,
    so ``ab1cd9ef`` becomes ``Ab1Cd9Ef`` and ``o'neil mc-x`` becomes
    ``O'Neil Mc-X``. Unlike ``initcap``, which only splits on spaces. Null stays
    null and the function is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    titled = F.transform(
        runs,
        lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
    )
    return F.when(c.isNotNull(), F.array_join(titled, ""))


def first_number(col: Column | str) -> Column:
    """The first run of ASCII digits in the text, as a double; null when none.

    Sign, fraction and unit are ignored: ``-3.5 d`` gives 3.0 and ``none`` null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("double")
