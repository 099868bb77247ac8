"""Filter a job's input to the reports requested by the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def filter_by_names(df: DataFrame, name_col: Column, names: Sequence[str]) -> DataFrame:
    """Return the rows whose ``name_col`` is in ``names``, or all rows if ``names`` is empty.

    Raises ``LookupError`` if a name matches no row, so that typos don't pass silently.
    """
    if not names:
        return df
    filtered_df = df.where(name_col.isin(list(names)))
    found_names = {
        value for [value] in filtered_df.select(name_col).distinct().collect()
    }
    if missing_names := sorted(set(names) - found_names):
        raise LookupError(f"no such report: {', '.join(missing_names)}")
    return filtered_df
