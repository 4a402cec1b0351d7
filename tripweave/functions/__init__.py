"""Column expressions built from Spark's own functions (no Python UDFs)."""

from tripweave.functions.nulls import (
    fill_missing, guarded_ratio, nan_to_null, na_text_to_null, null_if_any_null_sum,
    observed_sum,
)
from tripweave.functions.timeparse import parse_snapshot, utc_date
from tripweave.functions.paths import (
    folder_abrev, feed_folder, file_date, file_slot, population_country, population_layer,
)

__all__ = [
    "fill_missing", "guarded_ratio", "nan_to_null", "na_text_to_null",
    "null_if_any_null_sum", "observed_sum", "parse_snapshot", "utc_date",
    "folder_abrev", "feed_folder", "file_date", "file_slot", "population_country",
    "population_layer",
]
