"""Re-export all corpus jobs. Each is called as ``job(spark, source, **options)``."""

from boardwright.llm.duplicate_jobs import exact_copies, near_copies, repeated_passages
from boardwright.llm.filter_jobs import (
    language_predictions,
    quality_scores,
    rule_verdicts,
)
from boardwright.llm.token_jobs import (
    byte_pair_digests,
    packing_layout,
    token_file_index,
)

__all__ = [
    "language_predictions",
    "quality_scores",
    "rule_verdicts",
    "exact_copies",
    "near_copies",
    "repeated_passages",
    "byte_pair_digests",
    "packing_layout",
    "token_file_index",
]
