"""Text preprocessing for LLM training: filtering, deduplication, decontamination, scoring and tokenization.

Operators take DataFrames with `doc_id` and `text` columns. See `corpus` for edge-case handling and this package's
README.md for usage. Nothing else in Quaybook depends on this package.
"""

from quaybook.runtime.in_tasks import register_module_by_value

register_module_by_value(__name__)
