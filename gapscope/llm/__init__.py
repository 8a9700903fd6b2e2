"""Operators that prepare a text corpus for training language models.

They share these conventions:

- An operator takes a DataFrame and returns one row per input row, including duplicates, with its
  results as additional columns. An output column overwrites an input column of the same name; all
  other columns pass through unchanged.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, and empty input produces an empty result.
"""

from gapscope.functions.tasks import register_module_by_value

register_module_by_value(__name__)
