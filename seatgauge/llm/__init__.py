"""Text corpus preprocessing for language model training.

Operators take *documents*: rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Operators that add columns overwrite existing columns of the same name and leave all others unchanged.

Text is never truncated, so the longest document must fit in a task's memory. Allow for up to 40 times its size, unless
an operator documents a lower factor.
"""

from seatgauge.runtime import register_module_by_value

register_module_by_value(__name__)
