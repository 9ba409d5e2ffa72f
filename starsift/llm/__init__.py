"""Prepare text for training language models: extract, filter, deduplicate, tokenize, pack and shard it.

A documents DataFrame has ``doc_id`` and ``text`` columns. Unless an operator states otherwise, null text
is treated as empty, ids may be null or duplicated, and other columns pass through unchanged, except that
an output column overwrites an input column of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
