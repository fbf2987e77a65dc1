"""Text preprocessing for LLM training: filtering, deduplication, tokenisation and sharding.

Every operator takes a DataFrame with `doc_id` (bigint) and `text` columns and makes no other
assumptions: ids and texts may be null or duplicated. Extra columns pass through regardless of name,
unless an output column of the same name overwrites them. Empty input produces empty output. Texts
are always loaded in full, so a task's memory usage scales with its longest text.
"""

import sys

from pyspark import cloudpickle

from pitchlake.functions import expressions

# Pickle this package and its helper module by value so executors don't need them installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(expressions)
