"""Text corpus preparation for model training: scanning, deduplication, decontamination, tokenization and archiving.

Document operators take a DataFrame with ``text`` and, if they compare documents, an integer ``doc_id``. Unless
documented otherwise, they return each input row once, with all input columns plus their output columns. An output
column overwrites an input column of the same name, and empty input produces empty output.

Operators that compare documents scan their input several times, and a retried task must see the same batches. Pass
them a materialized table rather than the output of a shuffle.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
