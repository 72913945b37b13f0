"""Preparing text corpora for language-model training, as Spark jobs.

Sharding and archiving (``sharding``, ``warc``), token counts and encodings
(``token_lengths``, ``pieces``), near-duplicate and overlap search
(``jaccard_join``, ``phrase_prints``, ``decontaminate``) and document
labelling (``language_id``, ``licenses``, ``personal_data``).  ``jobs`` applies
each of them to the tables of a data folder.

Operators take a DataFrame and return one.  They read only the columns they
name, so further columns, whatever they are called, do no harm.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with the tasks, so executors need only numpy and
# pyarrow, not an installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
