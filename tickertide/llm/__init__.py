"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and works on a whole table: cleaning
(personal data, secrets, page text, quality), deduplication (texts, embeddings),
selection (web address lists, source weights) and layout (shards, packed
sequences). ``jobs`` applies them to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
