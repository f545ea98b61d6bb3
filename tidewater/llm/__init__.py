"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: exact and near
copies, repeated passages, fingerprints, quality and language scores, source
mixing, packing into sequences and web archives.  Functions that run inside
Python tasks travel with the job, so executors need only the third-party
libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
