"""Text corpus preparation for model training: archives, extraction, filters, dedup and packing.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html``. Other columns never affect a result, regardless of their names. See
``corpus.deduplicate_by_key`` for how null and duplicate IDs are handled.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
