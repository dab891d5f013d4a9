"""The only Python code that streaming jobs run on executors, one bounded Arrow batch at a time.

This module is pickled by value, so the package need not be installed on the cluster. It therefore
must not import anything from the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def drop_nearby_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``frame_id``."""
    for batch in batches:
        _, first_indices = np.unique(batch["frame_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
