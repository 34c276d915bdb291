"""Word counts as a vectorised column function."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F, types as T

from tessera.llm.text_arrays import text_slices, words


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for a null."""
    counts = [np.diff(words(s).offsets) for s in text_slices(texts)]
    return pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]), pa.int64())
