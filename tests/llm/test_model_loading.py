from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from fieldfuse.llm import kneser_ney
from fieldfuse.llm.arrays import mix
from tests.helpers import measure_peak_memory


def test_load_models_peak_memory_is_about_twice_the_group_size(spark):
    keys, entries = np.arange(400_000), Mock()
    batches = pa.table({"entry": keys, "weight": keys.astype(np.float32)}).to_batches(
        10_000
    )
    entries.groupBy().count().collect.return_value = [(0, len(keys))]
    entries.where().select().toArrow.return_value = pa.Table.from_batches(batches)
    (_, model), peak = measure_peak_memory(
        lambda: next(kneser_ney.load_models(entries, kneser_ney.NgramSpace()))
    )
    assert np.array_equal(model.hashes, np.sort(mix(keys)))
    assert np.array_equal(model.hashes, mix(model.weights.astype(np.int64)))
    assert peak < 2.2 * (model.hashes.nbytes + model.weights.nbytes)
