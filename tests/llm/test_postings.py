from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

from fieldfuse.llm import postings
from fieldfuse.llm.frames import scratch
from fieldfuse.llm.postings import Postings


def test_hot_key_is_emitted_once_per_slice():
    rekeyed = postings._rekey_local_duplicates(
        Postings(np.full(500, 7, np.uint64), np.arange(500), np.zeros(500, int))
    )
    assert rekeyed.doc_ids[rekeyed.keys == 7].tolist() == [0]
    assert sorted(Counter(rekeyed.keys.tolist()).values()) == [1, 500]


def test_chunked_matching_pairs_each_duplicate_with_one_earlier_posting(monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_TASK", 10)
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 150, 400).astype(np.uint64)
    doc_ids = rng.permutation(400)
    packs = (
        pa.record_batch(
            {
                "keys": [pack_keys.tobytes()],
                "doc_ids": [ids.tobytes()],
                "places": [bytes(4 * len(ids))],
            }
        )
        for pack_keys, ids in zip(keys.reshape(-1, 8), doc_ids.reshape(-1, 8))
    )
    pairs = [
        pair
        for chunk in postings._match_packs(packs)
        for pair in zip(chunk["doc_id"], chunk["earlier_doc_id"])
    ]

    key_by_doc_id = dict(zip(doc_ids, keys))
    doc_ids_by_key = defaultdict(list)
    for doc_id in sorted(doc_ids):
        doc_ids_by_key[key_by_doc_id[doc_id]].append(doc_id)
    assert all(
        earlier_id <= doc_id and key_by_doc_id[earlier_id] == key_by_doc_id[doc_id]
        for doc_id, earlier_id in pairs
    )
    assert sorted(
        doc_id for doc_id, earlier_id in pairs if earlier_id < doc_id
    ) == sorted(doc_id for group in doc_ids_by_key.values() for doc_id in group[1:])
    assert {doc_id for doc_id, _ in pairs} == {
        doc_id for group in doc_ids_by_key.values() if group[1:] for doc_id in group
    }


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as store:
        table_dir = Path(urlparse(store(spark.range(3)).inputFiles()[0]).path).parent
        assert table_dir.exists()
    assert not table_dir.parent.exists() and table_dir.parent.parent.exists()
