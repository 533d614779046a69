import os

import numpy as np

from fraudlens.llm.token_scan import document_token_counts


def test_counts_equal_a_plain_scan_for_any_block_size(spark, scratch_dir):
    rng, want = np.random.default_rng(6), set()
    files = [rng.integers(0, 12, 3000), np.array([9, 9, 1, 9]), np.array([1, 2, 3]), np.full(40, 1), np.array([], int)]
    for i, ids in enumerate(files):
        ids.astype("<u2").tofile(os.path.join(scratch_dir, f"part-{i}.bin"))
        start, document = 0, 0
        for at in [*np.flatnonzero(ids == 9), None]:
            if at is not None or start < len(ids):
                want.add((i, document, start, (len(ids) if at is None else int(at)) - start, at is not None))
                document, start = document + 1, len(ids) if at is None else int(at) + 1
    for block in (7, 1000, 1 << 20):
        rows = document_token_counts(spark, scratch_dir, 9, block_tokens=block).collect()
        got = {(int(r.file[-5]), r.document, r.first_token, r.n_tokens, r.ended) for r in rows}
        assert len(rows) == len(got) and got == want
